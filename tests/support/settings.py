"""Spark settings for tests."""

from pageledger.plans.lookups import BROADCAST_LIMIT_SETTING, SHORT_LIST_SETTING

LOCAL_CONF = {
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    "spark.master": "local[*,2]",
    "spark.driver.memory": "4g",
    # Thousands of tiny query plans need a large code cache but very little memory for data.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}
# Force even small inputs to use the plans intended for data too large to broadcast.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    SHORT_LIST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
