"""Estimate share counts for pages whose lookups failed or never ran."""

from __future__ import annotations

import sys

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.functions.maps import non_null_entries, sum_counts
from pageledger.models.holdout import is_train, assign_split
from pageledger.operators.page_history import all_tags
from pageledger.operators.share_counts import SHARES_KEY, get_latest_counts
from pageledger.plans.lookups import broadcast_if_small
from pageledger.plans.scratch import materialize, materialize_with_metrics
from pageledger.plans.url_keys import aggregate_per_url

RIDGE_PENALTY = 0.01
FOLDS = 5
# Pseudo-count of zero-residual pages per tag, which shrinks the effects of rare tags towards 0.
PRIOR_PAGES = 10


def _traffic_features() -> dict[str, Column]:
    impressions = F.greatest(F.col("pi"), F.lit(0))
    other_counters = F.map_filter(
        non_null_entries("counts"), lambda key, _: key != SHARES_KEY
    )
    return {
        "all_impressions": F.log1p(F.sum(impressions)),
        "peak_impressions": F.log1p(F.max(impressions)),
        "days": F.log1p(F.count("*")),
        "other_counts": F.log1p(
            F.max(F.greatest(sum_counts(other_counters), F.lit(0)))
        ),
        "other_counters": F.log1p(F.max(F.size(other_counters))),
        "has_other_counters": F.max(F.size(other_counters)) > 0,
    }


def estimate_share_counts(page_days: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each url's ``actual`` share count from lookups, if any, and the count ``predicted`` from traffic and tags.

    The model is a two-stage ridge regression on ``ln(1 + count)``. The first stage uses traffic features only. Its
    residuals are used to target-encode every tag, however rare, and the second stage adds the sum of a page's tag
    effects as a feature. Stored share counts are excluded from the features.
    """
    traffic_features = _traffic_features()
    aggregations = [expr.alias(name) for name, expr in traffic_features.items()]
    features = aggregate_per_url(page_days, *aggregations, all_tags().alias("tags"))
    counts = (
        get_latest_counts(responses)
        .filter(F.col("shares") >= 0)
        .select("url", F.col("shares").alias("actual"))
    )
    pages, metrics = materialize_with_metrics(
        features.join(counts, "url", "left").withColumns(
            {"subset": assign_split("actual"), "label": F.log1p("actual")}
        ),
        examples=F.count_if(is_train()),
    )
    base_columns = ["url", "subset", "actual"]
    if not metrics["examples"]:
        return pages.select(*base_columns, F.lit(0.0).alias("predicted"))

    effects = _tag_effects(_with_prediction(pages, list(traffic_features)))
    pages = materialize(pages.join(effects, "url", "left").fillna(0.0, ["tag_effects"]))
    count = F.least(
        F.expm1(F.greatest("prediction", F.lit(0.0))), F.lit(sys.float_info.max)
    )
    return _with_prediction(pages, [*traffic_features, "tag_effects"]).select(
        *base_columns, count.alias("predicted")
    )


def _with_prediction(pages: DataFrame, feature_columns: list[str]) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(pages)
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        assembled.filter(is_train())
    )
    return model.transform(assembled)


def _tag_effects(pages: DataFrame) -> DataFrame:
    """Sum each url's tag effects, where a tag's effect is the smoothed mean residual of its training pages.

    Training pages use out-of-fold residuals only, to avoid target leakage.
    """
    fold = F.when(is_train(), F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    residual = F.col("label") - F.col("prediction")
    url_tags = pages.select(
        "url", fold.alias("fold"), residual.alias("excess"), "tags"
    ).withColumn("tag", F.explode("tags"))
    sums = (
        url_tags.filter(F.col("fold").isNotNull())
        .groupBy("tag", "fold")
        .agg(F.sum("excess").alias("sum"), F.count("*"))
    )
    tag_stats = sums.toDF("tag", "fold", "sum", "pages").groupBy("tag")
    tag_stats = tag_stats.agg(
        F.sort_array(F.collect_list(F.struct("fold", "sum", "pages"))).alias("folds")
    )
    other_folds = F.filter("folds", lambda x: ~x["fold"].eqNullSafe(F.col("fold")))

    def sum_out_of_fold(field: str) -> Column:
        return F.aggregate(other_folds, F.lit(0.0), lambda acc, x: acc + x[field])

    effect = sum_out_of_fold("sum") / (sum_out_of_fold("pages") + PRIOR_PAGES)
    return (
        url_tags.join(broadcast_if_small(tag_stats), "tag")
        .groupBy("url")
        .agg(F.sum(effect).alias("tag_effects"))
    )
