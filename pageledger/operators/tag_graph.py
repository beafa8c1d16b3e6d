"""Bipartite graph of tags and pages: a page has an edge to every tag it had on any date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from pageledger.functions.tags import CHANNEL_PREFIX, STORY_PREFIX, tags_starting_with
from pageledger.operators.page_history import lifetime_tags
from pageledger.plans.components import connected_components
from pageledger.plans.lookups import (
    Lookup,
    broadcast_if_small,
    fits_broadcast,
    estimate_row_bytes,
)
from pageledger.plans.pairs import sum_by_pair
from pageledger.plans.scratch import (
    materialize,
    materialize_with_metrics,
    create_app_scratch_dir,
)
from pageledger.plans.url_keys import aggregate_per_url


def _links(pages: DataFrame) -> DataFrame:
    return pages.select("url", F.explode("tags").alias("tag"))


def count_pages_per_tag(pages: DataFrame) -> Lookup:
    """Count pages per tag. ``pages`` must have one row per URL, as returned by ``lifetime_tags``."""
    return Lookup.of(_links(pages).groupBy("tag").agg(F.count("*").alias("pages")))


def count_tag_pairs(pages: DataFrame, tag_counts: Lookup, min_pages: int) -> DataFrame:
    """Return tag pairs that share at least ``min_pages`` pages. Less frequent tags are dropped before pairing."""
    edges = _links(pages).join(
        tag_counts.join_side.filter(F.col("pages") >= min_pages), "tag"
    )
    frequent_tags = aggregate_per_url(
        edges, F.sort_array(F.collect_list(F.struct("tag", "pages"))).alias("tags")
    )
    return (
        sum_by_pair(
            frequent_tags.withColumn("pages_both", F.lit(1)), "tags", "pages_both"
        )
        .filter(F.col("pages_both") >= min_pages)
        .select("first.*", "second.*", "pages_both")
        .toDF("tag_a", "pages_a", "tag_b", "pages_b", "pages_both")
    )


def cooccurring_tags(page_days: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return tag pairs that co-occur on at least ``min_pages`` pages, with their lift."""
    pages = materialize(lifetime_tags(page_days))
    total_pages = pages.agg(F.count("*")).scalar()
    lift = (
        F.col("pages_both").cast("double")
        * total_pages
        / (F.col("pages_a").cast("double") * F.col("pages_b"))
    )
    pair_counts = count_tag_pairs(pages, count_pages_per_tag(pages), min_pages)
    return pair_counts.select(
        "tag_a", "tag_b", "pages_both", "pages_a", "pages_b", lift.alias("lift")
    )


def cluster_tags(
    page_days: DataFrame, min_pages: int = 2, min_jaccard: float = 0.25
) -> DataFrame:
    """Assign each tag to a package: a connected component of tags linked by the Jaccard similarity of their pages."""
    pages = materialize(lifetime_tags(page_days))
    tag_counts = count_pages_per_tag(pages)
    pages_a = F.col("pages_a")
    pages_b = F.col("pages_b")
    pages_both = F.col("pages_both")
    # The size filter is implied by the Jaccard filter, but Spark can apply it before the pairs are shuffled.
    has_similar_size = F.least(pages_a, pages_b) >= min_jaccard * F.greatest(
        pages_a, pages_b
    )
    meets_min_jaccard = pages_both >= min_jaccard * (pages_a + pages_b - pages_both)
    edges = count_tag_pairs(pages, tag_counts, min_pages).filter(
        has_similar_size & meets_min_jaccard
    )

    tag_packages = connected_components(edges.select("tag_a", "tag_b")).toDF(
        "tag", "package"
    )
    package_sizes = broadcast_if_small(
        tag_packages.groupBy("package").agg(F.count("*").alias("package_size"))
    )
    return tag_counts.rows.join(
        tag_packages.join(package_sizes, "package"), "tag", "left"
    ).select(
        "tag",
        "pages",
        F.coalesce("package", "tag").alias("package"),
        F.coalesce("package_size", F.lit(1)).alias("package_size"),
    )


def find_nearest_channels(page_days: DataFrame) -> DataFrame:
    """For each page without a channel, find the nearest channel via story tags, breaking ties by sort order.

    Runs a multi-source breadth-first search from all pages with a channel. Channels propagate through stories, which
    avoids pairing a story's pages. Unlabeled pages are materialized once; each hop writes only the pages it reaches.
    """
    spark = page_days.sparkSession
    channel = F.col("channel")
    first_channel = F.array_min(tags_starting_with(CHANNEL_PREFIX))
    pages = lifetime_tags(page_days).select(
        "url", tags_starting_with(STORY_PREFIX), first_channel
    )
    pages = pages.toDF("url", "stories", "channel")
    size_agg = F.sum(
        F.when(
            channel.isNotNull(),
            estimate_row_bytes(pages.schema)
            + F.size("stories") * F.octet_length(channel),
        )
    )
    pages, metrics = materialize_with_metrics(pages, size=size_agg)
    frontier = pages.filter(channel.isNotNull())
    unlabeled = pages.filter(channel.isNull())
    size_in_bytes = metrics["size"]

    scratch_dir = create_app_scratch_dir(spark, "reached")
    hops = 0
    while size_in_bytes:
        hops, observation = hops + 1, Observation()
        reached = _expand_frontier(
            frontier, unlabeled, fits_broadcast(spark, size_in_bytes)
        )
        reached.observe(observation, size_agg.alias("size")).write.parquet(
            f"{scratch_dir}/hops={hops}"
        )
        frontier = spark.read.schema(reached.schema).parquet(
            f"{scratch_dir}/hops={hops}"
        )
        size_in_bytes = observation.get["size"]
    reached = spark.read.schema("url string, channel string, hops int").parquet(
        scratch_dir
    )
    return (
        unlabeled.select("url")
        .join(reached, "url", "left")
        .select("url", "hops", "channel")
    )


def _expand_frontier(
    frontier: DataFrame, unlabeled: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the next frontier: pages that share a story with the current one, each with its unvisited stories.

    Each story is traversed once, when its first pages are reached. All of its pages are therefore either new
    or on the current frontier, so earlier hops don't need to be checked.
    """
    first_channel = F.min("channel").alias("channel")
    story_channels = (
        frontier.select(F.explode("stories").alias("story"), "channel")
        .groupBy("story")
        .agg(first_channel)
    )
    story_channels = (
        F.broadcast(story_channels)
        if can_broadcast
        else broadcast_if_small(story_channels)
    )
    candidates = unlabeled.select(
        "url", "stories", F.explode("stories").alias("story")
    ).join(story_channels, "story")
    unvisited_stories = F.array_except(
        F.first("stories"), F.collect_list("story")
    ).alias("stories")
    frontier_urls = (
        F.broadcast(frontier.select("url")) if can_broadcast else frontier.select("url")
    )
    return aggregate_per_url(
        candidates.join(frontier_urls, "url", "left_anti"),
        unvisited_stories,
        first_channel,
    )


def compute_tag_affinity(
    page_days: DataFrame, seed_tag: str, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each tag's affinity to ``seed_tag`` using personalized PageRank on the tag-page graph.

    Pages with identical tag sets are equivalent, so they are collapsed into one node weighted by page count.
    """
    tag_sets = (
        lifetime_tags(page_days)
        .groupBy(F.sort_array("tags").alias("tags"))
        .agg(F.count("*").alias("copies"))
    )
    tag_sets = materialize(tag_sets.withColumn("kind", F.monotonically_increasing_id()))
    edges = tag_sets.select(
        "kind", "copies", F.size("tags").alias("degree"), F.explode("tags").alias("tag")
    )
    is_seed = (F.col("tag") == seed_tag).cast("double")
    page_count = F.sum("copies").alias("pages")
    score_per_page = F.col("score") / F.col("pages")
    incoming_score = F.coalesce(
        F.sum("portion").over(Window.partitionBy("kind")), F.lit(0.0)
    )
    scores = edges.groupBy("tag").agg(page_count).withColumn("score", is_seed)
    # As long as the scores can be broadcast, the cached partitioning avoids shuffling the edges on each iteration.
    # Spark doesn't adaptively size cached partitions, so reuse the partition count it chose for the tag sets.
    edges = (
        edges.repartition(max(tag_sets.rdd.getNumPartitions(), 1), "kind")
        .sortWithinPartitions("kind")
        .persist()
    )
    try:
        for _ in range(steps):
            contributions = scores.filter(F.col("score") > 0).select(
                "tag", score_per_page.alias("portion")
            )
            scores = (
                edges.join(broadcast_if_small(contributions), "tag", "left")
                .withColumn(
                    "passed_on", incoming_score * F.col("copies") / F.col("degree")
                )
                .groupBy("tag")
                .agg(
                    page_count,
                    (damping * F.sum("passed_on") + (1 - damping) * is_seed).alias(
                        "score"
                    ),
                )
            )
        return materialize(scores)
    finally:
        edges.unpersist()
