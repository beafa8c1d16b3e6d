"""Recommend missing topic tags for pages based on tag co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions.tags import TOPIC_PREFIX, has_tag, tags_starting_with
from pageledger.operators.page_history import lifetime_tags
from pageledger.plans.lookups import Lookup, broadcast_if_small
from pageledger.plans.scratch import materialize, materialize_with_metrics
from pageledger.plans.sizing import estimate_num_tasks

# Smoothing pseudo-count of pages with the tag but not the topic, so that 2 out of 2 doesn't give a confidence of 1.
PRIOR_PAGES = 2
# Number of top rules per tag used for candidate generation. Affects performance only, not results.
INITIAL_RULE_LIMIT = 48
# Tags on at most this many pages use all their rules for candidate generation. Also affects performance only.
RARE_TAG_PAGES = 32
# Approximate memory needed to compute and rank one (tag set, topic) score.
_SCORE_BYTES = 200
# Scores within this tolerance may tie after rounding.
_TIE_TOLERANCE = 2e-9


def suggest_topics(page_days: DataFrame, per_page: int = 3) -> DataFrame:
    """Return the top topic tags each url has never had, with rank (``place``), ``score`` and strongest antecedent.

    An association rule measures how often pages with a given tag also have a topic; there is no minimum support.
    A page's score for a topic is the noisy-OR of its tags' rule confidences. Using per-tag counts avoids pairwise
    page comparisons, and each distinct tag set (identified by ``kind``) is scored only once.

    A common tag has a rule for nearly every topic, but its top rules are small enough to broadcast, and the next
    rule bounds the contribution of the rest. These rules, plus all rules for rare tags, prune each tag set's topics
    within its partition. Only the remaining candidates are joined with the full rule set.
    """
    pages = materialize(
        lifetime_tags(page_days).withColumn("tags", F.sort_array("tags"))
    )
    tag_sets = pages.groupBy("tags").agg(F.count("*").alias("pages"))
    tag_sets = tag_sets.withColumn("kind", F.monotonically_increasing_id())
    tag_sets, metrics = materialize_with_metrics(tag_sets, tags=F.sum(F.size("tags")))
    rules = Lookup.of(_mine_topic_rules(tag_sets))

    num_tasks = estimate_num_tasks(
        tag_sets.sparkSession,
        (metrics["tags"] or 0) * INITIAL_RULE_LIMIT * _SCORE_BYTES,
    )
    candidates = _explode_antecedents(
        materialize(
            _select_candidates(
                _match_initial_rules(tag_sets, rules.rows, num_tasks), per_page
            ).join(tag_sets, "kind")
        )
    )
    candidate_matches = candidates.join(rules.join_side, ["because_of", "tag"])
    fallback_matches = (
        candidates.filter(F.col("tag").isNull())
        .drop("tag")
        .join(rules.join_side, "because_of")
    )
    matches = candidate_matches.unionByName(
        fallback_matches.filter(~F.array_contains("tags", F.col("tag")))
    )
    top_topics = _select_top_topics(matches, per_page).join(tag_sets, "kind")
    return pages.join(broadcast_if_small(top_topics), "tags").select(
        "url", "place", "tag", "score", "because_of"
    )


def _explode_antecedents(tag_sets: DataFrame) -> DataFrame:
    return tag_sets.withColumn("because_of", F.explode("tags"))


def _mine_topic_rules(tag_sets: DataFrame) -> DataFrame:
    """Return association rules from antecedent ``because_of`` to topic ``tag``, with ``confidence`` and ``rank``."""
    antecedent_counts = (
        _explode_antecedents(tag_sets)
        .groupBy("because_of")
        .agg(F.sum("pages").alias("size"))
    )
    return (
        _explode_antecedents(
            tag_sets.withColumn("tag", F.explode(tags_starting_with(TOPIC_PREFIX)))
        )
        .filter(F.col("because_of") != F.col("tag"))
        .groupBy("because_of", "tag")
        .agg(F.sum("pages").alias("pages"))
        .join(antecedent_counts, "because_of")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("because_of").orderBy(F.desc("pages"), "tag")
            ),
        )
        .withColumn("confidence", F.col("pages") / (F.col("size") + PRIOR_PAGES))
        .select(
            "because_of",
            "tag",
            "confidence",
            "rank",
            (F.col("size") <= RARE_TAG_PAGES).alias("is_rare"),
        )
    )


def _match_initial_rules(
    tag_sets: DataFrame, rules: DataFrame, num_tasks: int
) -> DataFrame:
    """Match each tag set to all rules for its rare tags and the top rules for its common tags.

    The result has ``num_tasks`` partitions and excludes topics already in the tag set. A common tag's first rule
    past the limit has a null ``tag`` and serves as an upper bound for all weaker rules.
    """
    is_rare, rank = F.col("is_rare"), F.col("rank")
    rare_matches = (
        _explode_antecedents(tag_sets)
        .join(rules.filter(is_rare), "because_of")
        .select("kind", "tags", "tag", "confidence")
    )
    rare_matches = rare_matches.filter(~F.array_contains("tags", F.col("tag"))).drop(
        "tags"
    )
    top_rules = rules.filter(~is_rare & (rank <= INITIAL_RULE_LIMIT + 1)).select(
        "because_of",
        F.when(rank <= INITIAL_RULE_LIMIT, F.col("tag")).alias("_tag"),
        F.col("confidence").alias("_confidence"),
    )
    return (
        tag_sets.select("kind", "tags")
        .unionByName(rare_matches, allowMissingColumns=True)
        .repartition(num_tasks, "kind")
        .withColumn("because_of", F.explode_outer("tags"))
        .join(broadcast_if_small(top_rules), "because_of", "left")
        .withColumns(
            {name: F.coalesce(name, f"_{name}") for name in ("tag", "confidence")}
        )
        .filter(F.col("confidence").isNotNull() & ~has_tag(F.col("tag")))
    )


def _select_candidates(initial_matches: DataFrame, per_page: int) -> DataFrame:
    """Return each tag set's candidate topics, or a single null ``tag`` if an unseen topic could rank in the top."""
    tag_set_window = Window.partitionBy("kind")
    is_remainder = F.col("tag").isNull()
    miss_prob = F.col("miss")
    rank_window = tag_set_window.orderBy(is_remainder, miss_prob).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds = {
        "rest_misses": F.coalesce(
            F.max(F.when(is_remainder, miss_prob)).over(rank_window), F.lit(1.0)
        ),
        "to_beat": F.coalesce(
            F.nth_value(F.when(~is_remainder, miss_prob), max(per_page, 1)).over(
                rank_window
            ),
            F.lit(1.0),
        ),
    }
    # The remaining rules can only lower the miss probability, and at most by the factor `rest_misses`.
    min_miss_prob = F.when(is_remainder, 1.0).otherwise(miss_prob) * F.col(
        "rest_misses"
    )
    return (
        initial_matches.groupBy("kind", "tag")
        .agg(F.product(1 - F.col("confidence")).alias("miss"))
        .withColumns(bounds)
        .filter(min_miss_prob <= F.col("to_beat") + _TIE_TOLERANCE)
        .withColumn("is_open", F.bool_or(is_remainder).over(tag_set_window))
        .filter(is_remainder == F.col("is_open"))
        .select("kind", "tag")
    )


def _select_top_topics(matches: DataFrame, per_page: int) -> DataFrame:
    top_antecedent = F.min_by(
        "because_of", F.struct(-F.col("confidence"), "because_of")
    ).alias("because_of")
    partitioned = matches.select("kind", "tag", "because_of", "confidence").repartition(
        "kind"
    )
    scored = partitioned.groupBy("kind", "tag").agg(
        _noisy_or(F.col("confidence")).alias("score"), top_antecedent
    )
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(F.desc("score"), "tag")
    )
    return scored.withColumn("place", rank).filter(F.col("place") <= per_page)


def _noisy_or(confidence: Column) -> Column:
    # Round so that floating-point error from the multiplication order can't break ties.
    return F.rint((1 - F.product(1 - confidence)) * 1e9) / 1e9
