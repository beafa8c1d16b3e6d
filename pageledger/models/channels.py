"""Predict a page's channel from its URL tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions import urls
from pageledger.functions.tags import CHANNEL_PREFIX, tags_starting_with
from pageledger.models.holdout import is_train, assign_split
from pageledger.plans.lookups import Lookup
from pageledger.plans.scratch import materialize, materialize_with_metrics
from pageledger.plans.sizing import estimate_num_tasks
from pageledger.plans.url_keys import aggregate_per_url

SMOOTHING = 0.3
# A sentinel token that never occurs in a URL. It is added to every page to join it with every channel's prior.
_PRIOR_TOKEN = ""
# Approximate memory per (page, channel) score during aggregation and ranking.
_SCORE_BYTES = 160


def predict_channels(page_days: DataFrame) -> DataFrame:
    """Return each url's ``actual`` channel, the channel ``predicted`` by naive Bayes, and the model's ``confidence``.

    The actual channel comes from the latest page-day; pages with multiple channels on that day are excluded.
    Predictions are null if there is no training data. The model is a table of weights per word and channel
    that is joined to the pages, so the vocabulary size is unlimited.
    """
    latest_channels = tags_starting_with(CHANNEL_PREFIX, F.max_by("tags", "date"))
    url_channels = aggregate_per_url(page_days, latest_channels.alias("channels"))
    labelled = url_channels.filter(F.size("channels") <= 1).select(
        "url", F.get("channels", 0).alias("actual")
    )
    columns = {
        "subset": assign_split("actual"),
        "words": urls.tokenize_url(),
        "page": F.monotonically_increasing_id(),
    }
    pages, metrics = materialize_with_metrics(
        labelled.withColumns(columns), pages=F.count("*")
    )
    channels, weights = _fit_naive_bayes(pages.filter(is_train()))
    num_partitions = estimate_num_tasks(
        pages.sparkSession, metrics["pages"] * channels.count * _SCORE_BYTES
    )

    page_window = Window.partitionBy("page")
    # Round the scores so that floating-point summation order cannot break ties.
    score = (
        F.rint(
            (F.col("weight") - F.sum("known").over(page_window) * F.col("word_cost"))
            * 1e9
        )
        / 1e9
    )
    predictions = (
        _join_model_terms(
            pages.select("page", "words"), Lookup.of(weights), num_partitions
        )
        .groupBy("page", "label")
        .agg(*[F.sum(name).alias(name) for name in ("weight", "known", "word_cost")])
        .withColumn("score", score)
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(page_window)))
        .withColumn("confidence", 1 / F.sum("odds").over(page_window))
        .filter(F.col("odds") == 1)
        .join(channels.join_side, "label")
        .groupBy("page")
        .agg(
            F.min("actual").alias("predicted"), F.min("confidence").alias("confidence")
        )
    )
    return pages.join(predictions, "page", "left").select(
        "url", "subset", "actual", "predicted", "confidence"
    )


def _join_model_terms(
    pages: DataFrame, weights: Lookup, num_partitions: int
) -> DataFrame:
    """Join each page's words to the model weights, with the result split by ``page`` into ``num_partitions``.

    Each word fans out to one row per channel it occurs in. The fan-out is deferred until after the last shuffle:
    a model that is too large to broadcast is shuffled as one array per word.
    """
    word = F.explode(F.array_append("words", _PRIOR_TOKEN)).alias("word")
    if weights.is_small:
        return (
            pages.repartition(num_partitions, "page")
            .select("page", word)
            .join(weights.join_side, "word")
        )
    terms = F.collect_list(F.struct(*weights.rows.drop("word").columns)).alias("terms")
    matched = pages.select("page", word).join(
        materialize(weights.rows.groupBy("word").agg(terms)), "word"
    )
    return (
        matched.select("page", "terms")
        .repartition(num_partitions, "page")
        .select("page", F.inline("terms"))
    )


def _fit_naive_bayes(train_pages: DataFrame) -> tuple[Lookup, DataFrame]:
    """Return a lookup of each channel's numeric ``label``, and the log-likelihood terms per ``word`` and label.

    Each in-vocabulary word subtracts the channel's ``word_cost``, the penalty for a word unseen in that channel.
    ``weight`` corrects for this where the pair was observed, so the table stays sparse. ``known`` is 1 on exactly
    one row per word.
    """
    channels = Lookup.of(
        train_pages.groupBy("actual")
        .count()
        .withColumn("label", F.monotonically_increasing_id())
    )
    counts = (
        train_pages.select("actual", F.explode("words").alias("word"))
        .groupBy("actual", "word")
        .count()
    )
    is_first = F.col("actual") == F.min("actual").over(Window.partitionBy("word"))
    counts, metrics = materialize_with_metrics(
        counts.withColumn("known", is_first.cast("int")), words=F.sum("known")
    )

    weights = counts.join(
        channels.select("actual", "label").join_side, "actual"
    ).select(
        "word",
        "label",
        F.log1p(F.col("count") / SMOOTHING).alias("weight"),
        "known",
        F.lit(0.0).alias("word_cost"),
    )
    totals = channels.rows.join(
        counts.groupBy("actual").agg(F.sum("count").alias("uses")), "actual", "left"
    )
    word_cost = F.log(F.zeroifnull("uses") / SMOOTHING + (metrics["words"] or 1))
    return channels, weights.union(
        totals.select(F.lit(_PRIOR_TOKEN), "label", F.log("count"), F.lit(0), word_cost)
    )
