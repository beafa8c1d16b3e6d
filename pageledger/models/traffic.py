"""Traffic models: impression forecasts per channel and traffic decay per tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions.dates import Day, date_literal
from pageledger.functions.tags import CHANNEL_PREFIX, tag_set
from pageledger.operators.impressions import daily_impressions
from pageledger.plans.url_keys import url_window, with_url_hash

_SATURDAY = 5


def forecast_channels(
    page_days: DataFrame, start_date: Day, horizon_days: int = 7, history_days: int = 35
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` impressions over the horizon for channels seen before ``start_date``.

    Channel traffic varies most between weekdays and weekends, and individual pages cause one-off spikes,
    so the forecast is the historical median for the same day type, floored at 0. ``baseline`` is the
    historical mean. Neither uses data from ``start_date`` onward.
    """
    if horizon_days < 1 or history_days < 7:
        raise ValueError("a forecast needs at least a day ahead and a week of history")
    start = date_literal(start_date)
    end = F.date_add(start, horizon_days - 1)
    impressions_by_date = F.map_from_entries(
        F.collect_list(F.struct("date", "impressions"))
    )
    series = (
        daily_impressions(page_days.filter(F.col("date") <= end))
        .filter(F.col("tag").startswith(CHANNEL_PREFIX))
        .groupBy(F.col("tag").alias("channel"))
        .agg(F.min("date").alias("since"), impressions_by_date.alias("by_day"))
        .filter(F.col("since") < start)
        .withColumn("date", F.explode(F.sequence(F.date_sub(start, history_days), end)))
        .select(
            "channel",
            "date",
            F.coalesce(F.col("by_day")[F.col("date")], F.lit(0.0)).alias("actual"),
        )
    )
    historical_actual = F.when(F.col("date") < start, F.col("actual"))
    day_type_window = Window.partitionBy("channel", F.weekday("date") >= _SATURDAY)
    return (
        series.withColumn(
            "baseline", F.avg(historical_actual).over(Window.partitionBy("channel"))
        )
        .withColumn(
            "forecast",
            F.greatest(F.median(historical_actual).over(day_type_window), F.lit(0.0)),
        )
        .filter(F.col("date") >= start)
    )


def fit_decay(page_days: DataFrame, min_points: int = 30) -> DataFrame:
    """Fit a power law of impressions against page age per tag, returning the day-0 value and day-7 retention."""
    # Each url has one row per date, so the number of dates bounds the window partition size.
    age = F.datediff("date", F.min("date").over(url_window()))
    points = (
        with_url_hash(page_days)
        .select("pi", "tags", age.alias("age"))
        .filter(F.col("pi") > 0)
        .select("tags", F.log1p("age").alias("x"), F.log("pi").alias("y"))
        .withColumn("tag", F.explode(tag_set()))
    )
    return (
        points.groupBy("tag")
        .agg(
            F.count("*").alias("points"),
            F.exp(F.regr_intercept("y", "x")).alias("first_day"),
            F.pow(F.lit(1.0 + 7), F.regr_slope("y", "x")).alias("week_retention"),
            (F.min("x") < F.max("x")).alias("ages_differ"),
        )
        .filter((F.col("points") >= min_points) & F.col("ages_differ"))
        .drop("ages_differ")
    )
