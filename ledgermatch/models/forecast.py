"""Forecast daily transfer volume per gateway.

Transfers are aggregated to daily counts in a single scan. All later steps use one row per gateway and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofweek,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    median,
    sequence,
    sqrt,
    try_divide,
    when,
)

from ledgermatch.functions.clock import truncate_to_day
from ledgermatch.functions.columns import or_zero
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize

# Exponential decay factor: the weight of each week of history relative to the following week.
_WEEKLY_DECAY = 0.9

# Treat the last week as a level shift rather than noise if its residual exceeds this many standard deviations.
_LEVEL_SHIFT_SIGMAS = 4


def daily_counts(
    headers: DataFrame, gateways: DataFrame, first_day: date, n_days: int
) -> DataFrame:
    """Count transfers (``n``) per gateway and ``day``, zero-filled from its first day to the end of the forecast."""
    counts = headers.dropna(subset="created_at").groupBy(
        "gateway_id", truncate_to_day("created_at").alias("day")
    )
    counts = materialize(counts.agg(count("*").alias("n")))
    first_seen = gateways.join(
        counts.groupBy("gateway_id").agg(F.min("day").alias("opened")),
        "gateway_id",
        "left",
    )
    days = sequence(
        least("opened", lit(first_day - timedelta(7))),
        lit(first_day + timedelta(n_days - 1)),
    )
    date_spine = first_seen.select("gateway_id", explode(days).alias("day"))
    return date_spine.join(counts, ["gateway_id", "day"], "left").withColumn(
        "n", or_zero("n")
    )


def estimate_daily_growth(history: DataFrame, lag: int = 28) -> float:
    """Estimate daily log growth of total volume from the median change between same weekdays ``lag`` days apart."""
    totals = history.groupBy("day").agg(F.sum("n").alias("n")).filter("n > 0")
    pairs = totals.join(
        totals.select(date_add("day", lag).alias("day"), col("n").alias("n_before")),
        "day",
    )
    return pairs.agg(or_zero(median(log(col("n") / col("n_before"))) / lag)).first()[0]


def weighted_median(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``typical`` per group: the lowest ``level`` whose cumulative ``weight`` reaches half the total."""
    window = Window.partitionBy(*keys)
    reaches_half = 2 * F.sum("weight").over(window.orderBy("level")) >= F.sum(
        "weight"
    ).over(window)
    return (
        df.withColumn("reached", reaches_half)
        .filter("reached")
        .groupBy(*keys)
        .agg(F.min("level").alias("typical"))
    )


def forecast_counts(counts: DataFrame, first_day: date) -> DataFrame:
    """Forecast daily counts from ``first_day`` onward using the preceding history.

    Historical counts are detrended with the overall growth rate. The forecast for each gateway and weekday uses their
    recency-weighted median, which is robust to paydays and outages. If the last week shows a significant level shift,
    the forecast is rescaled to the new level.
    """
    offset = datediff("day", lit(first_day))
    is_history = col("day") < first_day
    log_trend = offset * estimate_daily_growth(counts.filter(is_history))
    days = counts.withColumn("weekday", dayofweek("day"))
    history = days.filter(is_history).withColumns(
        {
            "level": or_zero(exp(log("n") - log_trend)),
            "weight": F.pow(_WEEKLY_DECAY, -offset / 7),
        }
    )
    fitted = days.join(
        weighted_median(history, ["gateway_id", "weekday"]), ["gateway_id", "weekday"]
    )
    fitted = fitted.withColumn("expected", col("typical") * exp(log_trend))

    def sum_last_week(column: str, *keys: str) -> Column:
        return F.sum(when(offset.between(-7, -1), col(column))).over(
            Window.partitionBy("gateway_id", *keys)
        )

    actual = sum_last_week("n")
    expected = sum_last_week("expected")
    is_noise = (
        F.abs(actual - expected)
        <= sqrt(greatest(actual, expected)) * _LEVEL_SHIFT_SIGMAS
    )
    rescaled = coalesce(
        col("expected") * try_divide(actual, expected), sum_last_week("n", "weekday")
    )
    return fitted.select(
        "gateway_id",
        col("day").alias("forecast_day"),
        col("n").alias("n_actual"),
        sum_last_week("n", "weekday").alias("n_baseline"),
        when(is_noise, col("expected")).otherwise(rescaled).alias("forecast"),
    ).filter(col("forecast_day") >= first_day)


def gateway_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 11, 17),
    n_days: int = 14,
) -> DataFrame:
    """Forecast daily transfers per gateway for ``n_days``, alongside actual counts and a last-week baseline."""
    books = Books(spark, data_dir)
    return forecast_counts(
        daily_counts(books.headers, books.gateways, first_day, n_days), first_day
    )
