"""Forecast of hourly stream starts, backtested on the last seven complete days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    least,
    lit,
    pmod,
    timestamp_seconds,
    when,
)

from airtally.functions.times import HOUR_S, epoch_day, epoch_hour
from airtally.operators.series import explode_slots

TEST_DAYS = 7
# Pseudo-count, in streams, that shrinks each weekday factor towards 1.
PRIOR_STREAMS = 20


def forecast_hourly_starts(streams: DataFrame) -> DataFrame:
    """Return `actual`, `baseline` and `forecast` stream starts for each hour of the test period.

    The test period is the `TEST_DAYS` complete days before the latest stream start. The baseline is
    the training mean for the same hour of day, and the forecast scales it by a weekday factor. These
    31 parameters are far less noisy than a separate mean for each of the week's 168 hours.
    """
    hour = col("hour")
    actual = col("actual")
    test_from = col("test_from")
    hourly_counts = (
        streams.groupBy(epoch_hour("started_at")).count().toDF("hour", "actual")
    )
    split_bounds = streams.agg(
        epoch_hour(F.min("started_at")).alias("train_from"),
        ((epoch_day(F.max("started_at")) - TEST_DAYS) * 24).alias("test_from"),
    )
    first_hour = least("train_from", test_from)
    hourly_series = (
        explode_slots(split_bounds, test_from + TEST_DAYS * 24 - 1 - first_hour)
        .withColumn("hour", first_hour + col("slot"))
        .join(hourly_counts, "hour", "left")
        .fillna({"actual": 0})
    )
    hour_of_day_window = Window.partitionBy(pmod(hour, 24))
    weekday_window = Window.partitionBy(pmod(floor(hour / 24), 7))

    def mask_test_period(value: Column) -> Column:
        return when(hour < test_from, value)

    def smoothed_weekday_sum(value: Column) -> Column:
        return (
            coalesce(F.sum(mask_test_period(value)).over(weekday_window), lit(0))
            + PRIOR_STREAMS
        )

    baseline = col("baseline")
    return (
        hourly_series.withColumn(
            "baseline", avg(mask_test_period(actual)).over(hour_of_day_window)
        )
        .fillna({"baseline": 0.0})
        .withColumn(
            "forecast",
            baseline * smoothed_weekday_sum(actual) / smoothed_weekday_sum(baseline),
        )
        .filter(hour >= test_from)
        .withColumn("hour_start", timestamp_seconds(hour * HOUR_S))
        .select("hour_start", actual, baseline, "forecast")
    )
