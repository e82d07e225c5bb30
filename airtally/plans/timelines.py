"""Time series plans for recorded streams: concurrency, discovery, retention, games and schedules."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airtally.config import OLD_COHORT
from airtally.models.forecast import forecast_hourly_starts
from airtally.models.growth import fit_discovery_curve
from airtally.operators import activity, discovery, series
from airtally.operators.filters import filter_started_between
from airtally.plans.common import load_recorded_streams


def concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tagged streams live in each five-minute bucket of the recording period."""
    return series.concurrent_streams(load_recorded_streams(spark, data_dir))


def concurrent_streams_between(
    spark: SparkSession,
    data_dir: str,
    cohort: str = OLD_COHORT,
    after: datetime = datetime(2024, 1, 10, tzinfo=timezone.utc),
    before: datetime = datetime(2024, 1, 13, tzinfo=timezone.utc),
    step_s: int = 300,
) -> DataFrame:
    """Compute concurrency for a cohort's streams started strictly between `after` and `before`."""
    streams = load_recorded_streams(spark, data_dir, cohort=cohort)
    return series.concurrent_streams(
        filter_started_between(streams, after, before), step_s
    )


def discovery_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broadcaster's first stream start time and the cumulative broadcaster count."""
    return discovery.discovery_over_time(
        load_recorded_streams(spark, data_dir, "user_id")
    )


def discovery_over_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of broadcasters discovered by number of streams recorded."""
    return discovery.discovery_over_streams(
        load_recorded_streams(spark, data_dir, "user_id")
    )


def discovery_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each cohort's discovery curve and extrapolate to twice as many streams."""
    return fit_discovery_curve(
        load_recorded_streams(spark, data_dir, "user_id", cohort=None)
    )


def broadcaster_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of broadcasters using the tag, grouped by week of discovery."""
    return discovery.broadcaster_retention(
        load_recorded_streams(spark, data_dir, "user_id")
    )


def top_games_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten games by tagged airtime."""
    streams = load_recorded_streams(spark, data_dir, "user_id", "game_id", "game_name")
    return activity.top_games_by_day(streams)


def weekly_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tagged airtime and broadcaster count for each of the 168 hours of the week (UTC)."""
    return activity.weekly_airtime(load_recorded_streams(spark, data_dir, "user_id"))


def forecast_hourly_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly tagged stream starts for the last week, alongside the actual counts."""
    return forecast_hourly_starts(load_recorded_streams(spark, data_dir))
