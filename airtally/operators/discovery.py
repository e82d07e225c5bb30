"""Broadcaster discovery rate and retention metrics. `streams` has one row per stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from airtally.functions.times import utc_week
from airtally.operators.ordering import add_row_numbers, add_running_totals


def _filter_valid_streams(streams: DataFrame) -> DataFrame:
    """Drop malformed records with a null `user_id` or `started_at`."""
    return streams.dropna(subset=["user_id", "started_at"])


def get_first_seen(streams: DataFrame) -> DataFrame:
    return (
        _filter_valid_streams(streams)
        .groupBy("user_id")
        .agg(F.min("started_at").alias("first_started_at"))
    )


def discovery_over_time(streams: DataFrame) -> DataFrame:
    """Return each broadcaster's first start time and the running `discovered` count, from 1."""
    return add_row_numbers(
        get_first_seen(streams), "discovered", ["first_started_at", "user_id"], start=1
    )


def discovery_curve(streams: DataFrame) -> DataFrame:
    """Compute running stream and broadcaster counts within each cohort, ordered by start time."""
    first_streams = (
        _filter_valid_streams(streams)
        .groupBy("cohort", "user_id")
        .agg(F.min(struct("started_at", "id")).alias("debut"))
        .select("cohort", "debut.id", lit(True).alias("is_debut"))
    )
    flagged_streams = (
        streams.select("cohort", "id", "user_id", "started_at")
        .join(first_streams, ["cohort", "id"], "left")
        .fillna({"is_debut": False})
    )
    return add_running_totals(
        flagged_streams,
        within=["cohort"],
        order=[asc_nulls_last("started_at"), "id"],
        streams=lit(1),
        broadcasters=col("is_debut").cast("int"),
    )


def discovery_over_streams(streams: DataFrame) -> DataFrame:
    """Rank each broadcaster's first stream among all streams and among first streams, from 0."""
    first_streams = discovery_curve(streams).filter("is_debut")
    return first_streams.select(
        "user_id",
        col("id").alias("first_stream_id"),
        (col("streams") - 1).alias("stream_no"),
        (col("broadcasters") - 1).alias("discovery_no"),
    )


def broadcaster_retention(streams: DataFrame) -> DataFrame:
    """Compute weekly retention of broadcasters, grouped by the week they were first seen."""
    active_weeks = streams.select(
        "user_id", utc_week("started_at").alias("week")
    ).distinct()
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    active_counts = (
        active_weeks.withColumn("first_week", first_week)
        .groupBy("first_week", "week")
        .agg(count("*").alias("active"))
    )
    week_range = sequence("first_week", "last_week", expr("INTERVAL 7 DAYS"))
    week_spine = (
        get_first_seen(streams)
        .groupBy(utc_week("first_started_at").alias("first_week"))
        .agg(count("*").alias("discovered"))
        .withColumn("last_week", streams.select(utc_week(F.max("started_at"))).scalar())
        .withColumn("week", explode(week_range))
    )
    filled = week_spine.join(active_counts, ["first_week", "week"], "left").fillna(
        {"active": 0}
    )
    return filled.select(
        "first_week",
        (datediff("week", "first_week") / 7).cast("int").alias("weeks_later"),
        "discovered",
        "active",
        (col("active") / col("discovered")).alias("retention"),
    )
