"""Reconciliation of recorded streams with the archives on their broadcasters' channels.

Only tagged streams are recorded, but every broadcast should produce an archive. An archive in the
recording window that matches no recorded stream was therefore broadcast without the tag.
`streams` is a single cohort with one row per id; `videos` has one row per id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
)

from airtally.config import MIN_DURATION_S
from airtally.functions.times import (
    MICROS_PER_SECOND,
    is_at_most_one_day_after,
    seconds_between,
)
from airtally.operators.columns import parse_durations
from airtally.operators.filters import (
    ARCHIVE_TYPE,
    filter_archives,
    filter_min_duration,
)
from airtally.operators.relational import join_lookup
from airtally.schemas import ENDED_AT

NAME_COLUMNS = ["user_login", "user_name"]


def recording_window(streams: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest start times. End times are ignored."""
    return streams.agg(
        F.min("started_at").alias("window_start"),
        F.max("started_at").alias("window_end"),
    )


def _recording_window_subquery(streams: DataFrame) -> Column:
    return (
        recording_window(streams).select(struct("window_start", "window_end")).scalar()
    )


def _is_created_in_window(window: Column) -> Column:
    return col("created_at").between(window.window_start, window.window_end)


def filter_videos_in_window(videos: DataFrame, streams: DataFrame) -> DataFrame:
    """Keep videos created in the recording window (bounds inclusive)."""
    return videos.filter(_is_created_in_window(_recording_window_subquery(streams)))


def filter_archives_in_window(videos: DataFrame, streams: DataFrame) -> DataFrame:
    """Keep archives created in the recording window and add `duration_s`."""
    return parse_durations(filter_archives(filter_videos_in_window(videos, streams)))


def match_videos_to_streams(
    videos: DataFrame, streams: DataFrame, *stream_cols: str
) -> DataFrame:
    """Left join videos to streams on stream id, ignoring owner; add `matched` and `stream_cols`."""
    stream_lookup = streams.select(
        col("id").alias("stream_id"), lit(True).alias("matched"), *stream_cols
    )
    return join_lookup(videos, stream_lookup, "stream_id", "left").fillna(
        {"matched": False}
    )


def broadcaster_tag_share(
    videos: DataFrame, streams: DataFrame, min_duration_s: int = MIN_DURATION_S
) -> DataFrame:
    """Compute each broadcaster's `tag_share`: the fraction of archives matching a recorded stream.

    `stream_number` counts the in-window archives longer than `min_duration_s`, and `matched` those
    with a recorded stream. Any name columns in `videos` come from the earliest such archive.
    """
    eligible_archives = filter_min_duration(
        filter_archives_in_window(videos, streams), min_duration_s
    )
    name_cols = [name for name in NAME_COLUMNS if name in videos.columns]
    counts = (
        match_videos_to_streams(eligible_archives.dropna(subset=["user_id"]), streams)
        .groupBy("user_id")
        .agg(
            F.min(struct("created_at", "id", *name_cols)).alias("earliest"),
            count("*").alias("stream_number"),
            count_if("matched").alias("matched"),
        )
    )
    return counts.select(
        "user_id",
        *(f"earliest.{name}" for name in name_cols),
        (col("matched") / col("stream_number")).alias("tag_share"),
        "stream_number",
        "matched",
    )


def video_funnel(
    videos: DataFrame, streams: DataFrame, min_duration_s: int = MIN_DURATION_S
) -> DataFrame:
    """Return one row with the recording window and the video count after each tag share filter."""
    window = _recording_window_subquery(streams)
    is_archive = col("type") == ARCHIVE_TYPE
    in_window = is_archive & _is_created_in_window(window)
    counts = parse_durations(videos).agg(
        count("*").alias("videos"),
        count_if(is_archive).alias("archives"),
        count_if(in_window).alias("in_window"),
        count_if(in_window & (col("duration_s") > min_duration_s)).alias("long_enough"),
    )
    return counts.withColumn("window", window).select("window.*", *counts.columns)


def archive_coverage(streams: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count each broadcaster's archived streams, and those fetched within a day of ending."""
    first_fetches = (
        filter_archives(snapshots)
        .groupBy(col("stream_id").alias("id"))
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )
    return (
        streams.join(first_fetches, "id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("streams"),
            count("first_fetched_at").alias("archived"),
            count_if(is_at_most_one_day_after("first_fetched_at", ENDED_AT)).alias(
                "caught_in_a_day"
            ),
        )
        .withColumn("coverage", col("archived") / col("streams"))
    )


def end_time_error(streams: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the seconds from each stream's last sighting to its latest archive end time."""
    duration_micros = try_multiply("duration_s", lit(MICROS_PER_SECOND))
    end_time = timestamp_micros(try_add(unix_micros("created_at"), duration_micros))
    # Daily snapshots repeat the same archive, so deduplicate before parsing durations.
    distinct_archives = (
        filter_archives(snapshots)
        .select("stream_id", "created_at", "duration")
        .distinct()
    )
    archive_ends = (
        parse_durations(distinct_archives)
        .groupBy(col("stream_id").alias("id"))
        .agg(F.max(end_time).alias("archive_ended_at"))
    )
    return (
        streams.select("id", "user_id", col(ENDED_AT).alias("last_seen_at"))
        .join(archive_ends, "id")
        .withColumn("error_s", seconds_between("last_seen_at", "archive_ended_at"))
        .dropna(subset=["error_s"])
    )
