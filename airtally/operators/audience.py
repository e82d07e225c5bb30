"""Metrics derived from polls of live streams, which ended-stream records do not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    max_by,
    struct,
    unix_micros,
    when,
)

from airtally.config import MIN_DURATION_S, STATUS_INTERVAL_POLLS, TAG_ID, TAG_WORD
from airtally.functions.tags import is_tagged
from airtally.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    seconds_between,
    utc_hour,
)
from airtally.operators.ordering import add_row_numbers
from airtally.operators.relational import total
from airtally.operators.sessions import deduplicate_per_poll
from airtally.workspace import materialize

LATE_THRESHOLD_S = 10 * MINUTE_S

_LISTING_COLUMNS = ["id", "poll_seq", "page_no", "viewer_count"]


def stream_audience(
    sightings: DataFrame, tag_id: str = TAG_ID, word: str = TAG_WORD
) -> DataFrame:
    """Aggregate total and tagged poll counts and viewer statistics per stream."""
    listings = sightings.select(
        *_LISTING_COLUMNS, "user_id", is_tagged(tag_id, word).alias("tagged")
    )
    peak_sort_key = struct("viewer_count", (-col("poll_seq")).alias("countdown"))
    per_stream = (
        deduplicate_per_poll(listings)
        .groupBy("id")
        .agg(
            max_by("user_id", "poll_seq").alias("user_id"),
            count("*").alias("polls_seen"),
            count_if("tagged").alias("tagged_polls"),
            F.max("viewer_count").alias("peak_viewers"),
            (-F.max(peak_sort_key).countdown).alias("peak_poll"),
            avg("viewer_count").alias("mean_viewers"),
            max_by("viewer_count", "poll_seq").alias("last_viewers"),
        )
    )
    has_peak = col("peak_viewers").isNotNull()
    return per_stream.withColumn("peak_poll", when(has_peak, col("peak_poll")))


def game_segments(sightings: DataFrame) -> DataFrame:
    """Split each stream into segments of consecutive sightings with the same game.

    A null game is treated as its own value, and missed polls do not end a segment.
    """
    stream_window = Window.partitionBy("id").orderBy("poll_seq")
    game = struct("game_id")
    return (
        deduplicate_per_poll(sightings.select(*_LISTING_COLUMNS, "game_id"))
        .withColumn("switches", ~lag(game).over(stream_window).eqNullSafe(game))
        .withColumn("segment_no", count_if("switches").over(stream_window).cast("int"))
        .groupBy("id", "segment_no", "game_id")
        .agg(
            F.min("poll_seq").alias("first_poll"),
            F.max("poll_seq").alias("last_poll"),
            count("*").alias("polls_seen"),
            F.max("viewer_count").alias("peak_viewers"),
        )
    )


def hourly_audience(
    sightings: DataFrame, late_threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Aggregate distinct streams, peak viewers per poll and late-arriving rows by hour and game."""
    delay_micros = unix_micros("landed_at") - unix_micros("polled_at")
    listings = sightings.select(
        *_LISTING_COLUMNS,
        "game_id",
        utc_hour("polled_at").alias("hour_start"),
        (delay_micros > late_threshold_s * MICROS_PER_SECOND).alias("late"),
    )
    group_cols = ["hour_start", "game_id"]
    grouping_sets = [[*group_cols, "id"], [*group_cols, "poll_seq"]]
    is_poll_level = col("poll_seq").isNotNull()
    return (
        deduplicate_per_poll(listings)
        .groupingSets(grouping_sets, *group_cols, "id", "poll_seq")
        .agg(total("viewer_count").alias("viewers"), count_if("late").alias("late"))
        .groupBy(*group_cols)
        .agg(
            count("id").alias("streams"),
            F.max(when(is_poll_level, col("viewers"))).alias("peak_viewers"),
            F.sum(when(is_poll_level, col("late"))).alias("late_rows"),
        )
    )


def detect_poll_outages(
    polls: DataFrame, sightings: DataFrame, gap_s: int = MIN_DURATION_S
) -> DataFrame:
    """Find gaps over `gap_s` between polls and count the streams that may have ended in each."""
    numbered_polls = add_row_numbers(polls, "position", ["poll_seq"])
    next_polls = numbered_polls.select(
        (col("position") - 1).alias("position"),
        col("poll_seq").alias("next_poll_seq"),
        col("polled_at").alias("resumed_at"),
    )
    outages = materialize(
        numbered_polls.join(next_polls, "position")
        .withColumn("gap_s", seconds_between("polled_at", "resumed_at"))
        .filter(col("gap_s") > gap_s)
        .select("poll_seq", "next_poll_seq", "polled_at", "gap_s")
    )
    # Safe to collect: there is at most one outage per `gap_s` of recording. Filtering on literals
    # enables predicate pushdown.
    pre_outage_poll_seqs = [row.poll_seq for row in outages.collect()]
    live_counts = (
        sightings.filter(col("poll_seq").isin(pre_outage_poll_seqs))
        .groupBy("poll_seq")
        .agg(count_distinct("id").alias("live_before"))
    )
    last_seen_counts = (
        sightings.groupBy("id")
        .agg(F.max("poll_seq").alias("poll_seq"))
        .groupBy("poll_seq")
        .agg(count("*").alias("never_seen_again"))
    )
    return (
        outages.join(live_counts, "poll_seq", "left")
        .join(last_seen_counts, "poll_seq", "left")
        .fillna(0)
    )


def filter_heartbeat_polls(
    per_poll: DataFrame, interval: int = STATUS_INTERVAL_POLLS
) -> DataFrame:
    """Keep rows for heartbeat polls, whose `poll_seq` is a multiple of `interval` (including 0)."""
    return per_poll.filter(col("poll_seq") % interval == 0)
