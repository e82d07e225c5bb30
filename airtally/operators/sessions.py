"""Sessionization: detect stream starts and ends from the polls that each stream appears in.

Time is measured in `poll_seq`, the count of successful polls, so a collector outage does not end
any stream. A stream seen in poll p has ended once it is absent from polls p+1 to p+`misses`.

Per-stream windows only run after aggregating to at most one row per poll, so their size is
bounded by the number of polls rather than by the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from airtally.config import MISS_LIMIT
from airtally.functions.times import seconds_between, truncate_to_seconds
from airtally.operators.relational import last_per_key, union_by_name
from airtally.schemas import ENDED_AT


def latest_poll_subquery(polls: DataFrame) -> Column:
    """Return the latest `poll_seq` as a scalar subquery, including polls with no tagged stream."""
    return polls.select(F.max("poll_seq")).scalar()


def add_last_seen(sightings: DataFrame) -> DataFrame:
    """Add the poll time as the provisional end time, in case the stream is not seen again."""
    return sightings.withColumn(ENDED_AT, truncate_to_seconds("polled_at"))


def deduplicate_per_poll(
    sightings: DataFrame, order: Sequence[str] = ("page_no",)
) -> DataFrame:
    """Keep the last row by `order` per stream and poll. Pagination drift can cause duplicates."""
    return last_per_key(sightings, ["id", "poll_seq"], order)


def _stride(misses: int) -> Column:
    """Bucket polls into strides too short to contain a gap of `misses` polls between sightings."""
    return floor(col("poll_seq") / (misses + 1))


def find_last_before_gap(
    sightings: DataFrame, misses: int, order: Sequence[str] = ("page_no",)
) -> DataFrame:
    """Return the sightings followed by at least `misses` missed polls, with their `next_poll`.

    Only the last sighting in a stride can qualify, so the others are dropped before any shuffle.
    """
    strides = last_per_key(
        sightings.withColumn("_stride", _stride(misses)),
        ["id", "_stride"],
        ["poll_seq", *order],
        _entered=F.min("poll_seq"),
    )
    next_poll = lead("_entered").over(Window.partitionBy("id").orderBy("_stride"))
    gap = col("next_poll") - col("poll_seq")
    return (
        strides.withColumn("next_poll", next_poll)
        .filter(gap.isNull() | (gap > misses))
        .drop("_stride", "_entered")
    )


def detect_ended_batch(
    sightings: DataFrame,
    latest_poll: Column,
    misses: int = MISS_LIMIT,
    order: Sequence[str] = ("page_no",),
) -> DataFrame:
    """Return the last sighting of each session ended by `latest_poll`, excluding open sessions."""
    last_sightings = find_last_before_gap(sightings, misses, order).withColumnRenamed(
        "poll_seq", "last_poll"
    )
    return add_last_seen(
        last_sightings.filter(col("last_poll") + misses <= latest_poll)
    ).drop("next_poll")


def detect_started(sightings: DataFrame, misses: int = MISS_LIMIT) -> DataFrame:
    """Return the first sighting of each session, with its detection delay in `delay_s`.

    A session starts when a stream is first seen or returns after at least `misses` missed polls.
    """
    sighting = struct(
        "poll_seq", "page_no", "user_id", "title", "polled_at", "started_at"
    )
    strides = sightings.groupBy("id", _stride(misses).alias("stride")).agg(
        F.min(sighting).alias("first"), F.max("poll_seq").alias("left")
    )
    previous_poll = lag("left").over(Window.partitionBy("id").orderBy("stride"))
    gap = col("poll_seq") - col("previous")
    return (
        strides.select("id", "first.*", previous_poll.alias("previous"))
        .filter(gap.isNull() | (gap > misses))
        .withColumn("delay_s", seconds_between("started_at", "polled_at"))
        .select("id", "poll_seq", "user_id", "title", "polled_at", "delay_s")
    )


def session_progress(
    sightings: DataFrame,
    misses: int = MISS_LIMIT,
    open_sessions: DataFrame | None = None,
) -> DataFrame:
    """Compute running session aggregates and `next_poll` for each stream and poll (`last_poll`).

    `open_sessions` holds such rows for the sessions that were open at the start of `sightings`.
    """
    input_cols = [
        "id",
        "poll_seq",
        "page_no",
        "viewer_count",
        "user_id",
        "title",
        "polled_at",
    ]
    updates = add_last_seen(deduplicate_per_poll(sightings.select(*input_cols))).select(
        "id",
        col("poll_seq").alias("last_poll"),
        col("poll_seq").alias("first_poll"),
        lit(1).cast("long").alias("polls_seen"),
        col("viewer_count").alias("peak_viewers"),
        *("user_id", "title", ENDED_AT),
    )
    if open_sessions is not None:
        updates = updates.unionByName(open_sessions.select(*updates.columns))
    stream_window = Window.partitionBy("id").orderBy("last_poll")
    session_window = Window.partitionBy("id", "session_no").orderBy("last_poll")
    lag_lead_cols = {
        "gap": col("last_poll") - lag("last_poll").over(stream_window),
        "next_poll": lead("last_poll").over(stream_window),
    }
    running_aggs = {
        "first_poll": F.min("first_poll").over(session_window),
        "polls_seen": F.sum("polls_seen").over(session_window),
        "peak_viewers": F.max("peak_viewers").over(session_window),
    }
    return (
        updates.withColumns(lag_lead_cols)
        .withColumn("session_no", count_if(col("gap") > misses).over(stream_window))
        .withColumns(running_aggs)
        .drop("gap", "session_no")
    )


def detect_departures(sightings: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the sightings whose stream is missing from the next poll, and when it reappeared."""
    return (
        find_last_before_gap(sightings, misses=1)
        .filter(col("poll_seq") < latest_poll_subquery(polls))
        .withColumnRenamed("next_poll", "returned_poll")
        .withColumn("missed_polls", col("returned_poll") - col("poll_seq") - 1)
    )


def detect_snapshot_departures(older: DataFrame, recent: DataFrame) -> DataFrame:
    """Return the last sighting of each stream in `older` that is absent from `recent`."""
    last_sightings = last_per_key(older, ["id"], ["poll_seq", "page_no"])
    return last_sightings.join(recent.select("id").distinct(), "id", "left_anti")


def first_sighting_per_id(sightings: DataFrame) -> DataFrame:
    """Return each stream's earliest sighting and the `last_poll` in which the stream appears."""
    order = ["poll_seq", "page_no"]
    other_cols = [name for name in sightings.columns if name not in ("id", *order)]
    return (
        sightings.groupBy("id")
        .agg(
            F.min(struct(*order, *other_cols)).alias("first"),
            F.max("poll_seq").alias("last_poll"),
        )
        .select("id", "first.*", "last_poll")
    )


def find_open_streams(
    sightings: DataFrame, polls: DataFrame, misses: int = MISS_LIMIT
) -> DataFrame:
    """Return the streams that have not ended, with their current count of consecutive `misses`."""
    # Use a literal so that the filter is pushed down to the scan, which skips files of older polls.
    latest_poll = lit(polls.agg(F.max("poll_seq")).first()[0]).cast("long")
    recent = sightings.filter(
        col("poll_seq").between(latest_poll - misses + 1, latest_poll)
    )
    open_streams = first_sighting_per_id(recent)
    return open_streams.withColumn("misses", latest_poll - col("last_poll")).drop(
        "last_poll"
    )


def find_singleton_ids(*dfs: DataFrame) -> DataFrame:
    """Return the ids that occur exactly once across all rows of `dfs`."""
    counts = union_by_name(*(df.select("id") for df in dfs)).groupBy("id").count()
    return counts.filter(col("count") == 1).select("id")


def find_singletons_per_poll(
    sightings: DataFrame, polls: DataFrame, misses: int = MISS_LIMIT
) -> DataFrame:
    """For every poll p, compute `find_singleton_ids` of poll p-`misses` and the ids seen since.

    A stream listed on two pages of the older poll is not a singleton, so a collector that compared
    snapshots this way would never record its end.
    """
    seen_poll = col("seen")
    presence = sightings.groupBy("id", col("poll_seq").alias("seen")).agg(
        (F.min("page_no") == F.max("page_no")).alias("on_one_page")
    )
    stream_window = Window.partitionBy("id").orderBy(seen_poll)
    windowed = presence.withColumns(
        {
            "next_seen": lead(seen_poll).over(stream_window),
            "leaving_at": collect_list(seen_poll + misses).over(
                stream_window.rangeBetween(-misses, -1)
            ),
        }
    )
    # A sighting covers the polls until the next sighting, for at most `misses` polls.
    covered_polls = sequence(seen_poll, least(seen_poll + misses, "next_seen") - 1)
    is_older_singleton = col("on_one_page") & ~(
        col("next_seen") <= seen_poll + misses
    ).eqNullSafe(True)
    polls_by_side = create_map(
        *(lit("recent"), array_except(covered_polls, "leaving_at")),
        *(lit("older"), when(is_older_singleton, array(seen_poll + misses))),
    )
    return (
        windowed.select("id", explode(polls_by_side).alias("side", "polls"))
        .select(explode("polls").alias("poll_seq"), "id", "side")
        .join(polls, "poll_seq", "left_semi")
    )


def miss_limit_sensitivity(
    sightings: DataFrame, polls: DataFrame, max_limit: int = 10
) -> DataFrame:
    """For each miss limit, count the detected endings and those where the stream later returned."""
    poll = col("poll_seq")
    next_poll = lead(poll).over(Window.partitionBy("id").orderBy(poll))
    presence = (
        sightings.select("id", poll).distinct().withColumn("next_poll", next_poll)
    )
    elapsed = latest_poll_subquery(polls) - poll
    missed = col("next_poll") - poll - 1
    absences = presence.select(
        when(missed < elapsed, missed).otherwise(elapsed).alias("absence"),
        col("next_poll").isNotNull().alias("returns"),
    )
    limits_reached = sequence(lit(1), least("absence", lit(max_limit)).cast("int"))
    counts = (
        absences.filter(col("absence") >= 1)
        .withColumn("miss_limit", explode(limits_reached))
        .groupBy("miss_limit")
        .agg(count("*").alias("endings"), count_if("returns").alias("premature"))
    )
    miss_limit = col("id").cast("int").alias("miss_limit")
    limits = polls.sparkSession.range(1, max_limit + 1).select(miss_limit)
    filled_counts = limits.join(counts, "miss_limit", "left").fillna(0)
    return filled_counts.withColumn(
        "premature_share", try_divide("premature", "endings")
    )
