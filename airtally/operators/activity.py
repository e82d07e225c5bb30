"""Streaming activity metrics for tagged broadcasters. `streams` has one row per stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    unix_seconds,
    when,
)

from airtally.config import TAG_ID, TAG_WORD
from airtally.functions.tags import has_tag_id, has_tag_word
from airtally.functions.times import DAY_S, HOUR_S, WEEK_S, seconds_between, utc_date
from airtally.operators.relational import last_per_key, top_k_per_group, total
from airtally.schemas import ENDED_AT

HOURS_PER_WEEK = WEEK_S // HOUR_S
# The Unix epoch began on a Thursday.
FIRST_MONDAY_S = 4 * DAY_S


def stream_length() -> Column:
    """Return seconds from start to last sighting; null if the end is null or before the start."""
    length = seconds_between("started_at", ENDED_AT)
    return when(length >= 0, length)


def top_games_by_day(streams: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` games by airtime per day, attributing each stream to its start date."""
    group_cols = ["start_day", "game_id"]
    order_cols = ["started_at", "id"]
    game_streams = streams.dropna(subset=["game_id"]).select(
        utc_date("started_at").alias("start_day"),
        stream_length().alias("length_s"),
        *("game_id", "game_name", "user_id", *order_cols),
    )
    per_broadcaster = last_per_key(
        game_streams,
        [*group_cols, "user_id"],
        order_cols,
        own_airtime_s=total("length_s"),
        own_streams=count("*"),
    )
    per_game = last_per_key(
        per_broadcaster,
        group_cols,
        order_cols,
        airtime_s=F.sum("own_airtime_s"),
        streams=F.sum("own_streams"),
        broadcasters=count("*"),
    )
    return top_k_per_group(
        per_game, ["start_day"], [desc("airtime_s"), "game_id"], k
    ).select(
        "start_day",
        "place",
        "game_id",
        "game_name",
        "airtime_s",
        "streams",
        "broadcasters",
    )


def weekly_airtime(streams: DataFrame) -> DataFrame:
    """Aggregate airtime and broadcasters by hour of the week, splitting streams across hours.

    A stream's airtime in each hour is the difference of two closed-form cumulative totals, so even
    a stream that runs for months explodes to at most one row per hour of the week.
    """
    start = unix_seconds("started_at") - FIRST_MONDAY_S
    end = unix_seconds(ENDED_AT) - FIRST_MONDAY_S
    first_hour = floor(start / HOUR_S)
    last_hour = least(floor((end - 1) / HOUR_S), first_hour + HOURS_PER_WEEK - 1)
    slot = col("slot")

    def cumulative_slot_seconds(time: Column) -> Column:
        elapsed = time - slot * HOUR_S
        partial_week_seconds = least(pmod(elapsed, WEEK_S), lit(HOUR_S))
        return floor(elapsed / WEEK_S) * HOUR_S + partial_week_seconds

    airtime_per_slot = (
        streams.filter(end > start)
        .withColumn("hour", explode(sequence(first_hour, last_hour)))
        .withColumn("slot", pmod("hour", HOURS_PER_WEEK))
        .groupBy(slot)
        .agg(
            F.sum(cumulative_slot_seconds(end) - cumulative_slot_seconds(start)).alias(
                "airtime_s"
            ),
            count_distinct("user_id").alias("broadcasters"),
        )
    )
    all_slots = streams.sparkSession.range(HOURS_PER_WEEK).toDF("slot")
    filled = all_slots.join(airtime_per_slot, "slot", "left").fillna(0)
    return filled.select(
        (floor(slot / 24) + 1).cast("int").alias("weekday_no"),
        (slot % 24).cast("int").alias("hour_no"),
        "airtime_s",
        "broadcasters",
    )


def compare_cohorts(
    streams: DataFrame, tag_id: str = TAG_ID, word: str = TAG_WORD
) -> DataFrame:
    """Aggregate counts, median length, viewers and mature share by cohort and selection rule."""
    matches_id = has_tag_id(tag_id=tag_id)
    matches_word = has_tag_word(word=word)
    rule = (
        when(matches_id & matches_word, "both")
        .when(matches_id, "id")
        .when(matches_word, "word")
    )
    group_cols = ["cohort", "selected_by"]
    enriched = streams.withColumns(
        {"selected_by": rule.otherwise("neither"), "length_s": stream_length()}
    )
    # Compute the exact median from a frequency table of lengths. Its size is bounded by the
    # longest stream's length in seconds, regardless of the number of streams.
    medians = (
        enriched.groupBy(*group_cols, "length_s")
        .count()
        .groupBy(*group_cols)
        .agg(percentile("length_s", 0.5, col("count")).alias("median_length_s"))
    )
    metrics = enriched.groupBy(*group_cols).agg(
        count("*").alias("streams"),
        count_distinct("user_id").alias("broadcasters"),
        avg("viewer_count").alias("mean_viewers"),
        avg(col("is_mature").cast("int")).alias("mature_share"),
    )
    return metrics.join(medians, group_cols).select(
        *group_cols,
        "streams",
        "broadcasters",
        "median_length_s",
        "mean_viewers",
        "mature_share",
    )
