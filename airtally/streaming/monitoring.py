"""Streaming jobs that monitor the collector: poll heartbeats and hourly audience metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pmod, when
from pyspark.sql.streaming import StreamingQuery

from airtally.config import Rules
from airtally.functions.tags import is_tagged
from airtally.functions.times import epoch_hour, utc_date
from airtally.operators.audience import hourly_audience, filter_heartbeat_polls
from airtally.operators.filters import filter_tagged
from airtally.operators.relational import union_by_name
from airtally.schemas import DATE, LONG, TIMESTAMP, struct
from airtally.sources.stored import StoredTable
from airtally.streaming.journal import TICK, Journal, Ticks
from airtally.streaming.runner import (
    POLLS_PER_PARTITION,
    start_incremental_refresh,
    start_foreach_batch,
    get_affected_partitions,
    get_state_folder,
)

HOURS_PER_PARTITION = 12


def status_table(spark: SparkSession, output_dir: str) -> StoredTable:
    schema = struct(poll_seq=LONG, polled_at=TIMESTAMP, pages=LONG, tagged=LONG)
    return StoredTable(spark, output_dir, "poll_status", schema)


def audience_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the audience table, partitioned by hour since nearly every poll updates its hour."""
    audience_schema = struct(
        hour_start=TIMESTAMP, game_id=LONG, streams=LONG, peak_viewers=LONG
    )
    return StoredTable(
        spark,
        output_dir,
        "hourly_audience",
        struct(audience_schema, late_rows=LONG, day=DATE, hour=LONG),
        partition_by=("day", "hour"),
        defaults=_day_and_hour_columns("hour_start"),
        salts=1,
    )


def _day_and_hour_columns(timestamp_col: str) -> dict[str, Column]:
    return {"day": utc_date(timestamp_col), "hour": pmod(epoch_hour(timestamp_col), 24)}


def report_poll_status(
    sightings: DataFrame,
    polls: DataFrame,
    output_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Record page and tagged listing counts as a heartbeat every `rules.status_every` polls."""
    tagged_id = when(is_tagged(rules.tag_id, rules.word), col("id")).alias("tagged_id")
    events = union_by_name(polls, sightings.select("poll_seq", "page_no", tagged_id))
    heartbeats = filter_heartbeat_polls(events, rules.status_every).withColumn(
        TICK, col("poll_seq")
    )
    table = status_table(polls.sparkSession, output_dir)
    return start_incremental_refresh(
        heartbeats, _compute_poll_statuses, table, col("poll_seq"), every
    )


def _compute_poll_statuses(events: DataFrame) -> DataFrame:
    """Return one row per poll whose poll record (the only row with `polled_at`) has arrived."""
    per_page = events.groupBy("poll_seq", "page_no").agg(
        F.max("polled_at").alias("polled_at"),
        count_distinct("tagged_id").alias("tagged"),
    )
    per_poll = per_page.groupBy("poll_seq").agg(
        F.max("polled_at").alias("polled_at"),
        count("page_no").alias("pages"),
        F.sum("tagged").alias("tagged"),
    )
    return per_poll.dropna(subset=["polled_at"])


def track_hourly_audience(
    sightings: DataFrame,
    output_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain tagged stream counts and audience per hour and game, including late pages.

    A poll's timestamps can span two hours, and a late row can move a stream from one to the other.
    Rows are therefore journaled by poll, and a second journal maps each hour to its polls.
    """
    tagged = filter_tagged(sightings, rules.tag_id, rules.word).select(
        *(
            "id",
            "poll_seq",
            "page_no",
            "game_id",
            "viewer_count",
            "polled_at",
            "landed_at",
        ),
        col("poll_seq").alias(TICK),
    )
    table = audience_table(sightings.sparkSession, output_dir)
    poll_journal = Journal(
        get_state_folder(table) / "journal", tagged.schema, POLLS_PER_PARTITION
    )
    hour_schema = struct(poll_seq=LONG, **{TICK: LONG})
    hour_journal = Journal(
        get_state_folder(table) / "hours", hour_schema, HOURS_PER_PARTITION
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not (batch_ticks := poll_journal.append(batch_df)):
            return
        changed_df = poll_journal.read(batch_ticks)
        hour = epoch_hour("polled_at").alias(TICK)
        affected_hours = hour_journal.append(
            changed_df.select("poll_seq", hour).distinct()
        )
        polls = hour_journal.read(affected_hours).distinct().collect()
        audience = hourly_audience(
            poll_journal.read(Ticks.covering((poll, poll) for (poll,) in polls))
        )
        predicate = affected_hours.contains(epoch_hour("hour_start"))
        partitions = get_affected_partitions(
            table, changed_df, *_day_and_hour_columns("polled_at").values()
        )
        table.replace_where(predicate, audience.filter(predicate), partitions)

    return start_foreach_batch(tagged, process_batch, table, every)
