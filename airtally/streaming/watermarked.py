"""Stream end detection using watermarks and Spark's state store, for feeds with bounded lateness.

This keeps state only for open streams and never rewrites files, so it is the cheaper option when
data arrives mostly in order. Sightings later than the bound are dropped and a warning is logged.
If lateness cannot be bounded, use `collector.collect_endings`.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    session_window,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from airtally.config import MAX_LATE_POLLS, MISS_LIMIT, Rules
from airtally.functions.tags import is_tagged
from airtally.jobs.reporting import log
from airtally.operators.relational import union_by_name
from airtally.operators.sessions import add_last_seen
from airtally.sources.stored import StoredTable
from airtally.sources.tables import ending_table
from airtally.streaming.runner import start

# The initial watermark is the epoch, so offset event time to keep poll 0 from counting as late.
_CLOCK_OFFSET_S = 1_000_000


def prompt_ending_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return a table with the collector's endings layout. Read-only: Spark's file sink owns it."""
    return replace(ending_table(spark, output_dir), name="prompt_endings")


def detect_ended_streaming(
    sightings: DataFrame,
    polls: DataFrame,
    stream_filter: Column,
    misses: int = MISS_LIMIT,
    late_polls: int = MAX_LATE_POLLS,
) -> DataFrame:
    """Emit each matching stream's last sighting, `misses` + `late_polls` polls after it occurs.

    Event time is the poll sequence number at one second per poll, so an outage closes no sessions.
    Each input has its own watermark and Spark uses the minimum, so the global watermark never
    passes the sightings read so far. Polls and sightings that do not match `stream_filter` get a
    null id and only advance the watermark.
    """
    conf = sightings.sparkSession.conf
    if conf.get("spark.sql.streaming.multipleWatermarkPolicy").lower() != "min":
        raise ValueError("spark.sql.streaming.multipleWatermarkPolicy must be 'min'")
    event_time = timestamp_seconds(col("poll_seq") + _CLOCK_OFFSET_S).alias("clock")
    payload_columns = [
        name for name in sightings.columns if name not in ("id", "poll_seq", "page_no")
    ]
    listings = sightings.select(
        event_time,
        when(stream_filter, col("id")).alias("id"),
        when(stream_filter, struct("poll_seq", "page_no", *payload_columns)).alias(
            "listing"
        ),
    )
    sessions = (
        union_by_name(
            listings.withWatermark("clock", f"{late_polls} seconds"),
            polls.select(event_time).withWatermark("clock", "0 seconds"),
        )
        .groupBy("id", session_window("clock", f"{misses} seconds"))
        .agg(F.max("listing").alias("last"))
    )
    # A filter on the id itself would be pushed down below the watermarks and stall them.
    streams = sessions.filter(col("last").isNotNull()).select("id", "last.*")
    return add_last_seen(streams).withColumnRenamed("poll_seq", "last_poll")


class _LateRowListener(StreamingQueryListener):
    """Logs a warning when the watermark drops rows from query `name`, until it terminates."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self._name and not self._run_id:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        dropped_count = sum(
            op.numRowsDroppedByWatermark for op in event.progress.stateOperators
        )
        if dropped_count and event.progress.runId == self._run_id:
            log.warning(
                "%s: %d rows came too late; run a backfill", self._name, dropped_count
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._spark.streams.removeListener(self)


def sink_ended_streaming(
    ended_df: DataFrame, output_dir: str, cohort: str, every: str | None = None
) -> StreamingQuery:
    """Append ended streams exactly once to a table partitioned by cohort and day."""
    spark = ended_df.sparkSession
    table = prompt_ending_table(spark, output_dir)
    spark.streams.addListener(_LateRowListener(spark, table.location.path))
    output_df = table.conformed(ended_df.withColumn("cohort", lit(cohort)))
    writer = output_df.writeStream.queryName(table.location.path).partitionBy(
        *table.partition_by
    )
    return start(
        writer.format("parquet").option("path", table.location.path), table, every
    )


def follow_endings(
    sightings: DataFrame,
    polls: DataFrame,
    output_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
    late_polls: int = MAX_LATE_POLLS,
) -> StreamingQuery:
    """Record the ends of tagged streams from sightings that are at most `late_polls` polls late."""
    tag_filter = is_tagged(rules.tag_id, rules.word)
    ended_df = detect_ended_streaming(
        sightings, polls, tag_filter, rules.miss_limit, late_polls
    )
    return sink_ended_streaming(ended_df, output_dir, rules.cohort, every)
