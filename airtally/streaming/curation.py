"""Streaming updates to the curated tables: streams, broadcasters and stream-to-archive links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, pmod, unix_date
from pyspark.sql.streaming import StreamingQuery

from airtally.config import Rules
from airtally.functions.times import is_at_most_one_day_after, epoch_day, utc_date
from airtally.operators.curation import dedup_streams
from airtally.operators.filters import filter_archives, filter_tagged
from airtally.operators.relational import join_lookup, union_by_name
from airtally.schemas import DATE, ENDED_AT, INT, LONG, STRING, TIMESTAMP, struct
from airtally.sources.stored import StoredTable, VersionedTable, replace_if_greater
from airtally.sources.tables import curated_stream_table
from airtally.streaming.id_ranges import IdRangeIndex
from airtally.streaming.journal import TICK
from airtally.streaming.runner import (
    start_incremental_refresh,
    start_foreach_batch,
    get_affected_partitions,
)
from airtally.workspace import materialize

DAYS_PER_PARTITION = 7
REGISTRY_BUCKETS = 16

_LISTING = struct(
    poll_seq=LONG, page_no=INT, id=LONG, user_login=STRING, user_name=STRING
)


def registry_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """One row per broadcaster ever seen with the tag. `version` is the batch ID that wrote it."""
    schema = struct(
        user_id=LONG,
        user_login=STRING,
        user_name=STRING,
        first_seen_at=TIMESTAMP,
        last_seen_at=TIMESTAMP,
        streams=LONG,
        last_listing=_LISTING,
        version=LONG,
        bucket=INT,
    )
    return VersionedTable(
        spark,
        output_dir,
        "broadcasters",
        schema,
        key=("user_id",),
        partition_by=("bucket",),
        sort_by=("user_id",),
        defaults={"bucket": pmod(F.hash("user_id"), REGISTRY_BUCKETS)},
        salts=1,
    )


def archive_link_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """One row per stream ending and matching archive video fetched within 24 hours."""
    schema = struct(
        cohort=STRING,
        stream_id=LONG,
        _custom_ended_at=TIMESTAMP,
        video_id=LONG,
        user_id=LONG,
        end_day=DATE,
    )
    return StoredTable(
        spark, output_dir, "archive_links", schema, partition_by=("end_day",)
    )


def curate_streams(
    ended: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert ended streams into the curated table. Only a later end time replaces a row."""
    table = curated_stream_table(ended.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize(dedup_streams(batch_df))
        id_index = IdRangeIndex(table)
        table.merge(
            updates_df,
            replace_if_greater([ENDED_AT]),
            id_index.partitions_for(updates_df),
        )
        id_index.refresh()

    return start_foreach_batch(ended, process_batch, table, every)


def register_broadcasters(
    sightings: DataFrame,
    output_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a registry of tagged broadcasters, with an exact count of their streams.

    The state store has one key per stream, which avoids large ID sets for very active accounts.
    A stream is counted in the first batch that contains it. There is no watermark, since an
    arbitrarily late row can change `first_seen_at`. Each batch appends the rows it changes, and a
    replay is idempotent because it skips rows that already have its batch ID.
    """
    tagged_df = filter_tagged(sightings, rules.tag_id, rules.word)
    activity_df = tagged_df.select(
        "user_id",
        F.struct(*_LISTING.names).alias("last_listing"),
        col("polled_at").alias("first_seen_at"),
        col("polled_at").alias("last_seen_at"),
    )
    new_streams_df = (
        tagged_df.select("user_id", "id").dropDuplicates().withColumn("streams", lit(1))
    )
    table = registry_table(sightings.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.take_over()
        updates_df = materialize(_aggregate_by_broadcaster(batch_df))
        existing_df = table.read(
            get_affected_partitions(table, updates_df, table.defaults["bucket"])
        )
        partials_df = union_by_name(
            updates_df, existing_df.join(updates_df, "user_id", "left_semi")
        )
        totals_df = _aggregate_by_broadcaster(
            partials_df, F.max("version").alias("version")
        )
        changed_df = totals_df.filter(~col("version").eqNullSafe(batch_id))
        table.upsert(changed_df.withColumn("version", lit(batch_id)))

    return start_foreach_batch(
        union_by_name(activity_df, new_streams_df), process_batch, table, every
    )


def _aggregate_by_broadcaster(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Combine partial aggregates into one row per broadcaster."""
    last_listing = F.max("last_listing")
    return partials_df.groupBy("user_id").agg(
        last_listing.user_login.alias("user_login"),
        last_listing.user_name.alias("user_name"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("streams").alias("streams"),
        last_listing.alias("last_listing"),
        *extra_aggs,
    )


def link_archives(
    ended: DataFrame, snapshots: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Link ended streams to the archives fetched within 24 hours. Either may arrive first."""
    endings_df = ended.filter(col(ENDED_AT).isNotNull()).select(
        "cohort",
        col("id").alias("stream_id"),
        ENDED_AT,
        "user_id",
        epoch_day(ENDED_AT).alias(TICK),
    )
    fetches_df = filter_archives(snapshots.filter(col("stream_id").isNotNull())).select(
        "stream_id",
        col("id").alias("video_id"),
        "fetched_at",
        epoch_day("fetched_at").alias(TICK),
    )
    return start_incremental_refresh(
        union_by_name(endings_df, fetches_df),
        _links,
        archive_link_table(ended.sparkSession, output_dir),
        unix_date("end_day"),
        every,
        filed_under=[utc_date(ENDED_AT)],
        ticks_per_folder=DAYS_PER_PARTITION,
        looks_ahead=1,
    )


def _links(events: DataFrame) -> DataFrame:
    """Join endings to fetches on stream ID and date, matching the end date or the next day.

    The 24-hour window covers the end of one day and the start of the next, so a video's first and
    last fetch of each day are enough to tell whether any fetch falls within it.
    """
    end_day = col("end_day")
    endings_df = (
        events.filter(col(ENDED_AT).isNotNull())
        .select(
            "cohort",
            "stream_id",
            ENDED_AT,
            "user_id",
            utc_date(ENDED_AT).alias("end_day"),
        )
        .distinct()
        .withColumn("day", explode(array(end_day, date_add(end_day, 1))))
    )
    fetches_df = (
        events.filter(col("video_id").isNotNull())
        .groupBy("stream_id", "video_id", utc_date("fetched_at").alias("day"))
        .agg(
            F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
        )
    )
    in_window = (col("last_at") >= col(ENDED_AT)) & is_at_most_one_day_after(
        "first_at", ENDED_AT
    )
    matched_df = join_lookup(fetches_df, endings_df, ["stream_id", "day"]).filter(
        in_window
    )
    return matched_df.drop("day", "first_at", "last_at").distinct()
