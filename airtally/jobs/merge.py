"""Incremental merges into the curated tables.

Each job is idempotent and bootstraps its table from the imported history if it does not exist. It
returns the stored table with an `action` column showing what this run did to each row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from airtally.jobs.imports import load_lookups, load_stream_records
from airtally.operators.curation import VIDEO_PRECEDENCE, dedup_streams, dedup_videos
from airtally.operators.relational import pre_aggregate_hot_keys
from airtally.schemas import ENDED_AT, VIDEO_DETAILS
from airtally.sources.day_files import RECORD_ORDER
from airtally.sources.inputs import read_snapshots, read_table
from airtally.sources.ledger import (
    IngestionLedger,
    compute_daily_digests,
    build_date_filter,
)
from airtally.sources.lookup_pages import get_latest_accounts
from airtally.sources.stored import TASK, StoredTable, replace_if_greater
from airtally.sources.tables import (
    account_table,
    curated_stream_table,
    curated_video_table,
)


def _join_merge_actions(
    table: StoredTable, actions: DataFrame, default_action: str
) -> DataFrame:
    return (
        table.read()
        .join(actions, list(table.key), "left")
        .fillna({"action": default_action})
    )


def _create_stream_table(table: StoredTable, history: DataFrame) -> None:
    """Write each stream's latest record, deduplicating in the shuffle that partitions the output.

    That shuffle only co-locates records with the same start time, so streams with inconsistent
    start times are deduplicated beforehand.
    """
    records = table.conformed(history)
    started_at = col("started_at")
    starts_differ = (F.min(started_at) != F.max(started_at)) | (
        count(started_at) != count("*")
    )
    pre_aggregated = pre_aggregate_hot_keys(
        records, "id", dedup_streams, also=starts_differ
    )
    streams = dedup_streams(
        table.arrange(pre_aggregated, sized_like=records), key=[*table.place, TASK]
    )
    table.overwrite(streams, arranged=True)


def merge_day_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge new day files into the curated streams, updating a row only for a later end time."""
    table = curated_stream_table(spark, output_dir)
    if not table.exists():
        _create_stream_table(table, read_table(spark, data_dir, "ended_streams"))
    records = load_stream_records(spark, data_dir, output_dir)
    updates = dedup_streams(records, ties=RECORD_ORDER)
    return _join_merge_actions(
        table, table.merge(updates, replace_if_greater([ENDED_AT])), "kept"
    )


def upsert_videos(
    spark: SparkSession, data_dir: str, output_dir: str, day: date | None = None
) -> DataFrame:
    """Upsert each snapshot day that is new or has late rows, or only `day`, into curated videos.

    If all of a snapshot row's detail columns (such as url) are null, the stored details are kept.
    """
    # Compute digests first, so a file arriving between the reads is merged twice, not skipped.
    source_digests = compute_daily_digests(
        read_snapshots(spark, data_dir), "snapshot_date", ["id", "fetched_at"]
    )
    snapshots = read_snapshots(spark, data_dir, bounded=True)
    table = curated_video_table(spark, output_dir)
    ledger = IngestionLedger(table, "snapshots")
    processed = ledger.read()
    if not table.exists():
        cutoff_day = str(day or max(source_digests, default=""))
        processed = {
            snapshot_day: digest
            for snapshot_day, digest in source_digests.items()
            if snapshot_day < cutoff_day
        }
        table.overwrite(
            dedup_videos(
                snapshots.filter(build_date_filter("snapshot_date", processed))
            )
        )
    pending = dict(source_digests.items() - processed.items())
    if day:
        pending = {
            snapshot_day: digest
            for snapshot_day, digest in pending.items()
            if snapshot_day == str(day)
        }
    updates = dedup_videos(
        snapshots.filter(build_date_filter("snapshot_date", pending))
    )
    actions = table.merge(
        updates, replace_if_greater(VIDEO_PRECEDENCE), combine=_merge_preserving_details
    )
    ledger.write(processed | pending)
    return _join_merge_actions(table, actions, "kept")


def _merge_preserving_details(new: Column, old: Column) -> Column:
    has_details = coalesce(*(new[name] for name in VIDEO_DETAILS.names)).isNotNull()
    merged = new.withField("extra_fields", old["extra_fields"])
    for name in VIDEO_DETAILS.names:
        merged = merged.withField(
            name, when(has_details, new[name]).otherwise(old[name])
        )
    return merged


def upsert_accounts(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert accounts from a lookup. Accounts absent from it are kept and reported as 'missing'."""
    table = account_table(spark, output_dir)
    if not table.exists():
        table.overwrite(read_table(spark, data_dir, "accounts"))
    actions = table.merge(
        get_latest_accounts(load_lookups(spark, data_dir, output_dir))
    )
    return _join_merge_actions(
        table, actions.replace("kept", "unchanged", "action"), "missing"
    )
