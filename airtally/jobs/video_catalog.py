"""End-to-end video job: merge day files and daily fetches into one table and export it.

Every file record and fetched item is a candidate row for its video, and the candidate with the
highest view count is kept in full. Each day's best candidates are stored in a state table. A new
day is merged incrementally. A late-arriving page can also retract candidates, by invalidating an
attempt or completing an earlier one; in that case only its day is reparsed, and the table is
rebuilt from the stored candidates.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from airtally.jobs.imports import load_video_records
from airtally.operators.relational import last_per_key
from airtally.schemas import DATE, FULL_VIDEO, INT, LONG, STRING, struct
from airtally.sources import pages, video_pages
from airtally.sources.curated import read_curated, write_curated
from airtally.sources.inputs import fingerprint, read_for_parsing, read_table
from airtally.sources.ledger import (
    IngestionLedger,
    compute_daily_digests,
    build_date_filter,
)
from airtally.sources.stored import StoredTable, replace_if_greater
from airtally.sources.tables import curated_video_table
from airtally.workspace import materialize

# A candidate's source position: on a page fetched for broadcaster `asked_for`, or in a file.
_LINEAGE_SCHEMA = struct(
    asked_for=LONG, page_no=INT, item_no=INT, file_name=STRING, record_no=LONG
)
# File records have no snapshot date, so fetched items take precedence on equal view counts.
_PRECEDENCE_COLUMNS = ["view_count", "snapshot_date", *_LINEAGE_SCHEMA.names]
_EXPORT_SCHEMA = struct(FULL_VIDEO, source=STRING)
_DAY_FILES_SOURCE = "day files"


def catalog_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the curated video table, extended with lineage columns for the selected candidates."""
    videos = curated_video_table(spark, output_dir)
    defaults = {name: lit(None) for name in _LINEAGE_SCHEMA.names} | videos.defaults
    return replace(
        videos, schema=struct(videos.schema, _LINEAGE_SCHEMA), defaults=defaults
    )


def update_video_catalog(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update the curated videos from day files and fetches, and export all their fields.

    Only input that has changed since the last run is parsed. Returns the export, read back from
    storage.
    """
    table = catalog_table(spark, output_dir)
    candidates = replace(
        table, name="_state/video_offers", partition_by=("snapshot_date",), sort_by=()
    )
    ledger = IngestionLedger(table, "catalog")
    input_digests = _compute_input_digests(spark, data_dir)
    ingested_digests = ledger.read()
    changed = {
        key for key in input_digests if input_digests[key] != ingested_digests.get(key)
    }
    from_files = col("snapshot_date").isNull()
    on_changed_days = build_date_filter("snapshot_date", changed - {_DAY_FILES_SOURCE})

    if _DAY_FILES_SOURCE in changed:
        records = load_video_records(spark, data_dir, output_dir)
        candidates.replace_partitions(_select_best_candidates(records), from_files)
    if changed - {_DAY_FILES_SOURCE}:
        fetched = _load_fetched_items(spark, data_dir, output_dir, on_changed_days)
        candidates.replace_partitions(
            _select_best_candidates(fetched, "snapshot_date"), on_changed_days
        )

    if not table.exists():
        table.overwrite(candidates.read().filter(from_files))
        table.merge(
            _select_best_candidates(candidates.read().filter(~from_files)),
            replace_if_greater(_PRECEDENCE_COLUMNS),
        )
    elif not ingested_digests or changed & ingested_digests.keys():
        table.overwrite(_select_best_candidates(candidates.read()))
    elif changed:
        # If this run fails, the next one must treat these days as partially merged.
        ledger.write(ingested_digests | dict.fromkeys(changed, "begun"))
        table.merge(
            _select_best_candidates(candidates.read().filter(on_changed_days)),
            replace_if_greater(_PRECEDENCE_COLUMNS),
        )
    ledger.write(ingested_digests | input_digests)
    return _export_catalog(table)


def _compute_input_digests(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return one digest per day of fetched pages, plus one covering all day files."""
    raw_pages = read_table(spark, data_dir, "video_pages")
    files_digest = fingerprint(spark, data_dir, "day_file_records")
    return compute_daily_digests(raw_pages, "snapshot_date", video_pages.PAGE_KEY) | {
        _DAY_FILES_SOURCE: files_digest
    }


def _select_best_candidates(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    order_by = [
        name
        for name in _PRECEDENCE_COLUMNS
        if name in candidates.columns and name not in extra_keys
    ]
    return last_per_key(candidates, ["id", *extra_keys], order_by)


def _load_fetched_items(
    spark: SparkSession, data_dir: str, output_dir: str, date_filter: Column
) -> DataFrame:
    """Load items from accepted attempts matching `date_filter`; quarantine incomplete attempts."""
    raw_pages = read_for_parsing(spark, data_dir, "video_pages").filter(date_filter)
    parsed = materialize(video_pages.parse_video_pages(raw_pages, FULL_VIDEO.names))
    failed_attempts = video_pages.evaluate_attempts(parsed).filter(
        col("outcome") != video_pages.COMPLETE
    )
    StoredTable(
        spark,
        f"{output_dir}/quarantine",
        "video_attempts",
        struct(
            user_id=LONG, attempt=INT, pages=LONG, outcome=STRING, snapshot_date=DATE
        ),
        partition_by=("snapshot_date",),
    ).replace_partitions(failed_attempts, date_filter)
    page_columns = [
        col("user_id").alias("asked_for"),
        "snapshot_date",
        "page_no",
        "fetched_at",
    ]
    items = pages.explode_items(
        video_pages.filter_complete_fetches(parsed), page_columns, FULL_VIDEO
    )
    return items.dropna(subset=["id"])


def _export_catalog(table: StoredTable) -> DataFrame:
    path = f"{table.folder}/csv/video_catalog"
    source = when(col("snapshot_date").isNull(), "file").otherwise("fetch")
    videos = table.read().withColumn("source", source).select(*_EXPORT_SCHEMA.names)
    write_curated(videos.orderBy("created_at", "id"), path, "csv")
    return read_curated(table.spark, path, _EXPORT_SCHEMA, "csv")
