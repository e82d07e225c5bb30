"""Ingest raw collector output into the input tables that the queries read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from airtally.config import COHORTS, LANGUAGE, VIDEO_FOLDER, Rules
from airtally.functions.times import utc_date, utc_midnight
from airtally.jobs.reporting import quarantine
from airtally.jobs.video_snapshot import write_daily_snapshot
from airtally.operators.curation import union_dataset_reports, summarise_dataset
from airtally.operators.relational import union_by_name
from airtally.schemas import ENDED_AT, ENDED_STREAM, STREAM
from airtally.sources import day_files, lookup_pages, stream_pages, tables
from airtally.sources.csv_records import read_csv_records
from airtally.sources.files import Location
from airtally.sources.inputs import read_for_parsing, read_table
from airtally.sources.stored import save_result
from airtally.workspace import materialize


def load_stream_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cohorts: Sequence[str] = COHORTS,
) -> DataFrame:
    """Return the valid records of the stream day files and quarantine the rest."""
    records = read_for_parsing(spark, data_dir, "day_file_records")
    return quarantine_rejected(
        day_files.parse_stream_files(records, cohorts), output_dir, "stream_records"
    )


def load_video_records(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return the valid records of the video day files and quarantine the rest."""
    records = read_for_parsing(spark, data_dir, "day_file_records")
    return quarantine_rejected(
        day_files.parse_video_files(records), output_dir, "video_records"
    )


def load_day_files(
    spark: SparkSession, data_dir: str, output_dir: str, kind: str
) -> DataFrame:
    """Read a directory of daily CSV files of one `kind` ('streams' or 'videos'), non-recursively.

    Returns every record and truncated line with its `problem`, if any. Rows with a problem are
    also quarantined with their source file, line number and raw text.
    """
    parsed = _materialise_parsed(day_files.read_daily_csv(spark, data_dir, kind))
    rejected = parsed.filter(col("problem").isNotNull())
    quarantine_name = f"{Location(spark, data_dir).name}_lines"
    quarantine(
        rejected.select(*day_files.FILE_KEY, "line_no", "problem", "csv_text"),
        output_dir,
        quarantine_name,
    )
    return parsed.drop("csv_text")


def quarantine_rejected(parsed: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Quarantine the rejected records under `name` and return the accepted ones."""
    parsed = _materialise_parsed(parsed)
    quarantine(day_files.get_rejected_records(parsed), output_dir, name)
    return day_files.get_accepted_records(parsed)


def _materialise_parsed(parsed: DataFrame) -> DataFrame:
    """Materialise parsed records for reuse, keeping the raw text only for rejected ones."""
    rejected_text = when(col("problem").isNotNull(), col("csv_text"))
    return materialize(parsed.withColumn("csv_text", rejected_text))


def load_lookups(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Return all parsed lookup responses, and also write the failed ones to quarantine."""
    pages = read_table(spark, data_dir, "lookup_pages")
    parsed = materialize(lookup_pages.parse_lookup_pages(pages))
    quarantine(
        lookup_pages.get_failed_responses(parsed), output_dir, "lookup_responses"
    )
    return parsed


def load_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    language: str = LANGUAGE,
    columns: Sequence[str] = tuple(STREAM.names),
) -> DataFrame:
    """Return the live streams from complete fetches and quarantine the pages of incomplete ones."""
    pages = read_for_parsing(spark, data_dir, "stream_pages")
    rules = Rules(language=language)
    # A first pass that parses only the item ids is cheaper than materialising the full items.
    id_only_pages = stream_pages.parse_stream_pages(
        pages, rules, ["id"], tagged_only=False
    )
    page_metadata = materialize(stream_pages.get_page_metadata(id_only_pages))
    fetches = stream_pages.evaluate_fetches(page_metadata)
    quarantine(
        stream_pages.get_incomplete_pages(page_metadata, fetches),
        output_dir,
        "stream_pages",
    )
    return stream_pages.flatten_stream_pages(pages, rules, columns, fetches)


def import_day_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Import directories of daily CSV files as raw records, ended streams and video snapshots.

    The streams replace previously imported ones, but not those written by a collector job. Each
    video file is the snapshot for the date in its name, and each date is published only once.
    """
    source_dirs = [
        Location(spark, data_dir) / name for name in (*COHORTS, VIDEO_FOLDER)
    ]
    if not (
        paths := [source_dir.path for source_dir in source_dirs if source_dir.exists()]
    ):
        raise FileNotFoundError(f"{data_dir} has no folder of day files")
    save_result(read_csv_records(spark, paths), output_dir, "day_file_records.parquet")
    return union_dataset_reports(
        summarise_dataset(
            _import_streams(spark, output_dir), "started_at", by=["cohort"]
        ),
        videos=summarise_dataset(_import_videos(spark, output_dir), "created_at"),
    )


def _import_streams(spark: SparkSession, output_dir: str) -> DataFrame:
    file_day = coalesce(day_files.parse_file_name_date(), utc_date(ENDED_AT)).alias(
        "file_day"
    )
    records = load_stream_records(spark, output_dir, output_dir)
    table = tables.ending_table(spark, output_dir)
    imported = records.select(*ENDED_STREAM.names, "cohort", file_day).distinct()
    table.replace_where(col("last_poll").isNull(), imported)
    return table.read()


def _import_videos(spark: SparkSession, output_dir: str) -> DataFrame:
    videos = materialize(
        load_video_records(spark, output_dir, output_dir)
        .withColumn("snapshot_date", day_files.parse_file_name_date())
        .withColumn("fetched_at", utc_midnight("snapshot_date"))
    )
    sample_file_by_date = dict(
        videos.groupBy("snapshot_date").agg(F.min("file_name")).collect()
    )
    if None in sample_file_by_date:
        raise ValueError(
            f"The video file {sample_file_by_date[None]} has no date in its name"
        )
    write_daily_snapshot(videos, output_dir, list(sample_file_by_date))
    return tables.snapshot_table(spark, output_dir).read()


def import_lookups(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert each endpoint's latest responses into `accounts` and `channels`."""
    responses = load_lookups(spark, data_dir, output_dir)
    updates_by_table = {
        tables.account_table(spark, output_dir): lookup_pages.get_latest_accounts(
            responses
        ),
        tables.channel_table(spark, output_dir): lookup_pages.get_latest_channels(
            responses
        ),
    }
    actions = [
        table.merge(updates).withColumn("table", lit(table.name))
        for table, updates in updates_by_table.items()
    ]
    return union_by_name(*actions).groupBy("table", "action").count()


def import_stream_pages(
    spark: SparkSession, data_dir: str, output_dir: str, language: str = LANGUAGE
) -> DataFrame:
    """Import raw stream pages into a listings table and quarantine those of incomplete fetches."""
    return save_result(
        load_listings(spark, data_dir, output_dir, language), output_dir, "listings"
    )
