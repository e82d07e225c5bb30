"""Queries that import daily CSV files and build, update and export the curated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, nullif, transform

from airtally.functions.formatting import format_timestamp
from airtally.functions.parsing import parse_segments
from airtally.jobs import (
    consolidate,
    endings,
    exports,
    imports,
    merge,
    refresh,
    video_catalog,
)
from airtally.operators import curation
from airtally.operators.columns import join_tag_lists
from airtally.operators.ordering import add_chronological_row_numbers
from airtally.plans.common import (
    load_latest_videos,
    load_recorded_streams,
    run_batch_job,
)
from airtally.schemas import ENDED_AT, ENDED_STREAM, VIDEO
from airtally.sources.day_files import audit_day_files
from airtally.sources.inputs import read_for_parsing, read_table


def day_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each daily CSV file's layout, malformed records and duplicate ids before import."""
    return audit_day_files(read_for_parsing(spark, data_dir, "day_file_records"))


def read_stream_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records of the daily stream files, in either layout, into typed rows."""
    records = run_batch_job(imports.load_stream_records, spark, data_dir)
    flattened = join_tag_lists(records, ["tag_ids", "tags"])
    return flattened.select("cohort", "file_name", "record_no", *ENDED_STREAM.names)


def consolidate_stream_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily stream files by cohort and id, keeping the latest end time."""
    streams = run_batch_job(consolidate.consolidate_stream_files, spark, data_dir)
    return join_tag_lists(streams, ["tags"]).select(
        *(
            "cohort",
            "id",
            "row_no",
            "user_id",
            "user_login",
            "game_id",
            "title",
            "viewer_count",
        ),
        *("started_at", "tags", "is_mature", ENDED_AT),
    )


def consolidate_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily video files by id, keeping the record with the most views."""
    return run_batch_job(consolidate.consolidate_video_files, spark, data_dir).select(
        *("id", "row_no", "stream_id", "user_id", "user_name", "title", "description"),
        *("created_at", "view_count", "type", "duration"),
    )


def dedup_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate imported streams, counting source rows and numbering by start time per cohort."""
    fields = [
        "user_id",
        "user_name",
        "game_id",
        "title",
        "viewer_count",
        "started_at",
        ENDED_AT,
    ]
    streams = curation.dedup_streams(
        read_table(spark, data_dir, "ended_streams"), fields
    )
    numbered = add_chronological_row_numbers(streams, "started_at", within=["cohort"])
    return numbered.select("cohort", "id", "row_no", *fields, "source_rows")


def dedup_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each video's most viewed snapshot, numbering the rows by creation time."""
    fields = [
        "stream_id",
        "user_id",
        "user_name",
        "title",
        "created_at",
        "view_count",
        "type",
    ]
    fields += ["duration", "snapshot_date"]
    numbered = add_chronological_row_numbers(
        load_latest_videos(spark, data_dir, *fields), "created_at"
    )
    return numbered.select("id", "row_no", *fields)


def distinct_video_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states of each video, with their first and last snapshot dates."""
    snapshots = read_table(spark, data_dir, "video_snapshots", bounded=True)
    return curation.deduplicate_snapshots(snapshots).drop("copies")


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates in the raw stream and video tables."""
    streams = read_table(spark, data_dir, "ended_streams", bounded=True)
    states = curation.deduplicate_snapshots(
        read_table(spark, data_dir, "video_snapshots", bounded=True)
    )
    return curation.union_dataset_reports(
        curation.count_duplicates(streams, by=["cohort"]),
        videos=curation.count_duplicates(states),
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and time range of streams per cohort and videos, without writing them."""
    streams = load_recorded_streams(spark, data_dir, "user_id", cohort=None)
    videos = load_latest_videos(spark, data_dir, "user_id", "created_at")
    return curation.union_dataset_reports(
        curation.summarise_dataset(streams, "started_at", by=["cohort"]),
        videos=curation.summarise_dataset(videos, "created_at"),
    )


def refresh_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated stream, video and profile tables, and summarise what was written."""
    return run_batch_job(refresh.refresh_curated_tables, spark, data_dir)


def append_daily_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ended streams partitioned by their actual end date, and summarise each day."""
    return run_batch_job(endings.append_new_file_days, spark, data_dir)


def merge_day_files_into_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new daily files into the curated streams, reporting each row's merge action."""
    return run_batch_job(merge.merge_day_files, spark, data_dir).select(
        "cohort",
        "id",
        "action",
        "user_id",
        "title",
        "viewer_count",
        "started_at",
        ENDED_AT,
    )


def upsert_curated_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into the curated videos, reporting each row's merge action."""
    return run_batch_job(merge.upsert_videos, spark, data_dir).select(
        "id",
        "action",
        "stream_id",
        "user_id",
        "title",
        "view_count",
        "duration",
        "snapshot_date",
    )


def export_streams_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated streams to CSV and read them back."""
    streams = join_tag_lists(
        run_batch_job(exports.export_streams, spark, data_dir), ["tags"]
    )
    return streams.select(
        *("cohort", "id", "game_id", "title", "is_mature", "tags"),
        format_timestamp("started_at").alias("started_text"),
        format_timestamp(ENDED_AT).alias("ended_text"),
    )


def export_videos_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated videos to CSV and read back their main fields."""
    return run_batch_job(exports.export_videos, spark, data_dir).select(*VIDEO.names)


def update_video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each video's full, most viewed record across daily files and fetches."""
    segments = transform(
        parse_segments(col("muted_segments")),
        lambda segment: concat_ws(":", segment["offset"], segment["duration"]),
    )
    return run_batch_job(video_catalog.update_video_catalog, spark, data_dir).select(
        *("id", "source", "stream_id", "user_id", "user_login", "user_name", "title"),
        *(
            "description",
            "created_at",
            "url",
            "viewable",
            "view_count",
            "language",
            "type",
        ),
        "duration",
        nullif(array_join(segments, "|"), lit("")).alias("muted_segments"),
    )
