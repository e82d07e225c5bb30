"""CSV exports of the curated tables, written under `csv/` for use in notebooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.operators.curation import dedup_streams, dedup_videos
from airtally.operators.profiles import build_profiles
from airtally.schemas import ENDED_STREAM, FULL_VIDEO, PROFILE, STRING, struct
from airtally.sources.curated import read_curated, write_curated
from airtally.sources.inputs import read_snapshots, read_table


def _export_csv(
    df: DataFrame, schema: StructType, path: str, *partition_by: str
) -> DataFrame:
    write_curated(df.select(*schema.names), path, "csv", partition_by)
    return read_curated(df.sparkSession, path, schema, "csv")


def export_streams(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export streams partitioned by cohort and sorted by start time, and read them back."""
    schema = struct(ENDED_STREAM, cohort=STRING)
    streams = dedup_streams(read_table(spark, data_dir, "ended_streams"), schema.names)
    sorted_streams = streams.orderBy("cohort", "started_at", "id")
    return _export_csv(sorted_streams, schema, f"{output_dir}/csv/streams", "cohort")


def export_videos(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export each video's most viewed snapshot, sorted by creation time, and read them back."""
    videos = dedup_videos(
        read_snapshots(spark, data_dir, bounded=True), FULL_VIDEO.names
    )
    return _export_csv(
        videos.orderBy("created_at", "id"), FULL_VIDEO, f"{output_dir}/csv/videos"
    )


def export_profiles(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export accounts joined with their channel tags, and read them back."""
    accounts, channels = (
        read_table(spark, data_dir, name) for name in ("accounts", "channels")
    )
    return _export_csv(
        build_profiles(accounts, channels), PROFILE, f"{output_dir}/csv/profiles"
    )
