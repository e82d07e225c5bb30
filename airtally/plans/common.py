"""Loaders and helpers shared by the named queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.config import NEW_COHORT
from airtally.operators.curation import dedup_streams, dedup_videos
from airtally.operators.filters import filter_tagged, select_cohort
from airtally.sources.inputs import read_table
from airtally.workspace import new_scratch_path


def load_recorded_streams(
    spark: SparkSession, data_dir: str, *columns: str, cohort: str | None = NEW_COHORT
) -> DataFrame:
    """Load deduplicated streams of `cohort` (all if None) with their timestamps and `columns`."""
    records = read_table(spark, data_dir, "ended_streams")
    if cohort:
        records = select_cohort(records, cohort)
    return dedup_streams(records, ["started_at", *columns]).drop("source_rows")


def load_latest_videos(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load one row per video, with `columns` from its most viewed snapshot."""
    return dedup_videos(
        read_table(spark, data_dir, "video_snapshots", bounded=True), columns
    )


def tagged_sightings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the sightings that match the tag rules, with their key and `columns`."""
    tagged = filter_tagged(read_table(spark, data_dir, "sightings"))
    return tagged.select("id", "poll_seq", "page_no", *columns)


def run_batch_job(
    job: Callable[[SparkSession, str, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    """Run a batch job with a new scratch output directory."""
    return job(spark, data_dir, new_scratch_path(spark))
