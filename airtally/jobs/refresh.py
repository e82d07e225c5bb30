"""Resumable full rebuilds of the curated tables.

Each completed table is stamped with a fingerprint of the input files. A run skips tables whose
stamp matches, so an interrupted run resumes where it stopped and new input rebuilds everything.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.config import MIN_DURATION_S, NEW_COHORT
from airtally.jobs.imports import load_stream_records
from airtally.jobs.reporting import log
from airtally.operators import archives, curation
from airtally.operators.filters import select_cohort
from airtally.operators.profiles import build_profiles
from airtally.sources import tables
from airtally.sources.day_files import RECORD_ORDER
from airtally.sources.inputs import (
    validate_schemas,
    fingerprint,
    read_for_parsing,
    read_snapshots,
    read_table,
)
from airtally.sources.stored import StoredTable
from airtally.sources.video_pages import flatten_video_pages


def _rebuild_if_stale(
    table: StoredTable,
    input_fingerprint: str,
    build: Callable[[], DataFrame],
    where: Column | None = None,
) -> DataFrame:
    """Overwrite `table` with `build()` unless its stamp is `input_fingerprint`, then read it."""
    if table.stamp() == input_fingerprint:
        log.info("%s is up to date", table.name)
    else:
        table.overwrite(build(), where, check_key=True)
        table.set_stamp(input_fingerprint)
    return table.read()


def refresh_curated_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Rebuild the stream, video and profile tables, and return a summary of each stored table."""
    input_tables = ("ended_streams", "accounts", "channels")
    validate_schemas(spark, data_dir, *input_tables, "video_snapshots")
    input_fingerprint = fingerprint(spark, data_dir, *input_tables, "video_snapshots")
    ended_streams, accounts, channels = (
        read_table(spark, data_dir, name) for name in input_tables
    )
    snapshots = read_snapshots(spark, data_dir, bounded=True)

    streams = _rebuild_if_stale(
        tables.curated_stream_table(spark, output_dir),
        input_fingerprint,
        lambda: curation.dedup_streams(ended_streams),
    )
    videos = _rebuild_if_stale(
        tables.curated_video_table(spark, output_dir),
        input_fingerprint,
        lambda: curation.dedup_videos(snapshots),
    )
    profiles = _rebuild_if_stale(
        tables.profile_table(spark, output_dir),
        input_fingerprint,
        lambda: build_profiles(accounts, channels),
    )
    return curation.union_dataset_reports(
        curation.summarise_dataset(streams, "started_at", by=["cohort"]),
        videos=curation.summarise_dataset(videos, "created_at"),
        profiles=curation.summarise_dataset(profiles, None, owner="id"),
    )


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cohort: str = NEW_COHORT,
    min_duration_s: int = MIN_DURATION_S,
) -> DataFrame:
    """Curate raw day files and raw video responses, then compute each broadcaster's tag share."""
    input_tables = ("day_file_records", "video_pages")
    validate_schemas(spark, data_dir, *input_tables)
    input_fingerprint = f"{cohort}: {fingerprint(spark, data_dir, *input_tables)}"

    def build_streams() -> DataFrame:
        records = load_stream_records(spark, data_dir, output_dir, [cohort])
        return curation.dedup_streams(records, ties=RECORD_ORDER)

    def build_videos() -> DataFrame:
        raw_videos = flatten_video_pages(
            read_for_parsing(spark, data_dir, "video_pages")
        )
        videos_with_id = raw_videos.dropna(subset=["id"])
        return curation.dedup_videos(
            videos_with_id, ties=["user_id", "page_no", "item_no"]
        )

    stream_table = tables.curated_stream_table(spark, output_dir)
    streams = _rebuild_if_stale(
        stream_table, input_fingerprint, build_streams, where=col("cohort") == cohort
    )
    videos = _rebuild_if_stale(
        tables.curated_video_table(spark, output_dir), input_fingerprint, build_videos
    )
    return archives.broadcaster_tag_share(
        videos, select_cohort(streams, cohort), min_duration_s
    )
