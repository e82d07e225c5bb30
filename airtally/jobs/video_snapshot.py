"""The daily snapshot of all videos of all known broadcasters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from airtally.jobs.reporting import log, report
from airtally.jobs.work_lists import save_work_list
from airtally.operators.collection import pending_broadcasters
from airtally.operators.curation import distinct_broadcasters
from airtally.operators.relational import union_by_name
from airtally.schemas import FULL_VIDEO
from airtally.sources.inputs import read_for_parsing, read_table
from airtally.sources.ledger import build_date_filter
from airtally.sources.tables import snapshot_table
from airtally.sources.video_pages import (
    evaluate_attempts,
    extract_complete_fetch_videos,
    parse_video_pages,
)
from airtally.workspace import materialize


def write_daily_snapshot(
    videos: DataFrame, output_dir: str, days: Sequence[date]
) -> None:
    """Publish each of `days` atomically, skipping days that are already published."""
    table = snapshot_table(videos.sparkSession, output_dir)
    for day in table.publish_once(videos, [str(day) for day in days]):
        log.info("Published the video snapshot of %s", day)


def take_video_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish the days on which every broadcaster was fetched, and list the pending broadcasters.

    Pages of previously published days are not read. Returns the videos fetched so far on the
    remaining days, with a `day_complete` flag.
    """
    broadcasters = distinct_broadcasters(read_table(spark, data_dir, "ended_streams"))
    published_days = [
        partition.split("=")[1]
        for partition in snapshot_table(spark, output_dir).partitions()
    ]
    is_unpublished = ~build_date_filter("snapshot_date", published_days)
    raw_pages = read_for_parsing(spark, data_dir, "video_pages").filter(is_unpublished)
    pages = materialize(parse_video_pages(raw_pages, FULL_VIDEO.names))
    incomplete = pending_broadcasters(broadcasters, evaluate_attempts(pages))
    pending = save_work_list(incomplete, output_dir, "pending_broadcasters")
    videos = materialize(
        extract_complete_fetch_videos(pages, broadcasters).dropna(subset=["id"])
    )
    progress = union_by_name(
        pages.select("snapshot_date"),
        videos.select("snapshot_date", "id"),
        pending.select("snapshot_date", "user_id"),
    ).groupBy("snapshot_date")
    counts = progress.agg(
        count("id").alias("videos"), count("user_id").alias("pending")
    )
    daily_stats = report(counts, output_dir, "video_fetch")
    complete_days = [row.snapshot_date for row in daily_stats if not row.pending]
    write_daily_snapshot(videos, output_dir, complete_days)
    return videos.withColumn("day_complete", col("snapshot_date").isin(complete_days))
