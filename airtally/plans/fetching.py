"""Plans for the daily video fetch: attempts, snapshots and changes between snapshots."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.video_snapshot import take_video_snapshots
from airtally.jobs.work_lists import list_pending_broadcasters
from airtally.operators import collection, snapshots, survival
from airtally.plans.common import run_batch_job
from airtally.sources import video_pages
from airtally.sources.inputs import read_for_parsing, read_table


def _load_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = video_pages.parse_video_pages(
        read_for_parsing(spark, data_dir, "video_pages")
    )
    return video_pages.evaluate_attempts(parsed)


def daily_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily video snapshots for all known broadcasters, using complete fetches only."""
    return run_batch_job(take_video_snapshots, spark, data_dir).select(
        *("snapshot_date", "user_id", "page_no", "item_no", "id", "stream_id", "title"),
        *("created_at", "view_count", "type", "duration", "day_complete"),
    )


def flatten_video_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos from the first complete fetch per requested broadcaster and day."""
    pages = read_for_parsing(spark, data_dir, "video_pages")
    fields = [
        "id",
        "stream_id",
        "user_name",
        "title",
        "created_at",
        "view_count",
        "type",
    ]
    fields += ["duration"]
    videos = video_pages.flatten_video_pages(pages, fields).dropna(subset=["id"])
    return videos.select(
        "snapshot_date", "user_id", "page_no", "item_no", "fetched_at", *fields
    )


def video_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch attempt's outcome, flagging the attempt kept per broadcaster and day."""
    attempts = _load_fetch_attempts(spark, data_dir)
    return attempts.select(
        *video_pages.ATTEMPT_KEY, "pages", "outcome", "videos", "kept"
    )


def video_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished, remaining and redundantly refetched broadcasters per day and retry round."""
    return collection.retry_progress(_load_fetch_attempts(spark, data_dir))


def pending_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known broadcasters to retry for each day because they have no complete fetch."""
    return run_batch_job(list_pending_broadcasters, spark, data_dir)


def rate_limit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining API quota by request number."""
    return collection.rate_limit_series(read_table(spark, data_dir, "video_pages"))


def top_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five broadcaster names by total views, computed from raw responses."""
    pages = read_for_parsing(spark, data_dir, "video_pages")
    videos = video_pages.flatten_video_pages(pages, ["user_name", "view_count"])
    return snapshots.top_broadcasters(videos)


def views_by_broadcaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video count and total views per broadcaster name in each daily snapshot."""
    history = read_table(spark, data_dir, "video_snapshots")
    videos = snapshots.daily_states(history, ["user_name", "view_count"])
    return snapshots.aggregate_views_by_broadcaster(videos)


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broadcaster's daily view gain and its rolling seven-day sum."""
    return snapshots.compute_daily_view_gains(
        read_table(spark, data_dir, "video_snapshots")
    )


def video_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive daily snapshots into a change feed of added, removed and edited videos."""
    return snapshots.detect_snapshot_changes(
        read_table(spark, data_dir, "video_snapshots")
    )


def archive_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an archive is online at each age, to guide fetch frequency."""
    lifetimes = survival.compute_archive_lifetimes(
        read_table(spark, data_dir, "video_snapshots")
    )
    return survival.compute_survival_curve(lifetimes)
