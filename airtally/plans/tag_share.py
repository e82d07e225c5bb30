"""Plans for tag share, the study's main metric, with intermediate steps and assumption checks."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.refresh import run_study
from airtally.models import shrinkage
from airtally.operators import archives, series
from airtally.operators.filters import filter_min_duration
from airtally.plans.common import (
    load_latest_videos,
    load_recorded_streams,
    run_batch_job,
)
from airtally.sources.inputs import read_table

_VIDEO_FILTER_COLUMNS = ("created_at", "type", "duration")


def _load_tag_shares(
    spark: SparkSession, data_dir: str, *name_columns: str
) -> DataFrame:
    videos = load_latest_videos(
        spark, data_dir, "user_id", "stream_id", *_VIDEO_FILTER_COLUMNS, *name_columns
    )
    return archives.broadcaster_tag_share(
        videos, load_recorded_streams(spark, data_dir)
    )


def broadcaster_tag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each broadcaster's archived streams that had the tag.

    Only archives created within the recording window and longer than 15 minutes are included.
    """
    return _load_tag_shares(spark, data_dir, *archives.NAME_COLUMNS).drop("matched")


def smoothed_tag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink tag shares toward a prior fitted on all broadcasters, to stabilize small samples."""
    return shrinkage.smoothed_tag_share(_load_tag_shares(spark, data_dir))


def tag_share_from_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag shares from raw day files and video responses in one restartable run."""
    return run_batch_job(run_study, spark, data_dir).select(
        "user_id", "tag_share", "stream_number"
    )


def tag_share_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of broadcaster tag shares in 100 equal-width bins."""
    return series.cumulative_histogram(_load_tag_shares(spark, data_dir), "tag_share")


def stream_number_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of archives per broadcaster, the tag share's sample size."""
    videos = load_latest_videos(spark, data_dir, "user_id", *_VIDEO_FILTER_COLUMNS)
    archives_in_window = archives.filter_archives_in_window(
        videos, load_recorded_streams(spark, data_dir)
    )
    archive_counts = filter_min_duration(archives_in_window).groupBy("user_id").count()
    return series.cumulative_histogram(archive_counts, "count")


def match_videos_to_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the archives in the recording window to their recorded streams."""
    stream_columns = ("game_name", "viewer_count")
    streams = load_recorded_streams(spark, data_dir, *stream_columns)
    videos = load_latest_videos(
        spark, data_dir, "user_id", "stream_id", *_VIDEO_FILTER_COLUMNS
    )
    archives_in_window = archives.filter_archives_in_window(videos, streams)
    joined = archives.match_videos_to_streams(
        archives_in_window, streams, *stream_columns
    )
    return joined.select(
        "id", "user_id", "stream_id", "duration_s", "matched", *stream_columns
    )


def video_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recording window and the number of videos left after each tag share filter."""
    videos = load_latest_videos(spark, data_dir, *_VIDEO_FILTER_COLUMNS)
    return archives.video_funnel(videos, load_recorded_streams(spark, data_dir))


def duration_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CDF of archive durations at two resolutions, to help choose a minimum duration."""
    videos = load_latest_videos(spark, data_dir, *_VIDEO_FILTER_COLUMNS)
    archives_in_window = archives.filter_archives_in_window(
        videos, load_recorded_streams(spark, data_dir)
    )
    return series.duration_cdf(archives_in_window)


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per broadcaster whether recorded streams have an archive, as the tag share assumes."""
    streams = load_recorded_streams(spark, data_dir, "user_id")
    return archives.archive_coverage(
        streams, read_table(spark, data_dir, "video_snapshots")
    )


def end_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each stream's last sighting and its archive's end time."""
    streams = load_recorded_streams(spark, data_dir, "user_id")
    return archives.end_time_error(
        streams, read_table(spark, data_dir, "video_snapshots")
    )
