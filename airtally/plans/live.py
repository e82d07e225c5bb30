"""Plans that run each streaming job until it has processed all input in the data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally.schemas import ENDED_AT
from airtally.sources.inputs import read_table_stream
from airtally.sources.stored import StoredTable
from airtally.sources.tables import curated_stream_table, ending_table
from airtally.streaming import collector, curation, monitoring, sessions, watermarked
from airtally.workspace import new_scratch_path

_ENDED_STREAM_COLUMNS = (
    "id",
    "last_poll",
    "user_id",
    "title",
    "viewer_count",
    "started_at",
    ENDED_AT,
    "end_day",
)


def _run_streaming_job(
    job: Callable[..., StreamingQuery],
    table_factory: Callable[[SparkSession, str], StoredTable],
    spark: SparkSession,
    data_dir: str,
    *input_tables: str,
) -> DataFrame:
    output_dir = new_scratch_path(spark)
    job(
        *(read_table_stream(spark, data_dir, name) for name in input_tables), output_dir
    ).awaitTermination()
    return table_factory(spark, output_dir).read()


def collect_ended_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ended tagged streams from raw pages, emitting each after five missed polls."""
    endings = _run_streaming_job(
        collector.collect_endings, ending_table, spark, data_dir, "stream_pages"
    )
    return endings.select(*_ENDED_STREAM_COLUMNS)


def detect_ended_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ended tagged streams from in-order sightings, using a watermark and session window."""
    # All available input is read in one batch, so no allowance for late data is needed.
    job = partial(watermarked.follow_endings, late_polls=0)
    table_factory = watermarked.prompt_ending_table
    return _run_streaming_job(
        job, table_factory, spark, data_dir, "sightings", "polls"
    ).select(*_ENDED_STREAM_COLUMNS)


def streaming_tagged_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw pages into one timestamped sighting per tagged stream and poll."""
    job = collector.stream_sightings
    table_factory = collector.tagged_sighting_table
    return _run_streaming_job(
        job, table_factory, spark, data_dir, "stream_pages"
    ).select(
        "poll_seq", "id", "user_id", "game_id", "title", "viewer_count", "polled_at"
    )


def streaming_started_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a start event when a tagged stream appears, with the delay since its actual start."""
    job = sessions.announce_starts
    table_factory = sessions.start_table
    return _run_streaming_job(job, table_factory, spark, data_dir, "sightings").drop(
        "poll_day"
    )


def streaming_ended_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize tagged sightings and summarize each session closed by five missed polls."""
    job = sessions.close_sessions
    table_factory = sessions.session_table
    return _run_streaming_job(
        job, table_factory, spark, data_dir, "sightings", "polls"
    ).drop("end_day")


def streaming_poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page and tagged listing counts for every 30th poll as a collector heartbeat."""
    job = monitoring.report_poll_status
    table_factory = monitoring.status_table
    return _run_streaming_job(job, table_factory, spark, data_dir, "sightings", "polls")


def streaming_hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tagged stream count and peak viewers per hour and game, including late data."""
    job = monitoring.track_hourly_audience
    table_factory = monitoring.audience_table
    return _run_streaming_job(job, table_factory, spark, data_dir, "sightings").drop(
        "day", "hour"
    )


def streaming_curated_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ended streams into the curated table, keeping the latest ending for each stream."""
    job = curation.curate_streams
    table_factory = curated_stream_table
    return _run_streaming_job(
        job, table_factory, spark, data_dir, "ended_streams"
    ).select(
        "cohort",
        "id",
        "user_id",
        "game_id",
        "title",
        "viewer_count",
        "started_at",
        ENDED_AT,
    )


def streaming_broadcaster_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every broadcaster seen with the tag, so the video fetch need not rescan old files."""
    job = curation.register_broadcasters
    table_factory = curation.registry_table
    registry = _run_streaming_job(job, table_factory, spark, data_dir, "sightings")
    return registry.drop("last_listing", "version", "bucket")


def streaming_archive_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ended streams to archives fetched within 24 hours after the stream ended."""
    job = curation.link_archives
    table_factory = curation.archive_link_table
    links = _run_streaming_job(
        job, table_factory, spark, data_dir, "ended_streams", "video_snapshots"
    )
    return links.drop("end_day")
