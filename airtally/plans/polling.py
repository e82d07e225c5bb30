"""Plans that analyze polls of the live directory and the accuracy of stream end detection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.config import MISS_LIMIT
from airtally.jobs import endings, imports
from airtally.operators import audience, collection, sessions
from airtally.operators.columns import join_tag_lists
from airtally.plans.common import run_batch_job, tagged_sightings
from airtally.schemas import ENDED_AT
from airtally.sources import stream_pages
from airtally.sources.inputs import read_for_parsing, read_table
from airtally.sources.pages import deduplicate_pages

_DISPLAY_COLUMNS = ("user_id", "title", "viewer_count")


def flatten_stream_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten complete fetches into live stream listings, timestamped with the fetch end time."""
    fields = [
        "id",
        "user_id",
        "user_name",
        "game_id",
        "title",
        "viewer_count",
        "started_at",
    ]
    fields += ["is_mature", "tags"]
    listings = run_batch_job(
        partial(imports.load_listings, columns=fields), spark, data_dir
    )
    flattened = join_tag_lists(listings, ["tags"])
    return flattened.select(*stream_pages.PAGE_KEY, "item_no", *fields, "polled_at")


def poll_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages read, tagged listings and ended streams per poll."""
    pages = read_for_parsing(spark, data_dir, "stream_pages")
    parsed = stream_pages.parse_stream_pages(pages, columns=["id"])
    deduplicated = deduplicate_pages(parsed, stream_pages.PAGE_KEY)
    fetches = stream_pages.evaluate_fetches(deduplicated)
    return collection.poll_stats(fetches, stream_pages.listings(deduplicated, fetches))


def backfill_ended_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from stored polls the stream endings that the collector would have recorded."""
    emitted_poll = (col("last_poll") + MISS_LIMIT).alias("emitted_poll")
    return run_batch_job(endings.backfill_endings, spark, data_dir).select(
        "id",
        "last_poll",
        emitted_poll,
        *_DISPLAY_COLUMNS,
        "started_at",
        ENDED_AT,
        "end_day"
    )


def snapshot_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each time a tagged stream is missing from the next poll, and when it reappears."""
    sightings = tagged_sightings(spark, data_dir, *_DISPLAY_COLUMNS)
    return sessions.detect_departures(
        sightings, read_table(spark, data_dir, "polls")
    ).drop("page_no")


def recently_live_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tagged streams still open at the latest poll, to restore collector state on restart."""
    sightings = tagged_sightings(spark, data_dir, *_DISPLAY_COLUMNS, "started_at")
    return sessions.find_open_streams(sightings, read_table(spark, data_dir, "polls"))


def singleton_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each poll, find ids that differ between the evicted poll and the retained history."""
    polls = read_table(spark, data_dir, "polls")
    return sessions.find_singletons_per_poll(tagged_sightings(spark, data_dir), polls)


def miss_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the premature stream endings that each miss limit from 1 to 10 would produce."""
    polls = read_table(spark, data_dir, "polls")
    return sessions.miss_limit_sensitivity(tagged_sightings(spark, data_dir), polls)


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages long enough to miss a 15-minute stream, and count streams last seen before each."""
    polls, sightings = (
        read_table(spark, data_dir, name) for name in ("polls", "sightings")
    )
    return audience.detect_poll_outages(polls, sightings)


def stream_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's peak, mean and last viewer count across all of its sightings."""
    return audience.stream_audience(read_table(spark, data_dir, "sightings"))


def stream_game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stream into contiguous segments with the same game."""
    return audience.game_segments(read_table(spark, data_dir, "sightings"))
