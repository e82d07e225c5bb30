"""Streaming queries of the live collector: raw pages to tagged sightings and ended streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from airtally.config import Rules
from airtally.functions.times import utc_date
from airtally.jobs.reporting import log
from airtally.operators.audience import filter_heartbeat_polls
from airtally.operators.collection import poll_log
from airtally.operators.sessions import detect_ended_batch, deduplicate_per_poll
from airtally.schemas import DATE, LONG, STREAM, TIMESTAMP, struct
from airtally.sources import stream_pages
from airtally.sources.stored import StoredTable
from airtally.sources.stream_pages import LISTING_ORDER
from airtally.sources.tables import ending_table
from airtally.streaming.journal import TICK, Journal, Ticks
from airtally.streaming.runner import (
    POLLS_PER_PARTITION,
    start_incremental_refresh,
    start_foreach_batch,
    get_affected_partitions,
    get_state_folder,
)


def tagged_sighting_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """One row per tagged stream and poll."""
    return StoredTable(
        spark,
        output_dir,
        "tagged_sightings",
        struct(STREAM, poll_seq=LONG, polled_at=TIMESTAMP, poll_day=DATE),
        partition_by=("poll_day",),
        defaults={"poll_day": utc_date("polled_at")},
    )


def poll_log_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """One row per poll with a complete fetch. The max `poll_seq` is the collector's logical clock."""
    schema = struct(poll_seq=LONG, pages=LONG, tagged=LONG)
    return StoredTable(spark, output_dir, "poll_log", schema)


def _parse_tagged_pages(pages: DataFrame, rules: Rules) -> DataFrame:
    """Parse pages into their status metadata and tagged items, the only data that is journaled."""
    return stream_pages.parse_stream_pages(pages, rules).withColumn(
        TICK, col("poll_seq")
    )


def _evaluate_journaled_fetches(journal_df: DataFrame) -> DataFrame:
    return stream_pages.evaluate_fetches(stream_pages.get_page_metadata(journal_df))


def _extract_listings(journal_df: DataFrame) -> DataFrame:
    """Extract listings from journaled pages. Duplicates from repeated pages are removed downstream."""
    return stream_pages.listings(journal_df, _evaluate_journaled_fetches(journal_df))


def stream_sightings(
    pages: DataFrame, output_dir: str, rules: Rules = Rules(), every: str | None = None
) -> StreamingQuery:
    """Maintain the tagged sightings table. A fetch is included once all its pages have arrived."""

    def build_sightings(journal_df: DataFrame) -> DataFrame:
        return deduplicate_per_poll(_extract_listings(journal_df), LISTING_ORDER)

    table = tagged_sighting_table(pages.sparkSession, output_dir)
    parsed_df = _parse_tagged_pages(pages, rules)
    fetch_date = utc_date("fetched_at")
    return start_incremental_refresh(
        parsed_df,
        build_sightings,
        table,
        col("poll_seq"),
        every,
        filed_under=[fetch_date],
    )


def collect_endings(
    pages: DataFrame, output_dir: str, rules: Rules = Rules(), every: str | None = None
) -> StreamingQuery:
    """Record each tagged stream's last sighting once it has missed `rules.miss_limit` polls.

    Endings are appended as they are detected. If a late page invalidates one, its daily partition
    is rewritten.
    """
    spark = pages.sparkSession
    parsed_df = _parse_tagged_pages(pages, rules)
    miss_limit = rules.miss_limit
    endings_table = ending_table(spark, output_dir)
    polls_table = poll_log_table(spark, output_dir)
    journal = Journal(
        get_state_folder(endings_table) / "journal",
        parsed_df.schema,
        POLLS_PER_PARTITION,
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not (batch_polls := journal.append(batch_df)):
            return
        prior_poll, latest_poll = _update_poll_log(
            polls_table, journal.read(batch_polls), batch_polls, rules
        )
        affected_polls = _get_affected_ending_polls(batch_polls, prior_poll, miss_limit)
        sightings_df = _extract_listings(
            journal.read(affected_polls.widened(before=0, after=miss_limit))
        )
        ended_df = detect_ended_batch(
            sightings_df, lit(latest_poll), miss_limit, LISTING_ORDER
        )
        cohort = lit(rules.cohort)
        scope = affected_polls.contains(col("last_poll")) & (col("cohort") == cohort)
        partitions = get_affected_partitions(
            endings_table, journal.read(affected_polls), cohort, utc_date("fetched_at")
        )
        endings_table.replace_where(
            scope, ended_df.withColumn("cohort", cohort).filter(scope), partitions
        )

    return start_foreach_batch(parsed_df, process_batch, endings_table, every)


def _update_poll_log(
    polls_table: StoredTable, pages: DataFrame, batch_polls: Ticks, rules: Rules
) -> tuple[int | None, int | None]:
    """Update the poll log. Return its latest poll outside this batch and its latest overall."""
    poll_seq = col("poll_seq")
    in_batch = batch_polls.contains(poll_seq)
    polls_table.replace_where(in_batch, poll_log(_evaluate_journaled_fetches(pages)))
    polls_df = polls_table.read()
    for status in sorted(
        filter_heartbeat_polls(polls_df.filter(in_batch), rules.status_every).collect()
    ):
        log.info(
            "Poll %(poll_seq)d: %(tagged)d tagged streams on %(pages)d pages",
            status.asDict(),
        )
    return tuple(
        polls_df.agg(F.max(when(~in_batch, poll_seq)), F.max(poll_seq)).first()
    )


def _get_affected_ending_polls(
    batch_polls: Ticks, prior_poll: int | None, miss_limit: int
) -> Ticks:
    """Return the `last_poll` ranges of endings that `batch_polls` can add, update or invalidate.

    These cover up to `miss_limit` polls before each new page, plus any that time out when the
    logical clock jumps ahead. The clock is at least `prior_poll` both before and after this batch.
    """
    timeout_ranges = (
        [(prior_poll, prior_poll)]
        if prior_poll is not None and prior_poll < batch_polls.last
        else []
    )
    return Ticks.covering([*batch_polls.ranges, *timeout_ranges]).widened(
        before=miss_limit, after=0
    )
