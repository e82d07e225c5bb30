"""Streaming jobs that detect the starts and ends of tagged streams as sightings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.config import Rules
from airtally.functions.times import utc_date
from airtally.operators.filters import filter_tagged
from airtally.operators.relational import union_by_name
from airtally.operators.sessions import detect_started, session_progress
from airtally.schemas import DATE, ENDED_AT, LONG, STRING, TIMESTAMP, struct
from airtally.sources.stored import StoredTable
from airtally.streaming.journal import TICK, Journal, Ticks
from airtally.streaming.runner import (
    POLLS_PER_PARTITION,
    start_incremental_refresh,
    start_foreach_batch,
    get_affected_partitions,
    get_state_folder,
)
from airtally.workspace import materialize

POLLS_PER_SNAPSHOT = 16

_SESSION = struct(
    id=LONG,
    last_poll=LONG,
    first_poll=LONG,
    polls_seen=LONG,
    peak_viewers=LONG,
    user_id=LONG,
    title=STRING,
    _custom_ended_at=TIMESTAMP,
)


def start_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of start events, with one row each time a tagged stream appears."""
    schema = struct(
        id=LONG,
        poll_seq=LONG,
        user_id=LONG,
        title=STRING,
        polled_at=TIMESTAMP,
        delay_s=LONG,
        poll_day=DATE,
    )
    defaults = {"poll_day": utc_date("polled_at")}
    return StoredTable(
        spark,
        output_dir,
        "starts",
        schema,
        partition_by=("poll_day",),
        defaults=defaults,
    )


def session_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the sessions table, with one row per closed session of a tagged stream."""
    schema = struct(_SESSION, end_day=DATE)
    defaults = {"end_day": utc_date(ENDED_AT)}
    return StoredTable(
        spark,
        output_dir,
        "sessions",
        schema,
        partition_by=("end_day",),
        defaults=defaults,
    )


def _select_tagged_sightings(
    sightings: DataFrame, rules: Rules, *columns: str
) -> DataFrame:
    selected_columns = [
        "id",
        "poll_seq",
        "page_no",
        "user_id",
        "title",
        "polled_at",
        *columns,
    ]
    tagged = filter_tagged(sightings, rules.tag_id, rules.word)
    return tagged.select(*selected_columns, col("poll_seq").alias(TICK))


def announce_starts(
    sightings: DataFrame,
    output_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Record a start event when a tagged stream first appears, or reappears after ending."""
    return start_incremental_refresh(
        _select_tagged_sightings(sightings, rules, "started_at"),
        lambda df: detect_started(df, rules.miss_limit),
        start_table(sightings.sparkSession, output_dir),
        col("poll_seq"),
        every,
        filed_under=[utc_date("polled_at")],
        looks_back=rules.miss_limit,
    )


def close_sessions(
    sightings: DataFrame,
    polls: DataFrame,
    output_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Write a session summary once a tagged stream has missed `rules.miss_limit` polls."""
    heartbeats = polls.select("poll_seq", col("poll_seq").alias(TICK))
    events = union_by_name(
        _select_tagged_sightings(sightings, rules, "viewer_count"), heartbeats
    )
    table = session_table(sightings.sparkSession, output_dir)
    tracker = _SessionTracker(table, events.schema, rules.miss_limit)
    return start_foreach_batch(events, tracker.advance, table, every)


class _SessionTracker:
    """Maintains the closed sessions table from sightings and polls (rows with a null `id`).

    A session can last for days, so it is not recomputed from its start. Every `stride` polls, the
    open sessions are snapshotted with their running totals. Each batch replays from the latest
    snapshot before its earliest poll.
    """

    def __init__(self, closed: StoredTable, event_schema: StructType, misses: int):
        state_folder = get_state_folder(closed)
        self.closed = closed
        self.misses = misses
        self.stride = max(POLLS_PER_SNAPSHOT, misses)
        self.journal = Journal(
            state_folder / "journal", event_schema, POLLS_PER_PARTITION
        )
        self.snapshots = StoredTable(
            closed.spark,
            state_folder.path,
            "open_sessions",
            struct(_SESSION, open_at=LONG, folder=LONG),
            partition_by=("folder",),
            defaults={"folder": floor(col("open_at") / POLLS_PER_PARTITION)},
        )

    def advance(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Process a micro-batch. The table's stamp is the high-water mark of processed polls."""
        if not (batch_ticks := self.journal.append(batch_df)):
            return
        previous_poll = int(stamp) if (stamp := self.closed.stamp()) else None
        polls = self.journal.read(batch_ticks).filter(col("id").isNull())
        (latest_poll,) = polls.agg(
            greatest(F.max("poll_seq"), lit(previous_poll))
        ).first()
        earliest = (
            self.journal.extent().first
            if previous_poll is None
            else min(previous_poll + 1, batch_ticks.first)
        )
        self._replay(earliest - earliest % self.stride, latest_poll)
        if latest_poll is not None:
            self.closed.set_stamp(str(latest_poll))

    def _replay(self, since: int, latest_poll: int | None) -> None:
        """Recompute the snapshots after poll `since` and the sessions not yet closed by then."""
        last_poll = col("last_poll")
        next_poll = col("next_poll")
        open_at = col("open_at")
        replay_ticks = Ticks.covering([(since, self.journal.extent().last)])
        partitions = self.snapshots.partitions()
        recent_partitions = [
            name
            for name in partitions
            if int(name.split("=")[1]) >= since // POLLS_PER_PARTITION
        ]
        events = self.journal.read(replay_ticks)
        open_sessions = self.snapshots.read(recent_partitions).filter(open_at == since)
        ends_session = next_poll.isNull() | (next_poll - last_poll > self.misses)
        ends_stride = next_poll.isNull() | (next_poll >= open_at)
        progress_df = materialize(
            session_progress(
                events.filter(col("id").isNotNull()), self.misses, open_sessions
            )
            .withColumn(
                "open_at", last_poll - pmod(last_poll, self.stride) + self.stride
            )
            .filter(ends_session | ends_stride)
        )
        is_open = ends_stride & (last_poll + self.misses >= open_at) & (open_at > since)
        self.snapshots.replace_where(
            open_at > since, progress_df.filter(is_open), recent_partitions
        )
        is_closed = ends_session & (last_poll + self.misses <= lit(latest_poll))
        end_candidates = self.journal.read(
            replay_ticks.widened(before=self.misses, after=0)
        )
        affected_days = get_affected_partitions(
            self.closed, end_candidates, utc_date("polled_at")
        )
        self.closed.replace_where(
            last_poll >= since - self.misses,
            progress_df.filter(is_closed),
            affected_days,
        )
