"""Test that streaming jobs match the batch result regardless of arrival order or failures."""

import logging
import random
import time
from contextlib import nullcontext
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from airtally.config import Rules
from airtally.sources.inputs import read_table_stream
from airtally.sources.staging import StagedSwap
from airtally.sources.stored import StoredTable
from airtally.sources.tables import curated_stream_table, ending_table
from airtally.streaming import collector, curation, monitoring, sessions, watermarked
from airtally.streaming.journal import Journal, Ticks
from tests.awkward import EdgeCaseTableGenerator
from tests.rows import (
    DAY,
    POLL_INTERVAL_SECONDS,
    timestamp_at,
    body,
    day,
    ended,
    frame,
    append_input_files,
    live_item,
    make_poll,
    make_sighting,
    make_stream_page,
    make_video,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    stopping_at,
    unreadable,
)
from tests.test_sessions import POLLS_BY_STREAM

PAGES = ["stream_pages"]
SIGHTINGS = ["sightings"]
POLLED = ["sightings", "polls"]
JOBS = {
    "collect_ended_streams": (collector.collect_endings, ending_table, PAGES),
    "streaming_tagged_sightings": (
        collector.stream_sightings,
        collector.tagged_sighting_table,
        PAGES,
    ),
    "streaming_started_streams": (
        sessions.announce_starts,
        sessions.start_table,
        SIGHTINGS,
    ),
    "streaming_ended_sessions": (
        sessions.close_sessions,
        sessions.session_table,
        POLLED,
    ),
    "streaming_poll_status": (
        monitoring.report_poll_status,
        monitoring.status_table,
        POLLED,
    ),
    "streaming_hourly_audience": (
        monitoring.track_hourly_audience,
        monitoring.audience_table,
        SIGHTINGS,
    ),
    "streaming_curated_streams": (
        curation.curate_streams,
        curated_stream_table,
        ["ended_streams"],
    ),
    "streaming_broadcaster_registry": (
        curation.register_broadcasters,
        curation.registry_table,
        SIGHTINGS,
    ),
    "streaming_archive_match": (
        curation.link_archives,
        curation.archive_link_table,
        ["ended_streams", "video_snapshots"],
    ),
}
NUM_INPUT_BATCHES = 4

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def catch_up(spark, tmp_path):
    """Append input rows, run a job from its checkpoint, and return its output table."""

    def run_job(job, table_factory, options=None, **rows_by_source) -> StoredTable:
        data_dir = append_input_files(tmp_path / "data", **rows_by_source)
        output_dir = str(tmp_path / "output")
        streams = [read_table_stream(spark, data_dir, name) for name in rows_by_source]
        job(*streams, output_dir, **(options or {})).awaitTermination()
        return table_factory(spark, output_dir)

    return run_job


def crash_after_batch():
    original = DataStreamWriter.foreachBatch

    def for_each_batch(writer, batch_handler):
        def process_batch_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise SimulatedCrash

        return original(writer, process_batch_then_crash)

    return patch.object(DataStreamWriter, "foreachBatch", for_each_batch)


def crash_between_task_and_job_commit(table_name: str):
    """Simulate a crash during a table write, after the task commit but before the job commit."""
    original = DataFrameWriter.save

    def save(writer, path):
        if table_name not in Path(path).parts or "_state" in path:
            return original(writer, path)
        original(writer, f"{path}/_temporary/0/task_202401080000000000_0001_m_000000")
        raise SimulatedCrash

    return patch.object(DataFrameWriter, "save", save)


def split_into_batches(table_name: str, rng: random.Random) -> list[list[dict]]:
    """Split a table into time-ordered batches, assigning about 20% of rows to a random batch."""
    rows = EdgeCaseTableGenerator(seed=2).build(table_name)
    rows.sort(
        key=lambda row: row.get(
            "poll_seq", row.get("snapshot_date", row.get("file_day"))
        )
    )
    batches = [[] for _ in range(NUM_INPUT_BATCHES)]
    for row_index, row in enumerate(rows):
        on_time_batch = row_index * NUM_INPUT_BATCHES // len(rows)
        batches[
            rng.randrange(NUM_INPUT_BATCHES) if rng.random() < 0.2 else on_time_batch
        ].append(row)
    return batches


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_after_each_batch_and_crash_recovery(
    spark, catch_up, tmp_path, name
):
    job, table_factory, sources = JOBS[name]
    # Inject crashes before, after and during the table write.
    crashes_by_batch = {
        1: stopping_at(StoredTable, "_writer"),
        2: crash_after_batch(),
        3: crash_between_task_and_job_commit(table_factory(spark, "").name),
    }
    batches_by_source = {
        source: split_into_batches(source, random.Random(3)) for source in sources
    }
    for batch_index in range(NUM_INPUT_BATCHES):
        rows_by_source = {
            source: batches_by_source[source][batch_index] for source in sources
        }
        if batch_index in crashes_by_batch:
            with crashes_by_batch[batch_index], pytest.raises(StreamingQueryException):
                catch_up(job, table_factory, **rows_by_source)
            rows_by_source = dict.fromkeys(sources, [])
        assert_matches_sql(
            catch_up(job, table_factory, **rows_by_source).read(),
            name,
            tmp_path / "data",
        )


def make_single_stream_polls(*poll_seqs: int) -> dict[str, list[dict]]:
    """Build input rows for all jobs, where each poll has one stream seen in no other poll."""
    return {
        "stream_pages": [
            make_stream_page(poll_seq, body(live_item(poll_seq)))
            for poll_seq in poll_seqs
        ],
        "sightings": [make_sighting(poll_seq, poll_seq) for poll_seq in poll_seqs],
        "polls": [make_poll(poll_seq) for poll_seq in poll_seqs],
        "ended_streams": [
            ended(n, n * POLL_INTERVAL_SECONDS, n * POLL_INTERVAL_SECONDS + 60)
            for n in poll_seqs
        ],
        "video_snapshots": [
            make_video(n, n * POLL_INTERVAL_SECONDS // DAY, stream_id=n)
            for n in poll_seqs
        ],
    }


@pytest.mark.parametrize("name", JOBS)
def test_batch_prunes_old_partitions_and_appends_exactly_once_after_crash(
    spark, catch_up, tmp_path, name
):
    job, table_factory, sources = JOBS[name]

    def run_for_days(*days: int) -> StoredTable:
        rows_by_source = make_single_stream_polls(
            *(day_offset * DAY // POLL_INTERVAL_SECONDS for day_offset in days)
        )
        return catch_up(
            job, table_factory, **{source: rows_by_source[source] for source in sources}
        )

    table = run_for_days(*range(30))
    (bucket,) = spark.sql(
        f"SELECT pmod(hash({30 * DAY // POLL_INTERVAL_SECONDS}L), 16)"
    ).first()
    active_partitions = (f"={day(28)}/", f"={day(29)}/", f"bucket={bucket}/")
    old_files = [
        file
        for file in list_data_files(table.location.path)
        if not any(p in str(file) for p in active_partitions)
    ]
    # The status table has only one row per 30 polls and is read in full.
    with nullcontext() if name == "streaming_poll_status" else unreadable(old_files):
        crash = crash_between_task_and_job_commit(table.name)
        with crash, pytest.raises(StreamingQueryException):
            run_for_days(30)
        run_for_days()
    assert_matches_sql(table.read(), name, tmp_path / "data")


def test_late_row_for_same_poll_can_move_stream_to_another_hour(catch_up, tmp_path):
    for row in (
        make_sighting(1, 0, polled_at=timestamp_at(DAY - 1)),
        make_sighting(1, 0, 1, polled_at=timestamp_at(DAY)),
    ):
        table = catch_up(
            monitoring.track_hourly_audience, monitoring.audience_table, sightings=[row]
        )
    assert collect_sorted_rows(table.read(), "hour_start", "streams") == [
        (timestamp_at(DAY), 1)
    ]


def test_upsert_finds_stream_in_week_partition_modified_by_another_job(spark, catch_up):
    def run_curation(*records) -> StoredTable:
        return catch_up(
            curation.curate_streams, curated_stream_table, ended_streams=list(records)
        )

    run_curation(ended(1))
    run_curation(ended(2, 7 * DAY, 8 * DAY)).merge(
        frame(spark, "ended_streams", [ended(-(2**62))])
    )
    table = run_curation(ended(-(2**62), 14 * DAY, 15 * DAY))
    assert collect_sorted_rows(table.read(), "id", "start_week") == [
        (-(2**62), day(14)),
        (1, day(0)),
        (2, day(7)),
    ]


def test_registry_loses_no_data_when_system_clock_moves_backward(catch_up, tmp_path):
    for hour, rows in (
        (2, [make_sighting(1, 0)]),
        (1, [make_sighting(1, 1), make_sighting(2, 1, user_id=1)]),
    ):
        with patch.object(
            F, "current_timestamp", lambda: lit(timestamp_at(hour * 3600))
        ):
            table = catch_up(
                curation.register_broadcasters, curation.registry_table, sightings=rows
            )
    assert collect_sorted_rows(table.read(), "user_id", "streams") == [(1, 2)]


def test_registry_recovers_interrupted_append_without_double_counting(catch_up):
    def run_registry(*stream_ids: int) -> StoredTable:
        rows = [make_sighting(stream_id, 0, user_id=1) for stream_id in stream_ids]
        return catch_up(
            curation.register_broadcasters, curation.registry_table, sightings=rows
        )

    run_registry(1)
    with stopping_at(StagedSwap, "finish"), pytest.raises(StreamingQueryException):
        run_registry(2)
    assert collect_sorted_rows(run_registry().read(), "user_id", "streams") == [(1, 2)]


def make_empty_polls(*poll_seqs: int) -> list[dict]:
    return [make_stream_page(poll_seq, body()) for poll_seq in poll_seqs]


def test_collector_appends_for_in_order_pages_and_corrects_for_late_pages(
    catch_up, caplog
):
    def run_collector(*pages) -> StoredTable:
        return catch_up(
            collector.collect_endings, ending_table, stream_pages=list(pages)
        )

    def read_endings(table: StoredTable) -> list[tuple]:
        return collect_sorted_rows(table.read(), "id", "last_poll")

    with caplog.at_level(logging.INFO, "airtally"):
        table = run_collector(
            make_stream_page(0, body(live_item(1))),
            make_stream_page(1, body(live_item(2))),
            *make_empty_polls(5),
        )
    assert caplog.messages == ["Poll 0: 1 tagged streams on 1 pages"]
    assert read_endings(table) == [(1, 0)]
    initial_files = list_data_files(table.location.path)
    assert read_endings(run_collector(*make_empty_polls(500))) == [(1, 0), (2, 1)]
    assert initial_files < list_data_files(table.location.path)
    assert read_endings(run_collector(make_stream_page(3, body(live_item(1))))) == [
        (1, 3),
        (2, 1),
    ]
    # A synthetic failed page invalidates the only recent poll, which rolls back the poll clock.
    assert read_endings(run_collector(make_stream_page(500, "<html>", page_no=1))) == []


def test_collector_applies_custom_rules(catch_up):
    items = [
        live_item(1),
        live_item(2, language="de", tags=["Kunst"]),
        live_item(3, language="de", tag_ids=["k"]),
    ]
    rules = Rules(tag_id="k", word="kunst", language="de", miss_limit=1, cohort="art")
    pages = [make_stream_page(0, body(*items)), *make_empty_polls(1)]
    table = catch_up(
        collector.collect_endings, ending_table, {"rules": rules}, stream_pages=pages
    )
    assert collect_sorted_rows(table.read(), "cohort", "id") == [("art", 2), ("art", 3)]


def test_running_query_processes_new_files_as_they_arrive(spark, tmp_path):
    data_dir = append_input_files(tmp_path, sightings=[make_sighting(1, 9)])
    output_dir = str(tmp_path / "output")
    stream_df = read_table_stream(spark, data_dir, "sightings", files_per_batch=1)
    query = sessions.announce_starts(stream_df, output_dir, every="100 milliseconds")
    try:
        append_input_files(tmp_path, sightings=[make_sighting(2, 10)])
        append_input_files(tmp_path, sightings=[make_sighting(1, 4)])
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    finally:
        query.stop()
    starts_df = sessions.start_table(spark, output_dir).read()
    assert collect_sorted_rows(starts_df, "id", "poll_seq") == [(1, 4), (2, 10)]


def test_long_session_is_extended_without_rereading_early_polls(catch_up, monkeypatch):
    def run_sessionization(seen_polls: range, latest_poll: int) -> list[tuple]:
        sightings = [
            make_sighting(1, poll_seq, viewer_count=1000 - poll_seq)
            for poll_seq in seen_polls
        ]
        table = catch_up(
            sessions.close_sessions,
            sessions.session_table,
            sightings=sightings,
            polls=[make_poll(latest_poll)],
        )
        return collect_sorted_rows(
            table.read(), "first_poll", "last_poll", "polls_seen", "peak_viewers"
        )

    assert run_sessionization(range(0, 300, 5), latest_poll=299) == []
    with stopping_at(Journal, "read", lambda _, ticks: ticks.first < 250):
        assert run_sessionization(range(300, 320), latest_poll=323) == []
        assert run_sessionization(range(0), latest_poll=324) == [(0, 319, 80, 1000)]
        assert run_sessionization(range(324, 325), latest_poll=325) == []


def test_watermarked_endings_are_emitted_on_fifth_missed_poll_across_restarts(catch_up):
    all_endings = [(1, 2), (2, 5), (3, 0), (3, 6), (4, 1)]
    for poll_seqs in ([0, 1, 2, 3, 4], [5], [6], [7, 8, 9], [10, 11]):
        tagged_sightings = [
            make_sighting(stream_id, n)
            for stream_id, seen_polls in POLLS_BY_STREAM.items()
            for n in seen_polls
            if n in poll_seqs
        ]
        table = catch_up(
            watermarked.follow_endings,
            watermarked.prompt_ending_table,
            {"late_polls": 0},
            sightings=[*tagged_sightings, make_sighting(99, poll_seqs[-1], tags=[])],
            polls=[make_poll(poll_seq) for poll_seq in poll_seqs],
        )
        expected = [
            (stream_id, last_poll)
            for stream_id, last_poll in all_endings
            if last_poll + 5 <= poll_seqs[-1]
        ]
        assert collect_sorted_rows(table.read(), "id", "last_poll") == expected


def test_watermarked_endings_accept_late_sightings_and_warn_on_dropped_rows(
    catch_up, caplog
):
    def run_watermarked_job(seen_polls: list[int], latest_poll: int) -> list[tuple]:
        table = catch_up(
            watermarked.follow_endings,
            watermarked.prompt_ending_table,
            {"late_polls": 4},
            sightings=[
                *(make_sighting(1, poll_seq) for poll_seq in seen_polls),
                make_sighting(99, latest_poll, tags=[]),
            ],
            polls=[make_poll(latest_poll)],
        )
        return collect_sorted_rows(table.read(), "last_poll")

    assert run_watermarked_job([0], latest_poll=7) == []
    assert run_watermarked_job([3], latest_poll=11) == []
    assert run_watermarked_job([], latest_poll=12) == [(3,)]
    assert "too late" not in caplog.text
    assert run_watermarked_job([1], latest_poll=13) == [(3,)]
    deadline = time.monotonic() + 20
    while "1 rows came too late" not in caplog.text:
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_watermark_never_advances_past_processed_sightings(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.01"
    output_dir = str(tmp_path / "output")
    sightings = (
        pq.read_table(sample_dir / "sightings.parquet").sort_by("poll_seq").to_pylist()
    )
    for batch_index in range(6):
        append_input_files(
            tmp_path,
            sightings=sightings[
                batch_index
                * len(sightings)
                // 6 : (batch_index + 1)
                * len(sightings)
                // 6
            ],
        )
    data_dir = append_input_files(
        tmp_path, polls=pq.read_table(sample_dir / "polls.parquet").to_pylist()
    )
    streams = [
        read_table_stream(spark, data_dir, name, files_per_batch=1) for name in POLLED
    ]
    watermarked.follow_endings(*streams, output_dir, late_polls=0).awaitTermination()
    endings_df = watermarked.prompt_ending_table(spark, output_dir).read()
    assert_matches_sql(
        endings_df, "backfill_ended_streams", tmp_path, ignoring="emitted_poll"
    )


def test_tick_ranges_merge_only_when_adjacent_or_overlapping():
    ticks = Ticks.covering([(9, 9), (1, 2), (3, 3), (20, 21)])
    assert ticks.ranges == ((1, 3), (9, 9), (20, 21))
    assert ticks.widened(before=5, after=0).ranges == ((-4, 9), (15, 21))
    assert ticks.overlaps(4, 9) and not ticks.overlaps(4, 8) and not Ticks.covering([])
