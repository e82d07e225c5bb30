"""Tests for batch job output, reruns and crash recovery. All input is synthetic."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtally.config import NEW_COHORT, OLD_COHORT
from airtally.jobs import (
    consolidate,
    endings,
    exports,
    imports,
    merge,
    profiles,
    refresh,
    video_catalog,
    video_snapshot,
    work_lists,
)
from airtally.sources import tables
from airtally.sources.files import Location
from airtally.sources.inputs import SchemaMismatchError, read_table_stream, read_table
from airtally.sources.staging import StagedSwap
from airtally.sources.stored import StoredTable
from airtally.streaming import collector
from tests import rows
from tests.rows import (
    DAY,
    NEW_HEADER,
    timestamp_at,
    body,
    day,
    make_day_file_rows,
    ended,
    append_input_files,
    make_poll,
    record,
    make_sighting,
    make_video,
    make_video_page,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    list_data_files,
    recorded_plans,
    collect_sorted_rows,
    settings,
    stopping_at,
)

UNTRUNCATED_FILTERS_CONF = {"spark.sql.maxMetadataStringLength": "999"}


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def written(spark, output):
    return lambda name, *columns: collect_sorted_rows(
        spark.read.parquet(f"{output}/{name}"), *columns
    )


def make_stream_record(id, end_time="10:00:00") -> str:
    timestamps = {
        "started_at": "2024-01-08T00:00:00Z",
        "_custom_ended_at": f"2024-01-08T{end_time}Z",
    }
    return record(NEW_HEADER, id=id, user_id=1, **timestamps)


def test_consolidation_quarantines_reports_and_preserves_other_cohorts(
    spark, tmp_path, output, written
):
    records = [
        make_stream_record(1),
        "short",
        NEW_HEADER,
        make_stream_record(1, "11:00:00"),
        make_stream_record(2),
    ]
    file_rows = make_day_file_rows(NEW_COHORT, "a.csv", NEW_HEADER, *records)
    file_rows += make_day_file_rows(
        OLD_COHORT, "a.csv", NEW_HEADER, make_stream_record(1)
    )
    consolidate.consolidate_stream_files(
        spark,
        append_input_files(tmp_path / "first", day_file_records=file_rows),
        output,
    )
    quarantined = written(
        "quarantine/stream_records", "file_name", "record_no", "problem"
    )
    assert quarantined == [("a.csv", 2, "bad_shape"), ("a.csv", 3, "bad_id")]
    assert written("reports/stream_files") == [
        (OLD_COHORT, 0, 0, 1, 1, timestamp_at(0), timestamp_at(0)),
        (NEW_COHORT, 1, 0, 2, 1, timestamp_at(0), timestamp_at(0)),
    ]
    second_run_dir = append_input_files(
        tmp_path / "later",
        day_file_records=make_day_file_rows(NEW_COHORT, "b.csv", "id", "3"),
    )
    consolidate.consolidate_stream_files(
        spark, second_run_dir, output, cohorts=[NEW_COHORT]
    )
    assert written("streams", "cohort", "id") == [(OLD_COHORT, 1), (NEW_COHORT, 3)]


def test_video_consolidation_preserves_unknown_fields(spark, tmp_path, output, written):
    file_rows = make_day_file_rows(
        "videos", "1.csv", "id,view_count", "1,10", "1,10", "1,20"
    )
    file_rows += make_day_file_rows(
        "videos", "2.csv", "view_count,id,viewable,novelty", '30,1,public,"a,b"'
    )
    consolidate.consolidate_video_files(
        spark, append_input_files(tmp_path, day_file_records=file_rows), output
    )
    ((view_count, viewable, extra_fields),) = written(
        "videos", "view_count", "viewable", "extra_fields"
    )
    assert (view_count, viewable, json.loads(extra_fields)) == (
        30,
        "public",
        {"novelty": "a,b"},
    )
    assert written("reports/video_files", "surplus_before", "surplus_after") == [(2, 0)]


def test_pages_of_incomplete_fetches_are_quarantined(spark, tmp_path, output, written):
    pages = [
        rows.make_stream_page(0, body(last=False)),
        rows.make_stream_page(0, "", 1),
        rows.make_stream_page(1, body()),
    ]
    imports.import_stream_pages(
        spark, append_input_files(tmp_path, stream_pages=pages), output
    )
    assert written("quarantine/stream_pages", "poll_seq", "page_no", "failed") == [
        (0, 0, False),
        (0, 1, True),
    ]


def test_failed_lookups_are_quarantined(spark, tmp_path, output, written):
    responses = [
        rows.make_lookup(1, "users", "id=1", "<html>"),
        rows.make_lookup(
            2,
            "channels",
            "broadcaster_id=1",
            [{"broadcaster_id": "1", "tags": ["a", "b"]}],
        ),
    ]
    profiles.rebuild_profiles(
        spark,
        append_input_files(tmp_path, lookup_pages=responses, ended_streams=[ended(1)]),
        output,
    )
    failures = written("quarantine/lookup_responses", "request_key", "failed_body")
    assert failures == [("id=1", "<html>")]
    assert written("profiles", "id", "_channel_tags") == [(1, ["a", "b"])]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (refresh.refresh_curated_tables, "refresh_curated_tables"),
        (refresh.run_study, "tag_share_from_raw_inputs"),
    ],
)
def test_rebuild_resumes_from_last_completed_table_after_crash(
    spark, awkward_dir, output, job, name
):
    crash_before_videos = stopping_at(
        StoredTable, "overwrite", lambda table, *_: table.name == "videos"
    )
    with crash_before_videos, pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, output)
    assert not Path(output, "videos").exists()
    completed_files = list_data_files(f"{output}/streams")
    assert_matches_sql(job(spark, awkward_dir, output), name, awkward_dir)
    assert completed_files and list_data_files(f"{output}/streams") == completed_files


def test_refresh_rebuilds_when_input_changes(spark, tmp_path, output, written):
    data_dir = append_input_files(
        tmp_path, ended_streams=[ended(1)], video_snapshots=[], accounts=[], channels=[]
    )
    refresh.refresh_curated_tables(spark, data_dir, output)
    refresh.refresh_curated_tables(
        spark, append_input_files(tmp_path, ended_streams=[ended(2)]), output
    )
    assert written("streams", "id") == [(1,), (2,)]


def test_refresh_writes_nothing_when_input_column_is_missing(spark, tmp_path, output):
    data_dir = append_input_files(
        tmp_path, ended_streams=[ended(1)], video_snapshots=[], accounts=[]
    )
    pq.write_table(
        rows.make_arrow_table("channels", []).drop_columns("tags"),
        tmp_path / "channels.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="channels.tags"):
        refresh.refresh_curated_tables(spark, data_dir, output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (merge.merge_day_files, "merge_day_files_into_streams"),
        (merge.upsert_videos, "upsert_curated_videos"),
        (merge.upsert_accounts, "upsert_accounts"),
    ],
)
def test_merge_is_idempotent_after_crash(spark, awkward_dir, output, job, name):
    with stopping_at(StagedSwap, "finish"), pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, output)
    rerun_df = job(spark, awkward_dir, output)
    assert_matches_sql(rerun_df, name, awkward_dir, ignoring="action")
    assert not {"inserted", "updated"} & {
        action for (action,) in collect_sorted_rows(rerun_df, "action")
    }


def test_backfill_overwrites_only_covered_partitions(spark, tmp_path, output, written):
    def run_backfill(subdir: str, first_poll: int, stream_ids: list[int]) -> None:
        polls = [make_poll(poll_seq) for poll_seq in range(first_poll, first_poll + 6)]
        sightings = [make_sighting(id, first_poll) for id in stream_ids]
        endings.backfill_endings(
            spark,
            append_input_files(tmp_path / subdir, polls=polls, sightings=sightings),
            output,
        )

    next_day_poll = DAY // rows.POLL_INTERVAL_SECONDS
    run_backfill("monday", 0, [1])
    run_backfill("tuesday", next_day_poll, [2])
    run_backfill("tuesday again", next_day_poll, [3])
    assert written("ended_streams.parquet", "id", "end_day") == [
        (1, day(0)),
        (3, day(1)),
    ]
    run_backfill("monday again", 0, [])
    assert collect_sorted_rows(tables.ending_table(spark, output).read(), "id") == [
        (3,)
    ]


def test_backfill_preserves_endings_it_cannot_rebuild(spark, data_root, output):
    data_dir = str(data_root / "sf0.01")
    table = tables.ending_table(spark, output)
    pages = read_table_stream(spark, data_dir, "stream_pages")
    collector.collect_endings(pages, output).awaitTermination()
    streamed = collect_sorted_rows(table.read(), "id", "last_poll", "end_day")
    for _ in range(2):
        backfilled = endings.backfill_endings(spark, data_dir, output)
    backfilled = collect_sorted_rows(backfilled, "id", "last_poll", "end_day")
    assert {row[2] for row in streamed} & {row[2] for row in backfilled}
    assert collect_sorted_rows(table.read(), "id", "last_poll", "end_day") == sorted(
        streamed + backfilled
    )


def test_late_arriving_rows_are_appended_for_any_file_day(
    spark, tmp_path, output, written
):
    initial_rows = [ended(1, file_day=day(1)), ended(2, file_day=day(2))]
    late_rows = [
        ended(3, file_day=day(0)),
        initial_rows[0],
        ended(4, file_day=day(2)),
        ended(5, file_day=day(3)),
    ]
    files_per_run = []
    for records in (initial_rows, late_rows, []):
        daily_df = endings.append_new_file_days(
            spark, append_input_files(tmp_path, ended_streams=records), output
        )
        assert_matches_sql(daily_df, "append_daily_streams", tmp_path)
        files_per_run.append(list_data_files(output))
    assert files_per_run[0] < files_per_run[1] == files_per_run[2]


def test_upsert_merges_new_days_and_late_arriving_rows(spark, tmp_path, output):
    batches = [
        [make_video(1, 0, view_count=1), make_video(1, 1, view_count=2)],
        [
            make_video(1, 2, view_count=99),
            make_video(2, 2, view_count=5),
            make_video(1, 3, view_count=3),
        ],
        [make_video(2, 0, view_count=50), make_video(3, 1)],
    ]
    for batch in batches:
        videos = merge.upsert_videos(
            spark, append_input_files(tmp_path, video_snapshots=batch), output
        )
        assert_matches_sql(videos, "upsert_curated_videos", tmp_path, ignoring="action")
    assert collect_sorted_rows(videos, "id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]


def test_video_details_are_preserved_from_fetch_to_export(spark, tmp_path):
    item = {
        "id": 10,
        "stream_id": 1,
        "description": "two\nlines",
        "url": "https://example.com/10",
    }
    pages = [make_video_page(1, body(item))]
    data_dir = append_input_files(
        tmp_path, ended_streams=[ended(1)], video_pages=pages, accounts=[], channels=[]
    )
    video_snapshot.take_video_snapshots(spark, data_dir, data_dir)
    expected = [(item["description"], item["url"])]
    for job in (merge.upsert_videos, exports.export_videos):
        assert (
            collect_sorted_rows(job(spark, data_dir, data_dir), "description", "url")
            == expected
        )
    refresh.refresh_curated_tables(spark, data_dir, data_dir)
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/videos"), "description", "url"
        )
        == expected
    )


def test_upsert_preserves_details_missing_from_snapshot(spark, tmp_path, output):
    file_rows = make_day_file_rows("videos", "1.csv", "id,view_count,url", "1,10,u")
    data_dir = append_input_files(
        tmp_path,
        day_file_records=file_rows,
        video_snapshots=[make_video(1, view_count=20)],
    )
    consolidate.consolidate_video_files(spark, data_dir, output)
    assert collect_sorted_rows(
        merge.upsert_videos(spark, data_dir, output), "view_count", "url"
    ) == [(20, "u")]


def test_catalog_handles_new_days_late_pages_new_files_and_crashes(
    spark, tmp_path, output, written
):
    def update_catalog(**new_inputs) -> list[tuple]:
        videos = video_catalog.update_video_catalog(
            spark, append_input_files(tmp_path, **new_inputs), output
        )
        assert_matches_sql(videos, "update_video_catalog", tmp_path)
        return collect_sorted_rows(videos, "id", "source", "view_count", "url")

    def make_page(view_count: int, id: int = 1, **page_kwargs) -> dict:
        item = {
            "id": id,
            "stream_id": None,
            "view_count": view_count,
            "url": f"u{view_count}",
        }
        return make_video_page(1, body(item), **page_kwargs)

    file_rows = make_day_file_rows(
        "videos", "a.csv", "id,view_count,url", "1,5,file", "2,7,kept", "x,,"
    )
    unchanged_row = (2, "file", 7, "kept")
    first_run = update_catalog(
        day_file_records=file_rows,
        video_pages=[make_page(5, attempt=2), make_page(6, snapshot=3)],
    )
    assert first_run == [(1, "fetch", 6, "u6"), unchanged_row]
    assert update_catalog(video_pages=[make_video_page(1, "", 1, snapshot=3)]) == [
        (1, "fetch", 5, "u5"),
        unchanged_row,
    ]
    crash_during_merge = stopping_at(
        StagedSwap, "finish", lambda swap: swap.target.name == "videos"
    )
    with crash_during_merge, pytest.raises(SimulatedCrash):
        update_catalog(video_pages=[make_page(9, snapshot=1)])
    assert update_catalog() == [(1, "fetch", 9, "u9"), unchanged_row]
    assert len(update_catalog(video_pages=[make_page(1, id=3, snapshot=2)])) == 3
    # A failed page invalidates the second day; a complete earlier attempt arrives for the first.
    late_pages = [
        make_video_page(1, None, page_no=1, snapshot=1),
        make_page(4, attempt=1),
    ]
    assert update_catalog(video_pages=late_pages)[:2] == [
        (1, "file", 5, "file"),
        unchanged_row,
    ]
    assert written("quarantine/video_attempts", "snapshot_date") == [
        (day(1),),
        (day(3),),
    ]
    assert (
        len(
            update_catalog(
                day_file_records=make_day_file_rows("videos", "b.csv", "id", "4")
            )
        )
        == 4
    )
    files_before = list_data_files(f"{output}/videos")
    assert (
        len(update_catalog()) == 4
        and list_data_files(f"{output}/videos") == files_before
    )


def test_published_days_are_skipped_by_predicate_pushdown(spark, tmp_path, output):
    def take_snapshot(snapshot_day: int):
        page = make_video_page(
            1, body({"id": 10, "stream_id": 1}), snapshot=snapshot_day
        )
        data_dir = append_input_files(
            tmp_path, ended_streams=[ended(1)], video_pages=[page]
        )
        return video_snapshot.take_video_snapshots(spark, data_dir, output)

    take_snapshot(0)
    with settings(spark, UNTRUNCATED_FILTERS_CONF), recorded_plans(spark) as plans:
        assert collect_sorted_rows(take_snapshot(1), "snapshot_date") == [(day(1),)]
    (scan_plan,) = [plan for plan in plans if "video_pages.parquet" in plan]
    assert f"Not(EqualTo(snapshot_date,{day(0)}))" in scan_plan


@pytest.mark.parametrize(
    "job", [consolidate.consolidate_stream_files, consolidate.consolidate_video_files]
)
def test_consolidation_parses_each_record_once(spark, awkward_dir, output, job):
    with settings(spark, UNTRUNCATED_FILTERS_CONF), recorded_plans(spark) as plans:
        collect_sorted_rows(job(spark, awkward_dir, output))
    assert "".join(plans).count("Not(EqualTo(record_no,0))") == 1


def test_append_accumulates_batches_and_is_idempotent(spark, tmp_path, output, written):
    data_dir = append_input_files(
        tmp_path,
        ended_streams=[ended(1), ended(1), ended(2, end=None, file_day=day(1))],
    )
    endings.append_new_file_days(spark, data_dir, output)
    append_input_files(tmp_path, ended_streams=[ended(3, file_day=day(4))])
    with stopping_at(StagedSwap, "finish"), pytest.raises(SimulatedCrash):
        endings.append_new_file_days(spark, data_dir, output)
    append_input_files(tmp_path, ended_streams=[ended(4, file_day=day(5))])
    for _ in range(2):
        endings.append_new_file_days(spark, data_dir, output)
    expected = [(1, day(0)), (1, day(0)), (2, None), (3, day(0)), (4, day(0))]
    assert written("daily_streams", "id", "end_day") == expected


def test_snapshot_is_published_once_atomically_and_only_when_complete(
    spark, tmp_path, output, written
):
    def take_snapshot(*pages) -> list[tuple]:
        video_snapshot.take_video_snapshots(
            spark, append_input_files(tmp_path, video_pages=list(pages)), output
        )
        return collect_sorted_rows(
            video_snapshot.snapshot_table(spark, output).read(), "snapshot_date", "id"
        )

    append_input_files(
        tmp_path, ended_streams=[ended(1, user_id=1), ended(2, user_id=2)]
    )
    successful_page = make_video_page(1, body({"id": 10, "stream_id": 1}), attempt=2)
    assert take_snapshot(successful_page, make_video_page(2, None)) == []
    assert written("work_lists/pending_broadcasters", "user_id", "attempts") == [(2, 1)]
    crash_before_publish = stopping_at(
        Location, "rename", lambda _, target: "snapshot_date=" in target.path
    )
    with crash_before_publish, pytest.raises(SimulatedCrash):
        take_snapshot(make_video_page(2, body(), attempt=2))
    assert not Path(output, "video_snapshots.parquet").exists()
    assert take_snapshot() == [(day(0), 10)]
    assert written("reports/video_fetch") == [(day(0), 1, 0)]
    assert take_snapshot(make_video_page(1, body({"id": 11, "stream_id": 1}))) == [
        (day(0), 10)
    ]
    published_df = read_table(spark, output, "video_snapshots")
    assert collect_sorted_rows(published_df, "snapshot_date", "id") == [(day(0), 10)]


def test_work_list_is_overwritten(spark, tmp_path, output, written):
    for user_id in (1, 2):
        data_dir = append_input_files(
            tmp_path / str(user_id), ended_streams=[ended(1, user_id=user_id)]
        )
        work_lists.list_lookup_batches(spark, data_dir, output)
    assert written("work_lists/lookup_batches", "users_query") == [("id=2",)]


@pytest.mark.usefixtures("cluster_plans")
def test_stream_export_is_standard_csv_sorted_by_start_time(spark, awkward_dir, output):
    exported_df = exports.export_streams(spark, awkward_dir, output)
    records = []
    for path in sorted(
        Path(output, "csv/streams", f"cohort={NEW_COHORT}").glob("*.csv")
    ):
        with path.open(encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file, strict=True)
            records += reader
            assert ",".join(reader.fieldnames) == NEW_HEADER
    start_times = [row["started_at"] for row in records]
    assert start_times == sorted(start_times)
    expected = collect_sorted_rows(
        exported_df.filter(exported_df.cohort == NEW_COHORT), "id", "title"
    )
    assert sorted((int(row["id"]), row["title"] or None) for row in records) == expected
