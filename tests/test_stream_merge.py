"""Test the merge of daily files into the curated streams and its shuffles, on synthetic input."""

import re

import pyarrow.parquet as pq
import pytest

from airtally.config import NEW_COHORT, OLD_COHORT
from airtally.jobs.merge import merge_day_files
from airtally.operators import relational
from airtally.schemas import ENDED_AT
from airtally.sources import stored
from tests.rows import (
    DAY,
    HOUR,
    NEW_HEADER,
    timestamp_at,
    make_day_file_rows,
    ended,
    append_input_files,
    record,
)
from tests.support import list_data_files, recorded_plans, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("cluster_plans")

WEEK = 7 * DAY


def make_stream_record(id, start, end, title="") -> str:
    timestamps = {"started_at": timestamp_at(start), ENDED_AT: timestamp_at(end)}
    fields = {
        name: f"{time:%Y-%m-%dT%H:%M:%SZ}" for name, time in timestamps.items() if time
    }
    return record(NEW_HEADER, id=id, title=title, **fields)


@pytest.fixture
def merged(spark, tmp_path):
    def run_merge(existing_rows: list[dict], *incoming_records: str):
        day_file_rows = make_day_file_rows(
            NEW_COHORT, "new.csv", NEW_HEADER, *incoming_records
        )
        data_dir = append_input_files(
            tmp_path / "in", ended_streams=existing_rows, day_file_records=day_file_rows
        )
        return merge_day_files(spark, data_dir, str(tmp_path / "out"))

    return run_merge


def test_each_write_shuffles_and_sorts_streams_once(spark, merged):
    with recorded_plans(spark) as plans:
        merged(
            [ended(1), ended(2, WEEK)],
            make_stream_record(1, 0, 2 * HOUR),
            make_stream_record(3, WEEK, WEEK),
        )
    for write_plan in (
        next(plan for plan in plans if "max(struct(" in plan),
        plans[-1],
    ):
        operators = re.findall(r"\b(Sort|Exchange) ", write_plan.split("FileScan")[0])
        assert operators == ["Sort", "Exchange"]


@pytest.mark.parametrize(
    "limits",
    [{}, {"HOT_KEY_ROWS": 2}, {"MAX_LISTED_KEYS": 1}],
    ids=["no hot stream", "some hot streams", "too many to list"],
)
def test_merge_handles_nulls_duplicates_and_conflicting_start_times(
    merged, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(relational, name, value)
    existing_rows = [
        *[ended(1, title=None)] * 3,
        ended(1, end=None, title="open"),
        ended(2, 0, HOUR, title="early"),
        ended(2, WEEK, WEEK + HOUR, title="other week"),
        ended(3, 0, title="tie b"),
        ended(3, 60, title="tie a"),
        ended(4, 0, HOUR),
        ended(4, None, 2 * HOUR, title="no start"),
        *[ended(id) for id in (5, 6)],
        ended(5, cohort=OLD_COHORT, title="other cohort"),
        ended(7, None),
        ended(8, cohort=None),
        ended(None, 0, HOUR),
        ended(None, 60, 2 * HOUR, title="no id"),
    ]
    result_df = merged(
        existing_rows,
        make_stream_record(1, 0, HOUR, "same end"),
        *[make_stream_record(5, 0, DAY, "in place")] * 2,
        make_stream_record(6, WEEK, WEEK + HOUR, "moved"),
        make_stream_record(7, 0, DAY, "dated"),
        make_stream_record(9, None, None),
    )
    assert collect_sorted_rows(
        result_df, "id", "cohort", "action", "title", "started_at"
    ) == [
        (None, NEW_COHORT, "kept", "no id", timestamp_at(60)),
        (1, NEW_COHORT, "kept", None, timestamp_at(0)),
        (2, NEW_COHORT, "kept", "other week", timestamp_at(WEEK)),
        (3, NEW_COHORT, "kept", "tie b", timestamp_at(0)),
        (4, NEW_COHORT, "kept", "no start", None),
        (5, OLD_COHORT, "kept", "other cohort", timestamp_at(0)),
        (5, NEW_COHORT, "updated", "in place", timestamp_at(0)),
        (6, NEW_COHORT, "updated", "moved", timestamp_at(WEEK)),
        (7, NEW_COHORT, "updated", "dated", timestamp_at(0)),
        (8, None, "kept", None, timestamp_at(0)),
        (9, NEW_COHORT, "inserted", None, None),
    ]


def test_merge_into_empty_table_inserts_rows(merged):
    assert collect_sorted_rows(
        merged([], make_stream_record(1, 0, HOUR)), "id", "action"
    ) == [(1, "inserted")]


@pytest.mark.parametrize(
    "offers", [[], [make_stream_record(0, 0, DAY)]], ids=["created", "rewritten"]
)
def test_large_week_partition_is_split_into_few_sorted_files(
    merged, monkeypatch, tmp_path, offers
):
    monkeypatch.setattr(stored, "ROWS_PER_TASK", 200)
    merged([ended(id, 999 - id if id < 900 else WEEK) for id in range(1000)], *offers)
    files = list_data_files(tmp_path / "out" / "streams")
    assert 5 <= len(files) <= 7
    for file in files:
        start_times = pq.ParquetFile(file).read()["started_at"].to_pylist()
        assert start_times == sorted(start_times) and len(start_times) < 250
