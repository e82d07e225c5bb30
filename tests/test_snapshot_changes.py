"""Test the video snapshot change feed and its shuffle plan. All videos are synthetic."""

import re

import pytest

from airtally.operators import relational
from airtally.operators.snapshots import daily_states, detect_snapshot_changes
from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    day,
    frame,
    append_input_files,
    make_video,
)
from tests.support import QUERIES, get_final_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture(
    params=[{}, {"HOT_KEY_ROWS": 3}, {"HOT_KEY_ROWS": 1, "MAX_LISTED_KEYS": 1}],
    ids=["no hot video", "some hot videos", "too many to list"],
)
def hot_key_limits(request, monkeypatch):
    for name, value in request.param.items():
        monkeypatch.setattr(relational, name, value)


def test_titles_are_sorted_and_then_shuffled_once(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        video_snapshots=[make_video(1, 0, title="a"), make_video(1, 1, title="b")],
    )
    plan = get_final_plan(QUERIES["video_snapshot_changes"](spark, data_dir))
    plan_above_scan = re.split(r"FileScan parquet \[id#", plan)[0]
    operators = re.findall(
        r"(Sort|Exchange) (?:\[|hashpartitioning\()id#", plan_above_scan
    )
    assert operators == ["Sort", "Exchange", "Sort"]


@pytest.mark.usefixtures("hot_key_limits")
def test_change_detection_handles_nulls_duplicates_and_ties(spark):
    snapshots = [
        *[make_video(1, 0, title=None)] * 3,
        make_video(1, 1, title="passing"),
        make_video(1, 1, title=None, fetched_at=timestamp_at(DAY + 2 * HOUR)),
        make_video(1, 3, title=""),
        make_video(2, 0, title="a"),
        make_video(2, 1, title="b"),
        make_video(2, 1, title="a"),
        make_video(2, 1, title="c", fetched_at=None),
        make_video(3, 0, title="back"),
        make_video(3, 3, title="back", user_id=None),
        make_video(3, 1, title="undated", snapshot_date=None),
        *[make_video(None, 1, title="no id")] * 2,
    ]
    assert collect_sorted_rows(
        detect_snapshot_changes(frame(spark, "video_snapshots", snapshots))
    ) == [
        (day(1), None, "added", 1, "no id"),
        (day(1), 2, "edited", 1, "b"),
        (day(1), 3, "removed", 1, "back"),
        (day(3), None, "removed", 1, "no id"),
        (day(3), 1, "edited", 1, ""),
        (day(3), 2, "removed", 1, "b"),
        (day(3), 3, "added", None, "back"),
    ]


def test_empty_input_produces_no_changes(spark):
    assert (
        collect_sorted_rows(
            detect_snapshot_changes(frame(spark, "video_snapshots", []))
        )
        == []
    )


def test_only_hot_and_null_ids_are_pre_aggregated(spark):
    hot_row_count = relational.HOT_KEY_ROWS + 1
    snapshots = [
        make_video(1, fetched_at=timestamp_at(n)) for n in range(hot_row_count)
    ] + [make_video(2), make_video(None)] * 2
    result_df = relational.pre_aggregate_hot_keys(
        frame(spark, "video_snapshots", snapshots), "id", daily_states
    )
    assert collect_sorted_rows(result_df.groupBy("id").count()) == [
        (None, 1),
        (1, 1),
        (2, 2),
    ]
