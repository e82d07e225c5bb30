"""Tests for repartitioning large row groups, so the one task reading each need not buffer it."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from airtally.sources import inputs
from tests.rows import ended, append_input_files, make_video
from tests.support import (
    QUERIES,
    assert_matches_sql,
    get_final_plan,
    recorded_plans,
    collect_sorted_rows,
    settings,
)

NUM_ROWS = 2700
MAX_ROWS = 900


@pytest.fixture
def row_groups_dir(spark, tmp_path, monkeypatch):
    """Write synthetic single-row-group tables and lower the limits so they count as large."""
    limits = {
        "RECORD_SPLIT_BYTES": 2000,
        "MAX_SPLIT_ROWS": MAX_ROWS,
        "ROWS_PER_BLOCK": 50,
    }
    for name, value in limits.items():
        monkeypatch.setattr(inputs, name, value, raising=False)
    snapshots = [
        make_video(id, n, view_count=id % (n + 1))
        for n in range(3)
        for id in range(NUM_ROWS // 6)
    ]
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, small_partitions_conf):
        yield append_input_files(
            tmp_path,
            video_snapshots=snapshots * 2,
            ended_streams=[ended(id // 2) for id in range(NUM_ROWS)],
            accounts=[{"id": 1, "login": "one"}],
            channels=[{"broadcaster_id": 1, "broadcaster_login": "one"}],
        )


def get_max_rows_per_task(df: DataFrame) -> int:
    rows_with_partition_id = collect_sorted_rows(df.select(spark_partition_id(), "*"))
    return max(Counter(row[0] for row in rows_with_partition_id).values())


def find_operators_after_scans(plans: list[str], column: str) -> set[str]:
    """Return the first Sort, Aggregate or Exchange after each stream or video scan of `column`."""
    scan_pattern = (
        rf"FileScan parquet .*\b{column}#.*/(ended_streams|video_snapshots)\.parquet"
    )
    return {
        re.findall(r"(Sort|Aggregate|Exchange)[ (]", plan[: scan.start()])[-1]
        for plan in plans
        for scan in re.finditer(scan_pattern, plan)
    }


@pytest.mark.parametrize("name", ["ended_streams", "video_snapshots"])
def test_large_row_group_is_repartitioned_across_tasks(spark, row_groups_dir, name):
    baseline_df = inputs.read_table(spark, row_groups_dir, name)
    bounded_df = inputs.read_table(spark, row_groups_dir, name, bounded=True)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        assert (
            get_max_rows_per_task(bounded_df)
            <= MAX_ROWS
            < get_max_rows_per_task(baseline_df)
            == NUM_ROWS
        )
    assert (bounded_df.schema, collect_sorted_rows(bounded_df)) == (
        baseline_df.schema,
        collect_sorted_rows(baseline_df),
    )
    assert bounded_df.sparkSession is spark


def test_small_row_groups_are_not_shuffled(spark, row_groups_dir, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_SPLIT_ROWS", NUM_ROWS)
    assert "Exchange" not in get_final_plan(
        inputs.read_snapshots(spark, row_groups_dir, bounded=True)
    )


def test_predicate_pushdown_and_column_pruning_apply_before_shuffle(
    spark, row_groups_dir
):
    snapshots = inputs.read_snapshots(spark, row_groups_dir, bounded=True)
    plan = get_final_plan(snapshots.filter(col("id") == 7).select("view_count"))
    assert "Exchange" in plan and "EqualTo(id,7)" in plan and "title" not in plan


def test_bounded_read_preserves_date_partition_column(
    spark, row_groups_dir, monkeypatch
):
    baseline_df = inputs.read_table(spark, row_groups_dir, "video_snapshots")
    partitioned_dir = f"{row_groups_dir}/daily"
    baseline_df.write.parquet(
        inputs.table_path(partitioned_dir, "video_snapshots"),
        partitionBy="snapshot_date",
    )
    monkeypatch.setattr(inputs, "MAX_SPLIT_ROWS", 100)
    bounded_df = inputs.read_table(
        spark, partitioned_dir, "video_snapshots", bounded=True
    )
    assert "Exchange" in get_final_plan(bounded_df)
    assert collect_sorted_rows(bounded_df, *baseline_df.columns) == collect_sorted_rows(
        baseline_df
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("refresh_curated_tables", "view_count"),
        ("upsert_curated_videos", "view_count"),
        ("export_videos_csv", "view_count"),
        ("distinct_video_states", "view_count"),
        ("duplicate_counts", "id"),
        ("dedup_videos", "view_count"),
    ],
)
def test_row_groups_are_repartitioned_before_sort_or_aggregation(
    spark, row_groups_dir, name, column
):
    with recorded_plans(spark) as plans:
        assert_matches_sql(QUERIES[name](spark, row_groups_dir), name, row_groups_dir)
    assert find_operators_after_scans(plans, column) == {"Exchange"}
