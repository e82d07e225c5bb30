"""Test that input splits stay small, since a task buffers its whole split while aggregating."""

import pytest
from pyspark.sql import DataFrame

from airtally.sources import inputs
from tests.rows import ended, append_input_files, make_sighting, make_video
from tests.support import (
    QUERIES,
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    settings,
)

SPLIT_SIZE_CONF_KEY = "spark.sql.files.maxPartitionBytes"
NUM_SPLITS = 16


@pytest.fixture
def records_dir(tmp_path, monkeypatch) -> str:
    """Write synthetic tables and cap the split size so the snapshots need `NUM_SPLITS` splits."""
    snapshots = [
        make_video(id, n, view_count=id % (n + 1))
        for id in range(900)
        for n in range(3)
    ]
    data_dir = append_input_files(
        tmp_path,
        video_snapshots=snapshots,
        ended_streams=[ended(id) for id in range(200)],
        sightings=[make_sighting(id, 0) for id in range(200)],
        accounts=[{"id": 1, "login": "one"}],
        channels=[{"broadcaster_id": 1, "broadcaster_login": "one"}],
    )
    total_bytes = sum(
        file.stat().st_size
        for file in list_data_files(tmp_path / "video_snapshots.parquet")
    )
    monkeypatch.setattr(
        inputs, "RECORD_SPLIT_BYTES", total_bytes // NUM_SPLITS, raising=False
    )
    return data_dir


def count_splits(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


@pytest.mark.parametrize("name", ["ended_streams", "sightings", "video_snapshots"])
def test_small_splits_preserve_rows_and_do_not_affect_other_scans(
    spark, records_dir, name
):
    original_conf = spark.conf.getAll
    split_df = inputs.read_table(spark, records_dir, name)
    default_df = spark.read.parquet(inputs.table_path(records_dir, name))
    assert count_splits(split_df) > count_splits(default_df) == 1
    assert (split_df.schema, collect_sorted_rows(split_df)) == (
        default_df.schema,
        collect_sorted_rows(default_df),
    )
    assert split_df.sparkSession is spark and spark.conf.getAll == original_conf


@pytest.mark.parametrize("size", ["1g", "128MB", "4096k", "100000"])
def test_session_config_can_only_reduce_split_size(spark, records_dir, size):
    default_splits = count_splits(inputs.read_snapshots(spark, records_dir))
    with settings(spark, {SPLIT_SIZE_CONF_KEY: size}):
        assert (
            count_splits(inputs.read_snapshots(spark, records_dir))
            == default_splits
            >= NUM_SPLITS
        )
    with settings(spark, {SPLIT_SIZE_CONF_KEY: "100b"}):
        assert count_splits(inputs.read_snapshots(spark, records_dir)) > default_splits


def test_small_split_reads_inherit_session_config(spark, records_dir):
    with settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
        assert count_splits(inputs.read_snapshots(spark, records_dir)) == 2


@pytest.mark.parametrize(
    "name",
    [
        "refresh_curated_tables",
        "upsert_curated_videos",
        "export_videos_csv",
        "distinct_video_states",
        "duplicate_counts",
        "dedup_videos",
    ],
)
def test_snapshots_are_aggregated_in_small_splits(spark, records_dir, name):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", records_dir)
    try:
        assert_matches_sql(QUERIES[name](spark, records_dir), name, records_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(records_dir))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= NUM_SPLITS
