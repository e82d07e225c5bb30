"""Test the query plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from airtally.operators import ordering, relational, series
from airtally.operators.relational import (
    join_in_blocks,
    join_lookup,
    join_measured_lookup,
)
from tests.support import QUERIES, get_final_plan, collect_sorted_rows, settings


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return 60,000 skewed rows: a third share one `key` and a third have a null `key`."""
    id_col = col("id")
    return spark.range(60_000, numPartitions=8).withColumn(
        "key", when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col)
    )


def test_skew_join_splits_hot_key_when_lookup_is_an_aggregate(spark, lopsided):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        spark.conf.unset(relational.SPLIT_HOT_JOINS)
        joined_df = join_lookup(
            lopsided, lopsided.groupBy("key").count(), "key", "left"
        )
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    ("limit_bytes", "is_broadcast"), [(10_000, True), (100, False)]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, lopsided, limit_bytes, is_broadcast
):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", limit_bytes)
    joined_df = join_measured_lookup(lopsided, spark.range(50).toDF("key"), "key")
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 20_017


@pytest.mark.usefixtures("cluster_plans")
def test_block_join_distributes_hot_key_pairs_across_tasks(spark):
    skewed_df = spark.range(3000).withColumn("key", col("id") < 2990)
    pairs_df = join_in_blocks(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), "key"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 2990**2 + 10**2
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


@pytest.mark.usefixtures("cluster_plans")
def test_row_numbers_and_running_totals_distribute_hot_key(lopsided):
    tied_df = lopsided.withColumns(
        {"key": least("key", lit(7)), "group": col("id") % 10 == 0}
    )
    slice_counts_df = (
        ordering.assign_range_slices(tied_df, ["key", "id"])
        .groupBy(ordering.SLICE_COLUMN)
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(slice_counts_df)) < 30_000
    numbered_df = ordering.add_row_numbers(
        tied_df, "number", ["key", "id"], within=["group"], start=1
    )
    totals_df = ordering.add_running_totals(
        numbered_df, ["group"], ["key", "id"], rows=lit(1)
    )
    result = collect_sorted_rows(totals_df, "group", "key", "id", "number", "rows")
    expected = [*range(1, 54_001), *range(1, 6_001)]
    assert [row[3] for row in result] == [row[4] for row in result] == expected


def test_large_slot_grid_is_distributed_across_tasks(spark):
    grid_df = series.explode_slots(spark.range(1), lit(1_000_000))
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            grid_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == grid_df.distinct().count() == 1_000_001
    assert max(partition_sizes) < 0.7 * sum(partition_sizes)


def test_tag_share_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            QUERIES["broadcaster_tag_share"](spark, str(data_root / "sf0.001"))
        )
    assert "EqualTo(cohort,tagIds_tags)" in plan
    assert not [
        schema for schema in re.findall(r"ReadSchema: (\S+)", plan) if "title" in schema
    ]


@pytest.mark.parametrize(
    "name", ["poll_stats", "top_broadcasters", "flatten_video_pages"]
)
def test_response_bodies_are_scanned_and_parsed_once(spark, data_root, name):
    assert (
        get_final_plan(QUERIES[name](spark, str(data_root / "sf0.001"))).count(
            "FileScan"
        )
        == 1
    )
