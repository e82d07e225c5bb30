import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from airtally.llm import joins, queries
from airtally.llm.exact_dedup import ExactDedup
from airtally.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL)
        result_df = queries.exact_duplicate_groups(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_hash_collisions_do_not_merge_distinct_texts(
    documents, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_IDS", broadcast_limit)
    docs_df = documents(*((doc_id, f"text {doc_id % 300}") for doc_id in range(400)))
    dedup = ExactDedup(hash_bytes=1)
    expected = [
        (doc_id, doc_id % 300, 1 + (doc_id % 300 < 100), doc_id < 300)
        for doc_id in range(400)
    ]
    assert collect_sorted_rows(dedup.groups(docs_df), *RESULT_COLUMNS) == expected
    assert collect_sorted_rows(dedup.drop_copies(docs_df), "doc_id") == [
        (doc_id,) for doc_id in range(300)
    ]


@pytest.mark.usefixtures("cluster_plans")
def test_groups_skewed_duplicates_without_content_column_in_final_plan(documents):
    docs_df = documents(
        *((doc_id, f"text {doc_id if doc_id % 3 else 0}") for doc_id in range(300))
    )
    groups_df = ExactDedup().groups(docs_df)
    expected = [
        (doc_id, doc_id, 1, True) if doc_id % 3 else (doc_id, 0, 100, doc_id == 0)
        for doc_id in range(300)
    ]
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == expected
    assert "content#" not in get_final_plan(groups_df)


def test_handles_nulls_ties_duplicate_rows_long_texts_and_conflicting_columns(
    documents,
):
    long_text = generate_text(1, 100_000)
    docs_df = with_conflicting_columns(
        documents(
            *[(1, None), (2, ""), (3, " \t\v"), (4, " ")],
            *[(None, "a b"), (6, "a\nb"), (5, "a\rb"), (5, "a\rb")],
            *[
                (7, long_text + "x"),
                (8, long_text + "y"),
                (9, long_text + " x"),
                (None, "alone"),
            ],
        )
    )
    dedup = queries.build_white_space_dedup()
    assert collect_sorted_rows(dedup.groups(docs_df), *RESULT_COLUMNS) == [
        *[(None, None, 1, True), (None, 5, 4, False)],
        *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True)],
        *[(5, 5, 4, True), (5, 5, 4, True), (6, 5, 4, False)],
        *[(7, 9, 2, False), (8, 8, 1, True), (9, 9, 2, True)],
    ]
    deduplicated_df = dedup.drop_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "hash") == [
        (doc_id, "theirs") for doc_id in (None, 3, 4, 5, 8, 9)
    ]


def test_empty_input_returns_empty_output(documents):
    assert ExactDedup().groups(documents()).isEmpty()
    assert ExactDedup().drop_copies(documents()).isEmpty()


@pytest.mark.usefixtures("cluster_plans")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000).withColumn("key", col("id") % 1)
    groups_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("size"), joins.salt_bitmask("id")
    )
    joined_df = joins.join_salted(skewed_df, groups_df, ["key"], "id").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = collect_sorted_rows(
        joined_df.groupBy("size", "task").count(), "size", "count"
    )
    assert (
        {size for size, _ in partition_counts}
        == {sum(count for _, count in partition_counts)}
        == {3_000}
    )
    assert max(count for _, count in partition_counts) < 1_600
