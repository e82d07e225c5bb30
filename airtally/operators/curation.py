"""Deduplication of stream and video records, with duplicate counts and dataset summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
)

from airtally.config import NEW_COHORT, OLD_COHORT
from airtally.operators.relational import (
    select_columns,
    last_per_key,
    total,
    union_by_name,
)
from airtally.schemas import ENDED_AT, VIDEO

STREAM_KEY = ["cohort", "id"]
VIDEO_PRECEDENCE = ["view_count", "fetched_at"]


def dedup_streams(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    ties: Sequence[str] = (),
    key: Sequence[str] = STREAM_KEY,
) -> DataFrame:
    """Keep the latest-ending record per cohort and id, counting input records in `source_rows`.

    This merges the records of a stream that was marked as ended prematurely. Equal end times are
    resolved by keeping the last record ordered by `ties`. Pass `columns` to prune the other columns
    from the scan and shuffle. `key` may include extra columns that are constant within a stream.
    """
    order_cols = [ENDED_AT, *ties]
    records = select_columns(raw, [*key, *order_cols], columns)
    return last_per_key(records, key, order_cols, source_rows=count("*"))


def dedup_videos(
    snapshots: DataFrame, columns: Sequence[str] | None = None, ties: Sequence[str] = ()
) -> DataFrame:
    """Keep the snapshot with the highest view count per id, breaking ties by latest fetch.

    View counts can decrease, so the result is not always the most recent snapshot.
    """
    order_cols = [*VIDEO_PRECEDENCE, *ties]
    return last_per_key(
        select_columns(snapshots, ["id", *order_cols], columns), ["id"], order_cols
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate on the ten video fields, adding each version's date range and row count."""
    return snapshots.groupBy(*VIDEO.names).agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        count("*").alias("copies"),
    )


def count_duplicates(
    df: DataFrame, key: str = "id", by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that deduplicating on `key` would remove.

    If `df` comes from `deduplicate_snapshots`, `rows_read` includes the duplicates removed there.
    """
    copies = col("copies") if "copies" in df.columns else lit(1)
    per_key = df.groupBy(*by, key).agg(
        F.sum(copies).alias("read"), count("*").alias("checked")
    )
    return per_key.groupBy(*by).agg(
        total("read").alias("rows_read"),
        total("checked").alias("rows_checked"),
        count("*").alias("ids"),
        total(col("checked") - 1).alias("surplus"),
        count_if(col("checked") > 1).alias("repeated_ids"),
    )


def summary_aggregates(time_col: str | None, owner: str = "user_id") -> list[Column]:
    """Build aggregates for row count, distinct broadcasters and the range of `time_col`, if set."""
    timestamp = col(time_col) if time_col else lit(None).cast("timestamp")
    return [
        count("id").alias("row_count"),
        count_distinct(owner).alias("broadcasters"),
        F.min(timestamp).alias("first_at"),
        F.max(timestamp).alias("last_at"),
    ]


def summarise_dataset(
    df: DataFrame, time_col: str | None, by: Sequence[str] = (), owner: str = "user_id"
) -> DataFrame:
    """Compute `summary_aggregates` over the whole table, or grouped by the `by` columns."""
    return df.groupBy(*by).agg(*summary_aggregates(time_col, owner))


def union_dataset_reports(
    per_cohort: DataFrame, **named_reports: DataFrame
) -> DataFrame:
    """Union reports, setting `dataset` to 'streams_<cohort>' or the key in `named_reports`."""
    metric_cols = [name for name in per_cohort.columns if name != "cohort"]
    stream_report = per_cohort.select(
        concat(lit("streams_"), "cohort").alias("dataset"), *metric_cols
    )
    labelled_reports = [
        report.withColumn("dataset", lit(name))
        for name, report in named_reports.items()
    ]
    return union_by_name(stream_report, *labelled_reports)


def distinct_broadcasters(*streams: DataFrame) -> DataFrame:
    """Return distinct non-null `user_id` values. Inputs without that column contribute no rows."""
    return union_by_name(*streams).select("user_id").dropna().distinct()


def broadcaster_origins(imported: DataFrame, not_imported: DataFrame) -> DataFrame:
    """Flag each broadcaster's cohort membership and whether any of their records is imported."""
    records = union_by_name(
        imported.select("user_id", "cohort", lit(True).alias("imported")),
        not_imported.select("user_id", "cohort", lit(False).alias("imported")),
    )
    origins = records.groupBy("user_id").agg(
        bool_or(col("cohort") == OLD_COHORT).alias("in_old"),
        bool_or(col("cohort") == NEW_COHORT).alias("in_new"),
        bool_or("imported").alias("imported"),
    )
    return origins.dropna(subset=["user_id"])
