"""Global row numbers and running totals that avoid a single-partition window.

Rows are range-partitioned into slices on the full sort key, so ties on a leading column and large
groups do not cause skew. Each slice is processed independently and then offset by the totals of
the preceding slices. Spark samples the range boundaries, so slices are checkpointed to keep them
stable across downstream stages and retries after executor loss.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from airtally.workspace import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` evenly and add `SLICE_COLUMN`, which is non-decreasing along `order`."""
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers sorted by `order`, restarting for each `within` group.

    `order` must define a total ordering, and `within` must have low cardinality.
    """
    helper_cols = {
        SLICE_COLUMN: spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sliced = materialize(df.orderBy(*within, *order).withColumns(helper_cols))
    group_expr = concat_ws("\x1f", *within)
    # Groups are contiguous, so this collects at most (number of slices + number of groups) rows.
    slice_stats = (
        sliced.groupBy(SLICE_COLUMN, group_expr)
        .agg(F.min("_serial"), count("*"))
        .collect()
    )
    offsets = [
        {}
        for _ in range(max((row[SLICE_COLUMN] for row in slice_stats), default=0) + 1)
    ]
    running_counts = Counter()
    for slice_no, group_key, first_serial, row_count in sorted(slice_stats):
        offsets[slice_no][group_key] = start + running_counts[group_key] - first_serial
        running_counts[group_key] += row_count
    offset = from_json(lit(json.dumps(offsets)), "array<map<string,bigint>>")[
        col(SLICE_COLUMN)
    ][group_expr]
    return sliced.withColumn(output_col, col("_serial") + offset).drop(*helper_cols)


def add_running_totals(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    **value_cols: Column,
) -> DataFrame:
    """Add a cumulative sum per group for each of `value_cols`, including the current row."""
    sliced = assign_range_slices(df, [*within, *order]).withColumns(value_cols)
    partition_cols = [*within, SLICE_COLUMN]
    prior_slices_window = (
        Window.partitionBy(*within)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*partition_cols)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(prior_slices_window).alias(f"_{name}")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + coalesce(f"_{name}", lit(0))
        for name in value_cols
    }
    return (
        sliced.join(slice_offsets, partition_cols)
        .withColumns(totals)
        .select(*df.columns, *value_cols)
    )


def add_chronological_row_numbers(
    df: DataFrame, time_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `row_no`, ordered by `time_col` (nulls last) and then `id`."""
    return add_row_numbers(df, "row_no", [asc_nulls_last(time_col), "id"], within)
