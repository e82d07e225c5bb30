"""Series over a regular grid: concurrency, duration distributions and cumulative histograms.

All use a sweep-line approach. Each fact is a weighted interval of grid slots, and a series is the
total weight covering each slot. Intervals are aggregated to weight deltas before any sorting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from airtally.functions.times import HOUR_S, MINUTE_S
from airtally.operators.filters import filter_closed
from airtally.schemas import ENDED_AT
from airtally.workspace import materialize

SLOTS_PER_BLOCK = 4096


@dataclass(frozen=True)
class DurationGrid:
    """Thresholds from `start_s` to `end_s` inclusive, displayed in units of `unit_s` seconds."""

    name: str
    step_s: int
    end_s: int
    start_s: int = 0
    unit_s: int = 1

    def __post_init__(self) -> None:
        if self.step_s < 1 or self.end_s < self.start_s:
            raise ValueError(
                "A grid needs a positive step and an end at or after its start"
            )

    @property
    def points(self) -> int:
        return (self.end_s - self.start_s) // self.step_s + 1


DURATION_GRIDS = (
    DurationGrid("hours", step_s=5 * MINUTE_S, end_s=12 * HOUR_S, unit_s=HOUR_S),
    DurationGrid("minutes", step_s=30, end_s=30 * MINUTE_S, unit_s=MINUTE_S),
)


def explode_slots(bounds: DataFrame, last_slot: Column) -> DataFrame:
    """Repeat each row for every `slot` from 0 to `last_slot`, or drop it if that is negative."""
    block_starts = explode(sequence(lit(0), last_slot, lit(SLOTS_PER_BLOCK)))
    first_slot = F.col("_first_slot")
    slots = explode(
        sequence(first_slot, least(first_slot + SLOTS_PER_BLOCK - 1, last_slot))
    )
    return (
        bounds.filter(last_slot >= 0)
        .withColumn("_first_slot", block_starts)
        .repartition(bounds.sparkSession.sparkContext.defaultParallelism, first_slot)
        .withColumn("slot", slots)
        .drop("_first_slot")
    )


def sum_overlapping_weights(
    intervals: DataFrame, grid: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add to `grid` the total `weight` of the `intervals` with `first <= slot < stop`.

    Intervals are split at block boundaries, so each block of slots has an independent running sum
    and no single task processes the whole grid.
    """
    first = F.col("first")
    stop = F.col("stop").cast("long")
    weight = F.col("weight")
    block_of_slot = floor(F.col("slot") / SLOTS_PER_BLOCK)
    blocks = sequence(
        floor(first / SLOTS_PER_BLOCK), floor((stop - 1) / SLOTS_PER_BLOCK)
    )
    clipped_start = greatest(first, F.col("block") * SLOTS_PER_BLOCK)
    deltas = (
        intervals.filter(stop > first)
        .withColumn("block", explode(blocks))
        .select(
            *by,
            "block",
            stack(lit(2), clipped_start, weight, stop, -weight).alias("slot", "step")
        )
        .filter(block_of_slot == F.col("block"))
        .groupBy(*by, "slot")
        .agg(F.sum("step").alias("step"))
    )
    block_window = Window.partitionBy(*by, block_of_slot).orderBy("slot")
    running_sum = coalesce(F.sum("step").over(block_window), lit(0))
    return (
        grid.join(deltas, [*by, "slot"], "left")
        .withColumn("weight", running_sum)
        .drop("step")
    )


def bucket_bounds(streams: DataFrame, origin_s: Column, step_s: int) -> DataFrame:
    """Return the half-open range [`first`, `stop`) of buckets that each stream overlaps."""
    return streams.select(
        floor((unix_seconds("started_at") - origin_s) / step_s).alias("first"),
        ceil((unix_seconds(ENDED_AT) - origin_s) / step_s).alias("stop"),
    )


def concurrent_streams(streams: DataFrame, step_s: int = 5 * MINUTE_S) -> DataFrame:
    """Count the streams overlapping each bucket, from the first start until after the last end.

    Streams without a valid end time are not counted, but still affect the extent of the grid.
    """
    if step_s < 1:
        raise ValueError("step_s must be at least 1")
    extent = streams.agg(
        unix_seconds(F.min("started_at")).alias("origin_s"),
        unix_seconds(F.max(ENDED_AT)).alias("end_s"),
    )
    origin_s = F.col("origin_s")
    grid = explode_slots(extent, floor((F.col("end_s") - origin_s) / step_s) + 1)
    intervals = bucket_bounds(
        filter_closed(streams), extent.select(origin_s).scalar(), step_s
    )
    return sum_overlapping_weights(intervals.withColumn("weight", lit(1)), grid).select(
        timestamp_seconds(origin_s + F.col("slot") * step_s).alias("bucket_start"),
        F.col("weight").alias("n_streams"),
    )


def duration_cdf(
    videos: DataFrame, grids: Sequence[DurationGrid] = DURATION_GRIDS
) -> DataFrame:
    """Compute the count and share of videos whose `duration_s` is at most each threshold.

    Longer videos and those of unknown duration go to an overflow slot past the end of the grid,
    whose cumulative count is the overall total. The CDF may therefore end below 1.
    """
    presets = inline(array(*map(_grid_to_struct, grids)))
    start_s = F.col("start_s")
    step_s = F.col("step_s")
    points = F.col("points")
    position = ceil((F.col("duration_s") - start_s) / step_s)
    first_slot = when(position < points, greatest(position, lit(0))).otherwise(points)
    intervals = (
        videos.select("duration_s", presets)
        .groupBy("preset", first_slot.alias("first"), (points + 1).alias("stop"))
        .agg(count("*").alias("weight"))
    )
    grid = explode_slots(videos.sparkSession.range(1).select(presets), points)
    threshold_s = start_s + F.col("slot") * step_s
    return (
        sum_overlapping_weights(intervals, grid, by=["preset"])
        .withColumn("all_videos", F.max("weight").over(Window.partitionBy("preset")))
        .filter(F.col("slot") < points)
        .select(
            "preset",
            threshold_s.alias("threshold_s"),
            (threshold_s / F.col("unit_s")).alias("threshold"),
            F.col("weight").alias("videos"),
            try_divide("weight", "all_videos").alias("share"),
        )
    )


def _grid_to_struct(grid: DurationGrid) -> Column:
    field_names = ("start_s", "step_s", "unit_s", "points")
    fields = [lit(getattr(grid, name)).cast("long").alias(name) for name in field_names]
    return struct(lit(grid.name).alias("preset"), *fields)


def cumulative_histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Compute the share of non-null values below the upper edge of each equal-width bin.

    The bins span the range of the values, widened by 0.5 on each side if all values are equal.
    The last bin includes its upper edge. Returns no rows if there are no non-null values.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    value = F.col("value")
    values = df.select(F.col(col).cast("double").alias("value")).dropna()
    counts = materialize(values.groupBy(value).agg(count("*").alias("weight")))
    low, high, num_values = (
        counts.agg(F.min(value), F.max(value), F.sum("weight")).fillna(0).first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return low + index * bin_width

    # Floating-point division can be off by one bin at an edge, so check against the actual edges.
    approx_bin = floor((value - low) / bin_width)
    exact_bin = (
        approx_bin
        - (value < bin_edge(approx_bin)).cast("long")
        + (value >= bin_edge(approx_bin + 1)).cast("long")
    )
    intervals = counts.withColumns(
        {"first": least(exact_bin, lit(bins - 1)), "stop": lit(bins).cast("long")}
    )
    grid = df.sparkSession.range(bins if num_values else 0).toDF("slot")
    return sum_overlapping_weights(intervals, grid).select(
        F.col("slot").cast("int").alias("bin"),
        bin_edge(F.col("slot") + 1).alias("upper_edge"),
        (F.col("weight") / num_values).alias("cumulative_share"),
    )
