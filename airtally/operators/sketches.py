"""Approximate distinct counts, quantiles and frequent items using bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from airtally.functions.times import utc_date
from airtally.operators.columns import parse_durations
from airtally.operators.tags import explode_tags

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# The error of a count is at most 3.5 / MAX_TRACKED_TAGS of all occurrences.
MAX_TRACKED_TAGS = 8000
MERGE_FAN_IN = 64


def broadcaster_sketches(streams: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the broadcasters for each cohort and start day."""
    by_day = streams.groupBy("cohort", utc_date("started_at").alias("start_day"))
    return by_day.agg(hll_sketch_agg("user_id", HLL_BITS).alias("sketch"))


def count_active_broadcasters(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, rolling seven-day and cumulative counts of distinct broadcasters."""
    cohort_window = Window.partitionBy("cohort").orderBy(unix_date("start_day"))
    merged_sketch = hll_union_agg("sketch")
    return sketches.select(
        "cohort",
        "start_day",
        hll_sketch_estimate("sketch").alias("daily"),
        hll_sketch_estimate(
            merged_sketch.over(cohort_window.rangeBetween(-6, 0))
        ).alias("weekly"),
        hll_sketch_estimate(merged_sketch.over(cohort_window)).alias("to_date"),
    )


def compute_duration_quantiles(
    videos: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate duration `percentiles` per video type. Values are observed, never interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_type = (
        parse_durations(videos.filter(col("type").isNotNull()))
        .groupBy("type")
        .agg(
            count("duration_s").alias("videos"),
            percentile_approx("duration_s", fractions, QUANTILE_ACCURACY).alias(
                "durations"
            ),
        )
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "durations"))
    quantiles = per_type.select(
        "type", "videos", percentile_entries.alias("pct", "duration_s")
    )
    return quantiles.select("type", "pct", "videos", "duration_s")


def find_frequent_tags(sightings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all tags with at least `min_share` of occurrences, and possibly some just below it.

    Each task builds a frequent-items sketch, so the long tail of tags is never shuffled. Sketches
    are merged in two levels, which bounds the final task's work for any number of input tasks.
    """
    cutoff = min_share - 3.5 / MAX_TRACKED_TAGS
    if cutoff * MAX_TRACKED_TAGS < 7:
        raise ValueError(
            f"min_share is too small to be told apart with {MAX_TRACKED_TAGS} counters"
        )
    max_tracked = lit(MAX_TRACKED_TAGS)
    partial_sketches = (
        explode_tags(
            sightings.withColumn("part", spark_partition_id() % MERGE_FAN_IN), "part"
        )
        .groupBy("part")
        .agg(
            call_function("approx_top_k_accumulate", "tag", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Combining zero sketches fails, so group by a constant, which yields no rows on empty input.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_tags = call_function("approx_top_k_estimate", "sketch", lit(ceil(1 / cutoff)))
    estimates = merged_sketch.select(
        inline(top_tags).alias("tag", "occurrences"), "total"
    )
    return estimates.filter(col("occurrences") >= cutoff * col("total"))
