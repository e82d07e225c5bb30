"""Exact set-similarity join on channel tags, using prefix filtering.

Tags are ordered by ascending frequency. If two sets share at least `overlap` tags, the `width`
rarest shared tags are among the first `size - overlap + width` tags of both sets (Wang, Li and
Feng, "Can We Beat the Prefix Filtering?", 2012). Sets are therefore only compared when they share
a combination of their rarest tags, so a very common tag alone generates no candidate pairs.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airtally.functions.binding import with_pushdown_barrier
from airtally.functions.tags import normalise_tags
from airtally.operators.relational import join_in_blocks, join_lookup
from airtally.workspace import materialize

SIGNATURE_WIDTH = 3
# Larger sets have too many combinations, and their rare tags are selective enough individually.
MAX_SIZE_FOR_COMBINATIONS = 20


def find_similar_channels(
    channels: DataFrame, threshold: Fraction = Fraction(7, 10), min_tags: int = 5
) -> DataFrame:
    """Find all pairs of channels with at least `min_tags` tags and Jaccard index >= `threshold`.

    Identical tag sets are deduplicated before comparison and expanded back to channels afterwards.
    """
    if not 0 < threshold <= 1 or min_tags < 1:
        raise ValueError("threshold must lie in (0, 1] and min_tags must be at least 1")
    channel_tags = channels.select(
        "broadcaster_id",
        with_pushdown_barrier(sort_array(normalise_tags())).alias("tags"),
    )
    channel_tags = materialize(channel_tags.filter(F.size("tags") >= min_tags))
    distinct_sets = channel_tags.groupBy("tags").agg(
        F.min("broadcaster_id").alias("set")
    )
    tag_sets = materialize(_rank_tags_by_frequency(distinct_sets))
    matches = _find_similar_sets(
        tag_sets, threshold, min(SIGNATURE_WIDTH, ceil(threshold * min_tags))
    )
    members = materialize(
        join_lookup(channel_tags, tag_sets, "tags").select("broadcaster_id", "set")
    )
    pairs = join_in_blocks(matches, members.toDF("a", "set_a"), "set_a")
    pairs = join_in_blocks(pairs, members.toDF("b", "set_b"), "set_b")
    a, b = col("a"), col("b")
    return pairs.filter((col("set_a") != col("set_b")) | (a < b)).select(
        least(a, b).alias("id_a"), greatest(a, b).alias("id_b"), "shared", "similarity"
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _rank_tags_by_frequency(tag_sets: DataFrame) -> DataFrame:
    """Add `ranked`: each set's tags in ascending order of frequency across all sets."""
    exploded = tag_sets.withColumn("tag", explode("tags"))
    by_frequency = sort_array(collect_list(struct("count", "tag")))
    return (
        join_lookup(exploded, exploded.groupBy("tag").count(), "tag")
        .groupBy(*tag_sets.columns)
        .agg(by_frequency["tag"].alias("ranked"))
    )


def _find_similar_sets(
    tag_sets: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each similar pair once, including self-pairs, with `set_a` no larger than `set_b`."""
    size = F.size("tags")

    def signature_width(smaller_size: Column) -> Column:
        return when(smaller_size <= MAX_SIZE_FOR_COMBINATIONS, width).otherwise(1)

    def sort_key(side: str) -> Column:
        return array(F.size(f"tags_{side}"), f"set_{side}")

    # The smaller set of a pair must share a larger fraction of its tags, so its prefix is shorter.
    smaller_signatures = _generate_prefix_signatures(
        tag_sets.withColumn("width", signature_width(size)),
        2 * threshold / (1 + threshold),
        width,
    )
    widths = array_distinct(
        array(signature_width(_ceil_fraction(size, threshold)), signature_width(size))
    )
    larger_signatures = _generate_prefix_signatures(
        tag_sets.withColumn("width", explode(widths)), threshold, width
    )
    candidates = join_in_blocks(
        larger_signatures.toDF("signature", "set_b", "tags_b"),
        smaller_signatures.toDF("signature", "set_a", "tags_a"),
        "signature",
    )
    intersection_size = col("shared")
    union_size = F.size("tags_a") + F.size("tags_b") - intersection_size
    return (
        candidates.filter(sort_key("a") <= sort_key("b"))
        .withColumn(
            "shared", with_pushdown_barrier(F.size(array_intersect("tags_a", "tags_b")))
        )
        .filter(intersection_size >= _ceil_fraction(union_size, threshold))
        .select(
            "set_a",
            "set_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
        .distinct()
    )


def _generate_prefix_signatures(
    tag_sets: DataFrame, min_overlap: Fraction, max_width: int
) -> DataFrame:
    """Generate one signature row per set and combination of `width` tags from its prefix."""
    size = F.size("tags")
    width = col("width")
    remaining_tags = col("rest")
    prefix = F.slice("ranked", 1, size - _ceil_fraction(size, min_overlap) + width)
    signatures = tag_sets.withColumns({"rest": prefix, "signature": xxhash64(width)})
    for depth in range(max_width):
        choices = when(width > depth, remaining_tags).otherwise(array(lit("")))
        signatures = signatures.select(
            "*", posexplode(choices).alias("place", "tag")
        ).select(
            *("set", "tags", "width"),
            F.slice(remaining_tags, col("place") + 2, size).alias("rest"),
            xxhash64("signature", "tag").alias("signature"),
        )
    return signatures.select("signature", "set", "tags")
