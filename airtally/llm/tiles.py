"""Skew-tolerant candidate pair generation from hash buckets, without a table of all pairs.

A bucket that is too large for one task is split into blocks. Each pair of blocks, including a block
with itself, forms a tile, and tiles are distributed across the cluster. Pairs exist only as index
arrays inside the task processing a tile, so buckets need no size cap and no quadratic output is
emitted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from airtally.llm.batches import (
    BatchIterator,
    ranges,
    slice_by_weight,
    rebatch_by_group,
)
from airtally.llm.joins import join_salted, salt_bitmask

BUCKET_KEY = ["table", "key"]
TILE_KEY = [*BUCKET_KEY, "low_block", "high_block"]
PAIR_BATCH_SIZE = 200_000


def partition_into_tiles(
    entries: DataFrame, payload: DataFrame, block_weight: int
) -> DataFrame:
    """Join entries to their node's `payload`, then partition and sort by tile for `iter_tile_pairs`.

    Each entry assigns a `node` with a `weight` to the bucket `key` of a hash `table`. `home` is true
    for the node's primary bucket and false for a bucket it only probes. Buckets with a single entry
    or only probe entries are filtered out before the payload is joined.
    """
    buckets = (
        entries.groupBy(*BUCKET_KEY)
        .agg(
            ((count("*") > 1) & bool_or("home")).alias("has_pairs"),
            least(ceil(F.sum("weight") / block_weight), count("*")).alias("blocks"),
            salt_bitmask("node"),
        )
        .filter("has_pairs")
        .drop("has_pairs")
    )
    return (
        join_salted(entries.drop("weight"), buckets, BUCKET_KEY, "node")
        .join(payload, "node")
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("blocks", "other")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block", "node")
    )


def iter_tile_pairs(
    batches: BatchIterator,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles, with the left and right row indices of their pairs."""
    for batch, offsets in rebatch_by_group(batches, TILE_KEY):
        sizes, starts = np.diff(offsets), offsets[:-1]
        in_low_block = batch["block"].to_numpy() != batch["high_block"].to_numpy()
        is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        high_start = (
            starts + np.add.reduceat(in_low_block, starts, dtype=np.int64)
        ).repeat(sizes)
        right_start = np.where(is_diagonal, np.arange(len(batch)) + 1, high_start)
        pair_counts = np.where(
            is_diagonal | in_low_block, offsets[1:].repeat(sizes) - right_start, 0
        )
        for tile_slice in slice_by_weight(
            np.add.reduceat(pair_counts, starts), PAIR_BATCH_SIZE
        ):
            row_slice = slice(offsets[tile_slice.start], offsets[tile_slice.stop])
            left = np.arange(row_slice.stop - row_slice.start).repeat(
                pair_counts[row_slice]
            )
            yield batch[row_slice], left, ranges(
                right_start[row_slice] - row_slice.start, pair_counts[row_slice]
            )
