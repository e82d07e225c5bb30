"""General-purpose relational operators that are robust to key skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from airtally.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
HOT_KEY_ROWS = 2**13
MAX_LISTED_KEYS = 1000
ROWS_PER_BLOCK = 128
SPLIT_HOT_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order` (nulls sort first), plus any `aggregates`.

    Uses an aggregation so that each key is reduced map-side. The remaining columns break ties,
    which keeps task retries deterministic. All columns are shuffled, so drop unused ones first.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    last_rows = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_row"), *agg_exprs
    )
    return last_rows.select(
        *(c if c in keys else f"_row.{c}" for c in df.columns), *aggregates
    )


def pre_aggregate_hot_keys(
    df: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    also: Column | bool = False,
) -> DataFrame:
    """Apply `aggregate_fn` to the rows whose `key` is null or has more than `HOT_KEY_ROWS` rows.

    An aggregation that shares its shuffle with a later step gets no map-side reduction, so a hot
    key would overload one task. Such keys are pre-aggregated here, so `aggregate_fn` must be safe
    to reapply. Detecting them requires a count over the key column. If there are more than
    `MAX_LISTED_KEYS`, all rows are pre-aggregated. Keys that satisfy the aggregate condition
    `also` are treated as hot too.
    """
    is_hot = (count("*") > HOT_KEY_ROWS) | also
    flagged_keys = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(is_hot.alias("_hot"))
    )
    hot_keys = flagged_keys.filter("_hot").take(MAX_LISTED_KEYS + 1)
    if len(hot_keys) > MAX_LISTED_KEYS:
        return aggregate_fn(df).select(*df.columns)
    is_hot_or_null = F.col(key).isNull() | F.col(key).isin(
        [row[key] for row in hot_keys]
    )
    return df.filter(~is_hot_or_null).union(
        aggregate_fn(df.filter(is_hot_or_null)).select(*df.columns)
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit within each task before the shuffle, so large groups cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join facts that may be skewed on one key, or on null, to a lookup table of any size.

    Adaptive query execution (AQE) broadcasts a small lookup and otherwise splits the skewed
    partitions of `facts`. Splitting requires both sides to come directly from a shuffle, which a
    lookup just aggregated on the join key does not; the rebalance hint adds that shuffle. AQE must
    also be allowed to introduce an extra downstream shuffle, so `SPLIT_HOT_JOINS` is enabled
    unless the session already sets it.
    """
    conf = facts.sparkSession.conf
    if conf.get(SPLIT_HOT_JOINS, None) is None:
        conf.set(SPLIT_HOT_JOINS, "true")
    return facts.join(lookup.hint("rebalance"), on, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, based on its size as JSON."""
    (size_bytes,) = df.agg(total(octet_length(to_json(struct("*"))))).first()
    return size_bytes <= BROADCAST_LIMIT_BYTES


def join_measured_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like `join_lookup`, but measure the lookup first and broadcast it if it fits.

    Use this for wide facts: AQE only switches to a broadcast join after it has shuffled them.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)
    return join_lookup(facts, lookup, on, how)


def join_in_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted many-to-many join that spreads the output of hot keys across tasks.

    AQE detects skew from a join's input size, so it misses keys that dominate only the output.
    The right rows of each hot key are hashed into blocks, and its left rows are replicated to
    every block.
    """
    num_blocks = coalesce("_blocks", lit(1))
    hot_keys = (
        right.groupBy(key)
        .agg(ceil(count("*") / ROWS_PER_BLOCK).alias("_blocks"))
        .filter(F.col("_blocks") > 1)
    )
    salted_right = join_lookup(right, hot_keys, key, "left").select(
        *right.columns, pmod(xxhash64(*right.columns), num_blocks).alias("_block")
    )
    replicated_left = join_lookup(left, hot_keys, key, "left").select(
        *left.columns, explode(sequence(lit(0), num_blocks - 1)).alias("_block")
    )
    return replicated_left.join(salted_right.hint("merge"), [key, "_block"]).drop(
        "_block"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_columns(
    df: DataFrame, required: Sequence[str], extra: Sequence[str] | None
) -> DataFrame:
    """Select the `required` and `extra` columns, or all columns if `extra` is None."""
    return df if extra is None else df.select(*dict.fromkeys([*required, *extra]))


def total(col: Column | str) -> Column:
    """Sum `col`, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(col), lit(0))
