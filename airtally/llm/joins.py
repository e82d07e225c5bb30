"""Join helpers that handle key skew and avoid shuffling long texts where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from airtally.workspace import materialize

SALTS = 64
BROADCAST_LIMIT_IDS = 2_000_000


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def _salt(salt_by: str) -> Column:
    return pmod(xxhash64(lit("salt"), salt_by), lit(SALTS)).cast("int")


def salt_bitmask(salt_by: str) -> Column:
    """Aggregate the salts used by a group's rows into the bitmask that `join_salted` requires."""
    bit = call_function("shiftleft", lit(1).cast("long"), _salt(salt_by))
    return bit_or(bit).alias("salts")


def join_salted(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `groups` on salted keys. `groups` must include `salt_bitmask(salt_by)`.

    Salting spreads a hot key across many tasks, which adaptive query execution may split further.
    Each group is replicated only for the salts its rows use, so small groups add no overhead.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(SALTS - 1)), lambda s: getbit("salts", s) == 1
    )
    salted_groups = groups.withColumn("salt", explode(used_salts)).drop("salts")
    return (
        rows.withColumn("salt", _salt(salt_by))
        .join(salted_groups, [*keys, "salt"], how)
        .drop("salt")
    )


def prepare_id_filter(ids: DataFrame) -> DataFrame:
    """Prepare a single column of integer ids for filtering wide rows with a semi or anti join.

    The ids are deduplicated and counted. Small sets are broadcast to avoid shuffling the wide rows.
    """
    ids = materialize(ids.distinct())
    return broadcast(ids) if ids.count() <= BROADCAST_LIMIT_IDS else ids


class DuplicateCandidates:
    """Tracks ids whose `key` occurs more than once, to separate possible duplicates from other rows.

    Ids are matched by hash, so they may be null, repeated or of any type. This can only cause false
    positives: every row returned by `cleared` is guaranteed to have a unique key.
    """

    def __init__(self, keyed_df: DataFrame, id_col: str, key: str):
        groups = keyed_df.groupBy(key).agg(
            count("*").alias("size"), salt_bitmask(id_col)
        )
        duplicates = join_salted(
            keyed_df.select(id_col, key), groups.filter("size > 1"), [key], id_col
        )
        self._id_col = id_col
        self._ids = prepare_id_filter(
            duplicates.select(xxhash64(id_col).alias("id_hash"))
        )

    def among(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def cleared(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            self._ids, xxhash64(rows[self._id_col]) == self._ids["id_hash"], how
        )
