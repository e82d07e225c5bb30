"""Parquet-backed streaming state, for results that must be exact regardless of data lateness.

A watermark bounds state by dropping late rows, but a single late page can show that a stream never
ended. These jobs therefore append the required columns of every row to a journal indexed by `tick`
(a poll, an hour or a day). Each micro-batch then recomputes only the ticks near those it contains.

A replayed batch appends its rows to the journal again. This is safe because the input already
contains duplicates and every computation ignores them.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from airtally.sources.files import Location
from airtally.sources.stored import create_empty_df
from airtally.workspace import cached

TICK = "tick"
_PARTITION_COLUMN = "ticks_from"


@dataclass(frozen=True)
class Ticks:
    """A set of ticks, stored as sorted inclusive ranges that are disjoint and non-adjacent."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, ranges: Iterable[tuple[int, int]]) -> "Ticks":
        merged: list[tuple[int, int]] = []
        for first, last in sorted(ranges):
            if merged and first <= merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], max(merged[-1][1], last))
            else:
                merged.append((first, last))
        return cls(tuple(merged))

    def __bool__(self) -> bool:
        return bool(self.ranges)

    @property
    def first(self) -> int:
        return self.ranges[0][0]

    @property
    def last(self) -> int:
        return self.ranges[-1][1]

    def widened(self, before: int, after: int) -> "Ticks":
        return Ticks.covering(
            (first - before, last + after) for first, last in self.ranges
        )

    def overlaps(self, first: int, last: int) -> bool:
        return any(low <= last and first <= high for low, high in self.ranges)

    def contains(self, tick: Column) -> Column:
        """Build a predicate from simple comparisons so it can be pushed down to Parquet scans."""
        predicates = [tick.between(first, last) for first, last in self.ranges] or [
            lit(False)
        ]
        while len(predicates) > 1:
            predicates = [*predicates[2:], predicates[0] | predicates[1]]
        return predicates[0]


@dataclass(frozen=True)
class Journal:
    """An append-only log partitioned by tick range. `schema` must include the `TICK` column."""

    location: Location
    schema: StructType
    ticks_per_folder: int

    def append(self, df: DataFrame) -> Ticks:
        """Append `df` and return its ticks, whose count grows with time, not data volume."""
        with cached(df):
            ticks = [row[TICK] for row in df.select(TICK).distinct().collect()]
            if ticks:
                output_df = df.withColumn(
                    _PARTITION_COLUMN, col(TICK) - pmod(TICK, self.ticks_per_folder)
                )
                output_df.write.partitionBy(_PARTITION_COLUMN).mode("append").parquet(
                    self.location.path
                )
        return Ticks.covering((tick, tick) for tick in ticks)

    def extent(self) -> Ticks:
        """Return the tick ranges covered by the existing partitions."""
        return Ticks.covering(self._folders().values())

    def read(self, ticks: Ticks) -> DataFrame:
        """Read the rows for `ticks`, without listing the files of other partitions."""
        spark = self.location.spark
        partitions = self._folders()
        paths = [
            path
            for path, tick_range in partitions.items()
            if ticks.overlaps(*tick_range)
        ]
        if not paths:
            return create_empty_df(spark, self.schema).drop(TICK)
        df = spark.read.schema(self.schema).parquet(*paths)
        return df.filter(ticks.contains(col(TICK))).drop(TICK)

    def _folders(self) -> dict[str, tuple[int, int]]:
        names = [
            name
            for name in self.location.names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        first_ticks = {
            f"{self.location.path}/{name}": int(name.split("=")[1]) for name in names
        }
        return {
            path: (first, first + self.ticks_per_folder - 1)
            for path, first in first_ticks.items()
        }
