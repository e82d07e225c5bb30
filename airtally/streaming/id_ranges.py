"""A min/max index for pruning table partitions by ID.

The platform assigns stream IDs from a few increasing sequences, so a week's streams fall in a few
narrow ranges. These ranges are stored per partition and recomputed whenever any writer modifies
the partition. Unordered IDs only widen the ranges: they never cause false negatives.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit, pmod, shiftright

from airtally.sources.stored import StoredTable
from airtally.streaming.runner import get_state_folder

# IDs are split into blocks, assigned round-robin to buckets. A partition has one range per bucket.
STRETCH_BITS, LANES = 28, 64


@dataclass(frozen=True)
class IdRangeIndex:
    table: StoredTable

    def partitions_for(self, df: DataFrame) -> list[str]:
        """Return the partitions whose ranges contain any `id` in `df`."""
        buckets = [[] for _ in range(LANES)]
        for partition, (_, ranges) in self.refresh().items():
            for bucket, min_id, max_id in ranges:
                buckets[bucket].append(
                    {"folder": partition, "low": min_id, "high": max_id}
                )
        if not any(buckets):
            return []
        schema = "array<array<struct<folder:string,low:long,high:long>>>"
        bucket_ranges = from_json(lit(json.dumps(buckets)), schema)[_id_bucket()]
        matches = F.filter(
            bucket_ranges,
            lambda bounds: col("id").between(bounds["low"], bounds["high"]),
        )
        return [
            row[0] for row in df.select(explode(matches["folder"])).distinct().collect()
        ]

    def refresh(self) -> dict[str, tuple[int, list]]:
        """Update and return each partition's modification time and (bucket, min, max) ID ranges."""
        index_file = get_state_folder(self.table) / "id_ranges.json"
        mtimes = self.table.partitions()
        try:
            index = json.loads(index_file.read_text()) if index_file.exists() else {}
        except json.JSONDecodeError:
            index = {}
        index = {
            name: entry for name, entry in index.items() if entry[0] == mtimes.get(name)
        }
        if stale := [name for name in mtimes if name not in index]:
            index |= {name: (mtimes[name], []) for name in stale}
            by_bucket = self.table.read(stale).groupBy(
                self.table.partition_values(), _id_bucket()
            )
            for values, *id_range in (
                by_bucket.agg(F.min("id"), F.max("id")).dropna().collect()
            ):
                index[self.table.partition_folder(values)][1].append(id_range)
            index_file.write_text(json.dumps(index))
        return index


def _id_bucket() -> Column:
    return pmod(shiftright("id", STRETCH_BITS), LANES).cast("int")
