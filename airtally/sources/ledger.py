"""Track which input dates a table still needs to ingest, including late-arriving data."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64

from airtally.sources.stored import StoredTable


def compute_daily_digests(
    df: DataFrame, date_col: str, key_cols: Sequence[str]
) -> dict[str, str]:
    """Return a digest per date in `date_col` that changes when a row is added or removed.

    Only `key_cols` are hashed, so they must uniquely identify rows, apart from exact duplicates.
    """
    hash_sum = F.sum(xxhash64(*key_cols).cast("decimal(38,0)"))
    digests = df.groupBy(date_col).agg(concat_ws("/", count("*"), hash_sum)).collect()
    return {str(day): digest for day, digest in digests}


def build_date_filter(date_col: str, dates: Iterable[str]) -> Column:
    """Build a predicate matching `date_col` to `dates` that can be pushed down to scans."""
    return col(date_col).isin([date.fromisoformat(iso_date) for iso_date in dates])


@dataclass(frozen=True)
class IngestionLedger:
    """Stores digests of the parts of the input `source` that `table` has already ingested.

    The ledger lives in the table's directory, so replacing the table discards it. A missing or
    truncated ledger only triggers a full re-ingestion, so ingestion must be idempotent.
    """

    table: StoredTable
    source: str

    def read(self) -> dict[str, str]:
        """Return the stored digests. Only the table's writer may call this."""
        self.table.take_over()
        ledger_file = self.table.location / f"_ledger-{self.source}"
        try:
            return json.loads(ledger_file.read_text()) if ledger_file.exists() else {}
        except json.JSONDecodeError:
            return {}

    def write(self, digests: dict[str, str]) -> None:
        (self.table.location / f"_ledger-{self.source}").write_text(json.dumps(digests))
