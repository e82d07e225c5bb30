"""Job logging, summary reports and quarantine output."""

import logging

from pyspark.sql import DataFrame, Row

from airtally.sources.stored import save_result

log = logging.getLogger("airtally")


def report(summary: DataFrame, output_dir: str, name: str) -> list[Row]:
    """Write a summary under `reports/` and log it. Expects one row per dataset or per day."""
    rows = save_result(summary, f"{output_dir}/reports", name).collect()
    for row in rows:
        log.info(
            "%s: %s",
            name,
            ", ".join(f"{key}={value}" for key, value in row.asDict().items()),
        )
    return rows


def quarantine(rejected: DataFrame, output_dir: str, name: str) -> None:
    """Write the records rejected by the latest run under `quarantine/`."""
    save_result(rejected, f"{output_dir}/quarantine", name)
