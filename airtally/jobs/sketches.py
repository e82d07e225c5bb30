"""Persist daily sketches for estimating distinct broadcasters over any date range."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.sketches import count_active_broadcasters, broadcaster_sketches
from airtally.sources.inputs import read_table
from airtally.sources.stored import save_result


def sketch_active_broadcasters(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write one sketch per cohort and day, and use them to estimate active broadcaster counts."""
    sketches = broadcaster_sketches(read_table(spark, data_dir, "ended_streams"))
    return count_active_broadcasters(
        save_result(sketches, output_dir, "broadcaster_sketches")
    )
