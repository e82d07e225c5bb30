"""Approximate queries based on mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.sketches import sketch_active_broadcasters
from airtally.operators import sketches
from airtally.plans.common import load_latest_videos, run_batch_job
from airtally.sources.inputs import read_table


def approx_active_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and all-time distinct broadcasters per cohort from daily sketches."""
    return run_batch_job(sketch_active_broadcasters, spark, data_dir)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate video duration percentiles per type, such as the p5 behind the 15-minute cutoff."""
    return sketches.compute_duration_quantiles(
        load_latest_videos(spark, data_dir, "type", "duration")
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tags that make up at least 0.5% of all tag occurrences in the live directory."""
    return sketches.find_frequent_tags(read_table(spark, data_dir, "sightings"))
