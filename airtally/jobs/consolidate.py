"""Consolidate the records of the collectors' daily CSV files into curated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from airtally.config import COHORTS
from airtally.jobs.imports import load_stream_records, load_video_records
from airtally.jobs.reporting import report
from airtally.operators.curation import dedup_streams, summary_aggregates
from airtally.operators.ordering import add_chronological_row_numbers
from airtally.operators.relational import last_per_key, total, union_by_name
from airtally.schemas import FULL_VIDEO
from airtally.sources.day_files import RECORD_ORDER
from airtally.sources.tables import curated_stream_table, curated_video_table


def consolidate_stream_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cohorts: Sequence[str] = COHORTS,
) -> DataFrame:
    """Rebuild the curated streams of each cohort from its day files.

    Returns the streams, numbered by start time within each cohort.
    """
    records = load_stream_records(spark, data_dir, output_dir, cohorts)
    latest = dedup_streams(records, ties=RECORD_ORDER)
    streams = add_chronological_row_numbers(latest, "started_at", within=["cohort"])
    table = curated_stream_table(spark, output_dir)
    table.overwrite(streams, where=col("cohort").isin(*cohorts), check_key=True)
    report(
        _summarise_consolidation(streams, table.read(), "started_at", "cohort"),
        output_dir,
        "stream_files",
    )
    return streams


def consolidate_video_files(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Rebuild the curated videos from daily snapshot files, keeping each video's most viewed row.

    Returns the videos, numbered by creation time.
    """
    records = load_video_records(spark, data_dir, output_dir)
    distinct_records = last_per_key(
        records, [*FULL_VIDEO.names, "extra_fields"], RECORD_ORDER
    )
    order_cols = ["view_count", *RECORD_ORDER]
    most_viewed = last_per_key(
        distinct_records, ["id"], order_cols, source_rows=count("*")
    )
    videos = add_chronological_row_numbers(most_viewed, "created_at")
    table = curated_video_table(spark, output_dir)
    table.overwrite(videos, check_key=True)
    report(
        _summarise_consolidation(videos, table.read(), "created_at"),
        output_dir,
        "video_files",
    )
    return videos


def _summarise_consolidation(
    deduped: DataFrame, stored: DataFrame, time_col: str, *group_cols: str
) -> DataFrame:
    """Count duplicates before and after deduplication, with the size and time range of `stored`."""
    combined = union_by_name(deduped.select(*group_cols, "source_rows"), stored)
    return combined.groupBy(*group_cols).agg(
        total(col("source_rows") - 1).alias("surplus_before"),
        (count("id") - count_distinct("id")).alias("surplus_after"),
        *summary_aggregates(time_col),
    )
