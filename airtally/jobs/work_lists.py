"""Work lists that tell the collectors, which run outside Spark, what to request next."""

from pyspark.sql import DataFrame, SparkSession

from airtally.config import LOOKUP_BATCH_SIZE
from airtally.operators.collection import batch_ids, pending_broadcasters
from airtally.operators.curation import broadcaster_origins, distinct_broadcasters
from airtally.sources import day_files
from airtally.sources.inputs import read_for_parsing, read_table
from airtally.sources.stored import save_result
from airtally.sources.video_pages import evaluate_attempts, parse_video_pages


def save_work_list(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    return save_result(df, f"{output_dir}/work_lists", name)


def list_broadcasters(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """List every broadcaster ever recorded, including those in day files not yet imported."""
    parsed = day_files.parse_stream_files(
        read_for_parsing(spark, data_dir, "day_file_records")
    )
    imported = read_table(spark, data_dir, "ended_streams")
    broadcasters = broadcaster_origins(imported, day_files.get_accepted_records(parsed))
    return save_work_list(broadcasters, output_dir, "broadcasters")


def list_pending_broadcasters(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """List, per day, the broadcasters whose videos still need a first fetch or a retry."""
    broadcasters = distinct_broadcasters(read_table(spark, data_dir, "ended_streams"))
    attempts = evaluate_attempts(
        parse_video_pages(read_for_parsing(spark, data_dir, "video_pages"))
    )
    pending = pending_broadcasters(broadcasters, attempts)
    return save_work_list(pending, output_dir, "pending_broadcasters")


def list_lookup_batches(
    spark: SparkSession, data_dir: str, output_dir: str, size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """List the user and channel requests that cover all known broadcasters."""
    broadcasters = distinct_broadcasters(read_table(spark, data_dir, "ended_streams"))
    return save_work_list(batch_ids(broadcasters, size), output_dir, "lookup_batches")
