"""Batch jobs that write ended-stream records, partitioned by cohort and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from airtally.config import Rules
from airtally.functions.times import utc_date, truncate_to_seconds
from airtally.operators.filters import filter_tagged
from airtally.operators.sessions import detect_ended_batch
from airtally.schemas import DATE, ENDED_AT, ENDED_STREAM, STRING, struct
from airtally.sources.inputs import read_table
from airtally.sources.ledger import compute_daily_digests, build_date_filter
from airtally.sources.stored import StoredTable
from airtally.sources.tables import ending_table


def backfill_endings(
    spark: SparkSession, data_dir: str, output_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Rebuild the collector's endings from stored polls, for the time range those polls cover.

    The range runs from the first poll to the last one with enough later polls to detect an ending.
    Endings outside it are preserved, even on the same day, as are other cohorts. Returns the
    rebuilt endings, read back from the table.
    """
    polls = read_table(spark, data_dir, "polls")
    sightings = read_table(spark, data_dir, "sightings").drop("landed_at")
    (max_poll_seq,) = polls.agg(F.max("poll_seq")).first()
    poll_times = polls.unionByName(sightings.select(polls.columns))
    bounds_s = (
        poll_times.filter(col("poll_seq") + rules.miss_limit <= lit(max_poll_seq))
        .agg(unix_seconds(F.min("polled_at")), unix_seconds(F.max("polled_at")))
        .first()
    )
    range_start, range_end = (
        timestamp_seconds(lit(seconds).cast("long")) for seconds in bounds_s
    )
    backfill_filter = (
        (col("cohort") == rules.cohort)
        & col("end_day").between(utc_date(range_start), utc_date(range_end))
        & truncate_to_seconds(ENDED_AT).between(range_start, range_end)
    )
    tagged = filter_tagged(sightings, rules.tag_id, rules.word)
    endings = detect_ended_batch(tagged, lit(max_poll_seq), rules.miss_limit)
    table = ending_table(spark, output_dir)
    table.replace_where(
        backfill_filter, endings.withColumn("cohort", lit(rules.cohort))
    )
    return table.read().filter(backfill_filter)


def daily_stream_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of all ended-stream records as delivered, partitioned by actual end date."""
    return StoredTable(
        spark,
        output_dir,
        "daily_streams",
        struct(
            ENDED_STREAM, file_day=DATE, cohort=STRING, end_day=DATE, delivery=STRING
        ),
        partition_by=("cohort", "end_day", "delivery"),
        defaults={"end_day": utc_date(ENDED_AT)},
        salts=1,
    )


def append_daily(ended_streams: DataFrame, output_dir: str, delivery: str) -> None:
    """Idempotently append one delivery of records to the daily table.

    Each delivery has its own partition within a day, so a replay overwrites its own rows and
    leaves other deliveries untouched. Identical rows are not otherwise deduplicated.
    """
    table = daily_stream_table(ended_streams.sparkSession, output_dir)
    delivery_df = ended_streams.withColumn("delivery", lit(delivery))
    table.replace_partitions(delivery_df, col("delivery") == delivery)


def append_new_file_days(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Append the records missing from the daily table and return counts per cohort and day.

    A collector can add records to a file day of any age, so every day is compared with the table
    by digest, and only changed days are compared row by row. The first run writes everything
    before the latest file day as a separate backlog delivery.
    """
    ended_streams = read_table(spark, data_dir, "ended_streams")
    file_day = col("file_day")
    table = daily_stream_table(spark, output_dir)
    key_cols = ["cohort", "id", ENDED_AT]
    table.take_over()
    source_digests = compute_daily_digests(ended_streams, "file_day", key_cols)
    if source_digests and not table.exists():
        append_daily(
            ended_streams.filter(file_day < max(source_digests)), output_dir, "backlog"
        )
    stored = table.read().select(ended_streams.columns)
    stored_digests = compute_daily_digests(stored, "file_day", key_cols)
    if changed_days := [
        day for day in source_digests if source_digests[day] != stored_digests.get(day)
    ]:
        date_filter = build_date_filter("file_day", changed_days)
        missing = ended_streams.filter(date_filter).exceptAll(
            stored.filter(date_filter)
        )
        append_daily(missing, output_dir, f"after-{stored.count()}-rows")
    return (
        table.read()
        .groupBy("cohort", "end_day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("streams"),
            count_if(~file_day.eqNullSafe(col("end_day"))).alias("misfiled"),
        )
    )
