"""Definitions of the tables shared by multiple jobs.

Those named `<table>.parquet` are also input tables, so an output folder can serve as a data folder.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from airtally import schemas
from airtally.functions.times import utc_date, utc_week
from airtally.schemas import DATE, ENDED_AT, LONG, STRING, TIMESTAMP, struct
from airtally.sources.stored import StoredTable


def ending_table(spark: SparkSession, folder: str) -> StoredTable:
    """One row per stream ending, with its last sighting. Imported rows have a null `last_poll`."""
    end_day = utc_date(ENDED_AT)
    return StoredTable(
        spark,
        folder,
        "ended_streams.parquet",
        struct(
            schemas.ENDED_STREAM,
            file_day=DATE,
            last_poll=LONG,
            cohort=STRING,
            end_day=DATE,
        ),
        partition_by=("cohort", "end_day"),
        defaults={"end_day": end_day, "file_day": end_day, "last_poll": lit(None)},
    )


def snapshot_table(spark: SparkSession, folder: str) -> StoredTable:
    """Daily snapshots of all known broadcasters' videos, with one partition per published day."""
    schema = struct(schemas.FULL_VIDEO, fetched_at=TIMESTAMP, snapshot_date=DATE)
    name = "video_snapshots.parquet"
    return StoredTable(spark, folder, name, schema, partition_by=("snapshot_date",))


def curated_stream_table(spark: SparkSession, folder: str) -> StoredTable:
    """One row per cohort and stream. Merging recent streams does not rewrite older weeks."""
    return StoredTable(
        spark,
        folder,
        "streams",
        struct(schemas.ENDED_STREAM, cohort=STRING, start_week=DATE),
        key=("cohort", "id"),
        partition_by=("cohort", "start_week"),
        sort_by=("started_at", "id"),
        defaults={"start_week": utc_week("started_at")},
    )


def curated_video_table(spark: SparkSession, folder: str) -> StoredTable:
    """One row per video. Columns beyond the ten core video fields are optional and vary by source.

    The table is not partitioned, because a daily snapshot updates videos of every age.
    """
    schema = struct(
        schemas.FULL_VIDEO,
        extra_fields=STRING,
        snapshot_date=DATE,
        fetched_at=TIMESTAMP,
    )
    optional_columns = [
        column for column in schema if column.name not in schemas.VIDEO.names
    ]
    return StoredTable(
        spark,
        folder,
        "videos",
        schema,
        key=("id",),
        sort_by=("created_at", "id"),
        defaults={column.name: lit(None) for column in optional_columns},
    )


def profile_table(spark: SparkSession, folder: str) -> StoredTable:
    """Accounts joined with their channel's tags."""
    return StoredTable(spark, folder, "profiles", schemas.PROFILE, key=("id", "side"))


def account_table(spark: SparkSession, folder: str) -> StoredTable:
    """The latest record for each account."""
    return StoredTable(spark, folder, "accounts.parquet", schemas.ACCOUNT, key=("id",))


def channel_table(spark: SparkSession, folder: str) -> StoredTable:
    """The latest record for each channel."""
    return StoredTable(
        spark, folder, "channels.parquet", schemas.CHANNEL, key=("broadcaster_id",)
    )
