"""Broadcaster queries: id lists, API lookups, profiles, name history and activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size

from airtally.functions.formatting import join_tags
from airtally.jobs import exports, merge, work_lists
from airtally.jobs.profiles import rebuild_profiles
from airtally.models.segments import segment_broadcasters
from airtally.operators import collection, names, profiles
from airtally.plans.common import (
    load_latest_videos,
    load_recorded_streams,
    run_batch_job,
)
from airtally.schemas import ACCOUNT
from airtally.sources import lookup_pages
from airtally.sources.inputs import read_table

_PROFILE_COLUMNS = ("id", "side", "login", "display_name", "description")


def _load_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_pages.parse_lookup_pages(read_table(spark, data_dir, "lookup_pages"))


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, channels = (
        read_table(spark, data_dir, name) for name in ("accounts", "channels")
    )
    return profiles.build_profiles(accounts, channels)


def distinct_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every broadcaster recorded in either cohort, including those not yet imported."""
    return run_batch_job(work_lists.list_broadcasters, spark, data_dir)


def lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the known broadcasters into user and channel requests of at most 100 ids."""
    return run_batch_job(work_lists.list_lookup_batches, spark, data_dir)


def unanswered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested ids with no result, distinguishing failed requests from missing accounts."""
    return collection.find_unanswered_lookups(_load_lookup_responses(spark, data_dir))


def flatten_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten user lookup responses into account records with their request metadata."""
    return lookup_pages.flatten_user_pages(_load_lookup_responses(spark, data_dir))


def flatten_channel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten channel lookup responses into channel records with their request metadata."""
    channels = lookup_pages.flatten_channel_pages(
        _load_lookup_responses(spark, data_dir)
    )
    return channels.withColumn("tags", join_tags("tags"))


def build_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profiles of known broadcasters from raw user and channel responses."""
    profiles_df = run_batch_job(rebuild_profiles, spark, data_dir)
    return profiles_df.select(
        *_PROFILE_COLUMNS, join_tags("_channel_tags").alias("channel_tags")
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new lookup results into the stored accounts, reporting each row's merge action."""
    key, *fields = ACCOUNT.names
    return run_batch_job(merge.upsert_accounts, spark, data_dir).select(
        key, "action", *fields
    )


def export_profiles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts joined with their channel tags to CSV and read them back."""
    return run_batch_job(exports.export_profiles, spark, data_dir).select(
        *_PROFILE_COLUMNS,
        join_tags("_channel_tags").alias("channel_tags"),
        array_size(array_compact("_channel_tags")).alias("tag_count"),
    )


def profile_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shares of profiles with the tag word as a channel tag and in the description."""
    return profiles.profile_tag_report(_load_profiles(spark, data_dir))


def self_described_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles with the tag word as a channel tag or in the description, flagging which."""
    return profiles.filter_self_described(_load_profiles(spark, data_dir)).select(
        "id", "side", "login", "channel_tagged", "described"
    )


def broadcaster_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per broadcaster with activity, popularity and self-description metrics."""
    return profiles.broadcaster_scorecard(
        load_recorded_streams(spark, data_dir, "user_id"),
        load_latest_videos(spark, data_dir, "user_id"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "channels"),
    )


def broadcaster_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each broadcaster's login and display name."""
    observations = names.extract_name_observations(
        read_table(spark, data_dir, "ended_streams"),
        read_table(spark, data_dir, "video_snapshots"),
    )
    return names.build_name_history(observations)


def broadcaster_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster broadcasters into five segments by stream frequency, duration and viewer count."""
    return segment_broadcasters(
        load_recorded_streams(spark, data_dir, "user_id", "viewer_count")
    )
