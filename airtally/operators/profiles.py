"""Broadcaster profiles built from accounts and channel tags, and reports based on them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from airtally.config import TAG_WORD
from airtally.functions.formatting import format_percent
from airtally.functions.tags import has_tag_word, contains_word
from airtally.operators.activity import stream_length
from airtally.operators.relational import total


def project_channel_tags(channels: DataFrame) -> DataFrame:
    """Select channel tags, renaming the join keys to match the account schema."""
    return channels.select(
        col("broadcaster_id").alias("id"),
        col("broadcaster_login").alias("login"),
        col("tags").alias("_channel_tags"),
    )


def build_profiles(users: DataFrame, channels: DataFrame) -> DataFrame:
    """Full outer join accounts and channels on id and login; `side` is 'both', 'user' or 'channel'.

    A broadcaster renamed between the two lookups produces two unmatched rows.
    """
    joined = users.withColumn("_user", lit(True)).join(
        project_channel_tags(channels).withColumn("_channel", lit(True)),
        ["id", "login"],
        "full",
    )
    side = when(col("_user") & col("_channel"), "both").when(col("_user"), "user")
    return joined.withColumn("side", side.otherwise("channel")).drop(
        "_user", "_channel"
    )


def filter_self_described(profiles: DataFrame, word: str = TAG_WORD) -> DataFrame:
    """Keep profiles with `word` in their tags (`channel_tagged`) or description (`described`)."""
    flags = {
        "channel_tagged": has_tag_word("_channel_tags", word),
        "described": contains_word("description", word),
    }
    return profiles.withColumns(flags).filter(col("channel_tagged") | col("described"))


def profile_tag_report(profiles: DataFrame, word: str = TAG_WORD) -> DataFrame:
    """Compute the share of profiles with `word` as a channel tag and in their description.

    Returns one row per measure, both computed in a single pass.
    """
    counts = profiles.agg(
        count("*").alias("profiles"),
        count_if(has_tag_word("_channel_tags", word)).alias("channel_tag"),
        count_if(contains_word("description", word)).alias("description"),
    )
    return counts.unpivot(
        "profiles", ["channel_tag", "description"], "measure", "matches"
    ).select(
        "measure",
        "matches",
        "profiles",
        try_divide("matches", "profiles").alias("share"),
        format_percent(col("matches"), col("profiles")).alias("share_text"),
    )


def channel_tag_share(profiles: DataFrame, word: str = TAG_WORD) -> DataFrame:
    """Return one row with the share of all profiles that have `word` as a whole channel tag."""
    return profile_tag_report(profiles, word).filter(col("measure") == "channel_tag")


def description_share(profiles: DataFrame, word: str = TAG_WORD) -> DataFrame:
    """Return one row with the share of all profiles whose description contains `word`."""
    return profile_tag_report(profiles, word).filter(col("measure") == "description")


def broadcaster_scorecard(
    streams: DataFrame,
    videos: DataFrame,
    accounts: DataFrame,
    channels: DataFrame,
    word: str = TAG_WORD,
) -> DataFrame:
    """Join stream metrics, video metrics and profile flags for each broadcaster with streams."""
    stream_stats = streams.groupBy("user_id").agg(
        count("*").alias("streams"), total(stream_length()).alias("airtime_s")
    )
    video_stats = videos.groupBy("user_id").agg(
        count("*").alias("videos"), total("view_count").alias("total_views")
    )
    account_flags = accounts.select(
        col("id").alias("user_id"),
        "login",
        contains_word("description", word).alias("described"),
    )
    channel_flags = channels.select(
        col("broadcaster_id").alias("user_id"),
        has_tag_word(word=word).alias("channel_tagged"),
    )
    defaults = {
        "videos": 0,
        "total_views": 0,
        "described": False,
        "channel_tagged": False,
    }
    return (
        stream_stats.join(video_stats, "user_id", "left")
        .join(account_flags, "user_id", "left")
        .join(channel_flags, "user_id", "left")
        .fillna(defaults)
        .select("user_id", "login", "streams", "airtime_s", *defaults)
    )
