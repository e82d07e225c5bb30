"""Row filters for streams, videos and profiles. Null values never match."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from airtally.config import MIN_DURATION_S, NEW_COHORT, TAG_ID, TAG_WORD
from airtally.functions.tags import has_tag_id, has_tag_word, contains_word
from airtally.schemas import ENDED_AT

ARCHIVE_TYPE = "archive"


def select_cohort(streams: DataFrame, cohort: str = NEW_COHORT) -> DataFrame:
    return streams.filter(F.col("cohort") == cohort)


def filter_tag_id(df: DataFrame, tag_id: str = TAG_ID) -> DataFrame:
    """Keep rows whose tag ids include `tag_id` (the old cohort's selection rule)."""
    return df.filter(has_tag_id(tag_id=tag_id))


def filter_tag_word(
    df: DataFrame, col: str = "tags", word: str = TAG_WORD
) -> DataFrame:
    """Keep rows where an element of the array `col` equals `word` (case-insensitive)."""
    return df.filter(has_tag_word(col, word))


def filter_tagged(
    df: DataFrame, tag_id: str = TAG_ID, word: str = TAG_WORD
) -> DataFrame:
    """Keep rows that match the tag id or tag word (the new cohort's selection rule).

    The platform may omit either column.
    """
    matches_id = has_tag_id(tag_id=tag_id) if "tag_ids" in df.columns else lit(False)
    matches_word = has_tag_word(word=word) if "tags" in df.columns else lit(False)
    return df.filter(matches_id | matches_word)


def filter_started_between(
    streams: DataFrame, after: datetime, before: datetime
) -> DataFrame:
    """Keep streams that started between `after` and `before` (bounds exclusive)."""
    return streams.filter(
        (F.col("started_at") > after) & (F.col("started_at") < before)
    )


def filter_closed(streams: DataFrame) -> DataFrame:
    """Keep streams whose end time is non-null and not before the start, at second precision."""
    return streams.filter(unix_seconds(ENDED_AT) >= unix_seconds("started_at"))


def filter_archives(videos: DataFrame) -> DataFrame:
    """Keep stream recordings, excluding highlights and uploads."""
    return videos.filter(F.col("type") == ARCHIVE_TYPE)


def filter_min_duration(videos: DataFrame, seconds: int = MIN_DURATION_S) -> DataFrame:
    """Keep videos whose `duration_s` is strictly greater than `seconds`."""
    return videos.filter(F.col("duration_s") > seconds)


def filter_description(profiles: DataFrame, word: str = TAG_WORD) -> DataFrame:
    """Keep profiles whose description contains `word` as a substring (case-insensitive)."""
    return profiles.filter(contains_word("description", word))
