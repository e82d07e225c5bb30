"""Column conversions between typed values and their serialized string form."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, to_json

from airtally.functions.formatting import format_timestamp, join_tags
from airtally.functions.parsing import parse_duration, parse_list, parse_timestamp


def _transform_columns(
    df: DataFrame, cols: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: func(col(name)) for name in cols})


def parse_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _transform_columns(df, cols, parse_timestamp)


def format_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _transform_columns(df, cols, format_timestamp)


def parse_tag_lists(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse bracketed lists of quoted strings, as stored in day files, into arrays."""
    return _transform_columns(df, cols, parse_list)


def format_tag_lists(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Serialize array columns as JSON strings."""
    return _transform_columns(df, cols, to_json)


def parse_json_lists(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse JSON strings into arrays, preserving null elements. Inverse of `format_tag_lists`."""
    return _transform_columns(df, cols, lambda text: from_json(text, "array<string>"))


def join_tag_lists(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert array columns to pipe-delimited strings for flat reports."""
    return _transform_columns(df, cols, join_tags)


def parse_durations(videos: DataFrame) -> DataFrame:
    """Parse `duration` into seconds and add it as `duration_s`."""
    return videos.withColumn("duration_s", parse_duration(col("duration")))
