"""String formatting for CSV files, reports and request lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    timestamp_add,
    transform,
    translate,
    try_divide,
    try_mod,
    unix_seconds,
)


def format_timestamp(time: Column | str) -> Column:
    """Format as 2024-01-31T10:00:00Z, truncated to seconds and in UTC in any session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
    return concat(translate(utc_string, " ", "T"), lit("Z"))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage like '33.33%', or return null if `denominator` is 0.

    Rounds half to even. Uses integer arithmetic because doubles cannot detect ties exactly.
    """
    remainder = try_mod(numerator * 10_000, denominator)
    quotient = F.round(try_divide(numerator * 10_000 - remainder, denominator)).cast(
        "long"
    )
    basis_points = quotient + (2 * remainder + quotient % 2 > denominator).cast("long")
    return concat((basis_points / 100).cast("decimal(20,2)").cast("string"), lit("%"))


def join_tags(tags: Column | str) -> Column:
    """Join the non-null elements of an array with '|', preserving their order."""
    return array_join(tags, "|")


def format_query_string(name: str, values: Column | str) -> Column:
    """Format an array as repeated URL query parameters, like id=7&id=12."""
    pairs = transform(
        values, lambda value: concat(lit(f"{name}="), value.cast("string"))
    )
    return array_join(pairs, "&")
