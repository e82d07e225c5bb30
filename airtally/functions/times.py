"""UTC date and time helpers that use epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 24 * HOUR_S
WEEK_S = 7 * DAY_S
MICROS_PER_SECOND = 1_000_000


def truncate_to_seconds(time: Column | str) -> Column:
    return timestamp_seconds(unix_seconds(time))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def is_at_most_one_day_after(time: Column | str, start: Column | str) -> Column:
    return unix_micros(time) <= unix_micros(start) + DAY_S * MICROS_PER_SECOND


def epoch_hour(time: Column | str) -> Column:
    return floor(unix_seconds(time) / HOUR_S)


def epoch_day(time: Column | str) -> Column:
    return floor(unix_seconds(time) / DAY_S)


def utc_hour(time: Column | str) -> Column:
    """Truncate `time` to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(time) * HOUR_S)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(epoch_day(time).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_S)


def utc_week(time: Column | str) -> Column:
    """Return the date of the Monday on or before `time`."""
    day = utc_date(time)
    return date_sub(day, weekday(day))
