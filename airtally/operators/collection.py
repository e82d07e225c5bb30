"""Collector monitoring: fetch statistics, retry progress and pending requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from airtally.config import LOOKUP_BATCH_SIZE, MISS_LIMIT
from airtally.functions.formatting import format_query_string
from airtally.functions.parsing import parse_integer
from airtally.operators.ordering import add_row_numbers
from airtally.operators.relational import total
from airtally.operators.sessions import find_last_before_gap


def poll_log(fetches: DataFrame) -> DataFrame:
    """Sum the pages read and tagged streams listed per poll, using complete fetches only."""
    polls = fetches.filter("complete").groupBy("poll_seq")
    return polls.agg(F.sum("pages").alias("pages"), total("listed").alias("tagged"))


def poll_stats(
    fetches: DataFrame, sightings: DataFrame, miss_limit: int = MISS_LIMIT
) -> DataFrame:
    """Extend `poll_log` with the number of streams marked as `ended` at each poll."""
    ended_counts = (
        find_last_before_gap(sightings.select("id", "poll_seq"), miss_limit, order=())
        .groupBy((col("poll_seq") + miss_limit).alias("poll_seq"))
        .agg(count("*").alias("ended"))
    )
    return poll_log(fetches).join(ended_counts, "poll_seq", "left").fillna({"ended": 0})


def pending_broadcasters(broadcasters: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return broadcasters with no complete attempt, for each snapshot date in `attempts`.

    Broadcasters that were never attempted are included.
    """
    snapshot_dates = (
        attempts.select("snapshot_date")
        .distinct()
        .select(collect_list("snapshot_date"))
    )
    expected = broadcasters.withColumn("days", snapshot_dates.scalar()).select(
        explode("days").alias("snapshot_date"), "user_id"
    )
    attempt_stats = attempts.groupBy("snapshot_date", "user_id").agg(
        count("*").alias("attempts"),
        F.max("finished_at").alias("last_tried_at"),
        F.max("kept_attempt").alias("kept_attempt"),
    )
    return (
        expected.join(attempt_stats, ["snapshot_date", "user_id"], "left")
        .filter(col("kept_attempt").isNull())
        .drop("kept_attempt")
        .fillna({"attempts": 0})
    )


def retry_progress(attempts: DataFrame) -> DataFrame:
    """Count requested, finished, refetched and remaining broadcasters per day and attempt."""
    attempt = col("attempt")
    is_first_attempt = attempt == F.min(attempt).over(
        Window.partitionBy("user_id", "snapshot_date")
    )
    per_attempt = (
        attempts.withColumn("first_try", is_first_attempt)
        .groupBy("snapshot_date", attempt)
        .agg(
            count("*").alias("asked"),
            count_if("kept").alias("finished"),
            count_if(col("kept_attempt") < attempt).alias("refetched"),
            count_if("first_try").alias("newcomers"),
        )
    )
    day_window = Window.partitionBy("snapshot_date")
    remaining = F.sum("newcomers").over(day_window) - F.sum("finished").over(
        day_window.orderBy(attempt)
    )
    return per_attempt.withColumn("remaining", remaining).drop("newcomers")


def rate_limit_series(video_pages: DataFrame) -> DataFrame:
    """Return the remaining rate limit for each request that reported one, numbered from 0."""
    order_cols = ["fetched_at", "user_id", "snapshot_date", "attempt", "page_no"]
    pages_with_limit = video_pages.filter(col("ratelimit_remaining").isNotNull())
    requests = pages_with_limit.select(*order_cols, "ratelimit_remaining").distinct()
    numbered = add_row_numbers(requests, "request_no", order_cols)
    return numbered.select("request_no", "user_id", "fetched_at", "ratelimit_remaining")


def batch_ids(broadcasters: DataFrame, size: int = LOOKUP_BATCH_SIZE) -> DataFrame:
    """Split already distinct broadcasters, sorted by id, into batches of at most `size` ids."""
    return (
        add_row_numbers(broadcasters, "position", ["user_id"])
        .groupBy(floor(col("position") / size).alias("batch_no"))
        .agg(sort_array(collect_list("user_id")).alias("ids"))
        .select(
            "batch_no",
            F.size("ids").alias("id_count"),
            format_query_string("id", "ids").alias("users_query"),
            format_query_string("broadcaster_id", "ids").alias("channels_query"),
        )
    )


def find_unanswered_lookups(responses: DataFrame) -> DataFrame:
    """Find ids that were requested from an endpoint but never returned.

    `cause` is 'absent' if any request for the id succeeded, and 'failed' otherwise.
    """

    def parse_ids(raw_ids: Column) -> Column:
        return array_distinct(array_compact(transform(raw_ids, parse_integer)))

    requested_ids = regexp_extract_all("request_key", lit("(?:^|&)[^&=]*=([^&]*)"), 1)
    is_users_endpoint = col("endpoint") == "users"
    returned_ids = when(is_users_endpoint, col("items.id")).otherwise(
        col("items.broadcaster_id")
    )
    ids_by_source = create_map(
        lit(True), parse_ids(requested_ids), lit(False), parse_ids(returned_ids)
    )
    exploded_ids = responses.select(
        "endpoint",
        col("items").isNotNull().alias("succeeded"),
        explode(ids_by_source).alias("asks", "ids"),
    ).withColumn("id", explode("ids"))
    return (
        exploded_ids.groupBy("endpoint", "id")
        .agg(
            bool_and("asks").alias("only_asked"),
            count("*").alias("requests"),
            when(bool_or("succeeded"), "absent").otherwise("failed").alias("cause"),
        )
        .filter("only_asked")
        .drop("only_asked")
    )
