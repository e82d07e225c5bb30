"""Parse daily video fetch pages. A broadcaster's videos are only used from a complete fetch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    col,
    exists,
    forall,
    json_object_keys,
    when,
)

from airtally.schemas import FULL_VIDEO, select_fields
from airtally.sources import pages as api

BROADCASTER_DAY_KEY = ["user_id", "snapshot_date"]
ATTEMPT_KEY = [*BROADCASTER_DAY_KEY, "attempt"]
PAGE_KEY = [*ATTEMPT_KEY, "page_no"]
COMPLETE = "complete"


def _lacks_stream_ids() -> Column:
    """Check whether a page has items but none has a `stream_id` field. Null counts as present.

    Parsing cannot distinguish null from missing, so the raw JSON is checked if all values are null.
    """

    def has_stream_id(item_json: Column) -> Column:
        return array_contains(json_object_keys(item_json), "stream_id").eqNullSafe(True)

    all_null = (array_size("items") > 0) & forall(
        "items", lambda item: item.stream_id.isNull()
    )
    return when(all_null, ~exists(api.extract_raw_items(), has_stream_id)).otherwise(
        False
    )


def parse_video_pages(pages_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Parse and deduplicate pages, extracting `stream_id` and `columns` from their items."""
    parsed_df = api.parse_pages(
        pages_df, select_fields(FULL_VIDEO, ["stream_id", *columns])
    )
    flagged_df = parsed_df.withColumn("lacks_stream_ids", _lacks_stream_ids())
    return api.deduplicate_pages(
        flagged_df.drop("body", "ratelimit_remaining"), PAGE_KEY
    )


def evaluate_attempts(parsed_df: DataFrame) -> DataFrame:
    """Return each attempt's `outcome`, its `videos` count, and whether it is `kept` for its day."""
    attempts_df = api.summarize_fetches(
        parsed_df,
        ATTEMPT_KEY,
        bool_or("lacks_stream_ids").alias("lacks_stream_ids"),
        F.sum(array_size("items")).alias("videos"),
    )
    outcome = (
        when(~col("sound"), "bad_body")
        .when(col("lacks_stream_ids"), "no_stream_id")
        .when(~col("finished"), "unfinished")
        .otherwise(COMPLETE)
    )
    is_complete = col("outcome") == COMPLETE
    first_complete = F.min(when(is_complete, col("attempt"))).over(
        Window.partitionBy(*BROADCASTER_DAY_KEY)
    )
    return (
        attempts_df.withColumn("outcome", outcome)
        .withColumns(
            {"videos": when(is_complete, col("videos")), "kept_attempt": first_complete}
        )
        .withColumn("kept", col("attempt").eqNullSafe(col("kept_attempt")))
    )


def filter_complete_fetches(
    parsed_df: DataFrame, broadcasters_df: DataFrame | None = None
) -> DataFrame:
    """Keep the pages of each day's first complete attempt, optionally only for `broadcasters_df`."""
    attempts_df = evaluate_attempts(parsed_df).filter("kept")
    if broadcasters_df is not None:
        attempts_df = attempts_df.join(broadcasters_df, "user_id", "left_semi")
    return api.join_pages_to_fetches(parsed_df, attempts_df, ATTEMPT_KEY)


def extract_complete_fetch_videos(
    parsed_df: DataFrame, broadcasters_df: DataFrame | None = None
) -> DataFrame:
    """Return one typed row per item of each kept attempt. `user_id` is the requested broadcaster."""
    field_names = [
        name for name in api.get_item_field_names(parsed_df) if name != "user_id"
    ]
    pages_df = filter_complete_fetches(parsed_df, broadcasters_df)
    return api.explode_items(
        pages_df, [*PAGE_KEY, "fetched_at"], select_fields(FULL_VIDEO, field_names)
    )


def flatten_video_pages(
    pages_df: DataFrame, columns: Sequence[str] = tuple(FULL_VIDEO.names)
) -> DataFrame:
    """Flatten raw pages into videos. Duplicate videos are kept, and an empty fetch is valid."""
    return extract_complete_fetch_videos(parse_video_pages(pages_df, columns))
