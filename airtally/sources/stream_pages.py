"""Parse live directory pages. A poll fetches each directory slice page by page, with retries.

Only complete fetches produce sightings. Otherwise, streams missing from a partial fetch would
appear to have ended.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    explode,
    greatest,
    least,
    sequence,
    transform,
    when,
)

from airtally.config import Rules
from airtally.functions.parsing import parse_integer
from airtally.functions.tags import has_tag_id, has_tag_word
from airtally.functions.times import truncate_to_seconds
from airtally.schemas import STREAM, select_fields
from airtally.sources import pages as api

FETCH_KEY = ["poll_seq", "request_key", "attempt"]
PAGE_KEY = [*FETCH_KEY, "page_no"]
LISTING_ORDER = ["request_key", "attempt", "page_no", "item_no"]

_PAGE_METADATA_COLUMNS = [
    *PAGE_KEY,
    "stretch",
    "fetched_at",
    "sound",
    "is_last",
    "listed",
]
# A page lists mostly the same streams across polls, so this sort order compresses well.
_PAGE_KEY_BY_SLICE = ["request_key", "page_no", "poll_seq", "attempt"]


def parse_stream_pages(
    pages_df: DataFrame,
    rules: Rules = Rules(),
    columns: Sequence[str] = tuple(STREAM.names),
    tagged_only: bool = True,
) -> DataFrame:
    """Parse pages, keeping `columns` of the `items` that match `rules`, counted in `listed`.

    Other items are set to null to preserve array positions. Also works on streaming DataFrames.
    """
    filter_fields = [
        "id",
        "type",
        "language",
        *(["tag_ids", "tags"] if tagged_only else []),
    ]
    filter_only_fields = [name for name in filter_fields if name not in columns]

    def nullify_unmatched(item: Column) -> Column:
        is_match = (item.type == "live") & (item.language == rules.language)
        if tagged_only:
            is_match &= has_tag_id(item.tag_ids, rules.tag_id) | has_tag_word(
                item.tags, rules.word
            )
        projected = item.dropFields(*filter_only_fields) if filter_only_fields else item
        return when(is_match & parse_integer(item.id).isNotNull(), projected)

    return (
        api.parse_pages(
            pages_df, select_fields(STREAM, [*columns, *filter_only_fields])
        )
        .withColumn("items", transform("items", nullify_unmatched))
        .withColumn("listed", array_size(array_compact("items")))
        .select(*_PAGE_METADATA_COLUMNS, "items")
    )


def get_page_metadata(parsed_df: DataFrame) -> DataFrame:
    """Return distinct pages without their items, which are not needed to evaluate fetches."""
    return parsed_df.select(*_PAGE_METADATA_COLUMNS).distinct()


def evaluate_fetches(pages_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated pages by fetch, with a `complete` flag and a `listed` item count."""
    page_bounds = F.min("page_no").alias("first_page"), F.max("page_no").alias(
        "last_page"
    )
    fetches_df = api.summarize_fetches(
        pages_df, FETCH_KEY, F.sum("listed").alias("listed"), *page_bounds
    )
    return fetches_df.withColumn("complete", col("sound") & col("finished"))


def get_incomplete_pages(pages_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Return the pages of incomplete fetches, flagging whether each page itself `failed`."""
    incomplete_df = api.join_pages_to_fetches(
        pages_df, fetches_df.filter(~col("complete")), FETCH_KEY
    )
    return incomplete_df.select(
        *PAGE_KEY, "fetched_at", (~col("sound")).alias("failed")
    )


def listings(parsed_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Return one typed row per item of each complete fetch, with its finish time as `polled_at`."""
    pages_df = api.join_pages_to_fetches(
        parsed_df, fetches_df.filter("complete"), FETCH_KEY
    )
    polled_at = truncate_to_seconds("finished_at").alias("polled_at")
    return api.explode_items(
        pages_df,
        [*PAGE_KEY, polled_at],
        select_fields(STREAM, api.get_item_field_names(parsed_df)),
    )


def _use_single_page_buckets(
    parsed_df: DataFrame, fetches_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rebucket both inputs to one page per bucket, so the join does not reshuffle distinct pages.

    The buckets of a very large fetch are distributed across tasks before they are split.
    """
    bucket_start = col("stretch") * api.PAGES_PER_BUCKET
    bucket_end = bucket_start + api.PAGES_PER_BUCKET - 1
    page_numbers = sequence(
        greatest(bucket_start, "first_page"), least(bucket_end, "last_page")
    )
    buckets_df = fetches_df.withColumn("stretch", explode("stretches")).repartition(
        *FETCH_KEY, "stretch"
    )
    return (
        parsed_df.withColumn("stretch", col("page_no")),
        buckets_df.withColumn("stretches", page_numbers.cast("array<int>")),
    )


def flatten_stream_pages(
    pages_df: DataFrame,
    rules: Rules = Rules(),
    columns: Sequence[str] = tuple(STREAM.names),
    fetches_df: DataFrame | None = None,
) -> DataFrame:
    """Flatten raw pages into listings of all live streams in the language, tagged or not.

    Pages are deduplicated. Pass `fetches_df` to reuse fetches that have already been evaluated.
    """
    parsed_df = parse_stream_pages(pages_df, rules, columns, tagged_only=False)
    deduped_df = api.deduplicate_pages(parsed_df, _PAGE_KEY_BY_SLICE)
    return listings(
        *_use_single_page_buckets(
            deduped_df,
            evaluate_fetches(deduped_df) if fetches_df is None else fetches_df,
        )
    )
