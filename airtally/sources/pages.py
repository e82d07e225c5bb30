"""Validate raw API response bodies and check the completeness of the fetches they belong to.

Each body is parsed once, in the scan stage, keeping only the requested item fields. These remain
strings until `explode_items`, so quoted and unquoted numbers are handled the same way.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    floor,
    from_json,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from airtally.functions.binding import let
from airtally.functions.parsing import parse_integer, parse_timestamp
from airtally.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct

PAGES_PER_BUCKET = 64

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_PARSERS = {LONG: parse_integer, TIMESTAMP: parse_timestamp}


def _parse_envelope(item_type: DataType, paged: bool) -> Column:
    """Parse `body` into a struct of `data` and `is_last`, or null if any part of it is invalid."""
    page_schema = struct(data=ArrayType(item_type))
    if paged:
        page_schema = struct(page_schema, pagination=MapType(STRING, STRING))
    # The JSON parser ignores anything after the first value. Wrap the body to detect trailing data.
    wrapped_body = concat(lit('{"page":'), "body", lit(',"closed":true}'))
    wrapper = from_json(
        wrapped_body,
        struct(page=page_schema, closed=BOOLEAN, corrupt=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        not_null_checks = [parsed.page[name].isNotNull() for name in page_schema.names]
        is_last = size(parsed.page.pagination) == 0 if paged else lit(True)
        content = F.struct(parsed.page.data.alias("data"), is_last.alias("is_last"))
        return when(
            reduce(and_, not_null_checks, parsed.closed & parsed.corrupt.isNull()),
            content,
        )

    return let(wrapper, unwrap_if_valid)


def extract_raw_items() -> Column:
    """Extract the items of a paginated `body` as JSON strings."""
    return _parse_envelope(STRING, paged=True).data


def parse_pages(pages: DataFrame, schema: StructType, paged: bool = True) -> DataFrame:
    """Add `items` (null if the body is invalid), the validity flag `sound`, and `is_last`.

    `is_last` marks the final page of a fetch. Paginated fetches also get `stretch`, a bucket of
    consecutive page numbers.
    """
    item_schema = struct(
        **{f.name: STRING if f.dataType in _PARSERS else f.dataType for f in schema}
    )

    def parse_each_item(page: Column) -> Column:
        items = transform(
            page.data, lambda item_json: from_json(item_json, item_schema)
        )
        return page.withField("data", items)

    # One malformed item fails the direct parse, so fall back to per-item parsing to keep the page.
    page = coalesce(
        _parse_envelope(item_schema, paged),
        let(_parse_envelope(STRING, paged), parse_each_item),
    )
    parsed = pages.withColumn("_page", page).select(
        *pages.columns,
        col("_page.data").alias("items"),
        col("_page").isNotNull().alias("sound"),
        col("_page.is_last").eqNullSafe(True).alias("is_last"),
    )
    page_bucket = floor(col("page_no") / PAGES_PER_BUCKET)
    return parsed.withColumn("stretch", page_bucket) if paged else parsed


def get_item_field_names(parsed: DataFrame) -> list[str]:
    """Return the field names of the schema that the items of `parsed` were read with."""
    return parsed.schema["items"].dataType.elementType.names


def deduplicate_pages(pages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one page per key, dropping duplicate deliveries and pages with a null key.

    Non-key columns are packed into one struct to prevent column pruning. All consumers of the
    result can then reuse the same shuffle, so the bodies are parsed only once.
    """
    payload = F.struct(*(name for name in pages.columns if name not in key_cols))
    keyed_pages = pages.filter(
        reduce(and_, [col(name).isNotNull() for name in key_cols])
    )
    return (
        keyed_pages.groupBy(*key_cols)
        .agg(first(payload).alias("_page"))
        .select(*key_cols, "_page.*")
    )


def summarize_fetches(
    pages: DataFrame, fetch_key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate deduplicated `pages` per fetch.

    `sound` is true if all pages are valid, and `finished` is true if the last page was received.
    """
    return pages.groupBy(*fetch_key).agg(
        count("*").alias("pages"),
        bool_and("sound").alias("sound"),
        bool_or("is_last").alias("finished"),
        F.max("fetched_at").alias("finished_at"),
        collect_set("stretch").alias("stretches"),
        *extra_aggs,
    )


def join_pages_to_fetches(
    pages: DataFrame, summaries: DataFrame, fetch_key: Sequence[str]
) -> DataFrame:
    """Return the pages of the fetches in `summaries`, each with its fetch's `finished_at`.

    The join key includes the page bucket (`stretch`), which avoids skew by spreading a very large
    fetch across many tasks.
    """
    fetch_buckets = summaries.select(
        *fetch_key, "finished_at", explode("stretches").alias("stretch")
    )
    return pages.join(fetch_buckets, [*fetch_key, "stretch"])


def explode_items(
    pages: DataFrame, page_cols: Sequence[Column | str], schema: StructType
) -> DataFrame:
    """Return one row per item, with `page_cols`, its index `item_no` and typed `schema` fields."""

    def parse_field(field: StructField) -> Column:
        value = col("_item")[field.name]
        parser = _PARSERS.get(field.dataType)
        return (parser(value) if parser else value).alias(field.name)

    exploded = pages.select(*page_cols, posexplode("items").alias("item_no", "_item"))
    non_null_items = exploded.filter(col("_item").isNotNull())
    return non_null_items.select(*exploded.columns[:-1], *map(parse_field, schema))
