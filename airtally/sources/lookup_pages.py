"""Parse user and channel lookup responses, each of which covers a batch of ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from airtally.operators.relational import last_per_key
from airtally.schemas import ACCOUNT, CHANNEL, struct
from airtally.sources import pages as api

USERS_ENDPOINT = "users"
CHANNELS_ENDPOINT = "channels"
RESPONSE_ORDER = ["fetched_at", "request_id", "item_no"]


def parse_lookup_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate both endpoints' responses, keeping invalid bodies in `failed_body`."""
    lookup_pages = pages.filter(col("endpoint").isin(USERS_ENDPOINT, CHANNELS_ENDPOINT))
    parsed = api.parse_pages(
        lookup_pages, struct(ACCOUNT, CHANNEL), paged=False
    ).select(
        *("request_id", "endpoint", "request_key", "fetched_at", "items"),
        when(col("items").isNull(), col("body")).alias("failed_body"),
    )
    return api.deduplicate_pages(parsed, ["request_id"])


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("items").isNull()).drop("items")


def _explode_endpoint_items(
    parsed: DataFrame, endpoint: str, schema: StructType
) -> DataFrame:
    responses = parsed.filter(col("endpoint") == endpoint)
    items = api.explode_items(responses, ["request_id", "fetched_at"], schema)
    return items.dropna(subset=schema.names[:1])


def flatten_user_pages(parsed: DataFrame) -> DataFrame:
    """Flatten the responses into account records, dropping those without an integer id."""
    return _explode_endpoint_items(parsed, USERS_ENDPOINT, ACCOUNT)


def flatten_channel_pages(parsed: DataFrame) -> DataFrame:
    """Flatten the responses into channel records, dropping those without an integer id."""
    return _explode_endpoint_items(parsed, CHANNELS_ENDPOINT, CHANNEL)


def get_latest_accounts(parsed: DataFrame) -> DataFrame:
    return last_per_key(flatten_user_pages(parsed), ["id"], RESPONSE_ORDER).select(
        *ACCOUNT.names
    )


def get_latest_channels(parsed: DataFrame) -> DataFrame:
    channels = flatten_channel_pages(parsed)
    return last_per_key(channels, ["broadcaster_id"], RESPONSE_ORDER).select(
        *CHANNEL.names
    )
