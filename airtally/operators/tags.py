"""Tag usage by broadcaster, and coverage of the tag matching rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    upper,
    when,
)

from airtally.config import TAG_ID, TAG_WORD
from airtally.functions.tags import has_tag_id, has_tag_word
from airtally.functions.times import utc_hour
from airtally.operators.filters import filter_tagged
from airtally.operators.relational import join_lookup


def explode_tags(streams: DataFrame, *columns: str) -> DataFrame:
    """Explode `tags` into one upper-cased `tag` per row, dropping nulls and keeping `columns`."""
    exploded = streams.select(*columns, explode("tags").alias("tag"))
    return exploded.filter(col("tag").isNotNull()).withColumn("tag", upper("tag"))


def get_user_tag_links(streams: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `tag`) pairs."""
    return explode_tags(streams, "user_id").distinct()


def compare_tag_rules(
    sightings: DataFrame, tag_id: str = TAG_ID, word: str = TAG_WORD
) -> DataFrame:
    """Count live streams per hour: in total, and matched by tag id, by tag word and by either."""
    per_stream = sightings.groupBy(utc_hour("polled_at").alias("hour_start"), "id").agg(
        bool_or(has_tag_id(tag_id=tag_id)).alias("has_id"),
        bool_or(has_tag_word(word=word)).alias("has_word"),
    )
    per_hour = per_stream.groupBy("hour_start").agg(
        count("*").alias("streams"),
        count_if("has_id").alias("by_id"),
        count_if("has_word").alias("by_word"),
        count_if(col("has_id") | col("has_word")).alias("by_either"),
    )
    return per_hour.withColumn("gain", try_divide("by_either", "by_id"))


def find_near_miss_tags(
    sightings: DataFrame, tag_id: str = TAG_ID, word: str = TAG_WORD
) -> DataFrame:
    """Find tags that contain but do not equal `word`, and count their streams no poll matched."""
    tag = col("tag")
    is_near_miss = tag.contains(word.upper()) & (tag != word.upper())
    near_misses = (
        explode_tags(sightings, "id", "user_id").filter(is_near_miss).distinct()
    )
    selected = filter_tagged(sightings, tag_id, word).select(
        "id", lit(True).alias("selected")
    )
    missed_id = when(col("selected").isNull(), col("id"))
    return (
        join_lookup(near_misses, selected.distinct(), "id", "left")
        .groupBy(tag)
        .agg(
            count_distinct("id").alias("streams"),
            count_distinct("user_id").alias("broadcasters"),
            count_distinct(missed_id).alias("missed_streams"),
        )
    )
