"""Features that distinguish streams matched only by the tag word from streams with the tag id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    log,
    map_from_arrays,
    nullif,
    pmod,
    sqrt,
    when,
)

from airtally.config import TAG_ID, TAG_WORD
from airtally.functions.tags import has_tag_id, normalise_tags
from airtally.functions.text import words
from airtally.functions.times import epoch_hour
from airtally.operators.filters import filter_tagged
from airtally.operators.relational import join_lookup, total
from airtally.workspace import materialize

# Prior strength: each class gets this many pseudo-broadcasters at the pooled rate of both classes.
PRIOR_BROADCASTERS = 20


def stream_features(word: str = TAG_WORD) -> Column:
    """Map each feature kind to a stream's values, excluding the tag word as it defines one class."""
    features = {
        "game": array_compact(array(nullif("game_name", lit("")))),
        "tag": array_remove(normalise_tags(), word.upper()),
        "hour": array(format_string("%02d", pmod(epoch_hour("started_at"), 24))),
        "title_word": array_distinct(words("title")),
    }
    return map_from_arrays(lit(list(features)), array(*features.values()))


def compute_feature_log_odds(
    streams: DataFrame, tag_id: str = TAG_ID, word: str = TAG_WORD
) -> DataFrame:
    """Compute each feature's `log_odds` ratio and `z_score` for 'word only' versus 'with id'.

    These are naive Bayes weights, shrunk towards the pooled rate to down-weight rare features
    (Monroe, Colaresi and Quinn, "Fightin' Words", 2008). Each broadcaster's streams within a class
    have a total weight of 1, so that one very active account cannot skew the comparison.
    """
    label = has_tag_id(tag_id=tag_id).alias("with_id")
    features = stream_features(word).alias("traits")
    labelled = materialize(
        filter_tagged(streams, tag_id, word).select("user_id", label, features)
    )
    weights = labelled.groupBy("user_id", "with_id").agg((1 / count("*")).alias("vote"))
    with_id = col("with_id")
    num_word_users, num_id_users = weights.agg(
        count_if(~with_id), count_if(with_id)
    ).first()
    counts = (
        join_lookup(labelled, weights, ["user_id", "with_id"])
        .select(with_id, "vote", explode("traits").alias("kind", "names"))
        .withColumn("trait", explode("names"))
        .groupBy("kind", "trait")
        .agg(
            count_if(~with_id).alias("word_only_streams"),
            count_if(with_id).alias("with_id_streams"),
            total(when(~with_id, col("vote"))).alias("word_votes"),
            total(when(with_id, col("vote"))).alias("id_votes"),
        )
    )
    pooled_rate = (col("word_votes") + col("id_votes") + 0.5) / (
        num_word_users + num_id_users + 1
    )

    def smooth_counts(weight_col: str, num_users: int) -> tuple[Column, Column]:
        with_feature = col(weight_col) + PRIOR_BROADCASTERS * pooled_rate
        return with_feature, num_users + PRIOR_BROADCASTERS - with_feature

    a, b = smooth_counts("word_votes", num_word_users)
    c, d = smooth_counts("id_votes", num_id_users)
    log_odds = log(a / b) - log(c / d)
    return counts.select(
        *("kind", "trait", "word_only_streams", "with_id_streams"),
        (a / (a + b)).alias("word_only_rate"),
        (c / (c + d)).alias("with_id_rate"),
        log_odds.alias("log_odds"),
        (log_odds / sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("z_score"),
    )
