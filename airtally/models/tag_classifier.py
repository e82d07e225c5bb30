"""Classifier that predicts whether a stream is tagged from its title and game."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, count, count_if, lit

from airtally.config import TAG_ID, TAG_WORD
from airtally.functions.tags import is_tagged
from airtally.functions.text import labelled, words
from airtally.operators.sessions import first_sighting_per_id
from airtally.workspace import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16
# Split by broadcaster to avoid leakage, since a broadcaster's titles tend to be similar.
HOLDOUT_MODULUS = 5
# Variance of the Gaussian prior on the weights (L2 regularization).
PRIOR_VARIANCE = 0.5


def label_streams(
    sightings: DataFrame, tag_id: str = TAG_ID, word: str = TAG_WORD
) -> DataFrame:
    """Return each stream's first sighting with its text fields, `label` and `held_out` flag."""
    labelled_sightings = sightings.select(
        *("id", "poll_seq", "page_no", "title", "game_name"),
        is_tagged(tag_id, word).alias("label"),
        (col("user_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    return first_sighting_per_id(labelled_sightings)


def score_streams(streams: DataFrame) -> DataFrame:
    """Fit a logistic regression on rows not `held_out` and score each stream's tag probability."""
    game_term = labelled("game", array(coalesce("game_name", lit(""))))
    tokenized = streams.withColumn("terms", concat(words("title"), game_term))
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    examples = materialize(
        hashing_tf.transform(tokenized).select("id", "label", "held_out", "features")
    )
    train_df = examples.filter(~col("held_out")).withColumn(
        "target", col("label").cast("int")
    )
    num_train, num_positive = train_df.agg(count("*"), count_if("label")).first()
    if num_positive in (0, num_train):
        return examples.drop("features").withColumn(
            "score", lit((num_positive + 1) / (num_train + 2))
        )
    regression = LogisticRegression(
        labelCol="target",
        regParam=1 / (PRIOR_VARIANCE * num_train),
        standardization=False,
        maxIter=30,
        tol=1e-3,
    )
    score = vector_to_array("probability")[1].alias("score")
    return (
        regression.fit(train_df)
        .transform(examples)
        .select("id", "label", "held_out", score)
    )
