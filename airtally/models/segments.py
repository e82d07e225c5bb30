"""Broadcaster segmentation by stream count, stream length and viewer count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from airtally.operators.activity import stream_length
from airtally.workspace import materialize

FEATURE_COLUMNS = ["streams", "mean_viewers", "mean_length_s"]


def build_broadcaster_features(streams: DataFrame) -> DataFrame:
    """Return each broadcaster's stream count, mean viewers and mean length (0 when unknown)."""
    valid_viewer_count = when(col("viewer_count") >= 0, col("viewer_count"))
    features = streams.groupBy("user_id").agg(
        count("*").alias("streams"),
        avg(valid_viewer_count).alias("mean_viewers"),
        avg(stream_length()).alias("mean_length_s"),
    )
    return features.fillna(0, FEATURE_COLUMNS)


def segment_broadcasters(
    streams: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `build_broadcaster_features` with a `segment` from k-means on standardised log features."""
    features = materialize(build_broadcaster_features(streams))
    stats = features.agg(
        *(_mean_and_stddev(log1p(name)).alias(name) for name in FEATURE_COLUMNS)
    ).first()
    if stats["streams"].mean is None:
        return features.withColumn("segment", lit(0))
    scaled_features = array(
        *(_standardise(log1p(name), stats[name]) for name in FEATURE_COLUMNS)
    )
    vectorised = features.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    ).fit(vectorised)
    return model.transform(vectorised).drop("features")


def _mean_and_stddev(value: Column) -> Column:
    """Return the mean and stddev. The stddev of a constant is null, to avoid floating-point noise."""
    stddev = when(F.min(value) < F.max(value), stddev_pop(value))
    return struct(avg(value).alias("mean"), stddev.alias("spread"))


def _standardise(value: Column, stats: Row) -> Column:
    return (value - stats.mean) / stats.spread if stats.spread else lit(0.0)
