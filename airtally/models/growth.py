"""Extrapolation of the discovery curve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, regr_intercept, regr_slope

from airtally.operators.discovery import discovery_curve


def fit_discovery_curve(streams: DataFrame) -> DataFrame:
    """Fit a power law of broadcasters against streams per cohort, by least squares over all streams.

    `at_double` is the predicted number of broadcasters for twice as many streams.
    """
    x, y = log("streams"), log("broadcasters")
    fits = (
        discovery_curve(streams)
        .groupBy("cohort")
        .agg(
            F.max("streams").alias("streams"),
            F.max("broadcasters").alias("broadcasters"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("exponent"),
        )
    )
    log_prediction = col("intercept") + col("exponent") * log(2 * col("streams"))
    return fits.withColumn("at_double", exp(log_prediction))
