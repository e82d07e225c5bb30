"""Empirical Bayes estimates of the tag share, for broadcasters with few streams.

The beta-binomial likelihood depends on the data only through three histograms: of matched,
unmatched and total stream counts. With N streams there are at most about sqrt(2N) distinct counts,
so the histograms are small enough to collect to the driver at any scale.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from airtally.workspace import materialize

MIN_PRIOR = 0.01
MAX_PRIOR = 1000.0

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def smoothed_tag_share(shares: DataFrame) -> DataFrame:
    """Add `estimate`: `matched` / `stream_number`, shrunk towards the fitted prior mean."""
    counts = materialize(shares.select("user_id", "stream_number", "matched"))
    alpha, beta = fit_beta_prior(counts)
    return counts.withColumn(
        "estimate", (col("matched") + alpha) / (col("stream_number") + alpha + beta)
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta for `matched`, within [MIN_PRIOR, MAX_PRIOR]."""
    count_array = array(
        "matched", col("stream_number") - col("matched"), "stream_number"
    )
    histograms = counts.select(posexplode(count_array).alias("part", "value")).groupBy(
        "part", "value"
    )
    rows = sorted(histograms.count().collect())
    if not rows:
        return 1.0, 1.0
    histogram_ids, values, user_counts = np.array(rows).T
    weights = np.where(histogram_ids == 2, -user_counts, user_counts)

    def log_likelihood(alpha: float, beta: float) -> float:
        prior = np.array([alpha, beta, alpha + beta])
        return weights @ (
            _log_gamma(values + prior[histogram_ids]) - _log_gamma(prior)[histogram_ids]
        )

    def fit_at_strength(log_strength: float) -> tuple[float, float]:
        """Find the best alpha and beta with a fixed sum, where the log-likelihood is concave in alpha."""
        strength = math.exp(log_strength)
        low = max(MIN_PRIOR, strength - MAX_PRIOR)
        high = min(MAX_PRIOR, strength - MIN_PRIOR)
        alpha = _golden_section_search(
            lambda alpha: log_likelihood(alpha, strength - alpha), low, high
        )
        return alpha, strength - alpha

    def profile_log_likelihood(log_strength: float) -> float:
        return log_likelihood(*fit_at_strength(log_strength))

    grid = np.linspace(math.log(2 * MIN_PRIOR), math.log(2 * MAX_PRIOR), 25)
    best_index = int(np.argmax([profile_log_likelihood(point) for point in grid]))
    return fit_at_strength(
        _golden_section_search(
            profile_log_likelihood,
            grid[max(best_index - 1, 0)],
            grid[min(best_index + 1, len(grid) - 1)],
        )
    )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float, steps: int = 32
) -> float:
    """Return the argmax of a unimodal function on [low, high], using golden-section search."""
    ratio = (math.sqrt(5) - 1) / 2
    bracket_start, bracket_end = low, high
    best_x = bracket_end - ratio * (bracket_end - bracket_start)
    best_value = objective(best_x)
    for _ in range(steps):
        probe_x = bracket_start + ratio * (bracket_end - bracket_start)
        if (probe_value := objective(probe_x)) > best_value:
            bracket_start = best_x
            best_x = probe_x
            best_value = probe_value
        else:
            bracket_start, bracket_end = probe_x, bracket_start
    return float(best_x)
