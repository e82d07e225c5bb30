"""Test models and approximations against exact values, injected signals and holdout data.

The titles, tags and viewer counts built here are synthetic.
"""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from airtally.config import TAG_ID
from airtally.models import contrast, forecast, segments, shrinkage, tag_classifier
from airtally.operators import sketches
from airtally.plans.common_sql import LENGTH_S, STREAMS, VIDEOS
from tests.rows import DAY, HOUR, ended, frame, make_sighting
from tests.support import (
    QUERIES,
    STATEMENTS,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_curve(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_active_broadcaster_estimates_are_within_five_percent(spark, data_dir):
    _, activity_rows = run_sql(
        f"WITH {STREAMS} SELECT DISTINCT cohort, started_at::DATE, user_id FROM ended",
        data_dir,
    )
    estimates = collect_sorted_rows(
        QUERIES["approx_active_broadcasters"](spark, data_dir)
    )
    assert [row[:2] for row in estimates] == sorted(
        {activity[:2] for activity in activity_rows}
    )
    for cohort, day, *counts in estimates:
        for count, window_days in zip(counts, (1, 7, 10_000)):
            window_start = day - timedelta(days=window_days)
            exact_count = len(
                {
                    user
                    for c, d, user in activity_rows
                    if c == cohort and window_start < d <= day
                }
            )
            assert abs(count - exact_count) <= max(2, 0.05 * exact_count)


def test_duration_quantile_rank_error_is_within_one_percent(spark, data_dir):
    not_null_filter = "type IS NOT NULL AND duration_s IS NOT NULL"
    _, videos = run_sql(
        f"WITH {VIDEOS} SELECT type, duration_s FROM videos WHERE {not_null_filter}",
        data_dir,
    )
    quantiles = collect_sorted_rows(
        QUERIES["approx_duration_quantiles"](spark, data_dir)
    )
    assert len(quantiles) == 6 * len({video_type for video_type, _ in videos})
    for video_type, pct, count, duration in quantiles:
        durations = np.array(
            [seconds for row_type, seconds in videos if row_type == video_type]
        )
        assert count == len(durations) and duration in durations
        assert (durations < duration).sum() <= count * (pct + 1) / 100
        assert (durations <= duration).sum() >= count * (pct - 1) / 100


@pytest.mark.usefixtures("cluster_plans")
def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tags = [f"rare{i}" for i in range(40_000)]
    tags += [f"Common{count}" for count in (9000, 900, 260, 190) for _ in range(count)]
    random.Random(1).shuffle(tags)
    sightings = [
        make_sighting(n, 0, tags=[None, *tags[n : n + 10]])
        for n in range(0, len(tags), 10)
    ]
    frequent_tags = collect_sorted_rows(
        sketches.find_frequent_tags(frame(spark, "sightings", sightings).repartition(3))
    )
    assert [tag for tag, _, _ in frequent_tags] == [
        "COMMON260",
        "COMMON900",
        "COMMON9000",
    ]
    for tag, occurrences, total in frequent_tags:
        assert total == len(tags)
        assert abs(occurrences - int(tag.removeprefix("COMMON"))) <= 0.001 * total


def test_frequent_tags_are_within_error_bounds_on_sample_data(spark, data_dir):
    tags_sql = (
        "SELECT upper(tag), count(*) FROM (SELECT unnest(tags) AS tag FROM sightings)"
    )
    exact_counts = dict(
        run_sql(f"{tags_sql} WHERE tag IS NOT NULL GROUP BY 1", data_dir)[1]
    )
    total = sum(exact_counts.values())
    frequent_tags = collect_sorted_rows(
        QUERIES["approx_frequent_tags"](spark, data_dir)
    )
    assert {tag for tag in exact_counts if exact_counts[tag] >= 0.005 * total} <= {
        row[0] for row in frequent_tags
    }
    for tag, occurrences, reported_total in frequent_tags:
        assert reported_total == total and exact_counts[tag] >= 0.004 * total
        assert abs(occurrences - exact_counts[tag]) <= 0.001 * total


def log_likelihood(counts: Counter, a: float, b: float) -> float:
    def log_beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return sum(
        num_users * (log_beta(k + a, n - k + b) - log_beta(a, b))
        for (n, k), num_users in counts.items()
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(9, 9), (7, 0), (5, 4), (3, 1), (200, 150)],
        [(4, 4), (9, 9)],
        [(50, 25)] * 3,
        [(1, 0), (1, 1)],
    ],
)
def test_fitted_prior_is_at_least_as_good_as_grid_search(spark, counts):
    a, b = shrinkage.fit_beta_prior(
        spark.createDataFrame(counts, "stream_number long, matched long")
    )
    assert 0.01 - 1e-9 <= min(a, b) and max(a, b) <= 1000 + 1e-9
    grid = np.geomspace(0.01, 1000, 120)
    best_log_likelihood = max(
        log_likelihood(Counter(counts), x, y) for x in grid for y in grid
    )
    assert log_likelihood(Counter(counts), a, b) >= best_log_likelihood - 1e-5


def test_smoothed_shares_use_raw_counts_and_reduce_variance(spark, data_dir):
    raw_share_sql = f"SELECT user_id, stream_number, tag_share FROM ({STATEMENTS['broadcaster_tag_share']})"
    smoothed = collect_sorted_rows(QUERIES["smoothed_tag_share"](spark, data_dir))
    assert_same_rows(
        [(user, n, k / n) for user, n, k, _ in smoothed],
        run_sql(raw_share_sql, data_dir)[1],
    )
    estimates = [estimate for *_, estimate in smoothed]
    assert 0 < min(estimates) and max(estimates) < 1
    assert np.std(estimates) < np.std([k / n for _, n, k, _ in smoothed])
    counts, (a, b) = Counter((n, k) for _, n, k, _ in smoothed), (10**0.5, 10**0.5)
    for max_factor in (10**2.5, 2, 1.1):
        factors = np.geomspace(1 / max_factor, max_factor, 31)
        a, b = max(
            product(a * factors, b * factors),
            key=lambda prior: log_likelihood(counts, *prior),
        )
    assert all(
        abs(estimate - (k + a) / (n + a + b)) <= 0.01 for _, n, k, estimate in smoothed
    )


def test_forecast_outperforms_baseline_on_holdout_week(spark, data_dir):
    _, start_times = run_sql(f"WITH {STREAMS} SELECT started_at FROM streams", data_dir)
    hourly_counts = (
        pd.Series(1, pd.DatetimeIndex([time for (time,) in start_times]))
        .resample("h")
        .sum()
    )
    week_start = hourly_counts.index[-1].floor("D") - pd.Timedelta(days=7)
    training = hourly_counts[hourly_counts.index < week_start]
    holdout = hourly_counts[week_start:][:168]
    hourly_means = training.groupby(training.index.hour).mean()
    result = collect_sorted_rows(QUERIES["forecast_hourly_streams"](spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(h, n, hourly_means[h.hour]) for h, n in holdout.items()],
    )
    actual, baseline, predicted = np.array([row[1:] for row in result]).T
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()


def test_holdout_week_does_not_leak_into_forecast(spark):
    streams_df = frame(spark, "ended_streams", [ended(1, HOUR), ended(2, 2 * DAY)])
    result = collect_sorted_rows(
        forecast.forecast_hourly_starts(streams_df), "actual", "baseline", "forecast"
    )
    assert result == [(0, 0, 0)] * 167 + [(1, 0, 0)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, data_root, size):
    features_sql = f"""
        WITH {STREAMS}
        SELECT user_id, count(*), coalesce(avg(viewer_count) FILTER (viewer_count >= 0), 0),
               coalesce(avg({LENGTH_S}) FILTER ({LENGTH_S} >= 0), 0)
        FROM streams GROUP BY user_id"""
    result = collect_sorted_rows(
        QUERIES["broadcaster_segments"](spark, str(data_root / size))
    )
    assert_same_rows(
        [row[:4] for row in result], run_sql(features_sql, data_root / size)[1]
    )
    features, labels = np.log1p([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_broadcasters_with_identical_features_share_a_segment(spark):
    streams_df = frame(
        spark, "ended_streams", [ended(n, user_id=n, viewer_count=-1) for n in range(3)]
    )
    result_df = segments.segment_broadcasters(streams_df).drop("user_id")
    assert collect_sorted_rows(result_df) == [(1, 0, HOUR, 0)] * 3


def test_holdout_labels_do_not_leak_into_classifier(spark):
    sightings = [
        make_sighting(1, 0, title="a"),
        make_sighting(5, 0, title="b", tags=[]),
        make_sighting(10, 0, title="c"),
    ]
    labeled_df = tag_classifier.label_streams(frame(spark, "sightings", sightings))
    assert (
        len(set(collect_sorted_rows(tag_classifier.score_streams(labeled_df), "score")))
        == 1
    )


def test_log_odds_recover_injected_features_and_predict_holdout_streams(spark):
    rng = random.Random(6)

    def make_stream(stream_id: int) -> dict:
        has_tag_id = stream_id % 2 == 0
        has_signal = rng.random() < 0.8
        return ended(
            stream_id,
            start=rng.randrange(DAY),
            user_id=stream_id,
            tag_ids=[TAG_ID] if has_tag_id else None,
            tags=[
                "Vtuber",
                "Ancien" if has_tag_id and has_signal else rng.choice("ABC"),
            ],
            title="débuts ce soir" if has_signal and not has_tag_id else "ce soir",
            game_name=rng.choice(["Un", "Deux", None]),
        )

    heavy_user_streams = [
        ended(1000 + n, n * HOUR, user_id=1000, game_name="Solo") for n in range(500)
    ]
    training_df = frame(
        spark, "ended_streams", [*map(make_stream, range(300)), *heavy_user_streams]
    )
    features = collect_sorted_rows(
        contrast.compute_feature_log_odds(training_df),
        "z_score",
        "kind",
        "trait",
        "log_odds",
    )
    assert (features[0][1:3], features[-1][1:3]) == (
        ("tag", "ANCIEN"),
        ("title_word", "débuts"),
    )
    assert all(
        abs(z_score) < 2 for z_score, _, feature, _ in features if feature == "Solo"
    )
    weights = {feature: log_odds for _, _, feature, log_odds in features}
    assert "VTUBER" not in weights
    holdout = [make_stream(stream_id) for stream_id in range(300, 500)]
    scores = [
        sum(weights[t] for t in [*s["title"].split(), s["tags"][1].upper()])
        for s in holdout
    ]
    assert area_under_curve([s["tag_ids"] is None for s in holdout], scores) >= 0.9
