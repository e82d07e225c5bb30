"""Hand-computed test cases for curation, tag share, metric curves and profile reports."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from airtally.operators import (
    archives,
    collection,
    curation,
    discovery,
    profiles,
    series,
    survival,
)
from airtally.operators.columns import parse_durations
from tests.rows import DAY, HOUR, timestamp_at, day, ended, frame, make_video
from tests.support import assert_same_rows, collect_sorted_rows


def test_dedup_streams_keeps_latest_end_time_with_nulls_last(spark):
    records = [
        ended(1, end=None),
        ended(1, end=50, title="last"),
        ended(1, end=10),
        ended(2, end=None),
    ]
    streams = curation.dedup_streams(frame(spark, "ended_streams", records))
    expected = [(1, timestamp_at(50), "last", 3), (2, None, None, 1)]
    assert (
        collect_sorted_rows(streams, "id", "_custom_ended_at", "title", "source_rows")
        == expected
    )


def test_dedup_videos_keeps_snapshot_with_highest_view_count(spark):
    records = [
        make_video(1, snapshot_day, view_count=views)
        for snapshot_day, views in enumerate([10, 10, 30, 20])
    ]
    snapshots = frame(spark, "video_snapshots", records)
    assert curation.deduplicate_snapshots(snapshots).count() == 3
    assert collect_sorted_rows(
        curation.count_duplicates(curation.deduplicate_snapshots(snapshots))
    ) == [(4, 3, 1, 2, 1)]
    deduped_df = curation.dedup_videos(snapshots)
    assert collect_sorted_rows(deduped_df, "view_count", "snapshot_date") == [
        (30, day(2))
    ]


def test_distinct_broadcasters_unions_inputs_with_user_id_column(spark):
    streams = frame(spark, "ended_streams", [ended(1, user_id=7), ended(2, user_id=7)])
    broadcasters = curation.distinct_broadcasters(
        streams, streams.select("id"), spark.range(1).toDF("user_id")
    )
    assert collect_sorted_rows(broadcasters) == [(0,), (7,)]


def test_tag_share_counts_long_archives_within_window(spark):
    streams = frame(spark, "ended_streams", [ended(1, 10 * HOUR), ended(2, 20 * HOUR)])
    videos = frame(
        spark,
        "video_snapshots",
        [
            make_video(1, created=10 * HOUR, stream_id=1, user_name="first"),
            make_video(
                2, created=12 * HOUR, stream_id=3, duration="15m1s", user_name="renamed"
            ),
            make_video(3, created=13 * HOUR, stream_id=None),
            make_video(4, created=14 * HOUR, type="highlight"),
            make_video(5, created=20 * HOUR, stream_id=2, duration="15m0s"),
            make_video(6, created=20 * HOUR + 1, stream_id=4),
        ],
    )
    shares = archives.broadcaster_tag_share(videos, streams)
    assert collect_sorted_rows(shares, "user_name", "tag_share", "stream_number") == [
        ("first", 1 / 3, 3)
    ]
    assert collect_sorted_rows(archives.video_funnel(videos, streams)) == [
        (timestamp_at(10 * HOUR), timestamp_at(20 * HOUR), 6, 5, 4, 3)
    ]
    cdf = series.duration_cdf(archives.filter_archives_in_window(videos, streams))
    assert collect_sorted_rows(
        cdf.filter("threshold_s = 900"), "threshold", "share"
    ) == [
        (0.25, 0.25),
        (15, 0.25),
    ]


def test_duration_cdf_supports_custom_grid_start(spark):
    durations = ["5s", "10s", "11s", "31s", None]
    videos = frame(
        spark,
        "video_snapshots",
        [make_video(n, duration=text) for n, text in enumerate(durations)],
    )
    grid = series.DurationGrid("odd", step_s=10, start_s=10, end_s=35)
    cdf = series.duration_cdf(parse_durations(videos), [grid])
    assert collect_sorted_rows(cdf, "threshold_s", "share") == [
        (10, 0.4),
        (20, 0.6),
        (30, 0.6),
    ]


def test_concurrency_counts_streams_overlapping_each_bucket(spark):
    intervals = [(0, 600), (60, 301), (600, 600), (650, 650), (700, None), (500, 100)]
    streams = frame(
        spark,
        "ended_streams",
        [ended(n, *interval) for n, interval in enumerate(intervals)],
    )
    expected = [
        (timestamp_at(0), 2),
        (timestamp_at(300), 2),
        (timestamp_at(600), 1),
        (timestamp_at(900), 0),
    ]
    assert collect_sorted_rows(series.concurrent_streams(streams)) == expected


def test_concurrency_carries_over_block_boundaries(spark):
    rng = random.Random(5)
    block_size = series.SLOTS_PER_BLOCK
    intervals = [sorted(rng.sample(range(3 * block_size), 2)) for _ in range(40)]
    intervals += [
        (0, block_size),
        (block_size, 2 * block_size),
        (block_size - 1, block_size + 1),
    ]
    expected = np.zeros(max(end for _, end in intervals) + 2, dtype=int)
    for second in range(len(expected)):
        expected[second] = sum(start <= second < end for start, end in intervals)
    streams = frame(
        spark,
        "ended_streams",
        [ended(n, *interval) for n, interval in enumerate(intervals)],
    )
    assert [
        n for _, n in collect_sorted_rows(series.concurrent_streams(streams, step_s=1))
    ] == list(expected)


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 0.5, 1], 4),
        ([7, 7], 100),
        ([k / n for n in range(1, 47) for k in range(n + 1)], 100),
    ],
)
def test_cumulative_histogram_matches_numpy_at_bin_edges(spark, values, bins):
    df = spark.createDataFrame(
        [(float(value),) for value in values] + [(None,)], "x double"
    )
    counts, edges = np.histogram(values, bins)
    expected = list(zip(range(bins), edges[1:], counts.cumsum() / len(values)))
    assert_same_rows(
        collect_sorted_rows(series.cumulative_histogram(df, "x", bins)), expected
    )


def test_discovery_curves(spark):
    records = [
        ended(n, start=n, user_id=user_id) for n, user_id in enumerate([1, 1, 2, 1, 3])
    ]
    streams = frame(spark, "ended_streams", records)
    assert collect_sorted_rows(discovery.discovery_over_time(streams)) == [
        (1, timestamp_at(0), 1),
        (2, timestamp_at(2), 2),
        (3, timestamp_at(4), 3),
    ]
    over_streams_df = discovery.discovery_over_streams(streams)
    assert collect_sorted_rows(over_streams_df, "stream_no", "discovery_no") == [
        (0, 0),
        (2, 1),
        (4, 2),
    ]


def test_renamed_broadcaster_produces_two_unmatched_profile_rows(spark):
    accounts = [
        {"id": 1, "login": "a", "description": "Une VtuberFR"},
        {"id": 2, "login": "b"},
    ]
    channels = [
        {"broadcaster_id": 1, "broadcaster_login": "a", "tags": ["VtuberFR"]},
        {"broadcaster_id": 2, "broadcaster_login": "b2", "tags": ["vtuber"]},
    ]
    profiles_df = profiles.build_profiles(
        frame(spark, "accounts", accounts), frame(spark, "channels", channels)
    )
    assert collect_sorted_rows(profiles_df, "id", "login", "side") == [
        (1, "a", "both"),
        (2, "b", "user"),
        (2, "b2", "channel"),
    ]
    assert collect_sorted_rows(profiles.channel_tag_share(profiles_df)) == [
        ("channel_tag", 1, 3, 1 / 3, "33.33%")
    ]
    assert collect_sorted_rows(profiles.description_share(profiles_df)) == [
        ("description", 1, 3, 1 / 3, "33.33%")
    ]


def test_lookup_batches_are_in_numeric_order(spark):
    broadcasters = spark.range(8, 13).select(col("id").alias("user_id"))
    batches = collection.batch_ids(broadcasters, size=3)
    expected = [(0, 3, "id=8&id=9&id=10"), (1, 2, "id=11&id=12")]
    assert (
        collect_sorted_rows(batches, "batch_no", "id_count", "users_query") == expected
    )


def test_survival_curve_handles_delayed_entry_gaps_and_right_censoring(spark):
    snapshot_days_by_id = {1: [0], 2: [0, 4], 3: [1], 4: [6]}
    created_by_id = {4: 5 * DAY}
    snapshots = [
        make_video(id, snapshot_day, created_by_id.get(id, 0))
        for id, days in snapshot_days_by_id.items()
        for snapshot_day in days
    ]
    lifetimes = survival.compute_archive_lifetimes(
        frame(spark, "video_snapshots", snapshots)
    )
    curve = collect_sorted_rows(survival.compute_survival_curve(lifetimes))
    assert curve == [
        (1, 2, 1, pytest.approx(0.5)),
        (4, 2, 1, pytest.approx(0.25)),
        (6, 1, 1, 0),
    ]
