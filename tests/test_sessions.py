"""Test stream start and end detection on a hand-computed example covering polls 0 to 11."""

import pytest
from pyspark.sql.functions import col

from airtally.operators import sessions
from tests.rows import frame, make_poll, make_sighting
from tests.support import collect_sorted_rows

POLLS_BY_STREAM = {1: [0, 1, 2], 2: [0, 5], 3: [0, 6], 4: [1], 5: [8]}


@pytest.fixture
def sightings(spark):
    rows = [
        make_sighting(id, poll_seq)
        for id, poll_seqs in POLLS_BY_STREAM.items()
        for poll_seq in poll_seqs
    ]
    return frame(
        spark, "sightings", [*rows, make_sighting(4, 1, page_no=1, title="later page")]
    )


@pytest.fixture
def polls(spark):
    return frame(spark, "polls", [make_poll(poll_seq) for poll_seq in range(12)])


def test_stream_ends_after_five_missed_polls_but_not_four(sightings, polls):
    ended_df = sessions.detect_ended_batch(
        sightings, sessions.latest_poll_subquery(polls)
    )
    expected = [
        (1, 2, None),
        (2, 5, None),
        (3, 0, None),
        (3, 6, None),
        (4, 1, "later page"),
    ]
    assert collect_sorted_rows(ended_df, "id", "last_poll", "title") == expected


def test_missed_poll_threshold_is_configurable(sightings, polls):
    ended_df = sessions.detect_ended_batch(
        sightings, sessions.latest_poll_subquery(polls), misses=6
    )
    assert collect_sorted_rows(ended_df, "id", "last_poll") == [(1, 2), (2, 5), (4, 1)]


def test_stream_restarts_only_after_ending(sightings):
    expected = [(1, 0), (2, 0), (3, 0), (3, 6), (4, 1), (5, 8)]
    assert (
        collect_sorted_rows(sessions.detect_started(sightings), "id", "poll_seq")
        == expected
    )


def test_snapshot_diff_keeps_stream_with_duplicate_sightings(sightings):
    older_df = sightings.filter(col("poll_seq") == 1)
    recent_df = sessions.first_sighting_per_id(
        sightings.filter(col("poll_seq").between(2, 6))
    )
    departed_df = sessions.detect_snapshot_departures(older_df, recent_df)
    assert collect_sorted_rows(departed_df, "id", "title") == [(4, "later page")]
    assert collect_sorted_rows(sessions.find_singleton_ids(older_df, recent_df)) == [
        (2,),
        (3,),
    ]


def test_open_streams_come_from_retained_polls(sightings, polls):
    assert collect_sorted_rows(
        sessions.find_open_streams(sightings, polls), "id", "misses"
    ) == [(5, 3)]
