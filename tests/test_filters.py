from airtally.config import OLD_COHORT, TAG_ID
from airtally.operators import columns, filters
from tests.rows import timestamp_at, ended, frame, make_video
from tests.support import collect_sorted_rows


def ids(df) -> list[int]:
    return [id for (id,) in collect_sorted_rows(df, "id")]


def test_tag_filters_match_by_id_or_whole_word(spark):
    streams = frame(
        spark,
        "ended_streams",
        [
            ended(1, tag_ids=[TAG_ID], tags=[]),
            ended(2, tag_ids=[None, TAG_ID], tags=None),
            ended(3, tag_ids=["other"], tags=[None, "vTuBeR"]),
            ended(4, tag_ids=["other", None], tags=["VtuberFR", "Vtuber ", None]),
            ended(5, tag_ids=None, tags=None),
        ],
    )
    assert ids(filters.filter_tag_id(streams)) == [1, 2]
    assert ids(filters.filter_tag_word(streams)) == [3]
    assert ids(filters.filter_tagged(streams)) == [1, 2, 3]
    assert ids(filters.filter_tagged(streams, tag_id="none", word="vtuberfr")) == [4]
    assert ids(filters.filter_tagged(streams.drop("tags"))) == [1, 2]
    assert ids(filters.filter_tagged(streams.drop("tags", "tag_ids"))) == []


def test_stream_filters_handle_boundary_values(spark):
    records = [
        ended(1, 0, 0),
        ended(2, 1, None),
        ended(3, 9, 8),
        ended(4, 10, cohort=OLD_COHORT),
    ]
    streams = frame(spark, "ended_streams", records)
    assert ids(
        filters.filter_started_between(streams, timestamp_at(0), timestamp_at(10))
    ) == [2, 3]
    assert ids(filters.filter_closed(streams)) == [1, 4]
    assert ids(filters.select_cohort(streams)) == [1, 2, 3]


def test_video_filters_use_exact_type_and_exclusive_min_duration(spark):
    snapshots = [
        make_video(1, duration="15m0s"),
        make_video(2, duration="15m1s", type="Archive"),
        make_video(3, duration="inconnue", type=None),
    ]
    videos = columns.parse_durations(frame(spark, "video_snapshots", snapshots))
    assert ids(filters.filter_archives(videos)) == [1]
    assert ids(filters.filter_min_duration(videos)) == [2]


def test_description_filter_matches_substring(spark):
    descriptions = ["Une VtuberFR", "v-tuber", None]
    accounts = frame(
        spark,
        "accounts",
        [{"id": n, "description": text} for n, text in enumerate(descriptions)],
    )
    assert ids(filters.filter_description(accounts)) == [0]


def test_timestamps_and_tag_lists_round_trip_through_strings(spark):
    streams = frame(
        spark,
        "ended_streams",
        [ended(1, tags=["l'a", 'b"\\']), ended(2, 5, None, tags=None)],
    )
    timestamp_cols = ["started_at", "_custom_ended_at"]
    formatted_df = columns.format_tag_lists(
        columns.format_timestamps(streams, timestamp_cols), ["tags"]
    )
    assert collect_sorted_rows(formatted_df, "started_at")[0] == (
        "2024-01-08T00:00:00Z",
    )
    parsed_df = columns.parse_tag_lists(
        columns.parse_timestamps(formatted_df, timestamp_cols), ["tags"]
    )
    assert collect_sorted_rows(parsed_df) == collect_sorted_rows(streams)
