"""End-to-end CLI tests on synthetic input files."""

import json

import pytest

from airtally.cli import BATCH_JOBS, STREAMING_JOBS, main
from airtally.config import NEW_COHORT
from tests.rows import (
    HOUR,
    timestamp_at,
    body,
    ended,
    append_input_files,
    live_item,
    make_lookup,
    make_stream_page,
)
from tests.support import QUERIES, collect_sorted_rows


@pytest.mark.parametrize(
    ("kind", "commands"),
    [("query", QUERIES), ("run", BATCH_JOBS), ("follow", STREAMING_JOBS)],
)
def test_help_lists_every_command(capsys, kind, commands):
    with pytest.raises(SystemExit) as exc_info:
        main([kind, "--help"])
    assert exc_info.value.code == 0
    assert set(commands) <= set(capsys.readouterr().out.split())


def test_computes_metrics_from_imported_day_files(spark, tmp_path):
    csv_dir = tmp_path / "files"
    data_dir = str(tmp_path / "data")
    contents = {
        f"{NEW_COHORT}/streams_2024-01-08.csv": [
            "id,user_id,started_at,_custom_ended_at",
            "1,7,2024-01-08T00:00:00Z,2024-01-08T00:30:00Z",
            "1,7,2024-01-08T00:00:00Z,2024-01-08T01:30:00Z",
            "2,8,2024-01-08T05:00:00Z,2024-01-08T06:00:00Z",
            "3,,soon,",
        ],
        "videos/videos_2024-01-09.csv": [
            "id,stream_id,user_id,created_at,type,duration",
            "10,1.0,7,2024-01-08T00:00:05Z,archive,1h30m",
            "11,,7,2024-01-08T03:00:00Z,archive,1h",
            "12,,,2024-01-08T03:00:00Z,archive,1h",
        ],
    }
    for name, lines in contents.items():
        (csv_dir / name).parent.mkdir(parents=True)
        (csv_dir / name).write_text("\n".join(lines))

    def run_query(name: str, *options: str) -> list[tuple]:
        main(["query", name, "--data", data_dir, "--output", str(tmp_path), *options])
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))

    for _ in range(2):
        main(["run", "import-day-files", "--data", str(csv_dir), "--output", data_dir])
    assert [row[1] for row in run_query("duplicate_counts")] == [4, 3]
    assert run_query("broadcaster_tag_share") == [(7, None, None, 0.5, 2)]
    assert run_query("discovery_over_time") == [
        (7, timestamp_at(0), 1),
        (8, timestamp_at(5 * HOUR), 2),
    ]
    assert run_query("discovery_over_streams") == [(7, 1, 0, 0), (8, 2, 1, 1)]
    interval_args = [
        "--cohort",
        NEW_COHORT,
        "--after",
        "2024-01-07",
        "--before",
        "2024-01-08T05:00:00Z",
    ]
    hourly_counts = run_query(
        "concurrent_streams_between", *interval_args, "--step-s", "3600"
    )
    assert hourly_counts == [
        (timestamp_at(0), 1),
        (timestamp_at(HOUR), 1),
        (timestamp_at(2 * HOUR), 0),
    ]


def test_import_lookups_upserts_in_place(spark, tmp_path):
    channel = {"broadcaster_id": 1, "broadcaster_login": "a", "tags": ["vtuber"]}
    responses = [
        make_lookup(1, "users", "id=1", [{"id": "1", "login": "a"}]),
        make_lookup(2, "channels", "broadcaster_id=1", [channel]),
    ]
    data_dir = append_input_files(
        tmp_path, lookup_pages=responses, accounts=[{"id": 2, "description": "Vtuber"}]
    )
    main(["run", "import-lookups", "--data", data_dir, "--output", data_dir])
    assert (
        collect_sorted_rows(
            QUERIES["profile_tag_report"](spark, data_dir), "share_text"
        )
        == [("50.00%",)] * 2
    )


def test_query_writes_csv_output(spark, tmp_path):
    data_dir = append_input_files(tmp_path, ended_streams=[ended(1, user_id=7)])
    path_args = ["--data", data_dir, "--output", str(tmp_path)]
    main(["query", "discovery_over_time", *path_args, "--format", "csv"])
    (part_file,) = (tmp_path / "discovery_over_time").glob("*.csv")
    assert (
        part_file.read_text()
        == "user_id,first_started_at,discovered\n7,2024-01-08T00:00:00Z,1\n"
    )


def test_streaming_collector_ingests_json_pages(spark, tmp_path):
    pages = [
        make_stream_page(0, body(live_item(1, tags=["Art"]), live_item(2))),
        make_stream_page(2, body()),
    ]
    (tmp_path / "stream_pages.json").mkdir()
    lines = [
        json.dumps(page, default=lambda timestamp: timestamp.isoformat())
        for page in pages
    ]
    (tmp_path / "stream_pages.json" / "0.json").write_text("\n".join(lines))
    io_args = [
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "output"),
        "--landed-as",
        "json",
    ]
    main(["follow", "endings", *io_args, "--word", "art", "--miss-limit", "2"])
    assert collect_sorted_rows(
        QUERIES["dedup_streams"](spark, str(tmp_path / "output")), "id"
    ) == [(1,)]
