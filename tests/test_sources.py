"""Test the file and API response readers. All input is synthetic, some deliberately malformed."""

import csv
import io
import random
from itertools import accumulate

import pytest

from airtally.config import Rules
from airtally.jobs.imports import load_day_files
from airtally.schemas import INPUT_TABLES
from airtally.sources import day_files, pages, stream_pages, video_pages
from airtally.sources.csv_records import read_csv_records
from airtally.sources.curated import read_curated, write_curated
from tests import rows
from tests.rows import (
    NEW_HEADER,
    OLD_HEADER,
    timestamp_at,
    body,
    frame,
    live_item,
    record,
    make_stream_page,
    make_video_page,
)
from tests.support import parse_csv_sequentially, collect_sorted_rows, settings


def test_reads_daily_csv_files_with_old_and_new_schemas(spark, tmp_path):
    input_dir = tmp_path / "day files+"
    (input_dir / "nested").mkdir(parents=True)
    end_field = {"_custom_ended_at": "2024-01-08T00:00:10Z"}
    old_record = record(
        OLD_HEADER,
        id=1,
        game_id="27471.0",
        title='"dit ""zut"",\nfin\\"',
        tags="[]",
        **end_field,
    )
    new_record = record(
        NEW_HEADER,
        id=2,
        title=" a ",
        tags="\"['a', 'b']\"",
        is_mature=True,
        **end_field,
    )
    (input_dir / "old é+1.csv").write_text(
        f"{OLD_HEADER}\n{old_record}\n\n", encoding="utf-8"
    )
    (input_dir / "new.csv").write_bytes(f"\ufeff{NEW_HEADER}\r\n{new_record}".encode())
    for ignored_path in ("new.csv.tmp", "nested/new.csv"):
        (input_dir / ignored_path).write_text(f"{NEW_HEADER}\n{new_record}\n")
    streams_df = day_files.read_daily_csv(spark, str(input_dir), "streams")
    columns = [
        "id",
        "file_name",
        "game_id",
        "title",
        "tags",
        "is_mature",
        "_custom_ended_at",
    ]
    assert collect_sorted_rows(streams_df, *columns) == [
        (1, "old é+1.csv", 27471, 'dit "zut",\nfin\\', [], None, timestamp_at(10)),
        (2, "new.csv", None, " a ", ["a", "b"], True, timestamp_at(10)),
    ]


@pytest.mark.parametrize("split_bytes", [37, 200, 10**6])
def test_csv_records_are_parsed_across_split_boundaries(spark, tmp_path, split_bytes):
    rng, records = random.Random(8), ["a,b,c"]
    for _ in range(120):
        buffer = io.StringIO()
        fields = [
            "".join(rng.choices('ab,"\n\n', k=rng.randint(0, 9))) for _ in range(3)
        ]
        csv.writer(buffer).writerow(fields)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    (tmp_path / "a.csv").write_text("\n".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        actual = collect_sorted_rows(
            read_csv_records(spark, [str(tmp_path)]), "record_no", "csv_text"
        )
    start_line_numbers = accumulate(
        (text.count("\n") + 1 for text in records), initial=0
    )
    assert actual == list(zip(start_line_numbers, records))


def test_csv_reader_matches_sequential_parser_on_random_text(spark, tmp_path):
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\n", "x", "\r"]
    rng = random.Random(10)
    headers = ["a", "a,b", 'a,"b,c",d', 'a,"b', ""]
    contents = [
        f"{header}\n{''.join(rng.choices(tokens, k=700))}" for header in headers
    ]
    contents.append("a" + '\n"' * 9)
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = collect_sorted_rows(
            read_csv_records(spark, [str(tmp_path)]).drop("folder")
        )
    expected = [
        (f"{n}.csv", *row)
        for n, text in enumerate(contents)
        for row in parse_csv_sequentially(text)
    ]
    assert actual == expected


def test_malformed_lines_are_quarantined_without_losing_valid_records(spark, tmp_path):
    input_dir = tmp_path / "tagIds"
    lines = ['1,"cut off', '2,"fine, too"', '3,"two', "", 'lines"']
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(["id,title", *lines, '4,b"d', "", ",no id", "5,e"])
    )
    loaded_df = load_day_files(spark, str(input_dir), str(tmp_path), "streams")
    assert collect_sorted_rows(
        loaded_df.filter("problem IS NULL"), "line_no", "id", "title"
    ) == [
        (3, 2, "fine, too"),
        (4, 3, "two\n\nlines"),
        (10, 5, "e"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "tagIds_lines"))
    assert collect_sorted_rows(quarantined_df, "line_no", "problem", "csv_text") == [
        (2, "bad_shape", '1,"cut off'),
        (7, "bad_shape", '4,b"d'),
        (9, "bad_id", ",no id"),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_curated_table_round_trips(spark, tmp_path, file_format):
    rng = random.Random(9)
    alphabet = [*"a ,\"\\\n\r\t#'\x00é🌙\u2028\ufeff", "\r\n", "null"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(600)]
    texts.append("long " * 500_000)
    records = [
        rows.ended(n, title=text, tags=[text, None], is_mature=n % 2 == 0)
        for n, text in enumerate(texts)
    ]
    streams_df = frame(
        spark, "ended_streams", [*records, rows.ended(-1, end=None, tags=None)]
    )
    write_curated(streams_df, str(tmp_path / "out"), file_format)
    reloaded_df = read_curated(
        spark, str(tmp_path / "out"), INPUT_TABLES["ended_streams"], file_format
    )
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(streams_df)


def test_only_complete_fetches_yield_sightings(spark):
    raw_pages = [
        make_stream_page(0, body(live_item(1), last=False)),
        make_stream_page(0, "<html>", page_no=1),
        make_stream_page(
            0,
            body(live_item(2, language="en"), live_item(3, tags=None), last=False),
            attempt=2,
        ),
        make_stream_page(0, body(), page_no=1, attempt=2),
        make_stream_page(1, body(live_item(4), last=False)),
    ]
    raw_df = frame(spark, "stream_pages", raw_pages + raw_pages)
    sightings_df = stream_pages.flatten_stream_pages(raw_df)
    assert collect_sorted_rows(sightings_df, "id", "item_no", "polled_at") == [
        (3, 1, timestamp_at(1))
    ]
    assert collect_sorted_rows(
        stream_pages.flatten_stream_pages(raw_df, Rules(language="en")), "id"
    ) == [(2,)]


def test_fetch_completeness_is_evaluated_across_page_buckets(spark):
    num_pages = 2 * pages.PAGES_PER_BUCKET + 1

    def make_attempt_pages(attempt: int, failing_page: int | None) -> list[dict]:
        bodies = [
            body({"id": n, "stream_id": None}, last=n == num_pages - 1)
            for n in range(num_pages)
        ]
        return [
            make_video_page(1, None if n == failing_page else text, n, attempt)
            for n, text in enumerate(bodies)
        ]

    raw_df = frame(
        spark,
        "video_pages",
        make_attempt_pages(1, 3)
        + make_attempt_pages(2, None)
        + make_attempt_pages(3, None),
    )
    assert collect_sorted_rows(
        video_pages.flatten_video_pages(raw_df), "attempt", "id"
    ) == [(2, n) for n in range(num_pages)]


def test_stream_id_counts_as_present_when_null_but_not_when_nested_or_quoted(spark):
    items = [
        {"stream_id": None},
        {"title": '"stream_id":'},
        {"muted_segments": [{"stream_id": 1}]},
    ]
    raw_df = frame(
        spark,
        "video_pages",
        [make_video_page(user_id, body(item)) for user_id, item in enumerate(items)],
    )
    attempts_df = video_pages.evaluate_attempts(video_pages.parse_video_pages(raw_df))
    assert collect_sorted_rows(attempts_df, "user_id", "outcome") == [
        (0, "complete"),
        (1, "no_stream_id"),
        (2, "no_stream_id"),
    ]
