"""Tests for parsing raw pages into listings and the shuffle plan. All responses are synthetic."""

import re

import pytest

from airtally.jobs.imports import load_listings
from tests.rows import (
    timestamp_at,
    body,
    append_input_files,
    live_item,
    make_stream_page,
)
from tests.support import get_final_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def listed(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    return lambda pages: load_listings(
        spark, append_input_files(tmp_path, stream_pages=pages), output_dir
    )


def test_items_are_shuffled_once(listed):
    plan = get_final_plan(listed([make_stream_page(0, body(live_item(1)))]))
    operators = re.findall(r"\bSort\b|(?<=Exchange )\w+", plan.split("FileScan")[0])
    # For a table this small, the reader repartitions the bodies across cores before parsing.
    post_parse_operators = [op for op in operators if op != "RoundRobinPartitioning"]
    assert post_parse_operators == ["Sort", "hashpartitioning", "Sort"]


def test_listings_handle_nulls_duplicates_and_failed_fetches(listed):
    first_page = make_stream_page(
        0, body(None, live_item(1, title=None), live_item(""), last=False)
    )
    last_page = make_stream_page(0, body(live_item(1, title="again")), page_no=70)
    pages = [
        *[first_page] * 3,
        last_page,
        last_page | {"fetched_at": timestamp_at(99)},
        make_stream_page(0, body(live_item(2))) | {"page_no": None},
        make_stream_page(0, body(live_item(3)), request_key=None),
        make_stream_page(1, body(live_item(4))),
        make_stream_page(1, None, page_no=1),
        make_stream_page(2, body()),
    ]
    assert collect_sorted_rows(
        listed(pages), "page_no", "item_no", "id", "title", "polled_at"
    ) == [
        (0, 1, 1, None, timestamp_at(99)),
        (70, 0, 1, "again", timestamp_at(99)),
    ]


def test_empty_input_returns_no_listings(listed):
    assert collect_sorted_rows(listed([])) == []
