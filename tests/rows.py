"""Builders for small test input tables. All names, titles and responses are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airtally.config import NEW_COHORT
from airtally.schemas import ENDED_STREAM, INPUT_TABLES

# 2024-01-08 is a Monday.
BASE_TIME = datetime(2024, 1, 8, tzinfo=timezone.utc)
HOUR = 3600
DAY = 24 * HOUR
POLL_INTERVAL_SECONDS = 240

NEW_HEADER = ",".join(ENDED_STREAM.names)
OLD_HEADER = NEW_HEADER.replace(",is_mature", "")


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def day(offset_days: int) -> date:
    return BASE_TIME.date() + timedelta(days=offset_days)


def ended(id, start=0, end=HOUR, **fields) -> dict:
    row = {
        "id": id,
        "user_id": 1,
        "started_at": timestamp_at(start),
        "_custom_ended_at": timestamp_at(end),
    }
    return row | {"tags": ["Vtuber"], "cohort": NEW_COHORT, "file_day": day(0)} | fields


def make_poll(poll_seq: int, seconds: float | None = None) -> dict:
    return {
        "poll_seq": poll_seq,
        "polled_at": timestamp_at(
            poll_seq * POLL_INTERVAL_SECONDS if seconds is None else seconds
        ),
    }


def make_sighting(id, poll_seq, page_no=0, **fields) -> dict:
    row = {
        "id": id,
        "user_id": id,
        "started_at": BASE_TIME,
        "tags": ["Vtuber"],
        "page_no": page_no,
    }
    row |= make_poll(poll_seq) | fields
    return {"landed_at": row["polled_at"]} | row


def make_video(id, snapshot=0, created=0, **fields) -> dict:
    row = {
        "id": id,
        "user_id": 1,
        "created_at": timestamp_at(created),
        "type": "archive",
        "duration": "1h",
    }
    return (
        row
        | {
            "snapshot_date": day(snapshot),
            "fetched_at": timestamp_at(snapshot * DAY + HOUR),
        }
        | fields
    )


def body(*items, last=True) -> str:
    return json.dumps({"data": items, "pagination": {} if last else {"cursor": "next"}})


def live_item(id, **fields) -> dict:
    item = {
        "id": str(id),
        "user_id": "1",
        "type": "live",
        "language": "fr",
        "tags": ["Vtuber"],
    }
    return item | fields


def make_stream_page(poll_seq, text, page_no=0, attempt=1, request_key="a") -> dict:
    key = {
        "poll_seq": poll_seq,
        "request_key": request_key,
        "attempt": attempt,
        "page_no": page_no,
    }
    return key | {
        "fetched_at": timestamp_at(poll_seq * POLL_INTERVAL_SECONDS + page_no + 0.5),
        "body": text,
    }


def make_video_page(user_id, text, page_no=0, attempt=1, snapshot=0, **fields) -> dict:
    key = {
        "user_id": user_id,
        "snapshot_date": day(snapshot),
        "attempt": attempt,
        "page_no": page_no,
    }
    return (
        key
        | {
            "fetched_at": timestamp_at(snapshot * DAY + attempt * 60 + page_no),
            "body": text,
        }
        | fields
    )


def make_lookup(request_id, endpoint, request_key, items) -> dict:
    response_body = json.dumps({"data": items}) if isinstance(items, list) else items
    request = {
        "request_id": request_id,
        "endpoint": endpoint,
        "request_key": request_key,
    }
    return request | {
        "fetched_at": timestamp_at(request_id // 2),
        "body": response_body,
    }


def make_day_file_rows(folder: str, file_name: str, *records: str | None) -> list[dict]:
    """Build one row per CSV record, numbered from 0. A None record leaves a gap in `record_no`."""
    return [
        {
            "folder": folder,
            "file_name": file_name,
            "record_no": record_no,
            "csv_text": csv_text,
        }
        for record_no, csv_text in enumerate(records)
        if csv_text is not None
    ]


def record(header: str, **values) -> str:
    """Build a CSV record in `header` column order. Values are not quoted or escaped."""
    return ",".join(str(values.get(column, "")) for column in header.split(","))


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def append_input_files(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in `data_dir`. Each file appears atomically."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"part-{part_number:04d}.parquet")
    return str(data_dir)
