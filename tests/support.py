"""Test helpers for collecting and comparing results and simulating job failures."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from airtally.plans import get_named_queries, get_sql_statements
from airtally.schemas import INPUT_TABLES

QUERIES = get_named_queries()
STATEMENTS = get_sql_statements()

# Plan small tables like large ones: use several shuffle partitions and disable auto-broadcast.
CLUSTER_PLAN_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _normalize_value(value):
    if not isinstance(value, datetime):
        return value
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        unrounded = [
            (v is not None, repr(v) if isinstance(v, list) else v) for v in row
        ]
        return [
            (not_null, round(v, 6) if isinstance(v, float) else v)
            for not_null, v in unrounded
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against `data_dir` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        relation = connection.sql(sql)
        return list(relation.columns), _sort_rows(relation.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, name: str, data_dir: Path, ignoring: str = ""
) -> None:
    """Assert that `result` matches the reference SQL for query `name` on the SQL's columns."""
    sql = STATEMENTS[name]
    if ignoring:
        sql = f"SELECT * EXCLUDE ({ignoring}) FROM ({sql})"
    columns, expected = run_sql(sql, data_dir)
    assert_same_rows(collect_sorted_rows(result, *columns), expected)


def parse_csv_record(record: str) -> list[str] | None:
    """Return the fields of a CSV record, or None if it is malformed."""
    field_pattern = r'"(?:[^"]|"")*"|[^",\n]*'
    if not re.fullmatch(f"(?:{field_pattern})(?:,(?:{field_pattern}))*", record):
        return None
    fields = re.findall(f"({field_pattern}),", f"{record},")
    return [
        raw[1:-1].replace('""', '"') if raw.startswith('"') else raw for raw in fields
    ]


def parse_csv_sequentially(content: str) -> Iterator[tuple[int, str]]:
    """Yield (start line, text) for a CSV's header, records and malformed lines by brute force."""
    lines, line_no = content.split("\n"), 1
    num_columns = len(parse_csv_record(lines[0]) or [])
    yield 0, lines[0]
    while line_no < len(lines):
        candidates = accumulate(lines[line_no:], lambda acc, line: f"{acc}\n{line}")
        balanced = next(
            (text for text in candidates if text.count('"') % 2 == 0), lines[line_no]
        )
        record = (
            balanced
            if num_columns and len(parse_csv_record(balanced) or []) == num_columns
            else lines[line_no]
        )
        if record:
            yield line_no, record
        line_no += record.count("\n") + 1


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame that is checkpointed, collected or written."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    action_names = ("checkpoint", "collect", "toArrow")
    patched_actions = {
        name: capture_plan(getattr(df_class, name)) for name in action_names
    }
    with patch.multiple(
        df_class, write=property(capture_plan(df_class.write.fget)), **patched_actions
    ):
        yield plans


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt data files so that a job fails if it reads any of them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            assert file.exists()
            file.write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` instead when its positional args satisfy `when`."""
    original = getattr(owner, method)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
