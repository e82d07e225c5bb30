import itertools
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from airtally.schemas import LONG, STRING, struct
from airtally.sources.files import Location
from airtally.sources.staging import KEEP_SETTING
from airtally.sources.stored import (
    DuplicateKeyError,
    IncompatibleTableError,
    StoredTable,
    VersionedTable,
    replace_if_greater,
)
from tests.support import (
    SimulatedCrash,
    list_data_files,
    recorded_plans,
    collect_sorted_rows,
    settings,
    stopping_at,
)

SCHEMA = struct(id=LONG, version=LONG, part=STRING)
SPECIAL_CHARS_PARTITION = "a/b=c: 5%"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows) -> StoredTable:
    stored_table = StoredTable(
        spark, str(tmp_path), "t", SCHEMA, key=["id"], partition_by=["part"]
    )
    assert collect_sorted_rows(stored_table.read()) == []
    stored_table.overwrite(
        rows((1, 1, "x"), (2, 1, SPECIAL_CHARS_PARTITION), (3, 1, None))
    )
    return stored_table


def read_as_plain_parquet(table: StoredTable) -> list[tuple]:
    return collect_sorted_rows(table.spark.read.parquet(table.location.path))


def test_merge_moves_rows_between_partitions_and_skips_unaffected_partitions(
    table, rows
):
    unaffected_files = list_data_files(Path(table.location.path, "part=x"))
    updates_df = rows((1, 1, "y"), (2, 2, "y"), (3, 2, "y"), (4, None, "y"))
    actions_df = table.merge(updates_df, replace_if_greater(["version"]))
    assert collect_sorted_rows(actions_df) == [
        (1, "kept"),
        (2, "updated"),
        (3, "updated"),
        (4, "inserted"),
    ]
    assert read_as_plain_parquet(table) == [
        (1, 1, "x"),
        (2, 2, "y"),
        (3, 2, "y"),
        (4, None, "y"),
    ]
    assert list_data_files(Path(table.location.path, "part=x")) == unaffected_files


def test_merge_rewrite_uses_partition_pruning(spark, table, rows):
    with recorded_plans(spark) as plans:
        table.merge(rows((1, 2, "x")))
    assert "PartitionFilters: [array_contains(" in plans[-1]


def test_replace_where_appends_unless_rows_must_be_deleted(table, rows):
    files_before = list_data_files(table.location.path)
    predicate = col("id") >= 3
    table.replace_where(predicate, rows((3, 1, None), (4, 1, "x")))
    assert files_before < list_data_files(table.location.path)
    table.replace_where(predicate, rows((5, 1, "x")))
    assert read_as_plain_parquet(table) == [
        (1, 1, "x"),
        (2, 1, SPECIAL_CHARS_PARTITION),
        (5, 1, "x"),
    ]


def test_repeated_appends_trigger_compaction(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr("airtally.sources.stored.MAX_APPENDS", 2)
    log_table = StoredTable(spark, str(tmp_path), "log", SCHEMA)
    for id in range(5):
        log_table.replace_where(col("id") == id, rows((id, 1, "x")))
    assert (
        len(read_as_plain_parquet(log_table)) == 5
        and len(list_data_files(log_table.location.path)) <= 2
    )


@pytest.mark.parametrize("renames_made", range(5))
def test_interrupted_append_is_atomic(table, rows, renames_made):
    rows_before = collect_sorted_rows(table.read())
    new_rows = [(4, 1, "x"), (5, 1, "y")]
    call_counter = itertools.count()
    crash_on_rename = stopping_at(
        Location, "rename", lambda *_: next(call_counter) == renames_made
    )
    with crash_on_rename, pytest.raises(SimulatedCrash):
        table.replace_where(col("id") > 3, rows(*new_rows))
    assert collect_sorted_rows(table.read()) == rows_before + (
        new_rows if renames_made else []
    )
    table.replace_where(col("id") > 3, rows(*new_rows))
    assert read_as_plain_parquet(table) == rows_before + new_rows


def test_stale_versions_are_hidden_on_read_and_compacted_later(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("airtally.sources.stored.MAX_APPENDS", 3)
    table = VersionedTable(
        spark, str(tmp_path), "t", SCHEMA, key=["id"], partition_by=["part"]
    )
    for version in range(6):
        table.upsert(rows((1, version, "x")))
        assert collect_sorted_rows(table.read()) == [(1, version, "x")]
    assert len(read_as_plain_parquet(table)) <= 3


def test_retention_prunes_only_backups_written_by_current_process(
    spark, tmp_path, rows
):
    rows((1, 0, "from an earlier run")).write.parquet(str(tmp_path / "t"))
    with settings(spark, {KEEP_SETTING: "2"}):
        for version in range(1, 7):
            StoredTable(spark, str(tmp_path), "t", SCHEMA).overwrite(
                rows((1, version, "x"))
            )
    backups_df = spark.read.parquet(*map(str, list_data_files(tmp_path / "_replaced")))
    assert collect_sorted_rows(backups_df, "version") == [(0,), (4,), (5,)]


def test_overwrite_can_target_specific_partitions(table, rows):
    table.overwrite(rows((7, 1, "y")), where=col("part").isin("x", "y"))
    assert read_as_plain_parquet(table) == [
        (2, 1, SPECIAL_CHARS_PARTITION),
        (3, 1, None),
        (7, 1, "y"),
    ]
    table.overwrite(rows())
    assert collect_sorted_rows(table.read()) == []


def test_failed_key_check_or_job_leaves_table_unchanged(table, rows):
    rows_before = read_as_plain_parquet(table)
    with pytest.raises(DuplicateKeyError):
        table.overwrite(rows((1, 1, "x"), (1, 2, "y")), check_key=True)
    with pytest.raises(Exception, match="on purpose"):
        table.overwrite(
            rows((1, 1, "x")).withColumn("version", raise_error("on purpose"))
        )
    assert (
        read_as_plain_parquet(table) == collect_sorted_rows(table.read()) == rows_before
    )


@pytest.mark.parametrize(
    ("whole", "renames_made"),
    [(False, n) for n in range(1, 7)] + [(True, n) for n in range(1, 5)],
)
def test_interrupted_swap_is_atomic_and_recovered_on_next_write(
    table, rows, whole, renames_made
):
    expected = [(1, 1, "x"), (2, 2, "y"), (3, 2, None)]
    write_fn = table.overwrite if whole else table.merge
    call_counter = itertools.count()
    crash_on_rename = stopping_at(
        Location, "rename", lambda *_: next(call_counter) == renames_made
    )
    with crash_on_rename, pytest.raises(SimulatedCrash):
        write_fn(rows(*expected))
    assert table.exists() and collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.merge(rows((2, 2, "y")))) == [(2, "kept")]
    assert read_as_plain_parquet(table) == expected


def test_overwrite_backs_up_replaced_files_and_clears_staging(table, rows, tmp_path):
    contents_before = {path.read_bytes() for path in list_data_files(tmp_path)}
    table.overwrite(rows((9, 1, "x")))
    assert {
        path.read_bytes() for path in list_data_files(tmp_path / "_replaced")
    } == contents_before
    assert not list((tmp_path / "_staging" / "t").iterdir())


def test_overwrite_rejects_incompatible_partition_layout(spark, tmp_path, rows):
    rows((1, 1, "x")).write.parquet(str(tmp_path / "theirs"))
    files_before = list_data_files(tmp_path)
    with pytest.raises(IncompatibleTableError):
        StoredTable(
            spark, str(tmp_path), "theirs", SCHEMA, partition_by=["part"]
        ).overwrite(rows())
    assert list_data_files(tmp_path) == files_before


def test_stamp_persists_until_table_is_overwritten(table, rows):
    for stamp in ("first", "a=b/c: 5%", "a=b/c: 5%"):
        table.set_stamp(stamp)
        assert table.stamp() == stamp
    assert len(read_as_plain_parquet(table)) == 3
    table.overwrite(rows((1, 2, "x")), where=col("part") == "x")
    assert table.stamp() == ""
