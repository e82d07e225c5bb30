"""Plain Parquet tables with atomic writes.

Every write is fully staged and then swapped in, as whole partitions or as appended files. If the
process fails mid-swap, readers see the new rows and the next writer completes the swap.
A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    bool_or,
    col,
    count,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airtally.operators.relational import last_per_key, union_by_name
from airtally.sources.files import Location
from airtally.sources.staging import ALL_PARTITIONS, recover, staged, find_pending_swap
from airtally.workspace import materialize

# A partition with files from this many writes is compacted rather than appended to.
MAX_APPENDS = 64

# The column that assigns each row to a write task, and the target number of rows per task.
TASK = "_task"
ROWS_PER_TASK = 2**15

# Above this many shuffle partitions, Spark buffers each task's rows in memory.
_UNBUFFERED_PARTITIONS = 200

_STAMP = "_stamp-"

# How Spark encodes partition values in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_IN_PATHS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class DuplicateKeyError(ValueError):
    """The rows to be committed contain a duplicate key."""


class IncompatibleTableError(ValueError):
    """The table location already contains data with a different partition layout."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def replace_if_greater(order: Sequence[str]) -> Callable[[Column, Column], Column]:
    """Build a merge condition: the new row must be strictly greater by `order`, nulls lowest."""

    def sort_key(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in order))

    return lambda new, old: sort_key(new) > sort_key(old)


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A Parquet table called `name` in the output directory `folder`.

    Partition columns must have low cardinality, such as cohorts and days: the list of affected
    partitions is the only data collected to the driver. `defaults` computes columns that may be
    missing from incoming rows, such as the partition date. Each file is sorted by `sort_by`.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    defaults: Mapping[str, Column] = field(default_factory=dict)
    salts: int = 8

    @property
    def location(self) -> Location:
        return Location(self.spark, f"{self.folder}/{self.name}")

    @property
    def place(self) -> list[str]:
        """The partition, sort and key columns, which determine a row's physical position."""
        return list(dict.fromkeys([*self.partition_by, *self.sort_by, *self.key]))

    def exists(self) -> bool:
        return self.location.exists() or find_pending_swap(self.location) is not None

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table as of the last fully staged write. It is empty before the first write.

        If `partitions` is given, other partition directories are not even listed.
        """
        existing_df = self._load(self.location, partitions)
        swap = find_pending_swap(self.location)
        if swap is None:
            return existing_df
        outdated = swap.outdated()
        staged_df = self._load(swap.content, partitions)
        if tuple(outdated) == ALL_PARTITIONS:
            return staged_df
        return existing_df.filter(~self._within(outdated)).unionByName(staged_df)

    def partitions(self) -> dict[str, int]:
        """Map each partition directory to its modification time. Only the writer may call this."""
        self.take_over()
        return self.location.partition_folders(len(self.partition_by))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition directories for `rows`, or the table root if it is unpartitioned."""
        distinct_values = rows.select(self.partition_values()).distinct().collect()
        return sorted(self.partition_folder(values) for (values,) in distinct_values)

    def partition_values(self) -> Column:
        return array(*(col(name).cast("string") for name in self.partition_by))

    def partition_folder(self, values: Iterable) -> str:
        def escape(value) -> str:
            text = _NULL_PARTITION if value in (None, "") else str(value)
            return _ESCAPED_IN_PATHS.sub(lambda match: f"%{ord(match[0]):02X}", text)

        pairs = zip(self.partition_by, values, strict=True)
        return "/".join(f"{column}={escape(value)}" for column, value in pairs)

    def conformed(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table schema, filling missing columns with their defaults."""
        missing = {
            name: value
            for name, value in self.defaults.items()
            if name not in rows.columns
        }
        return rows.withColumns(missing).select(*self.schema.names).to(self.schema)

    def arrange(
        self, rows: DataFrame, sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Repartition `rows` by write `TASK`. Grouping by `TASK` and `place` then needs no shuffle.

        Table partitions are concatenated and split into equal ranges, so a large one spans several
        tasks and a small one produces few files. Sizes are taken from `sized_like` if given.
        """
        partition_key = to_json(self.partition_values())
        spans = {}
        total_rows = 0
        row_counts = (
            (rows if sized_like is None else sized_like).groupBy(partition_key).count()
        )
        for partition, size in sorted(row_counts.collect()):
            spans[partition] = {"start": total_rows, "size": size}
            total_rows += size
        spans_schema = "map<string,struct<start:bigint,size:bigint>>"
        span = from_json(lit(json.dumps(spans)), spans_schema)[partition_key]
        position = span["start"] + pmod(xxhash64(*self.key), span["size"])
        num_tasks = self._tasks_for(total_rows)
        task_id = (position / (total_rows // num_tasks + 1)).cast("int")
        return rows.withColumn(TASK, task_id).repartitionById(num_tasks, TASK)

    def overwrite(
        self,
        rows: DataFrame,
        where: Column | None = None,
        check_key: bool = False,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table, or the partitions matching `where`, and clear the progress marker.

        If `check_key` finds a duplicate key in `rows`, the table's data is left unchanged. A full
        overwrite skips the shuffle if the rows are already `arranged`.
        """
        self.take_over()
        if self.stamp():
            self.set_stamp("")
        if where is None:
            self._commit(rows, check_key=check_key, arranged=arranged)
        else:
            self.replace_partitions(rows, where, check_key)

    def replace_partitions(
        self, rows: DataFrame, where: Column, check_key: bool = False
    ) -> None:
        """Replace the partitions matching `where` with `rows`, which must all satisfy it."""
        self.take_over()
        self._commit(rows, self.partitions_of(self.read().filter(where)), check_key)

    def replace_where(
        self, scope: Column, rows: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Replace all rows matching `scope` with the distinct `rows`.

        Existing rows are not written again, and a partition is only rewritten if a row must be
        deleted from it. If `partitions` lists those that `scope` can match, only they are read,
        so the cost does not grow with the table.
        """
        self.take_over()
        if not self.location.exists():
            self._commit(rows)
            return
        target_df = self.read(partitions)
        source_df = self.conformed(rows).withColumn("_new", lit(True))
        union_df = source_df.unionByName(
            target_df.filter(scope).withColumn("_new", lit(False))
        )
        compared_df = materialize(
            union_df.groupBy(*self.schema.names).agg(
                bool_or("_new").alias("_wanted"), bool_or(~col("_new")).alias("_stored")
            )
        )
        diff_df = compared_df.filter(col("_wanted") != col("_stored"))
        unchanged_df = self.conformed(compared_df.filter("_wanted AND _stored"))
        self._change(
            diff_df.withColumnRenamed("_stored", "_goes"),
            lambda df: df.filter(~scope.eqNullSafe(True)).unionByName(unchanged_df),
            diff_df.filter("_wanted"),
        )

    def merge(
        self,
        rows: DataFrame,
        should_update: Callable[[Column, Column], Column] | None = None,
        partitions: Sequence[str] | None = None,
        combine: Callable[[Column, Column], Column] = lambda new, old: new,
    ) -> DataFrame:
        """Upsert `rows` (unique by key), rewriting only the partitions with updated rows.

        `combine(new, old)` replaces the existing row where `should_update(new, old)` is true, by
        default where they differ. If `partitions` lists those that may contain the keys, only they
        are scanned. Returns each row's key with its `action`: 'inserted', 'updated' or 'kept'.
        """
        self.take_over()
        rows, key = self.conformed(rows), list(self.key)
        if not self.location.exists():
            self._commit(rows)
            return rows.select(*key, lit("inserted").alias("action"))
        target_df = self.read(partitions)
        record = struct(*self.schema.names)
        new, old = col("_new"), col("_old")
        joined_df = rows.select(*key, record.alias("_new")).join(
            target_df.select(*key, record.alias("_old"), lit(True).alias("_known")),
            key,
            "left",
        )
        action = (
            when(col("_known").isNull(), "inserted")
            .when(should_update(new, old) if should_update else new != old, "updated")
            .otherwise("kept")
        )
        layout = self.place if self.partition_by else []
        old_position = struct(
            *(name if name in key else old[name].alias(name) for name in layout)
        )
        merged_df = materialize(
            joined_df.withColumns(
                {"_from": old_position, "action": action, "_row": combine(new, old)}
            ).select("_row.*", "_from", "action")
        )
        upserts_df = merged_df.filter(col("action") != "kept")
        deletes_df = upserts_df.filter(col("action") == "updated").select("_from.*")
        old_partitions_df = deletes_df.select(*self.partition_by, lit(True))
        changes_df = upserts_df.select(
            *self.partition_by, lit(False).alias("_goes")
        ).union(old_partitions_df)
        if self.partition_by:
            self._change(changes_df, lambda df: df, upserts_df, deletes_df)
        else:
            self._change(
                changes_df, lambda df: df.join(upserts_df, key, "left_anti"), upserts_df
            )
        return merged_df.select(*key, "action")

    def publish_once(self, rows: DataFrame, values: Sequence[str]) -> list[str]:
        """Publish the partitions in `values` that do not exist yet, each with a single rename.

        Requires exactly one partition column. Returns the partition values that were added.
        """
        self.take_over()
        (column,) = self.partition_by
        existing = set(self.location.names())
        missing = [
            value for value in values if self.partition_folder([value]) not in existing
        ]
        if missing:
            with staged(self.location) as swap:
                unpublished_df = rows.filter(col(column).cast("string").isin(missing))
                self._writer(unpublished_df).save(swap.content.path)
                for name in (self.partition_folder([value]) for value in missing):
                    (swap.content / name).make_folder()
                    (swap.content / name).rename(self.location / name)
        return missing

    def stamp(self) -> str:
        """Return the progress marker set by a job, or ''. Overwriting the table clears it."""
        markers = [name for name in self.location.names() if name.startswith(_STAMP)]
        return unquote(markers[0].removeprefix(_STAMP)) if markers else ""

    def set_stamp(self, text: str) -> None:
        """Set the progress marker. It is the name of an empty file, so one rename updates it."""
        old, new = (
            self.location / f"{_STAMP}{quote(marker, '')}"
            for marker in (self.stamp(), text)
        )
        if not old.exists():
            new.write_text("")
        elif old.path != new.path:
            old.rename(new)

    def take_over(self) -> None:
        """Validate the existing partition layout and recover from any interrupted write.

        Every write calls this first. Recovery moves files, so a job that derives its changes from
        the table must call it before reading.
        """
        if self.partition_by:
            prefixes = ("_", ".", f"{self.partition_by[0]}=")
            if not all(name.startswith(prefixes) for name in self.location.names()):
                raise IncompatibleTableError(
                    f"{self.location.path} is not split by {self.partition_by[0]}"
                )
        recover(self.location)

    def _commit(
        self,
        rows: DataFrame,
        replaced_partitions: Sequence[str] = ALL_PARTITIONS,
        check_key: bool = False,
        arranged: bool = False,
    ) -> None:
        """Stage `rows` and swap them in for `replaced_partitions`, by default the whole table."""
        with staged(self.location) as swap:
            self._writer(rows, arranged).save(swap.content.path)
            if check_key:
                self._check_key(self._load(swap.content))
            if tuple(replaced_partitions) == ALL_PARTITIONS or not self.partition_by:
                swap.commit()
            else:
                swap.commit(
                    replaced_partitions,
                    swap.content.partition_folders(len(self.partition_by)),
                )

    def _change(
        self,
        changes_df: DataFrame,
        retain: Callable[[DataFrame], DataFrame],
        inserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Apply inserts and deletes in a single swap.

        `changes_df` has the partition of each changed row, with `_goes` flagging deletes. Rewritten
        partitions keep the rows returned by `retain`, except those matching `deletes_df` on `place`.
        """
        affected = (
            changes_df.groupBy(self.partition_values()).agg(bool_or("_goes")).collect()
        )
        delete_flags = {
            self.partition_folder(values): has_deletes
            for values, has_deletes in affected
        }
        if not delete_flags:
            return
        to_rewrite = [
            partition
            for partition, has_deletes in delete_flags.items()
            if has_deletes
            or len(set((self.location / partition).write_ids())) >= MAX_APPENDS
        ]
        output_df = self.conformed(inserts_df)
        arranged = bool(to_rewrite) and deletes_df is not None
        if to_rewrite:
            retained_df = retain(self.read(to_rewrite)).filter(self._within(to_rewrite))
            output_df = (
                self._renew(retained_df, deletes_df, output_df)
                if arranged
                else retained_df.unionByName(output_df)
            )
        if tuple(to_rewrite) == ALL_PARTITIONS:
            self._commit(output_df if delete_flags[""] else output_df.hint("rebalance"))
            return
        with staged(self.location) as swap:
            self._writer(output_df, arranged).save(swap.content.path)
            files = swap.content.part_files(len(self.partition_by))
            to_append = [
                file for file in files if file.rpartition("/")[0] not in to_rewrite
            ]
            swap.commit(to_rewrite, [*to_rewrite, *to_append])

    def _renew(
        self, existing_df: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame
    ) -> DataFrame:
        """Apply deletes (matched on `place`) and inserts to `existing_df`, partitioned for writing.

        An anti join would shuffle all existing rows by key first, and then again for the write.
        """
        tombstones_df = deletes_df.withColumn("_goes", lit(True))
        new_df = inserts_df.withColumn("_new", lit(True))
        union_df = self.arrange(union_by_name(existing_df, tombstones_df, new_df))
        is_retained = count("_goes").over(Window.partitionBy(*self.place, TASK)) == 0
        return union_df.withColumn("_stays", is_retained).filter("_new OR _stays")

    def _tasks_for(self, rows: int) -> int:
        """Return the number of write tasks for a row count.

        Existing and new rows share a task, so up to two tasks per shuffle partition are allowed.
        A session whose shuffles are unbuffered is not pushed over the buffering threshold.
        """
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        max_tasks = (
            2 * partitions
            if partitions > _UNBUFFERED_PARTITIONS
            else _UNBUFFERED_PARTITIONS
        )
        return min(rows // ROWS_PER_TASK + 1, max_tasks)

    def _check_key(self, rows: DataFrame) -> None:
        duplicate = rows.groupBy(*self.key).count().filter(col("count") > 1).first()
        if duplicate:
            raise DuplicateKeyError(f"{self.name} would hold {duplicate.asDict()}")

    def _load(
        self, location: Location, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        folders = (
            location / name
            for name in (ALL_PARTITIONS if partitions is None else partitions)
        )
        if not (paths := [folder.path for folder in folders if folder.exists()]):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", location.path)
        return reader.parquet(*paths).to(self.schema)

    def _writer(self, rows: DataFrame, arranged: bool = False) -> DataFrameWriter:
        rows = self.conformed(rows)
        rows = (
            rows.sortWithinPartitions(*self.place) if arranged else self._gather(rows)
        )
        return rows.write.format("parquet").partitionBy(*self.partition_by)

    def _gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance each partition into up to `salts` tasks (more if it is large), then sort."""
        if self.partition_by:
            salted_df = rows.withColumn(
                "_salt", pmod(F.hash(rows.columns[0]), self.salts)
            )
            rows = salted_df.hint("rebalance", *self.partition_by, "_salt").drop(
                "_salt"
            )
        if self.sort_by:
            sort_order = [asc_nulls_last(name) for name in self.sort_by]
            rows = rows.sortWithinPartitions(*self.partition_by, *sort_order)
        return rows

    def _within(self, partitions: Sequence[str]) -> Column:
        """Build a predicate matching these partition directories that allows partition pruning."""
        escaped = [re.findall("=([^/]*)", partition) for partition in partitions]
        values = [
            [None if v == _NULL_PARTITION else unquote(v) for v in row]
            for row in escaped
        ]
        allowed_values = from_json(lit(json.dumps(values)), "array<array<string>>")
        return array_contains(allowed_values, self.partition_values())


class VersionedTable(StoredTable):
    """A merge-on-read table: upserts append, and reads return the highest `version` per key.

    This suits randomly distributed updates, where a merge would rewrite every partition. Outdated
    rows are removed when a partition has had enough appends to be compacted.
    """

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        return last_per_key(super().read(partitions), self.key, ["version"])

    def upsert(self, rows: DataFrame) -> None:
        """Atomically append `rows`, which must be unique by key and have a new version."""
        self.take_over()
        upserts_df = materialize(self.conformed(rows))
        key = list(self.key)
        changes_df = upserts_df.withColumn("_goes", lit(False))
        self._change(
            changes_df, lambda df: df.join(upserts_df, key, "left_anti"), upserts_df
        )


def save_result(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a derived table, such as a report or a work list, and read it back."""
    table = StoredTable(rows.sparkSession, folder, name, rows.schema.toNullable())
    table.overwrite(rows)
    return table.read()
