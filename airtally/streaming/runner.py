"""Helpers for starting streaming jobs, with checkpoints and journals in `_state/` next to the table.

Every job takes a trigger interval `every`, such as '2 minutes'. Without one, it processes all
available data and stops, which suits an external scheduler. Both modes resume from the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.sources.files import Location
from airtally.sources.stored import StoredTable
from airtally.streaming.journal import Journal

POLLS_PER_PARTITION = 128


def get_state_folder(table: StoredTable) -> Location:
    return Location(table.spark, f"{table.folder}/_state/{table.name}")


def start(
    writer: DataStreamWriter, table: StoredTable, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = get_state_folder(table) / "checkpoint"
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    every: str | None,
) -> StreamingQuery:
    """Start a job that calls `process_batch` with each micro-batch and its id, at least once."""
    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        table,
        every,
    )


def start_incremental_refresh(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    table_tick: Column,
    every: str | None,
    *,
    filed_under: Sequence[Column] = (),
    ticks_per_folder: int = POLLS_PER_PARTITION,
    looks_back: int = 0,
    looks_ahead: int = 0,
) -> StreamingQuery:
    """Start a job that incrementally maintains `table` as `transform` of all input so far.

    `stream` must have a `tick` column. An output row whose `table_tick` is t may only depend on
    input from tick t - `looks_back` to t + `looks_ahead`, and its partition values must match
    `filed_under` for some input row at tick t. A batch reads no other partitions.
    """
    journal = Journal(
        get_state_folder(table) / "journal", stream.schema, ticks_per_folder
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if batch_ticks := journal.append(batch_df):
            affected_ticks = batch_ticks.widened(before=looks_ahead, after=looks_back)
            result_df = transform(
                journal.read(
                    affected_ticks.widened(before=looks_back, after=looks_ahead)
                )
            )
            predicate = affected_ticks.contains(table_tick)
            partitions = get_affected_partitions(
                table, journal.read(affected_ticks), *filed_under
            )
            table.replace_where(predicate, result_df.filter(predicate), partitions)

    return start_foreach_batch(stream, process_batch, table, every)


def get_affected_partitions(
    table: StoredTable, df: DataFrame, *partition_cols: Column
) -> list[str] | None:
    """Return the partitions of `table` that `partition_cols` map the rows of `df` to.

    Return None if the table is unpartitioned or does not exist yet.
    """
    if not (table.partition_by and table.exists()):
        return None
    return table.partitions_of(df.select(*partition_cols).toDF(*table.partition_by))
