"""Read input tables: Parquet files or directories named `<table>.parquet` in one data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, floor, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from airtally.schemas import INPUT_TABLES, VIDEO_DETAILS, struct
from airtally.sources.files import Location
from airtally.sources.stored import create_empty_df

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# These tables are aggregated by key as they are read, so each task sorts or hashes its entire
# split. Their strings are repetitive and take up to 20x more space in memory than in Parquet.
RECORD_TABLES = ("ended_streams", "sightings", "video_snapshots")
RECORD_SPLIT_BYTES = 8 * 2**20

# A split cannot be smaller than a row group, which may hold millions of rows. A bounded read allows
# up to this many rows per split, and otherwise repartitions the rows in blocks.
MAX_SPLIT_ROWS = 2**20
ROWS_PER_BLOCK = 2**17


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = False
) -> DataFrame:
    """Read an input table. Set `bounded` if a downstream step sorts or hashes entire rows.

    A bounded read keeps tasks small regardless of the file layout, shuffling only if necessary.
    """
    return _read_with_schema(spark, data_dir, name, INPUT_TABLES[name], bounded)


def read_snapshots(
    spark: SparkSession, data_dir: str, bounded: bool = False
) -> DataFrame:
    """Read `video_snapshots` including the video detail columns, which are null if missing."""
    schema = struct(INPUT_TABLES["video_snapshots"], VIDEO_DETAILS)
    return _read_with_schema(spark, data_dir, "video_snapshots", schema, bounded)


def _read_with_schema(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, bounded: bool
) -> DataFrame:
    """Read a table with `schema`, capping splits at `RECORD_SPLIT_BYTES` for record tables.

    A scan takes its split size from the session that opened the files, so a copy of the caller's
    session opens them to avoid affecting other scans. The union rebinds the result to the
    caller's session.
    """
    scan_session = _with_small_splits(spark) if name in RECORD_TABLES else spark
    df = scan_session.read.schema(schema).parquet(table_path(data_dir, name))
    if bounded:
        df = _split_large_row_groups(df)
    return df if scan_session is spark else create_empty_df(spark, df.schema).union(df)


def _with_small_splits(spark: SparkSession) -> SparkSession:
    if _get_max_split_bytes(spark) <= RECORD_SPLIT_BYTES:
        return spark
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(SPLIT_SETTING, RECORD_SPLIT_BYTES)
    return scan_session


def _split_large_row_groups(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan into blocks of rows if any split exceeds `MAX_SPLIT_ROWS`.

    The check reads only the footers of files larger than a split. Adjacent rows stay in the same
    block, so the next step can still partially aggregate them before it shuffles.
    """
    large_file_rows = scan_df.filter(col("_metadata.file_size") > RECORD_SPLIT_BYTES)
    split_counts = large_file_rows.groupBy(spark_partition_id()).count()
    if split_counts.filter(col("count") > MAX_SPLIT_ROWS).isEmpty():
        return scan_df
    block_index = floor(col("_metadata.row_index") / ROWS_PER_BLOCK)
    keyed_df = scan_df.withColumn(
        "_block", xxhash64("_metadata.file_path", block_index)
    )
    return keyed_df.hint("rebalance", "_block").drop("_block")


def _get_max_split_bytes(spark: SparkSession) -> int:
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(SPLIT_SETTING).lower()
    ).groups()
    return int(size) * 1024 ** "bkmgtp".index(unit or "b")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning across all cores if it would use at most half."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read an input table as a stream of the files that land in `<name>.<file_format>`."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    base_dir = Location(spark, data_dir)
    entry_name = f"{name}.{file_format}"
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    pattern = f"{{{entry_name}}}" if (base_dir / entry_name).is_file() else entry_name
    return reader.load(f"{base_dir.path}/{pattern}")


def validate_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise on a schema mismatch. A plain read would silently fill missing columns with nulls."""
    mismatches = []
    for name in names:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in INPUT_TABLES[name]:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                mismatches.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a short digest that changes when any file of these tables does. Opens no files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(data_dir, name) for name in names])
    metadata_hash = xxhash64("path", "length", "modificationTime")
    count, digest = files.agg(F.count("*"), F.hex(bit_xor(metadata_hash))).first()
    return f"{count} files, digest {digest}"
