"""Export curated tables as Parquet or CSV for downstream tools, and read them back.

The CSV dialect is the one notebooks expect: a header row, quotes escaped by doubling, and untrimmed
text. Timestamps are formatted like 2024-01-31T10:00:00Z and arrays as JSON. CSV cannot distinguish
empty strings from nulls, so both are read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from airtally.operators import columns
from airtally.schemas import STRING, STRING_ARRAY, TIMESTAMP, struct
from airtally.sources.files import Location
from airtally.sources.staging import staged

FORMATS = ("parquet", "csv")

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_columns_of_type(schema: StructType, data_type: DataType) -> list[str]:
    return [
        f.name for f in schema if f.dataType.simpleString() == data_type.simpleString()
    ]


def write_curated(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the directory `path` with part files in one staged swap, preserving row order."""
    options = {}
    if file_format == "csv":
        options = _CSV_DIALECT
        df = columns.format_timestamps(df, _get_columns_of_type(df.schema, TIMESTAMP))
        df = columns.format_tag_lists(df, _get_columns_of_type(df.schema, STRING_ARRAY))
    with staged(Location(df.sparkSession, path)) as swap:
        df.write.save(
            swap.content.path, file_format, partitionBy=list(partition_by), **options
        )
        swap.commit()


def read_curated(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the output of `write_curated` with the given `schema`."""
    if file_format != "csv":
        return spark.read.load(path, file_format, schema)
    timestamp_cols = _get_columns_of_type(schema, TIMESTAMP)
    array_cols = _get_columns_of_type(schema, STRING_ARRAY)
    csv_schema = struct(
        **{
            f.name: STRING if f.name in timestamp_cols + array_cols else f.dataType
            for f in schema
        }
    )
    raw_df = spark.read.load(
        path, "csv", csv_schema, **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return columns.parse_json_lists(
        columns.parse_timestamps(raw_df, timestamp_cols), array_cols
    )
