"""Parse the collectors' daily CSV files, supplied as one row per raw record.

Schemas drift between files, and Spark's CSV reader binds columns by position. This module resolves
columns by name from each file's own header, so any mix of layouts can be read in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    array_size,
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from airtally.config import COHORTS, VIDEO_FOLDER
from airtally.functions import parsing
from airtally.functions.binding import let, with_pushdown_barrier
from airtally.operators.relational import join_measured_lookup, total
from airtally.schemas import (
    BOOLEAN,
    ENDED_STREAM,
    FULL_VIDEO,
    LONG,
    STRING_ARRAY,
    TIMESTAMP,
    struct,
)
from airtally.sources.csv_records import read_csv_records
from airtally.workspace import materialize

SCHEMAS_BY_KIND = {"streams": ENDED_STREAM, "videos": FULL_VIDEO}
FILE_KEY = ["folder", "file_name"]
RECORD_ORDER = ["file_name", "record_no"]
BAD_SHAPE = "bad_shape"
BAD_ID = "bad_id"

_PARSERS = {
    LONG: parsing.parse_csv_integer,
    TIMESTAMP: parsing.parse_timestamp,
    BOOLEAN: parsing.parse_boolean,
    STRING_ARRAY: parsing.parse_list,
}


def parse_file_name_date() -> Column:
    """Extract the date from `file_name`, if any. This is the collector's local date, not UTC."""
    return regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0).try_cast("date")


def _filter_csv_files(records: DataFrame) -> DataFrame:
    return records.filter(col("file_name").endswith("csv"))


def _get_file_layouts(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the field count, extra columns and column positions of each file with a header.

    `extras` lists the header columns not in `field_names`. `places` holds the positions of
    `field_names` (-1 if missing), followed by the positions of the extra columns.
    """
    header = transform(parsing.split_csv(col("csv_text")), parsing.cell_text)
    declared_names = lit(list(field_names))
    positions = transform(
        concat(declared_names, "extras"),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    return (
        records.filter(col("record_no") == 0)
        .withColumn("header", header)
        .withColumn("extras", array_except(array_compact("header"), declared_names))
        .withColumns({"header_fields": array_size("header"), "places": positions})
        .select(*FILE_KEY, "header_fields", "extras", "places")
    )


def _align_cells_to_schema(cells: Column) -> Column:
    """Return cell values in `places` order, or null if the cell count differs from the header's."""
    values = transform(
        "places", lambda position: parsing.cell_text(get(cells, position))
    )
    return when(array_size(cells) == col("header_fields"), values)


def parse_day_files(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse all non-header CSV records according to `schema` and add a `problem` column.

    `problem` is null for accepted records, 'bad_shape' for invalid quoting or a field count that
    differs from the header's, and 'bad_id' if there is no integer id. Any other empty, missing or
    malformed value becomes null.
    """
    csv_records = _filter_csv_files(records)
    data_records = csv_records.filter(col("record_no") != 0)
    aligned = join_measured_lookup(
        data_records, _get_file_layouts(csv_records, schema.names), FILE_KEY, "left"
    ).withColumn(
        "texts",
        with_pushdown_barrier(
            let(parsing.split_csv(col("csv_text")), _align_cells_to_schema)
        ),
    )
    raw_values = col("texts")

    def parse_field(index: int, field: StructField) -> Column:
        parser = _PARSERS.get(field.dataType)
        return (parser(raw_values[index]) if parser else raw_values[index]).alias(
            field.name
        )

    parsed_values = [parse_field(index, field) for index, field in enumerate(schema)]
    id_value = parsed_values[schema.names.index("id")]
    extra_fields = map_from_arrays(
        "extras", F.slice(raw_values, len(schema) + 1, size("extras"))
    )
    return aligned.select(
        *FILE_KEY,
        "record_no",
        "csv_text",
        *parsed_values,
        when(size("extras") > 0, to_json(extra_fields)).alias("extra_fields"),
        when(raw_values.isNull(), BAD_SHAPE)
        .when(id_value.isNull(), BAD_ID)
        .alias("problem"),
    )


def parse_stream_files(
    records: DataFrame, cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    """Parse ended streams with `parse_day_files`, using the folder name as the `cohort`."""
    parsed = parse_day_files(records.filter(col("folder").isin(*cohorts)), ENDED_STREAM)
    return parsed.withColumn("cohort", col("folder")).drop("extra_fields")


def parse_video_files(records: DataFrame) -> DataFrame:
    """Parse video snapshots with `parse_day_files`, keeping undeclared fields in `extra_fields`."""
    return parse_day_files(records.filter(col("folder") == VIDEO_FOLDER), FULL_VIDEO)


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNull()).drop("problem", "csv_text", "folder")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with the columns needed to locate and fix them."""
    rejected = parsed.filter(col("problem").isNotNull())
    return rejected.select(*FILE_KEY, "record_no", "problem", "csv_text")


def read_daily_csv(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read a folder's files with `parse_day_files`, adding each record's starting `line_no`."""
    parsed = parse_day_files(
        materialize(read_csv_records(spark, [folder])), SCHEMAS_BY_KIND[kind]
    )
    return parsed.withColumn("line_no", col("record_no") + 1).drop("record_no")


def audit_day_files(records: DataFrame) -> DataFrame:
    """Count the header fields, invalid records and duplicate ids (`surplus`) of each CSV file."""
    problem = col("problem")
    row_count = col("count")
    counts = (
        parse_day_files(records, struct(id=LONG))
        .groupBy(*FILE_KEY, "problem", "id")
        .count()
        .groupBy(*FILE_KEY)
        .agg(
            total(row_count).alias("records"),
            total(when(problem == BAD_SHAPE, row_count)).alias("bad_shape"),
            total(when(problem == BAD_ID, row_count)).alias("bad_id"),
            total(when(problem.isNull(), row_count - 1)).alias("surplus"),
        )
    )
    headers = _get_file_layouts(_filter_csv_files(records), ["id"]).select(
        *FILE_KEY, "header_fields"
    )
    return headers.join(counts, FILE_KEY, "full").fillna(
        0, counts.columns[len(FILE_KEY) :]
    )
