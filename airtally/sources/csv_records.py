"""Read CSV files of any size into a DataFrame of raw records, tolerating malformed lines.

A record is one or more complete lines with the same field count as the header. If no valid record
starts at a line, only that line is treated as malformed and parsing resumes at the next one, so a
malformed line never causes a valid record to be lost.

This rule looks sequential, and Spark's CSV reader does read each multiline file in a single task.
However, only a line with an odd number of quotes can open or close a multiline field. Such lines
divide a file into *segments* (the `stretch` column), and the only multiline record that can start
in a segment is the entire segment plus the first line of the next. Files are therefore split like
plain text, a one-row summary per split provides the line and segment offsets, and each segment is
validated with an aggregation. Lines are collected only once they are known to form one record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    inline,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    stack,
    struct,
    url_decode,
    when,
)

from airtally.functions.parsing import split_csv
from airtally.workspace import materialize

_SPLIT_KEY = ["path", "split"]
_SEGMENT_KEY = ["path", "stretch"]


def read_csv_records(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read files ending in 'csv' directly under `folders`, using the `day_file_records` schema.

    `record_no` is the zero-based number of the record's first line. A malformed line is returned
    as a record that does not match its header. Carriage returns are preserved, except at the end
    of a record in a file whose header also ends in one.
    """
    lines = materialize(_read_numbered_lines(spark, folders))
    line_no = col("line_no")
    record_lines = lines.join(
        _find_multiline_records(lines), [*_SEGMENT_KEY, "opens"], "left"
    )
    record_lines = record_lines.withColumn("record_no", coalesce("record_no", line_no))
    sorted_lines = sort_array(collect_list(struct(line_no, "value")))
    records = record_lines.groupBy("path", "record_no", "crlf").agg(
        _strip_line_ending(array_join(sorted_lines["value"], "\n")).alias("csv_text")
    )
    path_parts = split(url_decode(replace("path", lit("+"), lit("%2B"))), "/")
    return records.filter((col("csv_text") != "") | (col("record_no") == 0)).select(
        element_at(path_parts, -1).alias("file_name"),
        element_at(path_parts, -2).alias("folder"),
        "record_no",
        "csv_text",
    )


def _read_numbered_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read each line with its line number and segment number (`stretch`).

    `opens` flags the first line of a segment, and `width` is the field count of the file's header.
    """
    line = col("value")
    opens_segment = col("opens")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("serial")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    is_header = (col("split") == 0) & (col("place") == 0)
    lines = (
        spark.read.text(list(folders), lineSep="\n", pathGlobFilter="*csv")
        .select(
            line,
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
        )
        .withColumn("place", row_number().over(split_window) - 1)
        .withColumn("opens", (quote_count % 2 == 1) & ~is_header)
    )
    split_summaries = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        count_if(opens_segment).alias("stretches"),
        F.max(when(is_header, line)).alias("header"),
    )
    file_window = Window.partitionBy("path").orderBy("split")
    header = F.first("header").over(file_window)
    split_offsets = split_summaries.select(
        *_SPLIT_KEY,
        (F.sum("lines").over(file_window) - col("lines")).alias("lines_before"),
        (F.sum("stretches").over(file_window) - col("stretches")).alias(
            "stretches_before"
        ),
        header.endswith("\r").alias("crlf"),
        array_size(split_csv(regexp_replace(header, r"\r\z", ""))).alias("width"),
    )
    return lines.join(split_offsets, _SPLIT_KEY).select(
        *("path", "value", "opens", "crlf", "width"),
        (col("lines_before") + col("place")).alias("line_no"),
        (col("stretches_before") + count_if(opens_segment).over(split_window)).alias(
            "stretch"
        ),
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `record_no` for lines of multiline records, keyed by segment and `opens`."""
    segment = col("stretch")
    line = col("value")
    quote = lit('"')

    def build_fragment(
        segment_no: Column, closes_record: bool, *text_parts: Column
    ) -> Column:
        """Describe a line as a record fragment, with its unquoted comma count (null if invalid)."""
        comma_count = array_size(split_csv(concat(*text_parts))) - 1
        return struct(
            segment_no.alias("stretch"),
            lit(closes_record).alias("closes"),
            comma_count.alias("commas"),
        )

    first = build_fragment(segment, False, line, quote)
    middle = build_fragment(segment, False, quote, line, quote)
    last = build_fragment(segment - 1, True, quote, _strip_line_ending(line))
    fragments = when(col("opens"), array(first, last)).when(segment > 0, array(middle))
    matches_header = F.sum("commas") + 1 == col("width")
    valid_segments = materialize(
        lines.select("path", "width", "line_no", inline(fragments))
        .filter(segment > 0)
        .groupBy(*_SEGMENT_KEY, "width")
        .agg(
            (bool_and(isnotnull("commas")) & bool_or("closes") & matches_header).alias(
                "sound"
            ),
            F.min("line_no").alias("record_no"),
        )
        .filter("sound")
    )
    line_keys = [segment, lit(True), segment, lit(False), segment + 1, lit(True)]
    return valid_segments.join(
        _find_overlapping_segments(valid_segments), _SEGMENT_KEY, "left_anti"
    ).select("path", "record_no", stack(lit(3), *line_keys).alias("stretch", "opens"))


def _find_overlapping_segments(valid_segments: DataFrame) -> DataFrame:
    """Return the rare valid segments whose first line already ends the previous record."""
    segment = col("stretch")
    file_window = Window.partitionBy("path").orderBy("stretch")
    successors = valid_segments.join(
        valid_segments.withColumn("stretch", segment + 1), _SEGMENT_KEY, "left_semi"
    )
    is_run_start = ~lag(segment).over(file_window).eqNullSafe(segment - 1)
    return (
        successors.withColumn("run", when(is_run_start, segment))
        .withColumn("run", F.max("run").over(file_window))
        .filter((segment - col("run")) % 2 == 0)
    )


def _strip_line_ending(text: Column) -> Column:
    return when(col("crlf"), regexp_replace(text, r"\r\z", "")).otherwise(text)
