"""Strict parsers for string columns. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    forall,
    from_json,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_add,
    try_multiply,
    unhex,
    when,
)

from airtally.functions.binding import let
from airtally.functions.times import HOUR_S, MINUTE_S

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_DURATION_PATTERN = r"\A(?=\d)(?:\d++h)?(?:\d++m)?(?:\d++s)?\z"

# Possessive quantifiers make Java match iteratively, so a long value cannot cause a stack
# overflow.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_HEX_DIGIT_PATTERN = "[0-9a-fA-F]"
_ESCAPE_PATTERN = rf"""\\(?:[\\/'"bfnrt]|x{_HEX_DIGIT_PATTERN}{{2}}|u{_HEX_DIGIT_PATTERN}{{4}}|U00(?:0{_HEX_DIGIT_PATTERN}|10){_HEX_DIGIT_PATTERN}{{4}})"""
_STRING_PATTERN = (
    rf"""(?:'(?:[^'\\]++|{_ESCAPE_PATTERN})*+'|"(?:[^"\\]++|{_ESCAPE_PATTERN})*+")"""
)
_LIST_PATTERN = rf"\A\[ *+(?:{_STRING_PATTERN}(?: *+, *+{_STRING_PATTERN})*+)? *+\]\z"


def parse_integer(text: Column) -> Column:
    """Parse a string of digits as a bigint, returning null on overflow."""
    return when(text.rlike(r"\A\d+\z"), text.try_cast("long"))


def parse_csv_integer(text: Column) -> Column:
    """Parse an integer with an optional '.0' suffix, as written for columns containing nulls."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(r"\A\d+(?:\.0)?\z"), digits.try_cast("long"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp like 2024-01-31T10:00:00Z."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_boolean(text: Column) -> Column:
    return when(text == "True", True).when(text == "False", False)


def parse_duration(text: Column) -> Column:
    """Parse a duration like 3h8m33s into seconds. Up to two of the units may be omitted."""
    total, remaining = lit(0), text
    for unit, seconds in (("h", HOUR_S), ("m", MINUTE_S), ("s", 1)):
        amount = when(
            text.contains(unit), substring_index(remaining, unit, 1).try_cast("long")
        )
        total = try_add(total, try_multiply(amount.otherwise(0), lit(seconds)))
        remaining = substring_index(remaining, unit, -1)
    return when(text.rlike(_DURATION_PATTERN), total)


def parse_list(text: Column) -> Column:
    r"""Parse a list of quoted strings with backslash escapes, like ['a', "l'b", 'c\xa0'].

    Spark's JSON parser accepts single and double quotes, so only non-JSON escapes are rewritten.
    Escaped backslashes are replaced first, so every remaining backslash starts an escape sequence.
    """
    json_text = text
    for escape, json_escape in (
        (r"\\", r"\u005c"),
        (r"\x", r"\u00"),
        (r"\U0000", r"\u"),
    ):
        json_text = replace(json_text, lit(escape), lit(json_escape))
    json_text = when(
        text.contains(r"\U"), _decode_long_unicode_escapes(json_text)
    ).otherwise(json_text)
    options = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
    return when(
        text.rlike(_LIST_PATTERN), from_json(json_text, "array<string>", options)
    )


def _decode_long_unicode_escapes(text: Column) -> Column:
    r"""Replace each \U escape of eight hex digits with the character it encodes."""

    def decode_part(part: Column, index: Column) -> Column:
        character = decode(unhex(left(part, lit(8))), "UTF-32")
        return when(index == 0, part).otherwise(concat(character, substr(part, lit(9))))

    return array_join(transform(split(text, r"\\U"), decode_part), "")


def parse_segments(text: Column) -> Column:
    """Parse a JSON array of objects that must all have an integer `offset` and `duration`.

    Both single and double quotes are accepted.
    """

    def cast_segment(segment: Column) -> Column:
        field_names = ("offset", "duration")
        return struct(
            *(parse_integer(segment[name]).alias(name) for name in field_names)
        )

    def null_if_invalid(segments: Column) -> Column:
        all_valid = forall(
            segments, lambda s: s["offset"].isNotNull() & s["duration"].isNotNull()
        )
        return when(all_valid, segments)

    array_text = when(text.rlike(r"(?s)\A\[.*\]\z"), text)
    parsed = from_json(array_text, "array<struct<offset:string,duration:string>>")
    return let(transform(parsed, cast_segment), null_if_invalid)


def split_csv(record: Column) -> Column:
    """Split a CSV record into cells, keeping their quotes. Returns null for malformed quoting.

    `from_csv` is unsuitable because it tolerates malformed quotes and hides the cell count.
    """
    matched_cells = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )

    def null_if_partial_match(cells: Column) -> Column:
        return when(octet_length(array_join(cells, ",")) == octet_length(record), cells)

    return let(matched_cells, null_if_partial_match)


def cell_text(cell: Column) -> Column:
    """Unquote a cell from `split_csv` and unescape doubled quotes. Empty cells become null."""
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
