"""Edge-case tests for column expressions. The malformed values are synthetic."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql.functions import col, transform

from airtally.functions import formatting, parsing, times
from tests.support import collect_sorted_rows


def assert_maps_cases(spark, function, cases: dict, input_type="string"):
    """Assert that `function` maps each key of `cases` to its expected value."""
    df = spark.createDataFrame(
        list(enumerate(cases)), f"number int, value {input_type}"
    )
    results = [
        result
        for _, result in collect_sorted_rows(
            df.select("number", function(col("value")))
        )
    ]
    assert dict(zip(cases, results)) == cases


def utc_datetime(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_integer_parsers_require_ascii_digits_within_bigint_range(spark):
    common_cases = {"0": 0, "007": 7, str(2**63 - 1): 2**63 - 1}
    common_cases |= dict.fromkeys(
        [None, "", "-1", "+1", " 1", "1\n", "1.5", "1.00", "1e3", "٣", str(2**63)]
    )
    assert_maps_cases(spark, parsing.parse_integer, common_cases | {"27471.0": None})
    assert_maps_cases(
        spark,
        parsing.parse_csv_integer,
        common_cases | {"27471.0": 27471, f"{2**53 + 1}.0": 2**53 + 1},
    )


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    malformed = [
        "2023-02-29T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01 10:00:00",
        "2024-01-01",
    ]
    cases = {
        "2024-02-29T23:59:59Z": utc_datetime(2024, 2, 29, 23, 59, 59)
    } | dict.fromkeys(malformed)
    assert_maps_cases(spark, parsing.parse_timestamp, cases)


def test_parse_duration_accepts_one_to_three_units_in_order(spark):
    cases = {
        "3h8m33s": 11313,
        "2h": 7200,
        "1h5s": 3605,
        "90m": 5400,
        "0s": 0,
        "007s": 7,
    }
    malformed = [None, "", "h", "12", "1h2", "1s1m", "1h1h", "-5m", "1H", "1h ", "1h\n"]
    malformed += ["9" * 18 + "h", "1h" + "9" * 20 + "s"]
    assert_maps_cases(spark, parsing.parse_duration, cases | dict.fromkeys(malformed))


def test_parse_list_round_trips_python_repr(spark):
    rng = random.Random(3)
    alphabet = [*"aé'\"\\xUu0]\n\xa0\u200d🌙\U000e0067", ", "]
    tag_lists = [
        [
            "".join(rng.choices(alphabet, k=rng.randint(0, 6)))
            for _ in range(rng.randint(0, 4))
        ]
        for _ in range(400)
    ]
    tag_lists.append(["long " * 50_000] + ["many"] * 20_000)
    malformed = [None, "", "[", "['a'", "['a',]", "['a', None]", "[1]", "['a'] x"]
    malformed += [r"['\x4']", r"['\U00110000']"]
    assert_maps_cases(
        spark,
        parsing.parse_list,
        {repr(tags): tags for tags in tag_lists} | dict.fromkeys(malformed),
    )


def test_split_csv_enforces_strict_quoting(spark):
    cases = {
        "": [None],
        'a, b ,,""': ["a", " b ", None, None],
        '"a,b","say ""hi""","two\nlines"': ["a,b", 'say "hi"', "two\nlines"],
        'end\\,"end\\",""""': ["end\\", "end\\", '"'],
        '"' + 'x""' * 100_000 + '"': ['x"' * 100_000],
    }
    cases |= dict.fromkeys(['"', 'a,"b', '"a"b', 'a"b', 'a, "b"'])
    assert_maps_cases(
        spark, lambda text: transform(parsing.split_csv(text), parsing.cell_text), cases
    )


def test_datetime_functions_use_utc(spark):
    sunday_night = utc_datetime(2024, 3, 10, 23, 59, 59, 999_999)
    before_epoch = utc_datetime(1969, 12, 31, 23, 59, 59, 5)
    # This wall-clock time falls in a DST gap in the session time zone.
    in_dst_gap = utc_datetime(2024, 3, 10, 2, 30)
    for function, expected in [
        (times.utc_date, [date(2024, 3, 10), date(1969, 12, 31), date(2024, 3, 10)]),
        (times.utc_week, [date(2024, 3, 4), date(1969, 12, 29), date(2024, 3, 4)]),
        (
            times.utc_hour,
            [
                utc_datetime(2024, 3, 10, 23),
                utc_datetime(1969, 12, 31, 23),
                utc_datetime(2024, 3, 10, 2),
            ],
        ),
        (
            formatting.format_timestamp,
            ["2024-03-10T23:59:59Z", "1969-12-31T23:59:59Z", "2024-03-10T02:30:00Z"],
        ),
    ]:
        assert_maps_cases(
            spark,
            function,
            dict(zip([sunday_night, before_epoch, in_dst_gap], expected)),
            "timestamp",
        )


def test_format_percent_rounds_half_to_even(spark):
    def expected_percent(numerator, denominator):
        return f"{(Decimal(100 * numerator) / denominator).quantize(Decimal('0.01'), ROUND_HALF_EVEN)}%"

    cases = {
        (count, total): expected_percent(count, total)
        for total in (3, 32, 20_000)
        for count in range(4)
    }
    cases |= {(0, 0): None, (10**12 - 1, 10**12): "100.00%"}
    assert_maps_cases(
        spark,
        lambda pair: formatting.format_percent(pair[0], pair[1]),
        cases,
        "array<bigint>",
    )
