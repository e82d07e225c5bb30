"""Replace PII with format-preserving pseudonyms, using only built-in Spark expressions.

A regex finds candidates, each PII kind validates its matches, and a keyed Feistel permutation maps
each value to another valid value of that kind. Equal values therefore get equal pseudonyms across
documents and runs, distinct values never collide, and no lookup table is built or shuffled. The
permutation ignores separators and case, so a card number or date stays linkable across formats.

| Kind | Valid if | Preserved |
| --- | --- | --- |
| `email` | it matches the pattern | punctuation, non-ASCII letters, the top-level domain |
| `iban` | it passes the mod 97 check | the country code; check digits are recomputed |
| `card` | it passes the Luhn check, or has 16 digits | the Luhn checksum |
| `ssn` | its area, group and serial can be issued | |
| `phone` | it has 8 to 15 digits | |
| `ipv4` | all four octets are below 256 | the width of each octet |
| `date` | it is a calendar date from 1900 to 2099 | |

Text length and all other content are preserved. Null and empty texts are returned unchanged, and
long texts are not truncated. Rows are processed independently, so null ids and duplicate rows pass
through, and an empty table gives an empty result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from airtally.functions.binding import let
from airtally.llm.feistel import FeistelCipher

MIN_DATE = date(1900, 1, 1)
# 1900 to 2099 spans 73,049 = 17 * 4,297 days, so a date is exactly two mixed-radix digits.
DAY_RADICES = (17, 4_297)
# Supported date formats: year first, US with slashes, European with dots.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")
# Minimum value and number of values for one-, two- and three-digit octets.
OCTET_FIRSTS = [0, 10, 100]
OCTET_COUNTS = [10, 90, 156]
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    plaintext = regexp_replace(value, r"\.[^.]*$|[^A-Za-z0-9]", "")
    return _fill_template(value, "[A-Za-z0-9]", cipher.characters(plaintext, "email"))


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = substring(value, 1, 2)
    account = substring(replace(value, lit(" ")), 5, 99)

    def format_iban(new_account: Column) -> Column:
        check_digits = format_string(
            "%02d", 98 - _mod_97(concat(new_account, country, lit("00")))
        )
        return _fill_template(value, "[^ ]", concat(country, check_digits, new_account))

    expected_check_digits = 98 - _mod_97(concat(account, country, lit("00")))
    is_valid = substring(value, 3, 2).cast("int") == expected_check_digits
    return when(is_valid, let(cipher.characters(account, "iban"), format_iban))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    digits = _extract_digits(value)

    def format_card(new_payload: Column) -> Column:
        check_digit = pmod(
            _luhn_checksum(digits) - _luhn_checksum(concat(new_payload, lit("0"))),
            lit(10),
        )
        return _fill_template(value, r"\d", concat(new_payload, check_digit))

    is_valid = (length(digits) == 16) | (_luhn_checksum(digits) == 0)
    payload = left(digits, length(digits) - 1)
    return when(is_valid, let(cipher.characters(payload, "card"), format_card))


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Map an SSN to a valid one: area 001 to 899 except 666, with non-zero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    radix_digits = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    return let(
        cipher.digits(radix_digits, lit([898, 99, 9_999]), "ssn"),
        lambda permuted: format_string(
            "%03d-%02d-%04d",
            permuted[0] + when(permuted[0] >= 665, 2).otherwise(1),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Preserve +1 or a delimited country code, so a number stays linkable with or without it."""
    country_code = regexp_extract(value, r"^\+1|^\+\d{2,3}(?=\D)", 0)
    number = substr(value, length(country_code) + 1)
    new_number = _fill_template(
        number, r"\d", cipher.characters(_extract_digits(number), "phone")
    )
    return when(
        length(_extract_digits(value)).between(8, 15), concat(country_code, new_number)
    )


def _pseudonymise_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    octets = split(value, r"\.")
    minimums = transform(octets, lambda octet: lit(OCTET_FIRSTS)[length(octet) - 1])
    radices = transform(octets, lambda octet: lit(OCTET_COUNTS)[length(octet) - 1])
    radix_digits = zip_with(
        octets, minimums, lambda octet, minimum: octet.cast("int") - minimum
    )
    new_octets = zip_with(
        cipher.digits(radix_digits, radices, "ipv4"),
        minimums,
        lambda x, minimum: x + minimum,
    )
    return array_join(new_octets.cast("array<string>"), ".")


def _make_date_pseudonymiser(
    date_format: str,
) -> Callable[[Column, FeistelCipher], Column]:
    def pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
        fields = (
            substring(value, date_format.index(f) + 1, len(f))
            for f in ("yyyy", "MM", "dd")
        )
        day_offset = datediff(concat_ws("-", *fields).try_cast("date"), lit(MIN_DATE))
        radix_digits = array(
            floor(day_offset / DAY_RADICES[1]), day_offset % DAY_RADICES[1]
        )
        permuted = cipher.digits(radix_digits, lit(list(DAY_RADICES)), "date")
        new_day_offset = let(
            permuted, lambda digits: digits[0] * DAY_RADICES[1] + digits[1]
        )
        new_date = date_add(lit(MIN_DATE), new_day_offset.cast("int")).cast(
            "timestamp_ntz"
        )
        return when(day_offset.isNotNull(), F.date_format(new_date, date_format))

    return pseudonymise_date


def _build_date_pattern(date_format: str) -> str:
    pattern = (
        date_format.replace(".", r"\.").replace("dd", r"\d\d").replace("MM", r"\d\d")
    )
    return pattern.replace("yyyy", r"(?:19|20)\d\d")


@dataclass(frozen=True)
class PiiFormat:
    """The regex and pseudonymiser for one PII format. `rewrite` returns null for invalid values."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _build_number_pattern(formats: Sequence[PiiFormat]) -> str:
    """Build a regex for any of `formats`, except within a word, decimal or version number.

    A match may be followed by an ISO 8601 time.
    """
    alternatives = "|".join(fmt.pattern for fmt in formats)
    return rf"(?<!\w)(?<!\d\.)(?:{alternatives})(?:(?=T\d\d:)|(?![\w@]|\.\d))"


EMAIL_FORMAT = PiiFormat(
    "email",
    r"[\p{L}\d._%+-]++@(?:[A-Za-z0-9-]++\.){1,16}[A-Za-z]{2,}",
    _pseudonymise_email,
)
NUMBER_FORMATS = (
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
        _pseudonymise_phone,
    ),
    PiiFormat(
        "ipv4", rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}", _pseudonymise_ipv4
    ),
    *(
        PiiFormat(
            "date",
            _build_date_pattern(date_format),
            _make_date_pseudonymiser(date_format),
        )
        for date_format in DATE_FORMATS
    ),
)
# International numbers vary in length, so the match must stop where another number begins.
PHONE_SEGMENT_PATTERN = r"[ .-]?(?:\(\d{1,4}\)|\d)"
INTERNATIONAL_PHONE_FORMAT = PiiFormat(
    "phone",
    rf"\+\d(?:{PHONE_SEGMENT_PATTERN}){{6}}(?:(?! {_build_number_pattern(NUMBER_FORMATS)}){PHONE_SEGMENT_PATTERN}){{0,8}}",
    _pseudonymise_phone,
)
PII_FORMATS = (EMAIL_FORMAT, *NUMBER_FORMATS, INTERNATIONAL_PHONE_FORMAT)
PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))
CANDIDATE_PATTERN = rf"(?<![\p{{L}}\d._%+-]){EMAIL_FORMAT.pattern}|(?=[\d(+A-Z]){_build_number_pattern(PII_FORMATS[1:])}"


def pseudonymise(text: Column, key: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymised `text` and the `kinds` of the replaced values, in order.

    With `inverse`, the same key restores the original text. The key's hash is embedded in the
    query plan, so protect plans and event logs as you would the key.
    """
    cipher = FeistelCipher(key, inverse)

    def build_replacement(value: Column) -> Column:
        """Return the kind and pseudonym from the first format that fully matches `value`."""
        branches = [
            when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                struct(
                    lit(fmt.kind).alias("kind"), fmt.rewrite(value, cipher).alias("new")
                ),
            )
            for fmt in PII_FORMATS
        ]
        return coalesce(*branches)

    def replace_candidates(candidates: Column) -> Column:
        def build_result(replacements: Column) -> Column:
            kinds = F.filter(replacements, lambda x: x["new"].isNotNull())["kind"]
            new_text = _replace_matches(
                text, CANDIDATE_PATTERN, candidates, replacements["new"]
            )
            return struct(new_text.alias("text"), kinds.alias("kinds"))

        return let(transform(candidates, build_replacement), build_result)

    pseudonymised = let(_matches(text, CANDIDATE_PATTERN), replace_candidates)
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return when(text.rlike("[0-9@]"), pseudonymised).otherwise(unchanged)


def pseudonymise_documents(docs_df: DataFrame, key: str) -> DataFrame:
    """Pseudonymise the `text` column, leaving all other columns unchanged."""
    return docs_df.withColumn("text", pseudonymise(col("text"), key)["text"])


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(
    text: Column, pattern: str, matches: Column, replacements: Column
) -> Column:
    """Replace the `matches` of `pattern` in `text`, keeping those whose replacement is null."""
    coalesced = zip_with(
        replacements, matches, lambda value, match: coalesce(value, match)
    )
    segments = zip_with(
        split(text, pattern), coalesced, lambda prefix, x: concat_ws("", prefix, x)
    )
    return array_join(segments, "")


def _fill_template(template: Column, char_class: str, characters: Column) -> Column:
    """Substitute `characters`, in order, for the first matches of `char_class` in `template`."""
    return _replace_matches(
        template, char_class, _matches(template, char_class), _matches(characters, ".")
    )


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid number."""
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    doubled_lookup = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reversed_digits, lambda x, i: when(i % 2 == 1, doubled_lookup[x]).otherwise(x)
    )
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10)


def _mod_97(text: Column) -> Column:
    """Return `text` as a number modulo 97, with A to Z expanded to 10 to 35."""
    values = transform(
        split(text, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(
        values, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )
