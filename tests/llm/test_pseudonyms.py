"""All addresses and numbers in these tests are synthetic or published test values."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from airtally.llm import queries
from airtally.llm.feistel import FeistelCipher
from airtally.llm.pseudonyms import pseudonymise, pseudonymise_documents
from tests.llm.samples import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows

KEY = "a key made up for the tests"
PII_SAMPLES_BY_TYPE = {
    "email": ["Ann.Lee+7@mail.example.com", "zoé_1@example.org"],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "card": [
        "4111111111111111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "1234567890123456",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "665-01-0001"],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+33 6 12 34 56 78"],
    "ipv4": ["192.0.2.255", "9.10.99.100"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099/12/31"],
}
PII_VALUES = [value for values in PII_SAMPLES_BY_TYPE.values() for value in values]
NON_PII_VALUES = [
    *[
        "Version 2.0.",
        "1.2.3.4.5",
        "256.1.1.1",
        "2023-02-29",
        "2024-13-01",
        "666-12-3456",
        "+1 2",
    ],
    *[
        "1234567890123",
        "GB83WEST12345698765432",
        "a4111111111111111",
        "3.1415926535897932",
        "a@b",
    ],
]


@pytest.fixture(scope="module")
def rewrite(spark):
    def pseudonymise_texts(
        texts: list[str], key: str = KEY, inverse: bool = False
    ) -> dict:
        df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(
            1
        )
        return dict(
            df.select("text", pseudonymise(col("text"), key, inverse)).collect()
        )

    return pseudonymise_texts


@pytest.fixture(scope="module")
def pseudonyms(rewrite) -> dict:
    return rewrite(PII_VALUES + NON_PII_VALUES)


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def luhn_checksum(number: str) -> int:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
    )


def test_feistel_cipher_permutes_entire_domain(spark):
    digits = array(col("id") % 3, col("id") % 7, col("id") % 10)
    permuted_df = spark.range(210).select(
        digits, FeistelCipher(KEY).digits(digits, lit([3, 7, 10]), "t")
    )
    before, after = zip(*permuted_df.collect())
    assert sorted(after) == sorted(before) and sum(map(list.__eq__, before, after)) < 6


def test_replaces_only_pii_and_preserves_format(pseudonyms):
    for pii_type, values in PII_SAMPLES_BY_TYPE.items():
        for value in values:
            pseudonym, detected_types = pseudonyms[value]
            assert (
                pseudonym != value
                and shape(pseudonym) == shape(value)
                and detected_types == [pii_type]
            )
    assert [tuple(pseudonyms[text]) for text in NON_PII_VALUES] == [
        (text, []) for text in NON_PII_VALUES
    ]


def test_pseudonyms_preserve_luhn_and_iban_checksums(pseudonyms):
    for card in PII_SAMPLES_BY_TYPE["card"]:
        assert luhn_checksum(pseudonyms[card].text) == luhn_checksum(card)
    for iban in (
        pseudonyms[value].text.replace(" ", "") for value in PII_SAMPLES_BY_TYPE["iban"]
    ):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    mapping = {value: row.text for value, row in pseudonyms.items()}
    assert (
        mapping["4111-1111-1111-1111"].replace("-", "") == mapping["4111111111111111"]
    )
    assert re.sub(r"\D", "", mapping["+1 (017) 555-7713"]) == "1" + mapping[
        "017-555-7713"
    ].replace("-", "")
    expected_date = date.fromisoformat(mapping["2024-02-29"])
    assert datetime.strptime(mapping["02/29/2024"], "%m/%d/%Y").date() == expected_date
    assert datetime.strptime(mapping["29.02.2024"], "%d.%m.%Y").date() == expected_date


def test_reversible_only_with_correct_key(rewrite, pseudonyms):
    encrypted = [pseudonyms[value].text for value in PII_VALUES]
    decrypted = rewrite(encrypted, inverse=True)
    wrong_key_result = rewrite(encrypted, "another key", inverse=True)
    assert [decrypted[text].text for text in encrypted] == PII_VALUES
    assert not {wrong_key_result[text].text for text in encrypted} & set(PII_VALUES)


def test_detects_adjacent_pii_values(rewrite, pseudonyms):
    pairs = {f"({a} {b}).": (a, b) for a in PII_VALUES for b in PII_VALUES}
    for text, row in rewrite(list(pairs)).items():
        assert row.text == "({} {}).".format(
            *(pseudonyms[value].text for value in pairs[text])
        )


def test_handles_edge_case_rows(documents, pseudonyms):
    long_text = f"{generate_text(1, 40_000)} {'x' * 50_000} {'7' * 50_000} 🙂 "
    value = PII_VALUES[0]
    rows = [
        (None, value),
        (1, None),
        (2, ""),
        (3, long_text + value),
        (3, long_text + value),
    ]
    docs_df = with_conflicting_columns(documents(*rows))
    result_df = pseudonymise_documents(docs_df, KEY)
    assert result_df.columns == docs_df.columns
    expected = [
        (doc_id, text and text.replace(value, pseudonyms[value].text))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected
    assert pseudonymise_documents(documents(), KEY).collect() == []


def test_query_replaces_all_sample_pii_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    result_df = queries.pseudonymised_texts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(result_df))
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    for doc_id, output_text, n_replaced in collect_sorted_rows(
        result_df, "doc_id", "text", "n_replaced"
    ):
        values = pii_pattern.findall(texts[doc_id])
        assert n_replaced == len(values) and not any(
            value in output_text for value in values
        )
        assert pii_pattern.sub("", output_text) == pii_pattern.sub("", texts[doc_id])
