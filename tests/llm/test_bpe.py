import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import bpe, queries
from airtally.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.samples import (
    load_reference_tokenizer,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\f\x00\x1c\x85\xa0   　aAé×ÿİΣß1².,-!'",
    *["  ", "'s", "'LL", "é", "the", "aaaa", "====", "日本", "🙂"],
    *["<|endoftext|>", "<|startoftext|>"],
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_ENDS])
def both_encoders(request):
    return Vocabulary(get_tokenizer_path(request.param)), load_reference_tokenizer(
        request.param
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(get_tokenizer_path(BYTE_LEVEL))


def assert_same_ids(encoders, batches: list[list[str]]) -> None:
    vocab, reference = encoders
    encoded = bpe.encode_block([pa.array(texts) for texts in batches], vocab, 4)
    for texts, packed in zip(batches, encoded, strict=True):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()
        ] == expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    parts=st.lists(
        st.lists(TEXT_STRATEGY, min_size=1, max_size=5), min_size=1, max_size=3
    )
)
def test_encoding_matches_reference_on_arbitrary_text(both_encoders, parts):
    assert_same_ids(both_encoders, parts)


def test_encoding_matches_reference_on_edge_case_triples_and_long_runs(both_encoders):
    triples = [
        a + b + c
        for a in EDGE_CASE_FRAGMENTS
        for b in EDGE_CASE_FRAGMENTS
        for c in EDGE_CASE_FRAGMENTS
    ]
    runs = [
        unit * count
        for unit in ("a", "ab", "-", "\n", "0", "é")
        for count in (*range(20), 4_097)
    ]
    assert_same_ids(both_encoders, [[""], triples, ["", ""], runs])


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    reference = load_reference_tokenizer(BYTE_LEVEL)
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_edge_case_rows_round_trip(documents, vocabulary, id_bytes):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>"),
        (3, "a<|endoftext|>"),
    ]
    rows += [(4, generate_text(1, 200_000))]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(*rows)), vocabulary, id_bytes
    )
    decoded_rows = collect_sorted_rows(
        bpe.decode(encoded_df, vocabulary, id_bytes), "doc_id", "text", "n_tokens"
    )
    assert [row[:2] for row in decoded_rows] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert [row[2] for row in decoded_rows[:5]] == [2, 0, 0, 2, 2]


def test_decoding_matches_reference_on_truncated_characters_and_unknown_ids(
    spark, vocabulary
):
    reference = load_reference_tokenizer(BYTE_LEVEL)
    ids = [*reference.encode("a🙂").ids[:-1], 2**32 - 1, 50_256]
    encoded_df = spark.createDataFrame(
        [(None,), (np.array(ids, "<u4").tobytes(),)], "ids binary"
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert collect_sorted_rows(decoded_df, "text") == [
        ("",),
        (reference.decode(ids, False),),
    ]


def test_empty_input_returns_empty_output(documents, vocabulary):
    assert bpe.decode(bpe.encode(documents(), vocabulary), vocabulary).collect() == []


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(get_tokenizer_path(BYTE_LEVEL).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(tmp_path / "other.json")
