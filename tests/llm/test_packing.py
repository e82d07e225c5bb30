import zlib
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from airtally.llm import packing, queries
from airtally.llm.batches import lengths_to_offsets
from airtally.llm.packing import (
    Bm25,
    InvertedIndex,
    RetrievalPacker,
    assemble_sequences,
)
from tests.llm.samples import (
    load_reference_tokenizer,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ENCODED_SCHEMA = "doc_id long, ids binary"


def assert_valid_packing(pieces: list, texts: list[tuple]) -> list[int]:
    """Assert that each token is packed exactly once with no gaps; return the sequence lengths."""
    reference = load_reference_tokenizer("word_bpe_49k.json")
    token_ids = {
        doc_id: [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    coverage = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        piece_tokens = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert (
            piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4"))
            and piece.length > 0
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        coverage.update((piece.doc_id, piece.start + i) for i in range(piece.length))
    assert coverage == Counter(
        (doc_id, i) for doc_id, _ in texts for i in range(len(token_ids[doc_id]))
    )
    assert max(sequence_lengths.values()) <= 2_048
    return list(sequence_lengths.values())


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_packs_all_sample_tokens_with_minimal_padding(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    lengths = assert_valid_packing(
        queries.packed_pieces(spark, sample_dir).collect(), texts
    )
    assert sum(lengths) > 0.995 * 2_048 * len(lengths)


def test_packs_edge_case_rows(documents):
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 30_000)),
    ]
    assert_valid_packing(
        queries.pack_documents(with_conflicting_columns(documents(*texts))).collect(),
        texts,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, b"")]])
def test_handles_corpus_without_tokens(spark, rows):
    pieces_df = RetrievalPacker(10, end_id=1).pack(
        spark.createDataFrame(rows, ENCODED_SCHEMA)
    )
    assert collect_sorted_rows(pieces_df, "doc_id", "offset", "ids") == [
        (doc_id, doc_id - 1, pack_token_ids([1])) for doc_id, _ in rows
    ]


def test_packs_same_topic_documents_into_one_window(spark):
    rng = np.random.default_rng(0)
    terms_by_doc = [
        rng.integers(0, 6, 10) + 10 * (1 + doc_id % 9) for doc_id in range(36)
    ]
    rows = [
        (doc_id, pack_token_ids([2] * 5 + terms.tolist()))
        for doc_id, terms in enumerate(terms_by_doc)
    ]
    pieces_df = RetrievalPacker(100, end_id=1, window=64).pack(
        spark.createDataFrame(rows, ENCODED_SCHEMA)
    )
    windows = collect_sorted_rows(assemble_sequences(pieces_df), "doc_ids", "ids")
    assert [len({doc_id % 9 for doc_id in doc_ids}) for doc_ids, _ in windows] == [
        1
    ] * 9
    for doc_ids, token_ids in windows:
        assert token_ids == b"".join(
            rows[doc_id][1] + pack_token_ids([1]) for doc_id in doc_ids
        )


def test_duplicate_texts_are_balanced_across_shards_regardless_of_partitioning(spark):
    encoded_df = spark.createDataFrame(
        [(doc_id, pack_token_ids([5, 6, 7])) for doc_id in range(2_000)], ENCODED_SCHEMA
    )
    packer = RetrievalPacker(10, end_id=1, window=16, shard_tokens=1_000)
    pieces = collect_sorted_rows(
        packer.pack(encoded_df), "sequence_id", "offset", "doc_id"
    )
    shard_sizes = Counter(sequence_id >> 32 for sequence_id, _, _ in pieces)
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 320
    assert (
        collect_sorted_rows(
            packer.pack(encoded_df.repartition(3)), "sequence_id", "offset", "doc_id"
        )
        == pieces
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_identical_rows_exceeding_shard_size_are_balanced_across_shards(spark, doc_id):
    encoded_df = spark.createDataFrame(
        [(doc_id, pack_token_ids([5, 6, 7]))] * 2_000, ENCODED_SCHEMA
    )
    packer = RetrievalPacker(10, end_id=1, window=16, shard_tokens=1_000)
    shard_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_sorted_rows(
            packer.pack(encoded_df), "sequence_id"
        )
    )
    assert shard_sizes.total() == 2_000
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 320


@pytest.mark.parametrize("common_share", [0, 0.6, 1])
def test_inverted_index_scores_match_bm25_formula(monkeypatch, common_share):
    monkeypatch.setattr(packing, "COMMON_SHARE", common_share)
    docs = [[0, 0, 1, 3], [1, 3], [], [0, 3, 3, 3, 2]]
    doc_freqs = [sum(term in doc for doc in docs) for term in range(4)]
    idf = [log(1 + (4.5 - count) / (count + 0.5)) for count in doc_freqs]
    ids = np.array(sum(docs, []), np.uint16)
    offsets = lengths_to_offsets([len(doc) for doc in docs])
    index = InvertedIndex(Bm25(np.array(idf), 11 / 4), ids, offsets)

    def compute_bm25_weight(term: int, doc: list[int]) -> float:
        return (
            idf[term]
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 0.3 + 0.9 * len(doc) / 2.75)
        )

    expected = [
        sum(compute_bm25_weight(term, doc) for term in set(docs[0])) for doc in docs
    ]
    assert index.scores(0) == pytest.approx(expected)
