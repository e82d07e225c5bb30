"""Pack documents into training sequences so that each sequence holds related documents.

Based on Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(2024). The terms of a document are its token ids, so the corpus statistics that BM25 needs are
exact, cover all documents, and are no larger than the vocabulary.

1. Each document is assigned a topic: its highest-weighted term. Topics are range-partitioned by
   cumulative token count into equal-sized shards, which spreads a skewed topic over many shards.
2. A task builds a BM25 inverted index of a shard, covering all terms of all its documents.
3. A seed document starts a window, and its full text is the query. Unused documents fill the window
   in descending score order. The one that overflows is split, and its remainder seeds the next
   window, so only a shard's last sequence has any padding.

Every input row is packed, including duplicate rows and null ids; duplicates of one row that would
exceed a shard are distributed like any other documents. A null or empty text yields only the end
token, and a long document spans several sequences. Ties are broken by the smaller id. An empty
table gives an empty result, and columns other than `doc_id` and `ids` are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airtally.llm.batches import (
    BatchIterator,
    limit_arrow_batch_size,
    lengths_to_offsets,
    pack,
    ranges,
    slice_by_weight,
    unpack_binary_column,
)
from airtally.llm.joins import prepare_id_filter
from airtally.workspace import materialize

K1, B = 1.2, 0.75
COMMON_SHARE = 1 / 16
BYTES_AT_ONCE = 2**19
SHARDS_PER_TASK = 128
PIECE = ["start", "length", "doc_tokens", "sequence_id", "offset"]


def count_terms(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's sorted distinct terms, their frequencies, and per-document offsets."""
    sorted_ids = ids.astype(np.uint32)
    for start, stop in pairwise(offsets.tolist()):
        sorted_ids[start:stop].sort()
    is_run_start = np.ones(len(ids) + 1, bool)
    np.not_equal(sorted_ids[1:], sorted_ids[:-1], out=is_run_start[1:-1])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    terms = sorted_ids.take(run_starts[:-1]).astype(ids.dtype)
    return terms, np.diff(run_starts), run_starts.searchsorted(offsets)


@dataclass(frozen=True)
class Bm25:
    """BM25 corpus statistics: each term's `idf` and the mean document length."""

    idf: np.ndarray
    mean_length: float

    def weights(self, ids: np.ndarray, offsets: np.ndarray):
        """Like `count_terms`, but return BM25 term weights instead of frequencies."""
        terms, term_freqs, term_offsets = count_terms(ids, offsets)
        length_norm = (K1 * (1 - B + B * np.diff(offsets) / self.mean_length)).astype(
            np.float32
        )
        term_freqs = term_freqs.astype(np.float32)
        saturated_tf = (
            term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm.repeat(np.diff(term_offsets)))
        )
        return terms, self.idf.take(terms) * saturated_tf, term_offsets

    def topics(self, ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Return each document's highest-weighted term, or 0 for an empty document."""
        terms, weights, term_offsets = self.weights(ids, offsets)
        spans = pairwise(term_offsets.tolist())
        return [
            terms[start + weights[start:stop].argmax()] if stop > start else 0
            for start, stop in spans
        ]


class InvertedIndex:
    """Postings for one shard, mapping each term to its documents and its weight in each.

    Rare terms use sparse posting lists. Common terms use dense rows with a weight for every
    document, which are much faster to sum.
    """

    def __init__(self, bm25: Bm25, ids: np.ndarray, offsets: np.ndarray):
        terms, weights, self._offsets = bm25.weights(ids, offsets)
        self._terms, num_docs = terms, len(offsets) - 1
        doc_indices = np.arange(num_docs, dtype=np.int32).repeat(np.diff(self._offsets))
        doc_freqs = np.bincount(terms, minlength=len(bm25.idf))
        self._is_common = doc_freqs > COMMON_SHARE * num_docs

        common_mask = self._is_common.take(terms)
        self._row_of = self._is_common.cumsum() - 1
        self._rows = np.zeros((self._row_of[-1] + 1, num_docs), np.float32)
        self._rows.put(
            self._row_of.take(terms[common_mask]) * num_docs + doc_indices[common_mask],
            weights[common_mask],
        )

        rare_indices = np.flatnonzero(~common_mask)
        term_order = rare_indices.take(terms.take(rare_indices).argsort(kind="stable"))
        self._listed = doc_indices.take(term_order)
        self._listed_weights = weights.take(term_order)
        self._list_lengths = np.where(self._is_common, 0, doc_freqs)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed's distinct terms as the query."""
        terms = self._terms[self._offsets[seed] : self._offsets[seed + 1]]
        dense_rows = self._rows.take(
            self._row_of.take(terms[self._is_common.take(terms)]), axis=0
        )
        postings = ranges(self._list_starts.take(terms), self._list_lengths.take(terms))
        doc_indices = self._listed.take(postings)
        weights = self._listed_weights.take(postings)
        return dense_rows.sum(axis=0) + np.bincount(
            doc_indices, weights, dense_rows.shape[1]
        )


@dataclass(frozen=True)
class RetrievalPacker:
    """Packs the output of `bpe.encode` into sequences of at most `window` tokens.

    Each document is followed by `end_id`. A shard holds about `shard_tokens` tokens, which bounds
    a task's memory and the cost of a query.
    """

    vocabulary_size: int
    end_id: int
    id_bytes: int = 4
    window: int = 2_048
    shard_tokens: int = 2**20

    def pack(self, encoded_df: DataFrame) -> DataFrame:
        """Return one row per document chunk, with its `ids` as little-endian 32-bit integers.

        A chunk covers `length` tokens from `start`, out of the `doc_tokens` in document `doc_id`,
        and is placed at `offset` in `sequence_id`. Sequence ids are unique but not consecutive.
        """
        ids = coalesce("ids", lit(b"")).alias("ids")
        row_id = monotonically_increasing_id().alias("row")
        docs_df = materialize(
            limit_arrow_batch_size(encoded_df).select("doc_id", ids, row_id)
        )
        bm25 = self._statistics(docs_df)

        def pack_shard(shard: pa.Table) -> pa.Table:
            return self._pack_shard(shard, bm25)

        schema_fields = [
            f"doc_id {docs_df.dtypes[0][1]}",
            *(f"{name} long" for name in PIECE),
            "ids binary",
        ]
        shards = self._with_shard(docs_df, bm25).groupBy("shard")
        return shards.applyInArrow(pack_shard, ", ".join(schema_fields))

    def _unpacked(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_slice in slice_by_weight(
            pc.binary_length(column).to_numpy(), BYTES_AT_ONCE
        ):
            yield unpack_binary_column(column[row_slice], f"<u{self.id_bytes}")

    def _statistics(self, docs_df: DataFrame) -> Bm25:
        size = self.vocabulary_size

        def count_doc_freqs(batches: BatchIterator) -> BatchIterator:
            """Count documents per term, with two extra slots for the document and token totals."""
            counts = np.zeros(size + 2, np.int64)
            for batch in batches:
                for ids, offsets in self._unpacked(batch["ids"]):
                    counts[:size] += np.bincount(
                        count_terms(ids, offsets)[0], minlength=size
                    )
                    counts[size:] += len(offsets) - 1, len(ids)
            yield pa.record_batch(
                {"slot": counts.nonzero()[0], "n": counts[counts > 0]}
            )

        counts = _sum_counts_by_slot(
            docs_df.select("ids").mapInArrow(count_doc_freqs, "slot long, n long"),
            size + 2,
        )
        doc_freqs, (num_docs, num_tokens) = counts[:size], counts[size:]
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return Bm25(idf.astype(np.float32), max(num_tokens, 1) / max(num_docs, 1))

    def _with_shard(self, docs_df: DataFrame, bm25: Bm25) -> DataFrame:
        def get_topics(column: pa.Array) -> np.ndarray:
            return np.array(
                [t for chunk in self._unpacked(column) for t in bm25.topics(*chunk)],
                int,
            )

        def count_tokens_by_topic(batches: BatchIterator) -> BatchIterator:
            for batch in batches:
                token_counts = (
                    pc.binary_length(batch["ids"]).to_numpy() // np.int64(self.id_bytes)
                    + 1
                )
                yield pa.record_batch(
                    {"slot": get_topics(batch["ids"]), "n": token_counts}
                )

        topic_tokens_df = docs_df.select("ids").mapInArrow(
            count_tokens_by_topic, "slot long, n long"
        )
        topic_sizes = _sum_counts_by_slot(topic_tokens_df, self.vocabulary_size)
        topic_offsets = lengths_to_offsets(topic_sizes)

        @arrow_udf("long")
        def assign_shard(ids: pa.Array, salt: pa.Array) -> pa.Array:
            topics = get_topics(ids)
            return pa.array(
                (topic_offsets[topics] + salt.to_numpy() % topic_sizes[topics])
                // self.shard_tokens
            )

        # Shards are equal-sized, so round-robin assignment balances better than hash partitioning.
        min_partitions = int(topic_offsets[-1]) // (self.shard_tokens * SHARDS_PER_TASK)
        num_partitions = max(
            min_partitions,
            int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        shard_id = assign_shard("ids", "draw").cast("int").alias("shard")
        return (
            self._with_draw(docs_df)
            .select("doc_id", "ids", shard_id)
            .repartitionById(num_partitions, "shard")
        )

    def _with_draw(self, docs_df: DataFrame) -> DataFrame:
        """Add a salt column, `draw`, that selects one of the topic's shards for each document.

        The salt is a hash of the row's content, so it is independent of the input partitioning.
        Only duplicates that together exceed a shard are salted by their materialized `row` ids.
        """
        docs_df = docs_df.withColumn("draw", xxhash64("doc_id", "ids"))
        total_tokens = F.sum(length("ids") / self.id_bytes + 1)
        exceeds_shard = ((count("*") > 1) & (total_tokens > self.shard_tokens)).alias(
            "overfills"
        )
        hot_keys_df = (
            docs_df.groupBy(col("draw").alias("hot"))
            .agg(exceeds_shard)
            .filter("overfills")
        )
        flagged_df = docs_df.join(
            prepare_id_filter(hot_keys_df.select("hot")),
            col("draw") == col("hot"),
            "left",
        )
        salt = when(isnull("hot"), col("draw")).otherwise(xxhash64("row"))
        return flagged_df.withColumn("draw", salt)

    def _pack_shard(self, shard: pa.Table, bm25: Bm25) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, offsets = unpack_binary_column(
            shard["ids"].combine_chunks(), f"<u{self.id_bytes}"
        )
        lengths = np.diff(offsets) + 1
        order = self._retrieval_order(
            InvertedIndex(bm25, ids, offsets), lengths.tolist()
        )

        end_token = np.array([self.end_id], "<u4")
        token_stream = np.concatenate(
            [x for d in order for x in (ids[offsets[d] : offsets[d + 1]], end_token)]
        )
        doc_offsets = lengths_to_offsets(lengths[order])
        chunk_offsets = np.union1d(
            doc_offsets, np.arange(0, len(token_stream), self.window)
        )
        doc_positions = doc_offsets.searchsorted(chunk_offsets[:-1], "right") - 1
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(order[doc_positions]),
                "start": chunk_offsets[:-1] - doc_offsets[doc_positions],
                "length": np.diff(chunk_offsets),
                "doc_tokens": lengths[order[doc_positions]],
                "sequence_id": (shard["shard"][0].as_py() << 32)
                + chunk_offsets[:-1] // self.window,
                "offset": chunk_offsets[:-1] % self.window,
                "ids": pack(token_stream, chunk_offsets),
            }
        )

    def _retrieval_order(self, index: InvertedIndex, lengths: list[int]) -> np.ndarray:
        """Return document indices in the order they are packed into windows."""
        is_used = np.zeros(len(lengths), bool)
        scores = np.zeros(len(lengths))
        order = np.empty(len(lengths), int)
        window_offset = 0
        for position in range(len(lengths)):
            order[position] = best_doc = int(scores.argmax())
            is_used[best_doc], scores[best_doc] = True, -1
            starts_window = (
                window_offset == 0 or window_offset + lengths[best_doc] > self.window
            )
            if starts_window:
                scores = np.where(is_used, -1, index.scores(best_doc))
            window_offset = (window_offset + lengths[best_doc]) % self.window
        return order


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its chunks' `ids` and `doc_ids` in offset order."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return chunks_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
    )


def _sum_counts_by_slot(counts_df: DataFrame, size: int) -> np.ndarray:
    """Sum `n` by `slot` and collect the totals into a dense array of length `size`."""
    totals = np.zeros(size, np.int64)
    for slot, total in counts_df.groupBy("slot").sum("n").collect():
        totals[slot] = total
    return totals
