"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

Based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012):

1. Documents with identical shingle sets are collapsed into one node with a MinHash signature.
2. Nodes that share a signature band form a candidate pair. Each pair is assigned to its first
   shared band, so it is evaluated only once.
3. A candidate pair's MinHash values are compared in rounds. The pair is pruned as soon as the
   posterior probability that it meets the threshold falls below the tolerance.
4. Shingles are fetched only for the remaining pairs, which are verified by exact Jaccard similarity.

There are no false positives. With the defaults, the false negative rate is below 1 in 100,000 for
pairs exactly at the threshold, and far lower for more similar pairs.

Text is lowercased and split on whitespace. A text shorter than the shingle size yields a single
shingle. Null or blank texts have no shingles and never match; null ids never match either. Long
texts are not truncated. Rows with the same id count as one document. Empty input produces an empty
result, and columns other than `doc_id` and `text` are ignored.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from airtally.llm.batches import (
    BatchIterator,
    limit_arrow_batch_size,
    lengths_to_offsets,
    pack,
    slice_by_weight,
    sorted_unique,
    unpack_binary_column,
    rebatch_by_group,
)
from airtally.llm.joins import prepare_id_filter, text_or_empty
from airtally.llm.links import (
    LINK_SUMMARY_SCHEMA,
    FingerprintedItems,
    find_component_roots,
    summarise_links,
)
from airtally.llm.tiles import partition_into_tiles, iter_tile_pairs
from airtally.workspace import materialize

# A band holds four 16-bit MinHash values, so it can be used directly as a 64-bit bucket key.
VALUES_PER_BAND = 4
HASH_COLLISION_PROBABILITY = 2.0**-16
BANDS_PER_PRUNING_ROUND = 4
# Added to each node's shingle count, so the weight bounds both a tile's bytes and its pair count.
NODE_WEIGHT = 2_500
SHINGLE_BATCH_SIZE = 1_024
MAX_BATCH_WORDS = 2**20
MAX_BATCH_BYTES = 4 * 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Candidate pairs in the same connected component of a tile are verified together.
CLUSTER_KEY = ["anchor", "table", "low_block", "high_block"]
CANDIDATE_SCHEMA = "node long, table int, low_block long, high_block long, anchor long, partners binary"


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's `shingle_size`-word shingles."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    return sorted_unique(hashes)


def probability_above_threshold(
    threshold: float, matches: int, num_compared: int
) -> float:
    """Return P(similarity >= threshold) given the observed matches, assuming a uniform prior."""
    similarity = (np.arange(4_000) + 1) / 4_000
    match_prob = similarity + (1 - similarity) * HASH_COLLISION_PROBABILITY
    likelihood = match_prob**matches * (1 - match_prob) ** (num_compared - matches)
    return likelihood[similarity >= threshold].sum() / likelihood.sum()


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    `shingle_words` is the number of words per shingle. `block_weight` is the approximate number of
    shingles a task holds for one side of a hot bucket; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    tolerance: float = 1e-6
    block_weight: int = 600_000
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and 0 < self.bands <= 128
        ):
            raise ValueError(
                "Need a threshold in (0, 1], shingles of words and 1 to 128 bands"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `class_id` (the component's smallest id), `n_links` and `kept` per `doc_id`."""
        texts = docs.select(
            col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
        )
        signature_schema = (
            "id long, fingerprint binary, size long, signature array<long>"
        )
        items = FingerprintedItems(
            limit_arrow_batch_size(texts).mapInArrow(self._sign, signature_schema)
        )
        summaries = self._verified(self._survivors(items.nodes), texts)
        return items.components(summaries).select(
            col("id").alias("doc_id"),
            col("component").alias("class_id"),
            "n_links",
            col("id").eqNullSafe(col("component")).alias("kept"),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping each class's smallest id, null ids and all columns."""
        duplicate_ids = prepare_id_filter(
            self.classes(docs).filter("NOT kept").select(col("doc_id").alias("id"))
        )
        return docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["id"], "left_anti"
        )

    def matches_needed(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs to pass each pruning round."""
        min_matches, matches = [], 0
        for start in range(0, self.bands, BANDS_PER_PRUNING_ROUND):
            num_compared = (
                min(start + BANDS_PER_PRUNING_ROUND, self.bands) * VALUES_PER_BAND
            )
            while (
                matches < num_compared
                and probability_above_threshold(self.threshold, matches, num_compared)
                < self.tolerance
            ):
                matches += 1
            min_matches.append(matches)
        return min_matches

    def _survivors(self, nodes: DataFrame) -> DataFrame:
        """Return the candidates left after pruning: each cluster's nodes with packed `partners` ids."""
        bucket_entries = nodes.select(
            "node",
            posexplode("signature").alias("table", "key"),
            (col("size") + NODE_WEIGHT).alias("weight"),
            lit(True).alias("home"),
        )
        tiles = partition_into_tiles(
            bucket_entries, nodes.select("node", "signature"), self.block_weight
        )
        candidates = tiles.mapInArrow(self._prune, CANDIDATE_SCHEMA)
        return materialize(
            candidates.join(nodes.select("node", "fingerprint", "copies"), "node")
        )

    def _verified(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        candidate_texts = texts.join(
            prepare_id_filter(candidates.select(col("node").alias("id"))),
            "id",
            "left_semi",
        )
        shingle_sets = candidate_texts.mapInArrow(
            self._shingle, "fingerprint binary, shingles binary"
        )
        return (
            candidates.join(shingle_sets.dropDuplicates(["fingerprint"]), "fingerprint")
            .drop("fingerprint")
            .repartition(*CLUSTER_KEY)
            .sortWithinPartitions(*CLUSTER_KEY, "node")
            .mapInArrow(self._verify, LINK_SUMMARY_SCHEMA)
        )

    def _shingle_sets(self, batches: BatchIterator):
        """Yield document ids, fingerprints and shingle sets in small batches."""
        for batch in batches:
            for row_slice in slice_by_weight(
                np.diff(unpack_binary_column(batch["text"])[1]), MAX_BATCH_BYTES
            ):
                texts = batch["text"][row_slice].to_pylist()
                shingle_sets = [
                    hash_shingles(text, self.shingle_words) for text in texts
                ]
                fingerprints = [
                    xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in shingle_sets
                ]
                yield batch["id"][row_slice], pa.array(
                    fingerprints, pa.binary()
                ), shingle_sets

    def _shingle(self, batches: BatchIterator) -> BatchIterator:
        for _, fingerprints, shingle_sets in self._shingle_sets(batches):
            packed = pack(
                np.concatenate(shingle_sets),
                lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
            )
            yield pa.record_batch({"fingerprint": fingerprints, "shingles": packed})

    def _sign(self, batches: BatchIterator) -> BatchIterator:
        num_hashes = self.bands * VALUES_PER_BAND
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 2**32, (num_hashes, 1), np.uint32
            )
            | 1
        )
        for ids, fingerprints, shingle_sets in self._shingle_sets(batches):
            minhashes = np.full((len(shingle_sets), num_hashes), 2**32 - 1, np.uint32)
            for row, hashes in zip(minhashes, shingle_sets):
                keys = (hashes >> 32).astype(np.uint32)
                for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
                    permuted = multipliers * keys[start : start + SHINGLE_BATCH_SIZE]
                    np.minimum(row, permuted.min(axis=1), out=row)
            bands = minhashes.astype(np.uint16).view(np.int64)
            yield pa.record_batch(
                {
                    "id": ids,
                    "fingerprint": fingerprints,
                    "size": [len(hashes) for hashes in shingle_sets],
                    "signature": pa.array(list(bands), pa.list_(pa.int64())),
                }
            )

    def _prune(self, batches: BatchIterator) -> BatchIterator:
        min_matches = self.matches_needed()
        for rows, left, right in iter_tile_pairs(batches):
            bands = rows["signature"].flatten().to_numpy().reshape(len(rows), -1)
            left, right = _filter_first_shared_band(
                bands, rows["table"].to_numpy(), left, right
            )
            left, right = _prune_candidates(
                bands.view(np.uint16), min_matches, left, right
            )
            nodes = rows["node"].to_numpy()
            partner_counts = np.bincount(left, minlength=len(rows))
            yield (
                rows.select(["node", "table", "low_block", "high_block"])
                .append_column(
                    "anchor",
                    pa.array(nodes[find_component_roots(len(rows), left, right)]),
                )
                .append_column(
                    "partners", pack(nodes[right], lengths_to_offsets(partner_counts))
                )
                .filter(partner_counts + np.bincount(right, minlength=len(rows)) > 0)
            )

    def _verify(self, batches: BatchIterator) -> BatchIterator:
        for batch, offsets in rebatch_by_group(batches, CLUSTER_KEY):
            summaries = []
            for start, stop in pairwise(offsets):
                rows = batch[start:stop]
                partners, partner_offsets = unpack_binary_column(
                    rows["partners"], np.int64
                )
                left = np.arange(len(rows)).repeat(np.diff(partner_offsets))
                right = rows["node"].to_numpy().searchsorted(partners)
                similarity = _exact_jaccard(
                    *unpack_binary_column(rows["shingles"], np.uint64), left, right
                )
                is_match = similarity >= self.threshold
                summaries.append(summarise_links(rows, left[is_match], right[is_match]))
            yield pa.concat_batches(summaries)


def _filter_first_shared_band(bands, table_ids, left, right):
    """Deduplicate pairs by keeping each only in the hash table of its first shared band."""
    for band in range(table_ids.max()):
        keys = bands[:, band]
        keep_mask = (keys[left] != keys[right]) | (table_ids[left] <= band)
        left, right = left[keep_mask], right[keep_mask]
    return left, right


def _prune_candidates(minhashes, min_matches, left, right):
    """Return the pairs whose cumulative MinHash matches reach `min_matches` in every round."""
    matches = np.zeros(len(left), np.int64)
    step = BANDS_PER_PRUNING_ROUND * VALUES_PER_BAND
    for round_idx, required_matches in enumerate(min_matches):
        round_values = minhashes[:, round_idx * step : (round_idx + 1) * step]
        matches += (round_values[left] == round_values[right]).sum(axis=1)
        keep_mask = matches >= required_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def _exact_jaccard(shingles, offsets, left, right) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity using bitmaps of shingles in two or more sets."""
    sizes = np.diff(offsets)
    sorted_shingles = np.sort(shingles)
    shared_shingles = sorted_unique(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    )
    if not len(shared_shingles):
        return np.zeros(len(left))
    bitmaps = np.empty((len(sizes), len(shared_shingles) // 64 + 1), np.uint64)
    for bitmap, doc_shingles in zip(bitmaps, np.split(shingles, offsets[1:-1])):
        positions = shared_shingles.searchsorted(doc_shingles)
        bits = np.zeros(64 * len(bitmap), bool)
        bits[
            positions[shared_shingles.take(positions, mode="clip") == doc_shingles]
        ] = True
        bitmap[:] = np.packbits(bits).view(np.uint64)
    intersection_sizes = np.empty(len(left), np.int64)
    step = MAX_BATCH_WORDS // bitmaps.shape[1] + 1
    for start in range(0, len(left), step):
        chunk = slice(start, start + step)
        intersection_sizes[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
