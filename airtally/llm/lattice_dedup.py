"""Near-duplicate embedding detection using multi-probe E8 lattice LSH and cosine verification.

Each hash table randomly projects the unit vectors onto a few eight-dimensional blocks and quantises
each block to its nearest E8 point (Conway and Sloane, 1982; Jegou et al., 2008). Those points
identify the vector's home cell. Each vector also probes the neighbouring cells with the closest
boundaries. Two vectors form a candidate pair if either one falls in or probes the other's home
cell. Each pair is assigned to the first table where it collides, so it is verified and counted once.

Vectors that are null, empty or all zeros, or that contain a null or non-finite element, never
match; neither do rows with a null label or id. Vectors of different lengths never match. Identical
vectors are deduplicated before hashing. Rows with the same id count as one vector. Empty input
produces an empty result, and columns other than `vec_id`, `embedding` and `label` are ignored.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from airtally.llm.batches import BatchIterator, slice_by_weight
from airtally.llm.links import LINK_SUMMARY_SCHEMA, FingerprintedItems, summarise_links
from airtally.llm.tiles import partition_into_tiles, iter_tile_pairs
from airtally.workspace import materialize

VECTOR_BATCH_SIZE = 128
MAX_BATCH_ELEMENTS = 2**20


def e8_neighbours() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets to adjacent Voronoi cells."""
    integer_vectors = [v for v in product((-1, 0, 1), repeat=8) if v.count(0) == 6]
    half_integer_vectors = [
        v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0
    ]
    return np.array(integer_vectors + half_integer_vectors)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. E8 is the union of D8 and D8 shifted by 1/2."""
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    is_integer_closer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(error[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        error[odd_rows, max_error_cols] < 0, -1, 1
    )
    return rounded


@dataclass(frozen=True)
class LatticeDedup:
    """Links vectors with the same label and a float64 cosine similarity of at least `threshold`.

    The cell width is `cell_size` times the distance between two unit vectors at the threshold, so
    recall is independent of both the threshold and the data. The defaults give over 99.99% recall
    for pairs exactly at the threshold. More `blocks` make cells more selective; more `tables` and
    `probes` increase recall. `block_vectors` limits how many vectors of a hot cell a task processes
    and does not affect the result.
    """

    threshold: float = 0.98
    tables: int = 14
    blocks: int = 3
    probes: int = 2
    cell_size: float = 10.0
    block_vectors: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and self.tables > 0 and self.blocks > 0):
            raise ValueError("Need a threshold in (0, 1), a table and a block")

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return `n_links`, `component_id` (the component's smallest id) and `kept` per `vec_id`."""
        vector = col("embedding")
        is_valid = (
            isnotnull("label")
            & forall(vector, lambda x: F.abs(x) < float("inf"))
            & exists(vector, lambda x: x != 0)
        )
        hash_parts = (
            xxhash64(lit(part), "label", vector).alias(part) for part in ("high", "low")
        )
        items = FingerprintedItems(
            embeddings.select(
                col("vec_id").cast("long").alias("id"),
                when(is_valid, struct(*hash_parts)).alias("fingerprint"),
                xxhash64("label", size(vector)).alias("scope"),
                vector.alias("vector"),
            )
        )
        cells = arrow_udf(self._cells, "array<long>")("vector", "scope").alias("cells")
        nodes = materialize(
            items.nodes.select("node", "copies", "scope", "vector", cells)
        )
        bucket_entries = nodes.select(
            "node", posexplode("cells").alias("slot", "key")
        ).select(
            "node",
            (col("slot") / (self.probes + 1)).cast("int").alias("table"),
            "key",
            (col("slot") % (self.probes + 1) == 0).alias("home"),
            lit(1).alias("weight"),
        )
        tiles = partition_into_tiles(bucket_entries, nodes, self.block_vectors)
        return items.components(
            tiles.mapInArrow(self._verify, LINK_SUMMARY_SCHEMA)
        ).select(
            col("id").alias("vec_id"),
            "n_links",
            col("component").alias("component_id"),
            col("id").eqNullSafe(col("component")).alias("kept"),
        )

    def cell_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the home cell key followed by the probed cell keys, for each vector and table."""
        rng = np.random.default_rng(self.seed)
        projection_dim = self.tables * self.blocks * 8
        scale = self.cell_size * np.sqrt(2 - 2 * self.threshold)
        projection = rng.standard_normal((vectors.shape[1], projection_dim)) / scale
        shift = rng.uniform(0, 2, projection_dim)
        # Keys are linear in the lattice point, so each neighbour's key differs by a constant.
        multipliers = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        neighbour_offsets = e8_neighbours()
        key_deltas = (multipliers @ (2 * neighbour_offsets).astype(np.int64).T).ravel()
        keys = np.empty((len(vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
            chunk = vectors[start : start + VECTOR_BATCH_SIZE]
            unit_vectors = chunk / np.linalg.norm(chunk, axis=1, keepdims=True)
            points = (unit_vectors @ projection + shift).reshape(-1, 8)
            centres = nearest_e8(points)
            per_table_shape = (len(chunk), self.tables, -1)
            home_keys = (2 * centres).astype(np.int64).reshape(
                per_table_shape
            ) @ multipliers.reshape(-1, 1)
            probe_costs = ((centres - points) @ neighbour_offsets.T).reshape(
                per_table_shape
            )
            probe_indices = probe_costs.argpartition(self.probes, axis=2)[
                :, :, : self.probes
            ]
            keys[start : start + len(chunk)] = np.dstack(
                [home_keys, home_keys + key_deltas[probe_indices]]
            )
        return keys

    def _cells(self, vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), self.tables * (1 + self.probes)), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            keys[rows] = self.cell_keys(_to_scaled_matrix(vectors.take(rows))).reshape(
                len(rows), -1
            )
        return pa.array(list(keys + scopes.to_numpy()[:, None]), pa.list_(pa.int64()))

    def _verify(self, batches: BatchIterator) -> BatchIterator:
        for rows, left, right in iter_tile_pairs(batches):
            left, right = self._first_meetings(rows, left, right)
            is_match = (
                _cosine_similarities(rows["vector"], left, right) >= self.threshold
            )
            yield summarise_links(rows, left[is_match], right[is_match])

    def _first_meetings(
        self, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ):
        """Return a cell's candidate pairs, excluding those assigned to an earlier table or another cell."""
        node, scope, table = (
            rows[name].to_numpy() for name in ("node", "scope", "table")
        )
        is_home = rows["home"].to_numpy(zero_copy_only=False)
        cells = rows["cells"].flatten().to_numpy().reshape(len(rows), self.tables, -1)
        is_candidate = (is_home[left] | is_home[right]) & (scope[left] == scope[right])
        left = left[is_candidate]
        right = right[is_candidate]
        home_idx = np.where(is_home[left], left, right)
        probe_idx = np.where(is_home[left], right, left)
        for table_idx in range(table.max() + 1):
            keys = cells[:, table_idx]
            forward_hit = (keys[probe_idx] == keys[home_idx, :1]).any(axis=1)
            reverse_hit = (keys[home_idx] == keys[probe_idx, :1]).any(axis=1)
            in_earlier_table = (table_idx < table[home_idx]) & (
                forward_hit | reverse_hit
            )
            # If two vectors probe each other's cells, verify them in the cell of the smaller node id.
            is_mutual = (
                (table_idx == table[home_idx]) & reverse_hit & ~is_home[probe_idx]
            )
            in_other_cell = is_mutual & (node[probe_idx] < node[home_idx])
            keep_mask = ~(in_earlier_table | in_other_cell)
            home_idx = home_idx[keep_mask]
            probe_idx = probe_idx[keep_mask]
        return home_idx, probe_idx


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two to avoid overflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    similarities = np.zeros(len(left))
    for length in np.unique(lengths):
        length_mask = lengths == length
        matrix = _to_scaled_matrix(vectors.filter(length_mask))
        row_indices = length_mask.cumsum() - 1
        norms = np.linalg.norm(matrix, axis=1)
        pairs = np.flatnonzero(length_mask[left] & length_mask[right])
        for chunk in slice_by_weight(np.full(len(pairs), length), MAX_BATCH_ELEMENTS):
            a = row_indices[left[pairs[chunk]]]
            b = row_indices[right[pairs[chunk]]]
            similarities[pairs[chunk]] = np.vecdot(matrix[a], matrix[b]) / (
                norms[a] * norms[b]
            )
    return similarities
