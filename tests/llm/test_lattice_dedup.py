import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.lattice_dedup import LatticeDedup, e8_neighbours, nearest_e8
from tests.llm.graphs import find_connected_components
from tests.llm.samples import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels), 1
    )
    return find_connected_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-4, 4, (500, 8))
    neighbour_offsets = e8_neighbours()
    nearest = nearest_e8(points)
    assert len(neighbour_offsets) == 240 and np.all(
        (neighbour_offsets**2).sum(axis=1) == 2
    )
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        nearest % 1 == nearest[:, :1] % 1
    )
    assert np.all((points - nearest) @ neighbour_offsets.T <= 1)


@pytest.mark.parametrize("dimensions", [8, 64, 768])
def test_recall_at_threshold_and_multi_probe_gain(dimensions):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((1_000, dimensions)))
    noise = rng.standard_normal((1_000, dimensions))
    orthogonal = l2_normalize(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    keys_a, keys_b = map(
        LatticeDedup().cell_keys,
        (base_vectors, 0.98 * base_vectors + np.sqrt(1 - 0.98**2) * orthogonal),
    )
    collisions = (keys_a == keys_b[:, :, :1]).any(axis=2) | (
        keys_b == keys_a[:, :, :1]
    ).any(axis=2)
    assert collisions.any(axis=1).mean() >= 0.999
    assert collisions.mean() > 2 * (keys_a[:, :, 0] == keys_b[:, :, 0]).mean()


@pytest.mark.usefixtures("cluster_plans")
def test_skewed_cells_split_into_tiles_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((40, 64)))[
        [0] * 160 + list(range(40)) * 3
    ]
    vectors = centres + rng.standard_normal(centres.shape) * rng.uniform(
        0, 0.024, (len(centres), 1)
    )
    vectors = np.concatenate([vectors, vectors[:20], 3 * vectors[:5]])
    rows = [
        (1_000 - i, vector, i % 4 // 3) for i, vector in enumerate(vectors.tolist())
    ]
    result_df = LatticeDedup(block_vectors=32).components(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "embeddings")]
    assert collect_sorted_rows(
        queries.embedding_components(spark, sample_dir)
    ) == brute_force_dedup(rows)


def test_invalid_vectors_form_singleton_components(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    rows += [(14, [1.0, 2.0], 0), (14, [1.0, 2.0], 0), (15, [1e38, 2e38], 0)]
    rows += [
        (16, [1.0, 2.0, 0.0], 0),
        (17, [1e-40, 2e-40, 0.0], 0),
        (18, [-1.0, -2.0], 0),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    )
    expected = [
        (None, 0, None, True),
        *find_connected_components(range(19), [(14, 15), (16, 17)]),
    ]
    assert collect_sorted_rows(LatticeDedup().components(embeddings_df)) == expected


def test_empty_input_returns_empty_output(spark):
    assert (
        LatticeDedup().components(spark.createDataFrame([], EMBEDDING_SCHEMA)).isEmpty()
    )
