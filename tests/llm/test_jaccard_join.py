import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.jaccard_join import JaccardJoin
from tests.llm.graphs import find_connected_components
from tests.llm.samples import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, settings

RESULT_COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    shingles, inverted_index = {}, {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index.setdefault(shingle, []).append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return find_connected_components(texts, edges)


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force_dedup(texts)


@pytest.mark.usefixtures("cluster_plans")
def test_skewed_group_split_into_tiles_and_batches_matches_brute_force(
    spark, documents
):
    rng = random.Random(1)
    shared_prefix = generate_text(0, 60)
    texts = [edited(generate_text(1, 130), rng.randint(0, 3), rng) for _ in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(seed, rng.randint(1, 30))}"
        for seed in range(2, 40)
    ]
    chain_words = generate_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    rng.shuffle(texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        result_df = JaccardJoin(block_weight=25_000).classes(
            documents(*enumerate(texts))
        )
        assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_dedup(
            dict(enumerate(texts))
        )


def test_handles_inclusive_threshold_and_edge_case_rows(documents):
    words = [f"w{i}" for i in range(14)]
    long_text = generate_text(2, 60_000)
    docs_df = with_conflicting_columns(
        documents(
            *[
                (1, " ".join(words)),
                (2, " ".join(words[:12])),
                (3, " ".join(words[3:])),
            ],
            *[(4, None), (5, ""), (6, " \n")],
            *[(7, "Two words"), (8, "two\tWORDS"), (8, "two\tWORDS")],
            *[
                (None, "two words"),
                (-9, long_text),
                (10, long_text + " more"),
                (11, long_text[: len(long_text) // 2]),
            ],
        )
    )
    assert collect_sorted_rows(JaccardJoin().classes(docs_df), *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *find_connected_components(
            [-9, *range(1, 9), 10, 11], [(1, 2), (7, 8), (-9, 10)]
        ),
    ]
    deduplicated_df = JaccardJoin().drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -9,
        1,
        3,
        4,
        5,
        6,
        7,
        11,
    ]


def test_empty_input_returns_empty_output(documents):
    assert JaccardJoin().classes(documents()).isEmpty()


def test_prunes_dissimilar_pairs_early_with_low_false_negative_rate():
    def compute_cumulative_prune_probs(similarity: float) -> list[float]:
        match_pmf = [
            comb(16, m) * similarity**m * (1 - similarity) ** (16 - m)
            for m in range(17)
        ]
        survival_probs, prune_probs = np.ones(1), []
        for min_matches in JaccardJoin().matches_needed():
            survival_probs = np.convolve(survival_probs, match_pmf)
            survival_probs[:min_matches] = 0
            prune_probs.append(1 - survival_probs.sum())
        return prune_probs

    assert compute_cumulative_prune_probs(0.8)[-1] < 1e-5
    assert (
        compute_cumulative_prune_probs(0.2)[1] > 0.95
        and compute_cumulative_prune_probs(0.5)[-1] > 0.99
    )
