"""Test the pruned and salted graph operators against brute force on random synthetic tags."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from airtally.operators import graph, relational, similarity
from airtally.operators.tag_overlap import TagOverlap, find_tag_communities
from airtally.operators.tag_pairs import find_tag_pairs
from tests.rows import frame
from tests.support import assert_same_rows, recorded_plans, collect_sorted_rows


def make_user_tag_edges(spark, tag_sets: dict[int, set[str]]):
    edges = [(user, tag) for user, tags in tag_sets.items() for tag in tags]
    return spark.createDataFrame(edges, "user_id long, tag string")


@pytest.mark.parametrize(
    ("min_together", "min_overlap"),
    [(1, Fraction(0)), (3, Fraction(0)), (2, Fraction(1, 2))],
)
def test_pair_counts_are_exact_with_skewed_users(
    spark, monkeypatch, min_together, min_overlap
):
    monkeypatch.setattr(relational, "ROWS_PER_BLOCK", 16)
    rng = random.Random(1)
    vocabulary = [f"T{i}" for i in range(150)]
    sizes = [150, 140, 100, 70] + [rng.randint(1, 6) for _ in range(80)]
    tag_sets = {
        user: set(rng.sample(vocabulary, size)) for user, size in enumerate(sizes)
    }
    pair_counts = Counter(
        pair for tags in tag_sets.values() for pair in combinations(sorted(tags), 2)
    )
    tag_counts = Counter(tag for tags in tag_sets.values() for tag in tags)
    expected = sorted(
        (a, b, count)
        for (a, b), count in pair_counts.items()
        if count
        >= max(min_together, min_overlap * (tag_counts[a] + tag_counts[b] - count))
    )
    pairs_df = find_tag_pairs(
        make_user_tag_edges(spark, tag_sets), min_together, min_overlap
    )
    assert collect_sorted_rows(pairs_df, "tag_a", "tag_b", "together") == expected


def test_communities_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"T{i}" for i in range(400)]
    sizes = [300, 150, 90, 60, 60, 40, 40] + [rng.randint(1, 12) for _ in range(420)]
    tag_sets = {
        user: set(rng.sample(vocabulary, size)) for user, size in enumerate(sizes)
    }
    users_by_tag = {
        tag: {user for user in tag_sets if tag in tag_sets[user]} for tag in vocabulary
    }
    community_by_tag = {tag: {tag} for tag in vocabulary if users_by_tag[tag]}
    for a, b in combinations(community_by_tag, 2):
        if len(users_by_tag[a] & users_by_tag[b]) >= max(
            2, len(users_by_tag[a] | users_by_tag[b]) / 5
        ):
            community_by_tag.update(
                dict.fromkeys(
                    merged := community_by_tag[a] | community_by_tag[b], merged
                )
            )
    communities_df = find_tag_communities(make_user_tag_edges(spark, tag_sets))
    expected = sorted(
        (tag, min(members), len(members)) for tag, members in community_by_tag.items()
    )
    assert (
        collect_sorted_rows(communities_df, "tag", "community", "community_size")
        == expected
    )


@pytest.mark.parametrize(("own_users", "communities"), [(8, 1_000), (1, 1)])
def test_users_with_every_tag_generate_few_candidate_pairs(
    spark, monkeypatch, own_users, communities
):
    vocabulary = [f"T{i}" for i in range(1_000)]
    candidate_counts = []
    original_verified = TagOverlap._verified
    tag_sets = dict(
        enumerate([set(vocabulary)] * 3 + [{tag} for tag in vocabulary * own_users])
    )

    def count_and_verify(overlap, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(overlap, candidates_df)

    monkeypatch.setattr(TagOverlap, "_verified", count_and_verify)
    communities_df = find_tag_communities(make_user_tag_edges(spark, tag_sets))
    assert len(set(collect_sorted_rows(communities_df, "community"))) == communities
    assert sum(candidate_counts) <= 3 * len(vocabulary)


def test_connected_components_handles_chains_stars_and_rings(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    roots_df = graph.connected_components(
        spark.createDataFrame(edges + edges[:5], "a int, b int")
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected)


@pytest.mark.parametrize("iterations", [1, 2, 7])
def test_affinity_matches_personalized_pagerank_power_iteration(spark, iterations):
    rng = random.Random(3)
    vocabulary = ["VTUBER", *"ABCDEFGH"]
    tag_sets = {
        user: set(rng.sample(vocabulary, rng.randint(1, 5))) for user in range(25)
    }
    tag_sets[25] = {"APART"}
    nodes = [*tag_sets, *vocabulary, "APART"]
    adjacency = np.array([[b in tag_sets.get(a, ()) for b in nodes] for a in nodes])
    adjacency = adjacency | adjacency.T
    scores = restart_vector = np.array([float(node == "VTUBER") for node in nodes])
    for _ in range(iterations):
        scores = (
            adjacency @ (0.85 * scores / adjacency.sum(axis=0)) + 0.15 * restart_vector
        )
    expected = [
        (user, scores[user], "VTUBER" in tags) for user, tags in tag_sets.items()
    ]
    with recorded_plans(spark) as plans:
        affinity_df = graph.tag_affinity(
            make_user_tag_edges(spark, tag_sets), iterations=iterations
        )
        assert_same_rows(collect_sorted_rows(affinity_df), expected)
    assert "Window" not in "".join(plans)


@pytest.mark.parametrize(
    ("threshold", "min_tags"),
    [(Fraction(7, 10), 5), (Fraction(1, 2), 2), (Fraction(1), 1)],
)
def test_similarity_join_matches_brute_force_across_set_sizes(
    spark, monkeypatch, threshold, min_tags
):
    monkeypatch.setattr(relational, "ROWS_PER_BLOCK", 3)
    rng = random.Random(4)
    vocabulary = [f"T{i}" for i in range(90)]
    tag_sets = [set(vocabulary[:6])] * 10
    for size in [2, 5, 6, 7, 8, 10, 14, 19, 21, 24, 29, 60]:
        base_tags = rng.sample(vocabulary, size)
        for _ in range(10):
            sampled_tags = rng.sample(base_tags, size - rng.randint(0, size // 3))
            tag_sets.append({*sampled_tags, *rng.sample(vocabulary, rng.randint(0, 1))})
    expected = [
        (a, b, len(tags_a & tags_b), len(tags_a & tags_b) / len(tags_a | tags_b))
        for (a, tags_a), (b, tags_b) in combinations(enumerate(tag_sets), 2)
        if min(len(tags_a), len(tags_b)) >= min_tags
        and Fraction(len(tags_a & tags_b), len(tags_a | tags_b)) >= threshold
    ]
    channels = [
        {"broadcaster_id": broadcaster_id, "tags": [*tags, None, min(tags).lower()]}
        for broadcaster_id, tags in enumerate(tag_sets)
    ]
    pairs_df = similarity.find_similar_channels(
        frame(spark, "channels", channels), threshold, min_tags
    )
    assert_same_rows(collect_sorted_rows(pairs_df), expected)
