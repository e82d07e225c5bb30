"""Graph algorithms implemented as joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from airtally.config import TAG_WORD
from airtally.operators.relational import join_lookup
from airtally.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to `root`, its component's minimum.

    Root nodes are omitted from the output. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so a
    long chain converges in a logarithmic number of iterations.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    forest = materialize(oriented_edges.filter(col("node") != col("root")))
    while not _is_star_forest(forest):
        forest = materialize(_small_star(_large_star(forest)))
    return forest


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_lookup(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, min_neighbours, "node")
    return joined.select(source.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    per_node = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return per_node.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def tag_affinity(
    links: DataFrame, word: str = TAG_WORD, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each broadcaster's personalized PageRank `score` on the user-tag graph.

    The tag `word` is the seed node: it holds all initial score and receives every restart. The
    graph is bipartite, so user scores depend only on the previous iteration's tag scores, and vice
    versa. Each pass over the links therefore performs two iterations, from tags to users and back.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    is_seed = col("tag") == word.upper()
    seed_score = is_seed.cast("double")
    restart_prob = 1 - damping

    def compute_tag_contributions(edges: DataFrame, score: Column) -> DataFrame:
        """Compute the `share` of each tag's `score` that is sent to each of its users."""
        contribution = damping * score / count("*")
        return materialize(edges.groupBy("tag").agg(contribution.alias("share")))

    def compute_user_scores(contributions: DataFrame) -> DataFrame:
        by_user = join_lookup(links, contributions, "tag").groupBy("user_id")
        return by_user.agg(
            F.sum("share").alias("score"),
            count("*").alias("degree"),
            bool_or(is_seed).alias("uses_word"),
        )

    links = materialize(links)
    # For an even iteration count, start after iteration 1, when tags hold only the restart mass.
    tag_contributions = compute_tag_contributions(
        links, seed_score if iterations % 2 else restart_prob * seed_score
    )
    for _ in range((iterations - 1) // 2):
        incoming_score = F.sum(damping * col("score") / col("degree"))
        edges = join_lookup(links, compute_user_scores(tag_contributions), "user_id")
        tag_contributions = compute_tag_contributions(
            edges, incoming_score + restart_prob * seed_score
        )
    return compute_user_scores(tag_contributions).drop("degree")
