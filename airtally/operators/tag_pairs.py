"""Tag co-occurrence across broadcasters. `links` holds distinct (`user_id`, `tag`) pairs.

A self-join on `user_id` would be quadratic in the tag count of a network account that has used
most tags. So for a minimum support of m users, each tag's m - 1 users with the most tags (its hubs)
are excluded from candidate generation. Every qualifying pair has a user who is a hub of neither
tag, so none is lost. The hubs are then verified for each candidate to get exact counts. This is a
prefix filter (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", 2006).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_union,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airtally.operators.relational import join_in_blocks, join_lookup, top_k_per_group
from airtally.operators.tag_overlap import TagOverlap
from airtally.workspace import materialize


def find_tag_pairs(
    links: DataFrame, min_support: int, min_overlap: Fraction = Fraction(0)
) -> DataFrame:
    """Return frequent pairs `tag_a` < `tag_b`, with their shared user count as `together`.

    That count must be at least `min_support`, and at least the fraction `min_overlap` of each
    tag's user count (`with_a` and `with_b`). `links` is read several times.
    """
    if min_overlap:
        return TagOverlap(links, min_support, min_overlap).pairs()
    candidate_links = materialize(_get_candidate_links(links, min_support))
    candidate_pairs = (
        join_in_blocks(
            candidate_links.toDF("user_id", "tag_a", "with_a", "hubs_a"),
            candidate_links.toDF("user_id", "tag_b", "with_b", "hubs_b"),
            "user_id",
        )
        .filter(col("tag_a") < col("tag_b"))
        .drop("user_id")
    )
    pair_columns = ["tag_a", "tag_b", "with_a", "with_b"]
    lower_bound = col("count") + size(array_intersect("hubs_a", "hubs_b"))
    unverified_links = concat(_links_to_verify("a", "b"), _links_to_verify("b", "a"))
    upper_bound = col("count") + size(array_union("hubs_a", "hubs_b"))
    hub_checks = (
        candidate_pairs.groupBy(*candidate_pairs.columns)
        .count()
        .filter(upper_bound >= min_support)
        .select(
            *pair_columns, lower_bound.alias("known"), inline_outer(unverified_links)
        )
    )
    return (
        join_lookup(
            hub_checks,
            links.withColumn("linked", lit(True)),
            ["user_id", "tag"],
            "left",
        )
        .groupBy(*pair_columns)
        .agg((F.max("known") + count("linked")).alias("together"))
        .filter(col("together") >= min_support)
    )


def _get_candidate_links(links: DataFrame, min_support: int) -> DataFrame:
    """Return the links of tags with at least `min_support` users, excluding each tag's `hubs`."""
    tag_counts = links.groupBy("user_id").agg(count("*").alias("load"))
    ordering = [desc("load"), "user_id"]
    top_users = top_k_per_group(
        join_lookup(links, tag_counts, "user_id"), ["tag"], ordering, min_support
    )
    hubs = collect_list(when(col("place") < min_support, col("user_id")))
    frequent_tags = (
        links.groupBy("tag")
        .count()
        .filter(col("count") >= min_support)
        .join(top_users.groupBy("tag").agg(sort_array(hubs).alias("hubs")), "tag")
    )
    non_hub_links = join_lookup(links, frequent_tags, "tag").filter(
        ~array_contains("hubs", col("user_id"))
    )
    return non_hub_links.select("user_id", "tag", "count", "hubs")


def _links_to_verify(side: str, other_side: str) -> Column:
    """Build (`user_id`, `tag`) lookup keys pairing hubs exclusive to `side` with the other tag."""
    other_tag = col(f"tag_{other_side}").alias("tag")
    hubs = array_except(f"hubs_{side}", f"hubs_{other_side}")
    return transform(hubs, lambda hub: struct(hub.alias("user_id"), other_tag))


def compute_tag_cooccurrence(links: DataFrame, min_support: int = 3) -> DataFrame:
    """Return frequent tag pairs with their `lift` relative to independent use."""
    links = materialize(links)
    broadcaster_count = links.select(count_distinct("user_id").cast("double")).scalar()
    support_product = col("with_a").cast("double") * col("with_b")
    lift = (col("together") * broadcaster_count / support_product).alias("lift")
    pairs = find_tag_pairs(links, min_support)
    return pairs.select("tag_a", "tag_b", "together", "with_a", "with_b", lift)
