"""Find tags with overlapping broadcasters and group them into communities.

`links` holds distinct (`user_id`, `tag`) pairs. Low-degree ("light") users have few enough tags
that all their tag pairs are counted directly. High-degree ("busy") users, such as network accounts,
only generate a candidate pair if it could qualify without any user of lower degree, that is, if
both tags have enough users of at least the same degree. This is a prefix filter derived from the
overlap threshold. The high-degree users of each candidate pair are then counted with a join, so
the result is exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from airtally.operators.graph import connected_components
from airtally.operators.relational import join_in_blocks, join_lookup
from airtally.workspace import materialize

LOW_DEGREE_THRESHOLD = 32


class TagOverlap:
    """Find tag pairs with at least `min_together` shared users and Jaccard index >= `min_overlap`.

    Internally, a tag is a struct of its user count (`users`), its name and its high-degree user
    count (`busy`), so that `a < b` orders the tag with fewer users first.
    """

    def __init__(self, links: DataFrame, min_together: int, min_overlap: Fraction):
        self._min_together = min_together
        self._min_overlap = min_overlap
        is_high_degree = col("load") > LOW_DEGREE_THRESHOLD
        entries = materialize(
            _build_tag_entries(links).filter(col("entry.users") >= min_together)
        )
        self._light = entries.filter(~is_high_degree).select("user_id", "entry")
        self._busy = entries.filter(is_high_degree).select("user_id", "tag")
        # `leads` marks entries that can be the smaller tag of a pair. That requires at least as
        # many shared users as matching a tag of equal size.
        high_degree = entries.filter(is_high_degree).withColumn(
            "leads", self._may_match(col("entry"))
        )
        anchors = (
            high_degree.filter("leads")
            .groupBy("user_id")
            .agg(F.min("entry").alias("anchor"))
        )
        with_anchors = join_lookup(high_degree, anchors, "user_id").filter(
            "entry >= anchor"
        )
        self._proposing = materialize(
            with_anchors.filter(self._may_match(col("anchor")))
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs as `tag_a` < `tag_b`.

        `with_a`, `with_b` and `together` count the users of each tag and of both.
        """
        candidates = _generate_candidate_pairs(self._proposing, self._proposing)
        return self._verified(self._light_pairs().unionByName(candidates))

    def spanning_pairs(self) -> DataFrame:
        """Return a subset of the matching pairs that yields the same connected components.

        Tags used almost exclusively by a few high-degree users all match one another. To avoid
        enumerating these cliques, each tag is first compared with its user's anchor (the smallest
        eligible tag), and tags that match the anchor need no pairs among themselves.
        """
        non_anchors = self._proposing.filter("entry != anchor")
        candidates = non_anchors.select("anchor", "entry", lit(0)).toDF(
            "a", "b", "together"
        )
        initial_pairs = materialize(
            self._verified(self._light_pairs().unionByName(candidates))
        )
        tag_names = col("anchor.tag"), col("entry.tag")
        anchor_pairs = non_anchors.withColumns(
            {"tag_a": least(*tag_names), "tag_b": greatest(*tag_names)}
        )
        unmatched = materialize(
            anchor_pairs.join(initial_pairs, ["tag_a", "tag_b"], "left_anti")
        )
        if unmatched.isEmpty():
            return initial_pairs
        extra_candidates = _generate_candidate_pairs(unmatched, self._proposing).union(
            _generate_candidate_pairs(self._proposing, unmatched)
        )
        return initial_pairs.unionByName(self._verified(extra_candidates))

    def _light_pairs(self) -> DataFrame:
        joined = self._light.toDF("user_id", "a").join(
            self._light.toDF("user_id", "b"), "user_id"
        )
        return joined.filter(col("a") < col("b")).select(
            "a", "b", lit(1).alias("together")
        )

    def _may_match(self, other: Column) -> Column:
        """Check whether an entry would match `other` if they shared all its `as_busy` users."""
        max_shared = col("as_busy")
        return self._is_enough(
            max_shared, col("entry.users") + other["users"] - max_shared
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Add shared high-degree users to `together` and keep pairs that meet the thresholds."""

        def aggregate_and_filter(pairs: DataFrame, max_uncounted: Column) -> DataFrame:
            intersection_size = col("together") + max_uncounted
            union_size = col("a.users") + col("b.users") - intersection_size
            totals = pairs.groupBy("a", "b").agg(F.sum("together").alias("together"))
            return totals.filter(self._is_enough(intersection_size, union_size))

        pruned = materialize(
            aggregate_and_filter(candidates, least("a.busy", "b.busy"))
        )
        users_of_a = join_in_blocks(pruned.select("a", "b", "a.tag"), self._busy, "tag")
        keyed_by_b = users_of_a.withColumn("tag", col("b.tag"))
        shared_users = join_lookup(keyed_by_b, self._busy, ["user_id", "tag"])
        partial_counts = pruned.unionByName(
            shared_users.select("a", "b", lit(1).alias("together"))
        )
        sorted_tags = sort_array(
            array(*(struct(f"{side}.tag", f"{side}.users") for side in "ab"))
        )
        return aggregate_and_filter(partial_counts, lit(0)).select(
            sorted_tags[0]["tag"].alias("tag_a"),
            sorted_tags[1]["tag"].alias("tag_b"),
            sorted_tags[0]["users"].alias("with_a"),
            sorted_tags[1]["users"].alias("with_b"),
            "together",
        )

    def _is_enough(self, intersection_size: Column, union_size: Column) -> Column:
        meets_min_overlap = (
            intersection_size * self._min_overlap.denominator
            >= union_size * self._min_overlap.numerator
        )
        return (intersection_size >= self._min_together) & meets_min_overlap


def _generate_candidate_pairs(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Per high-degree user, pair the `leads` entries in `smaller` with greater ones in `larger`."""
    left = smaller.filter("leads").select("user_id", col("entry").alias("a"))
    right = larger.select("user_id", col("entry").alias("b"))
    joined = join_in_blocks(left, right, "user_id")
    return joined.filter("a < b").select("a", "b", lit(0).alias("together"))


def _build_tag_entries(links: DataFrame) -> DataFrame:
    """Add the user's degree (`load`), the tag's struct (`entry`) and `as_busy` to each link.

    `as_busy` counts the tag's users whose degree is at least that of this user.
    """
    with_degree = join_lookup(
        links, links.groupBy("user_id").agg(count("*").alias("load")), "user_id"
    )
    # Each tag has one row per distinct degree, so windows stay small even for the most common tag.
    degree_counts = with_degree.groupBy("tag", "load").count()
    tag_window = Window.partitionBy("tag")
    high_degree_count = F.sum(
        when(col("load") > LOW_DEGREE_THRESHOLD, col("count")).otherwise(0)
    ).over(tag_window)
    entry = struct(
        F.sum("count").over(tag_window).alias("users"),
        "tag",
        high_degree_count.alias("busy"),
    )
    cumulative_users = F.sum("count").over(tag_window.orderBy(desc("load")))
    tag_stats = degree_counts.withColumns(
        {"entry": entry, "as_busy": cumulative_users}
    ).drop("count")
    return join_lookup(with_degree, tag_stats, ["tag", "load"])


def find_tag_communities(
    links: DataFrame, min_together: int = 2, min_overlap: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find the connected components of the tag overlap graph, labelling each by its minimum tag."""
    links = materialize(links)
    edges = (
        TagOverlap(links, min_together, min_overlap)
        .spanning_pairs()
        .select("tag_a", "tag_b")
    )
    members = (
        links.groupBy("tag")
        .agg(count("*").alias("broadcasters"))
        .join(connected_components(edges).toDF("tag", "community"), "tag", "left")
        .withColumn("community", coalesce("community", "tag"))
    )
    community_sizes = members.groupBy("community").agg(
        count("*").alias("community_size")
    )
    return join_lookup(members, community_sizes, "community").select(
        *members.columns, "community_size"
    )
