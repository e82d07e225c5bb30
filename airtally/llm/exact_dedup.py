"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only hashes are grouped across the whole corpus. Texts are compared only if their hash occurs more
than once, and each task pre-aggregates them to one per distinct content. Selecting those texts
costs one shuffle of the corpus if there are too many for `joins.prepare_id_filter` to broadcast
their ids. Once the byte comparison confirms that a hash maps to a single content, its rows are
joined to their group on the hash alone. Text is part of the join key only after a hash collision.

Null text is treated as empty, and all empty texts are equal. Texts of any length are compared in
full. Repeated rows are ordinary duplicates, and null ids sort last when breaking ties. Empty input
produces an empty result. Only `doc_id` and the columns in the given expressions affect matching
and ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    min_by,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)

from airtally.llm.joins import DuplicateCandidates, join_salted, salt_bitmask
from airtally.workspace import materialize

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`. Literal replacement is faster than a regex."""
    for character in ASCII_WHITE_SPACE:
        text = replace(text, lit(character))
    return text


class ExactDedup:
    """Deduplicate rows by `content`, keeping the highest `priority`, then the smallest id.

    By default the content is the `text` column and all rows have the same priority. Results do
    not depend on `hash_bytes`; a shorter hash only means that more texts are compared.
    """

    def __init__(
        self,
        content: Column | None = None,
        priority: Column | None = None,
        hash_bytes: int = 16,
    ):
        content = col("text") if content is None else content
        priority = lit(0) if priority is None else priority
        self._content = coalesce(content, lit("")).cast("binary")
        self._hash_bytes = hash_bytes
        self._place = struct(
            priority.isNull().alias("unranked"),
            (-priority).alias("rank"),
            isnull("doc_id").alias("unnamed"),
            "doc_id",
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `content_sha256` per input row.

        `kept` is true when `doc_id` equals `keep_id`, so it is set on every repeat of the kept row.
        """
        hashes = self._hashes(docs)
        candidates = DuplicateCandidates(hashes, "doc_id", "hash")
        candidate_docs = self._with_hash(
            candidates.among(docs), self._place.alias("place")
        )
        content_groups = candidate_docs.groupBy("hash", "content").agg(
            struct(
                F.min("place")["doc_id"].alias("keep_id"),
                count("*").alias("group_size"),
            ).alias("group"),
            salt_bitmask("doc_id"),
        )
        hash_groups = materialize(
            content_groups.groupBy("hash").agg(
                (count("*") > 1).alias("collides"),
                F.min("group").alias("group"),
                bit_or("salts").alias("salts"),
            )
        )
        assignments = join_salted(hashes, hash_groups, ["hash"], "doc_id", "left")
        assignments = assignments.filter("collides IS NOT TRUE").select(
            "doc_id", "group", "sha256"
        )
        collisions = hash_groups.filter("collides").select("hash")
        if not collisions.isEmpty():
            colliding_groups = content_groups.join(collisions, "hash", "left_semi")
            matched_by_content = join_salted(
                candidate_docs, colliding_groups, ["hash", "content"], "doc_id"
            )
            assignments = assignments.unionByName(
                matched_by_content.select(assignments.columns)
            )
        singleton_group = struct(
            col("doc_id").alias("keep_id"), lit(1).alias("group_size")
        )
        return assignments.withColumn(
            "group", coalesce("group", singleton_group)
        ).select(
            "doc_id",
            "group.*",
            col("doc_id").eqNullSafe(col("group.keep_id")).alias("kept"),
            lower(F.hex("sha256")).alias("content_sha256"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row of `docs` per distinct content, preserving all columns."""
        candidates = DuplicateCandidates(self._hashes(docs), "doc_id", "hash")
        row_struct = struct("*").alias("row")
        candidate_docs = self._with_hash(
            candidates.among(docs), self._place.alias("place"), row_struct
        )
        deduplicated = candidate_docs.groupBy("hash", "content").agg(
            min_by("row", "place").alias("row")
        )
        return candidates.cleared(docs).union(deduplicated.select("row.*"))

    def _hashes(self, docs: DataFrame) -> DataFrame:
        return materialize(self._with_hash(docs).drop("content"))

    def _with_hash(self, docs: DataFrame, *extra_columns: Column) -> DataFrame:
        return (
            docs.select("doc_id", self._content.alias("content"), *extra_columns)
            .withColumn("sha256", unhex(sha2("content", 256)))
            .withColumn("hash", substring("sha256", 1, self._hash_bytes))
        )
