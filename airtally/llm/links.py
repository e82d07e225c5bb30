"""The graph of a similarity join, stored as link counts and spanning trees instead of all pairs.

Identical items are first collapsed into one node. For the links it finds, each task then emits the
number of items linked to each node, and one edge per node to preserve connectivity. Both are linear
in the number of nodes in the task, regardless of graph density.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, isnotnull, lit, when

from airtally.llm.joins import join_salted, salt_bitmask
from airtally.operators.graph import connected_components
from airtally.operators.relational import last_per_key
from airtally.workspace import materialize

LINK_SUMMARY_SCHEMA = "node long, links long, root long"


class FingerprintedItems:
    """Items with an integer `id`, a content `fingerprint` and optional payload columns.

    Items with a null fingerprint or id are never linked. Rows are deduplicated by id, keeping the
    one with the greatest fingerprint.
    """

    def __init__(self, rows: DataFrame):
        payload_cols = [
            name for name in rows.columns if name not in ("id", "fingerprint")
        ]
        rows = rows.withColumn("fingerprint", when(isnotnull("id"), col("fingerprint")))
        self._items = materialize(last_per_key(rows, ["id"], ["fingerprint"]))
        self.nodes = materialize(
            self._items.filter(isnotnull("fingerprint"))
            .groupBy("fingerprint")
            .agg(
                F.min("id").alias("node"),
                count("*").alias("copies"),
                salt_bitmask("id"),
                *(any_value(name).alias(name) for name in payload_cols),
            )
        )

    def components(self, summaries: DataFrame) -> DataFrame:
        """Return `n_links` (its degree) and `component` (the component's smallest id) per `id`."""
        summaries = materialize(summaries)
        roots = connected_components(summaries.select("node", "root").distinct())
        node_stats = (
            self.nodes.select(
                "node", "fingerprint", "salts", (col("copies") - 1).alias("links")
            )
            .unionByName(summaries.drop("root"), allowMissingColumns=True)
            .unionByName(roots, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("fingerprint", "salts", "root")),
                F.sum("links").alias("links"),
            )
        )
        items = self._items.select("id", "fingerprint")
        return join_salted(items, node_stats, ["fingerprint"], "id", "left").select(
            "id",
            coalesce("links", lit(0)).alias("n_links"),
            coalesce("root", "node", "id").alias("component"),
        )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges `left`-`right`."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def summarise_links(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate links into a `LINK_SUMMARY_SCHEMA` batch. `rows` needs `node` and `copies` columns."""
    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, node_indices[left], copies[right])
    np.add.at(link_counts, node_indices[right], copies[left])
    roots = nodes[
        find_component_roots(len(nodes), node_indices[left], node_indices[right])
    ]
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": roots[has_links],
        }
    )
