"""Main text extraction from web pages, using a graphical model over each page's tree.

Every node of a page's outline is `BOILERPLATE` (no main text in its subtree), part of the
`ARTICLE`, or the `FRAME` around it. Parent-child potentials propagate evidence through the tree: a
one-word paragraph is kept because it is inside the article, and a long comment is dropped because
of its enclosing section. A text block is kept if its marginal probability of being in the article
exceeds 0.5. Features use only markup and text lengths, never words, so the model is
language-independent.

Pages are processed independently with no shuffle, so null ids and duplicate rows pass through. A
null or empty page yields empty text. Long, deeply nested and malformed pages are parsed in full.
Empty input produces an empty result, and columns other than `text` are unchanged.
"""

from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from airtally.llm.batches import (
    BatchIterator,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_by_weight,
)
from airtally.llm.joins import text_or_empty
from airtally.llm.page_outline import (
    BOX_TAGS,
    HINT_BITS,
    NODE_FIELDS,
    TAG_CODES,
    TEXT,
    Outline,
)
from airtally.llm.tree_model import Forest, TreeModel, fit_tree_model

STATES = BOILERPLATE, ARTICLE, FRAME = range(3)
EDGE_KINDS = TO_TEXT, TO_TEXT_ELEMENT, TO_BOX = range(3)
# Each feature template has its own range of `TEMPLATE_WIDTH` feature indices.
TEMPLATE_WIDTH, TEMPLATES = 256, 10
STORY_HINT = HINT_BITS["story"]
BLOCK_SEPARATOR = "\n\n"
MAX_BATCH_BYTES = 2 * 2**20
PAGES_PER_STEP = 50


@dataclass(frozen=True)
class MainTextExtractor:
    model: TreeModel

    @classmethod
    def fit(cls, labelled: DataFrame, max_pages: int = 2_000) -> "MainTextExtractor":
        """Train on page `html` and ground-truth main `text`, with blocks separated by blank lines.

        Up to `max_pages` pages are sampled by hash and parsed on the executors. Only their
        outlines, a few numbers per node, are collected to the driver to fit the weights. A model
        trained on no pages never keeps any text.
        """
        pages = labelled.select(
            text_or_empty("html").alias("html"), text_or_empty().alias("text")
        )
        sample = pages.orderBy(xxhash64("html", "text")).limit(max_pages)
        rows = sample.mapInArrow(_build_labelled_outlines, "nodes binary").collect()
        num_fields = len(NODE_FIELDS) + 1
        outlines = [
            np.frombuffer(row["nodes"], np.int64).reshape(-1, num_fields)
            for row in rows
        ]
        examples = []
        for start in range(0, len(outlines), PAGES_PER_STEP):
            batch = outlines[start : start + PAGES_PER_STEP]
            trees = PageTrees([outline[:, :-1] for outline in batch])
            examples.append((trees.forest, trees.states(np.concatenate(batch)[:, -1])))
        initial_model = TreeModel(
            np.zeros((TEMPLATES * TEMPLATE_WIDTH, len(STATES))),
            np.zeros((len(EDGE_KINDS), len(STATES), len(STATES))),
        )
        return cls(fit_tree_model(examples, initial_model))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace the `text` column with `html`'s main blocks, separated by blank lines."""
        main_text = arrow_udf(self._extract, "string")(text_or_empty("html"))
        return limit_arrow_batch_size(pages).withColumn("text", main_text)

    def main_texts(self, pages: list[str]) -> list[str]:
        outlines = [Outline(html) for html in pages]
        trees = PageTrees([np.array(outline.nodes) for outline in outlines])
        state_probs, _ = self.model.marginals(trees.forest)
        keep_flags = iter((state_probs[trees.tag == TEXT, ARTICLE] > 0.5).tolist())
        return [
            BLOCK_SEPARATOR.join(
                compress(outline.texts, list(islice(keep_flags, len(outline.texts))))
            )
            for outline in outlines
        ]

    def _extract(self, pages: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for rows in slice_by_weight(
            pc.binary_length(pages).to_numpy(), MAX_BATCH_BYTES
        ):
            texts.append(
                pa.array(self.main_texts(pages[rows].to_pylist()), pa.string())
            )
        return pa.concat_arrays(texts)


class PageTrees:
    """A batch of page outlines combined into one `forest`, with per-node features."""

    def __init__(self, outlines: list[np.ndarray]):
        sizes = [len(outline) for outline in outlines]
        parent, depth, self.tag, hints, text_chars, link_chars = np.concatenate(
            outlines
        ).T.copy()
        self._root = lengths_to_offsets(sizes)[:-1].repeat(sizes)
        kind = np.select(
            [self.tag == TEXT, (self.tag > TEXT) & (self.tag < TAG_CODES[BOX_TAGS[0]])],
            [TO_TEXT, TO_TEXT_ELEMENT],
            TO_BOX,
        )
        features = np.empty((TEMPLATES, len(kind)), int)
        self.forest = Forest(parent + self._root, depth, kind, features)
        for template_index, values in enumerate(
            self._templates(hints, text_chars, link_chars)
        ):
            features[template_index] = template_index * TEMPLATE_WIDTH + values

    def states(self, is_main: np.ndarray) -> np.ndarray:
        """Return each node's state. The article is the smallest container with all main blocks."""
        main_counts = self._subtree_sums(is_main)
        contains_all = (
            (main_counts == main_counts[self._root])
            & (main_counts > 0)
            & (self.forest.kind == TO_BOX)
        )
        states = np.where(main_counts > 0, ARTICLE, BOILERPLATE)
        contains_all[self.forest.roots] = False
        states[self.forest.parent[contains_all]] = FRAME
        return states

    def _templates(self, hints, text_chars, link_chars) -> list[np.ndarray]:
        tag, kind = self.tag, self.forest.kind
        has_headline = self._subtree_sums(self._is("h1")) > 0
        is_peripheral = self._is("nav", "aside", "header", "footer", "form") | (
            hints > STORY_HINT
        )
        # Comments and sidebars may be longer than the article, and may contain nested articles.
        is_central = ~self._within(is_peripheral & ~has_headline)
        article_relation = self._standing(self._is("article", "main") & is_central)
        hint_relation = self._standing((hints == STORY_HINT) & is_central)

        prose_chars = self._subtree_sums((text_chars - link_chars) * is_central)
        text_chars = self._subtree_sums(text_chars)
        link_chars = self._subtree_sums(link_chars)
        length_bin = np.digitize(text_chars, [1, 10, 30, 80, 200, 600, 2_000])
        link_density_bin = np.digitize(
            link_chars / text_chars.clip(min=1), [0.01, 0.3, 0.6, 0.9]
        )
        page_share_bin = np.digitize(
            prose_chars / prose_chars[self._root].clip(min=1),
            [1e-9, 0.05, 0.2, 0.5, 0.9],
        )
        paragraph_counts = np.bincount(
            self.forest.parent[self._is("p")], minlength=len(tag)
        )
        # The core is the innermost element with multiple blocks and most of the page's prose.
        is_core = (prose_chars > 0.75 * prose_chars[self._root]) & (
            self._subtree_sums(tag == TEXT) > 1
        )
        is_core[self.forest.parent[is_core]] = False
        return [
            (kind * 4 + article_relation) * 4 + self._standing(is_core),
            tag,
            tag * 2 + has_headline,
            hints * 2 + has_headline,
            is_peripheral * 2 + has_headline,
            kind * 8 + length_bin,
            (kind * 4 + article_relation) * 8 + link_density_bin,
            (kind * 4 + article_relation) * 8 + page_share_bin,
            kind * 8 + np.digitize(paragraph_counts, [1, 2, 4]),
            ((kind * 4 + article_relation) * 4 + hint_relation) * 4
            + self._standing(self._is("h1")),
        ]

    def _is(self, *tags: str) -> np.ndarray:
        return np.isin(self.tag, [TAG_CODES[tag] for tag in tags])

    def _standing(self, is_landmark: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the landmark nodes.

        0: the page has no landmark; 1: elsewhere on the page; 2: is or contains one; 3: inside one.
        """
        contains_landmark = self._subtree_sums(is_landmark) > 0
        return np.select(
            [
                contains_landmark,
                self._within(is_landmark),
                contains_landmark[self._root],
            ],
            [2, 3, 1],
        )

    def _within(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for nodes in self.forest.levels:
            flags[nodes] |= flags[self.forest.parent[nodes]]
        return flags

    def _subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for nodes in reversed(self.forest.levels):
            np.add.at(sums, self.forest.parent[nodes], sums[nodes])
        return sums


def _build_labelled_outlines(batches: BatchIterator) -> BatchIterator:
    """Pack each page's nodes, appending a label field that marks the main text blocks."""
    for batch in batches:
        packed = []
        for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
            outline = Outline(html)
            main_blocks = {
                " ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)
            }
            nodes = np.array([(*node, 0) for node in outline.nodes], np.int64)
            is_text = nodes[:, NODE_FIELDS.index("tag")] == TEXT
            nodes[is_text, -1] = [block in main_blocks for block in outline.texts]
            packed.append(nodes.tobytes())
        yield pa.record_batch({"nodes": pa.array(packed, pa.binary())})
