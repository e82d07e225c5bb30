"""Language identification by kernel ridge regression on a string kernel.

Uses the blended-spectrum presence kernel: the number of distinct character n-grams (up to a maximum
length) shared by two texts, divided by the geometric mean of their distinct n-gram counts (Ionescu,
Popescu and Cahill, 2014). The Nystroem method restricts the solution to a small set of landmark
texts, and a one-vs-rest regression is fitted for each language.

Scoring computes `K(texts, landmarks) @ coefficients`. Since the kernel is a product of presence
matrices, the landmark matrix is multiplied by the coefficients once up front, and each batch of
texts then takes a single matrix product. Scoring requires no shuffle.

Texts that are null or contain no letters are labelled `und` with score 0, as are all texts if there
was no usable training data. Long texts are not truncated. Ties resolve to the first language in
code point order. Rows are scored independently, so null ids and duplicate rows pass through, and
empty input produces an empty result. Columns other than `doc_id`, `text` and `lang` are ignored
and left unchanged.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from airtally.llm.batches import (
    BatchIterator,
    limit_arrow_batch_size,
    lengths_to_offsets,
    pack,
    sorted_unique,
    unpack_binary_column,
)
from airtally.operators.relational import last_per_key, top_k_per_group
from airtally.workspace import materialize

UNDETERMINED = "und"
SLOT_BITS = 22
CHARACTERS_AT_ONCE = 2**18
TEXTS_AT_ONCE = 32
FITTING_TASKS = 12
DRAWS = 2**52
SAMPLE = "draw double, lang string, slots binary"
MIXER = np.uint32(0x9E3779B1)


def hash_ngrams(text: str | None, max_ngram_length: int) -> np.ndarray:
    """Return the distinct hash slots of the text's lowercased n-grams (empty if it has no letters)."""
    slots = np.empty(0, np.uint32)
    if not text or not any(map(str.isalpha, text)):
        return slots
    text = f" {text.lower()} ".replace("\n", " ")
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        window = text[start : start + CHARACTERS_AT_ONCE + max_ngram_length - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = [code_points * MIXER]
        for length in range(1, max_ngram_length):
            hashes.append((hashes[-1][:-1] + code_points[length:]) * MIXER)
        slots = sorted_unique(
            np.concatenate([slots, np.concatenate(hashes) >> (32 - SLOT_BITS)])
        )
    return slots


class NgramMatrix:
    """A row-sparse matrix that stores one row per n-gram hash in `slots`; other rows are zero."""

    def __init__(self, slots: np.ndarray, rows: np.ndarray):
        self.slots, self.rows = slots, rows

    def products(
        self, ngram_batches: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield `L2-normalised presence vectors @ self` for each `(slots, offsets)` batch."""
        slot_to_row = np.full(2**SLOT_BITS, len(self.slots), np.int32)
        slot_to_row[self.slots] = np.arange(len(self.slots))
        for slots, offsets in ngram_batches:
            sizes = np.diff(offsets)
            rows = slot_to_row.take(slots)
            # The presence matrix has one column per referenced row, plus a last one for unknown slots.
            is_used = np.zeros(len(self.slots) + 1, bool)
            is_used[rows] = is_used[-1] = True
            columns = is_used.cumsum() - 1
            presence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
            row_starts = np.arange(len(sizes)) * presence.shape[1]
            presence.put(row_starts.repeat(sizes) + columns[rows], 1)
            dot_products = presence[:, :-1] @ self.dense_rows(
                np.flatnonzero(is_used[:-1])
            )
            yield dot_products / np.sqrt(np.maximum(sizes, 1))[:, None]

    def dense_rows(self, row_indices: np.ndarray) -> np.ndarray:
        return self.rows.take(row_indices, axis=0)


class LandmarkIndex(NgramMatrix):
    """A bitmap index from n-grams to the landmarks containing them, at most 512 KiB per landmark."""

    def __init__(self, ngram_sets: list[np.ndarray]):
        slots = sorted_unique(np.concatenate([np.empty(0, np.uint32), *ngram_sets]))
        super().__init__(
            slots, np.zeros((len(slots), len(ngram_sets) // 8 + 1), np.uint8)
        )
        self._places = [slots.searchsorted(ngrams) for ngrams in ngram_sets]
        self.norms = np.sqrt([len(ngrams) for ngrams in ngram_sets])
        for column, rows in enumerate(self._places):
            self.rows[rows, column // 8] |= 0x80 >> column % 8

    def dense_rows(self, row_indices: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            super().dense_rows(row_indices), axis=1, count=len(self.norms)
        )
        return bits.astype(np.float32)

    def kernel_among(self) -> np.ndarray:
        shared_counts = np.array(
            [self.dense_rows(rows).sum(axis=0) for rows in self._places]
        )
        return shared_counts / np.outer(self.norms, self.norms)

    def folded_into(self, coefficients: np.ndarray) -> NgramMatrix:
        """Precompute n-gram weights whose `products` equal `K(texts, landmarks) @ coefficients`."""
        weights = np.zeros((len(self.slots), coefficients.shape[1]))
        for rows, scaled_coefficients in zip(
            self._places, coefficients / self.norms[:, None]
        ):
            weights[rows] += scaled_coefficients
        return NgramMatrix(self.slots, weights.astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by `LanguageTrainer.fit`, with one weight per landmark n-gram and language."""

    languages: list[str]
    weights: NgramMatrix
    longest_ngram: int

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score`, the top output's share of all positive outputs."""
        udf = arrow_udf(self._predict, "lang_pred string, score double")
        return udf(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `lang_pred` and `score` columns, using only `text` as input."""
        prediction = self.predict(col("text"))
        columns = {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        return limit_arrow_batch_size(docs).withColumns(columns)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose language is identified with at least `min_score`, adding no columns."""
        prediction = self.predict(col("text"))
        is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )
        return limit_arrow_batch_size(docs).filter(is_identified)

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        has_letters = []

        def iter_features():
            for _, slots, offsets in _iter_ngram_batches(texts, self.longest_ngram):
                has_letters.extend(np.diff(offsets) > 0)
                yield slots, offsets

        if self.languages and len(texts):
            outputs = np.concatenate(list(self.weights.products(iter_features())))
            positive_outputs = outputs.clip(min=0)
            label_indices = np.where(has_letters, outputs.argmax(axis=1), label_indices)
            scores = (
                positive_outputs.max(axis=1)
                / positive_outputs.sum(axis=1).clip(min=1e-12)
            ).round(4)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class LanguageTrainer:
    """Fits a model on about `sample_size` labelled texts, using `landmarks` of them as the basis.

    Both sets are stratified equally by language and sampled by a hash of the id, or of the text if
    the id is null. Rows with the same hash are deduplicated within each language. Only the landmarks
    and a few landmark-by-landmark matrices are collected to the driver, regardless of corpus size.
    """

    sample_size: int = 12_000
    landmarks: int = 400
    longest_ngram: int = 4
    ridge: float = 0.01

    def fit(self, labelled_df: DataFrame) -> LanguageModel:
        """Train a model to predict `lang` from `text`, skipping rows with a null label or no letters."""
        sample = self.sample(labelled_df)
        landmarks_per_lang = max(
            self.landmarks // max(sample.select("lang").distinct().count(), 1), 1
        )
        landmarks_df = top_k_per_group(
            sample, ["lang"], ["draw", "slots"], landmarks_per_lang
        )
        rows = sorted(landmarks_df.select("lang", "slots").collect())
        languages = sorted({row["lang"] for row in rows})
        landmarks = LandmarkIndex(
            [np.frombuffer(row["slots"], np.uint32) for row in rows]
        )
        coefficients = (
            self._solve(sample, languages, landmarks) if rows else np.zeros((0, 0))
        )
        return LanguageModel(
            languages, landmarks.folded_into(coefficients), self.longest_ngram
        )

    def sample(self, labelled_df: DataFrame) -> DataFrame:
        """Return n-gram features for texts whose `draw` in [0, 1) is below their language's sample rate."""

        def extract_features(batches: BatchIterator) -> BatchIterator:
            for batch in batches:
                for rows, slots, offsets in _iter_ngram_batches(
                    batch["text"], self.longest_ngram
                ):
                    labels = batch[rows].drop_columns("text")
                    yield labels.append_column("slots", pack(slots, offsets))

        row_hash = xxhash64("doc_id", when(isnull("doc_id"), col("text")))
        draw = pmod(row_hash, DRAWS) / DRAWS
        labelled_df = labelled_df.filter(isnotnull("lang")).select(
            draw.alias("draw"), "lang", "text"
        )
        lang_counts = dict(labelled_df.groupBy("lang").count().collect())
        sample_rates = {
            lang: self.sample_size / len(lang_counts) / count
            for lang, count in lang_counts.items()
        }
        sample_rate = from_json(lit(json.dumps(sample_rates)), "map<string,double>")[
            col("lang")
        ]
        sampled_df = last_per_key(
            labelled_df.filter(col("draw") < sample_rate), ["draw", "lang"], ["text"]
        )
        features_df = (
            limit_arrow_batch_size(sampled_df)
            .repartition(FITTING_TASKS)
            .mapInArrow(extract_features, SAMPLE)
        )
        return materialize(features_df.filter(F.length("slots") > 0))

    def _solve(
        self, sample: DataFrame, languages: list[str], landmarks: LandmarkIndex
    ) -> np.ndarray:
        """Solve for the landmark coefficients. Each partition sums `K.T @ [K, targets]` over its texts."""
        num_landmarks = len(landmarks.norms)

        def accumulate_moments(batches: BatchIterator) -> BatchIterator:
            total = np.zeros((num_landmarks, num_landmarks + len(languages)))
            for batch in batches:
                chunks = [
                    batch[i : i + TEXTS_AT_ONCE]
                    for i in range(0, len(batch), TEXTS_AT_ONCE)
                ]
                products = landmarks.products(
                    unpack_binary_column(chunk["slots"], np.uint32) for chunk in chunks
                )
                for chunk, product in zip(chunks, products):
                    kernel = product / landmarks.norms
                    targets = np.equal.outer(chunk["lang"].to_pylist(), languages)
                    total += kernel.T @ np.hstack([kernel, targets])
            yield pa.record_batch({"moments": [total.tobytes()]})

        partial_sums = sample.mapInArrow(accumulate_moments, "moments binary").collect()
        total = sum(np.frombuffer(row["moments"]) for row in partial_sums).reshape(
            num_landmarks, -1
        )
        normal_matrix = total[:, :num_landmarks] + self.ridge * landmarks.kernel_among()
        return np.linalg.lstsq(normal_matrix, total[:, num_landmarks:], rcond=1e-12)[0]


def _iter_ngram_batches(
    texts: pa.Array, max_ngram_length: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, n-gram hash slots and offsets for each small batch of texts."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        rows = slice(start, start + TEXTS_AT_ONCE)
        ngram_sets = [
            hash_ngrams(text.as_py(), max_ngram_length) for text in texts[rows]
        ]
        yield rows, np.concatenate(ngram_sets), lengths_to_offsets(
            [len(slots) for slots in ngram_sets]
        )
