import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from airtally.llm import language_id, queries
from airtally.llm.batches import lengths_to_offsets
from airtally.llm.language_id import LanguageTrainer, NgramMatrix, hash_ngrams
from tests.llm.samples import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

SYLLABLES = {
    "aa": "ba ke li mo nu ra",
    "bb": "sch ung eit ach ber",
    "cc": "да не по ра ли",
}


@pytest.fixture
def labelled(documents):
    languages = list(SYLLABLES) * 40
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 50, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return documents(
        *rows,
        rows[0],
        (None, "ba ke", "aa"),
        (200, None, "dd"),
        (201, "no label", None),
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.985
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    marked_df = labelled.withColumn(
        "lang", when(held_out, "leak").otherwise(col("lang"))
    )
    marked_df = marked_df.withColumn(
        "text", when(held_out, "xyzzy").otherwise(col("text"))
    )
    marked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert ("leak",) not in collect_sorted_rows(
        queries.document_languages(spark, str(tmp_path)), "lang_pred"
    )


def test_products_match_blended_spectrum_presence_kernel():
    texts = ["Banana", "ananas", "nab a band"]
    ngram_sets = [
        {f" {t.lower()} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 2)}
        for t in texts
    ]
    spectra = [hash_ngrams(text, 3) for text in texts]
    landmark = NgramMatrix(
        spectra[0], np.ones((len(spectra[0]), 1)) / np.sqrt(len(spectra[0]))
    )
    (kernel,) = landmark.products(
        [(np.concatenate(spectra), lengths_to_offsets(list(map(len, spectra))))]
    )
    expected = [
        len(ngrams & ngram_sets[0]) / np.sqrt(len(ngrams) * len(ngram_sets[0]))
        for ngrams in ngram_sets
    ]
    assert kernel[:, 0] == pytest.approx(expected)


def test_chunked_hashing_preserves_all_ngrams(monkeypatch):
    expected = hash_ngrams(generate_text(1, 300), 4)
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(hash_ngrams(generate_text(1, 300), 4), expected)


def test_handles_edge_case_rows(documents, labelled):
    model = LanguageTrainer(sample_size=100, landmarks=40).fit(
        with_conflicting_columns(labelled)
    )
    assert model.languages == list(SYLLABLES)
    digit_prefixed_text = "1 " * 300_000 + generate_text(3, 200, SYLLABLES["bb"])
    rows = [(None, "дане"), (1, None), (2, ""), (3, "12 ½ ?!")]
    rows += [(4, "keli"), (4, "keli"), (5, digit_prefixed_text)]
    docs_df = with_conflicting_columns(documents(*rows))
    predictions = collect_sorted_rows(
        model.identify(docs_df), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == [
        "cc",
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert all((score == 0) == (lang == "und") for _, lang, score in predictions)
    identified_df = model.keep_identified(docs_df)
    assert identified_df.columns == docs_df.columns
    assert collect_sorted_rows(identified_df, "doc_id", "score") == [
        (doc_id, "theirs") for doc_id in (None, 4, 4, 5)
    ]


@pytest.mark.parametrize("hot_id", [None, *range(3)])
def test_sample_size_is_bounded_with_skewed_ids(documents, hot_id):
    rows = [(doc_id, generate_text(doc_id, 8), "aa") for doc_id in range(10, 310)]
    rows += [(hot_id, generate_text(seed, 8), "aa") for seed in range(1_000, 1_300)]
    assert 100 < LanguageTrainer(sample_size=300).sample(documents(*rows)).count() < 360


def test_empty_training_set_predicts_undetermined(documents):
    model = LanguageTrainer().fit(documents())
    assert model.identify(documents()).collect() == []
    assert collect_sorted_rows(
        model.identify(documents((1, "text"))), "lang_pred", "score"
    ) == [("und", 0)]


def test_tie_resolves_to_first_language_and_is_filtered_out(documents, labelled):
    model = LanguageTrainer(landmarks=30).fit(labelled)
    zero_weight_model = replace(
        model, weights=NgramMatrix(model.weights.slots, 0 * model.weights.rows)
    )
    docs_df = documents((1, "text"))
    assert collect_sorted_rows(
        zero_weight_model.identify(docs_df), "lang_pred", "score"
    ) == [("aa", 0)]
    assert zero_weight_model.keep_identified(docs_df).isEmpty()
