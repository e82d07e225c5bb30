"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema, so
any stage can also run on its own. See the operators' docstrings for how null, empty, long and
duplicate rows are handled. A table may be empty at any stage.

    spark-submit corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airtally.llm.jaccard_join import JaccardJoin
from airtally.llm.language_id import LanguageTrainer
from airtally.llm.pseudonyms import pseudonymise_documents
from airtally.llm.queries import (
    pack_documents,
    get_pseudonym_key,
    read_corpus,
    build_white_space_dedup,
)
from airtally.session import build_session
from airtally.sources.files import Location
from airtally.workspace import new_scratch_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mainly in one language of the corpus.

    The model is trained on documents with a `lang` label. Without any, nothing can be identified.
    """
    return LanguageTrainer().fit(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return build_white_space_dedup().drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    return JaccardJoin().drop_near_copies(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and its text length."""
    return pseudonymise_documents(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack related text into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is written as Parquet under `output_dir`, by default a new folder on shared storage.
    Completed stages are skipped, so an interrupted run resumes where it stopped. Use a new output
    folder whenever the input changes.
    """
    output_root = Location(spark, output_dir or new_scratch_path(spark))
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_root / name
        if not stage_dir.exists():
            with (output_root / "_staging").new_subfolder() as staging:
                stage(spark, docs, sf_dir).write.parquet((staging / name).path)
                (staging / name).rename(stage_dir)
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that receives a table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
