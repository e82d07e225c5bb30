"""Helpers for generating synthetic text and reading the sample tables."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from airtally.llm.vocabulary import get_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id id_hash hash content sha256 place row salt salts size node fingerprint kept keep_id "
    "score lang_pred ids shard kind start end owner payload vector scope"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))
