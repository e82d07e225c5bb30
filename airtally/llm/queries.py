"""Named queries that run each operator on a full table with its standard settings.

Each query takes a Spark session and a data directory containing `documents`, `embeddings` or
`pages` as Parquet, and returns a report in which texts and tokens are reduced to digests. Call the
operators directly to get the texts, tokens and files themselves.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from airtally.functions.binding import with_pushdown_barrier
from airtally.llm import bpe
from airtally.llm.exact_dedup import ExactDedup, remove_white_space
from airtally.llm.html_extraction import MainTextExtractor
from airtally.llm.jaccard_join import JaccardJoin
from airtally.llm.joins import text_or_empty
from airtally.llm.language_id import LanguageTrainer
from airtally.llm.lattice_dedup import LatticeDedup
from airtally.llm.packing import RetrievalPacker
from airtally.llm.page_layouts import generate_labelled_pages
from airtally.llm.pseudonyms import PII_KINDS, pseudonymise
from airtally.llm.vocabulary import Vocabulary, get_tokenizer_path
from airtally.llm.warc import WarcArchive
from airtally.sources.inputs import table_path
from airtally.workspace import new_scratch_path

PSEUDONYM_KEY_CONF = "spark.airtally.pseudonym.secret"
DEMO_KEY = "a public key, for trials only"
END_OF_DOCUMENT_ID = 1

log = logging.getLogger(__name__)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (5-word shingles, Jaccard 0.8)."""
    return JaccardJoin().classes(read_corpus(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked `held_out` from training."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = LanguageTrainer().fit(docs.filter(~is_held_out))
    return model.identify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate component and its label, at cosine similarity 0.98."""
    return LatticeDedup().components(read_corpus(spark, data_dir, "embeddings"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    encoded = bpe.encode(read_corpus(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position after packing related text into 2,048-token sequences."""
    return pack_documents(read_corpus(spark, data_dir, "documents")).drop("ids")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    groups = build_white_space_dedup().groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumnRenamed("content_sha256", "text_sha256")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the built-in labelled layouts."""
    extractor = MainTextExtractor.fit(generate_labelled_pages(spark))
    return extractor.extract(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and count the replacements by PII type."""
    pseudonymised = with_pushdown_barrier(
        pseudonymise(col("text"), get_pseudonym_key(spark))
    ).alias("rewritten")
    kinds = col("rewritten.kinds")
    return (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", pseudonymised)
        .select(
            "doc_id",
            "rewritten.text",
            size(kinds).cast("long").alias("n_replaced"),
            *(_count_occurrences(kind, kinds) for kind in PII_KINDS),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a new archive and read back each record, with the original page for revisits."""
    archive = WarcArchive(spark, new_scratch_path(spark)).write(
        read_corpus(spark, data_dir, "pages")
    )
    return archive.with_original_page(archive.records(payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def build_white_space_dedup() -> ExactDedup:
    return ExactDedup(remove_white_space(col("text")), priority=length(text_or_empty()))


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or DEMO_KEY


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return each chunk with its `ids` and their CRC-32."""
    vocabulary = Vocabulary(get_tokenizer_path("word_bpe_49k.json"))
    packer = RetrievalPacker(vocabulary.size, END_OF_DOCUMENT_ID, id_bytes=2)
    return packer.pack(bpe.encode(docs, vocabulary, id_bytes=2)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _count_occurrences(value: str, array_col: Column) -> Column:
    return (
        size(F.filter(array_col, lambda x: x == value)).cast("long").alias(f"n_{value}")
    )
