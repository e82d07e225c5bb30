"""Web archives as seekable Zstandard bundles of WARC records, with an index for random access.

An archive is a directory containing `bundles/*.warc.zst` and a Parquet `index` that maps each record
id to its bundle, frame and offset within that frame. Tasks write uniquely named bundles and record
them in the index, which Spark commits. Orphaned bundles from failed or retried tasks are not
indexed, so they are never read.

Pages are deduplicated by payload: the page with the smallest id (nulls last) is stored as a response
and the rest as revisits of it. A null `html` is treated as an empty payload, and an oversized
payload gets its own frame. A null or empty URL is written as `about:blank`, and whitespace in a URL
is percent-encoded. Duplicate rows produce a single record, and an empty table produces an empty
archive. Columns other than `page_id`, `url` and `html` are ignored.
"""

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    md5,
    min_by,
    regexp_replace,
    reverse,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.llm.batches import BatchIterator, limit_arrow_batch_size
from airtally.llm.joins import (
    DuplicateCandidates,
    join_salted,
    salt_bitmask,
    text_or_empty,
)
from airtally.llm.seekable_zstd import SeekableReader, SeekableWriter
from airtally.llm.warc_records import parse_record, serialise_record
from airtally.operators.relational import union_by_name
from airtally.sources.files import Location
from airtally.workspace import materialize

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)
MAX_BATCH_ROWS = 512
MAX_BATCH_BYTES = 8 * 2**20
BUNDLES_PER_TASK = 4

RowIterator = Iterator[dict]


class WarcArchive:
    """A WARC archive. Its directory must be accessible to Spark and Arrow on every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._index_path = (self._folder / "index").path
        self._bundles_uri = (self._folder / "bundles").uri.replace("s3a://", "s3://", 1)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 2**18,
        bundle_bytes: int = 2**27,
        level: int = 3,
    ) -> "WarcArchive":
        """Write `pages` to the archive. Fails if the directory already contains an index.

        Payloads smaller than `min_revisit_bytes` are always stored in full. Fetching a record
        decompresses about `frame_bytes`. Each task rolls over to a new bundle after `bundle_bytes`
        of compressed data.
        """
        capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        )
        warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
        uri = self._bundles_uri

        def write_bundles(records: RowIterator) -> RowIterator:
            fs, bundles_dir = FileSystem.from_uri(uri)
            for first_record in records:
                bundle_name = f"{uuid.uuid4().hex}.warc.zst"
                with fs.open_output_stream(
                    f"{bundles_dir}/{bundle_name}", compression=None
                ) as stream:
                    writer = SeekableWriter(stream, frame_bytes, level)
                    for record in chain([first_record], records):
                        frame_index, offset = writer.append(
                            serialise_record(record, warc_date)
                        )
                        yield record | {
                            "bundle": bundle_name,
                            "frame": frame_index,
                            "offset": offset,
                        }
                        if writer.bytes_written >= bundle_bytes:
                            break
                    writer.finish()

        (self._folder / "bundles").make_folder()
        index = _map_rows(
            _build_records(pages, min_revisit_bytes), write_bundles, INDEX_SCHEMA
        )
        index.write.parquet(self._index_path)
        return self

    def index(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._index_path
        )

    def records(self, payloads: bool = True) -> DataFrame:
        """Read all records using the bundles' seek tables, verifying payload digests."""
        uri = self._bundles_uri

        def read_bundles(rows: RowIterator) -> RowIterator:
            fs, bundles_dir = FileSystem.from_uri(uri)
            for row in rows:
                with fs.open_input_file(f"{bundles_dir}/{row['bundle']}") as stream:
                    reader = SeekableReader(stream)
                    for frame in map(reader.frame, range(reader.frame_count)):
                        offset = 0
                        while offset < len(frame):
                            record, offset = parse_record(frame, offset)
                            yield record

        bundles = materialize(self.index().select("bundle").distinct())
        parallelism = self._spark.sparkContext.defaultParallelism
        repartitioned = bundles.repartition(
            max(bundles.count() // BUNDLES_PER_TASK, parallelism)
        )
        schema = (
            RECORD_SCHEMA
            if payloads
            else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
        )
        return _map_rows(repartitioned, read_bundles, schema)

    def fetch(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up records by `record_id` or `page_id`, reading only the frames that contain them."""
        uri = self._bundles_uri

        def read_frames(rows: RowIterator) -> RowIterator:
            fs, bundles_dir = FileSystem.from_uri(uri)
            for bundle_name, bundle_entries in groupby(rows, itemgetter("bundle")):
                with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as stream:
                    reader = SeekableReader(stream)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_index)
                        yield from (
                            parse_record(frame, entry["offset"])[0]
                            for entry in frame_entries
                        )

        entries = self.index().join(
            lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )
        by_frame = entries.repartition("bundle", "frame").sortWithinPartitions(
            "bundle", "frame"
        )
        return _map_rows(by_frame, read_frames, RECORD_SCHEMA)

    def with_original_page(self, records: DataFrame) -> DataFrame:
        """Add `original_page_id`: the page id of the response in this archive that a revisit refers to."""
        index = self.index()
        originals = (
            index.where(isnotnull("refers_to"))
            .groupBy(col("refers_to").alias("target"))
            .agg(salt_bitmask("record_id"))
            .join(
                index["record_id", "page_id"].toDF("target", "original_page_id"),
                "target",
            )
        )
        # Most records are not revisits. Give them a unique, non-matching join key to avoid null skew.
        keyed = records.withColumn(
            "target", coalesce("refers_to", reverse("record_id"))
        )
        return join_salted(keyed, originals, ["target"], "record_id", "left").drop(
            "target"
        )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the response or revisit record for each page.

    Only duplicated payloads are aggregated, and each is shuffled once per task.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    captures = pages.select(col("page_id").cast("long"), "url", payload)
    hashes = materialize(captures.select("page_id", xxhash64("payload").alias("hash")))
    candidates = DuplicateCandidates(hashes, "page_id", "hash")

    is_revisit_eligible = col("payload_bytes") >= min_revisit_bytes
    dedup_key = when(is_revisit_eligible, col("sha256")).otherwise(col("record_id"))
    candidate_records = materialize(
        _add_record_metadata(candidates.among(captures)).withColumn("group", dedup_key)
    )
    first_record = min_by(
        struct("*"), struct(isnull("page_id"), "page_id", "record_id")
    )
    groups = candidate_records.groupBy("group").agg(
        first_record.alias("first"), salt_bitmask("record_id")
    )
    groups = materialize(groups)
    originals = groups.select(
        "group", "salts", col("first.record_id").alias("refers_to")
    )
    members = join_salted(
        candidate_records.drop("payload").distinct(), originals, ["group"], "record_id"
    )
    return union_by_name(
        _add_record_metadata(candidates.cleared(captures)),
        groups.select("first.*"),
        members.where("record_id != refers_to"),
    ).drop("group", "sha256")


def _add_record_metadata(captures: DataFrame) -> DataFrame:
    """Add payload digests, size and a record id (a name-based v3 UUID, stable across task retries)."""
    record_hash = md5(to_json(struct("page_id", "url", "sha256")))
    urn = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    return captures.withColumn("sha256", sha2("payload", 256)).withColumns(
        {
            "record_id": urn,
            "sha1": unhex(sha1("payload")),
            "payload_bytes": length("payload"),
        }
    )


def _map_rows(
    df: DataFrame, func: Callable[[RowIterator], RowIterator], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through `func` in small batches to bound memory use."""

    def to_rows(batches: BatchIterator) -> RowIterator:
        for batch in batches:
            for start in range(0, len(batch), MAX_BATCH_ROWS):
                yield from batch[start : start + MAX_BATCH_ROWS].to_pylist()

    def process_batches(batches: BatchIterator) -> BatchIterator:
        buffer, buffered_bytes = [], 0
        for row in func(to_rows(batches)):
            buffer.append(row)
            buffered_bytes += len(row["payload"] or b"")
            if len(buffer) == MAX_BATCH_ROWS or buffered_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return limit_arrow_batch_size(df).mapInArrow(
        process_batches, from_arrow_schema(schema)
    )
