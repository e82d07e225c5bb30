"""BPE encoding and decoding of a corpus, with token ids matching the `tokenizers` library.

Each task processes its partition in blocks of up to 8 MB. It reduces a block to its distinct words,
applies the merges to all of them through one `PairIndex`, and assembles each text's token ids from
the results. No shuffle is needed. Ids use the training shard format: packed little-endian unsigned
integers of `id_bytes` bytes.

Both operators return one row per input row, so null ids and duplicate rows pass through. Null text
is treated as empty and has no tokens; long texts are not truncated. Special token strings in a text
map to their ids, and no special tokens are added. Empty input produces an empty result. Encoding
reads only `doc_id` and `text`; decoding preserves all other columns.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, lit

from airtally.llm.batches import (
    BatchIterator,
    limit_arrow_batch_size,
    lengths_to_offsets,
    pack,
    slice_by_weight,
    concat_parts,
    unpack_binary_column,
)
from airtally.llm.joins import text_or_empty
from airtally.llm.pair_index import PairIndex
from airtally.llm.vocabulary import Vocabulary

BLOCK_BYTES = 8 * 2**20
SLICE_BYTES = 2**20
CHUNK_BATCH_SIZE = 4_096
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Whether two adjacent bytes, the second below '0', are guaranteed to be in different words.
_IS_WORD_BOUNDARY = (_IS_LETTER[:, None] | ~_IS_SPACE[:, None] & _IS_SPACE).ravel()
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_bytes: int = 4) -> DataFrame:
    """Tokenize each row's `text`, returning `doc_id`, the packed token `ids` and `n_tokens`."""
    if id_bytes not in (2, 4) or vocabulary.size > 256**id_bytes:
        raise ValueError("id_bytes must be 2 or 4, and wide enough for the vocabulary")

    def encode_partition(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for block in slice_by_weight(sizes, BLOCK_BYTES):
                parts = [
                    batch[block][rows]
                    for rows in slice_by_weight(sizes[block], SLICE_BYTES)
                ]
                encoded = encode_block(
                    [part["text"] for part in parts], vocabulary, id_bytes
                )
                for part, ids in zip(parts, encoded, strict=True):
                    yield pa.record_batch({"doc_id": part["doc_id"], "ids": ids})

    texts = limit_arrow_batch_size(docs).select("doc_id", text_or_empty().alias("text"))
    encoded = texts.mapInArrow(
        encode_partition, f"doc_id {texts.dtypes[0][1]}, ids binary"
    )
    return encoded.withColumn("n_tokens", (length("ids") / id_bytes).cast("long"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_bytes: int = 4) -> DataFrame:
    """Decode the packed `ids` into the `text` column, adding or replacing it.

    Null `ids` and out-of-vocabulary ids decode to the empty string. Special tokens decode to their
    strings, an end-of-word marker becomes a space, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = vocabulary.spellings

    @arrow_udf("string")
    def decode_batch(column: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for rows in slice_by_weight(pc.binary_length(column).to_numpy(), SLICE_BYTES):
            ids, offsets = unpack_binary_column(column[rows], f"<u{id_bytes}")
            clipped_ids = np.minimum(ids, np.uint32(len(token_bytes) - 1))
            raw_texts = concat_parts(token_bytes, clipped_ids, offsets).to_pylist()
            texts.append(
                pa.array(
                    [raw.decode(errors="replace") for raw in raw_texts], pa.string()
                )
            )
        return pa.concat_arrays(texts)

    return limit_arrow_batch_size(encoded).withColumn(
        "text", decode_batch(coalesce("ids", lit(b"")))
    )


def encode_block(
    parts: list[pa.Array], vocabulary: Vocabulary, id_bytes: int
) -> Iterator[pa.Array]:
    """Yield the packed token ids for each array of texts. All arrays share one `PairIndex`."""
    chunks, chunk_offsets = zip(*map(_split_into_chunks, parts))
    chunks = pa.chunked_array(chunks).dictionary_encode().chunks
    words, word_offsets = _words(chunks[-1].dictionary.cast(pa.string()), vocabulary)
    word_ids = _encode_words(words.dictionary, vocabulary, np.dtype(f"<u{id_bytes}"))
    chunk_ids = concat_parts(word_ids, words.indices, word_offsets)
    for part, offsets in zip(chunks, chunk_offsets, strict=True):
        yield concat_parts(chunk_ids, part.indices, offsets)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins or punctuation follows a letter.

    Returns the chunks and each text's chunk offsets. No word spans a chunk boundary. Most chunks
    repeat, so only the distinct ones need further splitting.
    """
    data, offsets = unpack_binary_column(texts)
    candidates = np.flatnonzero(data < ord("0"))
    prev_bytes = data.take(candidates - 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _IS_WORD_BOUNDARY.take(
        prev_bytes.astype(np.uint16) << 8 | data.take(candidates)
    )
    after_multibyte = candidates[prev_bytes > 0x7F]
    is_boundary[
        after_multibyte[_IS_MULTIBYTE_SPACE_BYTE.take(data.take(after_multibyte - 2))]
    ] = False
    is_boundary[offsets] = True
    # The trailing empty chunk prevents Arrow from dropping an array of empty texts.
    boundaries = np.append(np.flatnonzero(is_boundary), len(data))
    return pack(data, boundaries), boundaries.searchsorted(offsets)


def _words(
    chunks: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all chunks, and each chunk's word offsets."""
    is_single_word, single_words = vocabulary.lone_words(chunks)
    words = [single_words]
    counts = np.ones(len(chunks), np.int64)
    remaining = np.flatnonzero(~is_single_word)
    for start in range(0, len(remaining), CHUNK_BATCH_SIZE):
        batch_indices = remaining[start : start + CHUNK_BATCH_SIZE]
        words_per_chunk = [
            vocabulary.words(chunk) for chunk in chunks.take(batch_indices).to_pylist()
        ]
        counts[batch_indices] = [len(chunk_words) for chunk_words in words_per_chunk]
        words.append(pa.array(list(chain.from_iterable(words_per_chunk)), pa.binary()))
    single_mask = is_single_word.repeat(counts)
    word_indices = (
        np.where(
            single_mask,
            single_mask.cumsum(),
            len(single_words) + (~single_mask).cumsum(),
        )
        - 1
    )
    return pa.concat_arrays(words).dictionary_encode().take(
        word_indices
    ), lengths_to_offsets(counts)


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, id_type: np.dtype
) -> pa.Array:
    ids, offsets = PairIndex(
        vocabulary.merges, *unpack_binary_column(words)
    ).merge_all()
    special_tokens = vocabulary.special_ids
    special_ids = pack(
        np.array([*special_tokens.values()], id_type),
        np.arange(len(special_tokens) + 1),
    )
    matched_special_ids = special_ids.take(
        pc.index_in(words, pa.array([*special_tokens], pa.binary()))
    )
    return pc.coalesce(matched_special_ids, pack(ids.astype(id_type), offsets))
