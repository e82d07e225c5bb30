"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard reader can decompress these files sequentially. Readers that parse the seek table
also get random access to individual frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from airtally.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts of the seek table.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER, HEADER_BYTES = "<II", 8
FOOTER, FOOTER_BYTES = "<IBI", 9
CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._sizes: list[tuple[int, int]] = []
        self.bytes_written = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if self._frame and len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._sizes), len(self._frame)
        self._frame += record
        return position

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes()
        seek_table += struct.pack(FOOTER, len(self._sizes), 0, SEEKABLE_MAGIC)
        self._stream.write(
            struct.pack(HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._sizes.append((len(compressed), len(self._frame)))
        self.bytes_written += len(compressed)
        self._frame.clear()


class SeekableReader:
    """Loads a file's seek table and reads individual frames on demand."""

    def __init__(self, stream: BinaryIO):
        file_size = stream.seek(0, 2)
        stream.seek(max(file_size - FOOTER_BYTES, 0))
        num_frames, flags, magic = struct.unpack(
            FOOTER, stream.read().ljust(FOOTER_BYTES)
        )
        num_fields = 3 if flags & CHECKSUM_FLAG else 2
        table_start = file_size - FOOTER_BYTES - 4 * num_fields * num_frames
        if magic != SEEKABLE_MAGIC or table_start < HEADER_BYTES:
            raise ValueError("The file does not end in a seek table")
        stream.seek(table_start)
        entries = np.frombuffer(
            stream.read(4 * num_fields * num_frames), "<u4"
        ).reshape(num_frames, num_fields)
        self._starts = lengths_to_offsets(entries[:, 0]).tolist()
        if self._starts[-1] != table_start - HEADER_BYTES:
            raise ValueError("The seek table does not match the size of the file")
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self.frame_count = num_frames

    def frame(self, frame_index: int) -> bytes:
        start, stop = self._starts[frame_index : frame_index + 2]
        self._stream.seek(start)
        return self._decompressor.decompress(self._stream.read(stop - start))
