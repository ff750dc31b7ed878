"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

Any Zstandard decoder can read such a file sequentially, since the seek table is a skippable frame.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from lakeferry.llm.arrays import sizes_to_offsets

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class SeekableWriter:
    """Appends frames to a stream; `finish` adds the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = array("L")

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def add_skippable(self, metadata: bytes) -> None:
        """Add a skippable frame, which standard decoders ignore. The payload includes its own checksum."""
        payload = metadata + _checksum(metadata).to_bytes(4, "little")
        self._append(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(payload)) + payload, b""
        )

    def finish(self) -> None:
        table = np.array(self._entries, "<u4").tobytes()
        footer = struct.pack(
            _FOOTER,
            len(table) // _SEEK_ENTRY_DTYPE.itemsize,
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        )
        self._stream.write(
            struct.pack(_HEADER, _SEEK_TABLE_MAGIC, len(table) + len(footer))
            + table
            + footer
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.extend((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads individual frames of a file by index. Any corruption raises `OSError`."""

    def __init__(self, file: pa.NativeFile, read_ahead: int = 0):
        """Load the seek table. `read_ahead` is the minimum bytes to fetch at once, useful for sequential reads."""
        self._file, self._read_ahead = file, read_ahead
        self._buffer, self._buffer_start = b"", 0
        table_end = file.size() - _FOOTER_BYTES
        if table_end < _HEADER_BYTES:
            raise OSError("The file is too short for a seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end)
        )
        table_start = table_end - num_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (
            magic != _FOOTER_MAGIC
            or flags != _HAS_CHECKSUMS
            or table_start < _HEADER_BYTES
        ):
            raise OSError("The file does not end in a seek table with checksums")
        self._entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _SEEK_ENTRY_DTYPE
        )
        self._offsets = sizes_to_offsets(self._entries["stored"])
        if self._offsets[-1] + _HEADER_BYTES != table_start:
            raise OSError("The seek table does not describe the file")

    @property
    def content_offsets(self) -> np.ndarray:
        """The offset of each frame's content in the decompressed stream."""
        return sizes_to_offsets(self._entries["size"])

    def read(self, frame_index: int) -> bytes:
        compressed = self._stored(frame_index)
        entry = self._entries[frame_index]
        try:
            content = (
                zstandard.decompress(compressed)
                if zstandard.frame_content_size(compressed) == entry["size"]
                else None
            )
        except zstandard.ZstdError as error:
            raise OSError(f"Frame {frame_index} is damaged: {error}") from error
        if content is None or _checksum(content) != entry["checksum"]:
            raise OSError(
                f"Frame {frame_index} is damaged: it does not match the seek table"
            )
        return content

    def read_skippable(self, frame_index: int) -> bytes:
        payload = self._stored(frame_index)[_HEADER_BYTES:]
        if _checksum(payload[:-4]) != int.from_bytes(payload[-4:], "little"):
            raise OSError(
                f"Frame {frame_index} is damaged: it does not match its checksum"
            )
        return payload[:-4]

    def __len__(self) -> int:
        return len(self._entries)

    def _stored(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(max(end - start, self._read_ahead), start),
                start,
            )
        return self._buffer[start - self._buffer_start : end - self._buffer_start]


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
