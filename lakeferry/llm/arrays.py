"""NumPy and Arrow helpers for processing text in blocks of a few megabytes within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2**21


class TextBuffer(NamedTuple):
    """UTF-8 texts in a contiguous buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        values = column.cast(pa.large_binary())
        if values.null_count:
            values = values.fill_null(b"")
        if not len(values):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def blocks(self, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, Self]]:
        """Yield (row slice, block) pairs for evenly sized blocks of about `block_bytes` bytes.

        Texts are never split, so a long text can push its block over the target size.
        """
        num_blocks = max(1, round(len(self.data) / block_bytes))
        start_rows = np.searchsorted(
            self.offsets, np.arange(num_blocks) * len(self.data) // num_blocks
        )
        for start_row, end_row in pairwise(
            distinct(np.append(start_rows, self.size)).tolist()
        ):
            start, end = self.offsets[[start_row, end_row]]
            yield slice(start_row, end_row), type(self)(
                self.data[start:end], self.offsets[start_row : end_row + 1] - start
            )


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBuffer]:
    """Split a stream of batches into text blocks of about `block_bytes` bytes, preserving order."""
    for batch in batches:
        for _, block in TextBuffer.of(batch).blocks(block_bytes):
            yield block


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, where the words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.LargeBinaryArray


class WordTokenizer(NamedTuple):
    """Tokenizer that splits on any byte in `separators` and optionally lowercases ASCII letters."""

    separators: bytes
    lower_case: bool = False

    def split(self, texts: TextBuffer) -> TokenizedTexts:
        raw = texts.data.tobytes().lower() if self.lower_case else texts.data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(byte not in self.separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        words = TextBuffer(
            np.frombuffer(raw.translate(None, self.separators), np.uint8),
            sizes_to_offsets(ends - starts),
        )
        encoded = words.to_arrow().dictionary_encode()
        return TokenizedTexts(
            encoded.indices.to_numpy(),
            np.searchsorted(starts, texts.offsets),
            encoded.dictionary,
        )


WHITESPACE_TOKENIZER = WordTokenizer(b" \t\n\v\f\r")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_run(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    indexes = np.repeat(starts - offsets[:-1], sizes)
    indexes += np.arange(offsets[-1])
    return indexes


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def row_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode each row of small non-negative integers as one integer key. Keys are equal only for equal rows."""
    keys = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if key_range * base >= 2**63:
            keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * base + column
        key_range = key_range * base
    return keys


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
