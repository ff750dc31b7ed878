"""Compute the exact token count of every prefix of a text by dynamic programming over byte-pair encodings (BPE).

Dropping the last token of a BPE encoding leaves the encoding of the shorter text. Each prefix therefore ends in
the unique token that can follow the last token of the prefix before it, and its count is that prefix's plus one.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeferry.llm.arrays import (
    TextBuffer,
    sizes_to_offsets,
    distinct,
    make_list_array,
    concat_ranges,
    iter_text_blocks,
)
from lakeferry.llm.frames import text_or_empty
from lakeferry.llm.segments import LETTERS, fully_matches, split_segments
from lakeferry.session import apply_job_settings

_BLOCK_BYTES = 2**22
# A task clears its token-pair compatibility cache once it exceeds this many entries.
_MAX_CACHED_PAIRS = 1_000_000


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `prefix_tokens`, where entry `i` is the token count of the first `i` code points of `text`.

    Each entry equals the count from tokenizing that prefix alone, so the entries are not necessarily monotonic.
    The tokenizer must be a byte-level BPE in the format of the `tokenizers` library; special tokens in a text
    count as one token each, and none are added. Null or empty text yields `[0]`, and invalid UTF-8 is read as
    U+FFFD. Every row is kept and processed independently, in time and memory linear in its text length. An
    existing `prefix_tokens` column is replaced.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(tokenizer_json))
    apply_job_settings(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("array<int>")
    def count_prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _PrefixCounter(Tokenizer.from_str(tokenizer_broadcast.value))
        return map(counter.count, iter_text_blocks(batches, _BLOCK_BYTES))

    return docs.withColumn(
        "prefix_tokens", count_prefixes(F.make_valid_utf8(text_or_empty()))
    )


def token_count(prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def chars_within(
    max_tokens: Column | int, prefix_tokens: Column | str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix within `max_tokens`, or 0 if the limit is negative."""
    within_limit = F.transform(
        prefix_tokens, lambda count: count <= F.greatest(F.lit(max_tokens), F.lit(0))
    )
    return (
        F.size(prefix_tokens) - F.array_position(F.reverse(within_limit), True)
    ).cast("int")


def truncated(
    max_tokens: Column | int,
    text: Column | str = "text",
    prefix_tokens: Column | str = "prefix_tokens",
) -> Column:
    """Truncate the text to the longest prefix that re-encodes to at most `max_tokens` tokens."""
    return F.left(text, chars_within(max_tokens, prefix_tokens))


def _require_byte_level_bpe(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            re.search(r"[\s.,!?;:]", token["content"])
            for token in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Prefix counts need a plain byte-level BPE tokenizer")


def _byte_symbols() -> str:
    """Return the byte-to-Unicode table: visible Latin-1 maps to itself, other bytes to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    )


class _LazyCache(dict):
    """Dictionary that computes and caches each value on first access."""

    __slots__ = ("compute", "endings")

    def __init__(self, compute: Callable[[Any], Any]):
        self.compute = compute

    def __missing__(self, key: Any) -> Any:
        value = self[key] = self.compute(key)
        return value


class _PrefixCounter:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._symbols = _byte_symbols()
        self._tokens = {token: token for token in tokenizer.get_vocab()}
        self._beginnings = {
            token[:size] for token in self._tokens for size in range(len(token) + 1)
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        self._followable = _LazyCache(
            lambda token: _LazyCache(lambda previous: self._may_follow(previous, token))
        )
        self._states = _LazyCache(self._state)

    def count(self, texts: TextBuffer) -> pa.ListArray:
        """Return each text's prefix token counts at every code point boundary."""
        segments = split_segments(texts)
        vocab = TextBuffer.of(segments.vocabulary)
        deltas = self._steps(vocab)[
            concat_ranges(
                vocab.offsets[segments.ids], np.diff(vocab.offsets)[segments.ids]
            )
        ]
        # Insert a delta before each text to reset the cumulative sum and represent the empty prefix.
        totals = np.diff(sizes_to_offsets(deltas)[texts.offsets[:-1]], prepend=0)
        counts = np.cumsum(
            np.insert(deltas.astype(np.int32), texts.offsets[:-1], -totals),
            dtype=np.int32,
        )
        continuation_offsets = np.flatnonzero((texts.data & 0xC0) == 0x80)
        mid_char_indices = (
            continuation_offsets
            + np.searchsorted(texts.offsets, continuation_offsets, "right")
            - 1
        )
        bounds = (
            texts.offsets
            - np.searchsorted(continuation_offsets, texts.offsets)
            + np.arange(texts.size + 1)
        )
        return make_list_array(np.delete(counts, mid_char_indices), bounds)

    def _steps(self, segments: TextBuffer) -> np.ndarray:
        """Return the delta that each byte contributes to its segment's prefix token count."""
        raw = segments.data.tobytes()
        split_offsets = []
        special_spans = []
        unstable_spans = []
        for index in np.flatnonzero(
            ~fully_matches(segments.to_arrow(), f" ?{LETTERS}")
        ):
            start, end = segments.offsets[index : index + 2].tolist()
            previous_start, previous_piece = start, ""
            for piece, is_special in self._pieces(raw[start:end].decode()):
                split_offsets.append(start)
                for length in _unstable_prefix_lengths(
                    previous_piece, piece, is_special
                ):
                    unstable_spans.append(
                        (previous_start, start + len(piece[:length].encode()))
                    )
                previous_start, previous_piece, start = (
                    start,
                    piece,
                    start + len(piece.encode()),
                )
                if is_special:
                    special_spans.append((previous_start, start))

        pieces = TextBuffer(
            segments.data,
            distinct(np.append(segments.offsets, np.array(split_offsets, np.int64))),
        )
        counts = self._count_in_pieces(pieces)
        for start, end in special_spans:
            counts[start:end] = 1
        deltas = np.diff(counts, prepend=0)
        deltas[pieces.offsets[:-1]] = counts[pieces.offsets[:-1]]
        totals = sizes_to_offsets(deltas)
        corrected_totals = [
            totals[start] + self._length(raw[start:end].decode())
            for start, end in unstable_spans
        ]
        totals[[end for _, end in unstable_spans]] = corrected_totals
        return np.diff(totals).astype(np.int16)

    def _pieces(self, segment: str) -> Iterator[tuple[str, bool]]:
        """Split a segment into pre-tokens and special tokens, yielding `(piece, is_special)` pairs."""
        for index, part in enumerate(self._specials.split(segment)):
            if index % 2:
                yield part, True
            else:
                yield from (
                    (part[start:end], False)
                    for _, (start, end) in self._splitter.pre_tokenize_str(part)
                )

    def _count_in_pieces(self, pieces: TextBuffer) -> np.ndarray:
        """Count prefix tokens per piece by dynamic programming, sorting so shared prefixes are computed once."""
        if sum(map(len, self._followable.values())) > _MAX_CACHED_PAIRS:
            for pair_cache in self._followable.values():
                pair_cache.clear()
        order = pc.sort_indices(pieces.to_arrow())
        ordered = TextBuffer.of(pieces.to_arrow().take(order))
        raw = ordered.data.tobytes()
        sizes = np.diff(ordered.offsets)
        n = int(sizes.max(initial=0)) + 1
        states = [self._states[""]] * n
        last_tokens = [""] * n
        counts = array("i", [0]) * n
        all_counts = array("i")
        for (start, end), length in zip(
            pairwise(ordered.offsets.tolist()), _common_prefix_lengths(ordered).tolist()
        ):
            state = states[length]
            for byte in raw[start + length : end]:
                length += 1
                states[length] = state = state[byte]
                for token, size, can_follow in state.endings:
                    if can_follow[last_tokens[length - size]]:
                        last_tokens[length], counts[length] = (
                            token,
                            counts[length - size] + 1,
                        )
                        break
            all_counts += counts[1 : length + 1]
        result = np.empty(len(raw), np.int32)
        result[concat_ranges(pieces.offsets[order.to_numpy()], sizes)] = all_counts
        return result

    def _state(self, prefix: str) -> _LazyCache:
        """Build a state of the vocabulary's Aho-Corasick automaton, including the tokens that end at it."""

        def get_next_state(byte: int) -> _LazyCache:
            candidate = prefix + self._symbols[byte]
            while candidate not in self._beginnings:
                candidate = candidate[1:]
            return self._states[candidate]

        state = _LazyCache(get_next_state)
        tokens = filter(
            None, (self._tokens.get(prefix[start:]) for start in range(len(prefix)))
        )
        state.endings = [
            (token, len(token), self._followable[token]) for token in tokens
        ]
        return state

    def _may_follow(self, previous: str, token: str) -> bool:
        return [tok.value for tok in self._model.tokenize(previous + token)] == [
            *filter(None, (previous, token))
        ]

    def _length(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))


def _unstable_prefix_lengths(
    previous_piece: str, piece: str, is_special: bool
) -> range:
    """Return the prefix lengths of `piece`, in characters, at which truncation would change pre-tokenization.

    This happens inside a special token or a contraction, and where the last character of a whitespace run was
    split into the next piece. These few prefixes are re-tokenized from the start of the previous piece.
    """
    if is_special or piece in ("'re", "'ve", "'ll"):
        return range(1, len(piece))
    return range(1, 2) if previous_piece.isspace() and piece[0].isspace() else range(0)


def _common_prefix_lengths(texts: TextBuffer) -> np.ndarray:
    """Return the byte length of each text's longest common prefix with the previous one. Texts must be non-empty."""
    starts = texts.offsets[:-1]
    sizes = np.diff(texts.offsets)
    previous_sizes = np.append(0, sizes)[:-1]
    mismatches = np.flatnonzero(
        texts.data != texts.data[concat_ranges(starts - previous_sizes, sizes)]
    )
    first_mismatch = np.append(mismatches, len(texts.data))[
        np.searchsorted(mismatches, starts)
    ]
    return np.minimum(first_mismatch - starts, np.minimum(sizes, previous_sizes))
