"""Split texts at boundaries that no token crosses, so that each distinct segment is tokenized only once."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.arrays import TextBuffer, TokenizedTexts

# ASCII and Latin-1 letters.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"

_BLANK = 1
_STOP = 2
_VISIBLE = 4
_ALPHANUMERIC = 8
_BYTE_CLASSES = bytes(
    _BLANK * (byte in b" \t\r\n")
    | _STOP * (byte in b".,!?;:")
    | _VISIBLE * (byte > 0x20)
    | _ALPHANUMERIC * bytes([byte]).isalnum()
    for byte in range(256)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


def split_segments(texts: TextBuffer) -> TokenizedTexts:
    """Split before whitespace that follows non-whitespace, and before any of `.,!?;:` after a letter or digit."""
    classes = np.frombuffer(texts.data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(classes) + 1, bool)
    # Shifting right by two bits aligns _VISIBLE with _BLANK and _ALPHANUMERIC with _STOP.
    is_boundary[1:-1] = (classes[:-1] >> 2) & classes[1:]
    after_multibyte = np.flatnonzero(is_boundary[2:] & (texts.data[1:] >= 0x80)) + 2
    is_boundary[
        after_multibyte[
            np.isin(texts.data[after_multibyte - 2], _UNICODE_WHITESPACE_BYTES)
        ]
    ] = False
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = TextBuffer(texts.data, boundaries).to_arrow().dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, texts.offsets),
        encoded.dictionary,
    )


def fully_matches(segments: pa.LargeBinaryArray, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(
        segments.view(pa.large_string()), rf"\A{pattern}\z"
    )
    return matches.to_numpy(zero_copy_only=False)
