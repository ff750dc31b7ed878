"""Text quality filtering based on per-document statistics and per-host boilerplate line detection."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import quote_identifier, with_column_no_pushdown
from lakeferry.llm.arrays import (
    WHITESPACE_TOKENIZER,
    TextBuffer,
    TokenizedTexts,
    count_per_run,
    offsets_to_run_ids,
    row_keys,
    make_struct_array,
    iter_text_blocks,
)
from lakeferry.llm.frames import (
    unused_column_names,
    join_findings,
    broadcast_if_small,
    text_digest,
    text_or_empty,
    with_struct_fields,
)
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.session import apply_job_settings

_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality checks, boilerplate detection, and the content left after cleaning.

    A line is boilerplate if it appears in more than `max_line_documents` documents of a host, or in at least
    `min_line_documents` documents that make up more than `max_line_share` of the host's documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_line_documents: int = 5
    max_line_share: float = 0.01
    max_line_documents: int = 100
    max_removed_percent: int = 50


def assess_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, boilerplate-free text and pass/fail flags to every document.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank
      lines that duplicate an earlier line), `n_repeat_words` (words in a trigram that repeats within the text).
    - `base_failed`: the text has too few words or too many repeated words.
    - `n_removed_lines`, `n_removed_words`, `clean_text`: the amount of boilerplate removed, and the remaining text.
    - `kept`: the text passes the base checks and retains enough words, by count and by share, after cleaning.

    Lines are normalized before comparison: lowercased, with digits mapped to zero and whitespace collapsed.
    Documents are deduplicated by text for counting, so duplicates do not mark each other as boilerplate. Documents
    with a null host are grouped as one host. A null text has no words, fails, and stays null. Texts are never
    truncated. Every row is returned. Existing columns with the output names are replaced.
    """
    apply_job_settings(docs.sparkSession)
    key_col, line_numbers_col, words_col = unused_column_names(
        docs, "key", "numbers", "words"
    )
    doc_key = F.struct(
        F.xxhash64(quote_identifier(host)).alias("host"), text_digest().alias("digest")
    )
    boilerplate = _find_boilerplate_lines(
        docs.select(doc_key.alias("key"), "text"), rules
    ).toDF(key_col, line_numbers_col, words_col)
    with_counts = partial(
        with_struct_fields,
        record=F.arrow_udf(_compute_quality_counts, _COUNTS_SCHEMA)(text_or_empty()),
    )
    keyed = with_column_no_pushdown(docs, key_col, doc_key)
    joined = join_findings(
        keyed,
        boilerplate,
        key_col,
        f"96 + 4 * size({line_numbers_col})",
        prepare=with_counts,
    )

    n_words = F.col("n_words")
    removed_words = F.coalesce(words_col, F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed_after_cleaning = (n_words - removed_words < rules.min_words) | (
        100 * removed_words > rules.max_removed_percent * n_words
    )
    output_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~failed_after_cleaning,
        "n_removed_lines": F.coalesce(F.array_size(line_numbers_col), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": removed_words,
        "clean_text": F.when(F.isnull(line_numbers_col), F.col("text")).otherwise(
            _remove_lines(F.col(line_numbers_col))
        ),
    }
    return joined.withColumns(output_columns).drop(key_col, line_numbers_col, words_col)


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with their original columns and the cleaned `text`."""
    wrapped = docs.select(
        F.struct("*").alias("row"), "text", F.col(quote_identifier(host)).alias("host")
    )
    passing_docs = assess_quality(wrapped, "host", rules).filter("kept")
    return passing_docs.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _find_boilerplate_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each `key` that has boilerplate."""
    hash_lines = F.arrow_udf(_hash_lines, "hashes array<long>, words array<int>")
    hashed = materialize(
        texts.select("key", hash_lines(text_or_empty()).alias("lines")).dropDuplicates(
            ["key"]
        )
    )
    candidate_lines = (
        hashed.select(
            "key.host", F.explode(F.array_distinct("lines.hashes")).alias("line")
        )
        .filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .filter(
            F.col("documents")
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    host_counts = hashed.groupBy("key.host").agg(F.count("*").alias("host_documents"))
    threshold = F.least(
        F.lit(rules.max_line_documents), rules.max_line_share * F.col("host_documents")
    )
    boilerplate_lines = (
        skew_join(candidate_lines, host_counts, ["host"])
        .filter(F.col("documents") > threshold)
        .select("host", "line")
    )
    lines = hashed.selectExpr(
        "key", "posexplode(arrays_zip(lines.hashes, lines.words)) AS (number, entry)"
    )
    return (
        lines.selectExpr(
            "key", "key.host", "entry.hashes AS line", "number", "entry.words"
        )
        .join(
            broadcast_if_small(boilerplate_lines, "32"), ["host", "line"], "left_semi"
        )
        .groupBy("key")
        .agg(F.collect_list("number").alias("numbers"), F.sum("words").alias("words"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    # Wrapping the lines in an array binds them to a lambda variable, so the text is split only once.
    return F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
                lambda i: lines[i],
            ),
            "\n",
        ),
    )[0]


def _hash_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the hash (null for blank lines) and word count of every normalized line in each text."""
    for texts in iter_text_blocks(batches):
        hashes, word_counts = [], []
        for text in texts.to_arrow().to_pylist():
            normalized = (
                text.decode(errors="replace")
                .lower()
                .encode()
                .translate(_DIGITS_TO_ZERO)
            )
            hashes.append([])
            word_counts.append([])
            for words in map(bytes.split, normalized.split(b"\n")):
                hashes[-1].append(
                    xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63
                    if words
                    else None
                )
                word_counts[-1].append(len(words))
        yield make_struct_array(
            hashes=pa.array(hashes, pa.list_(pa.int64())),
            words=pa.array(word_counts, pa.list_(pa.int32())),
        )


def _compute_quality_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    word_char_start_mask = bytes(
        byte not in WHITESPACE_TOKENIZER.separators and byte >> 6 != 0b10
        for byte in range(256)
    )
    for texts in iter_text_blocks(batches):
        words = WHITESPACE_TOKENIZER.split(texts)
        yield make_struct_array(
            n_words=np.diff(words.bounds),
            word_chars=_count_bytes(texts, word_char_start_mask),
            n_symbols=_count_bytes(texts, _SYMBOL_MASK),
            n_dup_lines=np.array(
                [_count_repeated_lines(text) for text in texts.to_arrow().to_pylist()]
            ),
            n_repeat_words=_count_repeated_words(words),
        )


def _count_bytes(texts: TextBuffer, byte_mask: bytes) -> np.ndarray:
    return count_per_run(
        np.frombuffer(texts.data.tobytes().translate(byte_mask), bool), texts.offsets
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_indices = offsets_to_run_ids(words.bounds)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_keys = row_keys(
        text_indices[:-2], words.ids[:-2], words.ids[1:-1], words.ids[2:]
    )[starts]
    order = np.argsort(trigram_keys)
    duplicates = np.flatnonzero(np.diff(trigram_keys[order]) == 0)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], np.newaxis] + np.arange(3)
    ] = True
    return count_per_run(is_repeated, words.bounds)
