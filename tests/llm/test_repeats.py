import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest

from lakeferry.llm import remove_repeated_passages
from lakeferry.llm.jobs import repeated_passage_report
from lakeferry.llm.repeats.sorting import common_prefix_lengths, multikey_quicksort
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    generate_fuzz_texts,
    create_numbered_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, read_input, collect_sorted_rows


def brute_force_remove_repeats(rows, min_length=50):
    """Return (doc_id, removed spans, remaining bytes) for each row after removing passages seen in earlier documents."""
    seen_windows, results = set(), []
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0])), lambda row: row[0]
    ):
        contents = [(text or "").encode() for _, text in group]
        for content in contents:
            removal_mask = bytearray(len(content))
            for start in range(len(content) - min_length + 1):
                if content[start : start + min_length] in seen_windows:
                    removal_mask[start : start + min_length] = b"\1" * min_length
            kept_bytes = bytes(
                byte
                for byte, is_removed in zip(content, removal_mask)
                if not is_removed
            )
            results.append(
                (
                    doc_id,
                    [match.span() for match in re.finditer(b"\1+", removal_mask)],
                    kept_bytes,
                )
            )
        seen_windows.update(
            text[start : start + min_length]
            for text in contents
            for start in range(len(text) - min_length + 1)
        )
    return sort_rows(results)


def collect_results(result_df):
    rows = result_df.select("doc_id", "removed", "kept_bytes").collect()
    return sort_rows(
        (doc_id, list(map(tuple, removed_spans)), bytes(kept_bytes))
        for doc_id, removed_spans, kept_bytes in rows
    )


@pytest.mark.parametrize("shape", [(0, 5), (1, 5), (3000, 19), (500, 8)])
def test_multikey_quicksort(shape):
    rows = np.random.default_rng(1).choice(
        np.array([0, 0, 0, 0, 0, 0, 1, 255], np.uint8), shape
    )
    sorted_rows = rows[multikey_quicksort(rows)]
    assert sorted_rows.tolist() == sorted(rows.tolist())
    for previous_row, row, prefix_length in zip(
        sorted_rows, sorted_rows[1:], common_prefix_lengths(sorted_rows)[1:]
    ):
        assert prefix_length == [*(previous_row != row), True].index(True)


@pytest.mark.parametrize(
    ("length", "parts"),
    [(50, ["ab" * 9, "é" * 7, "\0" * 11, "x"]), (8, "abé\0"), (17, "ab")],
)
def test_dense_repeats_match_brute_force(spark, length, parts):
    rows = list(enumerate(generate_fuzz_texts(parts, 120, 70)))
    result_df = remove_repeated_passages(
        create_documents(spark, rows), length, bucket_suffixes=2000
    )
    assert collect_results(result_df) == brute_force_remove_repeats(rows, length)


def test_detects_minimum_length_repeat_at_every_offset(spark):
    source_text = generate_random_text("source", 200).replace("é", "e")
    texts = [
        source_text,
        *(f"#{source_text[i * 7 : i * 7 + 50 - i % 2]}#" for i in range(150)),
    ]
    rows = list(enumerate(texts))
    assert collect_results(
        remove_repeated_passages(create_documents(spark, rows))
    ) == brute_force_remove_repeats(rows)


def test_deduplicates_frequent_passage_across_buckets(spark, as_if_large):
    passage = generate_random_text("everywhere", 11)
    rng = random.Random(0)
    rows = [
        (
            rng.randrange(10**6),
            generate_random_text(n % 9, 2)
            + passage[rng.randrange(12) :]
            + generate_random_text(n % 13, n % 3),
        )
        for n in range(600)
    ]
    assert collect_results(
        remove_repeated_passages(create_documents(spark, rows), bucket_suffixes=100)
    ) == brute_force_remove_repeats(rows)


def test_handles_nulls_ties_duplicates_long_texts_and_clashing_columns(spark):
    text = generate_random_text(1, 30)
    long_text = generate_random_text("long", 100_000)
    rows = [
        (5, text),
        (5, text),
        (5, f"also {text}"),
        (None, text),
        (None, generate_random_text(2, 30)),
        (None, generate_random_text(2, 30)),
    ]
    rows += [
        (-1, None),
        (0, ""),
        (6, text[:49]),
        (7, generate_random_text(3, 20) * 2),
        (8, long_text),
        (9, f"{long_text[99:]} {text}"),
    ]
    rows += [(10, "a" * 60_000), (11, f"b{'a' * 70_000}b")]
    result_df = remove_repeated_passages(
        with_clashing_columns(create_documents(spark, rows), "removed", "kept_bytes")
    )
    assert collect_results(result_df) == brute_force_remove_repeats(rows)
    assert_clashing_columns_preserved(result_df)


@pytest.mark.parametrize("texts", [[], [None], ["short", generate_random_text(1, 50)]])
def test_input_without_repeats_is_unchanged(spark, texts):
    assert collect_results(
        remove_repeated_passages(create_numbered_documents(spark, texts))
    ) == brute_force_remove_repeats(list(enumerate(texts)))


def test_report_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_input(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            num_bytes := len(texts[doc_id].encode()),
            num_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, removed_spans, kept_bytes in brute_force_remove_repeats(
            texts.items()
        )
    ]
    assert collect_sorted_rows(repeated_passage_report(spark, sample_dir)) == expected
