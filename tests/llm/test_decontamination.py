import re
from itertools import groupby

import pyarrow as pa
import pytest

from lakeferry.llm import find_contamination, longest_matches, remove_contaminated
from lakeferry.llm.arrays import WHITESPACE_TOKENIZER, TextBuffer
from lakeferry.llm.expected import BENCHMARK_OVERLAP_SQL
from lakeferry.llm.jobs import contamination_report
from lakeferry.llm.suffix_array import SuffixArray
from lakeferry.session import create_local_dataframe
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    generate_fuzz_texts,
    create_numbered_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows

TEXT_FRAGMENTS = ["a ", "a ", "A,", "b ", "b\n", "B-", "é ", "É ", "7_"]


def create_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    runs = [
        list(run)
        for is_matched, run in groupby(
            range(len(words)), matched_positions.__contains__
        )
        if is_matched
    ]
    passages = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        passages,
        bool(matched_positions),
    )


def test_suffixes_are_sorted():
    words = WHITESPACE_TOKENIZER.split(
        TextBuffer.of(
            pa.array(
                ["a " * 99, "", *generate_fuzz_texts(["a ", "b "], 30, 60), "a " * 99]
            )
        )
    )
    suffix_array = SuffixArray(words)
    symbols = suffix_array._symbols.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, 2**22), (6, 700), (1, 700)])
def test_contamination_matches_brute_force(spark, window, shard_bytes):
    items = [
        (item_id, text + "b a b é a")
        for item_id, text in enumerate(
            generate_fuzz_texts(TEXT_FRAGMENTS, 25, 18, seed=1)
        )
    ]
    items += [
        (3, "7 7 7"),
        (3, "7 7 7"),
        (None, "É É É"),
        (100, None),
        (101, "?!"),
        (102, "unheard of"),
    ]
    texts = [
        None,
        "",
        "b a b",
        "é a",
        *generate_fuzz_texts(TEXT_FRAGMENTS, 150, 70),
        *(f"x {text} y {text}" for _, text in items[:12]),
    ]
    contamination_df = find_contamination(
        create_numbered_documents(spark, texts),
        create_benchmark(spark, items),
        window,
        shard_bytes,
    )
    actual = (
        contamination_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids", "passages", "contaminated")
        .toArrow()
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        brute_force_contamination(text, items, window) for text in texts
    ]


def test_longest_match_lengths_and_offsets_match_brute_force(spark):
    items = list(
        enumerate(
            [
                *generate_fuzz_texts(TEXT_FRAGMENTS, 8, 25, seed=2),
                generate_random_text(1, 40),
            ]
        )
    )
    texts = [
        *generate_fuzz_texts(TEXT_FRAGMENTS, 40, 50),
        *[f"so {generate_random_text(1, 30)}"] * 2,
        generate_random_text(1, 20),
        items[0][1],
    ]
    expected = []
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        for item_offset in range(len(item_words)):
            negated_length, doc_id, doc_offset = min(
                (
                    -next(
                        n
                        for n, (a, b) in enumerate(
                            zip(
                                [*item_words[item_offset:], 0],
                                [*doc_words[doc_offset:], 1],
                            )
                        )
                        if a != b
                    ),
                    doc_id,
                    doc_offset,
                )
                for doc_id, doc_words in enumerate(map(split_words, texts))
                for doc_offset in range(len(doc_words))
            )
            expected += [
                (str(item_id), item_offset, -negated_length, doc_id, doc_offset)
            ] * (-negated_length >= 3)
    matches_df = longest_matches(
        create_numbered_documents(spark, texts),
        create_benchmark(spark, items),
        min_words=3,
        shard_bytes=900,
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_handles_long_documents_and_multi_block_benchmark(spark):
    long_text = generate_random_text("long", 200_000)
    items = [
        (0, long_text),
        *((item_id, generate_random_text(item_id, 12)) for item_id in range(1, 600)),
    ]
    docs_df = create_numbered_documents(
        spark, [f"{generate_random_text(599, 12)} {long_text}", "again " * 300_000]
    )
    contamination_df = find_contamination(
        docs_df, create_benchmark(spark, [*items, (600, "again " * 50)])
    )
    assert collect_sorted_rows(contamination_df, "doc_id", "n_hit", "item_ids") == [
        (0, 200_012, ["0", "599"]),
        (1, 300_000, ["600"]),
    ]


def test_remove_contaminated_preserves_clean_rows(spark):
    clean_rows = [
        (None, None),
        (1, generate_random_text(1, 9)),
        (2, "fine"),
        (2, "fine"),
    ]
    docs_df = with_clashing_columns(
        create_documents(
            spark,
            [
                *clean_rows,
                (None, generate_random_text(1, 10).upper().replace("É", "é")),
            ],
        ),
        "n_hit",
    )
    benchmark_df = with_clashing_columns(
        create_benchmark(spark, [(1, generate_random_text(1, 30))]), "doc_id"
    )
    assert collect_sorted_rows(
        remove_contaminated(docs_df, benchmark_df), "doc_id", "text", "n_hit"
    ) == [(*row, "mine") for row in clean_rows]
    assert_clashing_columns_preserved(find_contamination(docs_df, benchmark_df))


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents(spark, []), create_benchmark(spark, [(1, "item")])
        ).count()
        == 0
    )
    assert (
        remove_contaminated(
            create_numbered_documents(spark, ["item"]), create_benchmark(spark, [])
        ).count()
        == 1
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        contamination_report(spark, sample_dir), sample_dir, BENCHMARK_OVERLAP_SQL
    )
