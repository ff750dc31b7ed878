import re
from collections import Counter

import pytest

from lakeferry.llm import QualityRules, assess_quality, filter_by_quality
from lakeferry.llm.jobs import quality_report
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    generate_fuzz_texts,
    create_numbered_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import read_input, collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def brute_force_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    fragments = [*"ab#|é😀\xa0\x1c\v\r\n\n", " ", " ", " a ", " b "]
    texts = [
        None,
        "",
        " \n \n",
        *generate_fuzz_texts(fragments, 400, 120),
        generate_random_text(1, 3000) * 150,
        "x " * 200_000,
    ]
    expected = [
        (doc_id, *brute_force_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            assess_quality(create_numbered_documents(spark, texts)), *METRIC_COLUMNS
        )
        == expected
    )


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, join_plan
):
    boilerplate = generate_random_text("menu", 40)
    variants = [
        f"{boilerplate} 2001",
        f"  {boilerplate.upper()}\t1999\r",
        *[f"{boilerplate} 2024"] * 4,
    ]
    rows = [
        (doc_id, f"{line}\n{generate_random_text(doc_id, 60)}\n\n{line}x", "en", "shop")
        for doc_id, line in enumerate(variants)
    ]
    rows += [
        (6, f"{generate_random_text(6, 20)}\n{boilerplate} 2024", "en", "shop"),
        (7, f"{boilerplate} 2024\n{generate_random_text(7, 20)}", "en", "blog"),
    ]
    rules = QualityRules(max_repeat_percent=100, min_line_documents=6)
    assessed_df = assess_quality(create_documents(spark, rows), rules=rules)
    assert collect_sorted_rows(
        assessed_df,
        "doc_id",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "clean_text",
    ) == [
        *(
            (doc_id, True, 1, 41, text.partition("\n")[2])
            for doc_id, text, *_ in rows[:6]
        ),
        (6, False, 1, 41, generate_random_text(6, 20)),
        (7, True, 0, 0, rows[7][1]),
    ]


def test_rejects_documents_by_remaining_word_count_or_removed_fraction(spark):
    word_counts = [(1, 50), (1, 49), (60, 60), (60, 59)]
    texts = [
        f"{generate_random_text('menu', num_boilerplate_words)}\n{generate_random_text((num_boilerplate_words, num_body_words), num_body_words)}"
        for num_boilerplate_words, num_body_words in word_counts
    ]
    assessed_df = assess_quality(
        create_numbered_documents(spark, texts),
        rules=QualityRules(min_line_documents=2),
    )
    assert collect_sorted_rows(assessed_df, "doc_id", "base_failed", "kept") == [
        (n, False, n % 2 == 0) for n in range(4)
    ]


def test_removes_lines_above_relative_or_absolute_frequency_threshold(spark):
    rows = [
        (
            n,
            f"{generate_random_text(n, 3)}\n{'rare' * (n < 5)}\n{'common' * (n < 9)}",
            "en",
            None,
        )
        for n in range(20)
    ]
    for rules, expected_removed_count in [
        (QualityRules(max_line_share=0.24), 14),
        (QualityRules(max_line_share=0.25), 9),
        (QualityRules(max_line_share=1, max_line_documents=8), 9),
        (QualityRules(max_line_share=1, max_line_documents=9), 0),
    ]:
        assert collect_sorted_rows(
            assess_quality(create_documents(spark, rows), rules=rules)
            .groupBy()
            .sum("n_removed_lines")
        ) == [(expected_removed_count,)]


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    rows = [(i % 7 or None, generate_random_text(1, 60)) for i in range(30)]
    docs_df = create_documents(spark, [*rows, (40, None), (41, "short")])
    assert collect_sorted_rows(filter_by_quality(docs_df)) == collect_sorted_rows(
        create_documents(spark, rows)
    )


def test_handles_empty_input_and_clashing_columns(spark, join_plan):
    assert (
        assess_quality(create_documents(spark, [])).count()
        == filter_by_quality(create_documents(spark, [])).count()
        == 0
    )
    docs_df = with_clashing_columns(
        create_numbered_documents(
            spark, [f"Home\n{generate_random_text(n, 60)}" for n in range(6)]
        ),
        "kept",
        "n_words",
    )
    assert_clashing_columns_preserved(assess_quality(docs_df, host="a.b"))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "kept") == [
        (n, generate_random_text(n, 60), "mine") for n in range(6)
    ]


def test_report_matches_brute_force_and_keeps_most_documents(spark, sample_dir):
    rows = collect_sorted_rows(
        quality_report(spark, sample_dir), *METRIC_COLUMNS, "kept"
    )
    expected = [
        (doc["doc_id"], *brute_force_counts(doc["text"]))
        for doc in read_input(sample_dir, "documents")
    ]
    assert [row[:-1] for row in rows] == sorted(expected)
    outcome_counts = Counter(row[-2:] for row in rows)
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, False] < outcome_counts[False, True] / 50
    )
