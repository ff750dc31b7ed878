import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeferry.llm import chars_within, token_count, truncated, with_prefix_counts
from lakeferry.llm.jobs import token_count_report
from lakeferry.llm.segments import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    generate_fuzz_texts,
    create_numbered_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import read_input, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"aeht1.,!'<|>-é日😀́",
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\xa0", " ", "　", "\x85", "\x1c", "\0"),
    *("the", "ing", "'re", "'ll", "'s", "2024", "<|endoftext|>", "<|endof", "À"),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_tokenizer(spark, path, count):
    texts = [
        *generate_fuzz_texts(TEXT_FRAGMENTS, 1500, 14),
        generate_random_text(1, 80),
        "a" * 300,
        " " * 70 + "x",
        "=" * 200,
    ]
    for text, counts in collect_sorted_rows(
        with_prefix_counts(create_numbered_documents(spark, texts), path),
        "text",
        "prefix_tokens",
    ):
        assert counts == [
            count(text[:length]) for length in range(len(text) + 1)
        ], repr(text)


def test_truncation_keeps_longest_prefix_within_token_budget(spark, path, count):
    docs_df = create_numbered_documents(
        spark,
        ["international understanding 😀😀 of it", "", generate_random_text(2, 20)],
    )
    budgets_df = with_prefix_counts(docs_df, path).withColumn(
        "budget", F.explode(F.lit([-1, 0, 1, 2, 3, 5, 1000]))
    )
    for text, budget, length, truncated_text in collect_sorted_rows(
        budgets_df.select(
            "text",
            "budget",
            chars_within(F.col("budget")).alias("n"),
            truncated(F.col("budget")),
        )
    ):
        assert length == max(
            size
            for size in range(len(text) + 1)
            if count(text[:size]) <= max(budget, 0)
        )
        assert truncated_text == text[:length]


def test_handles_null_empty_duplicate_and_very_long_texts(spark, path, count):
    rows = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, generate_random_text(3, 2000) * 400),
        (4, "ab" * 100_000),
    ]
    counts_df = with_prefix_counts(create_documents(spark, rows, 1), path).select(
        "doc_id", token_count()
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, count(text)) for doc_id, text in rows
    ]


def test_invalid_utf8_counts_as_replacement_character(spark, path, count):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_rows(
        with_prefix_counts(invalid_utf8_df, path).select(token_count())
    ) == [(count("a\ufffdb"),)]


def test_handles_empty_input_and_clashing_columns(spark, path):
    assert with_prefix_counts(create_documents(spark, []), path).count() == 0
    docs_df = with_clashing_columns(
        create_numbered_documents(spark, ["a b"]), "prefix_tokens"
    )
    assert_clashing_columns_preserved(with_prefix_counts(docs_df, path))


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(
            create_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_report_matches_tokenizer(spark, sample_dir, count):
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            num_tokens := count(doc["text"]),
            num_tokens > 512,
        )
        for doc in read_input(sample_dir, "documents")
    ]
    assert collect_sorted_rows(
        token_count_report(spark, sample_dir).drop("chars_within_limit")
    ) == sorted(expected)
