"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "key _key __key row record _record digest _digest text_digest id node block piece _piece cell _cell _rate rank "
    "_rank starts _starts content words _words lines count host span spans body found wide tokens a.b c`d"
).split()


def create_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_local_dataframe(spark, full_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert len(table) and len(set(table.column_names)) == len(table.column_names)
    assert all(set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS)


def generate_random_text(seed: object, num_words: int) -> str:
    """Generate reproducible random words. In practice, different seeds share no word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def generate_fuzz_texts(
    fragments: Sequence[str], num_texts: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Generate texts by randomly concatenating a small set of fragments to exercise their combinations."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(num_texts)
    ]
