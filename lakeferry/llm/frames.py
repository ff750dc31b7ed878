"""DataFrame helpers shared by the corpus operators."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.bloom import (
    build_bloom_filter,
    filter_definitely_absent,
    filter_possibly_present,
)
from lakeferry.operators.joins import MAX_BROADCAST_BYTES
from lakeferry.operators.lineage import materialize, materialize_and_measure
from lakeferry.session import apply_job_settings
from lakeferry.sources.estate import table_path

# At this load, the Bloom filter's false positive rate is about 1 in 35. Each block takes at most 128 bytes in memory.
KEYS_PER_FILTER_BLOCK = 64
MAX_FILTER_BLOCKS = MAX_BROADCAST_BYTES // 128


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return spark.read.parquet(table_path(input_dir, name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of `text`, used instead of the text as a grouping or join key."""
    # Spark adds no null filter for a non-nullable key, so inner and outer joins can reuse the same shuffle.
    return F.coalesce(
        F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16), F.lit(b"")
    )


def unused_column_names(rows: DataFrame, *wanted: str) -> list[str]:
    """Return temporary column names that do not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in wanted):
        prefix += "_"
    return [prefix + name for name in wanted]


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once regardless of downstream filters."""
    (name,) = unused_column_names(rows, "record")
    with_struct = rows.withColumn(name, F.explode(F.array(record)))
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map column from a single JSON literal, regardless of the number of elements."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def broadcast_if_small(rows: DataFrame, row_bytes_sql: str) -> DataFrame:
    """Materialize the typically small side of a join, and add a broadcast hint if its measured size allows.

    `row_bytes_sql` is a SQL expression for the in-memory size of one row. Larger tables use a shuffle join,
    where adaptive query execution splits the skewed keys.
    """
    table, size_bytes = materialize_and_measure(
        rows, f"coalesce(sum({row_bytes_sql}), 0)"
    )
    return F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    key: str,
    row_bytes_sql: str,
    how: str = "left",
    prepare: Callable[[DataFrame], DataFrame] = lambda docs: docs,
) -> DataFrame:
    """Join documents to sparse findings (`left` or `inner`), minimizing the amount of text shuffled.

    The findings are materialized and measured as in `broadcast_if_small`, and broadcast if they fit. If only a Bloom
    filter of their keys fits, the documents it rules out bypass the shuffle. Otherwise, all documents are shuffled.
    `docs` may be scanned twice, so add expensive columns in `prepare`, which processes each document only once.
    """
    table, (size_bytes, n_keys) = materialize_and_measure(
        findings, f"array(coalesce(sum({row_bytes_sql}), 0), count(*))"
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return prepare(docs).join(F.broadcast(table), key, how)
    # Force a sort-merge join: Spark estimates size from compressed bytes and might broadcast this oversized table.
    table = table.hint("merge")
    n_blocks = max(math.ceil(n_keys / KEYS_PER_FILTER_BLOCK), 1)
    if n_blocks > MAX_FILTER_BLOCKS:
        return prepare(docs).join(table, key, how)
    bloom_filter = F.broadcast(materialize(build_bloom_filter(table, [key], n_blocks)))
    joined = prepare(filter_possibly_present(docs, [key], bloom_filter)).join(
        table, key, how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        prepare(filter_definitely_absent(docs, [key], bloom_filter)),
        allowMissingColumns=True,
    )
