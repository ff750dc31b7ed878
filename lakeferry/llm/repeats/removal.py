"""Remove the repeated passages found by the suffix array from the documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown
from lakeferry.llm.arrays import (
    TextBuffer,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from lakeferry.llm.frames import unused_column_names, text_or_empty
from lakeferry.llm.repeats.anchors import Shape, find_repeated_anchors
from lakeferry.llm.repeats.buckets import (
    MAX_RANK,
    MAX_BUCKETS,
    RUNS_TYPE,
    find_repeated_runs,
)
from lakeferry.operators.lineage import materialize, materialize_and_measure, release
from lakeferry.session import apply_job_settings, using_shuffle_cleanup


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 2**24,
    bucket_suffixes: int = 200_000,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Adds `removed`, the maximal removed byte ranges (`start` to `end`, exclusive) in the UTF-8 encoding of `text`,
    and `kept_bytes`, the remaining content. The latter is binary because a range may end mid-character. Substrings
    are matched against the original input and never span documents; repeats within one document are kept. Each task
    fingerprints the anchors of about `bucket_bytes` of text, or sorts about `bucket_suffixes` suffixes.

    A null text is treated as empty. Rows with the same id, such as duplicate rows, are not deduplicated against
    each other, and null ids sort last. Texts may have any length. Every row is returned, and empty input gives
    empty output. Existing columns with the output names are replaced.
    """
    spark, shape = docs.sparkSession, Shape(min_bytes)
    apply_job_settings(spark)
    texts = docs.select(
        _rank().alias("rank"),
        _text_key().alias("key"),
        text_or_empty().cast("binary").alias("content"),
    )

    def get_num_buckets(total: int | None, per_bucket: int) -> int:
        return min(
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil((total or 0) / per_bucket),
            ),
            MAX_BUCKETS,
        )

    with using_shuffle_cleanup(spark):
        total_bytes = texts.agg(F.sum(F.length("content"))).first()[0]
        anchors = materialize(
            find_repeated_anchors(
                texts, shape, get_num_buckets(total_bytes, bucket_bytes)
            )
        )
        anchored_texts, num_suffixes = materialize_and_measure(
            texts.join(anchors, "key"), "coalesce(sum(size(positions)), 0)"
        )
        repeats = materialize(
            find_repeated_runs(
                anchored_texts,
                num_suffixes,
                shape,
                get_num_buckets(num_suffixes, bucket_suffixes),
            )
        )
    release(anchors, anchored_texts)

    rank_col, key_col, runs_col = unused_column_names(docs, "rank", "key", "runs")
    joined = docs.withColumns({rank_col: _rank(), key_col: _text_key()}).join(
        repeats.toDF(rank_col, key_col, runs_col), [rank_col, key_col], "left"
    )
    annotated = joined.withColumn(
        "removed", F.coalesce(runs_col, F.array().cast(RUNS_TYPE))
    ).drop(rank_col, key_col, runs_col)
    return with_column_no_pushdown(
        annotated,
        "kept_bytes",
        F.arrow_udf(_remove_spans, "binary")(text_or_empty(), "removed"),
    )


def _rank() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))


def _text_key() -> Column:
    """Return a hash key that distinguishes different texts with the same id."""
    return F.xxhash64(_rank(), text_or_empty())


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for contents, spans in batches:
        for rows, texts in TextBuffer.of(contents).blocks():
            starts, ends = (
                field.to_numpy() for field in spans[rows].flatten().flatten()
            )
            bounds = sizes_to_offsets(np.diff(spans[rows].offsets))
            kept_bytes = np.delete(
                texts.data,
                concat_ranges(
                    texts.offsets[offsets_to_run_ids(bounds)] + starts, ends - starts
                ),
            )
            yield TextBuffer(
                kept_bytes, texts.offsets - sizes_to_offsets(ends - starts)[bounds]
            ).to_arrow().cast(pa.binary())
