"""Partition documents into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes below a set of candidate boundaries, and adds candidates where a splitter is
still too far from its target. The passes read only keys and sizes; the documents are shuffled once.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown
from lakeferry.llm.frames import collection_literal, unused_column_names, text_or_empty
from lakeferry.operators.lineage import materialize, release
from lakeferry.operators.numbering import number_rows

ROW_OVERHEAD_BYTES = 16

_SAMPLES_PER_SPLITTER = 64
_SAMPLES_PER_PASS = 2**16
# Caps the total partitions that shards are split into, which bounds the histogram regardless of corpus size.
_MAX_PIECES = 2**16


class _HistogramBin(NamedTuple):
    """Key range, row count and total bytes of the rows between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int


class _Splitters(NamedTuple):
    """The refined histogram bins (`cells`) and the split point chosen for each target.

    Target `i` is nearest to the start of `cells[cuts[i]]`, unless it falls among rows that share a key in `ties`.
    `ties` maps each such key to the total bytes below it.
    """

    cells: list[_HistogramBin]
    cuts: list[int]
    ties: dict[int, int]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    task_bytes: int = 2**30,
) -> DataFrame:
    """Add each row's `size` in bytes, its `shard`, and its `slot`, a zero-based index within the shard.

    Shards are consecutive ranges of the integer `key`, by default a hash of `doc_id` and `text` that shuffles the
    corpus. Every boundary lies within `tolerance` (a fraction of the shard size) of its ideal offset, or else at the
    nearest row boundary. A shard larger than `task_bytes` is sorted and numbered by several tasks.

    The size is the text's UTF-8 length (zero for null) plus 16. Null keys sort first. Rows with the same key, such
    as duplicate rows, are ordered by `doc_id` and split across shards where needed. Shards may be empty if there
    are too few rows, or next to a text larger than a shard. Empty input gives empty output. Existing columns with
    the output names are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key_col, size_col, partition_col = unused_column_names(docs, "key", "size", "piece")
    key = F.xxhash64(F.lit("shard"), "doc_id", "text") if key is None else key
    keyed = docs.withColumns(
        {
            key_col: F.coalesce(key.cast("long"), F.lit(-(2**63))),
            size_col: F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES,
        }
    )
    sizes = materialize(
        keyed.select(F.col(key_col).alias("key"), F.col(size_col).alias("size"))
    )
    bins = _build_histogram(sizes, [-(2**63)])
    shard_bytes = sum(bin_.size for bin_ in bins) / num_shards
    partitions_per_shard = max(
        1, min(math.ceil(shard_bytes / task_bytes), _MAX_PIECES // num_shards)
    )
    boundaries = range(1, num_shards * partitions_per_shard)
    targets = [shard_bytes * i / partitions_per_shard for i in boundaries]
    # A boundary inside a shard only balances tasks, and need not be precise.
    tolerances = [
        shard_bytes
        * (0.1 / partitions_per_shard if i % partitions_per_shard else tolerance)
        for i in boundaries
    ]
    bins, split_indices, ties = _refine_splitters(sizes, bins, targets, tolerances)
    release(sizes)

    assigned = _with_rank(
        keyed,
        partition_col,
        key_col,
        [bins[i].low for i in split_indices if i < len(bins)],
    )
    cumulative_rows = [
        0,
        *accumulate(0 if bin_.low in ties else bin_.rows for bin_ in bins),
    ]
    rows_per_partition = [
        cumulative_rows[end] - cumulative_rows[start]
        for start, end in pairwise([0, *split_indices, len(bins)])
    ]
    if ties:
        is_tied = F.col(key_col).isin(*ties)
        tied_rows = _split_tied_rows(
            keyed.filter(is_tied), key_col, size_col, ties, targets
        )
        assigned = assigned.filter(~is_tied).union(tied_rows.select("row.*", "piece"))
        for partition_id, row_count in tied_rows.groupBy("piece").count().collect():
            rows_per_partition[partition_id] += row_count
    row_offsets = [0, *accumulate(rows_per_partition[:-1])]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    index_in_partition = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, "doc_id")
        )
        - 1
    )
    output_columns = {
        "size": F.col(size_col),
        "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast("int"),
        "slot": F.get(collection_literal(slot_offsets, "array<bigint>"), partition_col)
        + index_in_partition,
    }
    return (
        assigned.repartitionById(len(slot_offsets), partition_col)
        .withColumns(output_columns)
        .drop(key_col, size_col, partition_col)
    )


def _refine_splitters(
    sizes: DataFrame,
    bins: list[_HistogramBin],
    targets: Sequence[float],
    tolerances: Sequence[float],
) -> _Splitters:
    """Split bins until each target is within tolerance of a bin edge, or its bin contains only one key."""
    while True:
        byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
        split_indices, unresolved_bins = [], {}
        for target, tolerance in zip(targets, tolerances):
            bin_index = bisect_right(byte_offsets, target) - 1
            split_indices.append(
                bin_index
                + (
                    bin_index < len(bins)
                    and byte_offsets[bin_index + 1] - target
                    < target - byte_offsets[bin_index]
                )
            )
            if abs(byte_offsets[split_indices[-1]] - target) > tolerance:
                unresolved_bins[bins[bin_index]] = byte_offsets[bin_index]
        bins_to_split = {bin_ for bin_ in unresolved_bins if bin_.low < bin_.high}
        if not bins_to_split:
            return _Splitters(
                bins,
                split_indices,
                {
                    bin_.low: offset
                    for bin_, offset in unresolved_bins.items()
                    if bin_.rows > 1
                },
            )
        bins = sorted(
            [
                *(bin_ for bin_ in bins if bin_ not in bins_to_split),
                *_split_bins(sizes, sorted(bins_to_split)),
            ]
        )


def _split_bins(sizes: DataFrame, bins: list[_HistogramBin]) -> list[_HistogramBin]:
    probes_per_bin = max(4, min(_SAMPLES_PER_SPLITTER, _SAMPLES_PER_PASS // len(bins)))
    probes = {
        bin_.low + (bin_.high - bin_.low + 1) * i // probes_per_bin
        for bin_ in bins
        for i in range(probes_per_bin)
    }
    upper_bounds = collection_literal([bin_.high for bin_ in bins], "array<bigint>")
    ranked = _with_rank(sizes, "cell", "key", [bin_.low for bin_ in bins])
    in_bin = F.col("key") <= F.get(upper_bounds, F.col("cell") - 1)
    return _build_histogram(
        ranked.select(F.when(in_bin, F.col("key")).alias("key"), "size"), sorted(probes)
    )


def _build_histogram(sizes: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    """Return the non-empty bins that start at the probes, ignoring rows with a null key."""
    grouped = _with_rank(sizes, "probe", "key", probes).groupBy("probe")
    totals = grouped.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    ).collect()
    return [_HistogramBin(*stats) for probe, *stats in totals if probe]


def _split_tied_rows(
    df: DataFrame,
    key_col: str,
    size_col: str,
    ties: Mapping[int, int],
    targets: Sequence[float],
) -> DataFrame:
    """Assign each `row` a partition (`piece`) by the exact byte offset of its midpoint, since the keys are tied."""
    # Materialize the generated row id so that retried tasks order identical rows the same way.
    columns = [
        F.struct("*"),
        key_col,
        size_col,
        "doc_id",
        F.xxhash64("text"),
        F.monotonically_increasing_id(),
    ]
    materialized = materialize(
        df.select(*columns).toDF("row", "key", "size", "doc_id", "text_hash", "number")
    )
    numbered = number_rows(
        materialized, ["key"], ["doc_id", "text_hash", "number"], weight="size"
    )
    key_offset = F.element_at(
        collection_literal(dict(ties), "map<string, bigint>"),
        F.col("key").cast("string"),
    )
    with_midpoint = numbered.withColumn(
        "middle", key_offset + F.expr("weight_before + size div 2")
    )
    return _with_rank(with_midpoint, "piece", "middle", list(map(math.ceil, targets)))


def _with_rank(
    df: DataFrame, rank_col: str, key_col: str, boundaries: list[int]
) -> DataFrame:
    """Add the number of sorted boundaries at or below the key, using a binary search with one step per projection."""
    boundary_array = collection_literal(boundaries, "array<bigint>")
    df = df.withColumn(rank_col, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = F.col(rank_col) + 2**bit
        df = df.withColumn(
            rank_col,
            F.when(
                F.get(boundary_array, candidate - 1) <= F.col(key_col), candidate
            ).otherwise(F.col(rank_col)),
        )
    # Block predicate pushdown: a filter pushed through these projections would triple in size at each one.
    return with_column_no_pushdown(df, rank_col, F.col(rank_col))
