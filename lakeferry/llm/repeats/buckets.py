"""Range-partition anchored suffixes by their leading bytes, then sort each bucket and scan it for repeats."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.arrays import (
    TextBuffer,
    distinct,
    make_list_array,
    merge_intervals,
    offsets_to_run_ids,
    row_keys,
    splitmix64,
    is_run_start,
    make_struct_array,
)
from lakeferry.llm.repeats.anchors import Shape
from lakeferry.llm.repeats.records import (
    PACKED_RECORDS_SCHEMA,
    pack_runs,
    apply_per_bucket,
    pack_by_bucket,
)
from lakeferry.llm.repeats.sorting import common_prefix_lengths, multikey_quicksort
from lakeferry.operators.lineage import materialize

MAX_RANK = 2**63 - 1
# Limits the size of the collected sample and the broadcast splitters. Past this limit, buckets grow larger instead.
MAX_BUCKETS = 2**19
RUNS_TYPE = "array<struct<start: int, end: int>>"

_SAMPLES_PER_BUCKET = 32
_MAX_SAMPLES = 4 * MAX_BUCKETS
_SUFFIXES_PER_BATCH = 2**17
_RUN_DTYPE = np.dtype(
    [("rank", "<i8"), ("key", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


def find_repeated_runs(
    anchored_texts: DataFrame, suffixes: int, shape: Shape, buckets: int
) -> DataFrame:
    """Sort the suffixes of each `content` at its `positions`, and find the `runs` that also occur at a lower `rank`.

    An anchor too frequent for one bucket is salted across several. Each of those buckets emits its first occurrence
    of every substring around that anchor. These candidates are compared across buckets and only the earliest is kept.
    """
    splitters = anchored_texts.sparkSession.sparkContext.broadcast(
        _sample_splitters(anchored_texts, suffixes, shape, buckets)
    )
    packed_suffixes = anchored_texts.mapInArrow(
        partial(_partition_suffixes, shape, splitters), PACKED_RECORDS_SCHEMA
    )
    find_in_bucket = partial(_find_repeats, shape, buckets)
    schema = f"{PACKED_RECORDS_SCHEMA}, string binary, rank long"
    matches = materialize(
        apply_per_bucket(
            packed_suffixes, buckets, _suffix_dtype(shape), find_in_bucket, schema
        )
    )
    earliest_rank = F.min("rank").over(Window.partitionBy("string"))
    cross_bucket_repeats = (
        matches.filter("string IS NOT NULL")
        .withColumn("earliest", earliest_rank)
        .filter("rank > earliest")
    )
    repeats = matches.filter("string IS NULL").union(
        cross_bucket_repeats.drop("earliest")
    )
    return apply_per_bucket(
        repeats,
        buckets,
        _RUN_DTYPE,
        _collect_runs_per_text,
        f"rank long, key long, runs {RUNS_TYPE}",
    )


def _suffix_dtype(shape: Shape) -> np.dtype:
    """Return the suffix dtype. `context` holds the leading bytes, then the preceding bytes reversed, zero-padded."""
    return np.dtype(
        [
            ("context", "u1", (shape.length + shape.reach,)),
            ("ahead", "<u2"),
            ("behind", "<u2"),
            ("rank", "<i8"),
            ("key", "<i8"),
            ("position", "<i4"),
            ("spread", "?"),
        ]
    )


def _sample_splitters(
    anchored_texts: DataFrame, suffixes: int, shape: Shape, buckets: int
) -> np.ndarray:
    """Return one anchor per bucket boundary, at the quantiles of a sample whose size depends only on `buckets`."""
    stride = max(1, suffixes // min(_SAMPLES_PER_BUCKET * buckets, _MAX_SAMPLES))
    sample_expr = f"explode(filter(positions, position -> pmod(xxhash64(draw, position), {stride}) = 0)) AS position"
    sample = (
        anchored_texts.withColumn("draw", F.rand(0))
        .selectExpr("content", sample_expr)
        .selectExpr(f"substring(content, position + 1, {shape.anchor})")
    )
    anchors = np.sort(
        np.array(
            [bytes(anchor) for anchor, in sample.collect()] or [b""], f"S{shape.anchor}"
        )
    )
    return anchors[np.arange(1, buckets) * len(anchors) // buckets]


def _partition_suffixes(
    shape: Shape, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = TextBuffer.of(batch["content"])
        padded = np.pad(texts.data, (shape.reach, shape.length))
        text_indices = offsets_to_run_ids(batch["positions"].offsets.to_numpy())
        positions = batch["positions"].flatten().to_numpy()
        suffix_starts = distinct(
            (texts.offsets[text_indices] + positions)[
                positions < np.diff(texts.offsets)[text_indices]
            ]
        )
        for i in range(0, len(suffix_starts), _SUFFIXES_PER_BATCH):
            suffixes = _build_suffix_records(
                shape,
                batch,
                texts.offsets,
                padded,
                suffix_starts[i : i + _SUFFIXES_PER_BATCH],
            )
            anchors = (
                suffixes["context"][:, : shape.anchor]
                .copy()
                .view(splitters.value.dtype)
                .ravel()
            )
            low, high = (
                np.searchsorted(splitters.value, anchors, side)
                for side in ("left", "right")
            )
            suffixes["spread"] = high - low > 1
            salts = splitmix64(
                (suffixes["key"] + suffixes["position"]).astype(np.uint64)
            ) >> np.uint64(1)
            yield pack_by_bucket(
                suffixes, low + salts.astype(np.int64) % np.maximum(high - low, 1)
            )


def _build_suffix_records(
    shape: Shape,
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    padded: np.ndarray,
    suffix_starts: np.ndarray,
) -> np.ndarray:
    text_indices = np.searchsorted(offsets, suffix_starts, "right") - 1
    suffixes = np.zeros(len(suffix_starts), _suffix_dtype(shape))
    suffixes["rank"], suffixes["key"] = (
        batch["rank"].to_numpy()[text_indices],
        batch["key"].to_numpy()[text_indices],
    )
    suffixes["position"] = suffix_starts - offsets[text_indices]
    suffixes["ahead"] = np.minimum(
        offsets[text_indices + 1] - suffix_starts, shape.length
    )
    suffixes["behind"] = np.minimum(suffixes["position"], shape.reach)
    windows = sliding_window_view(padded, shape.reach + shape.length)[suffix_starts]
    right_context = windows[:, shape.reach :]
    left_context = windows[:, : shape.reach][:, ::-1]
    distances = np.arange(shape.length, dtype=np.uint16)
    suffixes["context"][:, : shape.length] = right_context * (
        distances < suffixes["ahead"][:, np.newaxis]
    )
    suffixes["context"][:, shape.length :] = left_context * (
        distances[: shape.reach] < suffixes["behind"][:, np.newaxis]
    )
    return suffixes


def _find_repeats(shape: Shape, buckets: int, suffixes: np.ndarray) -> pa.RecordBatch:
    """Find the repeats in one bucket from the longest common prefixes (LCP) of its sorted suffixes.

    Two suffixes start `shift` bytes into equal substrings if they match on the preceding `shift` bytes and the
    following `shape.length - shift` bytes.
    """
    sort_keys = suffixes.view(np.uint8).reshape(len(suffixes), -1)[
        :, : suffixes.dtype.fields["rank"][1]
    ]
    order = multikey_quicksort(sort_keys)
    suffixes = suffixes[order]
    lcp = common_prefix_lengths(sort_keys[order])
    # Suffixes with identical context are compared as one group, using their minimum rank.
    is_first = lcp < sort_keys.shape[1]
    context_ids = np.cumsum(is_first) - 1
    right_lcp = lcp[is_first]
    ranks = suffixes["rank"].copy()
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_first))
    right_lengths = suffixes["ahead"][is_first]
    left_lengths = suffixes["behind"][is_first]
    contexts = suffixes["context"][is_first]
    left_order = multikey_quicksort(contexts[:, shape.length :])
    left_lcp = common_prefix_lengths(contexts[left_order, shape.length :])
    inverse_left_order = np.argsort(left_order)

    min_shift = np.full(len(suffixes), shape.length)
    max_shift = np.full(len(suffixes), -1)
    salted_indices = np.flatnonzero(suffixes["spread"])
    candidate_batches = []
    for shift in range(shape.reach + 1):
        right_group_ids = np.cumsum(right_lcp < shape.length - shift)
        left_group_ids = np.cumsum(left_lcp < shift)
        substring_ids = np.unique(
            row_keys(right_group_ids, left_group_ids[inverse_left_order]),
            return_inverse=True,
        )[1]
        in_bounds = (left_lengths >= shift) & (right_lengths >= shape.length - shift)
        earliest_ranks = np.full(len(substring_ids), MAX_RANK)
        np.minimum.at(earliest_ranks, substring_ids[in_bounds], min_ranks[in_bounds])
        is_repeated = (
            np.where(in_bounds, earliest_ranks[substring_ids], MAX_RANK)[context_ids]
            < ranks
        )
        np.minimum(min_shift, shift, out=min_shift, where=is_repeated)
        max_shift[is_repeated] = shift
        if len(
            candidates := salted_indices[
                in_bounds[context_ids[salted_indices]] & ~is_repeated[salted_indices]
            ]
        ):
            candidate_batches.append(
                _pack_first_occurrence_candidates(
                    shape,
                    buckets,
                    suffixes[candidates],
                    substring_ids[context_ids[candidates]],
                    shift,
                )
            )

    has_repeat = max_shift >= 0
    runs, _, _ = _merge_runs(
        _build_runs(
            suffixes[has_repeat],
            -max_shift[has_repeat],
            shape.length - min_shift[has_repeat],
        )
    )
    packed_runs = pack_by_bucket(runs, runs["key"] % buckets)
    null_strings, null_ranks = (
        pa.nulls(len(packed_runs), arrow_type)
        for arrow_type in (pa.binary(), pa.int64())
    )
    return pa.concat_batches(
        [
            packed_runs.append_column("string", null_strings).append_column(
                "rank", null_ranks
            ),
            *candidate_batches,
        ]
    )


def _pack_first_occurrence_candidates(
    shape: Shape,
    buckets: int,
    suffixes: np.ndarray,
    substring_ids: np.ndarray,
    shift: int,
) -> pa.RecordBatch:
    """Return one packed row per text and substring, tagged with the substring and the text's rank."""
    runs, bounds, representatives = _merge_runs(
        _build_runs(suffixes, -shift, shape.length - shift), substring_ids
    )
    candidates = suffixes[representatives]
    columns = [
        *range(shape.length + shift - 1, shape.length - 1, -1),
        *range(shape.length - shift),
    ]
    substrings = pa.array(
        [substring.tobytes() for substring in candidates["context"][:, columns]],
        pa.binary(),
    )
    packed_runs = pack_runs(runs, bounds, candidates["key"] % buckets)
    return packed_runs.append_column("string", substrings).append_column(
        "rank", pa.array(candidates["rank"].copy())
    )


def _build_runs(
    suffixes: np.ndarray, start_offset: np.ndarray | int, end_offset: np.ndarray | int
) -> np.ndarray:
    runs = np.empty(len(suffixes), _RUN_DTYPE)
    runs["rank"], runs["key"] = suffixes["rank"], suffixes["key"]
    runs["start"], runs["end"] = (
        suffixes["position"] + start_offset,
        suffixes["position"] + end_offset,
    )
    return runs


def _merge_runs(
    runs: np.ndarray, *extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent runs, grouped by text and `extra_keys`.

    Returns the merged runs, the group bounds within them, and one representative index into `runs` per group.
    """
    group_keys = (*extra_keys, runs["key"], runs["rank"])
    order = np.lexsort(group_keys)
    is_first = is_run_start(*(column[order] for column in group_keys))
    # Offset each group into a disjoint range so that a single pass merges all groups.
    group_offsets = (np.cumsum(is_first) - 1) << 32
    representatives = order[is_first]
    starts, ends = merge_intervals(
        group_offsets + runs["start"][order], group_offsets + runs["end"][order]
    )
    merged = runs[representatives[starts >> 32]]
    merged["start"], merged["end"] = starts.astype(np.int32), ends.astype(np.int32)
    return (
        merged,
        np.append(np.searchsorted(starts, group_offsets[is_first]), len(starts)),
        representatives,
    )


def _collect_runs_per_text(runs: np.ndarray) -> pa.RecordBatch:
    merged, bounds, representatives = _merge_runs(runs)
    runs_per_text = make_list_array(
        make_struct_array(start=merged["start"].copy(), end=merged["end"].copy()),
        bounds,
    )
    return pa.record_batch(
        {
            "rank": runs["rank"][representatives],
            "key": runs["key"][representatives],
            "runs": runs_per_text,
        }
    )
