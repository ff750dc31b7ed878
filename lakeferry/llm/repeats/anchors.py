"""Select a small subset of suffixes to sort, without missing any repeat.

In every window of the minimum repeat length, the substring with the smallest hash is an anchor (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Equal windows have their anchor at the same offset, so only suffixes that
start at an anchor shared by at least two texts need sorting. Shared anchors are detected by fingerprint. A
false positive adds a little sorting work but does not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeferry.llm.arrays import (
    TextBuffer,
    count_per_run,
    make_list_array,
    find_run_offsets,
    splitmix64,
    is_run_start,
)
from lakeferry.llm.repeats.records import (
    PACKED_RECORDS_SCHEMA,
    apply_per_bucket,
    pack_by_bucket,
)

_BLOCK_BYTES = 2**23
# Substrings are hashed in chunks that fit the CPU cache. Their positions are stored in the low bits of the hash.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
# Maximum number of occurrences of one anchor that a block sends to that anchor's bucket.
_MAX_OCCURRENCES = 16
_LOCATION_DTYPE = np.dtype([("key", "<i8"), ("position", "<i4")])
_OCCURRENCE_DTYPE = np.dtype(
    [*_LOCATION_DTYPE.descr, ("fingerprint", "<u4"), ("settled", "?")]
)


@dataclass(frozen=True)
class Shape:
    """Winnowing parameters in bytes: minimum repeat `length`, `anchor` size, and maximum anchor offset (`reach`)."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 4096:
            raise ValueError(
                "The least length of a repeat must be from 8 to 4096 bytes"
            )

    @property
    def anchor(self) -> int:
        return 8 * max(1, self.length // 16)

    @property
    def reach(self) -> int:
        return self.length - self.anchor


def find_repeated_anchors(texts: DataFrame, shape: Shape, buckets: int) -> DataFrame:
    """Return the `positions` of shared anchors for each `key` whose binary `content` shares any with other texts."""
    # A block's output depends on which texts it holds, so a retried task must form the same blocks.
    sorted_texts = texts.select("key", "content").sortWithinPartitions("key")
    occurrences = sorted_texts.mapInArrow(
        partial(_emit_anchor_occurrences, shape, buckets), PACKED_RECORDS_SCHEMA
    )
    shared_anchors = apply_per_bucket(
        occurrences,
        buckets,
        _OCCURRENCE_DTYPE,
        partial(_filter_shared_anchors, buckets),
        PACKED_RECORDS_SCHEMA,
    )
    return apply_per_bucket(
        shared_anchors,
        buckets,
        _LOCATION_DTYPE,
        _collect_positions_per_text,
        "key long, positions array<int>",
    )


def _emit_anchor_occurrences(
    shape: Shape, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in TextBuffer.of(batch["content"]).blocks(_BLOCK_BYTES):
            positions, hashes = _select_anchors(texts.data, shape)
            text_indices = np.repeat(
                np.arange(texts.size),
                np.diff(np.searchsorted(positions, texts.offsets)),
            )
            in_bounds = positions + shape.anchor <= texts.offsets[text_indices + 1]
            positions = positions[in_bounds]
            hashes = splitmix64(hashes[in_bounds])
            text_indices = text_indices[in_bounds]
            occurrences = np.zeros(len(positions), _OCCURRENCE_DTYPE)
            occurrences["key"] = batch["key"].to_numpy()[rows][text_indices]
            occurrences["position"] = positions - texts.offsets[text_indices]
            occurrences["fingerprint"] = hashes.astype(np.uint32)

            # Anchors that are shared or frequent within the block are accepted up front (`settled`). One occurrence
            # goes to the anchor's bucket and the rest are salted, so frequent passages do not skew any bucket.
            order, bounds, is_shared = _group_by_hash(hashes, occurrences["key"])
            is_accepted = np.repeat(
                is_shared | (np.diff(bounds) > _MAX_OCCURRENCES), np.diff(bounds)
            )
            occurrences["settled"][order[is_accepted]] = True
            is_accepted[bounds[:-1]] = False
            hashes[order[is_accepted]] = splitmix64(
                text_indices[order[is_accepted]].astype(np.uint64) + hashes.sum()
            )
            yield pack_by_bucket(
                occurrences,
                (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32),
            )


def _select_anchors(data: np.ndarray, shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor positions in ascending order, and their hashes."""
    multipliers = splitmix64(
        np.arange(1, shape.anchor // 8 + 1, dtype=np.uint64)
    ) | np.uint64(1)
    chunk_positions = np.arange(_CHUNK_SIZE + shape.reach, dtype=np.uint64)
    positions = [np.empty(0, np.int64)]
    anchor_hashes = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - shape.length + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + shape.length - 1]
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
        count = len(chunk) - shape.anchor + 1
        hashes = words[:count] * multipliers[0]
        for i, multiplier in enumerate(multipliers[1:], start=1):
            hashes += words[8 * i : 8 * i + count] * multiplier
        window_min = (hashes & ~_POSITION_MASK) | chunk_positions[:count]
        width = 1
        while width <= shape.reach:
            step = min(width, shape.reach + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        anchor_offsets = (window_min[is_run_start(window_min)] & _POSITION_MASK).astype(
            np.int64
        )
        positions.append(chunk_start + anchor_offsets)
        anchor_hashes.append(hashes[anchor_offsets])
    positions = np.concatenate(positions)
    anchor_hashes = np.concatenate(anchor_hashes)
    is_first = is_run_start(positions)
    return positions[is_first], anchor_hashes[is_first]


def _group_by_hash(
    hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal hashes and return the sort order, the group bounds, and a mask of groups with multiple texts."""
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order])
    bounds = np.append(np.flatnonzero(is_first), len(order))
    return (
        order,
        bounds,
        count_per_run(is_run_start(keys[order]) & ~is_first, bounds) > 0,
    )


def _filter_shared_anchors(buckets: int, sightings: np.ndarray) -> pa.RecordBatch:
    """Keep the locations of shared anchors and re-bucket them by text key."""
    order, bounds, is_shared = _group_by_hash(
        sightings["fingerprint"].copy(), sightings["key"].copy()
    )
    sightings["settled"][order[np.repeat(is_shared, np.diff(bounds))]] = True
    locations = sightings[sightings["settled"]][list(_LOCATION_DTYPE.names)].astype(
        _LOCATION_DTYPE
    )
    return pack_by_bucket(locations, locations["key"] % buckets)


def _collect_positions_per_text(places: np.ndarray) -> pa.RecordBatch:
    places = places[np.lexsort((places["position"], places["key"]))]
    places = places[is_run_start(places["key"], places["position"])]
    bounds = find_run_offsets(places["key"])
    return pa.record_batch(
        {
            "key": places["key"][bounds[:-1]],
            "positions": make_list_array(places["position"].copy(), bounds),
        }
    )
