"""Sort the rows of a byte matrix."""

import numpy as np

from lakeferry.llm.arrays import sizes_to_offsets, count_per_run, concat_ranges


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows, using multikey quicksort (Bentley and Sedgewick, 1997) on 8-byte words.

    Each partition is split three ways around a pivot word, and rows equal to the pivot advance to their next word.
    All partitions at the same recursion level are split together.
    """
    words = (
        np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(">u8").astype(np.uint64)
    )
    order = np.arange(len(rows))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(rows)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < words.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        row_indices = order[concat_ranges(starts, sizes)]
        bounds = sizes_to_offsets(sizes)
        values = words[row_indices, np.repeat(depths, sizes)]
        pivot = np.repeat(values[bounds[:-1] + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_increment in (
            (values < pivot, 0),
            (values == pivot, 1),
            (values > pivot, 0),
        ):
            counts = count_per_run(mask, bounds)
            order[concat_ranges(starts, counts)] = row_indices[mask]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = np.concatenate(partitions, axis=1)
    return order


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row, or -1 for the first row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    lengths = differs.argmax(axis=1)
    lengths[:1] = -1
    return lengths
