"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for finding near-duplicate candidates by word shingles.

In each tree, a text has a label with one byte per MinHash value. The label's first byte is the tree index,
so sorting all labels lays out the prefix tries consecutively, and each trie node is a contiguous range of rows.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import (
    WHITESPACE_TOKENIZER,
    TextBuffer,
    TokenizedTexts,
    sizes_to_offsets,
    make_list_array,
    concat_ranges,
    splitmix64,
    iter_text_blocks,
)
from lakeferry.llm.frames import collection_literal
from lakeferry.operators.lineage import materialize

FULL_DEPTH = 7

# Small enough for a block's shingles to stay in the CPU cache across repeated hashing passes.
_BLOCK_BYTES = 2**19


def build_shingles(
    words: TokenizedTexts, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word IDs of all shingles, as one array per word position, and each text's shingle offsets.

    A text that is empty or shorter than `size` words yields one shingle, padded with an out-of-vocabulary ID.
    """
    lengths = np.diff(words.bounds)
    padding = np.maximum(size - lengths, 0)
    ids = np.insert(
        words.ids, np.repeat(words.bounds[1:], padding), len(words.vocabulary)
    )
    counts = lengths + padding - size + 1
    starts = concat_ranges(sizes_to_offsets(lengths + padding)[:-1], counts)
    return [ids[starts + offset] for offset in range(size)], sizes_to_offsets(counts)


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters and MinHash label computation.

    Texts are similar if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold becomes a candidate with probability `target_recall`; the
    probability is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and 1 <= self.trees <= 128
        ):
            raise ValueError(
                "A forest needs a threshold in (0, 1], a word per shingle, and 1 to 128 trees"
            )
        if self.recall([1] * self.trees) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}"
            )

    def recall(self, depths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold collides in at least one tree at the given depths."""
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    def depths(self, collision_rates: Mapping[int, int]) -> list[int]:
        """Reduce tree depths level by level, lowest collision rate first, until the target recall is reached."""
        depths = [FULL_DEPTH] * self.trees
        while self.recall(depths) < self.target_recall:
            depths[
                min(
                    range(self.trees),
                    key=lambda tree: (-depths[tree], collision_rates.get(tree, 0)),
                )
            ] -= 1
        return depths

    def labels(self, text: Column) -> Column:
        """Return an array with the text's label for each tree."""

        @F.arrow_udf("array<long>")
        def label_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._labels, iter_text_blocks(batches, _BLOCK_BYTES))

        return label_texts(text)

    def _labels(self, texts: TextBuffer) -> pa.ListArray:
        words = WHITESPACE_TOKENIZER.split(texts)
        word_ids, offsets = build_shingles(words, self.shingle_words)
        word_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), 1], np.uint64
        )
        factors = splitmix64(
            np.arange(1, self.trees * FULL_DEPTH + len(word_ids) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        hashes = splitmix64(
            sum((word_hashes * factor)[ids] for ids, factor in zip(word_ids, factors))
        ).astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit hashes.
        permutations = factors[len(word_ids) :].astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * factor, offsets[:-1])
                for factor in permutations
            ],
            axis=1,
        )
        labels = np.empty((texts.size, self.trees, 1 + FULL_DEPTH), np.uint8)
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = minhashes.astype(np.uint8).reshape(
            texts.size, self.trees, FULL_DEPTH
        )
        return make_list_array(
            labels.view(">i8").ravel().astype(np.int64),
            self.trees * np.arange(texts.size + 1),
        )


def candidate_buckets(texts: DataFrame, text_count: int, forest: Forest) -> DataFrame:
    """Map each text's `node` and `labels` to (`bucket`, `node`) rows. Texts that share a bucket are candidates."""
    unmatched_bits = 8 * (FULL_DEPTH - min(forest.depths({})))
    leaves = materialize(
        texts.select("node", F.explode("labels").alias("label"))
        .repartitionByRange("label", "node")
        .sortWithinPartitions("label")
        .mapInArrow(
            partial(_drop_singleton_leaves, unmatched_bits), "node long, label long"
        )
    )
    # Round the candidate pairs per text down to an integer so that no single pair drives the choice of trees.
    collision_rates = (
        leaves.groupBy(F.shiftright("label", unmatched_bits).alias("prefix"))
        .count()
        .groupBy(F.shiftright("prefix", 8 * FULL_DEPTH - unmatched_bits))
        .agg(F.expr(f"floor(sum(count / 2 * (count - 1)) / {max(text_count, 1)})"))
    )
    masks = [
        -1 << 8 * (FULL_DEPTH - depth)
        for depth in forest.depths(dict(collision_rates.take(forest.trees)))
    ]
    mask = F.get(
        collection_literal(masks, "array<bigint>"),
        F.shiftright("label", 8 * FULL_DEPTH).cast("int"),
    )
    return leaves.select(F.col("label").bitwiseAND(mask).alias("bucket"), "node")


def _drop_singleton_leaves(
    unmatched_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop leaves with a unique prefix from batches sorted by label.

    The first and last rows of a batch are always kept because they may share a prefix with an adjacent batch.
    """
    for batch in batches:
        prefixes = batch["label"].to_numpy() >> unmatched_bits
        same_prefix = np.ones(len(prefixes) + 1, bool)
        same_prefix[1:-1] = prefixes[1:] == prefixes[:-1]
        yield batch.filter(same_prefix[:-1] | same_prefix[1:])
