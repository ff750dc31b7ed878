"""Detect and remove training documents that overlap with a benchmark.

Each task builds suffix arrays over its own documents, one shard of a few megabytes at a time, and binary-searches
them for every suffix of every benchmark item. The corpus is never shuffled. The benchmark is not broadcast
either: tasks stream it in blocks from shared storage, so it can be arbitrarily large.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import (
    TextBuffer,
    WordTokenizer,
    distinct,
    make_list_array,
    merge_intervals,
    offsets_to_run_ids,
    concat_ranges,
    row_keys,
    make_struct_array,
    iter_text_blocks,
)
from lakeferry.llm.frames import text_or_empty, with_struct_fields
from lakeferry.llm.suffix_array import Matches, SuffixArray
from lakeferry.operators.lineage import materialize
from lakeferry.session import apply_job_settings
from lakeferry.sources.folders import Folder, open_folder

WINDOW_WORDS = 10
SHARD_BYTES = 2**22

_WORD_TOKENIZER = WordTokenizer(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_CONTAMINATION_SCHEMA = """n_words long, n_hit long, item_ids array<string>, passages array<struct<start: long, end: long>>,
    contaminated boolean"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `text` of the benchmark items.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Adds these columns,
    replacing any with the same name:

    - `n_words`: the document's word count.
    - `passages`: the word ranges [`start`, `end`) covered by matching windows.
    - `n_hit`: the number of words in those ranges.
    - `item_ids`: the distinct IDs of the matched items, sorted as strings.
    - `contaminated`: whether any window matched.

    Null or empty text in either input has no words. An item with a null ID still matches but is omitted from
    `item_ids`. Texts are never truncated. Every document is returned, including duplicates, and none are
    contaminated if the benchmark is empty.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = _materialize_benchmark(benchmark)

    @F.arrow_udf(_CONTAMINATION_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _find_shard_contamination(shard, items, window)
            for shard in iter_text_blocks(batches, shard_bytes)
        )

    return with_struct_fields(docs, search_shards(text_or_empty()))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped, benchmark, window)
        .filter("NOT contaminated")
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the longest exact corpus match of at least `min_words` words for each suffix of each benchmark item.

    Returns `item_id` as a string, the suffix's word offset `item_start`, the match length `n_words`, and its first
    occurrence in the corpus as `doc_id` and `doc_start`. A null `doc_id` sorts first.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    shard_matches = texts.mapInArrow(
        partial(
            _find_longest_matches_per_shard,
            _materialize_benchmark(benchmark),
            max(min_words, 1),
            shard_bytes,
        ),
        "item_id string, item_start long, n_words long, doc_id long, doc_start long",
    )
    best_match = F.expr("min(struct(-n_words AS shortness, doc_id, doc_start)) AS best")
    return (
        shard_matches.groupBy("item_id", "item_start")
        .agg(best_match)
        .selectExpr(
            "item_id",
            "item_start",
            "-best.shortness AS n_words",
            "best.doc_id",
            "best.doc_start",
        )
    )


class _BlockSearchResult(NamedTuple):
    """Item ID, word offset, longest match and window matches for each suffix in a block of benchmark items."""

    item_ids: pa.Array
    item_starts: np.ndarray
    longest: Matches
    windows: Matches


@dataclass(frozen=True)
class _Benchmark:
    folder: Folder
    files: list[str]

    def search(
        self, index: SuffixArray, vocabulary: pa.Array, window: int
    ) -> Iterator[_BlockSearchResult]:
        for items in self._blocks():
            words = _WORD_TOKENIZER.split(TextBuffer.of(items["text"]))
            shard_word_ids = np.full(len(words.vocabulary), -1)
            block_word_ids = pc.index_in(vocabulary, value_set=words.vocabulary)
            shard_word_ids[block_word_ids.drop_null().to_numpy()] = np.flatnonzero(
                block_word_ids.is_valid()
            )
            item_indices = offsets_to_run_ids(words.bounds)
            starts = np.arange(len(item_indices)) - words.bounds[item_indices]
            item_lengths = np.diff(words.bounds)[item_indices]
            matches = index.search(
                shard_word_ids[words.ids],
                item_lengths - starts,
                np.minimum(item_lengths, window),
            )
            yield _BlockSearchResult(
                items["item_id"].combine_chunks().take(item_indices), starts, *matches
            )

    def _blocks(self) -> Iterator[pa.Table]:
        pending = []
        for name in self.files:
            with self.folder.files.open_input_file(self.folder.resolve(name)) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    batch_size=256, use_threads=False
                ):
                    pending.append(batch)
                    if sum(batch.nbytes for batch in pending) >= SHARD_BYTES // 4:
                        yield pa.Table.from_batches(pending)
                        pending = []
        if pending:
            yield pa.Table.from_batches(pending)


def _materialize_benchmark(benchmark: DataFrame) -> _Benchmark:
    spark = benchmark.sparkSession
    apply_job_settings(spark)
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    # Even an empty DataFrame is written as one file, so the file list is never empty.
    folders, files = zip(
        *(unquote(uri).rsplit("/", 1) for uri in materialize(items).inputFiles())
    )
    return _Benchmark(open_folder(spark, folders[0]), sorted(files))


def _find_shard_contamination(
    shard: TextBuffer, benchmark: _Benchmark, window: int
) -> pa.StructArray:
    words = _WORD_TOKENIZER.split(shard)
    index = SuffixArray(words)
    item_ids_by_doc = [set() for _ in range(shard.size)]
    starts = ends = np.empty(0, np.int64)
    for result in benchmark.search(index, words.vocabulary, window):
        match_indices = np.flatnonzero(result.windows.low < result.windows.high)
        length, low, high, _ = (values[match_indices] for values in result.windows)
        # Identical windows share a suffix array range, so deduplicate them to scan each range only once.
        _, unique_indices, window_ids = np.unique(
            row_keys(length, low), return_index=True, return_inverse=True
        )
        occurrences = high[unique_indices] - low[unique_indices]
        positions = index.order[concat_ranges(low[unique_indices], occurrences)]
        starts, ends = merge_intervals(
            np.append(starts, positions),
            np.append(ends, positions + np.repeat(length[unique_indices], occurrences)),
        )
        item_ids_by_window = [set() for _ in unique_indices]
        for window_id, item_id in zip(
            window_ids.tolist(), result.item_ids.take(match_indices).to_pylist()
        ):
            item_ids_by_window[window_id].add(item_id)
        pair_keys = (
            np.repeat(np.arange(len(unique_indices)), occurrences) * shard.size
            + index.locate(positions)[0]
        )
        for pair_key in distinct(pair_keys).tolist():
            item_ids_by_doc[pair_key % shard.size] |= item_ids_by_window[
                pair_key // shard.size
            ]

    doc_indices, doc_starts = index.locate(starts)
    n_hit = np.bincount(doc_indices, ends - starts, shard.size).astype(np.int64)
    passages = make_struct_array(start=doc_starts, end=doc_starts + ends - starts)
    return make_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=n_hit,
        item_ids=pa.array(
            [sorted(item_ids - {None}) for item_ids in item_ids_by_doc],
            pa.list_(pa.string()),
        ),
        passages=make_list_array(passages, np.searchsorted(starts, index.bounds)),
        contaminated=n_hit > 0,
    )


def _find_longest_matches_per_shard(
    benchmark: _Benchmark,
    min_words: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("doc_id", null_placement="at_start")
        for rows, shard in TextBuffer.of(batch["text"]).blocks(shard_bytes):
            words = _WORD_TOKENIZER.split(shard)
            index = SuffixArray(words)
            for result in benchmark.search(index, words.vocabulary, min_words):
                match_indices = np.flatnonzero(result.longest.length >= min_words)
                length, low, high, shift = (
                    values[match_indices] for values in result.longest
                )
                spans = list(zip(low.tolist(), high.tolist()))
                first_positions = {
                    (start, end): index.order[start:end].min()
                    for start, end in set(spans)
                }
                doc_indices, doc_starts = index.locate(
                    np.array([first_positions[span] for span in spans], int) - shift
                )
                yield pa.record_batch(
                    {
                        "item_id": result.item_ids.take(match_indices),
                        "item_start": result.item_starts[match_indices],
                        "n_words": length,
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "doc_start": doc_starts,
                    }
                )
