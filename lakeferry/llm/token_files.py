"""Store a tokenized corpus in seekable Zstandard files that support random access to documents.

Each file has one frame per document, holding its token ids as 2- or 4-byte little-endian integers. These are
followed by a skippable frame with the integer width and document ids, then the seek table. The Parquet table
`manifest` in the same folder lists the files in order; it is written last, so a corpus without it is incomplete.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from lakeferry.filesystem import HadoopPath
from lakeferry.llm.arrays import TextBuffer, sizes_to_offsets, make_list_array
from lakeferry.llm.frames import text_or_empty
from lakeferry.llm.seekable import SeekableReader, SeekableWriter
from lakeferry.llm.segments import LETTERS, fully_matches, split_segments
from lakeferry.operators.lineage import materialize
from lakeferry.operators.numbering import number_rows
from lakeferry.session import apply_job_settings
from lakeferry.sources.folders import Folder, open_folder

_BLOCK_BYTES = 2**22
# Size limit for the cache of encoded segments that each Python worker reuses across tasks.
_MAX_CACHE_BYTES = 2**26
_DOC_ID_DTYPE = np.dtype([("value", "<i8"), ("is_null", "?")])
_MANIFEST_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        *(
            (name, pa.int64())
            for name in ("first_id", "last_id", "documents", "n_tokens")
        ),
    ]
)
# Covers every type of boundary that `split_segments` splits on.
_PROBE_TEXT = "One two,\tthree.\n\nIt's 3.14; 1,000: É?!  e.g.\r\nend. "


class _Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 2**27,
) -> DataFrame:
    """Write the token ids of each `text`, followed by `end_id`, in ascending `doc_id` order; return the manifest.

    The manifest has each file's `position`, name (`file`), `first_id`, `last_id`, `documents`, `n_tokens` and
    `start`, its token offset in the corpus. Null or empty text yields only `end_id`. Null `doc_id` values sort
    first; rows with duplicate ids are all written, ordered by a hash of their text. Documents are never split,
    regardless of length. Empty input produces no files and an empty manifest. Other columns are ignored. Files get
    their final names only when complete, so task failures are safe. A completed corpus is never overwritten.
    Invalid UTF-8 is read as U+FFFD.
    """
    spark = docs.sparkSession
    if HadoopPath(spark, folder).contains("manifest"):
        raise FileExistsError(f"{folder} already holds a manifest")
    apply_job_settings(spark)
    shared = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    written_files = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_partition,
                open_folder(spark, folder),
                shared,
                end_id,
                tokens_per_file,
            ),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    indexed_files = number_rows(
        materialize(written_files), [], ["file"], weight="n_tokens"
    )
    manifest = indexed_files.selectExpr(
        "int(row_index) AS position", *_MANIFEST_SCHEMA.names, "weight_before AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    With `doc_ids`, files are pruned by id range and only matching frames are read. Token ids are returned as an
    array or, with `packed`, as binary little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    repartitioned = manifest.repartitionById(max(manifest.count(), 1), "position")
    return repartitioned.mapInArrow(
        partial(_read_partition, open_folder(spark, folder), requested_ids, packed),
        schema,
    )


class _Encoder:
    """Tokenizer wrapper that caches ids per segment if a probe confirms that tokens do not cross segments."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._known = pa.table(
            {"segment": pa.array([], pa.large_binary()), "ids": self._encode_each([])}
        )
        probe = split_segments(TextBuffer.of(pa.array([_PROBE_TEXT])))
        encoded_segments = self._encode_each(
            _to_string_list(probe.vocabulary.take(probe.ids))
        )
        self._by_segments = (
            encoded_segments.values == self._encode_each([_PROBE_TEXT]).values
        )

    def encode(self, texts: TextBuffer) -> Iterator[np.ndarray]:
        """Return the token ids of each text with the end token id appended."""
        if self._by_segments:
            segments = split_segments(texts)
            encoded = self._look_up(segments.vocabulary).take(segments.ids)
            bounds = encoded.offsets.to_numpy()[segments.bounds]
        else:
            encoded = self._encode_each(_to_string_list(texts.to_arrow()))
            bounds = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], self._end_id)
        return (
            ids[start:end]
            for start, end in pairwise((bounds + np.arange(len(bounds))).tolist())
        )

    def _look_up(self, segments: pa.LargeBinaryArray) -> pa.ListArray:
        """Return token ids for distinct segments, appending cache misses as chunks to avoid copying the cache."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since the segments seen first are the most frequent.
            self._known = self._known[: len(self._known) // 2]
        hits = pc.index_in(self._known["segment"], value_set=segments)
        positions = [hits.drop_null().to_numpy()]
        ids = [self._known["ids"].filter(hits.is_valid()).combine_chunks()]
        misses = np.delete(np.arange(len(segments)), positions[0])
        is_word = fully_matches(segments.take(misses), f" {LETTERS}")
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_each),
        ):
            if len(uncached := segments.take(indices)):
                positions.append(indices)
                ids.append(
                    pa.concat_arrays(
                        list(map(encode, batched(_to_string_list(uncached), 256)))
                    )
                )
                self._known = pa.concat_tables(
                    [self._known, pa.table({"segment": uncached, "ids": ids[-1]})]
                )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(positions)))

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode space-prefixed words as a single string, which halves the encoding time."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        tokens_per_word = np.bincount(np.array(encoding.word_ids, np.int64))
        if len(tokens_per_word) != len(words):
            return self._encode_each(words)
        return make_list_array(
            np.array(encoding.ids, self._id_type), sizes_to_offsets(tokens_per_word)
        )

    def _encode_each(self, texts: Iterable[str]) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self._id_type)))


def _to_string_list(values: pa.LargeBinaryArray) -> list[str]:
    return values.view(pa.large_string()).to_pylist()


def _write_partition(
    root: Folder,
    shared: Broadcast,
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers retain broadcast values between tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["definition"], end_id)
    documents = (
        _Document(*document)
        for batch in batches
        for rows, texts in TextBuffer.of(batch["text"]).blocks(_BLOCK_BYTES)
        for document in zip(
            batch["doc_id"][rows].to_pylist(), shared.value["encoder"].encode(texts)
        )
    )
    for file_index, first_document in enumerate(documents):
        name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
        entry = _write_file(
            root, name, chain([first_document], documents), tokens_per_file
        )
        yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _write_file(
    root: Folder, name: str, documents: Iterator[_Document], tokens_per_file: int
) -> dict[str, Any]:
    """Write documents until the file reaches `tokens_per_file`, and return its manifest entry."""
    doc_ids, n_tokens = [], 0
    with root.replacing(name, None) as temp_path, pa.BufferedOutputStream(
        root.create(temp_path), 2**20
    ) as stream:
        writer = SeekableWriter(stream)
        for doc_id, ids in documents:
            writer.add(ids.tobytes())
            doc_ids.append(doc_id)
            n_tokens, byte_width = n_tokens + len(ids), ids.itemsize
            if n_tokens >= tokens_per_file:
                break
        doc_index = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _DOC_ID_DTYPE
        )
        writer.add_skippable(bytes([byte_width]) + doc_index.tobytes())
        writer.finish()
    first_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    return dict(
        zip(
            _MANIFEST_SCHEMA.names,
            (name, first_id, doc_ids[-1], len(doc_ids), n_tokens),
        )
    )


def _read_partition(
    root: Folder,
    wanted: np.ndarray | None,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        if wanted is None or _may_contain_ids(entry, wanted):
            with root.files.open_input_file(root.resolve(entry["file"])) as file:
                reader = SeekableReader(
                    file, read_ahead=_BLOCK_BYTES if wanted is None else 0
                )
                yield from _read_file(reader, entry["start"], wanted, packed)


def _may_contain_ids(entry: dict[str, Any], wanted: np.ndarray) -> bool:
    if entry["first_id"] is None:
        return False
    return np.searchsorted(wanted, entry["first_id"]) < np.searchsorted(
        wanted, entry["last_id"], "right"
    )


def _read_file(
    reader: SeekableReader, start: int, wanted: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    metadata = reader.read_skippable(len(reader) - 1)
    byte_width = metadata[0]
    doc_index = np.frombuffer(metadata, _DOC_ID_DTYPE, offset=1)
    offsets = reader.content_offsets // byte_width
    frames = np.arange(len(doc_index))
    if wanted is not None:
        frames = frames[np.isin(doc_index["value"], wanted) & ~doc_index["is_null"]]
    batch_ids = (
        sizes_to_offsets(offsets[frames + 1] - offsets[frames])[:-1]
        * byte_width
        // _BLOCK_BYTES
    )
    for batch in np.split(frames, np.flatnonzero(np.diff(batch_ids)) + 1):
        ids = np.frombuffer(
            b"".join(map(reader.read, batch.tolist())), f"<u{byte_width}"
        ).astype("<i4")
        sizes = offsets[batch + 1] - offsets[batch]
        if packed:
            column = (
                TextBuffer(ids.view(np.uint8), 4 * sizes_to_offsets(sizes))
                .to_arrow()
                .cast(pa.binary())
            )
        else:
            column = make_list_array(ids, sizes_to_offsets(sizes))
        doc_ids = pa.array(doc_index["value"][batch], mask=doc_index["is_null"][batch])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[batch],
                "n_tokens": sizes,
                "ids": column,
            }
        )
