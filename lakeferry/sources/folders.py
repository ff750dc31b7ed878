"""List, read, write and copy files on the executors, on any file system that Arrow supports."""

import errno
import hashlib
import io
import math
import os
import posixpath
import re
import time
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.filesystem import HadoopPath
from lakeferry.functions.paths import PARTIAL_FILE_PATTERN
from lakeferry.operators.compare import union_all
from lakeferry.operators.lineage import materialize_and_measure
from lakeferry.operators.numbering import number_rows
from lakeferry.session import pickle_module_by_value, create_local_dataframe

pickle_module_by_value(__name__)

# In-progress files have a random name with this suffix. They are the only files excluded from listings.
PARTIAL_SUFFIX = ".lakeferry-partial"
# Reason reported when a listed file is quarantined instead of loaded.
INVALID_LAYOUT_ERROR = "outside the expected layout"
# Maximum number of folders a task lists. The rest are returned and repartitioned for the next pass.
FOLDERS_PER_TASK = 10_000
# Target bytes per task, counting FILE_COST_BYTES per file for the overhead of opening it.
BYTES_PER_TASK = 2**32
FILE_COST_BYTES = 2**20
# Maximum number of concurrent copies in a task while it is I/O-bound.
MAX_CONCURRENT_COPIES = 4

_CHUNK_BYTES = 2**20
_BYTES_PER_BATCH = 2**26
_MAX_VALUE_BYTES = 2**31 - 2**27
_RESULTS_PER_BATCH = 10_000
_FOLDER_CACHE_SIZE = 10_000
_FILES_PER_BATCH = 64
# CPU utilisation at which a task is considered CPU-bound, and the interval at which it is sampled.
_CPU_BUSY_THRESHOLD = 0.75
_POLL_INTERVAL_SECONDS = 0.02
_ENTRY_SCHEMA = pa.schema(
    [
        ("side", pa.string()),
        ("path", pa.string()),
        ("bytes", pa.int64()),
        ("modified_ns", pa.int64()),
    ]
)
_WRITE_RESULT_SCHEMA = pa.schema(
    [("path", pa.string()), ("bytes", pa.int64()), ("error", pa.string())]
)
# Error codes for a path that the file system rejects.
_INVALID_PATH_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.EINVAL,
    errno.EILSEQ,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
)
# Error codes for a listed entry that cannot be resolved, such as a broken symlink.
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ELOOP)
_TRANSFER_RESULT_SCHEMA = pa.schema(
    [
        ("destination_bytes", pa.int64()),
        ("content_md5", pa.string()),
        ("error", pa.string()),
    ]
)


@dataclass(frozen=True)
class Folder:
    """The root of a file tree. Paths inside it are relative and use `/`.

    Mounted files are listed, read and written through `os`, since Arrow stream overhead dominates for small files.
    """

    uri: str

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", self.uri))

    @property
    def files(self) -> fs.FileSystem:
        return self._opened[0]

    @cached_property
    def _is_mounted(self) -> bool:
        return isinstance(self.files, fs.LocalFileSystem)

    @cached_property
    def _made_folders(self) -> set[str]:
        return set()

    def resolve(self, path: str) -> str:
        if ".." in path.split("/") or "\0" in path:
            raise PermissionError(f"{path} leads out of {self.uri}")
        return f"{self._opened[1]}/{path}"

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int | None]]:
        """Yield the name, size and mtime of each direct child of a folder. Size and mtime are None for subfolders."""
        if self._is_mounted:
            yield from _list_mounted_entries(self.resolve(folder))
            return
        for info in self.files.get_file_info(fs.FileSelector(self.resolve(folder))):
            if info.type == fs.FileType.Directory:
                yield info.base_name, None, None
            elif info.is_file:
                yield info.base_name, info.size, info.mtime_ns

    def modified_ns(self, path: str) -> int | None:
        if self._is_mounted:
            return os.stat(self.resolve(path)).st_mtime_ns
        return self.files.get_file_info(self.resolve(path)).mtime_ns

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks, without decompressing based on its extension."""
        open_file = (
            io.FileIO
            if self._is_mounted
            else partial(self.files.open_input_stream, compression=None)
        )
        with open_file(self.resolve(path)) as reader:
            while chunk := reader.read(_CHUNK_BYTES):
                yield chunk

    def create(self, path: str) -> pa.NativeFile:
        return self.files.open_output_stream(self.resolve(path), compression=None)

    def writer(self, path: str) -> BinaryIO | pa.NativeFile:
        """Open a file for writing, like `create`, for callers that do not need an Arrow stream."""
        return (
            io.BufferedWriter(io.FileIO(self.resolve(path), "w"))
            if self._is_mounted
            else self.create(path)
        )

    @contextmanager
    def replacing(self, path: str, modified_ns: int | None) -> Iterator[str]:
        """Yield a temporary path whose file replaces `path` on success and is deleted on failure."""
        final_path = self.resolve(path)
        folder, slash, _ = path.rpartition("/")
        temp_path = f"{folder}{slash}.{os.urandom(16).hex()}{PARTIAL_SUFFIX}"
        resolved_temp_path = self.resolve(temp_path)
        self._make_folder(posixpath.dirname(final_path))
        try:
            yield temp_path
            if self._is_mounted:
                if modified_ns is not None:
                    os.utime(resolved_temp_path, ns=(modified_ns, modified_ns))
                os.replace(resolved_temp_path, final_path)
            else:
                self.files.move(resolved_temp_path, final_path)
        except Exception:
            with suppress(OSError):
                self.files.delete_file(resolved_temp_path)
            raise

    def _make_folder(self, resolved_path: str) -> None:
        """Create a folder, caching created paths per task to avoid repeated file system calls."""
        if resolved_path not in self._made_folders:
            if len(self._made_folders) >= _FOLDER_CACHE_SIZE:
                self._made_folders.clear()
            self.files.create_dir(resolved_path)
            self._made_folders.add(resolved_path)


def open_folder(spark: SparkSession, path: str) -> Folder:
    """Return a `Folder` with its path qualified by the session, so it resolves identically on every executor."""
    return Folder(HadoopPath(spark, path).qualified())


def list_files(
    spark: SparkSession, source: Folder, destination: Folder | None = None
) -> DataFrame:
    """Recursively list all files, including hidden and empty ones, as `side`, `path`, `bytes` and `modified_ns`."""
    if not HadoopPath(spark, source.uri).exists():
        raise FileNotFoundError(source.uri)
    roots = {"source": source} | ({"destination": destination} if destination else {})
    pending_folders = create_local_dataframe(
        spark, [(side, "") for side in roots], "side string, path string"
    ).coalesce(1)
    listings, budget = [], len(roots)
    while True:
        entries = pending_folders.mapInArrow(
            partial(_walk_in_batches, roots, budget), from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries, pending_count = materialize_and_measure(
            entries, "count_if(bytes IS NULL)"
        )
        listings.append(entries.where("bytes IS NOT NULL"))
        if not pending_count:
            return union_all(listings)
        num_partitions = _task_count(
            spark, pending_count, 10 * pending_count / FOLDERS_PER_TASK
        )
        pending_folders = entries.where("bytes IS NULL").repartition(
            num_partitions, "side", "path"
        )
        budget = FOLDERS_PER_TASK


def read_files(files: DataFrame, root: Folder) -> DataFrame:
    """Add the `content` of each listed file, or an `error` if it could not be read."""
    schema = (
        StructType(list(files.schema)).add("content", "binary").add("error", "string")
    )
    return repartition_by_bytes(files).mapInArrow(partial(_read, root), schema)


def write_files(
    chunks: DataFrame, root: Folder, report_refusals: bool = False
) -> DataFrame:
    """Write binary `content` to each `path`, concatenating consecutive rows with the same path in a partition.

    An optional `modified_ns` column sets the mtime where the file system supports it. Returns each `path` with
    its `bytes`. A path that the file system rejects fails the job, or gets an `error` if `report_refusals` is set.
    Files are renamed to their final path only when complete. Every evaluation of the result writes the files
    again, so save it once and read it back.
    """
    if "modified_ns" not in chunks.columns:
        chunks = chunks.withColumn("modified_ns", F.lit(None).cast("bigint"))
    results = chunks.mapInArrow(
        partial(_write, root, report_refusals), from_arrow_schema(_WRITE_RESULT_SCHEMA)
    )
    return results if report_refusals else results.drop("error")


def transfer_files(plan: DataFrame, source: Folder, destination: Folder) -> DataFrame:
    """Copy the `pending` files in the plan (`path`, `bytes`), and compute every planned file's size and checksum.

    Adds the destination file's `destination_bytes` and `content_md5`, or an `error`. A copy is renamed to its
    final path only after read-back verification, so failed or duplicate task attempts are safe. Every
    evaluation of the result copies the files again, so save it once and read it back.
    """
    schema = StructType([*plan.schema, *from_arrow_schema(_TRANSFER_RESULT_SCHEMA)])
    return repartition_by_bytes(plan).mapInArrow(
        partial(_transfer_batches, source, destination), schema
    )


def repartition_by_bytes(files: DataFrame) -> DataFrame:
    """Repartition files (`path`, `bytes`) by cumulative cost, balancing partitions to within one file."""
    files_with_cost = files.withColumn(
        "cost", F.expr(f"greatest(bytes, 0) + {FILE_COST_BYTES}")
    )
    numbered = number_rows(files_with_cost, [], ["path"], weight="cost")
    file_count, total_cost = files_with_cost.agg(
        F.count("*"), F.expr("coalesce(sum(cost), 1)")
    ).first()
    num_partitions = _task_count(
        files.sparkSession, file_count, total_cost / BYTES_PER_TASK
    )
    partition_id = F.expr(
        f"int((weight_before + cost div 2) div {total_cost // num_partitions + 1})"
    )
    return numbered.repartitionById(num_partitions, partition_id).select(*files.columns)


def _task_count(spark: SparkSession, items: int, wanted: float) -> int:
    return max(
        1, min(items, max(spark.sparkContext.defaultParallelism, math.ceil(wanted)))
    )


def _list_mounted_entries(folder: str) -> Iterator[tuple[str, int | None, int | None]]:
    """List a mounted folder. `os.scandir` provides entry types, so only files and symlinks need a stat call."""
    with os.scandir(folder) as listing:
        for entry in listing:
            try:
                if entry.is_dir():
                    yield entry.name, None, None
                elif entry.is_file():
                    file_stat = entry.stat()
                    yield entry.name, file_stat.st_size, file_stat.st_mtime_ns
            except OSError as error:
                if error.errno not in _NOT_FOUND_ERRNOS:
                    raise


def _walk_in_batches(
    roots: dict[str, Folder], budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Batch entries across folders, since emitting a batch costs more than listing a small folder."""
    for entries in batched(
        _walk_breadth_first(roots, budget, batches), _RESULTS_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)


def _walk_breadth_first(
    roots: dict[str, Folder], budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """List up to `budget` folders breadth first, yielding unvisited folders as entries with a null size."""
    is_partial_file = re.compile(PARTIAL_FILE_PATTERN).fullmatch
    for batch in batches:
        queue = deque(zip(batch["side"].to_pylist(), batch["path"].to_pylist()))
        while queue and budget:
            side, folder = queue.popleft()
            budget -= 1
            prefix = posixpath.join(folder, "")
            for name, size, modified_ns in roots[side].entries(folder):
                if size is None:
                    queue.append((side, prefix + name))
                elif not is_partial_file(name):
                    yield side, prefix + name, size, modified_ns
        yield from ((side, path, None, None) for side, path in queue)


def _read(root: Folder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read files into batches, flushing at `_BYTES_PER_BATCH` since an input batch may list files of any size."""
    for batch in batches:
        results, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            results.append(_try_read_file(root, path))
            buffered_bytes += len(results[-1][0] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
                contents, errors = zip(*results)
                output_batch = batch[end - len(results) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                yield output_batch.append_column("error", pa.array(errors, pa.string()))
                results, buffered_bytes = [], 0


def _try_read_file(root: Folder, path: str) -> tuple[bytes | None, str | None]:
    try:
        with root.files.open_input_file(root.resolve(path)) as file:
            if file.size() > _MAX_VALUE_BYTES:
                return None, f"{file.size()} bytes do not fit into one value of a table"
            return file.read(), None
    except (OSError, pa.ArrowException) as error:
        return None, str(error)


def _write(
    root: Folder, report_refusals: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_file(
        path: str, modified_ns: int | None, chunks: Iterable[dict]
    ) -> dict[str, int | str]:
        try:
            with root.replacing(path, modified_ns) as temp_path, root.writer(
                temp_path
            ) as writer:
                return {
                    "path": path,
                    "bytes": sum(writer.write(chunk["content"]) for chunk in chunks),
                }
        except OSError as error:
            if report_refusals and error.errno in _INVALID_PATH_ERRNOS:
                return {"path": path, "error": os.strerror(error.errno)}
            raise

    files = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("path", "modified_ns"),
    )
    for results in batched(
        (write_file(*file_key, chunks) for file_key, chunks in files),
        _RESULTS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA)


def _transfer_batches(
    source: Folder, destination: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Transfer files on a thread pool, giving each thread a batch of adjacent files to reduce folder contention."""

    def transfer_file(path: str, pending: bool) -> dict[str, int | str]:
        try:
            return (
                _copy(source, destination, path)
                if pending
                else _compute_size_and_md5(destination.chunks(path))
            )
        except (OSError, pa.ArrowException) as error:
            return {"error": str(error)}

    for batch in batches:
        file_batches = batched(
            zip(batch["path"].to_pylist(), batch["pending"].to_pylist()),
            _FILES_PER_BATCH,
        )
        futures = []
        with ThreadPoolExecutor(MAX_CONCURRENT_COPIES) as pool:
            for file_batch in file_batches:
                futures.append(
                    pool.submit(
                        lambda files: [transfer_file(*file) for file in files],
                        file_batch,
                    )
                )
                _wait_while_cpu_busy(futures[-1])
        results = list(chain.from_iterable(future.result() for future in futures))
        result_batch = pa.RecordBatch.from_pylist(results, _TRANSFER_RESULT_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            batch.columns + result_batch.columns,
            batch.column_names + result_batch.column_names,
        )


def _wait_while_cpu_busy(future: Future) -> None:
    """Wait until the future completes or the process becomes I/O-bound.

    Another thread only helps at that point: CPU-bound threads would contend for the GIL on every system call.
    """
    while True:
        cpu_start = time.process_time()
        if (
            wait([future], _POLL_INTERVAL_SECONDS).done
            or time.process_time() - cpu_start
            < _CPU_BUSY_THRESHOLD * _POLL_INTERVAL_SECONDS
        ):
            return


def _copy(source: Folder, destination: Folder, path: str) -> dict[str, int | str]:
    # Capture the mtime before reading, so a file modified during the copy is seen as newer on the next sync.
    modified_ns = source.modified_ns(path)
    with destination.replacing(path, modified_ns) as temp_path:
        with destination.writer(temp_path) as writer:
            source_stats = _compute_size_and_md5(source.chunks(path), copy_to=writer)
        destination_stats = _compute_size_and_md5(destination.chunks(temp_path))
        if destination_stats != source_stats:
            raise OSError(f"The copy of {path} does not read back as it was written")
    return destination_stats


def _compute_size_and_md5(
    chunks: Iterable[bytes], copy_to: BinaryIO | pa.NativeFile | None = None
) -> dict[str, int | str]:
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return {"destination_bytes": size, "content_md5": digest.hexdigest()}
