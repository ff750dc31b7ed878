"""Pack many small records into a few compressed rows for shuffling."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lakeferry.llm.arrays import find_run_offsets

PACKED_RECORDS_SCHEMA = "bucket int, parcel binary"


def pack_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack the records into one compressed row per bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bounds = find_run_offsets(bucket_ids[order])
    return pack_runs(records[order], bounds, bucket_ids[order[bounds[:-1]]])


def pack_runs(
    records: np.ndarray, bounds: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of records into one compressed row, in columnar layout and tagged with the run's bucket."""
    compress = zstandard.ZstdCompressor(level=1).compress
    fields = [records[name] for name in records.dtype.names]
    payloads = [
        compress(b"".join(field[start:end].tobytes() for field in fields))
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def apply_per_bucket(
    packed_df: DataFrame,
    num_buckets: int,
    record: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition to one task per bucket and apply `func` to each bucket's unpacked records."""

    def process_bucket(table: pa.Table) -> pa.Table:
        return pa.table(func(_unpack_records(table["parcel"].to_pylist(), record)))

    partitioned_df = packed_df.select("bucket", "parcel").repartitionById(
        num_buckets, "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def _unpack_records(payloads: list[bytes], record: np.dtype) -> np.ndarray:
    records = np.empty(
        sum(map(zstandard.frame_content_size, payloads)) // record.itemsize, record
    )
    start = 0
    for content in map(zstandard.ZstdDecompressor().decompress, payloads):
        count = len(content) // record.itemsize
        for name, (field_dtype, offset) in record.fields.items():
            records[name][start : start + count] = np.frombuffer(
                content, field_dtype, count, offset * count
            )
        start += count
    return records
