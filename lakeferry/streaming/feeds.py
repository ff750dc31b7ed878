"""Read input tables as file streams and write each micro-batch exactly once.

Each stream processes all available data and then stops, so it can be scheduled at any interval. No watermark
is set because events may arrive days late and must still be counted. State is stored in RocksDB, holds ids
and counts rather than full rows, and is retained for as long as the source and destination coexist.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lakeferry.filesystem import HadoopPath
from lakeferry.operators.lineage import materialize, releasing_tables
from lakeferry.run import Run
from lakeferry.session import get_shuffle_partitions, using_shuffle_partitions
from lakeferry.sources.estate import INPUT_TABLES, Estate, table_path

# Split a backlog into at least this many micro-batches so that an interruption loses only part of the work.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
INPUT_BYTES_PER_STATE_STORE = 2**28


class Feed:
    """A file stream over an input table, read with its declared schema and exposed as `rows`.

    A directory table is streamed in place, and later runs pick up newly added files. A single-file table
    is first split into multiple files under `inbox` in the export folder.
    """

    def __init__(self, estate: Estate, table: str, run: Run):
        self._run = run
        spark = run.spark
        pattern = table_path(estate.input_dir, table)
        location = HadoopPath(spark, pattern)
        if location.is_file():
            inbox_path = _write_to_inbox(
                estate.table(table), run.next(location.revision()), f"inbox/{table}"
            )
            pattern = f"{inbox_path}/*"
            location = HadoopPath(spark, inbox_path)
        file_count, total_bytes = location.usage()
        # Every state store commits on every micro-batch, so use only as many as the cores or input size require.
        target_stores = max(
            spark.sparkContext.defaultParallelism,
            total_bytes // INPUT_BYTES_PER_STATE_STORE,
        )
        self._state_stores = min(target_stores, get_shuffle_partitions(spark))
        self.rows = (
            spark.readStream.schema(INPUT_TABLES[table].schema)
            .option(
                "maxFilesPerTrigger",
                min(max(file_count // MIN_BATCHES, 1), MAX_FILES_PER_BATCH),
            )
            .parquet(pattern)
        )

    def append_to(self, name: str, stream: DataFrame) -> DataFrame:
        """Append all available data from a stream derived from `rows` to a destination table, and return the table."""
        self.drain(
            name, stream, lambda df, batch_run: batch_run.destination(name).append(df)
        )
        return self._run.destination(name).read()

    def keep_current(
        self, name: str, aggregates: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Upsert each micro-batch's updated aggregates into a destination table, and return the table."""
        self.drain(
            name,
            aggregates,
            lambda df, batch_run: batch_run.keyed_destination(name, key).upsert(df),
            "update",
        )
        return self._run.destination(name).read()

    def drain(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Run], object],
        mode: str = "append",
    ) -> None:
        """Process all available input, calling `write_batch`, which must write each micro-batch exactly once.

        `write_batch` receives a run whose id identifies the batch, so if a batch is replayed after a restart,
        tables it has already written skip the write. The checkpoint is stored in the destination folder because
        it must stay consistent with those tables. Intermediate tables are released at the end of each batch.
        """
        run = self._run
        checkpoint = f"{run.destination_dir}/checkpoints/{name}"
        may_be_replay = HadoopPath(run.spark, checkpoint).exists()

        @releasing_tables()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            if may_be_replay:
                # Force evaluation: state is only updated when the batch is computed, and a skipped write won't do that.
                batch_df, may_be_replay = materialize(batch_df), False
            write_batch(batch_df, run.next(f"{name}-{batch_id}"))

        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
        )
        with using_shuffle_partitions(run.spark, self._state_stores):
            query = writer.option("checkpointLocation", checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _write_to_inbox(df: DataFrame, run: Run, inbox: str) -> str:
    """Append the rows to the inbox as multiple files, unless this run already did, and return the inbox path."""
    if not run.export(inbox).is_written():
        rows_per_file = math.ceil(df.count() / MIN_BATCHES)
        run.export(inbox, options={"maxRecordsPerFile": str(rows_per_file)}).append(df)
    return run.export(inbox).path
