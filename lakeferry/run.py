"""Run context: a job's output directories and run ID."""

import dataclasses
import logging
import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.session import apply_job_settings, scratch_folder
from lakeferry.sources.stored import KeyedTable, StoredTable

_log = logging.getLogger(__name__)


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclasses.dataclass(frozen=True)
class Run:
    """A single execution of a job and the directories it writes to.

    `export_dir` holds exports, plans, logs and quarantined rows; `destination_dir` holds the destination
    state. A run writes each table at most once. Rerunning a job with the same `run_id` is
    therefore a restart that skips completed writes, while `next()` starts a new run on top of
    the output of earlier runs.
    """

    spark: SparkSession
    export_dir: str
    destination_dir: str
    run_id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.run_id):
            raise ValueError(
                f"A run id may hold only letters, digits, '_', '.' and '-': {self.run_id!r}"
            )

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        export_dir: str | None = None,
        destination_dir: str | None = None,
        run_id: str | None = None,
    ) -> Self:
        """Start a run. Each omitted directory defaults to a new one in the shared scratch space."""
        apply_job_settings(spark)
        run = cls(
            spark,
            export_dir or scratch_folder(spark, "export"),
            destination_dir or scratch_folder(spark, "destination"),
            run_id or _new_run_id(),
        )
        _log.info(
            "Run %s exports to %s, with the destination %s",
            run.run_id,
            run.export_dir,
            run.destination_dir,
        )
        return run

    def next(self, run_id: str | None = None) -> Self:
        """Return a new run that uses the same directories."""
        return dataclasses.replace(self, run_id=run_id or _new_run_id())

    def part(self, name: str) -> Self:
        """Return a named sub-run, which may write to a table that the parent run also writes to."""
        return self.next(f"{self.run_id}.{name}")

    def attempt(self) -> Self:
        """Return a sub-run with a unique ID, for writes that must be repeated on restart."""
        return self.part(uuid.uuid4().hex[:8])

    def export(self, name: str, **table_options: Any) -> StoredTable:
        """Return a table in the export directory, forwarding `table_options` to `StoredTable`."""
        return StoredTable(
            self.spark, f"{self.export_dir}/{name}", self.run_id, **table_options
        )

    def destination(self, name: str, **table_options: Any) -> StoredTable:
        """Return a table in the destination directory, forwarding `table_options` to `StoredTable`."""
        return StoredTable(
            self.spark, f"{self.destination_dir}/{name}", self.run_id, **table_options
        )

    def keyed_destination(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return a table in the destination directory that supports upserts."""
        return self.destination(name).keyed(key_columns)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for one category of invalid input rows."""
        return self.export(f"quarantine/{name}")

    def log(self, name: str, entries: DataFrame) -> DataFrame:
        """Append entries, tagged with the run ID, to an export table and return them as stored."""
        entries_with_run_id = entries.select(F.lit(self.run_id).alias("run_id"), "*")
        return self.export(name).append(entries_with_run_id).written().drop("run_id")
