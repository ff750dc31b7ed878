"""Truncate lineage by writing DataFrames to shared storage, so results survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeferry.filesystem import HadoopPath
from lakeferry.session import scratch_folder

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads it.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _folders[table] = folder
    _working_tables.get([]).append(table)
    return table


def materialize_and_measure(rows: DataFrame, aggregate: str) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate one SQL aggregate over them in the same pass."""
    observation = Observation()
    table = materialize(rows.observe(observation, F.expr(aggregate).alias("value")))
    return table, observation.get["value"]


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step`, then release its intermediate tables."""
    with releasing_tables() as tables:
        materialize(step())
        result = tables.pop()
    _working_tables.get([]).append(result)
    return result


@contextmanager
def releasing_tables() -> Iterator[list[DataFrame]]:
    """Release tables materialized in this context on exit, even on error. Unrelated threads are unaffected."""
    tables: list[DataFrame] = []
    token = _working_tables.set(tables)
    try:
        yield tables
    finally:
        _working_tables.reset(token)
        release(*tables)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`; they must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _folders.pop(table, None):
            HadoopPath(table.sparkSession, folder).remove()
