"""Helpers to build small input tables and to compare results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.sources.estate import INPUT_TABLES

NOON = datetime(2025, 3, 10, 12)

_ROW_ID_COLUMNS = ("listing_id", "line_id", "entry_id", "event_id")
_COLUMN_DEFAULTS = {
    "workspace_id": 1,
    "side": "source",
    "container": "raw",
    "sync_id": 1,
    "run_id": 1,
    "started_at": NOON,
    "modified_at": NOON,
    "logged_at": NOON,
    "received_at": NOON,
}


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables, such as {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_complete_request(**overrides: Any) -> dict[str, Any]:
    """Build a request to migrate workspace `old` to `new`, with all required parameters set."""
    parameters = ("subscription", "group", "workspace", "profile", "account")
    return (
        {f"src_{name}": "old" for name in parameters}
        | {f"dst_{name}": "new" for name in parameters}
        | overrides
    )


def write_table(path: Path, name: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write an input table, filling in sequential IDs and column defaults and serializing dicts and lists in JSON columns."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name].schema))
    records = []
    for row_id, row in enumerate(rows, start=1):
        record = _COLUMN_DEFAULTS | dict.fromkeys(_ROW_ID_COLUMNS, row_id) | dict(row)
        for column in ("body", "secret_values"):
            if isinstance(record.get(column), dict | list):
                record[column] = json.dumps(record[column])
        records.append(record)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_estate(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables; omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def read_input(folder: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def query_duckdb(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    columns, rows = query_duckdb(folder, query)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(collect_sorted_rows(df), rows)


def measure_shuffle(df: DataFrame, metric: str) -> int:
    """Execute the DataFrame and sum a metric over its shuffles, such as `shuffleRecordsWritten` or `dataSize`."""

    def sum_metric(node: Any) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return each file's modification time, so tests can check that nothing was written."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
