"""Helpers for quoting identifiers and building columns."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column, table or database name for safe use in SQL and `F.col`."""
    return "`" + name.replace("`", "``") + "`"


def lookup_value(column: str, mapping: Mapping[str, Any]) -> Column:
    """Look up the column's value in a small static mapping, returning null if no key matches."""
    return F.coalesce(
        *(F.when(F.col(column) == key, value) for key, value in mapping.items())
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so downstream filters do not recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))
