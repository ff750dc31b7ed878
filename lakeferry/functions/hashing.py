"""Order-independent row fingerprints and row normalization for exact comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from lakeferry.functions.columns import quote_identifier


def row_hash(fields: Iterable[StructField]) -> Column:
    """Compute a 64-bit hash of the given columns that is sensitive to null positions at any nesting depth."""
    return F.xxhash64(
        *(
            part
            for f in fields
            for part in _null_safe_hash_inputs(
                F.col(quote_identifier(f.name)), f.dataType
            )
        )
    )


def struct_hash(row: Column, fields: Iterable[StructField]) -> Column:
    """Compute the equivalent of `row_hash` over the fields of a struct column."""
    return F.xxhash64(
        *(
            part
            for f in fields
            for part in _null_safe_hash_inputs(row[f.name], f.dataType)
        )
    )


def comparable_row(fields: Iterable[StructField]) -> Column:
    """Pack the columns into a struct that supports exact equality comparison, even for maps and VARIANT values."""
    return F.struct(
        *(
            _to_comparable(F.col(quote_identifier(f.name)), f.dataType).alias(f.name)
            for f in fields
        )
    )


def sum_hashes(hashes: Column) -> Column:
    """Compute the exact sum of row hashes or of their partial sums.

    Unlike XOR, a sum does not cancel out rows that occur an even number of times.
    """
    return F.coalesce(F.sum(hashes.cast("decimal(38, 0)")), F.lit(0))


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Aggregate a multiset of rows into a fingerprint made of the row count and the sum of row hashes."""
    return F.concat_ws(":", F.count("*"), sum_hashes(row_hash(fields)))


def _to_comparable(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.array_sort(_to_comparable(F.map_entries(value), ArrayType(entry_type)))
    return F.to_json(value) if isinstance(data_type, VariantType) else value


def _null_safe_hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build hash inputs with an is-null flag before each value, because Spark's hash functions skip nulls."""
    if isinstance(data_type, StructType):
        parts = [
            part
            for f in data_type
            for part in _null_safe_hash_inputs(value[f.name], f.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        parts = [
            F.transform(
                value,
                lambda e: F.xxhash64(*_null_safe_hash_inputs(e, data_type.elementType)),
            )
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        parts = [
            F.array_sort(
                F.transform(
                    F.map_entries(value),
                    lambda e: F.xxhash64(*_null_safe_hash_inputs(e, entry_type)),
                )
            )
        ]
    elif isinstance(data_type, VariantType):
        parts = [F.to_json(value)]
    else:
        parts = [value]
    return [value.isNull(), *parts]
