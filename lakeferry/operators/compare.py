"""Pair and compare source and destination rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lakeferry.functions.columns import quote_identifier

SIDES = ("source", "destination")

_MAX_ORDER_VALUE = str(2**63 - 1)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_sides(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Union the source and destination, tagging each row with its `side`."""
    return union_all(
        df.withColumn("side", F.lit(side))
        for side, df in zip(SIDES, (source, destination))
    )


def group_without_partial_agg(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by `key` without map-side aggregation, which wastes a sort when each key has only a few rows."""
    return rows.repartition(*key).groupBy(*key)


def pair_sides(
    rows: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str] = (),
    newest: str = "0",
    stored: DataFrame | None = None,
    supersedes: str = _MAX_ORDER_VALUE,
    unique: bool = False,
) -> DataFrame:
    """Return one row per key, with `in_source`, `in_destination`, `source_<value>` and `destination_<value>`.

    This is a null-safe full outer join implemented as one aggregation: a single scan and shuffle, with
    map-side deduplication. If a side has several rows for a key, the one with the greatest `newest`
    (a SQL expression) is used. `stored` holds rows that previous runs wrote to the destination. A stored row
    takes precedence unless a destination row's `newest` is greater than the stored row's `supersedes`.
    Set `unique` when the key is unique on each side to skip map-side deduplication.
    """
    recency = (
        newest
        if stored is None
        else f"struct(bigint({newest}) AS rank, false AS is_stored)"
    )
    candidates = rows.filter(F.col("side").isin(*SIDES)).selectExpr(
        *key, *value_columns, "side", f"{recency} AS recency"
    )
    if stored is not None:
        stored_recency = f"struct(bigint({supersedes}) AS rank, true AS is_stored)"
        candidates = candidates.union(
            stored.selectExpr(*key, *value_columns, "'destination'", stored_recency)
        )
    aggregates = []
    for side in SIDES:
        aggregates.append(f"bool_or(side = '{side}') AS in_{side}")
        aggregates += [
            f"max_by({c}, IF(side = '{side}', recency, NULL)) AS {side}_{c}"
            for c in value_columns
        ]
    grouped = (
        group_without_partial_agg(candidates, key)
        if unique
        else candidates.groupBy(*key)
    )
    return grouped.agg(*map(F.expr, aggregates))


def pair_rows(
    source: DataFrame,
    destination: DataFrame,
    key: Sequence[str],
    compare_expr: Column | None = None,
) -> DataFrame:
    """Pair two tables with the same columns by key, as the structs `source_row` and `destination_row`.

    Adds the struct `row_key`, `in_source` and `in_destination`. A duplicate key on either side fails the job,
    since its rows would fan out or be dropped. If given, `compare_expr` (such as a hash) replaces the full row.
    """
    row = F.struct("*") if compare_expr is None else compare_expr
    projection = [
        F.struct(*map(quote_identifier, key)).alias("row_key"),
        row.alias("row"),
    ]
    paired = (
        source.select(*projection, F.lit("source").alias("side"))
        .unionByName(
            destination.select(*projection, F.lit("destination").alias("side"))
        )
        .groupBy("row_key")
        .agg(
            *(
                F.expr(f"first(IF(side = '{side}', row, NULL), true) AS {side}_row")
                for side in SIDES
            ),
            F.expr(
                "greatest(count_if(side = 'source'), count_if(side = 'destination')) AS copies"
            ),
        )
    )
    return paired.filter(
        "assert_true(copies = 1, 'Repeated key ' || string(row_key)) IS NULL"
    ).selectExpr(
        "* EXCEPT (copies)", *(f"{side}_row IS NOT NULL AS in_{side}" for side in SIDES)
    )


def differs(column: str) -> Column:
    """Return whether the key exists on both sides with different `column` values, using null-safe comparison."""
    return F.expr(
        f"in_source AND in_destination AND NOT source_{column} <=> destination_{column}"
    )


def label_by_presence(source_only: str, destination_only: str) -> Column:
    """Label source-only and destination-only keys; chain `when` and `otherwise` to label matched keys."""
    return F.when(~F.col("in_destination"), source_only).when(
        ~F.col("in_source"), destination_only
    )


def sync_action(source_time_column: str, destination_time_column: str) -> Column:
    """Return the incremental sync action: copy new or strictly newer rows, and never delete."""
    is_newer = F.col(source_time_column) > F.col(destination_time_column)
    return (
        label_by_presence("copy_new", "keep_extra")
        .when(is_newer, "copy_newer")
        .otherwise("skip")
    )
