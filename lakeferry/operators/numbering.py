"""Exact row numbers and running totals without sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeferry.operators.lineage import materialize


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add `row_index` (0-based per group), `group_rows` and, if `weight` is given, `weight_before`.

    Rows are range-partitioned, so partitions stay balanced even when groups are skewed. Each partition is
    sorted and numbered locally, then offset by the group's totals from earlier partitions (at most one row
    per shuffle partition). The `group_by` columns must not be null; with none, rows are numbered globally.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitions.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    slice_key = ["slice", *group_by]
    group_window = Window.partitionBy(*group_by)
    row_weight = F.col(weight) if weight else F.lit(0)
    offsets = (
        partitioned_df.groupBy(*slice_key)
        .agg(
            F.count("*").alias("rows"),
            F.min("serial").alias("first_serial"),
            F.sum(row_weight).alias("weight"),
        )
        .select(
            *slice_key,
            (
                _sum_before(F.col("rows"), group_window.orderBy("slice"))
                - F.col("first_serial")
            ).alias("row_offset"),
            _sum_before(F.col("weight"), group_window.orderBy("slice")).alias(
                "weight_offset"
            ),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    new_columns = [F.expr("serial + row_offset AS row_index"), F.col("group_rows")]
    if weight:
        local_running_sum = _sum_before(
            row_weight, Window.partitionBy(*slice_key).orderBy("serial")
        )
        new_columns.append(
            (F.col("weight_offset") + local_running_sum).alias("weight_before")
        )
    return partitioned_df.join(offsets, slice_key).select(*df.columns, *new_columns)


def _sum_before(amount: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
