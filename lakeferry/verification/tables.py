"""Validate data tables before a migration and reconcile source and destination afterwards."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.filesystem import HadoopPath
from lakeferry.functions.columns import quote_identifier
from lakeferry.functions.hashing import (
    comparable_row,
    fingerprint,
    sum_hashes,
    row_hash,
    struct_hash,
)
from lakeferry.functions.totals import count_where, total
from lakeferry.operators.compare import SIDES, union_sides, union_all
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import (
    SPARK_ERRORS,
    run_concurrently,
    summarise_error,
    create_local_dataframe,
)
from lakeferry.sources.estate import table_path
from lakeferry.sources.stored import StoredTable

# Number of buckets for summing source and destination row hashes. Also bounds the broadcast size.
NUM_BUCKETS = 4096

_PREFLIGHT_SCHEMA = """table_name string, status string, bad_columns array<string>, row_count bigint,
    repeated_keys bigint, rows_with_nulls bigint"""
_COMPARISON_SUMMARY_SCHEMA = """source_rows bigint, destination_rows bigint, source_fingerprint string,
    destination_fingerprint string, verdict string"""
_COUNT_MISMATCH_CONDITION = "source_rows != destination_rows"

_log = logging.getLogger(__name__)


def preflight(
    spark: SparkSession,
    input_dir: str,
    expected_schemas: Mapping[str, str],
    run: Run | None = None,
) -> DataFrame:
    """Check that each table is readable, has its expected columns (DDL), is non-empty and has a usable key.

    The key is the table's first column. An unreadable table is reported as `FAILED` without affecting the
    other checks. Raises `OSError` if the destination folder is not writable.
    """
    HadoopPath(spark, (run or Run.start(spark)).destination_dir).require_writable()

    def check_table(name: str, schema: StructType) -> tuple:
        try:
            return name, *_run_preflight_checks(
                spark.read.parquet(table_path(input_dir, name)), schema
            )
        except SPARK_ERRORS as error:
            _log.warning("Table %s cannot be read: %s", name, summarise_error(error))
            return name, "FAILED", None, None, None, None

    checks = (
        partial(check_table, name, StructType.fromDDL(ddl))
        for name, ddl in expected_schemas.items()
    )
    return create_local_dataframe(
        spark, run_concurrently(spark, *checks), _PREFLIGHT_SCHEMA
    )


def _run_preflight_checks(df: DataFrame, schema: StructType) -> tuple:
    actual_types = dict(df.dtypes)
    bad_columns = sorted(
        field.name
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    )
    any_null = " OR ".join(
        f"{quote_identifier(column)} IS NULL" for column in df.columns
    )
    row_count, duplicate_keys, rows_with_nulls = (
        df.groupBy(F.col(quote_identifier(df.columns[0])).alias("key"))
        .agg(F.count("*").alias("copies"), count_where(any_null).alias("with_nulls"))
        .agg(total("copies"), count_where("copies > 1"), total("with_nulls"))
        .first()
    )
    status = "SCHEMA" if bad_columns else "OK" if row_count else "EMPTY"
    return status, bad_columns, row_count, duplicate_keys, rows_with_nulls


def reconcile_rows(
    source: DataFrame,
    destination: DataFrame,
    group_by: Sequence[str],
    run: Run,
    name: str,
    by_hash: bool = False,
) -> DataFrame:
    """Compare source and destination tables as multisets of rows, and count the differences in each group.

    No unique key is required. By default, every row is compared on all columns. With `by_hash`, only groups with
    mismatched counts or hash sums are compared; identical tables then need almost no shuffle, but crafted hash
    collisions go undetected. Writes `differences` (with occurrence counts per side) and `verdict` (with both
    fingerprints) to the `reconciliation/<name>` export folder.
    """
    projection = [
        F.pmod(
            row_hash(source.schema[column] for column in group_by), F.lit(NUM_BUCKETS)
        ).alias("bucket"),
        F.struct(*map(quote_identifier, group_by)).alias("group"),
        comparable_row(source.schema).alias("row"),
        row_hash(source.schema).alias("hash"),
    ]
    combined_df = union_sides(
        source.select(*projection), destination.select(*projection)
    )
    hash_sums = (
        sum_hashes(F.expr(f"IF(side = '{side}', hash, NULL)")).alias(f"{side}_hash")
        for side in SIDES
    )
    bucket_stats = combined_df.groupBy("bucket").agg(
        *_build_side_count_columns(), *hash_sums
    )
    if by_hash:
        bucket_stats = materialize(bucket_stats)
        mismatched_buckets = bucket_stats.filter(
            "source_rows != destination_rows OR source_hash != destination_hash"
        )
        candidate_rows = combined_df.join(
            F.broadcast(mismatched_buckets), "bucket", "left_semi"
        )
        combined_df = candidate_rows.join(
            materialize(_find_checksum_mismatches(candidate_rows)), "group", "left_semi"
        )

    row_counts = _count_row_occurrences(combined_df, group_by)
    diff_table = run.export(f"reconciliation/{name}/differences")
    # The comparison pass can also produce the summary, but only if it executes and sees every row unmodified.
    if (
        by_hash
        or diff_table.is_written()
        or not _grouping_preserves_hashes(source, destination, row_counts)
    ):
        is_equal = (
            diff_table.replace(row_counts.filter(_COUNT_MISMATCH_CONDITION))
            .written()
            .isEmpty()
        )
        summary = bucket_stats.agg(*_build_summary_aggregates(F.lit(is_equal)))
    else:
        metrics = _write_differences_and_summarize(row_counts, diff_table)
        is_equal = metrics["verdict"] == "PASS"
        summary = create_local_dataframe(
            run.spark, [list(metrics.values())], _COMPARISON_SUMMARY_SCHEMA
        )
    run.export(f"reconciliation/{name}/verdict").replace(summary)
    return _find_mismatched_groups(
        combined_df.limit(0) if is_equal else combined_df, diff_table.written()
    )


def _build_side_count_columns() -> list[Column]:
    return [count_where(f"side = '{side}'").alias(f"{side}_rows") for side in SIDES]


def _count_row_occurrences(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each distinct `row` with its `group` and its occurrence count on each side.

    Flat columns make a smaller grouping key than structs. Positional aliases avoid column name collisions.
    """
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(df.schema["row"].dataType.names)
    }

    def build_struct(names: Iterable[str]) -> Column:
        return F.struct(*(F.col(aliases[name]).alias(name) for name in names))

    row_counts = df.groupBy(
        *(F.col("row")[name].alias(alias) for name, alias in aliases.items())
    ).agg(*_build_side_count_columns())
    return row_counts.select(
        build_struct(group_by).alias("group"),
        build_struct(aliases).alias("row"),
        "source_rows",
        "destination_rows",
    )


def _build_summary_aggregates(is_equal: Column) -> list[Column]:
    """Build aggregates that roll up partial `<side>_rows` counts and `<side>_hash` sums into a table summary."""
    return [
        *(total(f"{side}_rows").alias(f"{side}_rows") for side in SIDES),
        *(
            sum_hashes(F.col(f"{side}_hash"))
            .cast("string")
            .alias(f"{side}_fingerprint")
            for side in SIDES
        ),
        F.when(is_equal, "PASS").otherwise("FAIL").alias("verdict"),
    ]


def _grouping_preserves_hashes(
    source: DataFrame, destination: DataFrame, row_counts: DataFrame
) -> bool:
    """Return whether grouping preserves row hashes: no column was cast and no collation merges distinct strings."""
    dtypes = set(row_counts.select("row.*").dtypes)
    return dtypes <= set(source.dtypes) & set(destination.dtypes) and all(
        "collate" not in dtype for _, dtype in dtypes
    )


def _write_differences_and_summarize(
    row_counts: DataFrame, diff_table: StoredTable
) -> dict[str, int | str]:
    """Write the mismatched rows and return the summary metrics observed in the same pass.

    Metrics are collected after the shuffle, where a retried task is counted only once.
    """
    decimal_hash = struct_hash(F.col("row"), row_counts.schema["row"].dataType).cast(
        "decimal(19, 0)"
    )
    hashed_df = row_counts.withColumns(
        {f"{side}_hash": decimal_hash * F.col(f"{side}_rows") for side in SIDES}
    )
    observation = Observation()
    observed_df = hashed_df.observe(
        observation,
        *_build_summary_aggregates(count_where(_COUNT_MISMATCH_CONDITION) == 0),
    )
    diff_table.replace(
        observed_df.filter(_COUNT_MISMATCH_CONDITION).select(*row_counts.columns)
    )
    return observation.get


def _find_mismatched_groups(df: DataFrame, differences: DataFrame) -> DataFrame:
    """Return row counts for mismatched groups, deriving destination counts from source counts and differences."""
    count_deltas = differences.selectExpr(
        "group", "source_rows - destination_rows AS surplus"
    )
    return (
        union_all([df.filter("side = 'source'").select("group", "side"), count_deltas])
        .groupBy("group")
        .agg(
            count_where("side = 'source'").alias("source_rows"),
            total("surplus", where="surplus > 0").alias("missing_rows"),
            total("-surplus", where="surplus < 0").alias("extra_rows"),
        )
        .filter("missing_rows > 0 OR extra_rows > 0")
        .selectExpr(
            "group.*",
            "source_rows",
            "source_rows - missing_rows + extra_rows AS destination_rows",
            "missing_rows",
            "extra_rows",
        )
    )


def _find_checksum_mismatches(df: DataFrame) -> DataFrame:
    """Return the groups whose source and destination counts or hash sums differ, with their row counts.

    The high and low 32 bits are summed separately as integers. Groups whose sums overflow are also returned.
    """
    hash_halves = {
        "high": "shiftright(hash, 32)",
        "low": "shiftright(shiftleft(hash, 32), 32)",
    }
    deltas = (
        F.expr(f"try_sum({half} * IF(side = 'source', 1, -1)) AS {name}")
        for name, half in hash_halves.items()
    )
    return (
        df.groupBy("group")
        .agg(*_build_side_count_columns(), *deltas)
        .filter("(source_rows = destination_rows AND high = 0 AND low = 0) IS NOT TRUE")
        .drop(*hash_halves)
    )


def smoke_test(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Test the destination end to end: read `lineitem`, aggregate it, write the summary and read it back."""
    summary = (
        spark.read.parquet(table_path(input_dir, "lineitem"))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("l_quantity").alias("quantity"),
            F.sum("l_extendedprice").alias("price"),
            F.max("l_shipdate").alias("last_shipped"),
        )
    )
    return overwrite_and_verify(summary, run or Run.start(spark), "smoke_test")


def overwrite_and_verify(df: DataFrame, run: Run, name: str) -> DataFrame:
    """Overwrite a destination table and read it back; raise `RuntimeError` if the schema or rows differ.

    Rows are fingerprinted during the write, because floating-point sums can differ when recomputed.
    """
    attempt = run.attempt()
    observation = Observation()
    fingerprint_expr = fingerprint(df.schema).alias("fingerprint")
    attempt.destination(name).replace(df.observe(observation, fingerprint_expr))
    stored_df = attempt.destination(name).read()
    if (
        stored_df.dtypes != df.dtypes
        or stored_df.agg(fingerprint_expr).first().asDict() != observation.get
    ):
        raise RuntimeError(f"Table {name} does not read back as it was written")
    return stored_df
