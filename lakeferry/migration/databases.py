"""Recreate tables and views in the Spark session catalog."""

import hashlib
import re
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.filesystem import HadoopPath
from lakeferry.functions.columns import quote_identifier
from lakeferry.operators.compare import union_all
from lakeferry.run import Run
from lakeferry.session import run_concurrently, create_local_dataframe
from lakeferry.sources.estate import table_path

SHARED_TABLES = ("customer", "orders", "lineitem", "events", "embeddings")

_STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""


def create_database(run: Run, name: str) -> str:
    """Create the database under the run's destination folder if it does not exist."""
    location = HadoopPath(
        run.spark, f"{run.destination_dir}/databases/{name}"
    ).qualified()
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    run.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION '{escaped_location}'"
    )
    return name


def get_database_name(run: Run, prefix: str) -> str:
    """Return a deterministic database name that is unique to the run's destination folder."""
    return f"{prefix}_{hashlib.sha256(run.destination_dir.encode()).hexdigest()[:12]}"


def register_external_tables(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    tables: Sequence[str] = SHARED_TABLES,
    database: str | None = None,
) -> DataFrame:
    """Register external tables over existing files and query them for per-column non-null counts.

    Only metadata is created: registration is idempotent, and dropping a table does not delete its files.
    """
    run = run or Run.start(spark)
    database = create_database(run, database or get_database_name(run, "external"))

    def register(table: str) -> DataFrame:
        name = _qualified_name(database, table)
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name,
                HadoopPath(spark, table_path(input_dir, table)).qualified(),
                "parquet",
            )
        return _count_non_nulls(table, spark.table(name))

    return union_all(
        run_concurrently(spark, *(partial(register, table) for table in tables))
    )


def _count_non_nulls(table: str, df: DataFrame) -> DataFrame:
    non_null_counts = F.array(
        *(F.count(quote_identifier(column)) for column in df.columns)
    )
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("counts"))
    return counts.selectExpr(
        "row_count", "posexplode(counts) AS (index, non_null)"
    ).select(
        F.lit(table).alias("table_name"),
        (F.col("index") + 1).alias("position"),
        F.get(F.lit(df.columns), "index").alias("column_name"),
        F.get(F.lit([data_type for _, data_type in df.dtypes]), "index").alias(
            "data_type"
        ),
        "row_count",
        "non_null",
    )


def replay_database(run: Run, source: str, destination: str) -> None:
    """Recreate the tables and views of one database in another by replaying their DDL.

    The DDL is written to the export table `databases/<source>`. Only missing rows are inserted into managed
    tables, so reruns are idempotent; external tables share the source files. Raises `RuntimeError` if a
    resulting schema or row count does not match the source.
    """
    spark = run.spark
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables(source)
        if not table.isTemporary
    }
    statements = {
        name: spark.sql(f"SHOW CREATE TABLE {_qualified_name(source, name)}").first()[0]
        for name in table_types
    }
    ddl_rows = [
        (name, table_types[name], statement) for name, statement in statements.items()
    ]
    run.export(f"databases/{source}").replace(
        create_local_dataframe(spark, ddl_rows, "name string, type string, ddl string")
    )

    create_database(run, destination)
    pending_statements = [
        _replace_database_name(statements[name], source, destination)
        for name in sorted(table_types, key=lambda name: table_types[name] == "VIEW")
        if not spark.catalog.tableExists(_qualified_name(destination, name))
    ]
    _execute_ddl_statements(spark, destination, pending_statements)

    def copy_and_verify(name: str) -> None:
        source_df = spark.table(_qualified_name(source, name))
        destination_table = _qualified_name(destination, name)
        destination_df = spark.table(destination_table)
        if destination_df.dtypes != source_df.dtypes:
            raise RuntimeError(
                f"{destination_table} does not have the columns of its source"
            )
        if table_types[name] == "MANAGED":
            (
                source_df.exceptAll(destination_df)
                if destination_df.inputFiles()
                else source_df
            ).write.insertInto(destination_table)
        if (
            table_types[name] != "VIEW"
            and spark.table(destination_table).count() != source_df.count()
        ):
            raise RuntimeError(
                f"{destination_table} does not have the row count of its source"
            )

    run_concurrently(spark, *(partial(copy_and_verify, name) for name in table_types))


def _replace_database_name(statement: str, source: str, destination: str) -> str:
    """Replace the database in qualified names, leaving string literals unchanged."""
    qualifier_pattern = rf"(?<![\w`])(`?){re.escape(source)}\1(?=\.)"
    return re.sub(
        f"{_STRING_LITERAL_PATTERN}|{qualifier_pattern}",
        lambda match: match[0] if match[1] is None else quote_identifier(destination),
        statement,
        flags=re.IGNORECASE,
    )


def _execute_ddl_statements(
    spark: SparkSession, database: str, statements: list[str]
) -> None:
    """Execute DDL with `database` as the current database, retrying views whose dependencies do not exist yet."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        while statements:
            errors_by_statement = {}
            for statement in statements:
                try:
                    spark.sql(statement)
                except AnalysisException as error:
                    errors_by_statement[statement] = error
            if len(errors_by_statement) == len(statements):
                raise errors_by_statement[statements[0]]
            statements = list(errors_by_statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _qualified_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"
