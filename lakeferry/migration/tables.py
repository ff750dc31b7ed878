"""Back up and sync the rows of regular tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import quote_identifier
from lakeferry.functions.hashing import comparable_row, fingerprint, row_hash
from lakeferry.functions.totals import count_where
from lakeferry.operators.compare import (
    label_by_presence,
    differs,
    pair_rows,
    sync_action,
)
from lakeferry.operators.lineage import materialize, materialize_and_measure
from lakeferry.run import Run
from lakeferry.session import (
    SPARK_ERRORS,
    run_concurrently,
    summarise_error,
    create_local_dataframe,
)
from lakeferry.sources.estate import table_path
from lakeferry.sources.stored import StoredTable

BACKUP_TABLES = ("orders", "lineitem", "documents", "embeddings")

_BACKUP_SCHEMA = """table_name string, row_count bigint, distinct_keys bigint, null_cells bigint, fingerprint string,
    verified boolean, version string"""
_SYNC_SCHEMA = """table_name string, status string, inserted bigint, updated bigint, unchanged bigint, extras bigint,
    rows_after bigint, error string"""

_log = logging.getLogger(__name__)


class _SyncOutcome(NamedTuple):
    table_name: str
    status: str
    inserted: int | None = None
    updated: int | None = None
    unchanged: int | None = None
    extras: int | None = None
    rows_after: int | None = None
    error: str | None = None


def backup_tables(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    table_names: Sequence[str] = BACKUP_TABLES,
) -> DataFrame:
    """Write a full backup of each table as a new version under `backups`, and verify it by fingerprint.

    Only verified backups are recorded in the export table `backup_manifest`, which `read_backup` uses to find them.
    """
    run = run or Run.start(spark)

    def backup_table(name: str) -> tuple:
        source = spark.read.parquet(table_path(input_dir, name))
        table = run.export(f"backups/{name}").replace(source)
        backup = table.read()
        columns = list(map(quote_identifier, source.columns))
        digest = fingerprint(source.schema)
        null_count_sql = " + ".join(f"count_if({column} IS NULL)" for column in columns)
        (row_count, null_count, backup_digest), (key_count,), (source_digest,) = (
            run_concurrently(
                spark,
                backup.agg(F.count("*"), F.expr(null_count_sql), digest).first,
                backup.agg(F.count_distinct(columns[0])).first,
                source.agg(digest).first,
            )
        )
        return (
            name,
            row_count,
            key_count,
            null_count,
            backup_digest,
            backup_digest == source_digest,
            table.current_versions()[0].folder,
        )

    backups = create_local_dataframe(
        spark,
        run_concurrently(spark, *(partial(backup_table, name) for name in table_names)),
        _BACKUP_SCHEMA,
    )
    run.log(
        "backup_manifest",
        backups.filter("verified").select(
            "table_name", "version", "row_count", "fingerprint"
        ),
    )
    return backups.drop("version")


def read_backup(run: Run, name: str) -> DataFrame:
    """Read the latest verified backup of a table."""
    entries = run.export("backup_manifest").read().filter(F.col("table_name") == name)
    version = entries.agg(F.max("version")).first()[0]
    if version is None:
        raise FileNotFoundError(f"No verified backup of {name}")
    return run.spark.read.parquet(f"{run.export_dir}/backups/{name}/{version}")


def sync_tables(
    spark: SparkSession,
    input_dir: str,
    keys_by_table: Mapping[str, Sequence[str]],
    run: Run | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Sync tables without a modification timestamp to the destination's `tables/<name>` by comparing row content.

    `keys_by_table` maps table names to key columns. Source rows take precedence and destination-only rows are kept.
    A failed table is reported as `error` without stopping the others; a restart retries it and skips completed tables.
    Per-table results and totals are appended to the export tables `tables/sync_log` and `tables/run_log`.
    See `upsert_by_content` for `by_hash`.
    """
    run = run or Run.start(spark)
    outcomes = run_concurrently(
        spark,
        *(
            partial(_sync_once, run, input_dir, *table_spec, by_hash)
            for table_spec in keys_by_table.items()
        ),
    )
    report = create_local_dataframe(spark, outcomes, _SYNC_SCHEMA)
    totals = report.agg(
        count_where("status = 'ok'").alias("successes"),
        F.count("error").alias("errors"),
    )
    attempt = run.attempt()
    run_concurrently(
        spark,
        lambda: attempt.log("tables/sync_log", report),
        lambda: attempt.log("tables/run_log", totals),
    )
    return report.drop("error")


def _sync_once(
    run: Run, input_dir: str, name: str, key: Sequence[str], by_hash: bool
) -> _SyncOutcome:
    completion_marker = run.export(f"tables/finished/{name}", schema=_SYNC_SCHEMA)
    if completion_marker.is_written():
        return _SyncOutcome(*completion_marker.written().first())
    try:
        source = run.spark.read.parquet(table_path(input_dir, name))
        counts = upsert_by_content(
            source, run.destination(f"tables/{name}"), key, by_hash
        )
        outcome = _SyncOutcome(name, "ok", **counts)
    except SPARK_ERRORS as error:
        _log.warning("Table %s was not synced: %s", name, summarise_error(error))
        return _SyncOutcome(name, "error", error=summarise_error(error))
    completion_marker.replace(
        create_local_dataframe(run.spark, [outcome], _SYNC_SCHEMA)
    )
    return outcome


def upsert_by_content(
    source: DataFrame,
    destination: StoredTable,
    key: Sequence[str],
    by_hash: bool = False,
) -> dict[str, int]:
    """Upsert source rows into the destination, and count inserted, updated, unchanged and destination-only rows.

    Rows with the same key are compared on all columns. With `by_hash`, only 64-bit row hashes are shuffled and
    compared, so a crafted hash collision can hide a change. Only inserted and updated rows are written.
    """
    stored = destination.before()
    existing_rows = source.filter("false") if stored is None else stored
    compare_expr = row_hash(source.schema) if by_hash else comparable_row(source.schema)
    action = (
        label_by_presence("inserted", "extras")
        .when(differs("row"), "updated")
        .otherwise("unchanged")
    )
    metrics = [
        F.count_if(action == name).alias(name)
        for name in ("inserted", "updated", "unchanged", "extras")
    ]
    observation = Observation()
    pairs = pair_rows(source, existing_rows, key, compare_expr).observe(
        observation, *metrics
    )
    changed_keys = materialize(
        pairs.filter(action.isin("inserted", "updated")).select("row_key")
    )
    counts = observation.get
    if stored is None:
        destination.replace(source)
    elif counts["inserted"] or counts["updated"]:
        join_condition = (
            F.struct(*(source[quote_identifier(name)] for name in key))
            == changed_keys["row_key"]
        )
        destination.keyed(key).upsert(
            source.join(changed_keys, join_condition, "left_semi")
        )
    return {**counts, "rows_after": destination.read().count()}


def upsert_by_time(
    source: DataFrame,
    destination: StoredTable,
    key: Sequence[str],
    timestamp_column: str,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Upsert source rows that are new or have a strictly later `timestamp_column` than the destination row.

    Returns the merged table as stored, with each row's `action` and `still_differs`, which flags rows
    skipped by the timestamp check even though their `compare_columns` differ from the source. Only new
    and newer source rows are written.
    """

    def build_compare_struct(row_column: str) -> Column:
        return F.struct(
            *(F.col(row_column)[name].alias(name) for name in compare_columns)
        )

    action = sync_action(
        f"source_row.{quote_identifier(timestamp_column)}",
        f"destination_row.{quote_identifier(timestamp_column)}",
    )
    values_differ = ~build_compare_struct("source_row").eqNullSafe(
        build_compare_struct("destination_row")
    )
    stored = destination.before()
    diff, upsert_count = materialize_and_measure(
        pair_rows(source, source.filter("false") if stored is None else stored, key)
        .select(
            "row_key",
            action.alias("action"),
            ((action == "skip") & values_differ).alias("still_differs"),
            F.when(action.startswith("copy"), F.col("source_row")).alias("row"),
        )
        .filter("action != 'skip' OR still_differs"),
        "count(row)",
    )
    if upsert_count or stored is None:
        destination.keyed(key).upsert(diff.filter("row IS NOT NULL").select("row.*"))
    merged = destination.read().withColumn(
        "row_key", F.struct(*map(quote_identifier, key))
    )
    annotated = merged.join(diff.drop("row"), "row_key", "left").drop("row_key")
    return annotated.fillna({"action": "skip", "still_differs": False})
