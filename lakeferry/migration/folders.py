"""Copy and sync filesystem folders, distributing the listing and copying across executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.filesystem import HadoopPath
from lakeferry.functions.totals import count_where, total
from lakeferry.operators.compare import label_by_presence, pair_sides, sync_action
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.folders import list_files, open_folder, transfer_files


def copy_tree(
    spark: SparkSession, input_dir: str, target_dir: str, run: Run | None = None
) -> DataFrame:
    """Recursively copy all files byte for byte, overwriting matching paths and keeping target-only files.

    Returns one row per source file: `path`, `action` (`created` or `overwritten`), the source's `bytes`,
    and the copy's `destination_bytes` and `content_md5` or its `error`.
    """
    action = label_by_presence("created", "keep_extra").otherwise("overwritten")
    return _transfer_folder(
        run or Run.start(spark), input_dir, target_dir, action, measure_all=False
    ).filter("pending")


def sync_folders(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    run: Run | None = None,
    measure_all: bool = False,
) -> DataFrame:
    """Incrementally copy files that are new or newer than the target's, so a restart copies only the remaining files.

    Returns one row per file on either side, with the same columns as `copy_tree`. Files that are not copied are
    read for their size and checksum only if `measure_all` is set.
    """
    action = sync_action("source_modified_ns", "destination_modified_ns")
    return _transfer_folder(
        run or Run.start(spark), input_dir, target_dir, action, measure_all
    )


def _transfer_folder(
    run: Run, input_dir: str, target_dir: str, action: Column, measure_all: bool
) -> DataFrame:
    """List, decide and copy; append to the export tables `folders/file_log` and `folders/run_log`."""
    spark = run.spark
    source = open_folder(spark, input_dir)
    target = open_folder(spark, target_dir)
    HadoopPath(spark, target_dir).require_writable()
    plan = materialize(
        pair_sides(
            list_files(spark, source, target), ["path"], ["bytes", "modified_ns"]
        )
        .select(
            "path",
            action.alias("action"),
            F.coalesce("source_bytes", "destination_bytes").alias("bytes"),
        )
        .withColumn("pending", F.expr("action NOT IN ('skip', 'keep_extra')"))
    )
    should_process = F.col("pending") | F.lit(measure_all)
    results = materialize(transfer_files(plan.filter(should_process), source, target))
    results = results.unionByName(
        plan.filter(~should_process), allowMissingColumns=True
    )
    totals = results.agg(
        total("bytes", where="action != 'keep_extra'").alias("total_bytes"),
        total("bytes", where="pending").alias("planned_bytes"),
        total("destination_bytes", where="pending").alias("copied_bytes"),
        count_where("pending AND error IS NULL").alias("copied"),
        count_where("error IS NOT NULL").alias("errors"),
    )
    # Sync state comes from the folder contents, so every attempt runs the copy and is logged separately.
    attempt = run.attempt()
    run_concurrently(
        spark,
        lambda: attempt.log("folders/file_log", results.filter("pending")),
        lambda: attempt.log("folders/run_log", totals),
    )
    return results
