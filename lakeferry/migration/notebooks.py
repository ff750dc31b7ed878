"""Migrate workspace file trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.filesystem import HadoopPath
from lakeferry.functions.paths import (
    ancestor_folders,
    is_notebook,
    unescape_path,
    escape_path,
)
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.compare import union_all
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently, get_shuffle_partitions
from lakeferry.sources.estate import Estate
from lakeferry.sources.files import FILE_KEY
from lakeferry.sources.folders import open_folder, write_files
from lakeferry.sources.overlays import FILES


def migrate_notebooks(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Export each source file tree, merge it into the destination tree, and return the merged tree."""
    run = run or Run.start(spark)
    imported_keys = migrate_files(Estate(spark, input_dir), run).select(*FILE_KEY)
    existing_files = MigratedEstate(input_dir, run, before_run=True).destination(
        "workspace_files"
    )
    actions = imported_keys.join(
        existing_files.selectExpr(*FILE_KEY, "'overwritten' AS action"),
        FILE_KEY,
        "left",
    )
    merged_files = MigratedEstate(input_dir, run).destination("workspace_files")
    return merged_files.join(
        actions.fillna({"action": "created"}), FILE_KEY, "left"
    ).select(
        *FILE_KEY,
        F.coalesce("action", F.lit("kept")).alias("action"),
        is_notebook("file_path").alias("is_notebook"),
        F.octet_length("file_text").cast("bigint").alias("bytes"),
        "file_text",
    )


def migrate_files(estate: Estate, run: Run) -> DataFrame:
    """Export source files to `notebooks/files`, import them from there, and return the exported files.

    The import overwrites existing files and never deletes any. Unreadable files are quarantined and
    leave the destination unchanged.
    """
    source_files = estate.source("workspace_files").drop("side")
    exported_files, _ = run_concurrently(
        run.spark,
        lambda: run.export("notebooks/files")
        .replace(source_files.filter("file_text IS NOT NULL"))
        .written(),
        lambda: run.quarantine("workspace_files").replace(
            source_files.filter("file_text IS NULL").drop("file_text")
        ),
    )
    import_files(exported_files, estate, run)
    return exported_files


def import_files(files: DataFrame, estate: Estate, run: Run) -> None:
    """Upsert new and changed files into the destination table `files`, comparing by content hash."""
    digest = F.sha2("file_text", 256).alias("digest")
    existing_digests = (
        MigratedEstate.of(estate, run, before_run=True)
        .destination("workspace_files")
        .select(*FILE_KEY, digest)
    )
    changed_files = files.select(*FILE_KEY, digest).join(
        existing_digests, [*FILE_KEY, "digest"], "left_anti"
    )
    FILES.store(estate, run, files.join(changed_files, FILE_KEY, "left_semi"))


def export_file_tree(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Write source files to the file system as `<workspace id>/<path>`, for tools that import whole folders.

    `target_dir` defaults to `notebooks/tree` in the export folder. Names that a file system cannot store are escaped,
    and `load_file_tree` unescapes them. A file's status is `written`, `unreadable`, or `refused` if the file system
    rejects its path even after escaping. Per-file results are written to the export table `notebooks/tree_log`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    root = open_folder(spark, target_dir or f"{run.export_dir}/notebooks/tree")
    HadoopPath(spark, root.uri).require_writable()
    files = estate.source("workspace_files")
    folders = files.select(
        "workspace_id", F.explode(ancestor_folders("file_path")).alias("folder")
    ).distinct()
    folder_collisions = materialize(
        files.selectExpr(*FILE_KEY, "file_path || '/' AS folder").join(
            folders, ["workspace_id", "folder"], "left_semi"
        )
    )
    files_to_write = (
        files.filter("file_text IS NOT NULL")
        .join(folder_collisions, FILE_KEY, "left")
        .select(
            F.concat(
                "workspace_id", escape_path(F.col("file_path"), F.isnotnull("folder"))
            ).alias("path"),
            F.col("file_text").cast("binary").alias("content"),
        )
    )
    write_results = write_files(
        files_to_write.repartition(get_shuffle_partitions(spark), "path"),
        root,
        report_refusals=True,
    ).select(
        F.substring_index("path", "/", 1).cast("bigint").alias("workspace_id"),
        unescape_path(F.expr("substring(path, instr(path, '/'))")).alias("file_path"),
        F.expr("IF(error IS NULL, 'written', 'refused') AS status"),
        "bytes",
        "error",
    )
    unreadable_files = files.filter("file_text IS NULL").selectExpr(
        *FILE_KEY, "'unreadable' AS status"
    )
    return (
        run.export("notebooks/tree_log")
        .replace(union_all([write_results, unreadable_files]))
        .read()
        .drop("error")
    )
