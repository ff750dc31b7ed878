"""Rewrite references to mount points and the source storage account, which are no longer valid after migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import mount_path, strip_trailing_slashes
from lakeferry.functions.text import count_occurrences, replace_matches
from lakeferry.migration.notebooks import import_files
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.operators.prefixes import replace_prefixes
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.sources.files import FILE_KEY
from lakeferry.sources.overlays import CATALOG
from lakeferry.sources.requests import get_account_mappings, replace_storage_account

# Matches a mount path that follows a quote, up to the next quote or the end of the line.
MOUNT_REFERENCE_PATTERN = r"""(?<=['"])(?:dbfs:)?/mnt/[^'"\r\n]*"""

_ITEM_KEY = ["workspace_id", "area", "item_name"]


def rewrite_notebook_paths(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Replace mount paths with direct URLs, and the source storage account with the new one, in every source file.

    Writes the export table `notebooks/rewritten` for review; `retire_source_paths` imports the same content.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    files = estate.source("workspace_files").filter("file_text IS NOT NULL")
    rewritten = _rewrite_files(files, _extract_mount_references(files, estate), estate)
    columns = [
        *FILE_KEY,
        "mounts_rewritten",
        "unresolved",
        "urls_rewritten",
        "new_text",
    ]
    return run.export("notebooks/rewritten").replace(rewritten.select(*columns)).read()


def retire_source_paths(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Import the rewritten source files, and update paths in existing destination files, tables and locations.

    Returns every destination file, external table and external location with its stored text or URL, a `changed`
    flag, and the number of references that match no mount. Unresolved references are written to the export
    table `mounts/unresolved`.
    """
    input_estate, run = Estate(spark, input_dir), (run or Run.start(spark)).part(
        "paths"
    )
    estate = MigratedEstate(input_dir, run, before_run=True)
    source_files = estate.source("workspace_files").filter("file_text IS NOT NULL")
    destination_only_files = (
        estate.destination("workspace_files")
        .filter("file_text IS NOT NULL")
        .join(source_files, FILE_KEY, "left_anti")
    )
    files = source_files.unionByName(destination_only_files)
    references, objects = run_concurrently(
        spark,
        lambda: _extract_mount_references(files, estate),
        lambda: _rewrite_catalog_urls(estate),
    )
    rewritten = materialize(
        _rewrite_files(files, references, estate).selectExpr(
            *FILE_KEY,
            "modified_at",
            "new_text AS file_text",
            "new_text != file_text AS changed",
            "unresolved"
        )
    )
    file_key_exprs = ["workspace_id", "'file' AS area", "file_path AS item_name"]
    object_key_exprs = ["workspace_id", "'catalog' AS area", "full_name AS item_name"]
    unresolved = references.filter("replaced IS NULL").selectExpr(
        *file_key_exprs, "reference"
    )
    unresolved = unresolved.union(
        objects.filter("unresolved > 0").selectExpr(*object_key_exprs, "reference")
    )
    run_concurrently(
        spark,
        lambda: import_files(rewritten, input_estate, run),
        lambda: CATALOG.store(input_estate, run, objects.filter("changed")),
        lambda: run.export("mounts/unresolved").replace(unresolved),
    )

    migrated_estate = MigratedEstate(input_dir, run)
    status_columns = ["changed", "unresolved"]
    stored = migrated_estate.destination("workspace_files").selectExpr(
        *file_key_exprs, "file_text AS stored_text"
    )
    stored = stored.union(
        migrated_estate.destination("catalog_objects").selectExpr(
            *object_key_exprs, "storage_url"
        )
    )
    return (
        rewritten.selectExpr(*file_key_exprs, *status_columns)
        .union(objects.selectExpr(*object_key_exprs, *status_columns))
        .join(stored, _ITEM_KEY)
    )


def _resolve_mount_references(references: DataFrame, estate: Estate) -> DataFrame:
    """Add each `reference`'s mount `path`, if any, and its direct URL (`replaced`), if a mount matches."""
    mounts = (
        estate.source("catalog_objects")
        .filter("object_type = 'MOUNT' AND storage_url != ''")
        .select("workspace_id", "full_name", strip_trailing_slashes("storage_url"))
        .toDF("workspace_id", "prefix", "target")
    )
    references = materialize(references.withColumn("path", mount_path("reference")))
    return skew_join(
        references,
        replace_prefixes(references, mounts),
        ["workspace_id", "path"],
        "left",
    )


def _extract_mount_references(files: DataFrame, estate: Estate) -> DataFrame:
    matches = F.regexp_extract_all("file_text", F.lit(MOUNT_REFERENCE_PATTERN), 0)
    return _resolve_mount_references(
        files.select(*FILE_KEY, F.posexplode(matches).alias("position", "reference")),
        estate,
    )


def _rewrite_files(
    files: DataFrame, references: DataFrame, estate: Estate
) -> DataFrame:
    """Add each file's `new_text` and its `mounts_rewritten`, `unresolved` and `urls_rewritten` counts."""
    file_replacements = references.groupBy(*FILE_KEY).agg(
        F.expr(
            "sort_array(collect_list(struct(position, nvl(replaced, reference) AS new))).new AS replacements"
        ),
        F.expr("int(count(replaced)) AS mounts_rewritten"),
        F.expr("int(count_if(replaced IS NULL)) AS unresolved"),
    )
    # Join only the files that mention a mount, to avoid shuffling the rest.
    mentions_mount = F.col("file_text").contains("/mnt/")
    joined_files = union_all(
        [
            files.filter(mentions_mount).join(file_replacements, FILE_KEY, "left"),
            files.filter(~mentions_mount),
        ]
    )
    rewritten_text = F.nvl2(
        "replacements",
        replace_matches("file_text", MOUNT_REFERENCE_PATTERN, "replacements"),
        "file_text",
    )
    return (
        join_per_workspace(
            joined_files.withColumn("text", rewritten_text),
            get_account_mappings(estate.requests()),
            "file_path",
            "left",
        )
        .withColumns(
            {
                "urls_rewritten": count_occurrences("text", F.col("old_marker")),
                "new_text": replace_storage_account("text"),
            }
        )
        .fillna(0)
    )


def _rewrite_catalog_urls(estate: Estate) -> DataFrame:
    """Rewrite the URLs of the destination's external tables and locations, in both `storage_url` and the DDL."""
    objects = estate.destination("catalog_objects").filter(
        "object_type IN ('EXTERNAL', 'LOCATION')"
    )
    resolved = _resolve_mount_references(
        objects.filter("storage_url IS NOT NULL").withColumn(
            "reference", F.col("storage_url")
        ),
        estate,
    )
    new_url = replace_storage_account(F.coalesce("replaced", "reference"))
    return materialize(
        join_per_workspace(
            resolved, get_account_mappings(estate.requests()), "full_name", how="left"
        ).withColumns(
            {
                "storage_url": new_url,
                "ddl": F.replace("ddl", "reference", new_url),
                "changed": new_url != F.col("reference"),
                "unresolved": F.expr("int(path IS NOT NULL AND replaced IS NULL)"),
            }
        )
    )
