"""Build input tables by scanning exported file trees and storage account folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import unescape_path, slash_count
from lakeferry.functions.times import from_epoch_seconds
from lakeferry.operators.compare import union_all
from lakeferry.run import Run
from lakeferry.sources.folders import (
    INVALID_LAYOUT_ERROR,
    list_files,
    open_folder,
    read_files,
)

# Both folder layouts have one subfolder per workspace, named after the workspace id.
_WORKSPACE_PATH_PATTERN = r"(?s)\A(-?[0-9]+)(/.+)"


def load_file_tree(
    spark: SparkSession, input_dir: str, run: Run | None = None, side: str = "source"
) -> DataFrame:
    """Load exported files laid out as `<workspace id>/<path>` into `workspace_files` rows for one side.

    Paths escaped by `export_file_tree` are unescaped. Writes the export table `loaded/<side>_files`. Files that
    cannot be read as UTF-8 text get a null `file_text`. They are quarantined with a reason, as are files outside
    the expected layout.
    """
    run = run or Run.start(spark)
    root = open_folder(spark, input_dir)
    listing = _with_workspace_id(list_files(spark, root))
    files = read_files(listing.filter("workspace_id IS NOT NULL"), root).select(
        "workspace_id",
        F.lit(side).alias("side"),
        unescape_path("inner_path").alias("file_path"),
        _modified_at(),
        F.expr("try_validate_utf8(string(content)) AS file_text"),
        "path",
        "error",
    )
    loaded_files = run.export(f"loaded/{side}_files").replace(files).read()
    invalid_dfs = [
        listing.filter("workspace_id IS NULL").select(
            "path", F.lit(INVALID_LAYOUT_ERROR).alias("reason")
        ),
        loaded_files.filter("file_text IS NULL").selectExpr(
            "path", "coalesce(error, 'not UTF-8 text') AS reason"
        ),
    ]
    run.quarantine(f"{side}_files").replace(union_all(invalid_dfs))
    return loaded_files.drop("path", "error")


def list_objects(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    side: str = "source",
    after_entry: int = 0,
) -> DataFrame:
    """List files laid out as `<workspace id>/<container>/<path>` and return `storage_objects` rows for one side.

    File contents are not read, so checksums are null. Entry ids are greater than `after_entry`, which lets a new
    listing supersede an earlier one. Writes the export table `loaded/<side>_objects`. Files outside the expected
    layout are quarantined.
    """
    run = run or Run.start(spark)
    listing = _with_workspace_id(list_files(spark, open_folder(spark, input_dir)))
    is_valid_path = F.isnotnull("workspace_id") & (slash_count("inner_path") > 1)
    run.quarantine(f"{side}_objects").replace(
        listing.filter(~is_valid_path).select(
            "path", F.lit(INVALID_LAYOUT_ERROR).alias("reason")
        )
    )
    objects = (
        listing.filter(is_valid_path)
        .withColumn("segments", F.split("inner_path", "/", 3))
        .select(
            (F.monotonically_increasing_id() + after_entry + 1).alias("entry_id"),
            "workspace_id",
            F.lit(side).alias("side"),
            F.get("segments", 1).alias("container"),
            F.get("segments", 2).alias("object_path"),
            "bytes",
            _modified_at(),
            *(
                F.lit(None).cast("string").alias(col_name)
                for col_name in ("content_md5", "tier")
            ),
        )
    )
    return run.export(f"loaded/{side}_objects").replace(objects).read()


def _with_workspace_id(files: DataFrame) -> DataFrame:
    """Parse each file's path into `workspace_id` (null if absent) and the workspace-relative `inner_path`."""
    workspace_id, inner_path = (
        F.regexp_extract("path", _WORKSPACE_PATH_PATTERN, group) for group in (1, 2)
    )
    return files.withColumns(
        {"workspace_id": workspace_id.try_cast("bigint"), "inner_path": inner_path}
    )


def _modified_at() -> Column:
    return from_epoch_seconds("modified_ns div 1000000000").alias("modified_at")
