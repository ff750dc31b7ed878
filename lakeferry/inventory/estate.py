"""Inventory the assets to migrate, grouped by kind."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import NOTEBOOK_EXTENSIONS, extension, is_notebook
from lakeferry.functions.totals import count_where, total
from lakeferry.operators.compare import union_all
from lakeferry.run import Run
from lakeferry.sources.estate import Estate


def inventory_estate(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Count source assets per workspace and kind, with each group's first and last name in sort order.

    Writes the export table `inventory`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)

    def select_assets(
        area: str, df: DataFrame, kind: Column | str, name: Column | str
    ) -> DataFrame:
        return df.select("workspace_id", F.lit(area), kind, name).toDF(
            "workspace_id", "area", "kind", "name"
        )

    secret_listings = estate.source("api_listings").filter(
        "kind = 'secrets' AND scope_name IS NOT NULL"
    )
    file_kind = F.when(is_notebook("file_path"), "notebook").otherwise("file")
    objects = estate.source("storage_objects")
    unique_dfs = [
        select_assets(
            "resources", estate.source("cloud_resources"), "kind", "resource_name"
        ),
        select_assets(
            "definitions", estate.source("asset_definitions"), "kind", "asset_id"
        ),
        select_assets(
            "catalog", estate.source("catalog_objects"), "object_type", "full_name"
        ),
        select_assets(
            "files", estate.source("workspace_files"), file_kind, "file_path"
        ),
    ]
    dfs_to_deduplicate = [
        select_assets(
            "identities", estate.source("workspace_identities"), "kind", "principal"
        ),
        select_assets(
            "grants", estate.source("access_grants"), "privilege", "full_name"
        ),
        select_assets("secrets", secret_listings, F.lit("scope"), "scope_name"),
        select_assets("storage", objects, F.lit("container"), "container"),
        select_assets(
            "storage",
            objects,
            F.lit("object"),
            F.concat_ws("/", "container", "object_path"),
        ),
    ]
    assets = union_all([*unique_dfs, union_all(dfs_to_deduplicate).distinct()])
    inventory = assets.groupBy("workspace_id", "area", "kind").agg(
        F.count("*").alias("assets"),
        F.min("name").alias("first_name"),
        F.max("name").alias("last_name"),
    )
    return run.export("inventory").replace(inventory).read()


def count_by_extension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count files and bytes per workspace, side and extension, flagging notebook extensions."""
    return (
        Estate(spark, input_dir)
        .table("workspace_files")
        .withColumn("extension", extension("file_path"))
        .withColumn("is_notebook", F.col("extension").isin(*NOTEBOOK_EXTENSIONS))
        .groupBy("workspace_id", "side", "extension", "is_notebook")
        .agg(
            F.count("*").alias("files"),
            count_where("file_text IS NULL").alias("unreadable"),
            count_where("file_text = ''").alias("empty_files"),
            total("octet_length(file_text)").alias("bytes"),
        )
    )
