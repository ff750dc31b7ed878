"""Create clusters, policies, flows, warehouses, dashboards and alerts at the destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import to_json_text, parse_error_reason
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.assets import (
    ASSET_KEY,
    clean_assets,
    text_setting,
    remap_asset_reference,
)
from lakeferry.sources.definitions import name_or_unknown
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_ids

_SOURCE_ASSET_KEY = ["workspace_id", "kind", "old_id"]


def create_destination_assets(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Create the non-job assets missing from the destination, with new ids and remapped references.

    An asset's status is `exists` if its mapped id has a definition at the destination. Otherwise it is `created` or
    `failed`; failed assets are quarantined. A policy or warehouse reference is `resolved` if its target exists or is
    also being created. All new assets are appended to the destination table `assets` in one write with their old ids,
    so none appears before its dependencies or is created twice. Results go to the export table `created/id_mapping`.
    """
    run = run or Run.start(spark)
    assets_run = run.part("assets")
    estate = MigratedEstate(input_dir, assets_run, before_run=True)
    source_assets = (
        estate.source("asset_definitions")
        .filter("kind != 'job'")
        .withColumnRenamed("asset_id", "old_id")
    )
    mapped_assets = materialize(_get_mapped_assets(estate))
    plan = materialize(_plan_asset_creation(source_assets, mapped_assets))

    to_create = plan.filter("status = 'created'").select(
        *_SOURCE_ASSET_KEY, "new_id", "asset_name"
    )
    existing_ids = mapped_assets.filter("existing_id IS NOT NULL").selectExpr(
        *_SOURCE_ASSET_KEY, "existing_id AS new_id"
    )
    cleaned_assets = clean_assets(
        source_assets.join(to_create, _SOURCE_ASSET_KEY), editable=True
    )
    new_assets = remap_asset_reference(
        cleaned_assets, existing_ids.union(to_create.drop("asset_name"))
    ).select(
        *_SOURCE_ASSET_KEY,
        F.col("new_id").alias("asset_id"),
        "asset_name",
        "old_ref",
        F.when(F.isnotnull("old_ref"), F.isnotnull("new_ref")).alias("resolved"),
        to_json_text("clean").alias("body"),
    )
    stored_assets = assets_run.destination("assets").append(new_assets).written()

    failed_assets = source_assets.join(
        plan.filter("status = 'failed'"), _SOURCE_ASSET_KEY, "left_semi"
    )
    run_concurrently(
        spark,
        lambda: run.log("created/id_mapping", plan.drop("earlier_id")),
        lambda: run.quarantine("new_assets").replace(
            failed_assets.withColumn("reason", parse_error_reason()).drop("side")
        ),
    )
    return plan.join(stored_assets, _SOURCE_ASSET_KEY, "left").selectExpr(
        *_SOURCE_ASSET_KEY,
        "status",
        "earlier_id",
        "new_id",
        "old_ref",
        "resolved",
        "body AS stored_json",
    )


def _get_mapped_assets(estate: Estate) -> DataFrame:
    """Return each asset's mapped id as `earlier_id`, and also as `existing_id` if it exists at the destination."""
    destination_assets = estate.destination("asset_definitions").selectExpr(
        *ASSET_KEY, "asset_id AS existing_id"
    )
    mapping = get_current_ids(
        estate.table("mapping_lines").filter("kind != 'job'")
    ).withColumnRenamed("new_id", "asset_id")
    return mapping.join(destination_assets, ASSET_KEY, "left").withColumnRenamed(
        "asset_id", "earlier_id"
    )


def _plan_asset_creation(
    source_assets: DataFrame, mapped_assets: DataFrame
) -> DataFrame:
    """Assign each asset a status and a destination id.

    New ids are hashed from the previous ids, so they are stable across restarts but change when a missing asset
    is recreated.
    """
    name = name_or_unknown(text_setting("IF(kind = 'cluster', 'cluster_name', 'name')"))
    derived_id = (
        "left(sha2(to_json(struct(workspace_id, kind, old_id, earlier_id)), 256), 32)"
    )
    return (
        clean_assets(source_assets)
        .select(*_SOURCE_ASSET_KEY, "readable", name.alias("asset_name"))
        .join(mapped_assets, _SOURCE_ASSET_KEY, "left")
        .selectExpr(
            *_SOURCE_ASSET_KEY,
            "earlier_id",
            f"coalesce(existing_id, IF(readable, {derived_id}, NULL)) AS new_id",
            "asset_name",
            "CASE WHEN existing_id IS NOT NULL THEN 'exists' WHEN readable THEN 'created' ELSE 'failed' END AS status",
        )
    )
