"""Clean cluster and other asset definitions so they can be recreated at the destination."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import sorted_keys, to_json_text, parse_error_reason
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.assets import (
    ASSET_KEY,
    CLEANING_RULES,
    REFERENCED_KINDS,
    CleaningRule,
    clean_assets,
    text_setting,
    remap_asset_reference,
)
from lakeferry.sources.definitions import name_or_unknown
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_ids


def migrate_clusters(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean cluster definitions and remap their policy ids.

    Writes cleaned definitions as JSON to the export folder `clusters` and quarantines unparseable ones.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    clusters = clean_assets(
        estate.source("asset_definitions").filter("kind = 'cluster'"), editable=True
    )
    return _export_cleaned(
        remap_asset_reference(clusters, get_current_ids(estate.table("mapping_lines"))),
        run,
        "clusters",
        status=_mapping_status("unmapped_policy"),
        cluster_name=name_or_unknown(text_setting("'cluster_name'")),
        old_policy_id=F.col("old_ref"),
        new_policy_id=F.col("new_ref"),
        kept_keys=sorted_keys("clean"),
    ).drop("kind")


def migrate_other_assets(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    rules: Mapping[str, CleaningRule] = CLEANING_RULES,
) -> DataFrame:
    """Clean policies, declarative flows, warehouses, dashboards and alerts using the `rules` for each kind.

    Kinds without a rule use the default `CleaningRule`. Writes cleaned definitions as JSON to the export folder
    `assets`, partitioned by kind, and quarantines unparseable ones.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    definitions = estate.source("asset_definitions").filter(
        "kind NOT IN ('job', 'cluster')"
    )
    return _export_cleaned(
        clean_assets(definitions, rules, editable=True),
        run,
        "assets",
        status=F.lit("ready"),
        asset_name=name_or_unknown(text_setting("'name'")),
        kept_keys=sorted_keys("clean"),
        removed_keys=F.col("removed_keys"),
    )


def remap_warehouse_references(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean dashboards and alerts and remap their warehouse ids once the destination warehouses exist.

    Otherwise they would reference warehouses that exist only in the source. Writes the definitions as JSON to
    the export folder `remapped_assets`, partitioned by kind, and quarantines unparseable ones.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    kinds = [
        kind
        for kind, referenced_kind in REFERENCED_KINDS.items()
        if referenced_kind == "warehouse"
    ]
    assets = clean_assets(
        estate.source("asset_definitions").filter(F.col("kind").isin(kinds)),
        editable=True,
    )
    return _export_cleaned(
        remap_asset_reference(assets, get_current_ids(estate.table("mapping_lines"))),
        run,
        "remapped_assets",
        status=_mapping_status("unmapped_warehouse"),
        old_warehouse_id=F.col("old_ref"),
        new_warehouse_id=F.col("new_ref"),
    )


def _mapping_status(unmapped_status: str) -> Column:
    return F.when(
        F.expr("old_ref IS NOT NULL AND new_ref IS NULL"), unmapped_status
    ).otherwise("ready")


def _export_cleaned(
    assets: DataFrame, run: Run, export_name: str, /, **columns: Column
) -> DataFrame:
    """Compute `clean_json` and `columns` (including `status`) for parsed assets; export them, quarantine the rest."""
    is_readable = F.col("readable")
    columns["clean_json"] = to_json_text("clean")
    results = materialize(
        assets.select(
            *ASSET_KEY,
            *(
                F.when(is_readable, column).alias(column_name)
                for column_name, column in columns.items()
            ),
            F.when(~is_readable, F.col("body")).alias("body"),
        ).fillna({"status": "failed"})
    )
    cleaned = results.filter("status != 'failed'").select(*ASSET_KEY, "clean_json")
    failed = results.filter("status = 'failed'").select(
        *ASSET_KEY, parse_error_reason().alias("reason"), "body"
    )
    run_concurrently(
        run.spark,
        lambda: run.export(
            export_name, file_format="json", partition_by=["kind"]
        ).replace(cleaned),
        lambda: run.quarantine(export_name).replace(failed),
    )
    return results.drop("body")
