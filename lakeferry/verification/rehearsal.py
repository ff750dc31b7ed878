"""Rehearse the migration against a temporary destination."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.migration.catalog import rebuild_catalog_with_grants
from lakeferry.migration.creation import create_destination_assets
from lakeferry.migration.estate import migrate_workspace_data
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.verification.reports import build_checklist


def rehearse_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Migrate data, assets, catalog and grants to scratch folders, and return the checklist before and after.

    Any check that does not pass afterwards will also need extra steps or manual work in the real migration.
    Object contents are not copied.
    """
    run = Run.start(spark)
    checklist_before, *_ = run_concurrently(
        spark,
        lambda: materialize(build_checklist(Estate(spark, input_dir))),
        lambda: migrate_workspace_data(
            spark, input_dir, run.export_dir, run.destination_dir, run.run_id
        ),
        lambda: create_destination_assets(spark, input_dir, run),
        lambda: rebuild_catalog_with_grants(spark, input_dir, run),
    )
    join_key = ["workspace_id", "check_name"]
    checklist_after = build_checklist(MigratedEstate(input_dir, run)).drop("expected")
    return _add_phase_suffix(checklist_before, "before").join(
        _add_phase_suffix(checklist_after, "after"), join_key
    )


def _add_phase_suffix(checklist: DataFrame, phase: str) -> DataFrame:
    return checklist.withColumnsRenamed(
        {name: f"{name}_{phase}" for name in ("actual", "status")}
    )
