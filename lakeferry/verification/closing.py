"""Report post-migration follow-up actions and whether each source is ready to be decommissioned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import is_notebook
from lakeferry.functions.text import matched_condition_names
from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import skew_join
from lakeferry.plans.locations import find_uncovered_mounts
from lakeferry.sources.definitions import is_active, parse_job_definitions
from lakeferry.sources.estate import Estate
from lakeferry.sources.files import pair_files
from lakeferry.sources.id_mapping import get_current_ids_for_kind
from lakeferry.sources.listings import explode_listing_items
from lakeferry.sources.objects import pair_objects
from lakeferry.sources.principals import is_write_grant
from lakeferry.sources.requests import SECRET_KEY, get_freeze_times, secret_values
from lakeferry.sources.run_events import START_STATE
from lakeferry.verification.reports import build_checklist
from lakeferry.verification.secrets import reconcile_secrets


def follow_up_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the outstanding actions for each requested migration, with their step number and item count."""
    estate = Estate(spark, input_dir)
    active_jobs = parse_job_definitions(estate.source("asset_definitions")).filter(
        is_active()
    )
    notebooks = pair_files(
        estate.table("workspace_files").filter(is_notebook("file_path"))
    )
    steps = {
        "supply_secrets": _find_secrets_without_value(estate),
        "check_notebooks": notebooks.filter(
            "in_source AND (source_digest = destination_digest) IS NOT TRUE"
        ),
        "test_jobs": _find_jobs_without_successful_run(estate),
        "activate_schedules": _find_jobs_without_active_counterpart(
            estate, active_jobs
        ),
        "pause_source_jobs": active_jobs,
        "sync_storage": pair_objects(estate.table("storage_objects")).filter(
            "pending OR differs"
        ),
        "replace_mounts": find_uncovered_mounts(estate),
    }
    open_items = union_all(
        items.selectExpr(
            "workspace_id", f"{step_number} AS step", f"'{action}' AS action"
        )
        for step_number, (action, items) in enumerate(steps.items(), start=1)
    )
    counts = open_items.groupBy("workspace_id", "step", "action").agg(
        F.count("*").alias("items")
    )
    return counts.join(estate.requests(), "workspace_id", "left_semi")


def _find_secrets_without_value(estate: Estate) -> DataFrame:
    listings = estate.source("api_listings")
    scopes = (
        explode_listing_items(listings, "scopes")
        .selectExpr("workspace_id", "item AS scope_name")
        .distinct()
    )
    keys = (
        explode_listing_items(listings, "secrets")
        .withColumnRenamed("item", "secret_key")
        .select(*SECRET_KEY)
        .distinct()
    )
    return skew_join(keys, scopes, scopes.columns).join(
        secret_values(estate.requests()), SECRET_KEY, "left_anti"
    )


def _find_jobs_without_successful_run(estate: Estate) -> DataFrame:
    job_key = ["workspace_id", "job_id"]
    jobs = (
        estate.destination("asset_definitions")
        .filter("kind = 'job'")
        .withColumnRenamed("asset_id", "job_id")
    )
    successful_jobs = (
        estate.destination("run_events")
        .filter("run_state = 'SUCCESS'")
        .select(*job_key)
        .distinct()
    )
    return jobs.join(successful_jobs, job_key, "left_anti")


def _find_jobs_without_active_counterpart(estate: Estate, jobs: DataFrame) -> DataFrame:
    active_destination_jobs = parse_job_definitions(
        estate.destination("asset_definitions")
    ).filter(is_active())
    active_mappings = get_current_ids_for_kind(
        estate.table("mapping_lines"), "job"
    ).join(
        active_destination_jobs.selectExpr("workspace_id", "job_id AS new_id"),
        ["workspace_id", "new_id"],
    )
    return jobs.selectExpr("workspace_id", "job_id AS old_id").join(
        active_mappings, ["workspace_id", "old_id"], "left_anti"
    )


def decommission_readiness(
    spark: SparkSession, input_dir: str, quiet_days: int = 14
) -> DataFrame:
    """Report whether each frozen source workspace can be deleted, and list any blockers.

    A source must have been idle for `quiet_days`, measured from the later of its freeze time and last job start to
    the latest event received across the estate. It must have no write grants or scheduled jobs, and all of its
    objects and secrets must have been migrated. Every acceptance checklist item must pass; those that do not
    are listed in `open_checks`.
    """
    full_estate = Estate(spark, input_dir)
    freeze_times = get_freeze_times(full_estate.requests())
    estate = full_estate.limited_to(freeze_times)
    start_events = estate.source("run_events").filter(F.col("run_state") == START_STATE)
    last_starts = start_events.groupBy("workspace_id").agg(
        F.max("event_time").alias("last_start")
    )
    unsynced_objects = pair_objects(estate.table("storage_objects")).filter(
        "pending OR differs"
    )
    blocker_dfs = {
        "writable": estate.source("access_grants").filter(is_write_grant()),
        "scheduled_jobs": parse_job_definitions(
            estate.source("asset_definitions")
        ).filter(is_active()),
        "secrets_left": reconcile_secrets(spark, input_dir).filter(
            "status NOT IN ('complete', 'extra')"
        ),
    }
    blockers = union_all(
        df.select("workspace_id", F.lit(name).alias("name"))
        for name, df in blocker_dfs.items()
    )
    open_checks = (
        build_checklist(estate).filter("status != 'PASS'").groupBy("workspace_id")
    )
    latest_received_at = (
        full_estate.table("run_events").select(F.max("received_at")).scalar()
    )
    is_idle = F.expr(f"quiet_since + INTERVAL {quiet_days} DAYS") <= latest_received_at
    blocker_conditions = {
        "recently_active": ~F.coalesce(is_idle, F.lit(False)),
        **{name: F.array_contains("obstacles", name) for name in blocker_dfs},
        "objects_left": F.col("objects_left") > 0,
        "open_checks": F.size("open_checks") > 0,
    }
    report_columns = {
        "quiet_since": F.greatest("freeze_at", "last_start"),
        "objects_left": F.zeroifnull("count"),
        "open_checks": F.coalesce(F.sort_array("checks"), F.array()),
    }
    return (
        freeze_times.join(last_starts, "workspace_id", "left")
        .join(unsynced_objects.groupBy("workspace_id").count(), "workspace_id", "left")
        .join(
            blockers.groupBy("workspace_id").agg(
                F.collect_set("name").alias("obstacles")
            ),
            "workspace_id",
            "left",
        )
        .join(
            open_checks.agg(F.collect_set("check_name").alias("checks")),
            "workspace_id",
            "left",
        )
        .withColumns(report_columns)
        .select(
            "workspace_id",
            *report_columns,
            matched_condition_names(blocker_conditions).alias("blockers"),
        )
        .withColumn("ready", F.size("blockers") == 0)
    )
