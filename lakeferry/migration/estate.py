"""Entry points that run the migration stages for every workspace and resume interrupted runs."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.filesystem import HadoopPath
from lakeferry.functions.hashing import fingerprint
from lakeferry.functions.paths import is_notebook
from lakeferry.functions.text import all_non_empty
from lakeferry.functions.times import format_duration
from lakeferry.functions.totals import count_where, total, floor_divide
from lakeferry.inventory.config import (
    config_table,
    configured_storage_accounts,
    write_configs,
)
from lakeferry.migration.copies import Transfer, get_copy_run, get_latest_attempt
from lakeferry.migration.jobs import move_jobs
from lakeferry.migration.notebooks import migrate_files
from lakeferry.migration.secrets import move_secrets
from lakeferry.migration.storage import migrate_objects, get_synced_containers
from lakeferry.operators.compare import union_all
from lakeferry.plans.infrastructure import write_infra_plan
from lakeferry.plans.requests import validate_requests
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.sources.listings import explode_listing_items
from lakeferry.sources.objects import GB
from lakeferry.sources.requests import REQUIRED_PARAMETERS, has_accounts
from lakeferry.sources.resources import get_requested_workspaces


@dataclass(frozen=True)
class Stage:
    """A migration stage. Its input is the source side of `table`, filtered by the SQL predicate `rows`."""

    name: str
    work: Callable[[Estate, Run], object]
    table: str
    rows: str = "true"


def _plan_exported_configs(estate: Estate, run: Run) -> DataFrame:
    configs = config_table(run).written()
    return write_infra_plan(estate, configs, configured_storage_accounts(configs), run)


EXPORT = Stage("export", write_configs, "cloud_resources")
INFRA = Stage("infra", _plan_exported_configs, "cloud_resources")
NOTEBOOKS = Stage("notebooks", migrate_files, "workspace_files")
SECRETS = Stage("secrets", move_secrets, "api_listings", "kind = 'secrets'")
JOBS = Stage("jobs", move_jobs, "asset_definitions", "kind = 'job'")
STORAGE = Stage("storage", migrate_objects, "storage_objects")

INFRA_STAGES = (EXPORT, INFRA)
DATA_STAGES = (NOTEBOOKS, SECRETS, JOBS, STORAGE)
STATUSES = ("rejected", "skipped", "planned", "failed", "blocked", "done")

_DATA_INPUTS = (
    "migration_requests",
    "mapping_lines",
    *(stage.table for stage in DATA_STAGES),
)


def migrate_estate(
    spark: SparkSession,
    input_dir: str,
    export_dir: str | None = None,
    destination_dir: str | None = None,
    run_id: str | None = None,
    transfer: Transfer | None = None,
) -> DataFrame:
    """Validate every request, export its config, plan its infrastructure and migrate its data.

    Returns each request's status per stage, derived from its parameters and flags. A rejected or failed
    request does not block the others. Rerunning with the same folders and requests skips completed stages;
    a new `run_id` starts a new run. Totals and elapsed time are written to the export table `run/summary`.
    `transfer` copies object data, as in `migrate_objects`. While a workspace has failed copies, its storage
    stage is reported as `failed` and is not marked complete, and a restart retries only those copies.
    """
    start_time = time.monotonic()
    estate = Estate(spark, input_dir)
    estate.require("cloud_resources", *_DATA_INPUTS)
    run = _start_run(
        spark, export_dir, destination_dir, run_id or f"estate-{_hash_requests(estate)}"
    )
    _, plan = run_concurrently(
        spark,
        lambda: validate_requests(spark, input_dir, run),
        lambda: run.export("run/plan").replace(_build_stage_plan(estate)).written(),
    )

    def execute(stage: Stage) -> DataFrame:
        return _run_stage(
            stage,
            estate,
            plan.filter(f"stage = '{stage.name}' AND status = 'done'"),
            run,
            transfer,
        )

    stage_results = [execute(stage) for stage in INFRA_STAGES]
    stage_results += run_concurrently(
        spark, *(partial(execute, stage) for stage in DATA_STAGES)
    )
    failures = (
        get_synced_containers(run, transfer)
        .groupBy("workspace_id")
        .agg(_sum_failed_copies())
    )
    failures = failures.withColumn("stage", F.lit(STORAGE.name))
    plan = plan.join(failures, ["workspace_id", "stage"], "left").selectExpr(
        "workspace_id",
        "stage_no",
        "stage",
        "IF(failed_copies > 0, 'failed', status) AS status",
        "failed_copies",
    )
    summary = plan.agg(
        count_where("stage_no = 1").alias("requests"),
        *(
            count_where(f"status = '{status}'").alias(f"stages_{status}")
            for status in STATUSES
        ),
        total("failed_copies").alias("failed_copies"),
        format_duration(F.lit(time.monotonic() - start_time)).alias("elapsed"),
    )
    get_latest_attempt(get_copy_run(run, transfer)).log("run/summary", summary)
    stages = plan.join(union_all(stage_results), ["workspace_id", "stage"], "left")
    return stages.select("workspace_id", "stage_no", "stage", "status", "input_rows")


def migrate_workspace_data(
    spark: SparkSession,
    input_dir: str,
    export_dir: str | None = None,
    destination_dir: str | None = None,
    run_id: str | None = None,
    transfer: Transfer | None = None,
) -> DataFrame:
    """Migrate notebooks, secrets, jobs and, if requested, storage, and return a summary per workspace.

    Intended for workspaces with existing infrastructure, so a request needs only its two login profiles. Nothing
    is written unless inputs and outputs are accessible. Restarts and `transfer` work as in `migrate_estate`.
    """
    estate = Estate(spark, input_dir)
    estate.require(*_DATA_INPUTS)
    run = _start_run(
        spark, export_dir, destination_dir, run_id or f"data-{_hash_requests(estate)}"
    )
    requests = estate.requests().filter(all_non_empty("src_profile", "dst_profile"))
    storage_requests = requests.filter(F.col("sync_storage") & has_accounts())

    def execute(stage: Stage) -> DataFrame:
        return _run_stage(
            stage,
            estate,
            storage_requests if stage is STORAGE else requests,
            run,
            transfer,
        )

    run_concurrently(spark, *(partial(execute, stage) for stage in DATA_STAGES))
    summary = _build_data_summary(
        estate, requests, get_synced_containers(run, transfer)
    )
    return get_latest_attempt(get_copy_run(run, transfer)).log(
        "run/data_summary", summary
    )


def _hash_requests(estate: Estate) -> str:
    """Hash the requests for the default run id. They include a start time, so identical requests mean the same run."""
    requests = estate.requests().select(F.to_json(F.struct("*")).alias("request"))
    return requests.agg(
        F.substring(F.sha2(fingerprint(requests.schema), 256), 1, 16)
    ).first()[0]


def _start_run(
    spark: SparkSession,
    export_dir: str | None,
    destination_dir: str | None,
    run_id: str,
) -> Run:
    run = Run.start(spark, export_dir, destination_dir, run_id)
    for folder in (run.destination_dir, run.export_dir):
        HadoopPath(spark, folder).require_writable()
    return run


def _build_stage_plan(estate: Estate) -> DataFrame:
    requests = estate.requests()
    found_workspaces = get_requested_workspaces(
        requests, estate.table("cloud_resources")
    ).selectExpr("workspace_id", "true AS found")
    stages = (
        F.struct(
            F.lit(number).alias("stage_no"),
            F.lit(stage.name).alias("stage"),
            _stage_status(stage).alias("status"),
        )
        for number, stage in enumerate(INFRA_STAGES + DATA_STAGES, start=1)
    )
    return (
        requests.join(found_workspaces, "workspace_id", "left")
        .fillna(False)
        .select("workspace_id", F.inline(F.array(*stages)))
    )


def _stage_status(stage: Stage) -> Column:
    is_skipped = F.col("skip_infra" if stage in INFRA_STAGES else "skip_data")
    is_missing_parameters = F.lit(False)
    if stage is STORAGE:
        is_skipped = is_skipped | ~F.col("sync_storage")
        is_missing_parameters = ~has_accounts()
    return (
        F.when(~all_non_empty(*REQUIRED_PARAMETERS), "rejected")
        .when(is_skipped, "skipped")
        .when(F.col("dry_run"), "planned")
        .when(
            F.expr("NOT skip_infra AND NOT found"),
            "failed" if stage is EXPORT else "blocked",
        )
        .when(is_missing_parameters, "failed")
        .otherwise("done")
    )


def _run_stage(
    stage: Stage,
    estate: Estate,
    workspaces: DataFrame,
    run: Run,
    transfer: Transfer | None,
) -> DataFrame:
    """Run a stage for the given workspaces unless this run already completed it, and return its input row counts."""
    completion_table = (
        get_copy_run(run, transfer) if stage is STORAGE else run
    ).export(f"run/finished/{stage.name}")
    if completion_table.is_written():
        return completion_table.written()
    if not workspaces.isEmpty():
        stage_fn = (
            partial(migrate_objects, transfer=transfer)
            if stage is STORAGE
            else stage.work
        )
        stage_fn(estate.limited_to(workspaces), run)
    counts = (
        estate.source(stage.table).filter(stage.rows).groupBy("workspace_id").count()
    )
    stage_result = workspaces.join(counts, "workspace_id", "left").selectExpr(
        "workspace_id", f"'{stage.name}' AS stage", "coalesce(count, 0) AS input_rows"
    )
    if (
        stage is STORAGE
        and not get_synced_containers(run, transfer).filter("failed > 0").isEmpty()
    ):
        return stage_result
    return completion_table.replace(stage_result).written()


def _sum_failed_copies() -> Column:
    return total("failed").alias("failed_copies")


def _build_data_summary(
    estate: Estate, requests: DataFrame, containers: DataFrame
) -> DataFrame:
    notebook_counts = (
        estate.source("workspace_files")
        .filter(F.isnotnull("file_text") & is_notebook("file_path"))
        .groupBy("workspace_id")
        .agg(F.count("*").alias("notebooks"))
    )
    listing_counts = (
        explode_listing_items(estate.source("api_listings"), "scopes", "jobs")
        .select("workspace_id", "kind", "item")
        .distinct()
        .groupBy("workspace_id")
        .agg(
            count_where("kind = 'scopes'").alias("scopes"),
            count_where("kind = 'jobs'").alias("jobs"),
        )
    )
    storage_totals = (
        containers.groupBy("workspace_id")
        .agg(
            F.count("*").alias("containers"),
            total("source_bytes").alias("bytes"),
            _sum_failed_copies(),
        )
        .withColumn("gb", floor_divide("bytes", GB))
    )
    status = (
        F.when(F.expr("sync_storage IS NOT TRUE"), "skipped")
        .when(~has_accounts(), "missing_accounts")
        .when(F.isnull("containers"), "no_containers")
        .when(F.col("failed_copies") > 0, "failed")
        .otherwise("complete")
    )
    return (
        requests.join(notebook_counts, "workspace_id", "left")
        .join(listing_counts, "workspace_id", "left")
        .fillna(0)
        .join(storage_totals, "workspace_id", "left")
        .withColumn("storage_status", status)
        .selectExpr(
            "workspace_id",
            "notebooks",
            "scopes",
            "jobs",
            "storage_status",
            "IF(storage_status = 'complete', containers, NULL) AS containers",
            "IF(storage_status = 'complete', gb, NULL) AS total_gb",
        )
    )
