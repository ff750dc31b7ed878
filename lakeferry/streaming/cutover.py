"""End-to-end workspace cutover: sync storage, reconcile it, and migrate the schedules of ready workspaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.totals import count_where
from lakeferry.migration.copies import (
    Transfer,
    get_copy_run,
    get_latest_attempt,
    read_stored_copies,
)
from lakeferry.migration.cutover import migrate_schedules
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.migration.storage import compare_with_destination, apply_changes
from lakeferry.operators.joins import join_per_workspace
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.definitions import is_active, get_readable_jobs
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_ids_for_kind
from lakeferry.sources.objects import OBJECT_KEY
from lakeferry.sources.requests import get_freeze_times
from lakeferry.streaming.storage import copy_as_stream


def cutover_workspace(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    transfer: Transfer | None = None,
) -> DataFrame:
    """Sync storage up to each freeze time, reconcile it, and cut over workspaces whose data and jobs are ready.

    Source changes are copied as a stream, then a final sync copies any remaining changes. A workspace is `BLOCKED`
    if an object is still `mismatched` or an active job is `stranded` (has no destination job); both are listed in
    the `cutover` export folder. All other workspaces have their schedules migrated as in `cutover_schedules`.
    Statuses are written last, to `cutover/workspaces`, where `listing_only` flags those computed without a `transfer`.
    """
    estate, run = Estate(spark, input_dir), run or Run.start(spark)
    freeze_times = get_freeze_times(estate.requests())
    storage_objects = estate.table("storage_objects")

    def filter_pre_freeze(df: DataFrame) -> DataFrame:
        changes = df.filter("side = 'source'")
        return join_per_workspace(
            changes, freeze_times, spread_by="object_path"
        ).filter("modified_at <= freeze_at")

    copy_as_stream(estate, run, transfer, "freeze", filter_pre_freeze)
    final_sync_run = get_copy_run(run.part("last-sync"), transfer)
    apply_changes(
        filter_pre_freeze(storage_objects), storage_objects, final_sync_run, transfer
    )

    latest_attempt = get_latest_attempt(final_sync_run)
    reconciled = compare_with_destination(
        filter_pre_freeze(storage_objects),
        storage_objects,
        read_stored_copies(run, transfer),
    ).selectExpr(
        *OBJECT_KEY,
        "NOT pending AND standing.origin = 'source' AS is_caught_up",
        "pending OR bytes != standing.bytes OR content_md5 != standing.content_md5 AS is_mismatched",
    )
    objects, jobs = run_concurrently(
        spark,
        lambda: materialize(reconciled.filter("is_caught_up OR is_mismatched")),
        lambda: materialize(
            _get_active_jobs(MigratedEstate(input_dir, run).limited_to(freeze_times))
        ),
    )
    mismatched = objects.filter("is_mismatched").select(*OBJECT_KEY)
    statuses, *_ = run_concurrently(
        spark,
        lambda: materialize(_evaluate_cutover_status(freeze_times, objects, jobs)),
        lambda: latest_attempt.export("cutover/mismatched_objects").replace(mismatched),
        lambda: latest_attempt.export("cutover/stranded_jobs").replace(
            jobs.filter("is_stranded").drop("is_stranded")
        ),
    )
    migrate_schedules(
        estate.limited_to(statuses.filter("status = 'CUTOVER'")), latest_attempt
    )
    report = statuses.withColumn("listing_only", F.lit(transfer is None))
    return (
        latest_attempt.export("cutover/workspaces")
        .replace(report)
        .written()
        .drop("listing_only")
    )


def _get_active_jobs(estate: Estate) -> DataFrame:
    destination_jobs = get_readable_jobs(
        estate.destination("asset_definitions")
    ).withColumnRenamed("job_id", "new_id")
    return (
        get_readable_jobs(estate.source("asset_definitions"))
        .filter(is_active())
        .selectExpr("workspace_id", "job_id AS old_id")
        .join(
            get_current_ids_for_kind(estate.table("mapping_lines"), "job"),
            ["workspace_id", "old_id"],
            "left",
        )
        .join(
            destination_jobs.select("workspace_id", "new_id", "readable"),
            ["workspace_id", "new_id"],
            "left",
        )
        .selectExpr(
            "workspace_id", "old_id", "new_id", "readable IS NULL AS is_stranded"
        )
    )


def _evaluate_cutover_status(
    freeze_times: DataFrame, objects: DataFrame, jobs: DataFrame
) -> DataFrame:
    storage_aggs = [
        count_where("is_caught_up").alias("caught_up"),
        count_where("is_mismatched").alias("mismatched"),
    ]
    job_aggs = [
        F.count("*").alias("active_jobs"),
        count_where("is_stranded").alias("stranded"),
    ]
    return (
        freeze_times.drop("freeze_at")
        .join(
            objects.groupBy("workspace_id").agg(*storage_aggs), "workspace_id", "left"
        )
        .join(jobs.groupBy("workspace_id").agg(*job_aggs), "workspace_id", "left")
        .fillna(0)
        .withColumn(
            "status", F.expr("IF(mismatched + stranded = 0, 'CUTOVER', 'BLOCKED')")
        )
    )
