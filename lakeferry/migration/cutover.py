"""Cut over to the destination: run the final sync, migrate schedules and make the source read-only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import (
    DOCUMENT,
    MEMBERS,
    RAW,
    JsonAccessor,
    to_json_text,
    with_parsed_document,
    with_member,
)
from lakeferry.functions.totals import count_where
from lakeferry.migration.copies import (
    Transfer,
    copy_objects,
    get_copy_run,
    get_latest_attempt,
    get_pending_copies,
    read_stored_copies,
)
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.joins import join_per_workspace
from lakeferry.run import Run
from lakeferry.sources.definitions import (
    SETTINGS,
    replace_job_settings,
    is_active,
    is_scheduled,
    get_raw_jobs,
)
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_ids_for_kind
from lakeferry.sources.objects import pair_objects
from lakeferry.sources.overlays import DEFINITIONS
from lakeferry.sources.principals import is_write_grant, lowercase_principals
from lakeferry.sources.requests import get_freeze_times

_JOB_KEY = ["workspace_id", "job_id"]


def cutover_storage(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    transfer: Transfer | None = None,
) -> DataFrame:
    """Run the final sync from the frozen source and cut over only the workspaces that reconcile.

    The sync writes to the destination table `objects`, which is read back and compared with the frozen
    source. Only then is the cutover status written to the export table `cutover/storage`. An object that
    `transfer` fails to copy blocks its workspace. Without a `transfer`, the status reflects listings
    only, which the export table records as `listing_only`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    freeze_times = get_freeze_times(estate.requests())
    entries = join_per_workspace(
        estate.table("storage_objects"), freeze_times, spread_by="object_path"
    )
    is_late = F.expr("side = 'source' AND modified_at > freeze_at")

    frozen_entries = entries.filter(~is_late)
    run = get_copy_run(run.part("cutover"), transfer)
    pending = get_pending_copies(
        pair_objects(frozen_entries, read_stored_copies(run, transfer, before_run=True))
    )
    copy_results = copy_objects(
        run.export("cutover/last_sync").replace(pending).written(), run, transfer
    )
    copied_counts = copy_results.groupBy("workspace_id").agg(
        count_where("arrived").alias("copied")
    )
    reconciliation_counts = (
        pair_objects(frozen_entries, read_stored_copies(run, transfer))
        .groupBy("workspace_id")
        .agg(
            count_where("in_source").alias("frozen"),
            count_where("pending OR differs").alias("mismatched"),
        )
    )
    late_changes = F.count_distinct("container", "object_path").alias("late_changes")
    statuses = (
        freeze_times.drop("freeze_at")
        .join(reconciliation_counts, "workspace_id", "left")
        .join(copied_counts, "workspace_id", "left")
        .join(
            entries.filter(is_late).groupBy("workspace_id").agg(late_changes),
            "workspace_id",
            "left",
        )
        .fillna(0)
        .select("workspace_id", "frozen", "copied", "mismatched", "late_changes")
        .withColumn("status", F.expr("IF(mismatched = 0, 'CUTOVER', 'BLOCKED')"))
    )
    status_table = get_latest_attempt(run).export("cutover/storage")
    return (
        status_table.replace(
            statuses.withColumn("listing_only", F.lit(transfer is None))
        )
        .written()
        .drop("listing_only")
    )


def cutover_schedules(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Pause every active source job and activate the schedule on its mapped destination job.

    Source definitions are written first, to the export table `cutover/source_jobs`, where `paused_schedule` keeps
    the original schedule for rollback. Changed destination definitions are then written to the destination table
    `edited_definitions`. This order ensures that an interruption never leaves a job running on both sides.
    """
    return migrate_schedules(
        Estate(spark, input_dir), (run or Run.start(spark)).part("schedules")
    )


def migrate_schedules(exported_estate: Estate, run: Run) -> DataFrame:
    """Cut over job schedules for the workspaces in an estate. See `cutover_schedules`."""
    estate = MigratedEstate.of(exported_estate, run, before_run=True)
    source_jobs = (
        run.export("cutover/source_jobs")
        .replace(_pause_active_jobs(get_raw_jobs(estate.source("asset_definitions"))))
        .written()
    )
    paused_schedules = (
        with_parsed_document(
            source_jobs.filter("paused_schedule IS NOT NULL"),
            "paused_schedule",
            editable=True,
        )
        .select(
            "workspace_id",
            F.col("job_id").alias("old_id"),
            DOCUMENT.read("$.quartz_cron_expression").alias("cron"),
            DOCUMENT.read("$", RAW).alias("offered"),
        )
        .join(
            get_current_ids_for_kind(estate.table("mapping_lines"), "job"),
            ["workspace_id", "old_id"],
            "left",
        )
        .withColumnRenamed("new_id", "job_id")
    )
    deduplicated_schedules = (
        paused_schedules.filter("job_id IS NOT NULL")
        .groupBy(*_JOB_KEY)
        .agg(F.min_by("offered", "old_id").alias("offered"))
    )
    destination_jobs = get_raw_jobs(estate.destination("asset_definitions")).join(
        deduplicated_schedules, _JOB_KEY
    )
    stored_jobs = (
        run.export("cutover/destination_jobs")
        .replace(_apply_source_schedules(destination_jobs))
        .written()
    )
    changed_jobs = stored_jobs.filter("action != 'none'").selectExpr(
        "workspace_id", "'job' AS kind", "job_id AS asset_id", "body"
    )
    DEFINITIONS.store(exported_estate, run, changed_jobs)
    return paused_schedules.join(stored_jobs.drop("body"), _JOB_KEY, "left").selectExpr(
        "workspace_id",
        "old_id",
        "job_id AS new_id",
        "cron",
        "IF(job_id IS NULL, 'unmapped', coalesce(action, 'missing')) AS destination_action",
    )


def _pause_active_jobs(jobs: DataFrame) -> DataFrame:
    """Return all source jobs, pausing the active ones and leaving the other definitions unchanged."""
    schedule = SETTINGS.read("$.schedule", MEMBERS)
    return with_parsed_document(jobs, editable=True).select(
        *_JOB_KEY,
        F.when(is_active(), _build_rescheduled_definition(schedule, "PAUSED"))
        .otherwise(F.col("body"))
        .alias("body"),
        F.when(is_active(), to_json_text(schedule)).alias("paused_schedule"),
    )


def _apply_source_schedules(jobs: DataFrame) -> DataFrame:
    """Return the `action` and updated definition for each destination job.

    A job's existing schedule takes precedence over the source schedule in `offered`.
    """
    action = (
        F.when(is_active(), "none")
        .when(is_scheduled(), "activate")
        .when(F.col("readable"), "add_schedule")
    )
    schedule = F.coalesce(
        SETTINGS.read("$.schedule", MEMBERS), JsonAccessor("offered").members()
    )
    return with_parsed_document(jobs, editable=True).select(
        *_JOB_KEY,
        F.when(action != "none", _build_rescheduled_definition(schedule, "UNPAUSED"))
        .otherwise(F.col("body"))
        .alias("body"),
        action.alias("action"),
    )


def _build_rescheduled_definition(schedule: Column, pause_status: str) -> Column:
    """Build the job definition JSON with the given schedule and pause status."""
    new_schedule = F.to_variant_object(
        with_member(schedule, "pause_status", F.lit(pause_status).cast("variant"))
    )
    return to_json_text(
        replace_job_settings(with_member(SETTINGS.members(), "schedule", new_schedule))
    )


def revoke_source_writes(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Make frozen sources read-only and return the revoked and remaining privileges per principal and object.

    `ALL PRIVILEGES` is downgraded to `SELECT` to preserve read access. The resulting source grants
    are written to the export table `cutover/source_grants`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    should_revoke = F.isnotnull("freeze_at") & is_write_grant()
    remaining_privilege = F.expr(
        "CASE WHEN revoked IS NULL THEN privilege WHEN revoked = 'ALL PRIVILEGES' THEN 'SELECT' END"
    )
    grants = (
        join_per_workspace(
            estate.source("access_grants"),
            get_freeze_times(estate.requests()),
            "full_name",
            how="left",
        )
        .transform(lowercase_principals)
        .withColumn("revoked", F.when(should_revoke, F.col("privilege")))
        .withColumn("remaining", remaining_privilege)
    )
    remaining_grants = grants.filter("remaining IS NOT NULL").selectExpr(
        "workspace_id",
        "principal",
        "remaining AS privilege",
        "object_type",
        "full_name",
    )
    run.export("cutover/source_grants").replace(remaining_grants.distinct())
    return (
        grants.filter("freeze_at IS NOT NULL")
        .groupBy("workspace_id", "principal", "object_type", "full_name")
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(name)
                for name in ("revoked", "remaining")
            )
        )
        .filter("size(revoked) > 0")
    )
