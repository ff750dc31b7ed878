"""Sync containers and objects from the source to the destination. Nothing is ever deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.totals import count_where, total
from lakeferry.migration.copies import (
    Transfer,
    copy_objects,
    get_copy_run,
    get_latest_attempt,
    get_pending_copies,
    read_stored_copies,
)
from lakeferry.operators.compare import (
    label_by_presence,
    group_without_partial_agg,
    union_all,
)
from lakeferry.operators.joins import MAX_BROADCAST_ROWS
from lakeferry.operators.lineage import materialize
from lakeferry.plans.accounts import rename_lakes
from lakeferry.run import Run
from lakeferry.session import run_concurrently, create_local_dataframe
from lakeferry.sources.estate import Estate
from lakeferry.sources.objects import (
    CONTAINER_KEY,
    OBJECT_KEY,
    OBJECT_VALUE_COLUMNS,
    get_destination_versions,
    pair_objects,
    current_destination_version,
)
from lakeferry.sources.requests import (
    ACCOUNT_PARAMETERS,
    has_accounts,
    missing_parameters,
)
from lakeferry.sources.resources import normalise_container_names, get_storage_accounts

_CONTAINER_LOG_TABLE = "storage/container_log"


def sync_storage(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    transfer: Transfer | None = None,
) -> DataFrame:
    """Copy new and updated objects for every request with storage sync enabled, and report per container.

    Sync requests missing either account are quarantined. An object that keeps its older copy because the
    `transfer` failed counts as skipped. See `migrate_objects` for failure handling and outputs.
    """
    estate, run = Estate(spark, input_dir), run or Run.start(spark)
    sync_requests = (
        estate.requests()
        .filter("sync_storage")
        .withColumn("missing", missing_parameters(*ACCOUNT_PARAMETERS))
    )
    incomplete_requests = sync_requests.filter(~has_accounts()).select(
        "workspace_id", "missing"
    )
    report, _ = run_concurrently(
        spark,
        lambda: migrate_objects(
            estate.limited_to(sync_requests.filter(has_accounts())), run, transfer
        ),
        lambda: run.quarantine("requests_without_account").replace(incomplete_requests),
    )
    return report.drop("failed", "status")


def migrate_objects(
    estate: Estate, run: Run, transfer: Transfer | None = None
) -> DataFrame:
    """Copy the estate's new and updated objects, record them in the destination table `objects`, and return a report.

    With a `transfer`, an object is recorded only if its data was copied. A failure marks its container as `error`
    without stopping other copies, and is retried on restart. Without a `transfer`, only the listing is synced.
    The export folder `storage` receives the sync plan and each attempt's per-container log entries and totals.
    """
    entries = estate.table("storage_objects")
    run = get_copy_run(run, transfer)
    pending = get_pending_copies(
        pair_objects(entries, read_stored_copies(run, transfer, before_run=True))
    )
    copy_results = copy_objects(
        run.export("storage/sync_plan").replace(pending).written(), run, transfer
    )
    attempt = get_latest_attempt(run)
    report = attempt.log(
        _CONTAINER_LOG_TABLE,
        _build_container_report(
            copy_results, pair_objects(entries, read_stored_copies(run, transfer))
        ),
    )
    totals = report.agg(
        count_where("failed = 0").alias("successes"),
        count_where("failed > 0").alias("errors"),
    )
    attempt.log("storage/run_log", totals)
    return report


def get_synced_containers(run: Run, transfer: Transfer | None) -> DataFrame:
    """Return the containers that `migrate_objects` synced in this run, with `source_bytes` and `failed` counts."""
    schema = "workspace_id bigint, container string, source_bytes bigint, failed bigint"
    log = get_latest_attempt(get_copy_run(run, transfer)).export(
        _CONTAINER_LOG_TABLE, schema=schema
    )
    return (
        log.written()
        if log.is_written()
        else create_local_dataframe(run.spark, [], schema)
    )


def _build_container_report(
    copy_results: DataFrame, pairs_after_sync: DataFrame
) -> DataFrame:
    copy_stats = copy_results.groupBy(*CONTAINER_KEY).agg(
        count_where("arrived").alias("copied"),
        count_where("NOT arrived").alias("failed"),
        total("bytes", where="arrived").alias("copied_bytes"),
    )
    return (
        pairs_after_sync.groupBy(*CONTAINER_KEY)
        .agg(
            F.bool_or("in_source").alias("in_source"),
            count_where("NOT in_source").alias("extras"),
            total("source_bytes").alias("source_bytes"),
            count_where("in_destination").alias("objects_after"),
            total("destination_bytes").alias("bytes_after"),
        )
        .filter("in_source")
        .join(copy_stats, CONTAINER_KEY, "left")
        .fillna(0)
        .selectExpr(
            *CONTAINER_KEY,
            "copied",
            "objects_after - copied - extras AS skipped",
            *(
                "extras",
                "failed",
                "source_bytes",
                "copied_bytes",
                "objects_after",
                "bytes_after",
            ),
            "IF(failed = 0, 'success', 'error') AS status",
        )
    )


def compare_with_destination(
    changes: DataFrame, entries: DataFrame, stored_copies: DataFrame | None
) -> DataFrame:
    """Return the latest source change per object, with the current destination version as `standing`.

    A change is `pending` if the destination version is missing, older, or an earlier change with the same timestamp.
    The comparison uses a single aggregation, so each side is read, shuffled and sorted once.
    """
    version_columns = ["entry_id", *OBJECT_VALUE_COLUMNS]
    source_versions = changes.select(*OBJECT_KEY, *version_columns)
    latest_change = F.max_by(
        F.struct(*version_columns),
        F.when(F.isnull("origin"), F.struct("modified_at", "entry_id")),
    )
    # Order matters: a union uses its first DataFrame's session, and a micro-batch's session has few partitions.
    versions = union_all(
        [get_destination_versions(entries, stored_copies), source_versions]
    )
    paired = group_without_partial_agg(versions, OBJECT_KEY).agg(
        latest_change.alias("latest"), current_destination_version()
    )
    return paired.filter("latest IS NOT NULL").selectExpr(
        *OBJECT_KEY,
        "latest.*",
        "standing.planned_against",
        "standing",
        """standing IS NULL OR latest.modified_at > standing.modified_at OR standing.origin = 'source'
           AND latest.modified_at = standing.modified_at AND latest.entry_id > standing.entry_id AS pending""",
    )


def apply_changes(
    changes: DataFrame, entries: DataFrame, run: Run, transfer: Transfer | None
) -> None:
    """Copy the objects with pending `changes`, regardless of arrival order."""
    changed_key_hashes = changes.select(F.xxhash64(*OBJECT_KEY).alias("touched"))
    can_broadcast = changed_key_hashes.count() <= MAX_BROADCAST_ROWS

    def prune_for_comparison(objects: DataFrame) -> DataFrame:
        """Null out unused sizes and checksums, and filter to changed objects if that needs no shuffle."""
        if can_broadcast:
            objects = objects.join(
                F.broadcast(changed_key_hashes),
                F.xxhash64(*OBJECT_KEY) == F.col("touched"),
                "left_semi",
            )
        return objects.withColumns(
            {
                "bytes": F.lit(None).cast("bigint"),
                "content_md5": F.lit(None).cast("string"),
            }
        )

    copies = read_stored_copies(run, transfer, before_run=True)
    sync_plan = compare_with_destination(
        changes,
        prune_for_comparison(entries),
        None if copies is None else prune_for_comparison(copies),
    )
    copy_objects(
        materialize(sync_plan.filter("pending").drop("standing")), run, transfer
    )


def merge_by_checksum(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    transfer: Transfer | None = None,
) -> DataFrame:
    """Copy every source object whose checksum differs or is missing on either side, ignoring timestamps.

    Copies are recorded in the destination table `objects`. Returns the resulting destination listing with each
    object's `action`. If the `transfer` fails for an object, any existing copy is kept and marked `failed`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    entries = estate.table("storage_objects")
    run = get_copy_run(run.part("checksum"), transfer)
    action = (
        label_by_presence("inserted", "kept")
        .when(
            F.expr("source_content_md5 IS NULL OR destination_content_md5 IS NULL"),
            "recopied",
        )
        .when(F.col("differs"), "replaced")
        .otherwise("unchanged")
    )
    pairs = pair_objects(entries, read_stored_copies(run, transfer, before_run=True))
    pending = get_pending_copies(
        pairs.withColumns(
            {"action": action, "pending": ~action.isin("kept", "unchanged")}
        )
    )
    copy_results = copy_objects(
        run.export("storage/checksum_plan").replace(pending).written(), run, transfer
    )
    return (
        pair_objects(entries, read_stored_copies(run, transfer))
        .filter("in_destination")
        .join(
            copy_results.selectExpr(
                *OBJECT_KEY, "IF(arrived, action, 'failed') AS outcome"
            ),
            OBJECT_KEY,
            "left",
        )
        .selectExpr(
            *OBJECT_KEY,
            "coalesce(outcome, IF(in_source, 'unchanged', 'kept')) AS action",
            "destination_bytes AS bytes",
            "destination_content_md5 AS content_md5",
        )
    )


def replicate_containers(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Create each source lake's containers under its renamed account, if that account exists.

    Writes the planned actions to the export table `storage/containers` and the result to the destination table
    `containers`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    account_key = ["workspace_id", "new_account"]
    container = F.explode(normalise_container_names("containers")).alias("container")
    accounts = get_storage_accounts(
        estate.destination("cloud_resources")
    ).withColumnRenamed("account", "new_account")
    destination = run.destination("containers")
    existing_containers = accounts.select(*account_key, container)
    if (stored_containers := destination.before()) is not None:
        existing_containers = existing_containers.union(stored_containers).distinct()
    plan = (
        rename_lakes(estate, "containers")
        .select(
            "workspace_id", "account", F.col("new_name").alias("new_account"), container
        )
        .join(
            accounts.selectExpr(*account_key, "true AS has_account"),
            account_key,
            "left",
        )
        .join(
            existing_containers.withColumn("is_present", F.lit(True)),
            [*account_key, "container"],
            "left",
        )
        .selectExpr(
            "workspace_id",
            "account",
            "container",
            "new_account",
            "CASE WHEN is_present THEN 'exists' WHEN has_account THEN 'create' ELSE 'no_account' END AS action",
        )
    )
    plan = run.export("storage/containers").replace(plan).read()
    new_containers = (
        plan.filter("action = 'create'").select(*account_key, "container").distinct()
    )
    destination.add_missing(
        existing_containers.union(new_containers).withColumnRenamed(
            "new_account", "account"
        )
    )
    return plan
