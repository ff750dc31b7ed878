"""Pre-migration checks: request validation and dry-run planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.totals import total
from lakeferry.operators.compare import pair_sides, union_all
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.definitions import parse_job_definitions
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_ids_for_kind
from lakeferry.sources.objects import pair_objects
from lakeferry.sources.requests import checked_requests


def validate_requests(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Validate all requests in one pass, reporting every missing parameter and warning of downstream problems.

    Writes the export tables `requests/accepted` and `requests/rejected`, both without secret values.
    """
    validated, run = checked_requests(
        Estate(spark, input_dir).requests()
    ), run or Run.start(spark)
    tables = run_concurrently(
        spark,
        lambda: run.export("requests/accepted")
        .replace(validated.filter("accepted"))
        .read(),
        lambda: run.export("requests/rejected")
        .replace(validated.filter("NOT accepted"))
        .read(),
    )
    return union_all(tables).select("workspace_id", "accepted", "errors", "warnings")


def dry_run_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report what a data migration would create, overwrite, copy or skip, with counts and bytes. Writes nothing."""
    estate = Estate(spark, input_dir)
    requests = estate.requests().filter("skip_data IS NOT TRUE")
    data_estate = estate.limited_to(requests)
    sync_estate = estate.limited_to(requests.filter("sync_storage"))
    actions_by_area = {
        "files": _plan_file_actions(data_estate),
        "jobs": _plan_job_actions(data_estate),
        "storage": _plan_object_actions(sync_estate),
    }
    return (
        union_all(
            actions.withColumn("area", F.lit(area))
            for area, actions in actions_by_area.items()
        )
        .groupBy("workspace_id", "area", "action")
        .agg(F.count("*").alias("items"), total("bytes").alias("bytes"))
    )


def _plan_file_actions(estate: Estate) -> DataFrame:
    file_sizes = estate.table("workspace_files").withColumn(
        "bytes", F.octet_length("file_text")
    )
    return (
        pair_sides(file_sizes, ["workspace_id", "file_path"], ["bytes"])
        .filter("in_source")
        .selectExpr(
            "workspace_id",
            """CASE WHEN source_bytes IS NULL THEN 'unreadable' WHEN in_destination THEN 'overwrite'
                    ELSE 'create' END AS action""",
            "source_bytes AS bytes",
        )
    )


def _plan_job_actions(estate: Estate) -> DataFrame:
    return (
        parse_job_definitions(estate.source("asset_definitions"))
        .selectExpr("workspace_id", "job_id AS old_id", "readable")
        .join(
            get_current_ids_for_kind(estate.table("mapping_lines"), "job"),
            ["workspace_id", "old_id"],
            "left",
        )
        .selectExpr(
            "workspace_id",
            "CASE WHEN NOT readable THEN 'unreadable' WHEN new_id IS NULL THEN 'create' ELSE 'exists' END AS action",
        )
    )


def _plan_object_actions(estate: Estate) -> DataFrame:
    return pair_objects(estate.table("storage_objects")).selectExpr(
        "workspace_id",
        "action",
        "IF(in_source, source_bytes, destination_bytes) AS bytes",
    )
