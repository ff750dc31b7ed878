"""Reports across all migration areas. Each area is aggregated to one row per workspace before any join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import is_notebook
from lakeferry.functions.totals import count_where, total
from lakeferry.operators.compare import SIDES, pair_sides, union_all
from lakeferry.run import Run
from lakeferry.sources.copy_logs import parse_distinct_lines
from lakeferry.sources.estate import Estate
from lakeferry.sources.files import pair_files
from lakeferry.sources.id_mapping import parse_lines
from lakeferry.sources.listings import explode_listing_items
from lakeferry.sources.objects import pair_objects
from lakeferry.sources.principals import lowercase_principals

# Asset kinds that the checklist compares by count, because their IDs differ between source and destination.
COUNTED_KINDS = ("cluster", "job", "pipeline", "warehouse")


def validation_checklist(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Run the ten acceptance checks for each workspace and write the `checklist` export table."""
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    return run.export("checklist").replace(build_checklist(estate)).read()


def build_checklist(estate: Estate) -> DataFrame:
    """Return the `expected` and `actual` item counts and the `status` for each request and check."""
    checks = _build_item_checks(estate)
    definitions = (
        estate.table("asset_definitions")
        .filter(F.col("kind").isin(*COUNTED_KINDS))
        .selectExpr(
            "workspace_id",
            "kind AS check_name",
            "side = 'source' AS wanted",
            "side = 'destination' AS found",
        )
    )
    counts = (
        union_all(
            [
                definitions,
                *(
                    df.withColumn("check_name", F.lit(name))
                    for name, df in checks.items()
                ),
            ]
        )
        .groupBy("workspace_id", "check_name")
        .agg(
            F.count_if("wanted").alias("expected"), F.count_if("found").alias("actual")
        )
    )
    status = F.expr(
        "CASE WHEN actual = expected THEN 'PASS' WHEN actual = 0 THEN 'PENDING' ELSE 'FAIL' END"
    )
    return (
        estate.requests()
        .select(
            "workspace_id",
            F.explode(F.lit([*checks, *COUNTED_KINDS])).alias("check_name"),
        )
        .join(counts, ["workspace_id", "check_name"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _build_item_checks(estate: Estate) -> dict[str, DataFrame]:
    """Map each item-level check to a DataFrame flagging whether each item is expected (`wanted`) and `found`."""

    def check_presence(df: DataFrame, *key_columns: str) -> DataFrame:
        return pair_sides(
            df.dropna(subset=key_columns), ["workspace_id", *key_columns]
        ).selectExpr(
            "workspace_id",
            "in_source AS wanted",
            "in_source AND in_destination AS found",
        )

    files = estate.table("workspace_files").withColumn(
        "digest", F.sha2("file_text", 256)
    )
    catalog = estate.table("catalog_objects").filter("object_type != 'MOUNT'")
    events_by_job = (
        estate.destination("run_events")
        .filter("job_id IS NOT NULL")
        .groupBy("workspace_id", "job_id")
    )
    return {
        "notebooks": check_presence(files, "file_path", "digest"),
        "storage": check_presence(
            estate.table("storage_objects"), "container", "object_path"
        ),
        "catalog": check_presence(catalog, "full_name", "object_type"),
        "secrets": check_presence(
            estate.table("api_listings").filter("kind = 'secrets'"), "scope_name"
        ),
        "permissions": check_presence(
            lowercase_principals(estate.table("access_grants")),
            "principal",
            "privilege",
            "full_name",
        ),
        "runs": events_by_job.agg(
            F.expr("true AS wanted"), F.expr("bool_or(run_state = 'SUCCESS') AS found")
        ),
    }


def count_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare source and destination counts of files, scopes, secrets, definitions and catalog objects."""
    estate = Estate(spark, input_dir)
    secrets = (
        explode_listing_items(estate.table("api_listings"), "scopes", "secrets")
        .selectExpr(
            "workspace_id",
            "side",
            "kind",
            "IF(kind = 'secrets', scope_name, '') AS scope_name",
            "item",
        )
        .filter("scope_name IS NOT NULL")
        .distinct()
    )
    inventories = [
        estate.table("workspace_files").selectExpr(
            "workspace_id", "side", "'files' AS area", "'file' AS kind"
        ),
        estate.table("asset_definitions").selectExpr(
            "workspace_id", "side", "'definitions' AS area", "kind"
        ),
        estate.table("catalog_objects").selectExpr(
            "workspace_id", "side", "'catalog' AS area", "object_type AS kind"
        ),
        secrets.selectExpr("workspace_id", "side", "'secrets' AS area", "kind"),
    ]
    return (
        union_all(inventories)
        .filter(F.col("side").isin(*SIDES))
        .groupBy("workspace_id", "area", "kind")
        .agg(
            *(count_where(f"side = '{side}'").alias(f"{side}_count") for side in SIDES)
        )
        .withColumn("drift", F.expr("destination_count - source_count"))
        .withColumn("progress", F.concat_ws("/", "destination_count", "source_count"))
    )


def summary_report(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Return final totals for each workspace, reporting listed, pending and copied bytes separately.

    The report is appended to the `report_history` export table, once per run ID.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    sections = _build_report_sections(estate)
    metric_values = union_all(
        df.groupBy("workspace_id")
        .agg(*(agg_expr.alias(metric) for metric, agg_expr in metrics.items()))
        .unpivot("workspace_id", list(metrics), "metric", "amount")
        for df, metrics in sections.values()
    )
    labels = (
        F.struct(F.lit(area), F.lit(metric))
        for area, (_, metrics) in sections.items()
        for metric in metrics
    )
    report = (
        estate.requests()
        .select("workspace_id", F.inline(F.array(*labels)).alias("area", "metric"))
        .join(metric_values, ["workspace_id", "metric"], "left")
        .select(
            "workspace_id", "area", "metric", F.zeroifnull("amount").alias("amount")
        )
    )
    return run.log("report_history", report)


def _build_report_sections(
    estate: Estate,
) -> dict[str, tuple[DataFrame, Mapping[str, Column]]]:
    """Map each report area to its input DataFrame and the aggregate expression for each metric."""
    jobs = (
        parse_lines(estate.table("mapping_lines").filter("kind = 'job'"))
        .filter("well_formed")
        .groupBy("workspace_id", "old_id")
        .agg(F.expr("count(new_id) > 0 AS created"))
    )
    return {
        "notebooks": (
            pair_files(
                estate.table("workspace_files").filter(is_notebook("file_path"))
            ),
            {
                "exported": F.count("source_digest"),
                "verified": count_where("source_digest = destination_digest"),
            },
        ),
        "jobs": (
            jobs,
            {"mapped": count_where("created"), "failed": count_where("NOT created")},
        ),
        "storage": (
            pair_objects(estate.table("storage_objects")),
            {
                "source_bytes": total("source_bytes"),
                "pending_bytes": total("source_bytes", where="pending"),
            },
        ),
        "copy": (
            parse_distinct_lines(
                estate.table("copy_logs"),
                "workspace_id",
                "outcome",
                "bytes",
                "clean_exit",
            ),
            {
                "copied_bytes": total("bytes", where="outcome = 'COPIED'"),
                "errors": count_where("NOT clean_exit"),
            },
        ),
    }
