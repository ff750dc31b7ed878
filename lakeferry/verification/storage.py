"""Verify that storage objects were copied to the destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import strip_trailing_slashes
from lakeferry.functions.text import all_non_empty
from lakeferry.functions.totals import count_where, total
from lakeferry.inventory.storage import FOLDER_KEY, aggregate_folder_totals
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.operators.numbering import number_rows
from lakeferry.sources.estate import Estate
from lakeferry.sources.objects import CONTAINER_KEY, OBJECT_KEY, pair_objects

# A direct storage URL is abfss://<container>@<account><host suffix>/<folder>.
STORAGE_HOST_SUFFIX = ".dfs.example"
_ABFSS_URL_PATTERN = r"(?s)\Aabfss://([^@]+)@(.*)"


def reconcile_containers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each container's counts, bytes and checksums after a sync. Extra objects do not fail the check."""
    has_checksums = (
        "source_content_md5 IS NOT NULL AND destination_content_md5 IS NOT NULL"
    )
    return (
        pair_objects(Estate(spark, input_dir).table("storage_objects"))
        .groupBy(*CONTAINER_KEY)
        .agg(
            count_where("in_source").alias("source_objects"),
            count_where("in_destination").alias("destination_objects"),
            total("source_bytes").alias("source_bytes"),
            total("destination_bytes").alias("destination_bytes"),
            count_where("NOT in_destination").alias("missing"),
            count_where("NOT in_source").alias("extra"),
            count_where("differs").alias("mismatched"),
            count_where(f"NOT differs AND {has_checksums}").alias("verified"),
            count_where(
                f"in_source AND in_destination AND NOT differs AND NOT ({has_checksums})"
            ).alias("unverified"),
        )
        .selectExpr(
            "*",
            """CASE WHEN missing + mismatched > 0 THEN 'FAIL' WHEN unverified > 0 THEN 'UNVERIFIED'
                    ELSE 'PASS' END AS status""",
        )
    )


def table_data_coverage(
    spark: SparkSession, input_dir: str, host_suffix: str = STORAGE_HOST_SUFFIX
) -> DataFrame:
    """Find the tables whose data files are missing or incomplete at the destination.

    Tables are joined to per-folder totals, which avoids join fan-out when many tables share a folder.
    """
    estate = Estate(spark, input_dir)
    hosts = estate.requests().filter(all_non_empty("src_account"))
    hosts = hosts.select(
        "workspace_id", F.concat("src_account", F.lit(f"{host_suffix}/")).alias("host")
    )
    url = strip_trailing_slashes("storage_url")
    tables = (
        estate.source("catalog_objects")
        .filter("object_type IN ('MANAGED', 'EXTERNAL')")
        .select(
            "workspace_id",
            "full_name",
            F.regexp_extract(url, _ABFSS_URL_PATTERN, 1).alias("container"),
            F.regexp_extract(url, _ABFSS_URL_PATTERN, 2).alias("rest"),
        )
    )
    locations = materialize(
        join_per_workspace(tables, hosts, spread_by="full_name")
        .filter("startswith(rest, host)")
        .selectExpr(
            *CONTAINER_KEY,
            "substring(rest, length(host) + 1) || '/' AS folder",
            "full_name",
        )
    )
    return (
        skew_join(
            locations,
            aggregate_folder_totals(estate.table("storage_objects"), wanted=locations),
            FOLDER_KEY,
            "left",
        )
        .fillna(0)
        .selectExpr(
            "workspace_id",
            "full_name",
            "objects AS files",
            "total_bytes",
            "pending_objects AS pending_files",
            "pending_bytes",
            """CASE WHEN objects = 0 THEN 'no_data' WHEN pending_objects = 0 THEN 'complete'
                    WHEN pending_objects = objects THEN 'not_copied' ELSE 'partial' END AS status""",
        )
    )


def sample_for_verification(
    spark: SparkSession, input_dir: str, one_in: int = 100, seed: str = "audit-1"
) -> DataFrame:
    """Sample 1/`one_in` of each container's copied objects, rounded up, for verification by download.

    The sample takes the smallest values of MD5(`<seed>:<path>`), so an auditor can reproduce it anywhere.
    """
    copied_objects = (
        pair_objects(Estate(spark, input_dir).table("storage_objects"))
        .filter("in_source AND in_destination")
        .selectExpr(
            *OBJECT_KEY,
            "source_content_md5 AS source_md5",
            "destination_content_md5 AS destination_md5",
        )
        .withColumn("ticket", F.md5(F.concat(F.lit(f"{seed}:"), "object_path")))
    )
    ranked_objects = number_rows(
        copied_objects, CONTAINER_KEY, ["ticket", "object_path"]
    )
    return ranked_objects.filter(
        F.col("row_index") * one_in < F.col("group_rows")
    ).selectExpr(
        *OBJECT_KEY,
        "row_index + 1 AS draw_no",
        "group_rows AS population",
        "source_md5",
        "destination_md5",
    )
