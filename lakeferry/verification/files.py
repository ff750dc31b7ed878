"""Verify that files were migrated, particularly those that jobs and clusters depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import DOCUMENT, TEXT, with_parsed_document
from lakeferry.functions.paths import is_notebook, notebook_name
from lakeferry.functions.text import distinct_names
from lakeferry.functions.totals import count_where
from lakeferry.operators.compare import label_by_presence, pair_sides
from lakeferry.operators.graph import find_reachable_from
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.sources.definitions import SETTINGS, get_readable_jobs
from lakeferry.sources.estate import Estate
from lakeferry.sources.files import FILE_KEY, pair_files

# Init script storage types in order of precedence, and those shared by the source and destination.
SCRIPT_STORES = ("workspace", "dbfs", "abfss", "volumes")
SHARED_STORES = ("abfss", "volumes")
# Matches a %run line. The literal precedes the lookbehind so the regex engine can skip ahead.
RUN_MAGIC_PATTERN = r"%run (?<![^\r\n]%run )([^\r\n]*)"


def diff_file_trees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare source and destination files by path and content, reporting line-ending changes separately."""
    status = (
        label_by_presence("missing", "extra")
        .when(
            F.expr("source_digest IS NULL OR destination_digest IS NULL"), "unreadable"
        )
        .when(F.expr("source_digest = destination_digest"), "same")
        .when(F.expr("source_lf_digest = destination_lf_digest"), "line_ends")
        .otherwise("different")
    )
    file_pairs = pair_files(Estate(spark, input_dir).table("workspace_files"))
    return file_pairs.select(
        *FILE_KEY, status.alias("status"), "source_bytes", "destination_bytes"
    )


def check_init_scripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verify that the init scripts referenced by source cluster configs were migrated unchanged."""
    estate = Estate(spark, input_dir)
    entries = DOCUMENT.read(
        "$.init_scripts", [{store: {"destination": TEXT} for store in SCRIPT_STORES}]
    )
    digests = pair_files(estate.table("workspace_files")).select(
        *FILE_KEY, "source_digest", "destination_digest"
    )
    script_paths = {
        store: F.col(f"entry.{store}.destination") for store in SCRIPT_STORES
    }
    status = (
        F.when(F.col("store").isin(*SHARED_STORES), "shared")
        .when(F.isnull("source_digest"), "broken_at_source")
        .when(F.isnull("destination_digest"), "missing")
        .when(F.expr("source_digest = destination_digest"), "ok")
        .otherwise("different")
    )
    return (
        with_parsed_document(
            estate.source("asset_definitions").filter("kind = 'cluster'")
        )
        .select(
            "workspace_id",
            F.col("asset_id").alias("cluster_id"),
            F.posexplode(entries).alias("position", "entry"),
        )
        .withColumn(
            "store",
            F.coalesce(
                *(
                    F.when(path.isNotNull(), store)
                    for store, path in script_paths.items()
                )
            ),
        )
        .withColumn("script", F.coalesce(*script_paths.values()))
        .filter("script IS NOT NULL")
        .withColumn("file_path", F.regexp_replace("script", r"\Adbfs:", "/dbfs"))
        .transform(skew_join, digests, FILE_KEY, "left")
        .select(
            "workspace_id",
            "cluster_id",
            "position",
            "store",
            "script",
            status.alias("status"),
        )
    )


def job_notebook_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that every notebook a source job runs, directly or through %run, exists at the destination.

    The transitive closure is computed once for all jobs that share the same entry notebooks.
    """
    estate = Estate(spark, input_dir)
    origin_key = ["workspace_id", "origin"]
    node_key = ["workspace_id", "node"]
    tasks = SETTINGS.read("$.tasks", [{"notebook_task": {"notebook_path": TEXT}}])
    jobs = materialize(
        get_readable_jobs(estate.source("asset_definitions"))
        .withColumn(
            "started",
            F.sort_array(distinct_names(tasks["notebook_task"]["notebook_path"])),
        )
        .select(
            "workspace_id",
            "job_id",
            "started",
            F.unhex(F.sha2(F.to_json("started"), 224)).alias("origin"),
        )
    )
    notebooks = estate.table("workspace_files").filter(is_notebook("file_path"))
    notebooks = notebooks.withColumn("node", notebook_name("file_path"))
    include_edges = (
        notebooks.filter("side = 'source'")
        .select(
            *node_key,
            F.explode(
                F.regexp_extract_all("file_text", F.lit(RUN_MAGIC_PATTERN), 1)
            ).alias("target"),
        )
        .withColumn("target", F.trim("target"))
        .filter("target != ''")
    )
    closure_stats = (
        find_reachable_from(
            jobs.withColumn("node", F.explode("started")), include_edges
        )
        .transform(skew_join, pair_sides(notebooks, node_key), node_key, "left")
        .groupBy(*origin_key)
        .agg(
            F.count("*").alias("needed"),
            count_where("in_source IS NOT TRUE").alias("broken"),
            F.expr(
                "sort_array(collect_list(IF(in_source AND NOT in_destination, node, NULL))) AS missing"
            ),
        )
    )
    job_stats = skew_join(jobs, closure_stats, origin_key, "left").fillna(0)
    return job_stats.selectExpr(
        "workspace_id",
        "job_id",
        "needed",
        "broken",
        "coalesce(missing, array()) AS missing",
    )
