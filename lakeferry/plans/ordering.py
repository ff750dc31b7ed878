"""Compute the dependency order for recreating catalog objects and jobs, and group jobs for cutover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import INTEGER_STRING, TEXT
from lakeferry.functions.text import distinct_names
from lakeferry.operators.graph import (
    find_connected_components,
    compute_topological_levels,
    find_cycle_nodes,
)
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.sources.definitions import SETTINGS, get_readable_jobs
from lakeferry.sources.estate import Estate

_NODE_KEY = ["workspace_id", "node"]


def catalog_replay_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Topologically sort tables, views and functions into waves, so that each follows its dependencies."""
    objects = (
        Estate(spark, input_dir)
        .source("catalog_objects")
        .filter("object_type IN ('MANAGED', 'EXTERNAL', 'VIEW', 'FUNCTION')")
        .selectExpr("workspace_id", "full_name AS node", "depends_on AS names")
    )
    return _assign_waves(objects, materialize(_resolve_edges(objects))).selectExpr(
        "workspace_id",
        "node AS full_name",
        "needs",
        "dangling",
        "wave",
        "IF(wave IS NULL, 'cyclic', 'ordered') AS status",
    )


def job_creation_waves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Topologically sort jobs into waves, so that a called job has its new ID before its callers are created.

    Jobs that cannot be ordered are either `on_cycle` (part of a cycle that must be broken) or `blocked` by one.
    """
    jobs = _extract_job_dependencies(Estate(spark, input_dir))
    call_edges = materialize(_resolve_edges(jobs))
    waves = materialize(_assign_waves(jobs, call_edges))
    unordered_jobs = waves.filter("wave IS NULL").withColumnRenamed("node", "target")
    cycle_nodes = find_cycle_nodes(
        call_edges.join(unordered_jobs, ["workspace_id", "target"], "left_semi")
    )
    return waves.join(
        cycle_nodes.withColumn("on_cycle", F.lit(True)), _NODE_KEY, "left"
    ).selectExpr(
        "workspace_id",
        "node AS job_id",
        "needs AS calls",
        "dangling",
        "wave",
        "CASE WHEN on_cycle THEN 'on_cycle' WHEN wave IS NULL THEN 'blocked' ELSE 'ordered' END AS status",
    )


def job_cutover_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group jobs that must cut over together because they call each other or share a cluster.

    Jobs that share a cluster each get an edge to the one with the minimum ID, which avoids pairwise edges.
    """
    jobs = _extract_job_dependencies(Estate(spark, input_dir))
    job_clusters = jobs.select(*_NODE_KEY, F.explode("clusters").alias("cluster"))
    min_job_per_cluster = job_clusters.groupBy("workspace_id", "cluster").agg(
        F.min("node").alias("target")
    )
    cluster_edges = skew_join(
        job_clusters, min_job_per_cluster, ["workspace_id", "cluster"]
    ).drop("cluster")
    components = find_connected_components(
        materialize(_resolve_edges(jobs).unionByName(cluster_edges))
    )
    group_key = ["workspace_id", "group_id"]
    job_groups = jobs.join(components, _NODE_KEY, "left").selectExpr(
        *_NODE_KEY, "coalesce(root, node) AS group_id"
    )
    return skew_join(
        job_groups, job_groups.groupBy(*group_key).count(), group_key
    ).selectExpr("workspace_id", "node AS job_id", "group_id", "count AS group_size")


def _extract_job_dependencies(estate: Estate) -> DataFrame:
    """Return one `node` per source job, with the IDs of the jobs it calls (`names`) and the `clusters` it uses."""
    schema = {"run_job_task": {"job_id": INTEGER_STRING}, "existing_cluster_id": TEXT}
    jobs = get_readable_jobs(estate.source("asset_definitions")).withColumn(
        "tasks", SETTINGS.read("$.tasks", [schema])
    )
    return materialize(
        jobs.select(
            "workspace_id",
            F.col("job_id").alias("node"),
            F.col("tasks.run_job_task.job_id").alias("names"),
            distinct_names("tasks.existing_cluster_id").alias("clusters"),
        )
    )


def _resolve_edges(nodes: DataFrame) -> DataFrame:
    """Return one edge per distinct dependency in a node's `names`, dropping references to unknown nodes."""
    candidate_edges = nodes.select(
        *_NODE_KEY,
        F.explode(F.array_distinct(F.array_compact("names"))).alias("target"),
    )
    return candidate_edges.join(
        nodes.withColumnRenamed("node", "target"),
        ["workspace_id", "target"],
        "left_semi",
    )


def _assign_waves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        nodes.join(edges.groupBy(*_NODE_KEY).count(), _NODE_KEY, "left")
        .join(compute_topological_levels(edges), _NODE_KEY, "left")
        .withColumn("needs", F.expr("int(coalesce(count, 0))"))
        .selectExpr(
            *_NODE_KEY,
            "needs",
            "coalesce(array_size(array_distinct(array_compact(names))), 0) - needs AS dangling",
            "IF(needs = 0, 0, level) AS wave",
        )
    )
