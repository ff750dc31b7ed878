"""Recreate the exported catalog: generate DDL, rebuild objects and grants, and resolve mounts to direct URLs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import lookup_value
from lakeferry.functions.paths import mount_path, strip_trailing_slashes
from lakeferry.functions.text import null_if_empty
from lakeferry.functions.totals import count_where
from lakeferry.migration.access import replicate_grants, sync_identities
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.graph import compute_topological_levels
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.operators.prefixes import match_longest_prefixes, replace_prefixes
from lakeferry.plans.ordering import catalog_replay_order
from lakeferry.run import Run
from lakeferry.session import run_concurrently, get_shuffle_partitions
from lakeferry.sources.estate import Estate
from lakeferry.sources.folders import open_folder, write_files
from lakeferry.sources.overlays import CATALOG
from lakeferry.sources.requests import get_account_mappings, replace_storage_account

# Creation phase for each object type; unlisted types, such as views, are created last.
PHASES = {"LOCATION": 1, "CATALOG": 2, "SCHEMA": 3, "MANAGED": 4, "EXTERNAL": 4}
LAST_PHASE = 5

_OBJECT = ["workspace_id", "full_name"]


def migrate_catalog(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    by_dependency: bool = False,
) -> DataFrame:
    """Generate the DDL to recreate each catalog, rewriting storage URLs to the new account.

    Writes one replay script per workspace in phase order and lists its files in the export table
    `catalog/scripts`. Long scripts are split across files ordered by name. With `by_dependency`, views and
    functions are also ordered after their dependencies. No statements are executed.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    existing = estate.destination("catalog_objects").selectExpr(
        *_OBJECT, "true AS present"
    )
    objects = (
        estate.source("catalog_objects")
        .filter("object_type != 'MOUNT'")
        .join(existing, _OBJECT, "left")
    )
    statements = materialize(
        join_per_workspace(
            objects, get_account_mappings(estate.requests()), "full_name", how="left"
        ).select(
            *_OBJECT,
            "object_type",
            F.coalesce(lookup_value("object_type", PHASES), F.lit(LAST_PHASE)).alias(
                "phase"
            ),
            F.expr(
                """CASE WHEN present THEN 'exists' WHEN coalesce(ddl, '') = '' THEN 'no_ddl'
                        WHEN object_type = 'EXTERNAL' THEN 'register'
                        WHEN object_type = 'MANAGED' THEN 'create_and_copy' ELSE 'create' END AS action"""
            ),
            replace_storage_account("storage_url").alias("new_url"),
            F.when(
                F.isnull("present"), null_if_empty(replace_storage_account("ddl"))
            ).alias("statement"),
        )
    )
    pending_ddl = statements.filter("statement IS NOT NULL")
    sort_keys = ["workspace_id", "phase", "full_name"]
    if by_dependency:
        pending_ddl = pending_ddl.join(
            catalog_replay_order(spark, input_dir), _OBJECT, "left"
        )
        sort_keys.insert(2, F.asc_nulls_last("wave"))
    _write_ddl_scripts(pending_ddl, sort_keys, run)
    return statements


def _write_ddl_scripts(
    statements: DataFrame, sort_keys: list[Column | str], run: Run
) -> None:
    """Write DDL scripts directly from tasks, since a partitioned write would commit workspace folders serially.

    Each attempt writes to its own folder, which is considered committed only once `catalog/scripts` lists its files.
    """
    root = open_folder(
        run.spark, f"{run.export_dir}/catalog/replay/{run.attempt().run_id}"
    )
    ordered = statements.repartitionByRange(
        get_shuffle_partitions(run.spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    file_chunks = ordered.select(
        F.format_string(
            "%d/replay-%06d.sql", "workspace_id", F.spark_partition_id()
        ).alias("path"),
        # Put the semicolon on its own line, since a statement may end in a comment.
        F.concat("statement", F.lit("\n;\n")).cast("binary").alias("content"),
    )
    run.export("catalog/scripts").replace(
        write_files(file_chunks, root).select(
            F.substring_index("path", "/", 1).cast("bigint").alias("workspace_id"),
            F.concat(F.lit(f"{root.uri}/"), "path").alias("script"),
            "bytes",
        )
    )


def rebuild_catalog_with_grants(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Sync identities, create the catalog objects whose dependencies can be satisfied, and apply their grants.

    An object depends on its parent and the objects it reads. Its status is `exists`, `no_ddl`, `created` if all
    dependencies exist or can be created, or `blocked` otherwise. New objects point to the new storage account and
    are added to the destination table `catalog` in a single write; no statements are executed. Returns each source
    object with its destination URL and the counts of pending grants that were `granted` and `withheld`. The export
    tables `catalog/not_created` and `access/withheld_grants` record the reasons.
    """
    run = (run or Run.start(spark)).part("catalog")
    estate = MigratedEstate(input_dir, run, before_run=True)
    objects = estate.source("catalog_objects").filter("object_type != 'MOUNT'")
    _, statuses = run_concurrently(
        spark,
        lambda: sync_identities(spark, input_dir, run),
        lambda: _get_creation_statuses(objects, estate.destination("catalog_objects")),
    )
    created = objects.join(statuses.filter("status = 'created'"), _OBJECT, "left_semi")
    with_accounts = join_per_workspace(
        created, get_account_mappings(estate.requests()), "full_name", how="left"
    )
    rewritten = with_accounts.withColumns(
        {name: replace_storage_account(name) for name in ("storage_url", "ddl")}
    )
    CATALOG.store(Estate(spark, input_dir), run, rewritten)

    grants = replicate_grants(spark, input_dir, run)
    is_withheld = "action IN ('no_principal', 'no_object')"
    run_concurrently(
        spark,
        lambda: run.export("catalog/not_created").replace(
            statuses.filter("status IN ('no_ddl', 'blocked')")
        ),
        lambda: run.export("access/withheld_grants").replace(
            grants.filter(is_withheld).drop("statement")
        ),
    )
    count_exprs = [
        count_where("action = 'grant'").alias("granted"),
        count_where(is_withheld).alias("withheld"),
    ]
    destination_objects = MigratedEstate(input_dir, run).destination("catalog_objects")
    return (
        statuses.join(
            destination_objects.selectExpr(*_OBJECT, "storage_url AS stored_url"),
            _OBJECT,
            "left",
        )
        .join(grants.groupBy(*_OBJECT).agg(*count_exprs), _OBJECT, "left")
        .fillna(0)
    )


def _get_creation_statuses(
    objects: DataFrame, destination_objects: DataFrame
) -> DataFrame:
    """Return each object's status. Unsatisfiable dependencies become self-loops, blocking dependents like any cycle."""
    existing = destination_objects.selectExpr(*_OBJECT, "'exists' AS status")
    classified = objects.join(existing, _OBJECT, "left").selectExpr(
        *_OBJECT,
        "coalesce(status, IF(ddl != '', NULL, 'no_ddl')) AS status",
        r"""array_append(coalesce(depends_on, array()),
            IF(object_type = 'LOCATION', NULL, get(regexp_extract_all(full_name, r'(?s)\A(.*)\.'), 0))) AS needs""",
    )
    classified = materialize(classified)
    candidates = classified.filter("status IS NULL")
    join_keys = ["workspace_id", "target"]
    edges = materialize(
        candidates.selectExpr(
            "workspace_id",
            "full_name AS node",
            "explode(array_compact(needs)) AS target",
        )
        .join(existing.withColumnRenamed("full_name", "target"), join_keys, "left_anti")
        .join(
            candidates.selectExpr(
                "workspace_id", "full_name AS target", "true AS can_come"
            ),
            join_keys,
            "left",
        )
        .selectExpr("workspace_id", "node", "IF(can_come, target, node) AS target")
    )
    blocked = (
        compute_topological_levels(edges)
        .filter("level IS NULL")
        .selectExpr("workspace_id", "node AS full_name", "'blocked' AS fate")
    )
    statuses = classified.join(blocked, _OBJECT, "left")
    return materialize(
        statuses.selectExpr(*_OBJECT, "coalesce(status, fate, 'created') AS status")
    )


def resolve_mount_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each external table's location to a direct URL and find the external location that contains it."""
    objects = Estate(spark, input_dir).source("catalog_objects")
    objects = objects.withColumn(
        "url", null_if_empty(strip_trailing_slashes("storage_url"))
    )
    mounts = objects.filter("object_type = 'MOUNT' AND url IS NOT NULL")
    mounts = mounts.selectExpr("workspace_id", "full_name AS prefix", "url AS target")
    locations = objects.filter("object_type = 'LOCATION' AND url IS NOT NULL")
    locations = locations.selectExpr(
        "workspace_id", "url AS prefix", "full_name AS target"
    )

    tables = objects.filter("object_type = 'EXTERNAL'").withColumn(
        "path", mount_path("url")
    )
    resolved = materialize(
        skew_join(
            tables, replace_prefixes(tables, mounts), ["workspace_id", "path"], "left"
        ).selectExpr(
            *_OBJECT,
            """CASE WHEN url IS NULL THEN 'no_url' WHEN path IS NULL THEN 'direct'
                    WHEN prefix IS NULL THEN 'broken' ELSE 'mounted' END AS status""",
            "prefix AS mount_point",
            "IF(path IS NULL, url, replaced) AS path",
        )
    )
    return skew_join(
        resolved,
        match_longest_prefixes(resolved, locations),
        ["workspace_id", "path"],
        "left",
    ).selectExpr(
        *_OBJECT,
        "status",
        "mount_point",
        "path AS resolved_url",
        "target AS external_location",
    )
