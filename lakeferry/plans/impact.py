"""Impact analysis of what the migration drops or breaks, for manual follow-up."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import (
    BOOLEAN,
    ARRAY_LENGTH,
    TEXT,
    with_parsed_document,
)
from lakeferry.functions.hashing import fingerprint
from lakeferry.functions.paths import mount_path
from lakeferry.functions.text import decode_unicode_escapes
from lakeferry.functions.totals import count_where
from lakeferry.operators.graph import find_reachable_bitmasked
from lakeferry.operators.lineage import materialize
from lakeferry.sources.definitions import (
    REMOVED_DEPENDENCY_FIELDS,
    REMOVED_TASK_FIELDS,
    explode_job_tasks,
    get_readable_jobs,
)
from lakeferry.sources.estate import Estate
from lakeferry.sources.requests import SECRET_KEY, secret_values
from lakeferry.sources.resources import document_field

# The run condition of a task that does not set `run_if`.
DEFAULT_RUN_CONDITION = "ALL_SUCCESS"

# Patterns for secret references in notebooks and definitions; the capture groups are the scope and the key.
_SECRET_NAME_PATTERN = r'([^"/{}\r\n]+)'
FILE_SECRET_PATTERN = (
    rf'secrets\.get\("{_SECRET_NAME_PATTERN}", "{_SECRET_NAME_PATTERN}"\)'
)
DEFINITION_SECRET_PATTERN = (
    rf"\{{\{{secrets/{_SECRET_NAME_PATTERN}/{_SECRET_NAME_PATTERN}\}}\}}"
)


def audit_removed_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every task setting that job cleaning removes, since a task may lose its compute or run condition."""

    def extract_fields(
        parent: Column, names: tuple[str, ...], position: Column
    ) -> Column:
        pos = position.alias("dependency_position")
        return F.array(
            *(
                F.struct(
                    F.lit(name).alias("field"), pos, parent[name].alias("old_value")
                )
                for name in names
            )
        )

    task_schema = {
        "task_key": TEXT,
        **dict.fromkeys(REMOVED_TASK_FIELDS, TEXT),
        "depends_on": [dict.fromkeys(REMOVED_DEPENDENCY_FIELDS, TEXT)],
    }
    task_fields = extract_fields(F.col("task"), REMOVED_TASK_FIELDS, F.lit(-1))
    dependency_fields = F.transform(
        "task.depends_on",
        lambda dep, i: extract_fields(dep, REMOVED_DEPENDENCY_FIELDS, i),
    )
    return (
        explode_job_tasks(
            get_readable_jobs(Estate(spark, input_dir).source("asset_definitions")),
            task_schema,
        )
        .select(
            "*",
            F.inline(
                F.concat(
                    task_fields, F.coalesce(F.flatten(dependency_fields), F.array())
                )
            ),
        )
        .filter("old_value IS NOT NULL")
        .selectExpr(
            "workspace_id",
            "job_id",
            "task_position",
            "field",
            "dependency_position",
            "task.task_key",
            "old_value",
            f"NOT (field = 'run_if' AND old_value = '{DEFAULT_RUN_CONDITION}') AS changes_meaning",
        )
    )


def audit_unrecreated_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each source resource's security and network entries that are not recreated at the destination."""
    is_lake = document_field("isHnsEnabled", BOOLEAN)
    delegations = document_field("subnets", [{"delegations": ARRAY_LENGTH}])[
        "delegations"
    ]
    dropped_counts = {
        ("nsg", "securityRules"): document_field("securityRules", ARRAY_LENGTH),
        ("storage", "cors"): F.when(is_lake, document_field("cors", ARRAY_LENGTH)),
        ("storage", "ipRules"): F.when(
            is_lake, document_field("networkRuleSet.ipRules", ARRAY_LENGTH)
        ),
        ("vnet", "addressPrefixes"): document_field(
            "addressSpace.addressPrefixes", ARRAY_LENGTH
        )
        - 1,
        ("vnet", "delegations"): F.aggregate(
            delegations, F.lit(0), lambda acc, n: acc + F.greatest(n - 1, F.lit(0))
        ),
        ("endpoint", "connections"): document_field(
            "privateLinkServiceConnections", ARRAY_LENGTH
        )
        - 1,
        ("endpoint", "groupIds"): document_field(
            "privateLinkServiceConnections[0].groupIds", ARRAY_LENGTH
        )
        - 1,
    }
    setting_structs = (
        F.struct(
            F.lit(setting).alias("setting"),
            F.when(F.col("kind") == kind, count).alias("lost"),
        )
        for (kind, setting), count in dropped_counts.items()
    )
    resources = (
        Estate(spark, input_dir)
        .source("cloud_resources")
        .filter(F.col("kind").isin([k for k, _ in dropped_counts]))
    )
    return (
        with_parsed_document(resources)
        .select(
            "workspace_id", "kind", "resource_name", F.inline(F.array(*setting_structs))
        )
        .filter("lost > 0")
    )


def broken_mount_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every table, view and function that breaks when mount points are not migrated.

    Traverses the dependency graph downstream from the roots, the objects stored under a mount. Roots with
    the same direct dependents are grouped, and groups are packed into 64-bit masks, so a view over a million
    tables does not produce a cross product of those tables and all of the view's dependents.
    """
    objects = Estate(spark, input_dir).source("catalog_objects")
    node_key = ["workspace_id", "node"]
    edges = objects.selectExpr(
        "workspace_id",
        "explode(array_distinct(array_compact(depends_on))) AS node",
        "full_name AS target",
    )
    mounted = objects.filter(mount_path("storage_url").isNotNull()).selectExpr(
        "workspace_id", "full_name AS node"
    )
    roots = _assign_root_bitmasks(mounted, edges)
    direct_dependents = (
        roots.filter("node = origin")
        .join(edges, node_key)
        .withColumn("node", F.col("target"))
    )
    downstream = find_reachable_bitmasked(direct_dependents, edges).selectExpr(
        *node_key,
        "pack",
        "bits",
        "0L AS own_bit",
        "struct(nearest.distance + 1 AS distance, nearest.origin) AS nearest",
    )
    root_rows = roots.selectExpr(
        *node_key, "pack", "0L", "bits", "struct(0 AS distance, node AS origin)"
    )
    # A root counts itself, unless it is already among its own upstream roots.
    root_count_expr = "bit_count(bit_or(bits)) * pack.alike + bit_count(bit_or(own_bit) & ~bit_or(bits)) AS roots"
    return (
        downstream.union(root_rows)
        .groupBy(*node_key, "pack")
        .agg(F.expr(root_count_expr), F.min("nearest").alias("nearest"))
        .groupBy("workspace_id", F.col("node").alias("full_name"))
        .agg(F.sum("roots").alias("roots"), F.min("nearest").alias("nearest"))
        .join(objects, ["workspace_id", "full_name"])
        .selectExpr(
            "workspace_id",
            "full_name",
            "object_type",
            "roots",
            "nearest.distance",
            "nearest.origin AS nearest_root",
        )
    )


def _assign_root_bitmasks(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Group roots by target set, giving each group an `origin` (its smallest node) and one bit (`bits`) in a `pack`.

    All groups in a pack contain the same number of roots, `pack.alike`.
    """
    node_key = ["workspace_id", "node"]
    group_key = ["workspace_id", "targets"]
    targets_hash = fingerprint(edges.select("target").schema).alias("targets")
    hashed_roots = materialize(
        roots.join(edges.groupBy(*node_key).agg(targets_hash), node_key, "left").fillna(
            {"targets": ""}
        )
    )
    root_groups = materialize(
        hashed_roots.groupBy(*group_key)
        .agg(F.min("node").alias("origin"), F.count("*").alias("alike"))
        .sortWithinPartitions("workspace_id", "alike", "origin")
        .withColumn("serial", F.monotonically_increasing_id())
        .selectExpr(
            *group_key,
            "origin",
            "struct(alike, serial div 64) AS pack",
            "shiftleft(1L, int(serial % 64)) AS bits",
        )
    )
    return hashed_roots.join(root_groups, group_key)


def placeholder_secret_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """List secrets referenced by files or definitions but missing from the value file, so they can be fixed first."""
    estate = Estate(spark, input_dir)
    file_refs = _extract_secret_references(
        estate.source("workspace_files"),
        "file_text",
        FILE_SECRET_PATTERN,
        ["file_path"],
    )
    definition_refs = _extract_secret_references(
        estate.source("asset_definitions"),
        "body",
        DEFINITION_SECRET_PATTERN,
        ["kind", "asset_id"],
    ).withColumns(
        {name: decode_unicode_escapes(name) for name in ("scope_name", "secret_key")}
    )
    return (
        file_refs.withColumn("is_file", F.lit(True))
        .unionByName(definition_refs.withColumn("is_file", F.lit(False)))
        .groupBy(*SECRET_KEY, "is_file", "user")
        .count()
        .groupBy(*SECRET_KEY)
        .agg(
            count_where("is_file").alias("files"),
            count_where("NOT is_file").alias("definitions"),
            F.sum("count").alias("mentions"),
        )
        .join(secret_values(estate.requests()), SECRET_KEY, "left_anti")
    )


def _extract_secret_references(
    df: DataFrame, text_column: str, pattern: str, id_columns: list[str]
) -> DataFrame:
    matches = df.withColumn(
        "mention", F.explode(F.regexp_extract_all(text_column, F.lit(pattern), 0))
    )
    return matches.select(
        "workspace_id",
        F.regexp_extract("mention", pattern, 1).alias("scope_name"),
        F.regexp_extract("mention", pattern, 2).alias("secret_key"),
        F.array(*id_columns).alias("user"),
    )
