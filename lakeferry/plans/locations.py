"""Plan the external locations that replace mount points, and the storage credentials they use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import parent_folder, strip_trailing_slashes
from lakeferry.functions.text import all_non_empty, null_if_empty_id
from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.operators.prefixes import match_longest_prefixes
from lakeferry.plans.naming import derived_name
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.sources.requests import get_account_mappings, replace_storage_account
from lakeferry.sources.resources import document_field, get_lakes, parse_records

# The name of each workspace's storage credential.
STORAGE_CREDENTIAL = "adls-credential"

_PATH_KEY = ["workspace_id", "path"]


def plan_external_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan the external locations that the destination needs to replace the source's mounts.

    Returns one row per mount URL, rewritten to the new storage account. The action is `covered` if an existing
    destination location covers the URL, `migrated` if a location migrated with the catalog does, `nested` if it
    is under another mount URL, and otherwise `create`, with the DDL in `statement`.
    """
    estate = Estate(spark, input_dir)
    mounts = materialize(
        _get_migrated_paths(estate, "MOUNT")
        .groupBy(*_PATH_KEY)
        .agg(F.count("*").alias("mounts"), F.min("full_name").alias("first_mount"))
    )
    migrated_locations = (
        _get_migrated_paths(estate, "LOCATION")
        .filter("ddl != ''")
        .join(
            estate.destination("catalog_objects"),
            ["workspace_id", "full_name"],
            "left_anti",
        )
        .selectExpr("workspace_id", "path AS prefix", "full_name AS target")
    )
    mount_coverage = mounts
    for name, locations in {
        "present": _get_destination_locations(estate),
        "coming": migrated_locations,
    }.items():
        matches = match_longest_prefixes(mounts, locations).select(
            *_PATH_KEY, F.col("target").alias(name)
        )
        mount_coverage = skew_join(mount_coverage, matches, _PATH_KEY, "left")
    parent_paths = mount_coverage.withColumnRenamed("path", "url").withColumn(
        "path", parent_folder("url")
    )
    ancestor_mounts = match_longest_prefixes(
        parent_paths,
        mounts.selectExpr("workspace_id", "path AS prefix", "first_mount AS target"),
    )

    name = F.concat(
        F.lit("loc"), F.regexp_replace("first_mount", "[^A-Za-z0-9]+", "_"), F.lit("_")
    )
    template = f"CREATE EXTERNAL LOCATION %s%.8s URL '%s' WITH (STORAGE CREDENTIAL `{STORAGE_CREDENTIAL}`)"
    statement = F.format_string(
        template, name, F.md5("url"), F.regexp_replace("url", r"['\\]", r"\\$0")
    )
    action = (
        F.when(F.isnotnull("present"), "covered")
        .when(F.isnotnull("coming"), "migrated")
        .when(F.isnotnull("prefix"), "nested")
    )
    return skew_join(parent_paths, ancestor_mounts, _PATH_KEY, "left").select(
        "workspace_id",
        "url",
        "mounts",
        "first_mount",
        action.otherwise("create").alias("action"),
        F.coalesce("present", "coming").alias("external_location"),
        F.when(action.isNull(), statement).alias("statement"),
    )


def find_uncovered_mounts(estate: Estate) -> DataFrame:
    """Return source mount points whose URL is not yet covered by a destination external location."""
    mounts = _get_migrated_paths(estate, "MOUNT")
    return skew_join(
        mounts,
        match_longest_prefixes(mounts, _get_destination_locations(estate)),
        _PATH_KEY,
        "left_anti",
    )


def _get_migrated_paths(estate: Estate, object_type: str) -> DataFrame:
    """Return source objects of `object_type` that have a URL, with it rewritten to the new account as `path`."""
    return (
        _with_new_url(estate, object_type)
        .withColumn("path", strip_trailing_slashes("url"))
        .filter("path != ''")
    )


def _with_new_url(estate: Estate, object_type: str) -> DataFrame:
    objects = estate.source("catalog_objects").filter(
        F.col("object_type") == object_type
    )
    mapped_objects = join_per_workspace(
        objects, get_account_mappings(estate.requests()), "full_name", how="left"
    )
    return mapped_objects.withColumn("url", replace_storage_account("storage_url"))


def _get_destination_locations(estate: Estate) -> DataFrame:
    return (
        estate.destination("catalog_objects")
        .filter("object_type = 'LOCATION'")
        .withColumns(
            {
                "prefix": strip_trailing_slashes("storage_url"),
                "target": F.col("full_name"),
            }
        )
        .filter("prefix != ''")
    )


def plan_storage_credentials(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Plan each workspace's storage credential on its new connector, and bind the source's locations to it.

    The `ready` status requires a connector with an identity. A location also needs a URL on a destination data
    lake, since only those grant that identity access. Ready rows go to the export table `credentials/plan`
    (`step` 1 for credentials, 2 for locations); the rest go to `credentials/not_ready` with the reason.
    """
    estate, run = Estate(spark, input_dir), run or Run.start(spark)
    resources = estate.destination("cloud_resources")
    connectors = parse_records(
        resources,
        "connector",
        name=F.col("resource_name"),
        connector_id=document_field("id"),
        principal_id=null_if_empty_id(document_field("identity.principalId")),
    )
    credentials = materialize(
        estate.requests()
        .filter(all_non_empty("dst_workspace"))
        .select("workspace_id", derived_name("connector").alias("name"))
        .join(connectors, ["workspace_id", "name"], "left")
    )
    reachable_accounts = get_lakes(resources).selectExpr(
        "workspace_id", "account", "true AS is_reachable"
    )
    locations = (
        join_per_workspace(_with_new_url(estate, "LOCATION"), credentials, "full_name")
        .withColumn(
            "account",
            F.get(F.regexp_extract_all("url", F.lit(r"\A[^@]*+@([^.]*+)\.")), 0),
        )
        .join(reachable_accounts, ["workspace_id", "account"], "left")
    )
    object_dfs = [
        credentials.selectExpr(
            "*", "'credential' AS kind", f"'{STORAGE_CREDENTIAL}' AS object_name"
        ),
        locations.selectExpr("*", "'location' AS kind", "full_name AS object_name"),
    ]
    plan = materialize(
        union_all(object_dfs).selectExpr(
            *("workspace_id", "kind", "object_name", "connector_id", "url"),
            """CASE WHEN coalesce(connector_id, '') = '' THEN 'no_connector'
                    WHEN principal_id IS NULL THEN 'no_identity' WHEN kind = 'credential' THEN 'ready'
                    WHEN coalesce(url, '') = '' THEN 'no_url'
                    WHEN is_reachable THEN 'ready' ELSE 'needs_access' END AS status""",
        )
    )
    ready = plan.filter("status = 'ready'").selectExpr(
        "IF(kind = 'credential', 1, 2) AS step",
        "* EXCEPT (status)",
        f"'{STORAGE_CREDENTIAL}' AS credential",
    )
    run_concurrently(
        spark,
        lambda: run.export("credentials/plan").replace(ready),
        lambda: run.export("credentials/not_ready").replace(
            plan.filter("status != 'ready'")
        ),
    )
    return plan
