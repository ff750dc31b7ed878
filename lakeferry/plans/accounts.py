"""Names and role assignments for the destination storage accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import all_non_empty, null_if_empty_id
from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.plans.naming import derived_name, new_account_name
from lakeferry.sources.estate import Estate
from lakeferry.sources.resources import (
    document_field,
    get_lakes,
    get_numbered_lakes,
    parse_records,
)

# The role that lets an identity read and write an account's data.
DATA_ROLE = "Storage Blob Data Contributor"


def rename_lakes(estate: Estate, *columns: str) -> DataFrame:
    """Return the given source lake columns with `new_name` and `safe_name`, which preserves the index suffix."""
    names = estate.requests().filter(all_non_empty("dst_workspace"))
    names = names.select("workspace_id", "dst_workspace", "dst_storage_name")
    return join_per_workspace(
        get_numbered_lakes(estate.source("cloud_resources"), *columns), names, "account"
    ).select(
        "workspace_id",
        "account",
        "account_index",
        new_account_name().alias("new_name"),
        new_account_name(keep_suffix=True).alias("safe_name"),
        *columns,
    )


def name_storage_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive destination account names and count collisions, since the names must be globally unique."""
    accounts = materialize(rename_lakes(Estate(spark, input_dir)))
    collisions = F.count("*") - 1
    return (
        skew_join(
            accounts,
            accounts.groupBy("new_name").agg(collisions.alias("collisions")),
            ["new_name"],
        )
        .transform(
            skew_join,
            accounts.groupBy("safe_name").agg(collisions.alias("safe_collisions")),
            ["safe_name"],
        )
        .select(*accounts.columns, "collisions", "safe_collisions")
    )


def expand_role_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan `DATA_ROLE` assignments on every destination lake for the new workspace and connector identities."""
    estate = Estate(spark, input_dir)
    resources = estate.destination("cloud_resources")
    names_by_kind = {
        "workspace": F.col("dst_workspace"),
        "connector": derived_name("connector"),
    }
    requests = estate.requests().filter(all_non_empty("dst_workspace"))
    identities = union_all(
        parse_records(
            resources,
            kind,
            name=F.col("resource_name"),
            holder=F.col("kind"),
            principal_id=null_if_empty_id(document_field("identity.principalId")),
        ).join(
            requests.select("workspace_id", name.alias("name")),
            ["workspace_id", "name"],
        )
        for kind, name in names_by_kind.items()
    )
    principals = (
        identities.filter("principal_id IS NOT NULL")
        .groupBy("workspace_id", "principal_id")
        .agg(F.expr("max_by(holder, holder = 'workspace') AS holder"))
    )
    return join_per_workspace(
        get_lakes(resources), principals, spread_by="account"
    ).select(
        "workspace_id",
        "principal_id",
        "account",
        "holder",
        F.col("resource_id").alias("scope_id"),
        F.lit(DATA_ROLE).alias("role_name"),
    )
