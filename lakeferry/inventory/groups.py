"""Resolve direct and transitive group memberships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.graph import find_reachable
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.sources.estate import Estate
from lakeferry.sources.principals import get_memberships


def nested_group_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten nested source groups into their users and service accounts, with each member's nesting depth.

    Only group-to-group edges are traversed iteratively. Members are far more numerous, so they are joined once.
    """
    identities = Estate(spark, input_dir).source("workspace_identities")
    principals = identities.groupBy(
        "workspace_id", F.lower("principal").alias("member")
    ).agg(F.expr("bool_or(kind = 'group') AS is_group"))
    direct_members = skew_join(
        get_memberships(identities), principals, ["workspace_id", "member"], "left"
    )
    direct_members = materialize(direct_members.withColumnRenamed("group_name", "node"))
    subgroups = find_reachable(
        direct_members,
        direct_members.filter("is_group").withColumnRenamed("member", "target"),
    )
    return (
        subgroups.join(
            direct_members.filter("is_group IS NOT TRUE"), ["workspace_id", "node"]
        )
        .groupBy("workspace_id", F.col("origin").alias("group_name"), "member")
        .agg(
            F.expr("min(distance) + 1 AS depth"),
            F.expr("bool_or(is_group IS NOT NULL) AS known"),
        )
    )
