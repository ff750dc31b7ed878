"""Compare each user's effective permissions between the source and destination."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.hashing import fingerprint
from lakeferry.functions.totals import count_where
from lakeferry.operators.compare import pair_sides
from lakeferry.operators.graph import find_reachable
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.session import get_shuffle_partitions
from lakeferry.sources.estate import Estate
from lakeferry.sources.principals import lowercase_principals, get_memberships

# Grant counts of grantees in the same tier differ by less than this factor.
TIER_FACTOR = 8

_USER_KEY = ["workspace_id", "principal"]
_GRANTEE_KEY = ["workspace_id", "side", "holder"]
_PROFILE_KEY = ["workspace_id", "profile"]
_PERMISSION_KEY = ["privilege", "full_name"]
_PRESENCE_COLUMNS = ("in_source", "in_destination")
# Condition template for each output count column, based on whether a permission is present on each side.
_PERMISSION_COUNT_CONDITIONS = {
    "source_rights": "{source}",
    "destination_rights": "{destination}",
    "lost": "({source}) AND NOT ({destination})",
    "gained": "({destination}) AND NOT ({source})",
}


def effective_access_drift(
    spark: SparkSession, input_dir: str, broad_grants: int = 64
) -> DataFrame:
    """Count each user's direct and group-inherited permissions on each side, and how many were lost or gained.

    Joining a large group's members to its grants would explode the row count, so counts are computed per shared
    access profile (see `_build_access_profiles`). Grantees with at most `broad_grants` grants form the lowest tier.
    """
    estate = Estate(spark, input_dir)
    identities = estate.table("workspace_identities")
    users = (
        lowercase_principals(identities.filter("side = 'source' AND kind != 'group'"))
        .select(*_USER_KEY)
        .distinct()
    )
    grants = estate.table("access_grants").selectExpr(
        "workspace_id", "side", "lower(principal) AS holder", *_PERMISSION_KEY
    )
    tier = F.expr(
        f"IF(count(*) > {broad_grants}, 1 + floor(log({TIER_FACTOR}, count(*))), 0) AS tier"
    )
    grantees = materialize(
        skew_join(
            _resolve_user_principals(users, identities),
            grants.groupBy(*_GRANTEE_KEY).agg(tier),
            _GRANTEE_KEY,
        )
    )
    return users.join(
        _count_permissions_by_profile(grantees, grants), _USER_KEY, "left"
    ).fillna(0)


def _resolve_user_principals(users: DataFrame, identities: DataFrame) -> DataFrame:
    """Return each user's principals per side: the user plus every group they belong to, directly or transitively."""
    scope = ["workspace_id", "side"]
    memberships = materialize(get_memberships(identities))
    groups = memberships.selectExpr(*scope, "group_name AS node").distinct()
    parent_edges = memberships.selectExpr(
        *scope, "member AS node", "group_name AS target"
    )
    group_principals = (
        memberships.selectExpr(*scope, "member AS principal", "group_name AS origin")
        .transform(skew_join, users, _USER_KEY, "left_semi")
        .join(
            find_reachable(
                groups, skew_join(parent_edges, groups, [*scope, "node"]), scope
            ),
            [*scope, "origin"],
        )
        .selectExpr(*_USER_KEY, "node AS holder", "side")
    )
    user_principals = users.selectExpr(
        *_USER_KEY,
        "principal AS holder",
        "explode(array('source', 'destination')) AS side",
    )
    return group_principals.union(user_principals).distinct()


def _build_access_profiles(grantees: DataFrame) -> DataFrame:
    """Build a `profile` per user and `tier`: a hash of the user's grantees in that tier and above.

    Higher tiers have more permissions per grantee but fewer grantees, and therefore fewer distinct profiles.
    `wider` lists the user's higher-tier profiles.
    """
    tier_window = Window.partitionBy(*_USER_KEY).orderBy(F.desc("tier"))
    return (
        grantees.groupBy(*_USER_KEY, "tier")
        .agg(fingerprint(grantees.select("side", "holder").schema).alias("of_tier"))
        .withColumn(
            "profile",
            F.unhex(
                F.md5(F.concat_ws("/", F.collect_list("of_tier").over(tier_window)))
            ),
        )
        .withColumn(
            "wider",
            F.collect_list("profile").over(
                tier_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("of_tier")
    )


def _count_permissions_by_profile(grantees: DataFrame, grants: DataFrame) -> DataFrame:
    """Compute permission count deltas once per profile, relative to its higher tiers, and sum them per user."""
    profiles = materialize(_build_access_profiles(grantees))
    representatives = profiles.groupBy(*_PROFILE_KEY, "tier", "wider").agg(
        F.min("principal").alias("principal")
    )
    # This join fans out, so repartition explicitly to keep a small grants input from being coalesced into one task.
    repartitioned_grants = grants.distinct().repartition(
        get_shuffle_partitions(grants.sparkSession), *_GRANTEE_KEY, *_PERMISSION_KEY
    )
    profile_grants = representatives.join(grantees, [*_USER_KEY, "tier"]).join(
        repartitioned_grants, _GRANTEE_KEY
    )
    permissions = materialize(
        pair_sides(profile_grants, [*_PROFILE_KEY, "wider", *_PERMISSION_KEY])
    )
    higher_tier_permissions = (
        permissions.selectExpr(
            "workspace_id",
            "profile AS narrower",
            "explode(wider) AS profile",
            *_PERMISSION_KEY,
        )
        .join(permissions, [*_PROFILE_KEY, *_PERMISSION_KEY])
        .groupBy("workspace_id", F.col("narrower").alias("profile"), *_PERMISSION_KEY)
        .agg(*(F.bool_or(flag).alias(f"was_{flag}") for flag in _PRESENCE_COLUMNS))
    )
    before = [f"was_{flag}" for flag in _PRESENCE_COLUMNS]
    after = [f"was_{flag} OR {flag}" for flag in _PRESENCE_COLUMNS]
    deltas = (
        permissions.join(
            higher_tier_permissions, [*_PROFILE_KEY, *_PERMISSION_KEY], "left"
        )
        .fillna(False)
        .groupBy(*_PROFILE_KEY)
        .agg(
            *(
                (
                    _build_permission_count(name, *after)
                    - _build_permission_count(name, *before)
                ).alias(name)
                for name in _PERMISSION_COUNT_CONDITIONS
            )
        )
    )
    return (
        skew_join(profiles, deltas, _PROFILE_KEY)
        .groupBy(*_USER_KEY)
        .agg(*(F.sum(name).alias(name) for name in _PERMISSION_COUNT_CONDITIONS))
    )


def _build_permission_count(
    name: str, source_expr: str, destination_expr: str
) -> Column:
    return count_where(
        _PERMISSION_COUNT_CONDITIONS[name].format(
            source=source_expr, destination=destination_expr
        )
    )
