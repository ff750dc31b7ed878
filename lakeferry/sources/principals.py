"""Users, service accounts, groups and their grants. Names are always compared in lower case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Privileges treated as read-only.
READ_PRIVILEGES = ("SELECT", "USE CATALOG", "USE SCHEMA", "EXECUTE")


def is_write_grant() -> Column:
    """Check whether a grant gives a principal more than read-only access."""
    return F.isnotnull("principal") & ~F.col("privilege").isin(*READ_PRIVILEGES)


def lowercase_principals(rows: DataFrame) -> DataFrame:
    return rows.withColumn("principal", F.lower("principal"))


def get_memberships(identities: DataFrame) -> DataFrame:
    """Return the distinct direct memberships (`group_name`, `member`) per workspace and side."""
    return (
        identities.filter("kind = 'group'")
        .selectExpr(
            "workspace_id",
            "side",
            "lower(principal) AS group_name",
            "explode(members) AS member",
        )
        .filter("member IS NOT NULL")
        .withColumn("member", F.lower("member"))
        .distinct()
    )
