"""Replicate identities and grants, preserving those that exist only at the destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.compare import label_by_presence, pair_sides
from lakeferry.operators.joins import skew_join
from lakeferry.run import Run
from lakeferry.sources.estate import Estate
from lakeferry.sources.principals import lowercase_principals

FACT_KEY = ["workspace_id", "fact", "kind", "principal", "member"]
GRANT_KEY = ["workspace_id", "principal", "privilege", "object_type", "full_name"]


def sync_identities(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Create the users, service accounts, groups and memberships missing from the destination.

    Writes the decisions to the export table `access/identities` and the resulting state to the destination
    table `identities`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    identities = lowercase_principals(estate.table("workspace_identities"))
    memberships = (
        identities.filter("kind = 'group'")
        .withColumn("member", F.explode(F.array_compact("members")))
        .withColumns({"fact": F.lit("membership"), "member": F.lower("member")})
    )
    facts = identities.withColumns(
        {"fact": F.lit("identity"), "member": F.lit("")}
    ).unionByName(memberships)
    destination = run.destination("identities")
    decisions = pair_sides(facts, FACT_KEY, stored=destination.before()).select(
        *FACT_KEY,
        label_by_presence("create", "extra").otherwise("exists").alias("action"),
    )
    decisions = run.export("access/identities").replace(decisions).read()
    destination.add_missing(decisions.select(*FACT_KEY))
    return decisions


def replicate_grants(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Apply source grants missing from the destination, provided their principal and object exist there.

    Principals and objects created by earlier steps count as existing. Writes the decisions and statements to the
    export table `access/grants` and the resulting state to the destination table `grants`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    migrated = MigratedEstate(input_dir, run)
    principals = lowercase_principals(migrated.destination("workspace_identities"))
    principals = principals.selectExpr(
        "workspace_id", "principal", "true AS has_principal"
    ).distinct()
    objects = migrated.destination("catalog_objects").selectExpr(
        "workspace_id", "full_name", "true AS has_object"
    )
    destination = run.destination("grants")
    grantee = F.replace("principal", F.lit("`"), F.lit("``"))
    statement = F.format_string(
        "GRANT %s ON %s %s TO `%s`", "privilege", "object_type", "full_name", grantee
    )
    decisions = (
        pair_sides(
            lowercase_principals(estate.table("access_grants")),
            GRANT_KEY,
            stored=destination.before(),
        )
        .transform(skew_join, principals, ["workspace_id", "principal"], "left")
        .join(objects, ["workspace_id", "full_name"], "left")
        .selectExpr(
            *GRANT_KEY,
            """CASE WHEN NOT in_source THEN 'extra' WHEN in_destination THEN 'same'
                    WHEN has_principal IS NULL THEN 'no_principal' WHEN has_object IS NULL THEN 'no_object'
                    ELSE 'grant' END AS action""",
        )
        .withColumn("statement", F.when(F.col("action") == "grant", statement))
    )
    decisions = run.export("access/grants").replace(decisions).read()
    destination.add_missing(
        decisions.filter("action IN ('same', 'extra', 'grant')").select(*GRANT_KEY)
    )
    return decisions
