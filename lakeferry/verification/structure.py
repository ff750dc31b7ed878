"""Verify that recreated networks, storage accounts and table schemas match the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import matched_condition_names
from lakeferry.operators.compare import (
    SIDES,
    label_by_presence,
    differs,
    pair_sides,
    union_sides,
)
from lakeferry.plans.accounts import rename_lakes
from lakeferry.sources.estate import Estate
from lakeferry.sources.resources import (
    LAKE_SETTINGS,
    normalise_container_names,
    get_requested_networks,
    get_storage_accounts,
)


def reconcile_network(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verify subnet by subnet that the destination network matches the source network."""
    estate = Estate(spark, input_dir)
    networks = (
        get_requested_networks(estate.requests(), estate.table("cloud_resources"), side)
        for side in SIDES
    )
    compare_columns = ["prefix", "delegations", "nsg"]
    subnets = (
        union_sides(*networks)
        .selectExpr("workspace_id", "side", "posexplode(subnets) AS (position, subnet)")
        .filter("subnet.name != ''")
        .selectExpr(
            "*",
            "subnet.name AS subnet_name",
            "subnet.addressPrefix AS prefix",
            "sort_array(array_distinct(array_compact(nvl(subnet.delegations.serviceName, array())))) AS delegations",
            "subnet.networkSecurityGroup IS NOT NULL AS nsg",
        )
    )
    status = (
        label_by_presence("missing", "extra")
        .when(F.size("differences") > 0, "different")
        .otherwise("same")
    )
    return (
        pair_sides(
            subnets,
            ["workspace_id", "subnet_name"],
            compare_columns,
            newest="-position",
        )
        .withColumn(
            "differences",
            matched_condition_names({name: differs(name) for name in compare_columns}),
        )
        .select("workspace_id", "subnet_name", status.alias("status"), "differences")
    )


def reconcile_storage_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verify that each source data lake has a renamed destination account with the inherited settings.

    Only missing containers count as a difference; extra destination containers are allowed.
    """
    estate = Estate(spark, input_dir)
    destination_accounts = get_storage_accounts(
        estate.destination("cloud_resources")
    ).select(
        "workspace_id",
        F.col("account").alias("new_name"),
        F.struct("is_lake", *LAKE_SETTINGS).alias("copy"),
    )
    mismatch_conditions = {
        name: ~F.col(name).eqNullSafe(F.col("copy")[name]) for name in LAKE_SETTINGS
    }
    mismatch_conditions["containers"] = (
        F.size(
            F.array_except(
                normalise_container_names("containers"),
                normalise_container_names("copy.containers"),
            )
        )
        > 0
    )
    mismatch_conditions["namespace"] = F.expr("copy.is_lake IS NOT TRUE")
    return (
        rename_lakes(estate, *LAKE_SETTINGS)
        .join(destination_accounts, ["workspace_id", "new_name"], "left")
        .withColumn(
            "differences",
            F.nvl2("copy", matched_condition_names(mismatch_conditions), F.array()),
        )
        .selectExpr(
            "workspace_id",
            "account",
            "new_name AS new_account",
            """CASE WHEN copy IS NULL THEN 'missing' WHEN size(differences) > 0 THEN 'different'
                    ELSE 'same' END AS status""",
            "differences",
        )
    )


def reconcile_table_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """List column-level schema differences between source and destination tables, ignoring case.

    Full column lists are compared first, so only mismatched schemas are exploded.
    """
    table_key = ["workspace_id", "full_name"]
    tables_with_schema = (
        Estate(spark, input_dir)
        .table("catalog_objects")
        .filter("object_type IN ('MANAGED', 'EXTERNAL') AND column_list IS NOT NULL")
    )
    unpivot_expr = "stack(2, 'source', source_column_list, 'destination', destination_column_list) AS (side, list)"
    columns = (
        pair_sides(tables_with_schema, table_key, ["column_list"], unique=True)
        .filter(differs("column_list"))
        .selectExpr(*table_key, unpivot_expr)
        .selectExpr(*table_key, "side", "posexplode(list) AS (position, entry)")
        .filter("entry.col_name IS NOT NULL")
        .selectExpr(
            "*",
            "lower(entry.col_name) AS column_name",
            "lower(entry.col_type) AS type",
            "entry.is_nullable",
        )
    )
    change_type = (
        label_by_presence("missing", "extra")
        .when(differs("type"), "type")
        .when(differs("is_nullable"), "nullability")
        .when(differs("position"), "position")
    )
    return (
        pair_sides(
            columns,
            [*table_key, "column_name"],
            ["type", "is_nullable", "position"],
            newest="-position",
        )
        .select(
            *table_key,
            "column_name",
            change_type.alias("change"),
            "source_type",
            "destination_type",
            "source_position",
            "destination_position",
        )
        .filter("change IS NOT NULL")
    )
