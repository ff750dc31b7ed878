"""Plan subnets and firewall rules for the destination network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.addresses import address_range
from lakeferry.functions.text import distinct_names, all_non_empty, null_if_empty_id
from lakeferry.operators.joins import join_per_workspace
from lakeferry.plans.infrastructure import DESTINATION_PARAMETERS
from lakeferry.plans.naming import (
    derived_name,
    new_subnet_id,
    new_vnet_name,
    override_or_inherit,
)
from lakeferry.sources.estate import Estate
from lakeferry.sources.resources import get_lakes, get_requested_networks


def plan_subnets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each source subnet to the destination VNet, with its first delegation and the new security group."""
    estate = Estate(spark, input_dir)
    requests = estate.requests().filter(all_non_empty("dst_workspace"))
    return (
        get_requested_networks(requests, estate.table("cloud_resources"))
        .selectExpr("*", "posexplode(subnets) AS (position, subnet)")
        .select(
            "workspace_id",
            "position",
            new_vnet_name().alias("vnet_name"),
            override_or_inherit("dst_cidr", "address_space").alias("address_space"),
            F.expr("subnet.name AS subnet_name"),
            F.expr("subnet.addressPrefix AS address_prefix"),
            null_if_empty_id(F.get("subnet.delegations.serviceName", 0)).alias(
                "delegation"
            ),
            F.expr(
                "greatest(array_size(subnet.delegations) - 1, 0) AS dropped_delegations"
            ),
            F.when(
                F.isnotnull("subnet.networkSecurityGroup"), derived_name("nsg")
            ).alias("nsg_name"),
        )
    )


def check_address_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate planned subnet ranges before provisioning, flagging those the cloud provider would reject.

    Subnets keep their source ranges, while the VNet gets only its first range or the requested CIDR. A subnet
    can therefore fall `outside` its VNet; it may also be `invalid` or `overlapping` with another subnet.
    """
    # All subnets of a workspace come from a single network record, which bounds the window partition size.
    address_window = Window.partitionBy("workspace_id").orderBy("own.first", "position")
    max_prev_end = F.max("own.last").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (F.col("own.first") <= max_prev_end) | (
        F.lead("own.first").over(address_window) <= F.col("own.last")
    )
    status = (
        F.when(F.isnull("own"), "invalid")
        .when(F.isnull("space"), "invalid_network")
        .when(F.expr("own.first < space.first OR own.last > space.last"), "outside")
        .when(overlaps, "overlapping")
        .otherwise("ok")
    )
    return (
        plan_subnets(spark, input_dir)
        .withColumns(
            {
                "own": address_range("address_prefix"),
                "space": address_range("address_space"),
            }
        )
        .select(
            "workspace_id",
            "position",
            "subnet_name",
            "address_prefix",
            "address_space",
            status.alias("status"),
        )
    )


def expand_firewall_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate an allow rule per destination subnet for each data lake account with a default-deny firewall."""
    estate = Estate(spark, input_dir)
    resources = estate.source("cloud_resources")
    requests = estate.requests().filter(all_non_empty(*DESTINATION_PARAMETERS))
    subnets = get_requested_networks(requests, resources).select(
        "workspace_id",
        *DESTINATION_PARAMETERS,
        "dst_vnet",
        distinct_names("subnets.name").alias("subnet_names")
    )
    default_deny_accounts = (
        get_lakes(resources)
        .filter("default_action = 'Deny'")
        .select("workspace_id", "account")
    )
    return (
        join_per_workspace(default_deny_accounts, subnets, spread_by="account")
        .withColumn("subnet_name", F.explode("subnet_names"))
        .select(
            "workspace_id",
            "account",
            "subnet_name",
            new_subnet_id("subnet_name").alias("subnet_id"),
        )
    )
