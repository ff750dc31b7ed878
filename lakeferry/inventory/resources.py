"""Flattened views of the source storage accounts, private endpoints and network security groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.documents import ARRAY_LENGTH
from lakeferry.functions.paths import last_segment
from lakeferry.sources.estate import Estate
from lakeferry.sources.resources import (
    LAKE_SETTINGS,
    PRIVATE_DNS_ZONE,
    document_field,
    get_networks,
    get_numbered_lakes,
    parse_records,
    get_requested_workspaces,
    with_private_endpoint,
)


def export_storage_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the source data lake accounts, numbered in name order, with defaults applied and rule counts."""
    resources = Estate(spark, input_dir).source("cloud_resources")
    return get_numbered_lakes(resources, *LAKE_SETTINGS, "cors_rules", "ip_rules").drop(
        "lake_count"
    )


def export_private_endpoints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each workspace's private endpoint and DNS zone, and count the extra endpoints that are not migrated."""
    estate = Estate(spark, input_dir)
    resources = estate.source("cloud_resources")
    zones = parse_records(
        resources.filter(F.col("resource_name") == PRIVATE_DNS_ZONE),
        "dns_zone",
        has_zone=F.lit(True),
    )
    return (
        with_private_endpoint(
            get_requested_workspaces(estate.requests(), resources), resources
        )
        .join(zones, "workspace_id", "left")
        .selectExpr(
            "workspace_id",
            "endpoints > 0 AS enabled",
            "endpoint_name",
            "endpoint_subnet AS subnet",
            "endpoint_group AS group_id",
            "int(greatest(endpoints - 1, 0)) AS dropped_endpoints",
            "endpoints > 0 AND has_zone IS NOT NULL AS has_dns_zone",
        )
    )


def list_security_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """List and number the security groups referenced by each source network, with their rule counts."""
    resources = Estate(spark, input_dir).source("cloud_resources")
    security_groups = parse_records(
        resources,
        "nsg",
        nsg_name=F.col("resource_name"),
        rule_count=document_field("securityRules", ARRAY_LENGTH),
    )
    # A network's NSG ids all come from a single record, which bounds the window partition size.
    network_window = Window.partitionBy("workspace_id", "vnet_name").orderBy("nsg_id")
    return (
        get_networks(resources)
        .selectExpr(
            "workspace_id",
            "vnet_name",
            "explode(subnets.networkSecurityGroup.id) AS nsg_id",
        )
        .filter("nsg_id != ''")
        .groupBy("workspace_id", "vnet_name", "nsg_id")
        .agg(F.expr("int(count(*)) AS subnets"))
        .withColumns(
            {
                "nsg_index": F.row_number().over(network_window) - 1,
                "nsg_name": last_segment("nsg_id"),
            }
        )
        .join(security_groups, ["workspace_id", "nsg_name"], "left")
        .select(
            "workspace_id",
            "vnet_name",
            "nsg_id",
            "nsg_index",
            "nsg_name",
            "subnets",
            "rule_count",
        )
    )
