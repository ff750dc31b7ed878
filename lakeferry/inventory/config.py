"""Export a consolidated JSON config per workspace, used to rebuild its infrastructure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import RAW, with_parsed_document
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.sources.resources import (
    PRIVATE_DNS_ZONE,
    document_field,
    get_lakes,
    get_networks,
    parse_records,
    get_requested_workspaces,
    with_private_endpoint,
)
from lakeferry.sources.stored import StoredTable

CONFIG_SCHEMA = """
    workspace_id bigint,
    source struct<subscription string, resourceGroup string, workspaceName string>,
    workspace struct<
        location string, sku string, publicNetworkAccess string, requiredNsgRules string,
        enableNoPublicIp boolean>,
    network struct<
        hasVnetInjection boolean, vnetName string, vnetAddressSpace string, hostSubnet string,
        containerSubnet string,
        subnets array<struct<name string, addressPrefix string, delegations array<string>, hasNsg boolean>>>,
    privateEndpoint struct<enabled boolean, subnet string, groupId string>,
    privateDns struct<zoneName string>,
    storage struct<
        hasAdlsGen2 boolean,
        storageAccounts array<struct<
            name string, sku string, kind string, accessTier string, isHnsEnabled boolean,
            containers array<string>, cors variant, networkDefaultAction string, networkRules variant>>,
        hasAccessConnector boolean,
        accessConnectors array<struct<name string, location string, identity variant>>>
"""


def export_source_config(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Export each workspace's consolidated config and return the main settings, read back from the export."""
    configs = write_configs(Estate(spark, input_dir), run or Run.start(spark))
    return configs.selectExpr(
        "workspace_id",
        "workspace.location",
        "workspace.sku",
        "workspace.publicNetworkAccess AS public_access",
        "workspace.requiredNsgRules AS nsg_rules",
        "workspace.enableNoPublicIp AS no_public_ip",
        "network.vnetName AS vnet_name",
        "network.vnetAddressSpace AS address_space",
        "array_size(network.subnets) AS subnet_count",
        "storage.storageAccounts.name AS storage_accounts",
        "storage.hasAccessConnector AS has_connector",
        "privateEndpoint.enabled AS has_endpoint",
    )


def config_table(run: Run) -> StoredTable:
    """Return the config export table, stored as JSON Lines."""
    options = {"ignoreNullFields": "false", "mode": "FAILFAST"}
    return run.export(
        "infra/config", schema=CONFIG_SCHEMA, file_format="json", options=options
    )


def write_configs(estate: Estate, run: Run) -> DataFrame:
    """Export the configs, quarantining unparseable records and requests with no matching workspace record."""
    requests = estate.requests()
    resources = estate.source("cloud_resources")
    corrupt_records = (
        with_parsed_document(resources)
        .filter("NOT readable")
        .select(*resources.columns)
    )
    configs, _ = run_concurrently(
        run.spark,
        lambda: config_table(run).replace(build_configs(requests, resources)).read(),
        lambda: run.quarantine("cloud_resources").replace(corrupt_records),
    )
    unmatched_requests = requests.join(configs, "workspace_id", "left_anti")
    run.quarantine("requests_without_workspace").replace(
        unmatched_requests.select(
            "workspace_id", "src_subscription", "src_group", "src_workspace"
        )
    )
    return configs


def build_configs(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Build one `CONFIG_SCHEMA` row for each request whose workspace exists in the source `resources`."""
    joined = (
        with_private_endpoint(get_requested_workspaces(requests, resources), resources)
        .join(get_networks(resources), ["workspace_id", "vnet_name"], "left")
        .join(_collect_accounts(resources), "workspace_id", "left")
        .join(_collect_connectors(resources), "workspace_id", "left")
    )
    return joined.selectExpr(
        "workspace_id",
        """struct(src_subscription AS subscription, src_group AS resourceGroup,
                  src_workspace AS workspaceName) AS source""",
        """struct(location, sku, public_access AS publicNetworkAccess, nsg_rules AS requiredNsgRules,
                  no_public_ip AS enableNoPublicIp) AS workspace""",
        """struct(vnet_name IS NOT NULL AS hasVnetInjection, vnet_name AS vnetName,
                  address_space AS vnetAddressSpace, host_subnet AS hostSubnet,
                  container_subnet AS containerSubnet,
                  transform(coalesce(subnets, array()), s -> struct(
                      s.name AS name, s.addressPrefix AS addressPrefix,
                      coalesce(s.delegations.serviceName, array()) AS delegations,
                      s.networkSecurityGroup IS NOT NULL AS hasNsg)) AS subnets) AS network""",
        "struct(endpoints > 0 AS enabled, endpoint_subnet AS subnet, endpoint_group AS groupId) AS privateEndpoint",
        f"struct('{PRIVATE_DNS_ZONE}' AS zoneName) AS privateDns",
        """struct(has_accounts IS TRUE AS hasAdlsGen2, coalesce(accounts, array()) AS storageAccounts,
                  has_connectors IS TRUE AS hasAccessConnector,
                  coalesce(connectors, array()) AS accessConnectors) AS storage""",
    )


def configured_storage_accounts(configs: DataFrame) -> DataFrame:
    """Explode the configs' storage accounts into rows matching `get_numbered_lakes` output for `LAKE_SETTINGS`."""
    account_arrays = configs.selectExpr(
        "workspace_id",
        "storage.storageAccounts AS accounts",
        "size(accounts) AS lake_count",
    )
    return account_arrays.selectExpr(
        "workspace_id", "lake_count", "posexplode(accounts) AS (account_index, lake)"
    ).selectExpr(
        "workspace_id",
        "lake.name AS account",
        "account_index",
        "lake.sku",
        "lake.kind AS account_kind",
        "lake.accessTier AS access_tier",
        "lake.networkDefaultAction AS default_action",
        "lake.containers",
        "lake_count",
    )


def _collect_accounts(resources: DataFrame) -> DataFrame:
    """Collect each workspace's data lake accounts into a sorted array.

    Semi-structured fields remain JSON strings until after the sort because VARIANT is not orderable.
    """
    accounts_expr = """transform(
        sort_array(collect_list(struct(
            account, sku, account_kind, access_tier, containers, cors_json, default_action, network_rules_json))),
        a -> struct(
            a.account AS name, a.sku AS sku, a.account_kind AS kind, a.access_tier AS accessTier,
            true AS isHnsEnabled, a.containers AS containers, parse_json(coalesce(a.cors_json, '[]')) AS cors,
            a.default_action AS networkDefaultAction,
            parse_json(coalesce(a.network_rules_json, '{}')) AS networkRules))"""
    accounts = get_lakes(resources)
    return accounts.groupBy("workspace_id").agg(
        F.expr(f"{accounts_expr} AS accounts"), F.expr("true AS has_accounts")
    )


def _collect_connectors(resources: DataFrame) -> DataFrame:
    connectors_expr = """transform(
        sort_array(collect_list(struct(name, location, identity))),
        c -> struct(c.name AS name, c.location AS location, parse_json(c.identity) AS identity))"""
    connectors = parse_records(
        resources,
        "connector",
        name=F.col("resource_name"),
        location=document_field("location"),
        identity=F.to_json(document_field("identity", RAW)),
    )
    return connectors.groupBy("workspace_id").agg(
        F.expr(f"{connectors_expr} AS connectors"), F.expr("true AS has_connectors")
    )
