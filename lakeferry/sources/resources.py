"""Cloud resource records, flattened by kind. A record that is not a JSON object is left out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.documents import (
    DOCUMENT,
    BOOLEAN,
    ARRAY_LENGTH,
    RAW,
    TEXT,
    JsonSchema,
    with_parsed_document,
)
from lakeferry.functions.paths import last_segment
from lakeferry.functions.text import distinct_names, null_if_empty, null_if_empty_id
from lakeferry.operators.numbering import number_rows

# Cloud provider defaults for settings missing from a record.
DEFAULT_PUBLIC_ACCESS = "Enabled"
DEFAULT_NSG_RULES = "AllRules"
DEFAULT_ACCESS_TIER = "Hot"
DEFAULT_NETWORK_ACTION = "Allow"
DEFAULT_ENDPOINT_GROUP = "ui_api"
# The DNS zone in which workspace private endpoints are registered.
PRIVATE_DNS_ZONE = "privatelink.workspace.example"
# Settings that a destination account inherits from the data lake account it replaces.
LAKE_SETTINGS = ("sku", "account_kind", "access_tier", "default_action", "containers")

_SUBNET_SHAPE = {
    "name": TEXT,
    "addressPrefix": TEXT,
    "delegations": [{"serviceName": TEXT}],
    "networkSecurityGroup": {"id": TEXT},
}
_WORKSPACE_PARAMETER_BY_SIDE = {
    "source": "src_workspace",
    "destination": "dst_workspace",
}


def document_field(
    path: str, schema: JsonSchema = TEXT, default: str | None = None
) -> Column:
    """Extract a field from the record's `document`, with an optional default for nulls."""
    value = DOCUMENT.read(f"$.{path}", schema)
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_records(resources: DataFrame, kind: str, /, **columns: Column) -> DataFrame:
    """Parse the valid records of one kind, selecting `workspace_id` and the given columns."""
    valid_records = with_parsed_document(
        resources.filter(F.col("kind") == kind)
    ).filter("readable")
    return valid_records.select(
        "workspace_id", *(column.alias(name) for name, column in columns.items())
    )


def get_requested_workspaces(
    requests: DataFrame, resources: DataFrame, side: str = "source"
) -> DataFrame:
    """Inner-join requests with the settings of the workspace they reference on the given side."""
    workspace_column = _WORKSPACE_PARAMETER_BY_SIDE[side]
    workspaces = parse_records(
        resources.filter(F.col("side") == side),
        "workspace",
        **{workspace_column: F.col("resource_name")},
        resource_id=document_field("id"),
        location=document_field("location"),
        sku=document_field("sku.name"),
        public_access=document_field(
            "publicNetworkAccess", default=DEFAULT_PUBLIC_ACCESS
        ),
        nsg_rules=document_field("requiredNsgRules", default=DEFAULT_NSG_RULES),
        no_public_ip=document_field("parameters.enableNoPublicIp.value", BOOLEAN),
        vnet_name=last_segment(
            null_if_empty_id(document_field("parameters.customVirtualNetworkId.value"))
        ),
        host_subnet=document_field("parameters.customPublicSubnetName.value"),
        container_subnet=document_field("parameters.customPrivateSubnetName.value"),
    )
    return requests.join(workspaces, ["workspace_id", workspace_column])


def get_networks(resources: DataFrame) -> DataFrame:
    """Parse one side's virtual networks into `vnet_name`, the first `address_space`, and `subnets`."""
    return parse_records(
        resources,
        "vnet",
        vnet_name=F.col("resource_name"),
        address_space=document_field("addressSpace.addressPrefixes[0]"),
        subnets=F.coalesce(document_field("subnets", [_SUBNET_SHAPE]), F.array()),
    )


def get_requested_networks(
    requests: DataFrame, resources: DataFrame, side: str = "source"
) -> DataFrame:
    """Inner-join requests with their workspace and its virtual network on the given side."""
    networks = get_networks(resources.filter(F.col("side") == side))
    return get_requested_workspaces(requests, resources, side).join(
        networks, ["workspace_id", "vnet_name"]
    )


def get_storage_accounts(resources: DataFrame) -> DataFrame:
    """Parse one side's storage accounts; `is_lake` flags those with a hierarchical namespace."""
    return parse_records(
        resources,
        "storage",
        account=F.col("resource_name"),
        resource_id=document_field("id"),
        is_lake=document_field("isHnsEnabled", BOOLEAN),
        sku=document_field("sku.name"),
        account_kind=document_field("kind"),
        access_tier=document_field("accessTier", default=DEFAULT_ACCESS_TIER),
        default_action=document_field(
            "networkRuleSet.defaultAction", default=DEFAULT_NETWORK_ACTION
        ),
        containers=F.coalesce(
            F.array_compact(document_field("containers", [{"name": TEXT}])["name"]),
            F.array(),
        ),
        cors_rules=document_field("cors", ARRAY_LENGTH),
        ip_rules=document_field("networkRuleSet.ipRules", ARRAY_LENGTH),
        cors_json=F.to_json(document_field("cors", RAW)),
        network_rules_json=F.to_json(document_field("networkRuleSet", RAW)),
    )


def normalise_container_names(containers: Column | str) -> Column:
    """Trim and deduplicate an array of raw container names."""
    return distinct_names(F.transform(containers, lambda name: F.trim(name)))


def get_lakes(resources: DataFrame) -> DataFrame:
    """Return one side's data lake accounts, the only storage accounts that are migrated."""
    return get_storage_accounts(resources).filter("is_lake").drop("is_lake")


def get_numbered_lakes(resources: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from `get_lakes`, adding `account_index` (ordered by name) and `lake_count` per workspace."""
    lakes = get_lakes(resources).select("workspace_id", "account", *columns)
    return number_rows(lakes, ["workspace_id"], ["account"]).selectExpr(
        "workspace_id",
        "account",
        "int(row_index) AS account_index",
        *columns,
        "group_rows AS lake_count",
    )


def with_private_endpoint(workspaces: DataFrame, resources: DataFrame) -> DataFrame:
    """Add the private endpoint whose first connection targets the workspace, taking the last by name if several match.

    Adds `endpoints` (the number of matches), `endpoint_name`, `endpoint_subnet` and
    `endpoint_group`.
    """
    selected_endpoints = (
        parse_records(
            resources,
            "endpoint",
            resource_id=document_field(
                "privateLinkServiceConnections[0].privateLinkServiceId"
            ),
            name=F.col("resource_name"),
            subnet=last_segment(document_field("subnet.id")),
            group_id=null_if_empty(
                document_field("privateLinkServiceConnections[0].groupIds[0]")
            ),
        )
        .groupBy("workspace_id", "resource_id")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("max(struct(name, subnet, group_id)) AS winner"),
        )
    )
    return workspaces.join(
        selected_endpoints, ["workspace_id", "resource_id"], "left"
    ).selectExpr(
        *workspaces.columns,
        "coalesce(matches, 0) AS endpoints",
        "winner.name AS endpoint_name",
        "winner.subnet AS endpoint_subnet",
        f"coalesce(winner.group_id, '{DEFAULT_ENDPOINT_GROUP}') AS endpoint_group",
    )
