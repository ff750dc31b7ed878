"""Plan the cloud resources needed to recreate each workspace at the destination, in creation order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import with_parsed_document
from lakeferry.functions.text import distinct_names, all_non_empty, null_if_empty_id
from lakeferry.inventory.config import build_configs
from lakeferry.operators.joins import join_per_workspace
from lakeferry.operators.lineage import materialize
from lakeferry.plans.naming import (
    derived_name,
    new_account_name,
    new_subnet_id,
    new_vnet_id,
    new_vnet_name,
    override_or_inherit,
)
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.sources.requests import missing_parameters
from lakeferry.sources.resources import (
    LAKE_SETTINGS,
    normalise_container_names,
    get_numbered_lakes,
)

# Resources in the order in which they must be created.
CREATION_ORDER = (
    "group",
    "vnet",
    "nsg",
    "workspace",
    "storage",
    "connector",
    "endpoint",
)
DESTINATION_PARAMETERS = ("dst_subscription", "dst_group", "dst_workspace")


def plan_destination_infra(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Plan each workspace's destination resources in creation order, marking those that already exist."""
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    resources = estate.source("cloud_resources")
    configs = build_configs(estate.requests(), resources)
    lakes = get_numbered_lakes(resources, *LAKE_SETTINGS)
    return write_infra_plan(estate, configs, lakes, run).drop("settings")


def write_infra_plan(
    estate: Estate, configs: DataFrame, lakes: DataFrame, run: Run
) -> DataFrame:
    """Plan from consolidated configs and their lakes; write the export tables `infra/plan` and `infra/unplanned`.

    The plan's `settings` column holds, as JSON, all that is needed to create the resource and its parts.
    """
    requests = estate.requests().drop("secret_values")
    migrations = materialize(
        requests.filter(all_non_empty(*DESTINATION_PARAMETERS))
        .join(
            configs.withColumn(
                "has_connector", F.col("storage.hasAccessConnector")
            ).drop("storage"),
            "workspace_id",
        )
        .join(
            lakes.filter("account_index = 0").select("workspace_id", "lake_count"),
            "workspace_id",
            "left",
        )
        .withColumn(
            "location", override_or_inherit("dst_location", "workspace.location")
        )
        .withColumn(
            "needs_connector", F.expr("lake_count IS NOT NULL OR has_connector")
        )
        .drop("lake_count", "has_connector")
    )
    existing = with_parsed_document(estate.destination("cloud_resources")).filter(
        "readable"
    )
    plan = (
        _expand_required_resources(migrations, lakes)
        .join(existing, ["workspace_id", "kind", "resource_name"], "left")
        .withColumn("action", F.expr("IF(readable, 'exists', 'create')"))
        .select(
            "workspace_id",
            "step",
            "ordinal",
            "kind",
            "resource_name",
            "location",
            "action",
            "settings",
        )
    )
    unplanned = (
        requests.join(migrations, "workspace_id", "left_anti")
        .withColumn("missing", missing_parameters(*DESTINATION_PARAMETERS))
        .selectExpr(
            "workspace_id",
            "IF(size(missing) > 0, 'missing ' || array_join(missing, ', '), 'no source workspace record') AS reason",
        )
    )
    plan_table, _ = run_concurrently(
        run.spark,
        lambda: run.export("infra/plan").replace(plan),
        lambda: run.export("infra/unplanned").replace(unplanned),
    )
    return plan_table.read()


def _expand_required_resources(migrations: DataFrame, lakes: DataFrame) -> DataFrame:
    """Expand each migration request and its config into one row per required resource."""
    has_vnet_injection = F.col("network.hasVnetInjection")
    singleton_resources = F.array(
        _build_resource("group", F.col("dst_group"), subscription="dst_subscription"),
        F.when(has_vnet_injection, _build_network()),
        F.when(has_vnet_injection, _build_resource("nsg", derived_name("nsg"))),
        _build_workspace(has_vnet_injection),
        F.when(
            F.col("needs_connector"),
            _build_resource("connector", derived_name("connector")),
        ),
        F.when(
            has_vnet_injection & F.col("privateEndpoint.enabled"), _build_endpoint()
        ),
    )
    accounts = join_per_workspace(lakes, migrations, spread_by="account")
    return (
        migrations.select(
            "workspace_id",
            "location",
            F.lit(0).alias("ordinal"),
            F.explode(singleton_resources).alias("resource"),
        )
        .filter("resource IS NOT NULL")
        .union(
            accounts.select(
                "workspace_id", "location", "account_index", _build_storage_account()
            )
        )
        .select("workspace_id", "location", "ordinal", "resource.*")
    )


def _build_resource(kind: str, name: Column, /, **settings: Column | str) -> Column:
    all_settings = {"resourceGroup": "dst_group", **settings}
    settings_struct = F.named_struct(
        *(arg for key, value in all_settings.items() for arg in (F.lit(key), value))
    )
    return F.struct(
        F.lit(CREATION_ORDER.index(kind) + 1).alias("step"),
        F.lit(kind).alias("kind"),
        name.alias("resource_name"),
        F.to_json(settings_struct).alias("settings"),
    )


def _build_network() -> Column:
    def build_subnet(subnet: Column) -> Column:
        return F.struct(
            subnet["name"].alias("name"),
            subnet["addressPrefix"].alias("addressPrefix"),
            null_if_empty_id(F.get(subnet["delegations"], 0)).alias("delegation"),
            F.when(subnet["hasNsg"], derived_name("nsg")).alias("nsg"),
        )

    return _build_resource(
        "vnet",
        new_vnet_name(),
        addressSpace=override_or_inherit("dst_cidr", "network.vnetAddressSpace"),
        subnets=F.transform("network.subnets", build_subnet),
    )


def _build_workspace(has_vnet_injection: Column) -> Column:
    vnet_config = F.struct(
        new_vnet_id().alias("vnetId"), "network.hostSubnet", "network.containerSubnet"
    )
    return _build_resource(
        "workspace",
        F.col("dst_workspace"),
        sku="workspace.sku",
        publicNetworkAccess="workspace.publicNetworkAccess",
        requiredNsgRules="workspace.requiredNsgRules",
        enableNoPublicIp="workspace.enableNoPublicIp",
        network=F.when(has_vnet_injection, vnet_config),
    )


def _build_storage_account() -> Column:
    subnet_ids = F.transform(distinct_names("network.subnets.name"), new_subnet_id)
    return _build_resource(
        "storage",
        new_account_name(),
        sourceAccount="account",
        sku="sku",
        kind="account_kind",
        accessTier="access_tier",
        isHnsEnabled=F.lit(True),
        containers=normalise_container_names("containers"),
        networkDefaultAction="default_action",
        allowedSubnetIds=F.when(F.col("default_action") == "Deny", subnet_ids),
    )


def _build_endpoint() -> Column:
    return _build_resource(
        "endpoint",
        derived_name("endpoint"),
        connection=derived_name("connection"),
        vnet=new_vnet_name(),
        subnet="privateEndpoint.subnet",
        groupId="privateEndpoint.groupId",
        dnsZone="privateDns.zoneName",
        dnsLink=F.concat(F.lit("link-"), new_vnet_name()),
    )
