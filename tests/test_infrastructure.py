import json
from pathlib import Path

import pytest

from lakeferry.inventory import export_source_config, listing_health
from lakeferry.migration import replicate_containers
from lakeferry.plans import plan_destination_infra
from tests.support import make_complete_request, collect_sorted_rows

CORS = [{"allowedOrigins": ["https://app.example"], "maxAge": 60}]
NETWORK_RULES = {"defaultAction": "Deny", "ipRules": [{"value": "203.0.113.7"}]}
RECORDS = {
    ("workspace", "old"): {
        "id": "/ws/old",
        "location": "north",
        "sku": {"name": "premium"},
        "parameters": {"customVirtualNetworkId": {"value": "/networks/net"}},
    },
    ("vnet", "net"): {
        "addressSpace": {"addressPrefixes": ["10.0.0.0/16"]},
        "subnets": [
            {
                "name": "host",
                "delegations": [{"serviceName": "a"}, {"serviceName": "b"}],
                "networkSecurityGroup": {},
            }
        ],
    },
    ("storage", "lake"): {
        "isHnsEnabled": True,
        "containers": [{"name": " raw "}, {"name": "raw"}, {"name": "gold"}],
        "cors": CORS,
        "networkRuleSet": NETWORK_RULES,
    },
    ("connector", "link"): {"identity": {"principalId": "p"}},
    ("endpoint", "private"): {
        "privateLinkServiceConnections": [{"privateLinkServiceId": "/ws/old"}]
    },
    ("nsg", "failed"): "Error: made up for the test",
}


@pytest.fixture
def folder(estate):
    resources = [
        {"kind": kind, "resource_name": name, "body": body}
        for (kind, name), body in RECORDS.items()
    ]
    account = {"containers": [{"name": "gold"}]}
    resources.append(
        {
            "side": "destination",
            "kind": "storage",
            "resource_name": "newadls0",
            "body": account,
        }
    )
    requests = [
        make_complete_request(dst_cidr="10.9.0.0/16"),
        make_complete_request(workspace_id=2),
        {"workspace_id": 3},
    ]
    return estate(migration_requests=requests, cloud_resources=resources)


def test_exported_config_contains_all_sections(spark, folder, run):
    export_source_config(spark, folder, run)
    [line] = "".join(
        path.read_text() for path in Path(run.export_dir).glob("infra/config/*/*.json")
    ).splitlines()
    config = json.loads(line)
    assert list(config)[1:] == [
        "source",
        "workspace",
        "network",
        "privateEndpoint",
        "privateDns",
        "storage",
    ]
    [subnet], [account] = (
        config["network"]["subnets"],
        config["storage"]["storageAccounts"],
    )
    assert subnet == {
        "name": "host",
        "addressPrefix": None,
        "delegations": ["a", "b"],
        "hasNsg": True,
    }
    assert (account["cors"], account["networkRules"], len(account["containers"])) == (
        CORS,
        NETWORK_RULES,
        3,
    )
    assert config["storage"]["accessConnectors"][0]["identity"] == {"principalId": "p"}
    assert collect_sorted_rows(
        run.quarantine("cloud_resources").read(), "resource_name"
    ) == [("failed",)]
    assert collect_sorted_rows(
        run.quarantine("requests_without_workspace").read(), "workspace_id"
    ) == [(2,), (3,)]


def test_exported_plan_inherits_settings_and_is_overwritten_on_rerun(
    spark, folder, run
):
    initial_plan = collect_sorted_rows(plan_destination_infra(spark, folder, run))
    assert (
        collect_sorted_rows(plan_destination_infra(spark, folder, run.next()))
        == initial_plan
    )
    settings = {
        kind: json.loads(text)
        for kind, text in collect_sorted_rows(
            run.export("infra/plan").read(), "kind", "settings"
        )
    }
    assert (
        settings["workspace"]["sku"],
        settings["workspace"]["publicNetworkAccess"],
    ) == ("premium", "Enabled")
    assert settings["vnet"]["addressSpace"] == "10.9.0.0/16"
    assert settings["vnet"]["subnets"] == [
        {"name": "host", "delegation": "a", "nsg": "nsg-new"}
    ]
    assert (settings["storage"]["accessTier"], settings["storage"]["containers"]) == (
        "Hot",
        ["raw", "gold"],
    )
    assert settings["storage"]["allowedSubnetIds"] == [
        "/subscriptions/new/resourceGroups/new/virtualNetworks/vnet-new/subnets/host"
    ]
    assert settings["endpoint"]["dnsZone"] == "privatelink.workspace.example"
    assert settings["endpoint"]["dnsLink"] == "link-vnet-new"
    assert collect_sorted_rows(run.export("infra/unplanned").read()) == [
        (2, "no source workspace record"),
        (3, "missing dst_subscription, dst_group, dst_workspace"),
    ]


def test_container_replication_is_idempotent(spark, folder, run):
    def replicate_and_collect_actions(current_run):
        return collect_sorted_rows(
            replicate_containers(spark, folder, current_run), "container", "action"
        )

    assert replicate_and_collect_actions(run) == [("gold", "exists"), ("raw", "create")]
    assert replicate_and_collect_actions(run.next()) == [
        ("gold", "exists"),
        ("raw", "exists"),
    ]
    assert collect_sorted_rows(run.destination("containers").read()) == [
        (1, "newadls0", "gold"),
        (1, "newadls0", "raw"),
    ]


def test_quarantines_failed_listings_but_not_empty_listings(spark, estate, run):
    listing_health(
        spark,
        estate(
            api_listings=[
                {"kind": "jobs", "body": body} for body in ({}, [], "[1", "7")
            ]
        ),
        run,
    )
    assert collect_sorted_rows(run.quarantine("api_listings").read(), "body") == [
        ("7",),
        ("[1",),
    ]
