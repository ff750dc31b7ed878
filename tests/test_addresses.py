"""Test address range validation against Python's `ipaddress` module."""

from ipaddress import IPv4Network

from lakeferry.plans import check_address_ranges, plan_subnets
from tests.support import make_complete_request, collect_sorted_rows


def parse_network(text):
    try:
        return IPv4Network(text) if "/" in (text or "") else None
    except ValueError:
        return None


def expected_statuses(spark, folder):
    subnets = collect_sorted_rows(
        plan_subnets(spark, folder),
        "workspace_id",
        "position",
        "address_prefix",
        "address_space",
    )
    for workspace_id, position, *cidrs in subnets:
        subnet, address_space = map(parse_network, cidrs)
        other_subnets = (
            parse_network(row[2])
            for row in subnets
            if row[0] == workspace_id and row[1] != position
        )
        if subnet is None or address_space is None:
            status = "invalid" if subnet is None else "invalid_network"
        elif not subnet.subnet_of(address_space):
            status = "outside"
        else:
            status = (
                "overlapping"
                if any(other and subnet.overlaps(other) for other in other_subnets)
                else "ok"
            )
        yield workspace_id, position, status


def test_validates_every_planned_subnet(spark, input_dir):
    statuses = collect_sorted_rows(
        check_address_ranges(spark, input_dir), "workspace_id", "position", "status"
    )
    assert statuses == list(expected_statuses(spark, input_dir))


def test_handles_nested_adjacent_and_malformed_ranges(spark, estate):
    prefixes = [
        "10.0.0.0/22",
        "10.0.1.0/24",
        "10.0.3.255/32",
        "10.0.4.0/24",
        "10.0.5.0/24",
        "10.1.0.0/24",
    ]
    prefixes += [
        "10.0.6.1/24",
        "10.0.256.0/24",
        "10.0.07.0/24",
        "10.0.8.0/33",
        "10.0.9.0",
        "fd00::/8",
        "",
        None,
    ]
    overrides = {1: None, 2: "0.0.0.0/0", 3: "10.0.4.0/23", 4: "mistyped"}
    resources = {
        ("workspace", "old"): {
            "parameters": {"customVirtualNetworkId": {"value": "/n/net"}}
        },
        ("vnet", "net"): {
            "addressSpace": {"addressPrefixes": ["10.0.0.0/16", "10.1.0.0/16"]},
            "subnets": [{"addressPrefix": prefix} for prefix in prefixes],
        },
    }
    folder = estate(
        migration_requests=[
            make_complete_request(workspace_id=w, dst_cidr=cidr)
            for w, cidr in overrides.items()
        ],
        cloud_resources=[
            {"workspace_id": w, "kind": kind, "resource_name": name, "body": body}
            for w in overrides
            for (kind, name), body in resources.items()
        ],
    )
    statuses = collect_sorted_rows(
        check_address_ranges(spark, folder), "workspace_id", "position", "status"
    )
    assert statuses == list(expected_statuses(spark, folder))
    assert {row[2] for row in statuses} == {
        "ok",
        "outside",
        "overlapping",
        "invalid",
        "invalid_network",
    }
