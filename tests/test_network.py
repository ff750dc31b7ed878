"""Test IP access list and security rule migration against Python reference implementations."""

import json
import random
import re
from collections import defaultdict
from ipaddress import IPv4Address, IPv4Network, collapse_addresses

import pytest

from lakeferry import migration
from lakeferry.migration import migrate_ip_access_lists, migrate_security_rules
from lakeferry.migration.outcome import MigratedEstate
from tests.support import (
    make_complete_request,
    sort_rows,
    parse_json_object,
    read_input,
    collect_sorted_rows,
)


def parse_network(entry):
    try:
        return (
            None
            if re.search(r"/0\d|/.*\.", entry)
            else IPv4Network(entry.strip(" "), strict=False)
        )
    except ValueError:
        return None


def expected_entries(folder):
    access_lists, active_networks = {}, defaultdict(list)
    for row in read_input(folder, "ip_access_lists"):
        key = row["workspace_id"], row["list_type"], row["label"]
        access_lists[row["side"], key] = entries = set(row["address_ranges"] or ()) - {
            None
        }
        if row["side"] == "destination" and row["enabled"] is not False:
            active_networks[key[:2]] += filter(None, map(parse_network, entries))
    active_networks = {
        key: list(collapse_addresses(networks))
        for key, networks in active_networks.items()
    }
    for key, entry in (
        (key, entry)
        for (side, key), entries in access_lists.items()
        if side == "source"
        for entry in entries
    ):
        if (network := parse_network(entry)) is None:
            yield *key, entry, None, "invalid", None
            continue
        dst_entries = access_lists.get(("destination", key))
        action = (
            "create"
            if dst_entries is None
            else (
                "exists"
                if entry in dst_entries or network in map(parse_network, dst_entries)
                else "add"
            )
        )
        overlap_sizes = (
            min(network.num_addresses, other.num_addresses)
            for other in active_networks.get(key[:2], ())
            if other.overlaps(network)
        )
        yield *key, entry, str(network), action, network.num_addresses - sum(
            overlap_sizes
        )


@pytest.mark.parametrize("kind", ["sample", "empty", "dense"])
def test_missing_address_counts_match_brute_force(spark, request, estate, kind):
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " 10.0.0.1 ",
        "10.0.0.01",
        "10.0.0.0/08",
        "10.0.0.0/33",
        "::1",
        "1.2.3.4\n",
    ]

    def generate_entries():
        cidrs = [
            f"10.0.0.{rng.randrange(64)}/{rng.randint(27, 32)}"
            for _ in range(rng.randrange(7))
        ]
        return (
            cidrs + rng.sample([*edge_cases, "0.0.0.0/0", "255.255.255.255"], 1)
            if cidrs
            else None
        )

    rows = [
        {
            "workspace_id": w,
            "side": side,
            "list_type": list_type,
            "label": label,
            "address_ranges": generate_entries(),
        }
        | {"enabled": rng.choice([True, None, False])}
        for w in range(8)
        for side in ("source", "destination")
        for list_type in ("ALLOW", "BLOCK")
        for label in rng.sample("abc", 2)
    ]
    folder = (
        estate(ip_access_lists=rows + rows[::3])
        if kind == "dense"
        else request.getfixturevalue(f"{kind}_dir")
    )
    assert collect_sorted_rows(migrate_ip_access_lists(spark, folder)) == sort_rows(
        expected_entries(folder)
    )


def test_nested_and_adjacent_cidrs_of_any_size_match_brute_force(spark, estate):
    rng = random.Random(2)

    def generate_cidr(min_prefix_length):
        address = ".".join(rng.choice(["0", "1", "128", "255"]) for _ in range(4))
        return f"{address}/{rng.choice([15, 16, 17, rng.randint(min_prefix_length, 32), rng.randint(min_prefix_length, 32)])}"

    rows = [
        {"workspace_id": w, "side": side, "list_type": "ALLOW", "label": label}
        | {"address_ranges": [generate_cidr(min_prefix_length) for _ in range(count)]}
        for w in range(24)
        for side, min_prefix_length, count in (("source", 0, 40), ("destination", w, 6))
        for label in "ab"
    ]
    folder = estate(ip_access_lists=rows)
    assert collect_sorted_rows(migrate_ip_access_lists(spark, folder)) == sort_rows(
        expected_entries(folder)
    )


def test_address_is_not_shuffled_once_per_supernet(spark, estate, shuffles_of):
    rng = random.Random(3)
    addresses = [str(IPv4Address(rng.getrandbits(32))) for _ in range(1000)]
    entries_by_side = {"source": addresses[:500], "destination": addresses[500:]}
    rows = [
        {"side": side, "list_type": "ALLOW", "label": "a", "address_ranges": entries}
        for side, entries in entries_by_side.items()
    ]
    shuffle_records = shuffles_of(migration.network, "shuffleRecordsWritten")
    assert (
        collect_sorted_rows(
            migrate_ip_access_lists(spark, estate(ip_access_lists=rows)),
            "lacking_addresses",
        )
        == [(1,)] * 500
    )
    assert len(addresses) <= sum(shuffle_records) < 12 * len(addresses)


def test_label_is_shuffled_only_once_per_entry(spark, estate, shuffles_of):
    label = "a" * 4000
    addresses = [str(IPv4Address(number)) for number in range(300)]
    entries_by_side = {"source": addresses[:200], "destination": addresses[100:]}
    rows = [
        {"side": side, "list_type": "ALLOW", "label": label, "address_ranges": entries}
        for side, entries in entries_by_side.items()
    ]
    shuffle_bytes = shuffles_of(migration.network, "dataSize")
    actions_df = migrate_ip_access_lists(spark, estate(ip_access_lists=rows))
    assert (
        collect_sorted_rows(actions_df, "action", "lacking_addresses")
        == [("add", 1)] * 100 + [("exists", 0)] * 100
    )
    assert (
        len(label)
        < sum(shuffle_bytes)
        < 1.5 * len(label) * len(entries_by_side["source"])
    )


def test_entry_lookup_handles_any_position_and_list_length(spark, estate):
    rng = random.Random(4)

    def generate_entries(side, length):
        if side == "source":
            return [
                f"{IPv4Address(number)}{suffix}"
                for number in range(2 * length + 1)
                for suffix in ("", "/32")
            ]
        dst_entries = [str(IPv4Address(2 * number + 1)) for number in range(length)] + [
            None,
            "nonsense",
        ]
        return rng.sample(dst_entries, len(dst_entries))

    rows = [
        {
            "side": side,
            "list_type": "ALLOW",
            "label": str(length),
            "address_ranges": generate_entries(side, length),
        }
        for length in (*range(10), 63, 64, 65)
        for side in ("source", "destination")
    ]
    folder = estate(ip_access_lists=rows)
    assert collect_sorted_rows(migrate_ip_access_lists(spark, folder)) == sort_rows(
        expected_entries(folder)
    )


def test_access_lists_with_null_labels_do_not_match(spark, estate):
    unlabeled_list = {
        "list_type": "ALLOW",
        "label": None,
        "address_ranges": ["10.0.0.1"],
    }
    folder = estate(
        ip_access_lists=[
            unlabeled_list | {"side": side} for side in ("source", "destination")
        ]
    )
    assert collect_sorted_rows(
        migrate_ip_access_lists(spark, folder), "action", "lacking_addresses"
    ) == [("create", 0)]


def test_access_list_merge_is_idempotent_and_preserves_destination_entries(
    spark, estate, run
):
    access_lists = [
        ("source", "both", True, ["1.1.1.1", "2.2.2.9/24", "2.2.2.0/24", "nonsense"]),
        ("source", "empty", False, None),
        ("destination", "both", None, ["1.1.1.1/32", "theirs"]),
        ("destination", "own", True, []),
    ]
    columns = ("side", "label", "enabled", "address_ranges")
    folder = estate(
        ip_access_lists=[
            dict(zip(columns, row), list_type="ALLOW") for row in access_lists
        ]
    )
    migrate_ip_access_lists(spark, folder, run)
    assert set(
        collect_sorted_rows(
            migrate_ip_access_lists(spark, folder, run.next()), "action"
        )
    ) == {("exists",), ("invalid",)}
    assert collect_sorted_rows(
        MigratedEstate(folder, run).destination("ip_access_lists"), *columns[1:]
    ) == [
        ("both", None, ["1.1.1.1/32", "theirs", "2.2.2.0/24"]),
        ("empty", False, []),
        ("own", True, []),
    ]
    assert collect_sorted_rows(
        run.quarantine("ip_access_lists").read(), "label", "entry"
    ) == [("both", "nonsense")]
    assert run.export("network/ip_access_lists", file_format="json").read().count() == 2


def test_security_rule_merge_is_ordered_and_idempotent(spark, estate, run):
    existing_rule = {"name": "own", "priority": 1, "direction": "In"}
    web_rule = {"name": "web", "priority": 2, "weight": 1.0}
    rules_a = [
        web_rule,
        dict(reversed(existing_rule.items())),
        {"name": "x", "priority": "3"},
        None,
        {"name": "y", "priority": 1},
    ]
    rules_b = [
        web_rule,
        {"name": "z", "priority": 2},
        {"name": "z", "priority": 4},
        {"name": "x", "priority": 3},
    ]
    subnets = [
        {"networkSecurityGroup": {"id": f"/groups/{name}"}}
        for name in ("b", "a", "b", "lost")
    ]
    resources = [
        (
            "source",
            "workspace",
            "old",
            {"parameters": {"customVirtualNetworkId": {"value": "/nets/net"}}},
        ),
        ("source", "vnet", "net", {"subnets": [*subnets, {}]}),
        *(
            ("source", "nsg", name, {"securityRules": rules})
            for name, rules in [("a", rules_a), ("b", rules_b), ("c", rules_a)]
        ),
        ("destination", "nsg", "nsg-new", {"securityRules": [existing_rule]}),
    ]
    folder = estate(
        migration_requests=[make_complete_request()],
        cloud_resources=[
            dict(zip(("side", "kind", "resource_name", "body"), row))
            for row in resources
        ],
    )
    actions = (
        "create duplicate invalid invalid create duplicate conflict conflict create"
    )
    for current_run, expected in [
        (run, actions),
        (run.next(), actions.replace("create", "duplicate")),
    ]:
        assert [
            row[-1]
            for row in collect_sorted_rows(
                migrate_security_rules(spark, folder, current_run)
            )
        ] == expected.split()
        expected_rules = [
            json.dumps(rule, sort_keys=True, separators=",:")
            for rule in (existing_rule, web_rule, rules_a[4], rules_b[3])
        ]
        assert collect_sorted_rows(run.destination("security_rules").read()) == [
            (1, "nsg-new", rule) for rule in sorted(expected_rules)
        ]
    assert run.export("network/rules_to_review").read().count() == 4


def test_security_rules_match_brute_force(spark, input_dir):
    def get_field(value, path, expected_type):
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) is expected_type else None

    resources = {
        tuple(row.values())[:4]: parse_json_object(row["body"])
        for row in read_input(input_dir, "cloud_resources")
    }
    expected = []
    for request in filter(
        lambda request: request["dst_workspace"],
        read_input(input_dir, "migration_requests"),
    ):
        workspace_id = request["workspace_id"]
        dst_nsg = f"nsg-{request['dst_workspace']}"
        src_workspace = resources.get(
            (workspace_id, "source", "workspace", request["src_workspace"])
        )
        vnet_id = get_field(
            src_workspace, "parameters.customVirtualNetworkId.value", str
        )
        vnet = vnet_id not in (None, "", "null") and resources.get(
            (workspace_id, "source", "vnet", vnet_id.split("/")[-1])
        )
        nsg_ids = {
            get_field(subnet, "networkSecurityGroup.id", str)
            for subnet in get_field(vnet, "subnets", list) or ()
        } - {None}
        seen_rules = list(
            get_field(
                resources.get((workspace_id, "destination", "nsg", dst_nsg)),
                "securityRules",
                list,
            )
            or ()
        )
        for src_nsg in sorted({nsg_id.split("/")[-1] for nsg_id in nsg_ids}):
            for position, rule in enumerate(
                get_field(
                    resources.get((workspace_id, "source", "nsg", src_nsg)),
                    "securityRules",
                    list,
                )
                or ()
            ):
                conflict_keys = [
                    (
                        get_field(r, "name", str),
                        (get_field(r, "priority", int), get_field(r, "direction", str)),
                    )
                    for r in [rule, *seen_rules]
                ]
                (name, priority_key), *seen_keys = conflict_keys
                has_conflict = any(
                    name == seen_key[0] or priority_key == seen_key[1]
                    for seen_key in seen_keys
                )
                action = (
                    "duplicate"
                    if rule in seen_rules
                    else "conflict" if has_conflict else "create"
                )
                action = "invalid" if None in (name, priority_key[0]) else action
                seen_rules += [rule] * (action != "invalid")
                expected.append(
                    (
                        workspace_id,
                        src_nsg,
                        position,
                        name,
                        priority_key[0],
                        dst_nsg,
                        action,
                    )
                )
    assert collect_sorted_rows(migrate_security_rules(spark, input_dir)) == sort_rows(
        expected
    )
