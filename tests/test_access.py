import random

import pytest

from lakeferry.expected import load_expected_sql
from lakeferry.migration import replicate_grants, revoke_source_writes, sync_identities
from lakeferry.verification import effective_access_drift
from tests.support import NOON, assert_matches_sql, collect_sorted_rows


def test_identity_sync_is_idempotent_and_keeps_extra_identities(spark, odd_dir, run):
    first_rows = collect_sorted_rows(sync_identities(spark, odd_dir, run))
    assert {"create", "exists", "extra"} == {row[-1] for row in first_rows}
    second_rows = collect_sorted_rows(
        sync_identities(spark, odd_dir, run.next("second"))
    )
    assert run.next("second").destination("identities").written().isEmpty()
    assert second_rows == [
        (*row[:-1], row[-1].replace("create", "exists")) for row in first_rows
    ]
    assert collect_sorted_rows(run.destination("identities").read()) == [
        row[:-1] for row in first_rows
    ]


def test_grant_replication_is_idempotent(spark, odd_dir, run):
    first_rows = collect_sorted_rows(replicate_grants(spark, odd_dir, run))
    assert any(action == "grant" for *_, action, _ in first_rows)
    second_rows = collect_sorted_rows(replicate_grants(spark, odd_dir, run.next()))
    assert second_rows == [
        (*key, "same" if action == "grant" else action, None)
        for *key, action, _ in first_rows
    ]


def test_only_frozen_sources_become_read_only(spark, estate, run):
    grants = [
        (1, "ann", "ALL PRIVILEGES"),
        (1, "bob", "MODIFY"),
        (1, "bob", "EXECUTE"),
        (2, "cy", "MODIFY"),
    ]
    securable = {"object_type": "TABLE", "full_name": "c.s.t"}
    folder = estate(
        migration_requests=[{"freeze_at": NOON}, {"workspace_id": 2}],
        access_grants=[
            {
                "workspace_id": w,
                "principal": principal,
                "privilege": privilege,
                **securable,
            }
            for w, principal, privilege in grants
        ],
    )
    revoke_source_writes(spark, folder, run)
    remaining_grants = collect_sorted_rows(
        run.export("cutover/source_grants").read(), "principal", "privilege"
    )
    assert remaining_grants == [("ann", "SELECT"), ("bob", "EXECUTE"), ("cy", "MODIFY")]


@pytest.mark.parametrize("broad_grants", [0, 3])
def test_access_drift_is_independent_of_broad_grants_threshold(
    spark, odd_dir, broad_grants
):
    drift_df = effective_access_drift(spark, odd_dir, broad_grants)
    assert_matches_sql(drift_df, odd_dir, load_expected_sql()["effective_access_drift"])


def test_deduplicates_privileges_shared_by_groups_with_skewed_grant_counts(
    spark, estate
):
    rng = random.Random(3)
    users = [f"user{i}" for i in range(40)]
    grant_counts = {
        "everyone": 600,
        "half": 100,
        "other half": 90,
        "team": 20,
        "squad": 12,
        "user0": 2,
        "user1": 700,
    }
    identities = [{"kind": "user", "principal": user} for user in users]
    grants = []
    for side in ("source", "destination"):
        for principal, count in grant_counts.items():
            if principal not in users:
                members = rng.sample(users, 25)
                identities.append(
                    {
                        "side": side,
                        "kind": "group",
                        "principal": principal,
                        "members": members,
                    }
                )
            grant = {
                "side": side,
                "principal": principal,
                "privilege": "SELECT",
                "object_type": "TABLE",
            }
            grants += [
                grant | {"full_name": f"t{rng.randrange(800)}"} for _ in range(count)
            ]
    folder = estate(workspace_identities=identities, access_grants=grants)
    drift_df = effective_access_drift(spark, folder, broad_grants=4)
    assert_matches_sql(drift_df, folder, load_expected_sql()["effective_access_drift"])
