"""Tests for post-migration checks and plans, using small datasets with hand-computed expected results."""

from lakeferry import plans, verification
from tests.support import NOON, after_noon, make_complete_request, collect_sorted_rows

OLD, NEW = "abfss://raw@old.dfs.example", "abfss://raw@new.dfs.example"


def catalog(object_type, full_name, url, side="source", ddl="CREATE"):
    return {
        "object_type": object_type,
        "full_name": full_name,
        "storage_url": url,
        "side": side,
        "ddl": ddl,
    }


MOUNT_CATALOG_ROWS = [
    *(
        catalog("MOUNT", f"/mnt/{path}", f"{OLD}/{path}/")
        for path in ("a/x", "b", "c", "c/d", "e")
    ),
    catalog("LOCATION", "there", f"{NEW}/a", "destination"),
    catalog("LOCATION", "moves", f"{OLD}/b"),
    catalog("LOCATION", "cannot_move", f"{OLD}/e", ddl=None),
]


def test_source_is_ready_to_decommission_only_without_blockers(spark, estate):
    def make_rows_for_both_sides(**row):
        return [row | {"side": side} for side in ("source", "destination")]

    data_dir = estate(
        migration_requests=[
            {"workspace_id": workspace_id, "freeze_at": NOON}
            for workspace_id in range(1, 8)
        ],
        workspace_files=[
            *make_rows_for_both_sides(file_path="/a", file_text=""),
            {"workspace_id": 2, "file_path": "/a", "file_text": ""},
        ],
        asset_definitions=make_rows_for_both_sides(
            workspace_id=3, kind="job", asset_id="1", body={"schedule": {}}
        ),
        api_listings=make_rows_for_both_sides(
            workspace_id=4, kind="scopes", body=["never listed"]
        ),
        catalog_objects=[
            {"workspace_id": 5, "full_name": "c", "object_type": "CATALOG"}
        ],
        storage_objects=[{"workspace_id": 6, "object_path": "x"}],
        run_events=[
            {
                "workspace_id": 7,
                "run_state": "STARTED",
                "event_time": after_noon(days=9),
                "received_at": after_noon(days=20),
            }
        ],
    )
    assert collect_sorted_rows(
        verification.decommission_readiness(spark, data_dir),
        "workspace_id",
        "blockers",
        "open_checks",
        "ready",
    ) == [
        (1, [], [], True),
        (2, ["open_checks"], ["notebooks"], False),
        (3, ["scheduled_jobs"], [], False),
        (4, ["secrets_left"], [], False),
        (5, ["open_checks"], ["catalog"], False),
        (6, ["objects_left", "open_checks"], ["storage"], False),
        (7, ["recently_active"], [], False),
    ]


def test_failed_secret_listing_is_not_treated_as_empty_scope(spark, estate):
    scope_listings = [
        {"kind": "scopes", "side": side, "body": ["empty", "failed", "short"]}
        for side in ("source", "destination")
    ]
    responses = {"empty": {}, "failed": "Error: try again", "short": ["key"]}
    secret_listings = [
        {"kind": "secrets", "scope_name": scope, "body": body}
        for scope, body in responses.items()
    ]
    statuses = collect_sorted_rows(
        verification.reconcile_secrets(
            spark, estate(api_listings=scope_listings + secret_listings)
        ),
        "scope_name",
        "status",
    )
    assert statuses == [
        ("empty", "complete"),
        ("failed", "unverified"),
        ("short", "incomplete"),
    ]


def test_planned_external_locations_do_not_overlap(spark, estate):
    plan_df = plans.plan_external_locations(
        spark,
        estate(
            migration_requests=[make_complete_request()],
            catalog_objects=MOUNT_CATALOG_ROWS,
        ),
    )
    assert collect_sorted_rows(plan_df, "url", "action", "external_location") == [
        (f"{NEW}/a/x", "covered", "there"),
        (f"{NEW}/b", "migrated", "moves"),
        (f"{NEW}/c", "create", None),
        (f"{NEW}/c/d", "nested", None),
        (f"{NEW}/e", "create", None),
    ]
    assert collect_sorted_rows(plan_df, "statement")[-1][0].endswith(
        f" URL '{NEW}/e' WITH (STORAGE CREDENTIAL `adls-credential`)"
    )


def test_follow_up_actions_exclude_completed_work(spark, estate):
    completed_rows = [
        row | {"workspace_id": 2}
        for row in (MOUNT_CATALOG_ROWS[0], MOUNT_CATALOG_ROWS[5])
    ]
    data_dir = estate(
        migration_requests=[
            make_complete_request(),
            make_complete_request(workspace_id=2),
        ],
        catalog_objects=MOUNT_CATALOG_ROWS + completed_rows,
        asset_definitions=[{"kind": "job", "asset_id": "1", "body": {"schedule": {}}}],
    )
    assert collect_sorted_rows(verification.follow_up_actions(spark, data_dir)) == [
        (1, 4, "activate_schedules", 1),
        (1, 5, "pause_source_jobs", 1),
        (1, 7, "replace_mounts", 4),
    ]


def test_credential_plan_orders_credentials_before_locations_and_is_idempotent(
    spark, estate, run
):
    resources = {
        "connector": ("ac-new", {"id": "/ac", "identity": {"principalId": "p"}}),
        "storage": ("new", {"isHnsEnabled": True}),
    }
    data_dir = estate(
        migration_requests=[
            make_complete_request(),
            make_complete_request(workspace_id=2),
        ],
        cloud_resources=[
            {"side": "destination", "kind": kind, "resource_name": name, "body": body}
            for kind, (name, body) in resources.items()
        ],
        catalog_objects=[
            catalog("LOCATION", *row)
            for row in [("a", OLD), ("b", "abfss://x@other.dfs"), ("c", "")]
        ],
    )
    for current_run in (run, run.next()):
        plans.plan_storage_credentials(spark, data_dir, current_run)
        assert collect_sorted_rows(
            run.export("credentials/plan").read(), "step", "object_name", "url"
        ) == [
            (1, "adls-credential", None),
            (2, "a", NEW),
        ]
    reasons = collect_sorted_rows(
        run.export("credentials/not_ready").read(), "object_name", "status"
    )
    assert reasons == [
        ("adls-credential", "no_connector"),
        ("b", "needs_access"),
        ("c", "no_url"),
    ]


def test_git_folder_plan_assigns_action_per_repo(spark, estate):
    source_files = dict.fromkeys(
        [
            "Ann/new/a",
            "ann/same/a",
            "ann/stale/a",
            "ann/stale/b",
            "bob/x/a",
            "ann/no folder",
        ],
        "1",
    )
    files_by_side = {
        "source": source_files,
        "destination": {"ann/same/a": "1", "ann/stale/a": "1", "ann/stale/b": "2"},
    }
    data_dir = estate(
        workspace_files=[
            {"side": side, "file_path": f"/Repos/{path}", "file_text": text}
            for side, files in files_by_side.items()
            for path, text in files.items()
        ],
        workspace_identities=[
            {"side": "destination", "kind": "user", "principal": "ANN"}
        ],
    )
    assert collect_sorted_rows(
        plans.plan_git_folders(spark, data_dir),
        "repo_path",
        "files",
        "equal_files",
        "action",
    ) == [
        ("/Repos/Ann/new", 1, 0, "link"),
        ("/Repos/ann/same", 1, 1, "current"),
        ("/Repos/ann/stale", 2, 1, "pull"),
        ("/Repos/bob/x", 1, 0, "no_owner"),
    ]


def test_reconciles_renamed_adls_accounts_with_source_accounts(spark, estate):
    adls_account = {"isHnsEnabled": True, "containers": [{"name": " raw "}]}
    accounts_by_side = {
        "source": {
            "a": adls_account,
            "b": adls_account,
            "c": adls_account,
            "no lake": {},
        },
        "destination": {
            "newadls0": adls_account
            | {"containers": [{"name": "raw"}, {"name": "more"}]},
            "newadls1": {},
        },
    }
    resources = [
        {"side": side, "kind": "storage", "resource_name": name, "body": body}
        for side, accounts in accounts_by_side.items()
        for name, body in accounts.items()
    ]
    data_dir = estate(
        migration_requests=[make_complete_request()], cloud_resources=resources
    )
    assert collect_sorted_rows(
        verification.reconcile_storage_accounts(spark, data_dir)
    ) == [
        (1, "a", "newadls0", "same", []),
        (1, "b", "newadls1", "different", ["containers", "namespace"]),
        (1, "c", "newadls2", "missing", []),
    ]


def test_summary_report_is_logged_once_per_run_id(spark, estate, run):
    data_dir = estate(migration_requests=[make_complete_request()])
    for current_run, report_count in [(run, 1), (run, 1), (run.next(), 2)]:
        assert verification.summary_report(spark, data_dir, current_run).count() == 8
        assert run.export("report_history").read().count() == 8 * report_count
