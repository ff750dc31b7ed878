"""End-to-end tests that run migration steps in sequence on one destination and apply the library's verification checks."""

import json

from lakeferry import migration, streaming, verification
from lakeferry.expected import load_expected_sql
from tests.support import (
    NOON,
    assert_matches_sql,
    make_complete_request,
    read_input,
    collect_sorted_rows,
)

NIGHTLY_JOB = {
    "name": "a, b",
    "schedule": {"quartz_cron_expression": "c"},
    "tasks": [{"run_job_task": {"job_id": 2}}],
}
# The secret is a dummy value for testing.
SOURCE_TABLES = {
    "migration_requests": [
        make_complete_request(
            sync_storage=True, secret_values={"db": {"user": "made-up"}}
        )
    ],
    "workspace_files": [
        {"file_path": "/a.py", "file_text": "new"},
        {"file_path": "/a.py", "file_text": "stale", "side": "destination"},
    ],
    "api_listings": [
        {"kind": "scopes", "body": ["db", "empty"]},
        {"kind": "secrets", "scope_name": "db", "body": ["user", 'a "quoted" key']},
        {"kind": "secrets", "scope_name": "empty", "body": {}},
        {"kind": "jobs", "body": [{"job_id": 1}, {"job_id": 2}]},
    ],
    "asset_definitions": [
        {
            "kind": "job",
            "asset_id": "1",
            "body": {"job_id": 1, "settings": NIGHTLY_JOB},
        },
        {"kind": "job", "asset_id": "2", "body": {}},
    ],
    "storage_objects": [{"object_path": "x", "bytes": 1, "content_md5": "aa"}],
    "workspace_identities": [
        {"kind": "user", "principal": "Ann"},
        {"kind": "group", "principal": "staff", "members": ["ann", None]},
    ],
    "catalog_objects": [
        {"full_name": "c", "object_type": "CATALOG", "side": s}
        for s in ("source", "destination")
    ],
    "access_grants": [
        {
            "principal": "staff",
            "privilege": "USE CATALOG",
            "object_type": "CATALOG",
            "full_name": "c",
        }
    ],
    "run_events": [{"job_id": "1", "run_state": "SUCCESS"}],
}


def test_migration_steps_use_upstream_results_and_pass_verification(
    spark, estate, run, tmp_path
):
    input_dir = estate(**SOURCE_TABLES)
    snapshot_dir = str(tmp_path / "moved")
    migration.migrate_workspace_data(
        spark, input_dir, run.export_dir, run.destination_dir
    )
    migration.sync_identities(spark, input_dir, run)
    assert collect_sorted_rows(
        migration.replicate_grants(spark, input_dir, run), "action"
    ) == [("grant",)]
    assert collect_sorted_rows(
        migration.remap_task_references(spark, input_dir, run), "old_ref", "new_ref"
    ) == [("2", "4")]
    assert collect_sorted_rows(
        migration.remap_run_history(spark, input_dir, run), "new_job_id"
    ) == [("3",)]

    migration.snapshot_estate(spark, input_dir, snapshot_dir, run)
    assert "made-up" not in json.dumps(
        read_input(snapshot_dir, "migration_requests"), default=str
    )
    for check, expected_status in {
        verification.validation_checklist: "PASS",
        verification.diff_file_trees: "same",
        verification.reconcile_secrets: "complete",
        verification.reconcile_containers: "PASS",
        verification.reconcile_job_definitions: "identical",
    }.items():
        assert set(collect_sorted_rows(check(spark, snapshot_dir), "status")) == {
            (expected_status,)
        }

    # The destination job is created with its schedule unchanged, so only the source job needs to be paused.
    assert collect_sorted_rows(migration.cutover_schedules(spark, input_dir, run)) == [
        (1, "1", "3", "c", "none")
    ]


def test_full_migration_passes_all_checks_and_leaves_no_source_ids_or_paths(
    spark, estate, run, tmp_path
):
    task = {
        "task_key": "t",
        "existing_cluster_id": "old-c",
        "pipeline_task": {"pipeline_id": "old-f"},
    }
    for_each_task = {
        "for_each_task": {
            "task": {
                "sql_task": {"warehouse_id": "old-w"},
                "run_job_task": {"job_id": 2},
            }
        }
    }
    assets = {
        ("job", "1"): NIGHTLY_JOB | {"tasks": [task, for_each_task]},
        ("job", "2"): {},
        ("policy", "old-p"): {},
        ("cluster", "old-c"): {"policy_id": "old-p"},
        ("pipeline", "old-f"): {},
        ("warehouse", "old-w"): {},
        ("alert", "old-a"): {"warehouse_id": "old-w"},
    }
    catalog_objects = {
        "c": ("CATALOG", None),
        "c.s": ("SCHEMA", None),
        "c.s.t": ("EXTERNAL", "/mnt/raw/t"),
    }
    catalog_objects["/mnt/raw"] = ("MOUNT", "abfss://raw@old.dfs.example")
    table_overrides = {
        "migration_requests": [
            make_complete_request(sync_storage=True, freeze_at=NOON)
        ],
        "asset_definitions": [
            {"kind": kind, "asset_id": asset_id, "body": body}
            for (kind, asset_id), body in assets.items()
        ],
        "catalog_objects": [
            {
                "full_name": name,
                "object_type": kind,
                "storage_url": url,
                "ddl": f"CREATE {name} AT {url}",
            }
            for name, (kind, url) in catalog_objects.items()
        ],
    }
    input_dir = estate(**SOURCE_TABLES | table_overrides)
    snapshot_dir = str(tmp_path / "moved")
    migration.migrate_workspace_data(
        spark, input_dir, run.export_dir, run.destination_dir
    )
    migration.create_destination_assets(spark, input_dir, run)
    migration.relink_destination_jobs(spark, input_dir, run)
    migration.rebuild_catalog_with_grants(spark, input_dir, run)
    migration.retire_source_paths(spark, input_dir, run)
    assert collect_sorted_rows(streaming.cutover_workspace(spark, input_dir, run)) == [
        (1, 1, 0, 1, 0, "CUTOVER")
    ]
    assert len(run.destination("objects").current_versions()) == 1

    migration.snapshot_estate(spark, input_dir, snapshot_dir, run)
    check_results = collect_sorted_rows(
        verification.validation_checklist(spark, snapshot_dir).filter(
            "check_name != 'runs'"
        ),
        "status",
        "expected",
    )
    assert len(check_results) == 9 and all(
        status == "PASS" and expected for status, expected in check_results
    )
    assert set(
        collect_sorted_rows(
            verification.reconcile_asset_definitions(spark, snapshot_dir), "status"
        )
    ) == {("identical",)}
    for table in ("asset_definitions", "catalog_objects"):
        destination_text = str(
            [
                row
                for row in read_input(snapshot_dir, table)
                if row["side"] == "destination"
            ]
        )
        assert not any(
            source_ref in destination_text
            for source_ref in ("old", "/mnt/", '"job_id":2')
        )


def test_rehearsal_completes_data_migration_checks_without_regressing_others(
    spark, odd_dir
):
    rehearsal_df = verification.rehearse_migration(spark, odd_dir)
    baseline_df = rehearsal_df.selectExpr(
        *rehearsal_df.columns[:3], "actual_before AS actual", "status_before AS status"
    )
    assert_matches_sql(
        baseline_df, odd_dir, load_expected_sql()["validation_checklist"]
    )
    requests = {
        request["workspace_id"]: request
        for request in read_input(odd_dir, "migration_requests")
    }
    params_by_check = {
        "notebooks": [],
        "storage": ["sync_storage", "src_account", "dst_account"],
    }
    for row in rehearsal_df.collect():
        if row.check_name in (
            "secrets",
            "job",
            "permissions",
            "catalog",
            "cluster",
            "pipeline",
            "warehouse",
        ):
            assert row.actual_after >= row.actual_before
            continue
        required_params = [
            "src_profile",
            "dst_profile",
            *params_by_check.get(row.check_name, []),
        ]
        should_migrate = row.check_name in params_by_check and all(
            requests[row.workspace_id][name] for name in required_params
        )
        assert row.actual_after == (
            row.expected if should_migrate else row.actual_before
        )
