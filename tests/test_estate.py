"""Tests for the two migration entry points, using an estate with one workspace per request scenario."""

import re
import shutil
from pathlib import Path

import pytest

from lakeferry.__main__ import main
from lakeferry.expected import load_expected_sql
from lakeferry.migration import migrate_estate, migrate_workspace_data
from lakeferry.migration.copies import make_folder_transfer
from lakeferry.sources.folders import open_folder
from tests.support import (
    assert_matches_sql,
    make_complete_request,
    get_file_mtimes,
    collect_sorted_rows,
)

REQUESTS = {
    1: {},
    2: {"dst_group": "", "src_profile": None},
    3: {"dry_run": True},
    4: {"skip_data": True},
    5: {"skip_infra": True, "src_workspace": "mistyped"},
    6: {"src_workspace": "mistyped"},
    7: {"dst_account": None},
}
PER_WORKSPACE_ROWS = {
    "cloud_resources": [{"kind": "workspace", "resource_name": "old", "body": {}}],
    "workspace_files": [{"file_path": "/a.py", "file_text": "pass"}],
    "api_listings": [
        {"kind": "scopes", "body": ["db"]},
        {"kind": "secrets", "scope_name": "db", "body": ["user"]},
        {"kind": "jobs", "body": [{"job_id": 1}]},
    ],
    "asset_definitions": [
        {"kind": "job", "asset_id": "1", "body": {"name": "nightly"}}
    ],
    "storage_objects": [{"object_path": "x", "bytes": 2**30}],
}
DESTINATION_TABLES = ("files", "secret_scopes", "secrets", "jobs", "objects")


@pytest.fixture
def folder(estate):
    requests = [
        make_complete_request(workspace_id=w, sync_storage=True, **overrides)
        for w, overrides in REQUESTS.items()
    ]
    tables = {
        name: [row | {"workspace_id": w} for w in REQUESTS for row in rows]
        for name, rows in PER_WORKSPACE_ROWS.items()
    }
    return estate(migration_requests=requests, **tables)


def collect_workspace_ids(table):
    return [
        workspace_id
        for (workspace_id,) in collect_sorted_rows(table.read(), "workspace_id")
    ]


def test_interrupted_migration_resumes_and_writes_only_for_stages_marked_done(
    spark, folder, run, stop_at, tmp_path
):
    output_dirs = (run.export_dir, run.destination_dir)
    with stop_at("infra/config"):
        migrate_estate(spark, folder, *output_dirs)
    rejected_df = run.export("requests/rejected").read()
    assert collect_sorted_rows(rejected_df, "workspace_id", "errors") == [
        (2, ["src_profile", "dst_group"])
    ]
    assert get_file_mtimes(run.destination_dir) == {}

    with stop_at("destination/jobs", after=True):
        migrate_estate(spark, folder, *output_dirs)
    destination_mtimes = get_file_mtimes(run.destination_dir)
    assert_matches_sql(
        migrate_estate(spark, folder, *output_dirs),
        folder,
        load_expected_sql()["migrate_estate"],
    )
    assert get_file_mtimes(run.destination_dir) == destination_mtimes

    assert collect_workspace_ids(run.export("infra/plan")) == [1, 1, 4, 4, 7, 7]
    assert [
        collect_workspace_ids(run.destination(name)) for name in DESTINATION_TABLES
    ] == [[1, 5, 7]] * 4 + [[1, 5]]
    assert collect_workspace_ids(run.export("jobs/id_mapping")) == [1, 5, 7]
    [summary] = run.export("run/summary").read().collect()
    assert summary.requests == 7 and re.fullmatch(r"\d+m \d+s", summary.elapsed)

    all_mtimes = get_file_mtimes(tmp_path)
    assert_matches_sql(
        migrate_estate(spark, folder, *output_dirs),
        folder,
        load_expected_sql()["migrate_estate"],
    )
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_dry_run_requests_leave_destination_empty(spark, estate, run):
    folder = estate(
        migration_requests=[make_complete_request(dry_run=True, sync_storage=True)],
        **PER_WORKSPACE_ROWS,
    )
    assert (
        collect_sorted_rows(
            migrate_estate(spark, folder, run.export_dir, run.destination_dir), "status"
        )
        == [("planned",)] * 6
    )
    assert get_file_mtimes(run.destination_dir) == {}


def test_data_migration_is_idempotent(spark, folder, run):
    migrate_workspace_data(spark, folder, run.export_dir, run.destination_dir)
    summary_df = migrate_workspace_data(
        spark, folder, run.export_dir, run.destination_dir, run_id="second"
    )
    assert_matches_sql(
        summary_df, folder, load_expected_sql()["migrate_workspace_data"]
    )
    migrated_ids = [1, 3, 4, 5, 6, 7]
    assert [
        collect_workspace_ids(run.destination(name)) for name in DESTINATION_TABLES
    ] == [migrated_ids] * 4 + [migrated_ids[:-1]]
    assert collect_workspace_ids(run.export("jobs/id_mapping")) == migrated_ids


def test_data_migration_with_transfer_copies_object_contents(
    spark, folder, run, tmp_path
):
    (tmp_path / "old/1/raw").mkdir(parents=True)
    (tmp_path / "old/1/raw/x").write_text("content")
    transfer = make_folder_transfer(
        open_folder(spark, f"{tmp_path}/old"), open_folder(spark, f"{tmp_path}/new")
    )
    migrate_workspace_data(
        spark, folder, run.export_dir, run.destination_dir, transfer=transfer
    )
    assert (tmp_path / "new/1/raw/x").read_text() == "content"
    assert collect_workspace_ids(run.destination("objects")) == [1]
    assert collect_sorted_rows(
        run.export("storage/run_log").read(), "successes", "errors"
    ) == [(1, 4)]


def test_restart_retries_only_failed_copies(spark, folder, run, tmp_path):
    transfer = make_folder_transfer(
        open_folder(spark, f"{tmp_path}/old"), open_folder(spark, f"{tmp_path}/new")
    )

    def create_source_file_and_rerun(workspace_id):
        (tmp_path / f"old/{workspace_id}/raw").mkdir(parents=True)
        (tmp_path / f"old/{workspace_id}/raw/x").write_text("content")
        stages_df = migrate_estate(
            spark, folder, run.export_dir, run.destination_dir, transfer=transfer
        )
        return collect_sorted_rows(
            stages_df.filter("stage = 'storage' AND workspace_id IN (1, 5)"),
            "workspace_id",
            "status",
        )

    migrate_estate(spark, folder, run.export_dir, run.destination_dir)
    assert create_source_file_and_rerun(1) == [(1, "done"), (5, "failed")]
    first_copy_mtimes = get_file_mtimes(tmp_path / "new")
    assert create_source_file_and_rerun(5) == [(1, "done"), (5, "done")]
    assert (tmp_path / "new/5/raw/x").read_text() == "content" and get_file_mtimes(
        tmp_path / "new/1"
    ) == first_copy_mtimes
    summaries = collect_sorted_rows(
        run.export("run/summary").read(), "run_id", "failed_copies"
    )
    assert [failed_copies for _, failed_copies in summaries] == [0, 1, 0]


def test_writes_nothing_when_input_is_missing(spark, folder, run):
    Path(folder, "mapping_lines.parquet").unlink()
    with pytest.raises(Exception, match="mapping_lines"):
        migrate_workspace_data(spark, folder, run.export_dir, run.destination_dir)
    assert not Path(run.export_dir).exists() and not Path(run.destination_dir).exists()


def test_writes_nothing_when_destination_is_not_writable(spark, folder, run):
    Path(run.destination_dir).write_text("a file where the folder should be")
    with pytest.raises(OSError, match="Cannot write"):
        migrate_workspace_data(spark, folder, run.export_dir, run.destination_dir)
    assert not Path(run.export_dir).exists()


def test_cli_passes_folders_and_parameters_to_job(spark, folder, run, tmp_path):
    output_args = [
        "--export",
        run.export_dir,
        "--destination",
        run.destination_dir,
        "--result",
        f"{tmp_path}/result",
    ]
    main(
        [
            "build_copy_manifest",
            "--input",
            folder,
            *output_args,
            "--set",
            f"batch_bytes={2**31}",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "batch_no"
    ) == [(n // 2,) for n in range(7)]
    assert run.export("storage/manifest").read().count() == 7


def test_cli_cleans_up_intermediate_tables(spark, odd_dir, tmp_path, working_folder):
    main(["job_cutover_groups", "--input", odd_dir, "--result", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
    assert list(working_folder.iterdir()) == []


def test_cli_copies_objects_and_enforces_fail_if_condition(
    spark, folder, run, tmp_path
):
    (tmp_path / "old/1/raw").mkdir(parents=True)
    (tmp_path / "old/1/raw/x").write_text("content")
    args = [
        "sync_storage",
        "--input",
        folder,
        "--export",
        run.export_dir,
        "--destination",
        run.destination_dir,
    ]
    args += [
        "--run-id",
        "first",
        "--copy-objects",
        f"{tmp_path}/old",
        f"{tmp_path}/new",
    ]
    with pytest.raises(SystemExit, match="^5 objects were not copied"):
        main([*args, "--fail-if", "extras > 0"])
    assert (tmp_path / "new/1/raw/x").read_text() == "content"
    with pytest.raises(SystemExit, match="5 rows meet"):
        main([*args, "--fail-if", "copied = 0"])
    for workspace_id in range(2, 7):
        shutil.copytree(tmp_path / "old/1", tmp_path / f"old/{workspace_id}")
    main([*args, "--fail-if", "copied = 0"])


@pytest.mark.parametrize(
    "arguments",
    [
        ["migrate_jobs"],
        ["size_rollup", "--set", "unknown=1"],
        ["size_rollup", "--copy-objects", "here", "there"],
        ["copy_tree"],
        ["none"],
    ],
)
def test_cli_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--input", "anywhere"])
