"""Tests for the final migration steps: asset creation, job relinking, catalog rebuild, path rewriting and cutover."""

import json
from collections import Counter
from itertools import count

import pytest

from lakeferry import migration, streaming
from lakeferry.migration.outcome import MigratedEstate
from tests.support import (
    NOON,
    make_complete_request,
    get_file_mtimes,
    sort_rows,
    read_input,
    collect_sorted_rows,
)
from tests.test_definitions import (
    make_asset_row,
    clean_asset,
    read_asset_definitions,
    job,
    read_id_mapping,
    serialize_strict,
    get_typed_field,
)

REFERENCED_KINDS = {"cluster": "policy", "dashboard": "warehouse", "alert": "warehouse"}


def make_mapping_rows(kind, *lines):
    return [{"kind": kind, "line_text": f"{line},name"} for line in lines]


def read_destination_bodies(folder, run):
    return dict(
        collect_sorted_rows(
            MigratedEstate(folder, run).destination("asset_definitions"),
            "asset_id",
            "body",
        )
    )


def test_creates_missing_assets_with_remapped_references(spark, input_dir):
    source_assets = read_asset_definitions(input_dir, "source")
    destination_assets = read_asset_definitions(input_dir, "destination")
    id_mapping = read_id_mapping(input_dir)
    rows = {
        row[:3]: row
        for row in migration.create_destination_assets(spark, input_dir).collect()
    }
    assert rows.keys() == {key for key in source_assets if key[1] != "job"}
    existing_ids = {
        key: new_id
        for key, new_id in id_mapping.items()
        if (*key[:2], new_id) in destination_assets
    }
    created_ids = {
        key: row.new_id for key, row in rows.items() if row.status == "created"
    }
    assert len(
        set(created_ids.values())
        - {key[2] for key in [*source_assets, *destination_assets]}
    ) == len(created_ids)
    for key, row in rows.items():
        if key in existing_ids or source_assets[key] is None:
            assert row[3:] == (
                "exists" if key in existing_ids else "failed",
                id_mapping.get(key),
                existing_ids.get(key),
                *[None] * 3,
            )
            continue
        settings = clean_asset(key[1], source_assets[key])
        ref_field = f"{REFERENCED_KINDS.get(key[1])}_id"
        old_ref = get_typed_field(settings, ref_field, str)
        new_ref = (existing_ids | created_ids).get(
            (key[0], REFERENCED_KINDS.get(key[1]), old_ref)
        )
        assert row[3:8] == (
            "created",
            id_mapping.get(key),
            created_ids[key],
            old_ref,
            None if old_ref is None else bool(new_ref),
        )
        assert serialize_strict(json.loads(row.stored_json)) == serialize_strict(
            settings | ({ref_field: new_ref} if new_ref else {})
        )


def test_asset_creation_is_idempotent(spark, estate, run, stop_at):
    folder = estate(
        asset_definitions=[
            make_asset_row("policy", "p", {}),
            make_asset_row("alert", "a", "broken"),
        ]
    )
    with stop_at("destination/assets", after=True):
        migration.create_destination_assets(spark, folder, run)
    [(new_id,)] = collect_sorted_rows(run.destination("assets").read(), "asset_id")
    for current_run, status in [(run.next(), "exists"), (run, "created")]:
        results = collect_sorted_rows(
            migration.create_destination_assets(spark, folder, current_run),
            "status",
            "new_id",
        )
        assert results == [(status, new_id), ("failed", None)]
    assert (
        run.destination("assets").read().count() == 1
        and run.export("created/id_mapping").read().count() == 4
    )
    assert collect_sorted_rows(
        run.quarantine("new_assets").read(), "old_id", "body"
    ) == [("a", "broken")]


def test_destination_job_references_match_brute_force(spark, input_dir):
    source_assets = read_asset_definitions(input_dir, "source")
    destination_assets = read_asset_definitions(input_dir, "destination")
    id_mapping = read_id_mapping(input_dir)
    reverse_job_mapping, expected = {}, []
    for line in sorted(
        read_input(input_dir, "mapping_lines"), key=lambda line: line["line_id"]
    ):
        old_id, new_id, *name_parts = (line["line_text"] or "").split(",") + [""]
        if (
            line["kind"] == "job"
            and len(name_parts) > 1
            and old_id
            and new_id not in ("", "?")
        ):
            reverse_job_mapping[line["workspace_id"], new_id] = old_id

    def get_tasks(definition):
        return get_typed_field(
            get_typed_field(definition, "settings", dict, definition), "tasks", list, []
        )

    for (workspace_id, _, job_id), definition in read_asset_definitions(
        input_dir, "destination", "job"
    ).items():
        source_tasks = get_tasks(
            source_assets.get(
                (workspace_id, "job", reverse_job_mapping.get((workspace_id, job_id)))
            )
        )
        source_cluster_ids = {
            get_typed_field(task, "task_key", str): get_typed_field(
                task, "existing_cluster_id", str
            )
            for task in reversed(source_tasks)
        }
        for position, task in enumerate(get_tasks(definition)):
            for depth in count():
                cluster_id = get_typed_field(task, "existing_cluster_id", str)
                task_key = get_typed_field(task, "task_key", str)
                references = {
                    "cluster": (
                        source_cluster_ids.get(task_key)
                        if cluster_id is None and task_key is not None and not depth
                        else cluster_id
                    ),
                    "job": str(
                        get_typed_field(
                            get_typed_field(task, "run_job_task", dict),
                            "job_id",
                            int,
                            "",
                        )
                    ),
                    "pipeline": get_typed_field(
                        get_typed_field(task, "pipeline_task", dict), "pipeline_id", str
                    ),
                    "warehouse": get_typed_field(
                        get_typed_field(task, "sql_task", dict), "warehouse_id", str
                    ),
                }
                for kind, old_id in filter(
                    lambda reference: reference[1], references.items()
                ):
                    candidates = (old_id, id_mapping.get((workspace_id, kind, old_id)))
                    new_id = next(
                        (
                            candidate
                            for candidate in candidates
                            if (workspace_id, kind, candidate) in destination_assets
                        ),
                        None,
                    )
                    expected.append(
                        (
                            workspace_id,
                            job_id,
                            position,
                            depth,
                            kind,
                            old_id,
                            kind == "cluster" and cluster_id is None,
                            new_id,
                        )
                    )
                if not (
                    task := get_typed_field(
                        get_typed_field(task, "for_each_task", dict), "task", dict
                    )
                ):
                    break
    assert collect_sorted_rows(
        migration.relink_destination_jobs(spark, input_dir)
    ) == sort_rows(expected)


def test_relinking_updates_only_references_and_is_idempotent(spark, estate, run):
    def make_job_body(job_id, pipeline_id, **cluster_fields):
        inner_task = {
            "pipeline_task": {"pipeline_id": pipeline_id, "full": True},
            "sql_task": {"warehouse_id": "dead"},
        }
        loop_task = {
            "for_each_task": {
                "task": {
                    "run_job_task": {"job_id": job_id},
                    "for_each_task": {"task": inner_task},
                }
            }
        }
        return {
            "job_id": 11,
            "settings": {
                "ratio": 1.0,
                "tasks": [None, {"task_key": "a", **cluster_fields}, 7, loop_task],
            },
        }

    folder = estate(
        asset_definitions=[
            job("1", {"tasks": [{"task_key": "a", "existing_cluster_id": "c"}]}),
            job("11", make_job_body(1, "f"), "destination"),
            *(
                make_asset_row(kind, asset_id, "broken", "destination")
                for kind, asset_id in [
                    ("job", "12"),
                    ("cluster", "C"),
                    ("pipeline", "F"),
                ]
            ),
        ],
        mapping_lines=make_mapping_rows("job", "1,11")
        + make_mapping_rows("cluster", "c,C")
        + make_mapping_rows("pipeline", "f,F"),
    )
    first_results = collect_sorted_rows(
        migration.relink_destination_jobs(spark, folder, run)
    )
    relinked_body = json.loads(read_destination_bodies(folder, run)["11"])
    assert serialize_strict(relinked_body) == serialize_strict(
        make_job_body(11, "F", existing_cluster_id="C")
    )
    assert collect_sorted_rows(
        run.export("jobs/dead_references").read(), "depth", "old_ref"
    ) == [(2, "dead")]
    assert collect_sorted_rows(run.quarantine("destination_jobs").read(), "job_id") == [
        ("12",)
    ]
    destination_mtimes = get_file_mtimes(run.destination_dir)
    assert (
        collect_sorted_rows(migration.relink_destination_jobs(spark, folder, run))
        == first_results
    )
    migration.relink_destination_jobs(spark, folder, run.next())
    assert get_file_mtimes(run.destination_dir) == destination_mtimes


def make_account_rewriter(folder):
    accounts = {
        r["workspace_id"]: (r["src_account"], r["dst_account"])
        for r in read_input(folder, "migration_requests")
    }

    def rewrite_account(workspace_id, text):
        src_account, dst_account = accounts.get(workspace_id, (None, None))
        return (
            text.replace(f"@{src_account}.", f"@{dst_account}.")
            if src_account and dst_account and text
            else text
        )

    return rewrite_account


def index_rows_by_side(folder, table, key_column):
    rows = read_input(folder, table)
    return [
        {(r["workspace_id"], r[key_column]): r for r in rows if r["side"] == side}
        for side in ("source", "destination")
    ]


def test_catalog_rebuild_creates_objects_with_satisfied_dependencies(
    spark, input_dir, run
):
    (source, destination), rewrite_account = index_rows_by_side(
        input_dir, "catalog_objects", "full_name"
    ), make_account_rewriter(input_dir)
    source = {key: row for key, row in source.items() if row["object_type"] != "MOUNT"}
    urls = {key: row["storage_url"] for key, row in destination.items()}
    previous_count = None
    while previous_count != len(urls):
        previous_count = len(urls)
        for (workspace_id, name), row in source.items():
            parent = [name.rpartition(".")[0]] * (
                "." in name and row["object_type"] != "LOCATION"
            )
            dependencies = {*(row["depends_on"] or ()), *parent} - {None}
            if row["ddl"] and all(
                (workspace_id, dependency) in urls for dependency in dependencies
            ):
                urls.setdefault(
                    (workspace_id, name),
                    rewrite_account(workspace_id, row["storage_url"]),
                )

    known_principals = {
        (w, name.lower())
        for identities in index_rows_by_side(
            input_dir, "workspace_identities", "principal"
        )
        for w, name in identities
    }
    grants = {
        (
            g["side"],
            g["workspace_id"],
            g["full_name"],
            g["principal"] and g["principal"].lower(),
            g["privilege"],
            g["object_type"],
        )
        for g in read_input(input_dir, "access_grants")
    }
    pending_grants = [
        grant
        for side, *grant in grants
        if side == "source" and ("destination", *grant) not in grants
    ]
    grant_counts = Counter(
        (w, name, (w, name) in urls and (w, principal) in known_principals)
        for w, name, principal, *_ in pending_grants
    )
    expected = []
    for key, row in source.items():
        status = (
            "exists"
            if key in destination
            else "created" if key in urls else "blocked" if row["ddl"] else "no_ddl"
        )
        expected.append(
            (
                *key,
                status,
                urls.get(key),
                grant_counts[*key, True],
                grant_counts[*key, False],
            )
        )
    assert collect_sorted_rows(
        migration.rebuild_catalog_with_grants(spark, input_dir, run)
    ) == sort_rows(expected)
    assert run.export("access/withheld_grants").read().count() == sum(
        n for key, n in grant_counts.items() if not key[2]
    )


def test_catalog_rebuild_is_idempotent(spark, estate, run, stop_at):
    folder = estate(
        catalog_objects=[
            {"full_name": name, "object_type": "SCHEMA", "ddl": "CREATE"}
            for name in ("c", "c.s", "lost.s")
        ],
        workspace_identities=[{"kind": "user", "principal": "Ann"}],
        access_grants=[
            {
                "principal": "ann",
                "privilege": "USE SCHEMA",
                "object_type": "SCHEMA",
                "full_name": "c.s",
            }
        ],
    )
    with stop_at("destination/catalog", after=True):
        migration.rebuild_catalog_with_grants(spark, folder, run)
    for current_run, status, granted in [
        (run, "created", 1),
        (run.next(), "exists", 0),
    ]:
        results = collect_sorted_rows(
            migration.rebuild_catalog_with_grants(spark, folder, current_run),
            "full_name",
            "status",
            "granted",
        )
        assert results == [
            ("c", status, 0),
            ("c.s", status, granted),
            ("lost.s", "blocked", 0),
        ]
    assert len(run.destination("catalog").current_versions()) == 1


def test_retire_source_paths_matches_rewrite_notebook_paths(spark, input_dir):
    retired_df = migration.retire_source_paths(spark, input_dir).filter("area = 'file'")
    source_keys, destination_keys = (
        {key for key, row in files.items() if row["file_text"] is not None}
        for files in index_rows_by_side(input_dir, "workspace_files", "file_path")
    )
    rows = collect_sorted_rows(
        retired_df, "workspace_id", "item_name", "unresolved", "stored_text"
    )
    assert [row[:2] for row in rows] == sorted(source_keys | destination_keys)
    rewritten_df = migration.rewrite_notebook_paths(spark, input_dir).drop(
        "mounts_rewritten", "urls_rewritten"
    )
    assert [row for row in rows if row[:2] in source_keys] == collect_sorted_rows(
        rewritten_df
    )


def test_rewrites_destination_mount_paths_to_new_account_urls(
    spark, estate, run, stop_at
):
    old_url = "abfss://raw@old.dfs.example"
    new_url = "abfss://raw@new.dfs.example"
    urls = {
        "t": ("EXTERNAL", "dbfs:/mnt/raw/t/"),
        "u": ("LOCATION", "/mnt/rawer"),
        "v": ("MANAGED", old_url),
    }
    folder = estate(
        migration_requests=[make_complete_request()],
        workspace_files=[
            {
                "side": "destination",
                "file_path": "/own",
                "file_text": "'/mnt/raw' '/mnt/x'",
            },
            {"file_path": "/own"},
        ],
        catalog_objects=[
            {
                "full_name": "/mnt/raw",
                "object_type": "MOUNT",
                "storage_url": f"{old_url}/",
            },
            *(
                {
                    "side": "destination",
                    "full_name": name,
                    "object_type": object_type,
                    "storage_url": url,
                    "ddl": f"AT '{url}'",
                }
                for name, (object_type, url) in urls.items()
            ),
        ],
    )
    with stop_at("destination/catalog"):
        migration.retire_source_paths(spark, folder, run)
    assert collect_sorted_rows(migration.retire_source_paths(spark, folder, run)) == [
        (1, "catalog", "t", True, 0, f"{new_url}/t/"),
        (1, "catalog", "u", False, 1, "/mnt/rawer"),
        (1, "file", "/own", True, 1, f"'{new_url}' '/mnt/x'"),
    ]
    assert collect_sorted_rows(run.destination("catalog").read(), "ddl") == [
        (f"AT '{new_url}/t/'",)
    ]
    unresolved = collect_sorted_rows(
        run.export("mounts/unresolved").read(), "item_name", "reference"
    )
    assert unresolved == [("/own", "/mnt/x"), ("u", "/mnt/rawer")]


@pytest.mark.parametrize("stopped_table", ["destination/objects", "edited_definitions"])
def test_cutover_switches_schedules_only_for_unblocked_workspaces(
    spark, estate, run, stop_at, stopped_table
):
    def replicate_per_workspace(*rows):
        return [
            row | {"workspace_id": workspace_id}
            for workspace_id in (1, 2, 3)
            for row in rows
        ]

    mismatched_object = {
        "workspace_id": 2,
        "side": "destination",
        "object_path": "x",
        "bytes": 9,
    }
    folder = estate(
        migration_requests=replicate_per_workspace({"freeze_at": NOON}),
        storage_objects=[
            *replicate_per_workspace({"object_path": "x", "bytes": 1}),
            mismatched_object,
        ],
        asset_definitions=replicate_per_workspace(
            job("1", {"schedule": {}}), job("11", {}, "destination")
        )[:-1],
        mapping_lines=replicate_per_workspace(*make_mapping_rows("job", "1,11")),
    )
    with stop_at(stopped_table):
        streaming.cutover_workspace(spark, folder, run)
    assert run.export("cutover/workspaces").current() is None
    assert collect_sorted_rows(streaming.cutover_workspace(spark, folder, run)) == [
        (1, 1, 0, 1, 0, "CUTOVER"),
        (2, 0, 1, 1, 0, "BLOCKED"),
        (3, 1, 0, 1, 1, "BLOCKED"),
    ]
    for table, status in [
        (run.export("cutover/source_jobs"), "PAUSED"),
        (run.destination("edited_definitions"), "UNPAUSED"),
    ]:
        assert collect_sorted_rows(table.read(), "workspace_id", "body") == [
            (1, f'{{"schedule":{{"pause_status":"{status}"}}}}')
        ]
    assert collect_sorted_rows(run.export("cutover/mismatched_objects").read()) == [
        (2, "raw", "x")
    ]
    assert collect_sorted_rows(run.export("cutover/stranded_jobs").read()) == [
        (3, "1", "11")
    ]
