"""Test JSON definition cleaning, remapping and reconciliation against a pure-Python reference implementation."""

import csv
import json
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from lakeferry.inventory import load_definitions, profile_definition_schema
from lakeferry.migration import (
    compact_id_mapping,
    cutover_schedules,
    migrate_clusters,
    migrate_jobs,
    migrate_other_assets,
    remap_task_references,
    remap_warehouse_references,
)
from lakeferry.migration.id_mapping import read_mapping_csv
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.sources.assets import CleaningRule
from lakeferry.verification import (
    check_asset_inputs,
    find_duplicate_assets,
    reconcile_asset_definitions,
    reconcile_job_definitions,
)
from tests.support import sort_rows, parse_json_object, read_input, collect_sorted_rows

READ_ONLY_FIELDS = """job_id created_time creator_user_name run_as_user_name run_as effective_budget_policy_id
    budget_policy_id deployment edit_mode""".split()


def get_typed_field(obj, key, expected_type, default=None):
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if type(value) is expected_type else default


def drop_keys(obj, *keys):
    return (
        {key: value for key, value in obj.items() if key not in keys}
        if isinstance(obj, dict)
        else obj
    )


def read_asset_definitions(data_dir, side, kind=None):
    return {
        (row["workspace_id"], row["kind"], row["asset_id"]): parse_json_object(
            row["body"]
        )
        for row in read_input(data_dir, "asset_definitions")
        if row["side"] == side and kind in (None, row["kind"])
    }


def read_id_mapping(data_dir):
    id_mapping = {}
    for line in sorted(
        read_input(data_dir, "mapping_lines"), key=lambda line: line["line_id"]
    ):
        parts = (line["line_text"] or "").split(",", 2)
        if len(parts) == 3 and parts[1] not in ("", "?"):
            id_mapping[line["workspace_id"], line["kind"], parts[0]] = parts[1]
    return id_mapping


def clean_job(definition):
    settings = drop_keys(
        get_typed_field(definition, "settings", dict, definition), *READ_ONLY_FIELDS
    )
    if get_typed_field(settings, "tasks", list):
        settings["tasks"] = [
            drop_keys(task, "existing_cluster_id", "run_if")
            for task in settings["tasks"]
        ]
        for task in settings["tasks"]:
            if get_typed_field(task, "depends_on", list):
                task["depends_on"] = [
                    drop_keys(dependency, "outcome")
                    for dependency in task["depends_on"]
                ]
    return settings


def clean_asset(kind, definition):
    if kind == "cluster":
        return drop_keys(definition, "cluster_id", "state", "creator_user_name")
    settings = (
        get_typed_field(definition, "spec", dict, definition)
        if kind == "pipeline"
        else definition
    )
    return drop_keys(
        settings, "id", "state", "created_time", "creator_user_name", f"{kind}_id"
    )


def remap_reference(workspace_id, kind, settings, id_mapping):
    referenced_kind = {
        "cluster": "policy",
        "dashboard": "warehouse",
        "alert": "warehouse",
    }.get(kind)
    new_id = id_mapping.get(
        (
            workspace_id,
            referenced_kind,
            get_typed_field(settings, f"{referenced_kind}_id", str),
        )
    )
    return settings | {f"{referenced_kind}_id": new_id} if new_id else settings


def read_listed_job_ids(data_dir):
    job_keys = set()
    for listing in read_input(data_dir, "api_listings"):
        if (listing["side"], listing["kind"]) == ("source", "jobs"):
            response = parse_json_object(listing["body"]) or parse_json_object(
                f'{{"jobs": {listing["body"]}}}'
            )
            job_ids = (
                get_typed_field(item, "job_id", int)
                for item in get_typed_field(response, "jobs", list, [])
            )
            job_keys |= {
                (listing["workspace_id"], str(job_id))
                for job_id in job_ids
                if job_id is not None
            }
    return job_keys


def normalize_json(value):
    """Tag scalars so booleans and numbers compare unequal, since True equals 1 in Python but not in JSON."""
    if isinstance(value, dict):
        return {key: normalize_json(child) for key, child in value.items()}
    return (
        [normalize_json(child) for child in value]
        if isinstance(value, list)
        else (isinstance(value, bool), value)
    )


def serialize_strict(value):
    """Serialize to JSON with sorted keys. Unlike `normalize_json`, this also distinguishes 1.0 from 1."""
    return json.dumps(value, sort_keys=True)


def collect_job_bodies(table):
    return {
        job_id: json.loads(body)
        for job_id, body in collect_sorted_rows(table.read(), "job_id", "body")
    }


def make_asset_row(kind, asset_id, body, side="source"):
    return {"kind": kind, "asset_id": asset_id, "body": body, "side": side}


def job(asset_id, body, side="source"):
    return make_asset_row("job", asset_id, body, side)


def test_migrate_jobs_cleans_definitions_and_assigns_unused_ids(spark, input_dir):
    source_defs = read_asset_definitions(input_dir, "source", "job")
    existing_mapping = read_id_mapping(input_dir)
    used_ids = {
        (workspace_id, job_id)
        for workspace_id, _, job_id in source_defs
        | read_asset_definitions(input_dir, "destination", "job")
    }
    used_ids |= {
        (workspace_id, new_id)
        for (workspace_id, kind, _), new_id in existing_mapping.items()
        if kind == "job"
    }
    rows = migrate_jobs(spark, input_dir).collect()
    assert sorted((row.workspace_id, row.old_id) for row in rows) == sorted(
        read_listed_job_ids(input_dir)
    )
    for row in rows:
        key = (row.workspace_id, "job", row.old_id)
        if source_defs.get(key) is None:
            assert row[2:] == ("failed", None, None, None, None, None)
            continue
        cleaned = clean_job(source_defs[key])
        assert serialize_strict(json.loads(row.clean_json)) == serialize_strict(cleaned)
        assert (row.job_name, row.kept_keys) == (
            get_typed_field(cleaned, "name", str, "unknown"),
            sorted(cleaned),
        )
        if key in existing_mapping:
            assert (row.status, row.earlier_id, row.new_id) == (
                "exists",
                existing_mapping[key],
                existing_mapping[key],
            )
        else:
            assert (row.status, row.earlier_id) == ("created", None)
            assert (
                int(row.new_id) > 0 and (row.workspace_id, row.new_id) not in used_ids
            )
            used_ids.add((row.workspace_id, row.new_id))


@pytest.mark.parametrize("same_run", [True, False])
def test_retry_after_interruption_does_not_duplicate_jobs(
    spark, estate, run, stop_at, same_run
):
    listing = {"kind": "jobs", "body": [{"job_id": job_id} for job_id in (1, 2, 3, 4)]}
    definitions = [job("1", {"name": 'a, "b"'}), job("2", {}), job("3", "{cut")]
    data_dir = estate(api_listings=[listing], asset_definitions=definitions)
    with stop_at("jobs/id_mapping"):
        migrate_jobs(spark, data_dir, run)
    created_jobs = collect_sorted_rows(
        run.destination("jobs").read(), "old_id", "job_id"
    )
    assert created_jobs == [("1", "5"), ("2", "6")]

    retry_df = migrate_jobs(spark, data_dir, run if same_run else run.next())
    assert (
        collect_sorted_rows(retry_df.filter("status != 'failed'"), "old_id", "new_id")
        == created_jobs
    )
    assert (
        collect_sorted_rows(run.destination("jobs").read(), "old_id", "job_id")
        == created_jobs
    )
    assert collect_sorted_rows(
        run.quarantine("jobs").read(), "old_id", "reason", "body"
    ) == [
        ("3", "not a JSON object", "{cut"),
        ("4", "not fetched", None),
    ]
    csv_paths = Path(run.export_dir).glob("jobs/id_mapping_csv/*/*.csv")
    csv_rows = [
        row
        for path in csv_paths
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(
        (row["old_id"], row["new_id"], row["job_name"]) for row in csv_rows
    ) == [
        ("1", "5", 'a, "b"'),
        ("2", "6", "unknown"),
        ("3", "", ""),
        ("4", "", ""),
    ]


def test_restarting_superseded_run_does_not_duplicate_jobs(spark, estate, run, stop_at):
    data_dir = estate(
        api_listings=[{"kind": "jobs", "body": [{"job_id": 1}]}],
        asset_definitions=[job("1", {})],
    )
    with stop_at("destination/jobs"):
        migrate_jobs(spark, data_dir, run)
    migrate_jobs(spark, data_dir, run.next())
    migrate_jobs(spark, data_dir, run)
    assert (
        run.destination("jobs").read().count()
        == run.export("jobs/id_mapping").read().count()
        == 1
    )


def test_incremental_run_continues_job_id_sequence(spark, estate, run):
    def migrate(*job_ids):
        listing = {"kind": "jobs", "body": [{"job_id": job_id} for job_id in job_ids]}
        data_dir = estate(
            api_listings=[listing],
            asset_definitions=[job(str(job_id), {}) for job_id in job_ids],
        )
        return collect_sorted_rows(
            migrate_jobs(spark, data_dir, run.next()), "old_id", "status", "new_id"
        )

    assert migrate(5) == [("5", "created", "6")]
    assert migrate(1, 5) == [("1", "created", "7"), ("5", "exists", "6")]
    assert collect_sorted_rows(
        run.export("jobs/id_mapping").read(), "old_id", "new_id"
    ) == [("1", "7"), ("5", "6")]


def test_migrate_clusters_cleans_definitions_and_remaps_policy_ids(
    spark, input_dir, run
):
    source_defs = read_asset_definitions(input_dir, "source", "cluster")
    id_mapping = read_id_mapping(input_dir)
    rows = migrate_clusters(spark, input_dir, run).collect()
    assert len(rows) == len(source_defs)
    for row in rows:
        definition = source_defs[row.workspace_id, "cluster", row.asset_id]
        if definition is None:
            assert row[2:] == ("failed", None, None, None, None, None)
            continue
        old_id = get_typed_field(definition, "policy_id", str)
        new_id = id_mapping.get((row.workspace_id, "policy", old_id))
        cleaned = drop_keys(definition, "cluster_id", "state", "creator_user_name") | (
            {"policy_id": new_id} if new_id else {}
        )
        status = "unmapped_policy" if old_id is not None and new_id is None else "ready"
        assert row[2:7] == (
            status,
            get_typed_field(definition, "cluster_name", str, "unknown"),
            old_id,
            new_id,
            sorted(cleaned),
        )
        assert serialize_strict(json.loads(row.clean_json)) == serialize_strict(cleaned)
    assert run.quarantine("clusters").read().count() == list(
        source_defs.values()
    ).count(None)


def test_other_assets_are_cleaned_by_kind(spark, input_dir):
    source_defs = {
        key: value
        for key, value in read_asset_definitions(input_dir, "source").items()
        if key[1] not in ("job", "cluster")
    }
    rows = migrate_other_assets(spark, input_dir).collect()
    assert len(rows) == len(source_defs)
    for row in rows:
        settings = source_defs[row[:3]]
        if settings is None:
            assert row[3:] == ("failed", None, None, None, None)
            continue
        if row.kind == "pipeline":
            settings = get_typed_field(settings, "spec", dict, settings)
        cleaned = drop_keys(
            settings,
            "id",
            "state",
            "created_time",
            "creator_user_name",
            f"{row.kind}_id",
        )
        name = get_typed_field(settings, "name", str, "unknown")
        assert row[3:7] == (
            "ready",
            name,
            sorted(cleaned),
            sorted(settings.keys() - cleaned.keys()),
        )
        assert serialize_strict(json.loads(row.clean_json)) == serialize_strict(cleaned)


def test_applies_custom_cleaning_rules_and_partitions_export_by_kind(
    spark, estate, run
):
    body = {"id": 1, "inner": {"id": 2, "owner": "x"}}
    data_dir = estate(
        asset_definitions=[
            {"kind": kind, "asset_id": "a", "body": body}
            for kind in ("alert", "policy")
        ]
    )
    migrate_other_assets(
        spark,
        data_dir,
        run,
        rules={"alert": CleaningRule(remove=["owner"], envelope="inner")},
    )
    json_by_partition = {
        path.parent.name: path.read_text()
        for path in Path(run.export_dir).glob("assets/*/*/*.json")
    }
    assert {
        partition: json.loads(json.loads(text)["clean_json"])
        for partition, text in json_by_partition.items()
    } == {
        "kind=alert": {"id": 2},
        "kind=policy": {"inner": body["inner"]},
    }


def test_reconciles_job_definitions_as_json(spark, input_dir):
    destination_defs = read_asset_definitions(input_dir, "destination", "job")
    id_mapping = read_id_mapping(input_dir)
    expected = []
    for (workspace_id, kind, old_id), source_def in read_asset_definitions(
        input_dir, "source", "job"
    ).items():
        new_id = id_mapping.get((workspace_id, kind, old_id))
        differences = []
        if (workspace_id, kind, new_id) not in destination_defs:
            status = "unmapped" if new_id is None else "missing"
        elif source_def is None or destination_defs[workspace_id, kind, new_id] is None:
            status = "unreadable"
        else:
            source, destination = clean_job(source_def), clean_job(
                destination_defs[workspace_id, kind, new_id]
            )
            fields = ("job_clusters", "name", "schedule", "tasks")
            differences = [
                name
                for name in fields
                if normalize_json(source.get(name))
                != normalize_json(destination.get(name))
            ]
            status = "different" if differences else "identical"
        expected.append((workspace_id, old_id, new_id, status, differences))
    assert collect_sorted_rows(
        reconcile_job_definitions(spark, input_dir)
    ) == sort_rows(expected)


def test_remaps_warehouse_ids_in_dashboards_and_alerts(spark, input_dir):
    id_mapping = read_id_mapping(input_dir)
    source_defs = read_asset_definitions(
        input_dir, "source", "dashboard"
    ) | read_asset_definitions(input_dir, "source", "alert")
    rows = remap_warehouse_references(spark, input_dir).collect()
    assert len(rows) == len(source_defs)
    for row in rows:
        if (definition := source_defs[row[:3]]) is None:
            assert row[3:] == ("failed", None, None, None)
            continue
        old_id = get_typed_field(definition, "warehouse_id", str)
        new_id = id_mapping.get((row.workspace_id, "warehouse", old_id))
        assert row[3:6] == (
            "unmapped_warehouse" if old_id is not None and new_id is None else "ready",
            old_id,
            new_id,
        )
        expected = remap_reference(
            row.workspace_id, row.kind, clean_asset(row.kind, definition), id_mapping
        )
        assert serialize_strict(json.loads(row.clean_json)) == serialize_strict(
            expected
        )


def test_reconciles_asset_definitions_as_json(spark, input_dir):
    destination_defs = read_asset_definitions(input_dir, "destination")
    id_mapping = read_id_mapping(input_dir)
    expected = []
    for (workspace_id, kind, old_id), source_def in read_asset_definitions(
        input_dir, "source"
    ).items():
        new_id = id_mapping.get((workspace_id, kind, old_id))
        differences = []
        if kind == "job":
            continue
        if (workspace_id, kind, new_id) not in destination_defs:
            status = "unmapped" if new_id is None else "missing"
        elif source_def is None or destination_defs[workspace_id, kind, new_id] is None:
            status = "unreadable"
        else:
            source = remap_reference(
                workspace_id, kind, clean_asset(kind, source_def), id_mapping
            )
            destination = clean_asset(
                kind, destination_defs[workspace_id, kind, new_id]
            )
            differences = sorted(
                k
                for k in source | destination
                if normalize_json(source.get(k)) != normalize_json(destination.get(k))
            )
            referenced_kind = {
                "cluster": "policy",
                "dashboard": "warehouse",
                "alert": "warehouse",
            }.get(kind)
            referenced_id = get_typed_field(source_def, f"{referenced_kind}_id", str)
            is_unresolved = (
                referenced_id
                and (workspace_id, referenced_kind, referenced_id) not in id_mapping
            )
            status = (
                "different"
                if differences
                else "unresolved" if is_unresolved else "identical"
            )
        expected.append((workspace_id, kind, old_id, new_id, status, differences))
    assert collect_sorted_rows(
        reconcile_asset_definitions(spark, input_dir)
    ) == sort_rows(expected)


def test_cluster_with_stale_policy_id_is_reported_as_different(spark, estate):
    source_def = {"policy_id": "p", "state": "RUNNING", "workers": 2, "pool": None}
    data_dir = estate(
        asset_definitions=[
            make_asset_row("cluster", "a", source_def),
            make_asset_row("cluster", "b", source_def),
            make_asset_row(
                "cluster",
                "A",
                {"policy_id": "P", "state": "STOPPED", "workers": 2.0},
                "destination",
            ),
            make_asset_row(
                "cluster",
                "B",
                {"policy_id": "p", "workers": 2, "added": False},
                "destination",
            ),
        ],
        mapping_lines=[
            {"kind": "policy", "line_text": "p,P,"},
            {"kind": "cluster", "line_text": "a,A,"},
            {"kind": "cluster", "line_text": "b,B,"},
        ],
    )
    actual = collect_sorted_rows(
        reconcile_asset_definitions(spark, data_dir), "status", "differences"
    )
    assert actual == [("different", ["added", "policy_id"]), ("identical", [])]


def test_asset_with_unmapped_reference_is_reported_as_unresolved(spark, estate):
    definitions = [
        make_asset_row("cluster", "a", {"policy_id": "p"}),
        make_asset_row("cluster", "A", {"policy_id": "p"}, "destination"),
    ]
    data_dir = estate(
        asset_definitions=definitions,
        mapping_lines=[{"kind": "cluster", "line_text": "a,A,"}],
    )
    assert collect_sorted_rows(
        reconcile_asset_definitions(spark, data_dir), "status"
    ) == [("unresolved",)]


def test_duplicate_assets_exclude_currently_mapped_ids(spark, estate):
    lines = [
        "1,10,first",
        "1,11,again",
        "1,12,kept",
        "1,?,failed",
        "2,13,deleted",
        "2,20,reused",
        "2,21,",
        "3,20,",
    ]
    destination_defs = {
        "10": {"schedule": {}},
        "11": "",
        "12": {"schedule": {}},
        "20": {},
        "21": {},
    }
    data_dir = estate(
        asset_definitions=[
            job(job_id, body, "destination")
            for job_id, body in destination_defs.items()
        ],
        mapping_lines=[{"kind": "job", "line_text": line} for line in lines],
    )
    duplicates = collect_sorted_rows(
        find_duplicate_assets(spark, data_dir),
        "asset_id",
        "old_id",
        "kept_id",
        "active",
    )
    assert duplicates == [("10", "1", "12", True), ("11", "1", "12", False)]


def test_checks_pipeline_and_dashboard_inputs_in_source_and_destination(
    spark, sample_dir
):
    sides_by_input = defaultdict(set)
    for row in read_input(sample_dir, "catalog_objects"):
        sides_by_input[row["workspace_id"], "table", row["full_name"].lower()].add(
            row["side"]
        )
    for row in read_input(sample_dir, "workspace_files"):
        name, _, extension = row["file_path"].rpartition(".")
        if extension.lower() in ("py", "sql", "scala", "r"):
            sides_by_input[row["workspace_id"], "notebook", name].add(row["side"])
    expected = []
    for key, definition in read_asset_definitions(sample_dir, "source").items():
        libraries = get_typed_field(
            get_typed_field(definition, "spec", dict, definition), "libraries", list, []
        )
        queries = ";".join(
            get_typed_field(dataset, "query", str, "")
            for dataset in get_typed_field(definition, "datasets", list, [])
        )
        inputs_by_kind = {
            "pipeline": {
                (
                    "notebook",
                    get_typed_field(
                        get_typed_field(library, "notebook", dict), "path", str
                    ),
                )
                for library in libraries
            },
            "dashboard": {
                ("table", name.lower())
                for name in re.findall(r"FROM (\w+\.\w+\.\w+)", queries)
            },
        }
        for dependency in inputs_by_kind.get(key[1], ()):
            sides = sides_by_input[key[0], *dependency]
            status = (
                "ok"
                if "destination" in sides
                else "missing" if sides else "broken_at_source"
            )
            expected += [(*key, *dependency, status)] if dependency[1] else []
    assert {row[-1] for row in expected} >= {"ok", "missing"}
    assert collect_sorted_rows(check_asset_inputs(spark, sample_dir)) == sort_rows(
        expected
    )


def test_deduplicates_inputs_from_edge_case_queries_and_libraries(spark, estate):
    queries = [
        "select 1 from\nC.s.T join c.s.é ON x",
        "SELECT valid_from c.s.alias FROM c.s.t, short.name",
        None,
    ]
    data_dir = estate(
        asset_definitions=[
            make_asset_row(
                "dashboard",
                "d",
                {"datasets": [7, *({"query": query} for query in queries)]},
            ),
            make_asset_row(
                "pipeline",
                "p",
                {
                    "libraries": [
                        {"notebook": {"path": path}} for path in ("/n", "/n", "", 1)
                    ]
                },
            ),
            make_asset_row("pipeline", "unreadable", None),
        ],
        catalog_objects=[
            {"full_name": "c.S.t", "object_type": "VIEW", "side": "destination"}
        ],
        workspace_files=[
            {"file_path": "/n.PY"},
            {"file_path": "/n", "side": "destination"},
        ],
    )
    actual = collect_sorted_rows(
        check_asset_inputs(spark, data_dir), "input_name", "status"
    )
    assert actual == [("/n", "missing"), ("c.s.t", "ok"), ("c.s.é", "broken_at_source")]


def test_table_extraction_handles_quotes_comma_joins_and_subqueries_and_ignores_comments(
    spark, estate
):
    expected_by_query = {
        "SELECT * FROM `c`.`my (s)`.`where`": ["c.my (s).where"],
        "SELECT t.a.b, u.a.b FROM c.s.one t, c . s.two AS u ORDER BY x, t.a.b": [
            "c.s.one",
            "c.s.two",
        ],
        "SELECT 'FROM c.s.no' -- FROM c.s.no\n FROM /* JOIN c.s.no */ c.s.order": [
            "c.s.order"
        ],
        "FROM (SELECT f(1, t.a.b) FROM c.s.in WHERE g(x)) q, c.s.out JOIN c.s.j ON h(1, t.a.b), c.s.z": [
            *("c.s.in", "c.s.j", "c.s.out", "c.s.z")
        ],
        "SELECT * FROM unqualified": ["SELECT * FROM unqualified"],
    }
    data_dir = estate(
        asset_definitions=[
            make_asset_row("dashboard", query, {"datasets": [{"query": query}]})
            for query in expected_by_query
        ]
    )
    assert collect_sorted_rows(
        check_asset_inputs(spark, data_dir), "asset_id", "input_name", "status"
    ) == sorted(
        (query, name, "unparsed" if name == query else "broken_at_source")
        for query in expected_by_query
        for name in expected_by_query[query]
    )


def test_quarantines_unparseable_assets_with_reason(spark, estate, run):
    # These unparseable JSON bodies are synthetic test data.
    bodies = {
        "cut": '{"a":',
        "mimic": '{"a":1},"end of document"',
        "mimic and close": '{"a":1},"end of document"]',
        "very deep": '{"a":' * 1100 + "1" + "}" * 1100,
    }
    data_dir = estate(
        asset_definitions=[
            make_asset_row("alert", asset_id, body) for asset_id, body in bodies.items()
        ]
    )
    assert (
        collect_sorted_rows(migrate_other_assets(spark, data_dir, run), "status")
        == [("failed",)] * 4
    )
    reasons = ["not a JSON object"] * 3 + ["beyond the limits of the JSON parser"]
    assert collect_sorted_rows(
        run.quarantine("assets").read(), "asset_id", "body", "reason"
    ) == [*zip(bodies, bodies.values(), reasons)]


@pytest.mark.parametrize("depth", [1100, 6000])
def test_schema_profile_has_no_nesting_depth_limit(spark, estate, depth):
    body = '{"":[' * depth + '"]"' + "]}" * depth
    bodies = [body, body[:-1], body + "}", body.replace("]}", "}]"), '{"a":NaN}']
    profile_df = profile_definition_schema(
        spark,
        estate(asset_definitions=[job(str(i), text) for i, text in enumerate(bodies)]),
    )
    totals = collect_sorted_rows(profile_df.groupBy("json_type").sum("occurrences"))
    assert totals == [("array", depth), ("object", depth - 1), ("string", 1)]


def test_schema_profile_counts_all_nested_values(spark, input_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path, value):
        yield path, json_types.get(type(value), "number")
        for key in value if isinstance(value, dict) else ():
            yield from walk(f"{path}.{key}", value[key])
        for element in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", element)

    counts_by_field = defaultdict(Counter)
    for key, definition in read_asset_definitions(input_dir, "source").items():
        for field in list(walk("$", definition))[1:]:
            counts_by_field[key[1], *field][key] += 1
    expected = [
        (*field, counts.total(), len(counts), len({key[0] for key in counts}))
        for field, counts in counts_by_field.items()
    ]
    assert collect_sorted_rows(
        profile_definition_schema(spark, input_dir)
    ) == sort_rows(expected)


def test_schema_profile_handles_deep_nesting_and_invalid_unicode_keys(spark, estate):
    # The unpaired surrogate is synthetic test data.
    nested_json = '{"a":' * 300 + "1" + "}" * 300
    definitions = [
        job("1", nested_json),
        job("2", r'{"\ud800": []}'),
        make_asset_row("alert", "no fields", {}),
    ]
    profile_df = profile_definition_schema(spark, estate(asset_definitions=definitions))
    assert collect_sorted_rows(
        profile_df.filter("json_type != 'object'"), "field_path"
    ) == [("$.?",), ("$" + ".a" * 300,)]


def test_remapping_preserves_json_types_task_order_and_other_fields(spark, estate, run):
    def make_tasks(cluster_id, job_id):
        nested_task = {"task": {"existing_cluster_id": "1"}}
        return [
            {
                "existing_cluster_id": cluster_id,
                "for_each_task": nested_task,
                "sql_task": {"warehouse_id": "1"},
            },
            "not a task",
            {"run_job_task": {"job_id": job_id, "wait": 0.5}},
            {"run_job_task": {"job_id": "1"}, "existing_cluster_id": 1},
        ]

    lines = [
        ("cluster", "1,2,a"),
        ("cluster", "2,3,chained"),
        ("job", "1,9007199254740993,b"),
    ]
    data_dir = estate(
        asset_definitions=[
            job("1", {"job_id": 1, "settings": {"tasks": make_tasks("1", 1)}}),
            job("2", {"tasks": []}),
        ],
        mapping_lines=[{"kind": kind, "line_text": text} for kind, text in lines],
    )
    remap_task_references(spark, data_dir, run)
    assert collect_job_bodies(run.export("jobs/remapped")) == {
        "1": {"job_id": 1, "settings": {"tasks": make_tasks("2", 9007199254740993)}},
        "2": {"tasks": []},
    }


def test_cutover_pauses_source_schedules_before_activating_destination(
    spark, estate, run, stop_at
):
    def make_scheduled_job(cron, **schedule_fields):
        return {
            "name": "n",
            "schedule": {"quartz_cron_expression": cron, **schedule_fields},
        }

    data_dir = estate(
        asset_definitions=[
            job("1", {"job_id": 1, "settings": make_scheduled_job("a")}),
            job("2", make_scheduled_job("b", pause_status="UNPAUSED")),
            job("3", make_scheduled_job("c", pause_status="PAUSED")),
            job("11", {"settings": {"name": "n"}}, "destination"),
            job("12", make_scheduled_job("own", pause_status="PAUSED"), "destination"),
            job("13", make_scheduled_job("c", pause_status="PAUSED"), "destination"),
        ],
        mapping_lines=[
            {"kind": "job", "line_text": f"{job_id},1{job_id},n"}
            for job_id in (1, 2, 3)
        ],
    )
    with stop_at("edited_definitions"):
        cutover_schedules(spark, data_dir, run)
    assert collect_job_bodies(run.export("cutover/source_jobs")) == {
        "1": {"job_id": 1, "settings": make_scheduled_job("a", pause_status="PAUSED")},
        "2": make_scheduled_job("b", pause_status="PAUSED"),
        "3": make_scheduled_job("c", pause_status="PAUSED"),
    }
    for retry_run in (run, run.next()):
        cutover_schedules(spark, data_dir, retry_run)
        jobs = collect_sorted_rows(
            MigratedEstate(data_dir, run).destination("asset_definitions"),
            "asset_id",
            "body",
        )
        assert {job_id: json.loads(body) for job_id, body in jobs} == {
            "11": {"settings": make_scheduled_job("a", pause_status="UNPAUSED")},
            "12": make_scheduled_job("own", pause_status="UNPAUSED"),
            "13": make_scheduled_job("c", pause_status="PAUSED"),
        }


def test_mapping_csv_round_trip_preserves_names(spark, odd_dir, run):
    mapping_df = compact_id_mapping(spark, odd_dir, run)
    exported_df = read_mapping_csv(run)
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        mapping_df, *exported_df.columns
    )
    total_attempts = sum(
        attempts for (attempts,) in collect_sorted_rows(mapping_df, "attempts")
    )
    assert total_attempts + run.quarantine("mapping_lines").read().count() == len(
        read_input(odd_dir, "mapping_lines")
    )


def test_load_definitions_handles_empty_and_corrupt_files(spark, tmp_path, run):
    # The corrupt file contents are synthetic test data.
    files = {
        "1/job_7.json": b'{\n "name": "outer",\n "settings": {"tasks": [{}, {}]}\n}',
        "1/job_a%2Fb+c.json": b"{}",
        "2/job_8.json": b"",
        "2/job_9.json": b'{"name": "\xff"}',
        "2/notes.txt": b"stray",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    assert collect_sorted_rows(load_definitions(spark, str(tmp_path / "in"), run)) == [
        (1, "7", len(files["1/job_7.json"]), "ok", "outer", 2),
        (1, "a/b+c", 2, "ok", "unknown", 0),
        (2, "8", 0, "empty", None, None),
        (2, "9", 13, "corrupt", None, None),
    ]
    exported_rows = collect_sorted_rows(
        run.export("definitions/jobs").read(), "file_path", "body"
    )
    assert exported_rows == [
        (f"file:{tmp_path}/in/{name}", files[name].decode()) for name in list(files)[:2]
    ]
    assert collect_sorted_rows(
        run.quarantine("definition_files").read(), "content", "reason"
    ) == [
        (None, "outside the expected layout"),
        (b"", "not a JSON object"),
        (files["2/job_9.json"], "not a JSON object"),
    ]
