"""Test notebook and secret migration. All secret values here are synthetic test data."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from lakeferry.migration import (
    migrate_notebooks,
    migrate_secrets,
    rewrite_notebook_paths,
)
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.plans import placeholder_secret_impact, validate_requests
from tests.support import (
    make_complete_request,
    get_file_mtimes,
    sort_rows,
    parse_json_object,
    read_input,
    collect_sorted_rows,
)

LISTINGS = [
    {"kind": "scopes", "body": ["db", "empty scope"]},
    {"kind": "scopes", "side": "destination", "body": ["theirs"]},
    {
        "kind": "secrets",
        "scope_name": "db",
        "body": {"secrets": [{"key": "user"}, "pass.word"]},
    },
]


def source_rows(folder, table):
    return [row for row in read_input(folder, table) if row["side"] == "source"]


def test_interrupted_import_preserves_previous_files_and_can_be_rerun(
    spark, estate, run, stop_at
):
    def make_files(text):
        source_files = [
            {"file_path": "/a.py", "file_text": text},
            {"file_path": "/lost.py"},
        ]
        return [
            *source_files,
            {"side": "destination", "file_path": "/lost.py", "file_text": "theirs"},
        ]

    migrate_notebooks(spark, estate(workspace_files=make_files("one")), run)
    folder = estate(workspace_files=make_files("two\r\n"))
    second_run = run.next()
    with stop_at("destination/files"):
        migrate_notebooks(spark, folder, second_run)
    assert collect_sorted_rows(
        MigratedEstate(folder, run).destination("workspace_files"), "file_text"
    ) == [("one",), ("theirs",)]
    assert collect_sorted_rows(
        migrate_notebooks(spark, folder, second_run), "file_path", "action", "file_text"
    ) == [
        ("/a.py", "overwritten", "two\r\n"),
        ("/lost.py", "kept", "theirs"),
    ]
    assert collect_sorted_rows(
        run.quarantine("workspace_files").read(), "file_path"
    ) == [("/lost.py",)]


def test_destination_edits_take_precedence_over_previous_imports(spark, estate, run):
    def migrate_and_collect(source_files, destination_files):
        files_by_side = {"source": source_files, "destination": destination_files}
        files = [
            {"side": side, "file_path": p, "file_text": t}
            for side in files_by_side
            for p, t in files_by_side[side].items()
        ]
        return collect_sorted_rows(
            migrate_notebooks(spark, estate(workspace_files=files), run.next()),
            "action",
            "file_text",
        )

    assert migrate_and_collect({"/a": "ours"}, {"/b": "theirs"}) == [
        ("created", "ours"),
        ("kept", "theirs"),
    ]
    initial_mtimes = get_file_mtimes(run.destination_dir)
    assert migrate_and_collect({"/a": "ours"}, {"/b": "edited"}) == [
        ("kept", "edited"),
        ("overwritten", "ours"),
    ]
    assert migrate_and_collect({}, {"/a": "edited too"}) == [("kept", "edited too")]
    assert get_file_mtimes(run.destination_dir) == initial_mtimes
    assert migrate_and_collect({"/a": "ours"}, {"/a": "edited too"}) == [
        ("overwritten", "ours")
    ]
    assert migrate_and_collect({"/a": "ours"}, {}) == [("created", "ours")]


def test_path_rewrites_match_reference_implementation(spark, input_dir):
    mounts = defaultdict(dict)
    for entry in source_rows(input_dir, "catalog_objects"):
        if entry["object_type"] == "MOUNT" and entry["storage_url"]:
            mounts[entry["workspace_id"]][entry["full_name"]] = entry[
                "storage_url"
            ].rstrip("/")
    requests = read_input(input_dir, "migration_requests")
    accounts = {
        request["workspace_id"]: (request["src_account"], request["dst_account"])
        for request in requests
    }

    def rewrite_paths(workspace_id, text):
        tokens = re.split(r"""(['"\r\n])""", text)
        resolution_counts = Counter()
        for index in range(2, len(tokens), 2):
            path = tokens[index].removeprefix("dbfs:")
            if tokens[index - 1] in "'\"" and path.startswith("/mnt/"):
                matching_mounts = [
                    name
                    for name in mounts[workspace_id]
                    if f"{path}/".startswith(f"{name}/")
                ]
                resolution_counts[bool(matching_mounts)] += 1
                if matching_mounts:
                    mount = max(matching_mounts, key=len)
                    tokens[index] = mounts[workspace_id][mount] + path.removeprefix(
                        mount
                    )
        src_account, dst_account = accounts.get(workspace_id, (None, None))
        parts = (
            "".join(tokens).split(f"@{src_account}.")
            if src_account and dst_account
            else ["".join(tokens)]
        )
        return (
            resolution_counts[True],
            resolution_counts[False],
            len(parts) - 1,
            f"@{dst_account}.".join(parts),
        )

    expected = [
        (
            file["workspace_id"],
            file["file_path"],
            *rewrite_paths(file["workspace_id"], file["file_text"]),
        )
        for file in source_rows(input_dir, "workspace_files")
        if file["file_text"] is not None
    ]
    assert collect_sorted_rows(rewrite_notebook_paths(spark, input_dir)) == sort_rows(
        expected
    )


def test_counts_references_to_secrets_with_missing_values(spark, input_dir):
    name_pattern = r'([^"/{}\r\n]+)'
    references = defaultdict(Counter)
    for index, file in enumerate(source_rows(input_dir, "workspace_files")):
        for secret in re.findall(
            rf'secrets\.get\("{name_pattern}", "{name_pattern}"\)',
            file["file_text"] or "",
        ):
            references[file["workspace_id"], *secret]["file", index] += 1
    for index, definition in enumerate(source_rows(input_dir, "asset_definitions")):
        for secret in re.findall(
            r"\{\{secrets/" + f"{name_pattern}/{name_pattern}" + r"\}\}",
            definition["body"] or "",
        ):
            unescaped = (
                re.sub(
                    r"\\u([0-9a-fA-F]{4})", lambda match: chr(int(match[1], 16)), part
                )
                for part in secret
            )
            decoded = (
                part.encode("utf-16", "surrogatepass").decode("utf-16")
                for part in unescaped
            )
            references[definition["workspace_id"], *decoded]["definition", index] += 1
    for request in read_input(input_dir, "migration_requests"):
        for scope, values in (
            parse_json_object(request["secret_values"]) or {}
        ).items():
            for key, value in values.items() if isinstance(values, dict) else ():
                if isinstance(value, str) and value:
                    references.pop((request["workspace_id"], scope, key), None)

    expected = []
    for secret, counts_by_asset in references.items():
        asset_type_counts = Counter(asset_type for asset_type, _ in counts_by_asset)
        expected.append(
            (
                *secret,
                asset_type_counts["file"],
                asset_type_counts["definition"],
                counts_by_asset.total(),
            )
        )
    assert collect_sorted_rows(
        placeholder_secret_impact(spark, input_dir)
    ) == sort_rows(expected)


def test_secret_values_are_written_only_to_destination_secrets_table(
    spark, estate, run, tmp_path
):
    values = {"db": {"user": "made-up-value"}}
    requests = [
        make_complete_request(secret_values=values),
        {"workspace_id": 2, "secret_values": values},
    ]
    folder = estate(migration_requests=requests, api_listings=LISTINGS)
    reports = [
        collect_sorted_rows(job(spark, folder, run))
        for job in (validate_requests, migrate_secrets)
    ]
    assert "made-up-value" not in str(reports)
    output_files = [
        path
        for root in (run.export_dir, run.destination_dir)
        for path in Path(root).rglob("*.parquet")
    ]
    dirs_with_secret = {
        path.parents[1]
        for path in output_files
        if "made-up-value" in str(pq.read_table(path).to_pylist())
    }
    assert dirs_with_secret == {tmp_path / "destination" / "secrets"}
    assert collect_sorted_rows(
        run.destination("secret_scopes").read(), "scope_name"
    ) == [("db",), ("empty scope",), ("theirs",)]
    assert collect_sorted_rows(
        run.export("requests/rejected")
        .read()
        .selectExpr("workspace_id", "size(errors)")
    ) == [(2, 8)]


def test_rerun_fills_placeholders_without_clearing_existing_values(spark, estate, run):
    def migrate_and_read_secrets(values, run_id=None):
        folder = estate(
            migration_requests=[make_complete_request(secret_values={"db": values})],
            api_listings=LISTINGS,
        )
        migrate_secrets(spark, folder, run.next(run_id))
        return collect_sorted_rows(
            run.destination("secrets").read(), "secret_key", "secret_value"
        )

    assert migrate_and_read_secrets({"user": "a"}) == [
        ("pass.word", "PLACEHOLDER_MIGRATE_ME_1741608000"),
        ("user", "a"),
    ]
    assert migrate_and_read_secrets({"pass.word": "b"}) == [
        ("pass.word", "b"),
        ("user", "a"),
    ]
    assert migrate_and_read_secrets({"user": "c"}, "last") == [
        ("pass.word", "b"),
        ("user", "c"),
    ]
    assert collect_sorted_rows(
        run.next("last").destination("secrets").written(), "secret_key"
    ) == [("user",)]
