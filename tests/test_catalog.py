import random
from pathlib import Path

import pytest

from lakeferry.expected import load_expected_sql
from lakeferry.migration import (
    migrate_catalog,
    register_external_tables,
    replay_database,
)
from lakeferry.migration.databases import create_database, get_database_name
from lakeferry.plans import broken_mount_impact
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    query_duckdb,
    collect_sorted_rows,
)


def read_replay_script(run, workspace_id):
    part_files = sorted(
        Path(run.export_dir).glob(f"catalog/replay/*/{workspace_id}/*.sql")
    )
    return "".join(path.read_text() for path in part_files).split("\n;\n")[:-1]


def test_writes_replay_script_per_workspace_in_phase_order(spark, sample_dir, run):
    statements_df = migrate_catalog(spark, sample_dir, run).filter(
        "statement IS NOT NULL"
    )
    sorted_rows = collect_sorted_rows(
        statements_df, "workspace_id", "phase", "full_name", "statement"
    )
    for workspace_id in {row[0] for row in sorted_rows}:
        assert read_replay_script(run, workspace_id) == [
            row[-1] for row in sorted_rows if row[0] == workspace_id
        ]

    script_mtimes = get_file_mtimes(f"{run.export_dir}/catalog/replay")
    assert collect_sorted_rows(run.export("catalog/scripts").read(), "script") == [
        (f"file:{path}",) for path in sorted(script_mtimes)
    ]
    migrate_catalog(spark, sample_dir, run)
    assert get_file_mtimes(f"{run.export_dir}/catalog/replay") == script_mtimes


def test_replay_script_orders_views_after_their_dependencies(spark, estate, run):
    objects = [
        ("a", "VIEW", ["b"]),
        ("b", "VIEW", ["t"]),
        ("0", "VIEW", ["0"]),
        ("t", "MANAGED", None),
    ]
    rows = [
        {"full_name": name, "object_type": kind, "depends_on": deps, "ddl": name}
        for name, kind, deps in objects
    ]
    migrate_catalog(spark, estate(catalog_objects=rows), run, by_dependency=True)
    assert read_replay_script(run, 1) == ["t", "b", "a", "0"]


def test_mount_impact_counts_each_root_once_in_large_dependency_graph(spark, estate):
    rng = random.Random(2)
    tables = [f"t{i}" for i in range(300)]
    dependencies = dict.fromkeys(tables) | {
        "hub": tables[:250],
        "t0": ["v5"],
        "t299": ["t299"],
    }
    for i in range(40):
        dependencies[f"v{i}"] = [
            f"v{i - 1}",
            *rng.sample(tables, 9),
            "hub" if i % 7 == 3 else None,
        ]
        dependencies[f"report{i}"] = ["hub", f"t{i}"]
    objects = [
        {
            "full_name": name,
            "object_type": "VIEW",
            "depends_on": deps,
            "storage_url": "/mnt/a" * (name in tables),
        }
        for name, deps in dependencies.items()
    ]
    data_dir = estate(catalog_objects=objects)
    assert_matches_sql(
        broken_mount_impact(spark, data_dir),
        data_dir,
        load_expected_sql()["broken_mount_impact"],
    )


def test_external_table_counts_match_source_files(spark, sample_dir):
    column_stats = register_external_tables(spark, sample_dir).collect()
    assert ("embeddings", 2, "embedding", "array<float>") in [
        row[:4] for row in column_stats
    ]
    for table, _, column, _, *counts in column_stats:
        assert query_duckdb(
            sample_dir, f"SELECT count(*), count({column}) FROM {table}"
        )[1] == [tuple(counts)]


def test_registering_and_dropping_external_table_does_not_modify_files(
    spark, tmp_path, run
):
    spark.range(3).write.parquet(f"{tmp_path}/shared/t.parquet")
    file_mtimes = get_file_mtimes(tmp_path / "shared")
    database = get_database_name(run, "external")
    for _ in range(2):
        registered_df = register_external_tables(
            spark, f"{tmp_path}/shared", run, ["t"]
        )
        assert collect_sorted_rows(registered_df) == [("t", 1, "id", "bigint", 3, 3)]
    spark.sql(f"DROP TABLE {database}.t")
    assert get_file_mtimes(tmp_path / "shared") == file_mtimes


def test_replayed_database_is_independent_of_source(spark, run):
    source = create_database(run, get_database_name(run, "source"))
    destination = get_database_name(run, "destination")
    spark.sql(
        f"CREATE TABLE {source}.t (k INT, `a b` STRING, day DATE) USING parquet PARTITIONED BY (day)"
    )
    duplicate_row = "(1, 'x', DATE '2025-03-01')"
    spark.sql(
        f"INSERT INTO {source}.t VALUES {duplicate_row}, {duplicate_row}, (2, NULL, NULL)"
    )
    spark.sql(
        f"CREATE VIEW {source}.z_inner AS SELECT k, '{source}.t' AS origin FROM `{source}`.t"
    )
    spark.sql(
        f"CREATE VIEW {source}.a_outer AS SELECT origin, sum(k) AS total FROM {source}.z_inner GROUP BY origin"
    )
    source_rows = collect_sorted_rows(spark.table(f"{source}.t"))

    replay_database(run, source, destination)
    replay_database(run.next(), source, destination)
    assert run.export(f"databases/{source}").read().count() == 3
    spark.sql(f"DROP DATABASE {source} CASCADE")
    assert collect_sorted_rows(spark.table(f"{destination}.t")) == source_rows
    assert collect_sorted_rows(spark.table(f"{destination}.a_outer")) == [
        (f"{source}.t", 4)
    ]


def test_replay_raises_on_destination_row_count_mismatch(spark, run):
    source, destination = (
        create_database(run, get_database_name(run, side))
        for side in ("source", "destination")
    )
    spark.range(2).write.saveAsTable(f"{source}.t")
    spark.range(7, 8).write.saveAsTable(f"{destination}.t")
    with pytest.raises(RuntimeError, match="row count"):
        replay_database(run, source, destination)
