from pathlib import Path

import pytest

from lakeferry.functions.hashing import fingerprint
from lakeferry.migration import backup_tables, sync_tables, upsert_by_time
from lakeferry.migration.tables import read_backup, upsert_by_content
from lakeferry.session import create_local_dataframe
from lakeferry.sources.stored import StoredTable
from lakeferry.verification import preflight, reconcile_rows
from lakeferry.verification.tables import overwrite_and_verify
from tests.support import (
    NOON,
    after_noon,
    assert_same_rows,
    get_file_mtimes,
    query_duckdb,
    collect_sorted_rows,
    measure_shuffle,
)

NAN = float("nan")


@pytest.fixture
def store(spark, tmp_path):
    def write_input_table(name, rows, schema):
        create_local_dataframe(spark, rows, schema).write.mode("overwrite").parquet(
            f"{tmp_path}/input/{name}.parquet"
        )
        return f"{tmp_path}/input"

    return write_input_table


def test_backup_metrics_match_source_tables(spark, sample_dir, run):
    backups = backup_tables(spark, sample_dir, run).collect()
    assert [backup.table_name for backup in backups] == [
        "orders",
        "lineitem",
        "documents",
        "embeddings",
    ]
    for name, *metrics, _, verified in backups:
        columns = read_backup(run, name).columns
        null_count_sql = " + ".join(f"count(*) - count({column})" for column in columns)
        _, [expected_metrics] = query_duckdb(
            sample_dir,
            f"SELECT count(*), count(DISTINCT {columns[0]}), {null_count_sql} FROM {name}",
        )
        assert verified and tuple(metrics) == expected_metrics


def test_interrupted_or_unverified_backup_never_becomes_current(
    spark, store, run, stop_at
):
    backup_tables(spark, store("t", [(1,), (1,), (None,)], "k int"), run, ["t"])
    first_backup_mtimes = get_file_mtimes(f"{run.export_dir}/backups")
    second_run = run.next()
    with stop_at("backup_manifest"):
        backup_tables(spark, store("t", [(2,)], "k int"), second_run, ["t"])
    restart_report = backup_tables(
        spark, store("t", [(3,)], "k int"), second_run, ["t"]
    )
    assert collect_sorted_rows(restart_report, "verified") == [(False,)]
    assert collect_sorted_rows(read_backup(run, "t")) == [(None,), (1,), (1,)]

    backup_tables(spark, store("t", [(4,)], "k int"), run.next(), ["t"])
    assert collect_sorted_rows(read_backup(run, "t")) == [(4,)]
    assert (
        first_backup_mtimes.items()
        <= get_file_mtimes(f"{run.export_dir}/backups").items()
    )


def test_sync_upserts_by_content_and_isolates_failures_per_table(spark, store, run):
    schema = "k int, v double, tags array<string>"
    source_rows = [(1, NAN, [None]), (2, None, []), (3, 1.0, None), (None, 0.0, None)]
    stale_rows = [(1, NAN, [None]), (2, None, None), (9, 9.0, None), (None, 0.0, None)]
    run.next().destination("tables/good").replace(
        create_local_dataframe(spark, stale_rows, schema)
    )
    store("good", source_rows, schema)
    input_dir = store("repeats", [(1, 1.0, None), (1, 2.0, None)], schema)
    keys_by_table = dict.fromkeys(["absent", "repeats", "good"], ["k"])
    null_metrics = (None,) * 5
    assert collect_sorted_rows(sync_tables(spark, input_dir, keys_by_table, run)) == [
        ("absent", "error", *null_metrics),
        ("good", "ok", 1, 1, 2, 1, 5),
        ("repeats", "error", *null_metrics),
    ]
    assert_same_rows(
        collect_sorted_rows(run.destination("tables/good").read()),
        [*source_rows, stale_rows[2]],
    )
    assert collect_sorted_rows(
        run.export("tables/run_log").read(), "successes", "errors"
    ) == [(1, 2)]

    mtimes_before = get_file_mtimes(f"{run.destination_dir}/tables/good")
    store("absent", source_rows, schema)
    restart_report = collect_sorted_rows(
        sync_tables(spark, input_dir, keys_by_table, run)
    )
    assert restart_report[:2] == [
        ("absent", "ok", 4, 0, 0, 0, 4),
        ("good", "ok", 1, 1, 2, 1, 5),
    ]
    assert get_file_mtimes(f"{run.destination_dir}/tables/good") == mtimes_before
    assert collect_sorted_rows(
        sync_tables(spark, input_dir, {"good": ["k"]}, run.next())
    ) == [("good", "ok", 0, 0, 4, 1, 5)]


def test_upsert_by_time_keeps_latest_row_and_flags_skipped_differences(
    spark, run, stop_at
):
    schema = "k int, v string, at timestamp_ntz"
    next_day = after_noon(days=1)
    source_df = create_local_dataframe(
        spark,
        [(1, "a", next_day), (2, "b", NOON), (3, "c", None), (4, "d", NOON)],
        schema,
    )
    stale_df = create_local_dataframe(
        spark,
        [(1, "old", NOON), (2, "old", NOON), (3, "c", NOON), (5, "e", NOON)],
        schema,
    )
    run.next().destination("t").replace(stale_df)

    def run_upsert(current_run):
        return upsert_by_time(
            source_df, current_run.destination("t"), ["k"], "at", ["v"]
        )

    with stop_at("destination/t"):
        run_upsert(run)
    assert collect_sorted_rows(run.destination("t").read()) == collect_sorted_rows(
        stale_df
    )
    assert collect_sorted_rows(run_upsert(run)) == [
        (1, "a", next_day, "copy_newer", False),
        (2, "old", NOON, "skip", True),
        (3, "c", NOON, "skip", False),
        (4, "d", NOON, "copy_new", False),
        (5, "e", NOON, "keep_extra", False),
    ]
    assert run_upsert(run.next()).filter("action LIKE 'copy%'").isEmpty()


@pytest.mark.parametrize("by_hash", [False, True])
def test_rows_are_reconciled_as_multisets(spark, run, by_hash):
    schema = "k int, a string, b string, v double"
    matching_rows = [(1, None, "x", NAN)] * 2
    source_df = create_local_dataframe(
        spark,
        [*matching_rows, (2, "x", None, 1.0), *[(None, "y", "y", 2.0)] * 3],
        schema,
    )
    destination_df = create_local_dataframe(
        spark, [*matching_rows, (2, None, "x", 1.0), (None, "y", "y", 2.0)], schema
    )
    assert collect_sorted_rows(
        reconcile_rows(source_df, destination_df, ["k"], run, "t", by_hash)
    ) == [(None, 3, 1, 2, 0), (2, 1, 1, 1, 1)]
    summary = run.export("reconciliation/t/verdict").read()
    assert collect_sorted_rows(
        summary, "source_rows", "destination_rows", "verdict"
    ) == [(6, 4, "FAIL")]
    differences_df = run.export("reconciliation/t/differences").read()
    assert collect_sorted_rows(differences_df, "source_rows", "destination_rows") == [
        (0, 1),
        (1, 0),
        (3, 1),
    ]

    assert reconcile_rows(
        source_df, source_df.repartition(3), ["k"], run, "same", by_hash
    ).isEmpty()
    [summary] = run.export("reconciliation/same/verdict").read().collect()
    assert (
        summary.verdict == "PASS"
        and summary.source_fingerprint == summary.destination_fingerprint
    )


@pytest.mark.parametrize(
    "lost, expected, rows_read",
    [(0, [], [100, 100]), (1, [(9, 10, 9, 1, 0)], [200, 99])],
)
def test_reconciliation_rescans_only_source_and_only_on_mismatch(
    spark, run, lost, expected, rows_read
):
    def make_instrumented_df(row_count, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        df = spark.range(row_count, numPartitions=2).selectExpr("id div 10 AS k", "id")
        return df.mapInArrow(count_rows, df.schema)

    accumulators = [spark.sparkContext.accumulator(0) for _ in range(2)]
    source_df, destination_df = map(
        make_instrumented_df, [100, 100 - lost], accumulators
    )
    assert (
        collect_sorted_rows(reconcile_rows(source_df, destination_df, ["k"], run, "t"))
        == expected
    )
    assert [accumulator.value for accumulator in accumulators] == rows_read


def test_reconciliation_shuffles_each_column_once(spark, run, monkeypatch):
    original_replace = StoredTable.replace
    shuffle_sizes = {}

    def measure_and_replace(table, df):
        shuffle_sizes[Path(table.path).name] = measure_shuffle(df, "dataSize")
        return original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", measure_and_replace)
    source_df = spark.range(100).selectExpr(
        "nullif(id, 0) AS column_1", "id % 3 AS column_0", "id AS row"
    )
    mismatches_df = reconcile_rows(
        source_df, source_df.filter("row > 0"), ["column_0", "column_1"], run, "t"
    )
    assert collect_sorted_rows(mismatches_df) == [(0, None, 1, 0, 1, 0)]
    [difference] = run.export("reconciliation/t/differences").read().collect()
    group_key = {"column_0": 0, "column_1": None}
    assert difference.asDict(True) == dict(
        group=group_key, row=group_key | {"row": 0}, source_rows=1, destination_rows=0
    )
    # Eight bytes each for the null bitmap, three columns and two counts.
    assert shuffle_sizes["differences"] <= 199 * 6 * 8


def assert_comparison_summary(run, source_df, destination_df, expected_verdict):
    [summary] = run.export("reconciliation/t/verdict").read().collect()
    assert summary.verdict == expected_verdict
    for side, df in {"source": source_df, "destination": destination_df}.items():
        stored_fingerprint = (
            f"{summary[f'{side}_rows']}:{summary[f'{side}_fingerprint']}"
        )
        assert collect_sorted_rows(df.agg(fingerprint(df.schema))) == [
            (stored_fingerprint,)
        ]


@pytest.mark.parametrize(
    "source, destination, expected",
    [
        ([], [], []),
        ([(None, None, None)] * 2, [], [(None, 2, 0, 2, 0)]),
        ([], [(1, "", NAN)] * 3, [(1, 0, 3, 0, 3)]),
        ([(1, "a", -0.0), (1, None, NAN)] * 2, [(1, "a", 0.0), (1, None, NAN)] * 2, []),
        (
            [(1, "", 1.0), (1, "a", 1.0), (1, "a", 1.0)],
            [(1, None, 1.0), (1, "a", 1.0)],
            [(1, 3, 2, 2, 1)],
        ),
    ],
)
def test_empty_null_and_duplicate_rows_are_counted_and_fingerprinted(
    spark, run, source, destination, expected
):
    schema = "k int, side string, `a.b` double"
    source = create_local_dataframe(spark, source, schema)
    destination = create_local_dataframe(spark, destination, schema)
    assert (
        collect_sorted_rows(reconcile_rows(source, destination, ["k"], run, "t"))
        == expected
    )
    assert_comparison_summary(run, source, destination, "FAIL" if expected else "PASS")


def test_empty_stored_tables_pass_reconciliation(spark, store, run):
    empty_df = spark.read.parquet(f"{store('t', [], 'k int, v string')}/t.parquet")
    assert (
        collect_sorted_rows(reconcile_rows(empty_df, empty_df, ["k"], run, "t")) == []
    )
    assert_comparison_summary(run, empty_df, empty_df, "PASS")


@pytest.mark.parametrize(
    "values",
    [
        ["array(struct(double('-0.0')), NULL)", "array(struct(0d), NULL)"],
        ["map('a', 1, 'b', 2, 'c', NULL)", "map('c', NULL, 'b', 2, 'a', 1)"],
        ["parse_json('[1]')", "parse_json('[ 1 ]')"],
        ["collate('a', 'UTF8_LCASE')", "collate('A', 'UTF8_LCASE')"],
        ["int(1)", "bigint(1)"],
    ],
)
def test_fingerprints_use_original_values_from_each_side(spark, run, values):
    source_df, destination_df = (
        spark.range(2).selectExpr("id", f"{value} AS v") for value in values
    )
    assert (
        collect_sorted_rows(reconcile_rows(source_df, destination_df, ["id"], run, "t"))
        == []
    )
    assert_comparison_summary(run, source_df, destination_df, "PASS")


def test_reconciliation_interrupted_before_summary_completes_on_restart(
    spark, run, stop_at
):
    source_df = spark.range(3)
    destination_df = spark.range(1, 4)
    with stop_at("t/verdict"):
        reconcile_rows(source_df, destination_df, ["id"], run, "t")
    assert collect_sorted_rows(
        reconcile_rows(source_df, destination_df, ["id"], run, "t")
    ) == [(0, 1, 0, 1, 0), (3, 0, 1, 0, 1)]
    assert_comparison_summary(run, source_df, destination_df, "FAIL")


def test_exact_comparison_detects_differences_despite_hash_collision(spark, run):
    colliding_rows = [(1, 10, 5), (1, 11, 4938821721829209809)]
    source_df, destination_df = (
        create_local_dataframe(spark, [row], "k long, a long, b long")
        for row in colliding_rows
    )
    assert reconcile_rows(
        source_df, destination_df, ["k"], run, "hashed", by_hash=True
    ).isEmpty()
    assert collect_sorted_rows(
        reconcile_rows(source_df, destination_df, ["k"], run, "t")
    ) == [(1, 1, 1, 1, 1)]
    assert collect_sorted_rows(
        run.export("reconciliation/t/verdict").read(), "verdict"
    ) == [("FAIL",)]
    run.next().destination("t").replace(destination_df)
    assert upsert_by_content(source_df, run.destination("t"), ["k"])["updated"] == 1


@pytest.mark.parametrize("by_hash", [False, True])
def test_upsert_by_content_writes_only_changed_rows(spark, run, by_hash):
    def make_df(flagged_id):
        return spark.range(100).selectExpr(
            "id", f"map('odd', id = {flagged_id}) AS tags", "parse_json('[1]') AS extra"
        )

    run.next().destination("t").replace(make_df(-1))
    counts = upsert_by_content(make_df(7), run.destination("t"), ["id"], by_hash)
    assert (counts["updated"], counts["rows_after"]) == (1, 100)
    assert collect_sorted_rows(run.destination("t").written(), "id") == [(7,)]
    assert collect_sorted_rows(
        run.destination("t").read().filter("tags.odd"), "id"
    ) == [(7,)]


def test_preflight_reports_every_table(spark, store, run):
    store("fine", [(1, "a"), (1, None), (2, "b")], "k int, v string")
    store("retyped", [(1, "a")], "k bigint, v string")
    input_dir = store("empty", [], "k int, v string")
    # Simulate a corrupt table with a file that is not valid Parquet.
    Path(input_dir, "corrupt.parquet").write_text("not a table")
    expected_schemas = dict.fromkeys(
        ["fine", "empty", "corrupt", "absent"], "k int, v string"
    ) | {"retyped": "w int, k int"}
    assert collect_sorted_rows(preflight(spark, input_dir, expected_schemas, run)) == [
        ("absent", "FAILED", None, None, None, None),
        ("corrupt", "FAILED", None, None, None, None),
        ("empty", "EMPTY", [], 0, 0, 0),
        ("fine", "OK", [], 3, 1, 1),
        ("retyped", "SCHEMA", ["k", "w"], 1, 0, 0),
    ]
    assert get_file_mtimes(run.destination_dir) == {}


def test_overwrite_and_verify_replaces_previous_data_and_detects_missing_rows(
    spark, run, monkeypatch
):
    overwrite_and_verify(spark.range(5), run, "trial")
    assert overwrite_and_verify(spark.range(3), run, "trial").count() == 3
    original_read = StoredTable.read
    monkeypatch.setattr(
        StoredTable, "read", lambda table: original_read(table).filter("id > 0")
    )
    with pytest.raises(RuntimeError, match="does not read back"):
        overwrite_and_verify(spark.range(3), run, "trial")
