from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from lakeferry import Run
from lakeferry.operators.lineage import (
    materialize,
    materialize_step,
    release,
    releasing_tables,
)
from lakeferry.session import (
    SPARK_ERRORS,
    run_concurrently,
    scratch_folder,
    create_local_dataframe,
)
from lakeferry.sources.stored import KeyedTable
from tests.support import get_file_mtimes, collect_sorted_rows


def test_snapshot_replaces_rows_and_delta_appends_rows(spark, run):
    first_snapshot = run.export("t").replace(spark.range(2)).read()
    assert collect_sorted_rows(
        run.next().export("t").append(spark.range(2, 3)).read()
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        run.next().export("t").replace(spark.range(9, 10)).read()
    ) == [(9,)]
    assert collect_sorted_rows(first_snapshot) == [(0,), (1,)]


def test_write_is_idempotent_per_run_and_preserves_previous_state(spark, run):
    assert run.export("t").before() is None
    run.export("t").append(spark.range(1))
    second_run = run.next()
    second_run.export("t").append(spark.range(1, 2))
    mtimes_before = get_file_mtimes(run.export_dir)
    table = second_run.export("t").append(spark.range(5, 6))
    assert get_file_mtimes(run.export_dir) == mtimes_before
    assert [
        collect_sorted_rows(df)
        for df in (table.before(), table.written(), table.read())
    ] == [[(0,)], [(1,)], [(0,), (1,)]]


def test_failed_write_is_not_visible_and_can_be_retried(spark, run):
    run.next().export("t").replace(spark.range(1))
    with pytest.raises(SPARK_ERRORS):
        run.export("t").replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('lost')) AS id")
        )
    assert collect_sorted_rows(run.export("t").read()) == [(0,)]
    assert collect_sorted_rows(run.export("t").replace(spark.range(3, 4)).read()) == [
        (3,)
    ]


def test_reading_missing_table_raises(run):
    with pytest.raises(FileNotFoundError):
        run.export("absent").read()


def test_upserts_deletes_and_compaction(spark, tmp_path):
    def open_table(label):
        return KeyedTable(spark, str(tmp_path / "t"), label, key=["k"], max_versions=3)

    expected = {}
    for step in range(7):
        changes, deleted_key = {step % 3: step, 3 + step: step}, (step + 1) % 3
        changes_df = create_local_dataframe(spark, changes.items(), "k int, v int")
        open_table(f"step-{step}").upsert(
            changes_df, remove=create_local_dataframe(spark, [(deleted_key,)], "k int")
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if key != deleted_key
        }
        assert dict(collect_sorted_rows(open_table("reader").read())) == expected
        assert len(open_table("reader").current_versions()) <= 3


def test_unkeyed_reader_applies_upserts_to_snapshot(spark, run):
    schema = "`a.key` int, v string"
    run.destination("t").replace(
        create_local_dataframe(spark, [(None, "old"), (1, "old"), (2, "stays")], schema)
    )
    for rows in ([(None, "new"), (3, "old")], [(1, "new"), (3, "new")]):
        run.next().keyed_destination("t", ["a.key"]).upsert(
            create_local_dataframe(spark, rows, schema)
        )
    assert collect_sorted_rows(run.destination("t").read()) == [
        (None, "new"),
        (1, "new"),
        (2, "stays"),
        (3, "new"),
    ]
    assert run.destination("t").superseded_folders() == []
    assert (
        len(run.next().destination("t").replace(spark.range(1)).superseded_folders())
        == 3
    )


def test_paths_support_spaces_and_percent_signs(spark, tmp_path):
    run = Run.start(spark, str(tmp_path / "my export 100%"))
    assert collect_sorted_rows(run.log("t", spark.range(1))) == [(0,)]
    assert Path(run.export_dir, "t").is_dir()


def test_run_id_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="run id"):
        Run.start(spark, run_id="../elsewhere")


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "trial")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir != scratch_folder(spark, "trial")


def test_release_deletes_only_scratch_tables(spark, run):
    exported_df = run.export("t").replace(spark.range(1)).read()
    scratch_df = materialize(spark.range(1))
    release(exported_df, scratch_df, scratch_df)
    assert (
        exported_df.count() == 1
        and not Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent.exists()
    )


def is_stored(table):
    return Path(table.inputFiles()[0].removeprefix("file://")).exists()


def test_materialize_step_releases_intermediates_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(materialize(input_df.filter("id > 0")))
        intermediate_dfs.append(
            materialize_step(lambda: intermediate_dfs[0].filter("id > 1"))
        )
        return intermediate_dfs[1].union(input_df)

    assert collect_sorted_rows(materialize_step(step)) == [(0,), (1,), (2,), (2,)]
    assert is_stored(input_df) and not any(map(is_stored, intermediate_dfs))


def test_failed_step_releases_intermediate_tables(spark):
    intermediate_dfs = []

    def failing_step():
        intermediate_dfs.append(materialize(spark.range(3)))
        raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        materialize_step(failing_step)
    assert not is_stored(intermediate_dfs[0]) and is_stored(materialize(spark.range(1)))


def test_release_scope_includes_concurrent_actions_but_not_unrelated_threads(spark):
    materialize_table = partial(materialize, spark.range(1))
    with ThreadPoolExecutor(1) as unrelated_pool:
        unrelated_pool.submit(materialize_table).result()
        with releasing_tables():
            scoped_dfs = run_concurrently(spark, materialize_table, materialize_table)
            unrelated_df = unrelated_pool.submit(materialize_table).result()
    assert is_stored(unrelated_df) and not any(map(is_stored, scoped_dfs))
