"""Test that results stay correct when tasks fail after processing and are retried, as on executor loss."""

from pyspark import TaskContext

from lakeferry.migration.tables import upsert_by_content
from lakeferry.operators.lineage import materialize, materialize_and_measure
from lakeferry.operators.numbering import number_rows
from lakeferry.sources.folders import open_folder, transfer_files, write_files
from tests.support import collect_sorted_rows


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_materialize_and_measure_counts_each_row_once_on_retry(spark):
    df, count = materialize_and_measure(
        fail_first_task_attempt(spark.range(30_000, numPartitions=2)), "count(*)"
    )
    assert count == df.count() == 30_000


def test_row_numbering_has_no_gaps_or_duplicates_on_retry(spark, as_if_large):
    numbered_df = number_rows(
        fail_first_task_attempt(spark.range(500, numPartitions=2)), [], ["id"]
    )
    assert collect_sorted_rows(
        materialize(fail_first_task_attempt(numbered_df)), "id", "row_index"
    ) == [(n, n) for n in range(500)]


def test_upsert_writes_and_counts_each_row_once_on_retry(spark, run):
    run.next().destination("t").replace(spark.range(5, 15))
    counts = upsert_by_content(
        fail_first_task_attempt(spark.range(10, numPartitions=2)),
        run.destination("t"),
        ["id"],
    )
    assert counts == {
        "inserted": 5,
        "updated": 0,
        "unchanged": 5,
        "extras": 5,
        "rows_after": 15,
    }


def test_file_writes_and_copies_are_complete_and_not_duplicated_on_retry(
    spark, tmp_path
):
    source, destination = (
        open_folder(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    chunks_df = spark.range(6, numPartitions=2).selectExpr(
        "string(id div 3) AS path", "binary(string(id)) AS content"
    )
    written_df = materialize(
        fail_first_task_attempt(write_files(fail_first_task_attempt(chunks_df), source))
    )
    copied_df = materialize(
        fail_first_task_attempt(
            transfer_files(
                written_df.selectExpr("*", "true AS pending"), source, destination
            )
        )
    )
    assert collect_sorted_rows(copied_df, "path", "destination_bytes", "error") == [
        ("0", 3, None),
        ("1", 3, None),
    ]
    assert {path.name: path.read_text() for path in (tmp_path / "new").iterdir()} == {
        "0": "012",
        "1": "345",
    }
