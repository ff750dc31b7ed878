from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lakeferry.migration import cutover_storage, merge_by_checksum, sync_storage
from lakeferry.migration.copies import make_folder_transfer
from lakeferry.plans import dry_run_plan
from lakeferry.sources.folders import open_folder
from lakeferry.streaming import stream_catch_up
from tests.support import (
    NOON,
    after_noon,
    make_complete_request,
    get_file_mtimes,
    collect_sorted_rows,
)


def test_storage_sync_is_idempotent(spark, odd_dir, run):
    first_report = sync_storage(spark, odd_dir, run)
    mtimes_before = get_file_mtimes(run.destination_dir)
    second_report = sync_storage(spark, odd_dir, run.next())
    assert (
        first_report.filter("copied > 0").count()
        > 0
        == second_report.filter("copied > 0").count()
    )
    assert (
        get_file_mtimes(run.destination_dir) == mtimes_before
        and run.export("storage/sync_plan").read().isEmpty()
    )
    assert (
        run.export("storage/container_log").read().count() == 2 * first_report.count()
    )
    assert (
        collect_sorted_rows(run.export("storage/run_log").read(), "successes", "errors")
        == [(first_report.count(), 0)] * 2
    )
    assert run.quarantine("requests_without_account").read().count() > 0


def test_restarted_sync_reports_all_objects_copied_by_run(spark, odd_dir, run, stop_at):
    with stop_at("destination/objects", after=True):
        sync_storage(spark, odd_dir, run)
    assert collect_sorted_rows(
        sync_storage(spark, odd_dir, run)
    ) == collect_sorted_rows(sync_storage(spark, odd_dir))
    assert len(list(Path(run.destination_dir, "objects").iterdir())) == 1


def test_sync_isolates_failures_per_container(spark, estate, run, tmp_path):
    objects = [("good", "a/x"), ("bad", "vanished"), ("bad", "../../../escape")]
    input_dir = estate(
        migration_requests=[make_complete_request(sync_storage=True)],
        storage_objects=[
            {"container": container, "object_path": path, "bytes": 3}
            for container, path in objects
        ],
    )
    (tmp_path / "old/1/good/a").mkdir(parents=True)
    (tmp_path / "old/1/good/a/x").write_text("abc")
    transfer = make_folder_transfer(
        open_folder(spark, f"{tmp_path}/old"), open_folder(spark, f"{tmp_path}/new")
    )

    report = collect_sorted_rows(
        sync_storage(spark, input_dir, run, transfer),
        "container",
        "copied",
        "copied_bytes",
        "objects_after",
    )
    assert report == [("bad", 0, 0, 0), ("good", 1, 3, 1)]
    assert (tmp_path / "new/1/good/a/x").read_text() == "abc"
    assert collect_sorted_rows(
        run.export("storage/run_log").read(), "successes", "errors"
    ) == [(1, 1)]

    (tmp_path / "old/1/bad").mkdir()
    (tmp_path / "old/1/bad/vanished").write_text("def")
    retry_report = sync_storage(spark, input_dir, run.next(), transfer)
    assert collect_sorted_rows(retry_report, "container", "copied") == [
        ("bad", 1),
        ("good", 0),
    ]


def test_merge_by_checksum_is_idempotent(spark, odd_dir, run):
    first_listing = merge_by_checksum(spark, odd_dir, run)
    second_listing = merge_by_checksum(spark, odd_dir, run.next())
    assert collect_sorted_rows(second_listing.drop("action")) == collect_sorted_rows(
        first_listing.drop("action")
    )
    assert second_listing.filter("action IN ('inserted', 'replaced')").isEmpty()


def test_blocked_cutover_succeeds_after_checksum_merge(spark, estate, run, stop_at):
    input_dir = estate(
        migration_requests=[make_complete_request(freeze_at=NOON)],
        storage_objects=[
            {"object_path": "drifted", "content_md5": "aa"},
            {"object_path": "drifted", "content_md5": "bb", "side": "destination"},
            {"object_path": "new"},
            {"object_path": "late", "modified_at": after_noon(seconds=1)},
        ],
    )
    with stop_at("destination/objects", after=True):
        cutover_storage(spark, input_dir, run)
    assert run.export("cutover/storage").before() is None
    assert collect_sorted_rows(cutover_storage(spark, input_dir, run)) == [
        (1, 2, 1, 1, 1, "BLOCKED")
    ]
    assert collect_sorted_rows(run.destination("objects").read(), "object_path") == [
        ("new",)
    ]
    merge_by_checksum(spark, input_dir, run)
    assert collect_sorted_rows(cutover_storage(spark, input_dir, run.next())) == [
        (1, 2, 0, 0, 1, "CUTOVER")
    ]


def test_failed_transfer_keeps_stale_object_and_blocks_cutover(
    spark, estate, run, tmp_path
):
    stale_object = {
        "object_path": "x",
        "side": "destination",
        "modified_at": after_noon(days=-1),
    }
    input_dir = estate(
        migration_requests=[{"freeze_at": NOON}],
        storage_objects=[{"object_path": "x"}, stale_object],
    )
    transfer = make_folder_transfer(
        open_folder(spark, f"{tmp_path}/old"), open_folder(spark, f"{tmp_path}/new")
    )
    assert collect_sorted_rows(
        merge_by_checksum(spark, input_dir, run, transfer), "action"
    ) == [("failed",)]
    assert collect_sorted_rows(
        cutover_storage(spark, input_dir, run, transfer), "status"
    ) == [("BLOCKED",)]

    (tmp_path / "old/1/raw").mkdir(parents=True)
    (tmp_path / "old/1/raw/x").write_text("abc")
    assert collect_sorted_rows(
        cutover_storage(spark, input_dir, run.next(), transfer), "status"
    ) == [("CUTOVER",)]
    assert (tmp_path / "new/1/raw/x").read_text() == "abc"


@pytest.fixture
def transfer(spark, tmp_path):
    """Return a folder transfer whose source contains only the object `raw/x` in workspace 1."""
    (tmp_path / "old/1/raw").mkdir(parents=True)
    (tmp_path / "old/1/raw/x").write_text("abc")
    return make_folder_transfer(
        open_folder(spark, f"{tmp_path}/old"), open_folder(spark, f"{tmp_path}/new")
    )


@pytest.mark.parametrize(
    "job", [sync_storage, merge_by_checksum, cutover_storage, stream_catch_up]
)
def test_transfer_after_metadata_only_pass_copies_content(
    spark, estate, run, transfer, tmp_path, job
):
    input_dir = estate(
        migration_requests=[make_complete_request(sync_storage=True, freeze_at=NOON)],
        storage_objects=[{"object_path": "x", "content_md5": "aa"}],
    )
    job(spark, input_dir, run)
    job(spark, input_dir, run, transfer)
    assert (tmp_path / "new/1/raw/x").read_text() == "abc"
    assert collect_sorted_rows(run.destination("objects").read(), "bytes_moved") == [
        (True,)
    ]


@pytest.mark.parametrize("was_listed", [False, True])
def test_newer_destination_entry_supersedes_stored_copy(spark, estate, run, was_listed):
    destination_entry = {
        "object_path": "x",
        "side": "destination",
        "bytes": 9,
        "content_md5": "bb",
    }
    entries = [{"object_path": "x", "bytes": 3, "content_md5": "aa"}]
    entries += [destination_entry | {"modified_at": after_noon(days=-1)}] * was_listed
    requests = [make_complete_request(sync_storage=True, freeze_at=NOON)]
    sync_storage(
        spark, estate(migration_requests=requests, storage_objects=entries), run
    )
    input_dir = estate(
        migration_requests=requests, storage_objects=[*entries, destination_entry]
    )
    assert collect_sorted_rows(
        cutover_storage(spark, input_dir, run.next()), "status"
    ) == [("BLOCKED",)]
    assert collect_sorted_rows(
        merge_by_checksum(spark, input_dir, run.next()), "action", "bytes"
    ) == [("replaced", 3)]
    assert collect_sorted_rows(
        cutover_storage(spark, input_dir, run.next()), "status"
    ) == [("CUTOVER",)]


def test_failed_overwrite_keeps_counts_consistent(spark, estate, run, transfer):
    stale_object = {
        "object_path": "y",
        "side": "destination",
        "modified_at": after_noon(days=-1),
    }
    input_dir = estate(
        migration_requests=[make_complete_request(sync_storage=True)],
        storage_objects=[{"object_path": "y"}, stale_object],
    )
    report = collect_sorted_rows(
        sync_storage(spark, input_dir, run, transfer),
        "copied",
        "skipped",
        "extras",
        "objects_after",
    )
    assert report == [(0, 1, 0, 1)]
    assert collect_sorted_rows(
        run.export("storage/failed_copies").read(), "object_path"
    ) == [("y",)]


def test_cutover_after_catch_up_copies_nothing(spark, estate, run, transfer, tmp_path):
    input_dir = estate(
        migration_requests=[{"freeze_at": NOON}], storage_objects=[{"object_path": "x"}]
    )
    stream_catch_up(spark, input_dir, run, transfer)
    mtimes_before = get_file_mtimes(tmp_path / "new")
    assert collect_sorted_rows(
        cutover_storage(spark, input_dir, run, transfer), "copied", "status"
    ) == [(0, "CUTOVER")]
    assert (
        len(mtimes_before) == 1 and get_file_mtimes(tmp_path / "new") == mtimes_before
    )


def test_dry_run_writes_nothing(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "__init__", lambda *_: pytest.fail("a dry run tried to write")
    )
    assert dry_run_plan(spark, odd_dir).count() > 0
