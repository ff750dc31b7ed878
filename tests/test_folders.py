import hashlib
import itertools
import os
import threading
from datetime import datetime

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from lakeferry import Estate
from lakeferry.inventory import list_objects, load_file_tree
from lakeferry.migration import copy_tree, export_file_tree, sync_folders
from lakeferry.sources import folders
from tests.support import collect_sorted_rows

TREE = {
    "empty": b"",
    ".hidden/_marker": b"m",
    "two words/100% é.txt": b"a\r\n",
    "two words/100% é.txt": b"other form",
    "mine.lakeferry-partial": b"finished",
    "not really.gz": b"plain",
    "/".join("deep") + "/large.bin": bytes(range(256)) * 10_000,
}


def write_tree(root, files, seconds=1_000_000):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (seconds, seconds))
    return str(root)


def read_tree(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_copy_tree_preserves_content_and_overwrites_existing_files(
    spark, tmp_path, run
):
    source = write_tree(tmp_path / "old tree", TREE)
    destination = write_tree(
        tmp_path / "new",
        {"empty": b"newer, yet overwritten", "extra": b"stays"},
        seconds=2_000_000,
    )
    results = collect_sorted_rows(
        copy_tree(spark, source, destination, run),
        "path",
        "action",
        "destination_bytes",
        "content_md5",
    )
    assert read_tree(tmp_path / "new") == TREE | {"extra": b"stays"}
    assert results == [
        (
            name,
            "overwritten" if name == "empty" else "created",
            len(content),
            hashlib.md5(content).hexdigest(),
        )
        for name, content in sorted(TREE.items())
    ]


def test_listing_continues_after_task_reaches_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "FOLDERS_PER_TASK", 1)
    root = folders.open_folder(
        spark,
        write_tree(tmp_path, TREE | {f".{'0a' * 16}{folders.PARTIAL_SUFFIX}": b"half"}),
    )
    assert dict(
        collect_sorted_rows(folders.list_files(spark, root), "path", "bytes")
    ) == {name: len(TREE[name]) for name in TREE}


def test_listing_combines_small_folders_into_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_RESULTS_PER_BATCH", 100)
    files = {f"{i}/file": b"x" for i in range(250)}
    roots = {"source": folders.Folder(f"file:{write_tree(tmp_path, files)}")}
    batches = list(
        folders._walk_in_batches(
            roots, 1000, [pa.record_batch({"side": ["source"], "path": [""]})]
        )
    )
    assert [batch.num_rows for batch in batches] == [100, 100, 50]
    assert {path for batch in batches for path in batch["path"].to_pylist()} == set(
        files
    )


def test_listing_follows_symlinks_and_skips_broken_links_and_fifos(spark, tmp_path):
    root = folders.open_folder(spark, write_tree(tmp_path, {"real/file": b"abc"}))
    for name, target in {
        "folder": "real",
        "file": "real/file",
        "broken": "absent",
        "loop": "loop",
    }.items():
        (tmp_path / name).symlink_to(target)
    os.mkfifo(tmp_path / "pipe")
    listing = collect_sorted_rows(folders.list_files(spark, root), "path", "bytes")
    assert listing == [("file", 3), ("folder/file", 3), ("real/file", 3)]


@pytest.mark.parametrize("mounted", [True, False])
def test_task_creates_each_folder_once(tmp_path, monkeypatch, mounted):
    created_dirs = []

    class RecordingFileSystem(fs.LocalFileSystem if mounted else fs.SubTreeFileSystem):
        def create_dir(self, path):
            created_dirs.append(path)
            super().create_dir(path)

    filesystem = (
        RecordingFileSystem()
        if mounted
        else RecordingFileSystem("/", fs.LocalFileSystem())
    )
    monkeypatch.setattr(
        folders.Folder, "_opened", property(lambda root: (filesystem, root.uri))
    )
    files = {f"{folder}/{i}": b"x" * i for folder in "ab" for i in range(20)}
    write_tree(tmp_path / "old", files)
    base_dir = tmp_path if mounted else tmp_path.relative_to("/")
    source_root = folders.Folder(f"{base_dir}/old")
    destination_root = folders.Folder(f"{base_dir}/new")
    batches = folders._walk_in_batches(
        {"source": source_root},
        10,
        [pa.record_batch({"side": ["source"], "path": [""]})],
    )
    list(
        folders._transfer_batches(
            source_root,
            destination_root,
            (batch.append_column("pending", [True] * len(batch)) for batch in batches),
        )
    )
    assert read_tree(tmp_path / "new") == files
    assert sorted(created_dirs) == [f"{base_dir}/new/a", f"{base_dir}/new/b"]


def test_slow_file_does_not_block_other_copies_in_task(tmp_path, monkeypatch):
    files = {f"{i // 7}/{i}": b"x" * i for i in range(300)}
    first_path, *_, last_path = files
    original_copy = folders._copy
    last_file_copied = threading.Event()

    def copy_with_first_file_delayed(source, destination, path):
        assert path != first_path or last_file_copied.wait(10)
        result = original_copy(source, destination, path)
        if path == last_path:
            last_file_copied.set()
        return result

    monkeypatch.setattr(folders, "_copy", copy_with_first_file_delayed)
    source_root = folders.Folder(f"file:{write_tree(tmp_path / 'old', files)}")
    destination_root = folders.Folder(f"file:{tmp_path}/new")
    plan = pa.record_batch({"path": [*files, "absent"], "pending": [True] * 301})
    (results,) = folders._transfer_batches(source_root, destination_root, [plan])
    assert read_tree(tmp_path / "new") == files
    assert results["destination_bytes"].to_pylist() == [*range(300), None]
    assert results["error"].is_valid().to_pylist() == [False] * 300 + [True]


def test_cpu_bound_task_copies_files_sequentially(tmp_path, monkeypatch):
    files = {f"{i // 7}/{i}": b"x" * i for i in range(300)}
    original_copy, events = folders._copy, []

    def copy_and_record_events(source, destination, path):
        events.append((path, "begun"))
        result = original_copy(source, destination, path)
        events.append((path, "done"))
        return result

    monkeypatch.setattr(folders, "_copy", copy_and_record_events)
    # Advance CPU time by one second per call so the task appears CPU-bound.
    monkeypatch.setattr("time.process_time", itertools.count().__next__)
    source_root = folders.Folder(f"file:{write_tree(tmp_path / 'old', files)}")
    destination_root = folders.Folder(f"file:{tmp_path}/new")
    list(
        folders._transfer_batches(
            source_root,
            destination_root,
            [pa.record_batch({"path": list(files), "pending": [True] * 300})],
        )
    )
    assert events == list(itertools.product(files, ["begun", "done"]))
    assert read_tree(tmp_path / "new") == files


def test_transfer_preserves_results_for_empty_batches_duplicates_and_edge_cases(
    tmp_path,
):
    source_root = folders.Folder(
        f"file:{write_tree(tmp_path / 'old', {'twice': b'ab', 'empty': b'', 'kept': b'newer'})}"
    )
    destination_root = folders.Folder(
        f"file:{write_tree(tmp_path / 'new', {'kept': b'k'})}"
    )
    paths = ["twice", "../out", "empty", "twice", "kept"]
    plan = pa.record_batch({"path": paths, "pending": [True, True, True, True, None]})
    empty_results, results = folders._transfer_batches(
        source_root, destination_root, [plan[:0], plan]
    )
    assert empty_results.num_rows == 0 and results["path"].to_pylist() == paths
    assert results["destination_bytes"].to_pylist() == [2, None, 0, 2, 1]
    assert results["error"].is_valid().to_pylist() == [False, True, False, False, False]


def test_sync_copies_new_and_updated_files_once(spark, tmp_path, run):
    source = write_tree(tmp_path / "old", {"same time": b"1", "new": b"22"})
    write_tree(tmp_path / "old", {"from the future": b"4444"}, seconds=5_000_000_000)
    destination = write_tree(
        tmp_path / "new", {"same time": b"kept", "from the future": b"", "extra": b"x"}
    )
    assert dict(
        collect_sorted_rows(
            sync_folders(spark, source, destination, run), "path", "action"
        )
    ) == {
        "same time": "skip",
        "new": "copy_new",
        "from the future": "copy_newer",
        "extra": "keep_extra",
    }
    synced_files = read_tree(tmp_path / "new")
    assert synced_files == {
        "same time": b"kept",
        "new": b"22",
        "from the future": b"4444",
        "extra": b"x",
    }
    assert sync_folders(spark, source, destination, run).filter("pending").isEmpty()
    totals = collect_sorted_rows(
        run.export("folders/run_log").read(),
        "total_bytes",
        "planned_bytes",
        "copied_bytes",
    )
    assert totals == [(7, 0, 0), (7, 6, 6)]


def test_failed_copy_leaves_no_partial_file_and_restart_retries_only_failures(
    spark, tmp_path, run
):
    source = write_tree(tmp_path / "old", {"blocked": b"abc", "fine": b"d"})
    (tmp_path / "new/blocked").mkdir(parents=True)
    sync_folders(spark, source, str(tmp_path / "new"), run)
    assert read_tree(tmp_path / "new") == {"fine": b"d"}
    file_log_df = (
        run.export("folders/file_log").read().selectExpr("path", "error IS NULL")
    )
    assert collect_sorted_rows(file_log_df) == [("blocked", False), ("fine", True)]

    (tmp_path / "new/blocked").rmdir()
    retry_df = sync_folders(spark, source, str(tmp_path / "new"), run)
    assert collect_sorted_rows(retry_df.filter("pending"), "path", "error") == [
        ("blocked", None)
    ]


def test_copy_tree_raises_when_source_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        copy_tree(spark, str(tmp_path / "absent"), str(tmp_path / "new"))


def test_export_and_load_round_trip_paths_unless_rejected_by_filesystem(
    spark, estate, tmp_path, run
):
    regular_paths = [
        "/a b/é 100%+.py",
        "/.empty",
        "/long" * 250,
        "/x.lakeferry-partial",
    ]
    edge_case_paths = [
        "/a b",
        "/../up",
        "/a//b",
        "/a/",
        "/",
        "",
        "relative",
        "/relative",
        "/nul\0%41",
        "/" + "é" * 130,
        "/..",
        "/.",
    ]
    edge_case_paths += [
        "/" + "é" * 130 + "/in",
        "/~~r/x",
        "/x~~c/y~~e",
        f"/.{'0a' * 16}.lakeferry-partial",
        "/" + "\0😀" * 200,
    ]
    text_by_path = {
        path: f"text of {path}\r\n" for path in regular_paths + edge_case_paths
    }
    unexportable_files = {"/lost": None, "/endless" * 999: "x"}
    folder = estate(
        workspace_files=[
            {"file_path": path, "file_text": text}
            for path, text in (text_by_path | unexportable_files).items()
        ]
    )
    statuses = dict(
        collect_sorted_rows(
            export_file_tree(spark, folder, run, f"{tmp_path}/tree"),
            "file_path",
            "status",
        )
    )
    assert statuses == dict.fromkeys(text_by_path, "written") | dict(
        zip(unexportable_files, ["unreadable", "refused"])
    )
    assert (
        read_tree(tmp_path / "tree/1").items()
        >= {path[1:]: text_by_path[path].encode() for path in regular_paths}.items()
    )
    assert (
        dict(
            collect_sorted_rows(
                load_file_tree(spark, f"{tmp_path}/tree", run), "file_path", "file_text"
            )
        )
        == text_by_path
    )


def test_repartition_by_bytes_balances_skewed_file_sizes(spark):
    files_df = spark.range(2000).selectExpr(
        "string(id) AS path", "IF(id < 64, 300000000, 1000) AS bytes"
    )
    costs_df = (
        folders.repartition_by_bytes(files_df)
        .groupBy(F.spark_partition_id())
        .agg(F.sum(F.col("bytes") + 2**20))
    )
    partition_costs = [cost for _, cost in collect_sorted_rows(costs_df)]
    assert (
        len(partition_costs) > 4
        and max(
            abs(cost - sum(partition_costs) / len(partition_costs))
            for cost in partition_costs
        )
        < 302_000_000
    )


def test_unreadable_file_does_not_fail_other_reads(spark, tmp_path):
    root = folders.open_folder(
        spark, write_tree(tmp_path, {"gone": b"1", "there": b"2"})
    )
    listing_df = folders.list_files(spark, root)
    (tmp_path / "gone").unlink()
    contents_df = folders.read_files(listing_df, root).selectExpr(
        "path", "content", "error IS NULL"
    )
    assert collect_sorted_rows(contents_df) == [
        ("gone", None, False),
        ("there", b"2", True),
    ]


def test_folders_load_as_input_tables(spark, tmp_path, empty_dir, run, monkeypatch):
    monkeypatch.setattr(folders, "_BYTES_PER_BATCH", 1)
    small_files = {f"2/raw/{i}": b"n" for i in range(40)}
    root = write_tree(
        tmp_path / "tree",
        {"1/raw/a/.b": b"", "1/picture": b"\xff", "stray/raw/x": b"x"} | small_files,
    )
    modified_at = datetime(1970, 1, 12, 13, 46, 40)

    files_df = load_file_tree(spark, root, run)
    assert files_df.dtypes == Estate(spark, empty_dir).table("workspace_files").dtypes
    assert collect_sorted_rows(files_df.filter("workspace_id = 1")) == [
        (1, "source", "/picture", modified_at, None),
        (1, "source", "/raw/a/.b", modified_at, ""),
    ]
    assert files_df.filter("file_text = 'n'").count() == len(small_files)

    objects_df = list_objects(spark, root, run, side="destination", after_entry=7)
    assert objects_df.dtypes == Estate(spark, empty_dir).table("storage_objects").dtypes
    assert collect_sorted_rows(objects_df.drop("entry_id"))[0] == (
        1,
        "destination",
        "raw",
        "a/.b",
        0,
        modified_at,
        None,
        None,
    )
    assert objects_df.filter("entry_id > 7").select(
        "entry_id"
    ).distinct().count() == 1 + len(small_files)
    invalid_layout_row = ("stray/raw/x", folders.INVALID_LAYOUT_ERROR)
    assert collect_sorted_rows(run.quarantine("source_files").read()) == [
        ("1/picture", "not UTF-8 text"),
        invalid_layout_row,
    ]
    assert collect_sorted_rows(run.quarantine("destination_objects").read()) == [
        ("1/picture", folders.INVALID_LAYOUT_ERROR),
        invalid_layout_row,
    ]
