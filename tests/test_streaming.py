"""Test that streaming output is consistent across interruptions, restarts and newly arriving files."""

from pathlib import Path

import pytest

from lakeferry import streaming
from lakeferry.expected import load_expected_sql
from lakeferry.migration import storage
from lakeferry.session import create_local_dataframe
from lakeferry.sources.estate import INPUT_TABLES, Estate
from lakeferry.streaming.history import DailyHistory
from tests.support import (
    after_noon,
    assert_matches_sql,
    get_file_mtimes,
    read_input,
    collect_sorted_rows,
    write_table,
)

# Maps each stream to its input table and the destination table it returns.
STREAMS = {
    "stream_archive_events": ("run_events", "event_history"),
    "stream_catch_up": ("storage_objects", "objects"),
    "stream_copy_progress": ("copy_logs", "copy_sessions"),
    "stream_double_runs": ("run_events", "double_runs"),
    "stream_failure_alerts": ("run_events", "failure_alerts"),
    "stream_freeze_violations": ("run_events", "freeze_violations"),
    "stream_run_monitor": ("run_events", "hourly_run_counts"),
    "stream_run_states": ("run_events", "run_states"),
}


def write_stream_batch(input_dir, table_name, rows):
    table_dir = Path(input_dir, f"{table_name}.parquet")
    write_table(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_interruptions_and_processes_new_files(
    spark, odd_dir, tmp_path, run, stop_at, working_folder, name
):
    job, (input_table, output_table), input_dir = (
        getattr(streaming, name),
        STREAMS[name],
        str(tmp_path / "input"),
    )
    rows = read_input(odd_dir, input_table)
    initial_listing = [
        row
        for row in rows
        if input_table == "storage_objects" and row["side"] == "destination"
    ]
    write_stream_batch(input_dir, input_table, initial_listing + rows[0::3])
    write_stream_batch(input_dir, input_table, rows[1::3])
    for static_table in INPUT_TABLES.keys() - {input_table}:
        Path(input_dir, f"{static_table}.parquet").symlink_to(
            f"{odd_dir}/{static_table}.parquet"
        )

    with stop_at(f"destination/{output_table}", nth=2, after=True):
        job(spark, input_dir, run)
    write_stream_batch(input_dir, input_table, rows[2::3] + rows[::5])
    # The replayed micro-batch has nothing left to copy in stream_catch_up; other streams attempt a write that is skipped.
    with stop_at(
        f"destination/{output_table}", nth=1 if name == "stream_catch_up" else 2
    ):
        job(spark, input_dir, run.next())
    assert_matches_sql(
        job(spark, input_dir, run.next()), odd_dir, load_expected_sql()[name]
    )
    # Only the source/destination job pair lookups (one for each of the three runs) outlive a micro-batch.
    assert len(list(working_folder.glob("*"))) == (
        3 if name == "stream_double_runs" else 0
    )

    mtimes_before = get_file_mtimes(f"{run.destination_dir}/{output_table}")
    assert_matches_sql(
        job(spark, input_dir, run.next()), odd_dir, load_expected_sql()[name]
    )
    assert get_file_mtimes(f"{run.destination_dir}/{output_table}") == mtimes_before


def test_single_file_is_split_into_batches_and_reprocessed_when_replaced(
    spark, estate, run
):
    events = [
        {"run_state": "STARTED", "event_time": after_noon(minutes=minute)}
        for minute in range(12)
    ]
    assert (
        streaming.stream_archive_events(
            spark, estate(run_events=events[:9]), run
        ).count()
        == 9
    )
    assert len(run.destination("event_history").current_versions()) == 3
    assert (
        streaming.stream_archive_events(
            spark, estate(run_events=events), run.next()
        ).count()
        == 12
    )


@pytest.mark.parametrize(("broadcast_rows", "compared"), [(10, 18), (9, 1010)])
def test_catch_up_shuffles_only_data_needed_for_comparison(
    spark, estate, run, shuffles_of, monkeypatch, broadcast_rows, compared
):
    # The synthetic checksums are long enough to noticeably inflate any shuffle that includes them.
    destination_entries = [
        {"side": "destination", "object_path": str(n), "content_md5": "0" * 1000}
        for n in range(1000)
    ]
    changed_entries = [
        {"object_path": str(n), "modified_at": after_noon(hours=n % 2), "bytes": 7}
        for n in range(-2, 7)
    ]
    entries_df = Estate(
        spark,
        estate(
            storage_objects=[
                *destination_entries,
                *changed_entries,
                {"object_path": "8"},
            ]
        ),
    ).table("storage_objects")
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", broadcast_rows, raising=False)
    shuffle_sizes = shuffles_of(storage, "dataSize")
    storage.apply_changes(entries_df.filter("side = 'source'"), entries_df, run, None)
    copied_objects = collect_sorted_rows(
        run.destination("objects").read(), "object_path", "bytes", "planned_against"
    )
    assert copied_objects == [
        ("-1", 7, None),
        ("-2", 7, None),
        ("1", 7, 2),
        ("3", 7, 4),
        ("5", 7, 6),
    ]
    assert 0 < sum(shuffle_sizes) < 150 * compared


def test_late_log_line_merges_two_sessions(spark, tmp_path, run):
    def ingest_and_get_sessions(*minutes):
        write_stream_batch(
            tmp_path,
            "copy_logs",
            [{"line_id": m, "logged_at": after_noon(minutes=m)} for m in minutes],
        )
        sessions_df = streaming.stream_copy_progress(spark, str(tmp_path), run.next())
        return collect_sorted_rows(sessions_df, "session_start", "log_lines")

    assert ingest_and_get_sessions(0, 60, 91) == [
        (after_noon(minutes=minute), 1) for minute in (0, 60, 91)
    ]
    assert ingest_and_get_sessions(30, 60) == [
        (after_noon(minutes=0), 3),
        (after_noon(minutes=91), 1),
    ]


def test_alert_fires_at_threshold_and_updates_on_further_failures(spark, tmp_path, run):
    def ingest_and_get_alerts(*minutes):
        failure = {"side": "destination", "run_state": "FAILED"}
        failures = [
            failure | {"event_id": minute, "event_time": after_noon(minutes=minute)}
            for minute in minutes
        ]
        write_stream_batch(tmp_path, "run_events", failures)
        return collect_sorted_rows(
            streaming.stream_failure_alerts(spark, str(tmp_path), run.next()),
            "failures",
            "crossed_at",
        )

    assert ingest_and_get_alerts(2, 3, 4, 4) == []
    assert ingest_and_get_alerts(5) == [(4, after_noon(minutes=5))]
    assert ingest_and_get_alerts(1, 5) == [(5, after_noon(minutes=4))]


def test_batch_reads_only_affected_day_partitions(spark, run):
    def add_batch(batch_label, *hours, margin=0):
        events_df = create_local_dataframe(
            spark,
            [(h, after_noon(hours=h)) for h in hours],
            "event_id long, event_time timestamp_ntz",
        )
        history_df = DailyHistory(run.next(batch_label), "seen").add(events_df, margin)
        return {
            Path(file).parent.name for file in history_df.inputFiles()
        }, collect_sorted_rows(history_df, "event_id", "is_new")

    add_batch("first", 0, 24, 48, 72)
    for _ in range(2):
        assert add_batch("second", 25) == (
            {"day=2025-03-11"},
            [(24, False), (25, True)],
        )
    assert add_batch("third", 60, margin=10) == (
        {"day=2025-03-12", "day=2025-03-13"},
        [(48, False), (60, True), (72, False)],
    )


def test_incomplete_events_are_quarantined_once(spark, estate, run):
    missing_time = {"event_id": 7, "run_state": "FAILED"}
    missing_state = {"event_id": 8, "event_time": after_noon()}
    input_dir = estate(
        run_events=[
            missing_time,
            missing_state,
            missing_time,
            missing_time | missing_state | {"event_id": 9},
        ]
    )
    assert collect_sorted_rows(
        streaming.stream_archive_events(spark, input_dir, run), "event_id"
    ) == [(9,)]
    assert collect_sorted_rows(run.quarantine("run_events").read(), "event_id") == [
        (7,),
        (8,),
    ]
