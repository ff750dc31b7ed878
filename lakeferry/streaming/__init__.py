"""Streaming jobs that monitor and sync the source and destination during the weeks they run in parallel."""

from lakeferry.streaming.cutover import cutover_workspace
from lakeferry.streaming.job_runs import (
    stream_archive_events,
    stream_double_runs,
    stream_failure_alerts,
    stream_freeze_violations,
    stream_run_monitor,
    stream_run_states,
)
from lakeferry.streaming.storage import stream_catch_up, stream_copy_progress

__all__ = [
    "cutover_workspace",
    "stream_archive_events",
    "stream_catch_up",
    "stream_copy_progress",
    "stream_double_runs",
    "stream_failure_alerts",
    "stream_freeze_violations",
    "stream_run_monitor",
    "stream_run_states",
]
