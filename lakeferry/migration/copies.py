"""Copy objects and record the successful copies in the destination table `objects`.

The table contains only objects copied by a run. Each row holds the source entry, the destination entry at planning
time (`planned_against`), and whether the data was transferred or only the listing was synced (`bytes_moved`).
"""

import logging
from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.compare import union_all
from lakeferry.operators.lineage import materialize_and_measure
from lakeferry.run import Run
from lakeferry.sources.folders import Folder, transfer_files
from lakeferry.sources.objects import OBJECT_KEY, OBJECT_VALUE_COLUMNS
from lakeferry.sources.stored import KeyedTable

# Copies the data of the given objects (`OBJECT_KEY`, `bytes`) and returns their keys with an `error` (null on success).
Transfer = Callable[[DataFrame], DataFrame]

_PLAN_COLUMNS = [*OBJECT_KEY, "entry_id", *OBJECT_VALUE_COLUMNS, "planned_against"]
_COPIES_SCHEMA = """workspace_id bigint, container string, object_path string, entry_id bigint, bytes bigint,
    modified_at timestamp_ntz, content_md5 string, planned_against bigint, bytes_moved boolean"""
_FAILED_COPIES_TABLE = "storage/failed_copies"

_log = logging.getLogger(__name__)


def make_folder_transfer(source: Folder, destination: Folder) -> Transfer:
    """Build a `Transfer` between two folders laid out as `<workspace id>/<container>/<object path>`."""

    def transfer(objects: DataFrame) -> DataFrame:
        plan = objects.withColumns(
            {"path": F.concat_ws("/", *OBJECT_KEY), "pending": F.lit(True)}
        )
        return transfer_files(plan, source, destination).select(*OBJECT_KEY, "error")

    return transfer


def get_copy_run(run: Run, transfer: Transfer | None) -> Run:
    """Return the run to use for copying. Data transfers get a sub-run so they never resume a listing-only sync."""
    return run if transfer is None else run.part("bytes")


def read_stored_copies(
    run: Run, transfer: Transfer | None, before_run: bool = False
) -> DataFrame | None:
    """Read the recorded copies, excluding listing-only ones when a `transfer` is given."""
    copies = (
        _get_objects_table(run).before()
        if before_run
        else _get_objects_table(run).current()
    )
    return (
        copies if copies is None or transfer is None else copies.filter("bytes_moved")
    )


def get_pending_copies(pairs: DataFrame) -> DataFrame:
    """Convert the `pending` rows from `pair_objects` into a plan for `copy_objects`."""
    source_exprs = (
        f"source_{column} AS {column}" for column in ["entry_id", *OBJECT_VALUE_COLUMNS]
    )
    return pairs.filter("pending").selectExpr(
        *OBJECT_KEY, "action", *source_exprs, "destination_entry_id AS planned_against"
    )


def copy_objects(plan: DataFrame, run: Run, transfer: Transfer | None) -> DataFrame:
    """Copy the objects in a stored plan and return the plan with an `arrived` flag marking successful copies.

    Without a `transfer`, only the listing is synced. A restart skips objects that were already copied. Each
    failure is appended to the export table `storage/failed_copies`.
    """
    pending = (
        _with_arrival_status(plan, run).filter("NOT arrived").select(*_PLAN_COLUMNS)
    )
    if not pending.isEmpty():
        if transfer is not None:
            pending = pending.join(
                _get_copy_failures(pending, run, transfer), OBJECT_KEY, "left_anti"
            )
        current_attempt = _get_attempt(run, len(_get_completed_attempts(run)))
        _get_objects_table(current_attempt).upsert(
            pending.withColumn("bytes_moved", F.lit(transfer is not None))
        )
    return _with_arrival_status(plan, run)


def get_latest_attempt(run: Run) -> Run:
    """Return the latest retry sub-run, or the run itself if there is none. Results are reported under its id."""
    return [run, *_get_completed_attempts(run)][-1]


def count_failed_copies(run: Run) -> int:
    """Count failed copies across all runs that share this run's export folder."""
    failures = run.export(_FAILED_COPIES_TABLE).current()
    return 0 if failures is None else failures.count()


def _get_copy_failures(objects: DataFrame, run: Run, transfer: Transfer) -> DataFrame:
    results = transfer(objects.select(*OBJECT_KEY, "bytes"))
    failures, failure_count = materialize_and_measure(
        results.filter("error IS NOT NULL"), "count(*)"
    )
    if failure_count:
        _log.warning(
            "%d objects were not copied; see the export table %s",
            failure_count,
            _FAILED_COPIES_TABLE,
        )
        run.attempt().log(_FAILED_COPIES_TABLE, failures)
    return failures


def _with_arrival_status(plan: DataFrame, run: Run) -> DataFrame:
    copied_dfs = [
        _get_objects_table(attempt).written().selectExpr(*OBJECT_KEY, "true AS arrived")
        for attempt in _get_completed_attempts(run)
    ]
    if not copied_dfs:
        return plan.withColumn("arrived", F.lit(False))
    return plan.join(union_all(copied_dfs), OBJECT_KEY, "left").fillna(
        {"arrived": False}
    )


def _get_attempt(run: Run, attempt_number: int) -> Run:
    return run.part(f"retry-{attempt_number}") if attempt_number else run


def _get_completed_attempts(run: Run) -> list[Run]:
    return list(
        takewhile(
            lambda attempt: _get_objects_table(attempt).is_written(),
            (_get_attempt(run, number) for number in count()),
        )
    )


def _get_objects_table(run: Run) -> KeyedTable:
    return run.destination("objects", schema=_COPIES_SCHEMA).keyed(OBJECT_KEY)
