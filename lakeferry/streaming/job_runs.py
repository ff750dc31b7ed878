"""Monitor job runs while the source and destination coexist.

Results are independent of arrival order, micro-batch boundaries and duplicate deliveries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.times import (
    format_duration,
    truncate_to_hour,
    seconds_between,
    time_bucket,
)
from lakeferry.functions.totals import count_where
from lakeferry.operators.joins import join_per_workspace
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_recorded_job_pairs
from lakeferry.sources.requests import get_freeze_times
from lakeferry.sources.run_events import FAILURE_STATES, START_STATE, summarise_runs
from lakeferry.streaming.feeds import Feed
from lakeferry.streaming.history import DailyHistory

_ALERT_KEY = ["workspace_id", "alert_date"]


def stream_archive_events(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Deduplicate run events and append them to the destination table `event_history`.

    Events with a null `event_time` or `run_state` are quarantined.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    feed = Feed(estate, "run_events", run)
    is_valid = "event_time IS NOT NULL AND run_state IS NOT NULL"

    def write_batch(events: DataFrame, batch_run: Run) -> None:
        events = materialize(events)
        valid_events = events.filter(is_valid).selectExpr(
            "event_id",
            "workspace_id",
            "side",
            "job_id",
            "run_id",
            "run_state",
            "event_time",
            "date(event_time) AS event_date",
            "received_at > event_time + INTERVAL 1 HOUR AS arrived_late",
        )
        run_concurrently(
            spark,
            lambda: batch_run.destination("event_history").append(valid_events),
            lambda: batch_run.quarantine("run_events").append(
                events.filter(f"NOT ({is_valid})")
            ),
        )

    feed.drain("event_history", feed.rows.dropDuplicates(["event_id"]), write_batch)
    return run.destination("event_history").read()


def stream_run_monitor(
    spark: SparkSession, input_dir: str, run: Run | None = None, grace_hours: int = 2
) -> DataFrame:
    """Maintain hourly counts of destination run events by state in the destination table `hourly_run_counts`.

    Events received more than `grace_hours` after their window ends are counted separately as `late_events`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    feed = Feed(estate, "run_events", run)
    key = ["workspace_id", "window_start", "run_state"]
    counts = (
        feed.rows.filter("side = 'destination' AND event_time IS NOT NULL")
        .withColumn("window_start", truncate_to_hour("event_time"))
        .fillna({"run_state": "UNKNOWN"})
        .selectExpr(
            "event_id",
            *key,
            f"received_at > window_start + INTERVAL {1 + grace_hours} HOURS AS late",
        )
        .dropDuplicates(["event_id"])
        .groupBy(*key)
        .agg(
            count_where("NOT late").alias("events"),
            count_where("late").alias("late_events"),
        )
    )
    return feed.keep_current("hourly_run_counts", counts, key)


def stream_run_states(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Track every job run from start to end in the destination table `run_states`."""
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    feed = Feed(estate, "run_events", run)
    key = ["workspace_id", "side", "run_id"]
    states = (
        summarise_runs(feed.rows, key, F.min("job_id").alias("job_id"))
        .fillna({"outcome": "RUNNING"})
        .withColumn(
            "elapsed", format_duration(seconds_between("started_at", "ended_at"))
        )
    )
    return feed.keep_current("run_states", states, key)


def stream_failure_alerts(
    spark: SparkSession, input_dir: str, run: Run | None = None, threshold: int = 3
) -> DataFrame:
    """Raise one alert per workspace and day with more than `threshold` failed runs at the destination.

    Each micro-batch appends its failures to the `run_failures` history, recomputes alerts for the affected
    days only, and upserts them into the `failure_alerts` table.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    feed = Feed(estate, "run_events", run)
    failures = (
        feed.rows.filter("side = 'destination' AND event_time IS NOT NULL")
        .filter(F.col("run_state").isin(*FAILURE_STATES))
        .selectExpr(
            "event_id",
            "workspace_id",
            "date(event_time) AS alert_date",
            "job_id",
            "event_time",
        )
        .dropDuplicates(["event_id"])
    )

    def write_batch(new_failures: DataFrame, batch_run: Run) -> None:
        history = DailyHistory(batch_run, "run_failures").add(new_failures)
        batch_run.keyed_destination("failure_alerts", _ALERT_KEY).upsert(
            failure_alerts(history, threshold)
        )

    feed.drain("failure_alerts", failures, write_batch)
    return run.destination("failure_alerts").read()


def failure_alerts(failures: DataFrame, threshold: int) -> DataFrame:
    """Build alerts from deduplicated failures, including the time at which the threshold was exceeded.

    Each task shuffles only its earliest few failures per day to the window, so a failure spike does not skew it.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_ALERT_KEY).orderBy("event_time")
    )
    threshold_breaches = failures.withColumn("place", row_number).filter(
        F.col("place") == threshold + 1
    )
    return (
        failures.groupBy(*_ALERT_KEY)
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("job_id").alias("jobs"),
            F.min("event_time").alias("first_failure_at"),
        )
        .join(
            threshold_breaches.selectExpr(*_ALERT_KEY, "event_time AS crossed_at"),
            _ALERT_KEY,
        )
    )


def stream_freeze_violations(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Record source job runs that start after the workspace's freeze time in the `freeze_violations` table."""
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    feed = Feed(estate, "run_events", run)
    start_events = feed.rows.filter(f"side = 'source' AND run_state = '{START_STATE}'")
    minutes_after = (
        F.floor(seconds_between("freeze_at", "event_time") / 60)
        .cast("bigint")
        .alias("minutes_after")
    )
    violations = (
        join_per_workspace(
            start_events, get_freeze_times(estate.requests()), spread_by="event_id"
        )
        .filter("event_time > freeze_at")
        .select(
            "event_id",
            "workspace_id",
            "job_id",
            "run_id",
            "trigger_type",
            "event_time",
            minutes_after,
        )
        .dropDuplicates(["event_id"])
    )
    return feed.append_to("freeze_violations", violations)


def stream_double_runs(
    spark: SparkSession, input_dir: str, run: Run | None = None, minutes: int = 10
) -> DataFrame:
    """Record source jobs and their migrated copies that start within `minutes` of each other in `double_runs`.

    Each micro-batch appends its start events to the `run_starts` history and matches them against each other and
    the stored events for the same days, so each pair is emitted once, when its second event arrives.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    feed = Feed(estate, "run_events", run)
    job_pairs = materialize(get_recorded_job_pairs(estate.table("mapping_lines")))
    start_events = (
        feed.rows.filter(
            f"run_state = '{START_STATE}' AND job_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .select("event_id", "workspace_id", "side", "job_id", "event_time")
        .dropDuplicates(["event_id"])
    )

    def write_batch(new_start_events: DataFrame, batch_run: Run) -> None:
        history = DailyHistory(batch_run, "run_starts").add(new_start_events, minutes)
        batch_run.destination("double_runs").append(
            _find_new_duplicate_runs(history, job_pairs, minutes)
        )

    feed.drain("double_runs", start_events, write_batch)
    return run.destination("double_runs").read()


def _find_new_duplicate_runs(
    start_events: DataFrame, job_pairs: DataFrame, minutes: int
) -> DataFrame:
    """Find new duplicate runs, joining on job and time bucket so that only nearby start events are compared."""

    def select_side(side: str, id_column: str) -> DataFrame:
        events = start_events.filter(F.col("side") == side).withColumn(
            "slot", time_bucket("event_time", minutes * 60)
        )
        return events.selectExpr(
            "workspace_id",
            "slot",
            f"job_id AS {id_column}",
            f"event_id AS {side}_event_id",
            f"event_time AS {side}_started",
            f"is_new AS {side}_is_new",
        )

    return (
        select_side("source", "old_id")
        .join(job_pairs, ["workspace_id", "old_id"])
        .withColumn("slot", F.expr("explode(sequence(slot - 1, slot + 1))"))
        .join(select_side("destination", "new_id"), ["workspace_id", "new_id", "slot"])
        .filter("source_is_new OR destination_is_new")
        .filter(
            f"abs(destination_started - source_started) <= INTERVAL {minutes} MINUTES"
        )
        .select(
            "source_event_id",
            "destination_event_id",
            "workspace_id",
            "old_id",
            "new_id",
            "source_started",
            "destination_started",
        )
    )
