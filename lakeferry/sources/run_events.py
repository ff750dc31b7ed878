"""Start and end events of job runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The states that a run reports.
START_STATE = "STARTED"
END_STATES = ("SUCCESS", "FAILED", "TIMEDOUT", "CANCELED")
FAILURE_STATES = ("FAILED", "TIMEDOUT")


def summarise_runs(
    events: DataFrame, key_columns: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate batch or streaming events into one row per run, with `started_at`, `ended_at` and `outcome`.

    Uses the earliest start and the earliest end, so duplicate and late events need no special handling.
    `extra_aggs` are additional aggregates over the run's events.
    """
    is_start = F.col("run_state") == START_STATE
    first_end = F.min(
        F.when(~is_start, F.struct("event_time", "event_id", "run_state"))
    )
    return (
        events.filter(
            F.col("event_time").isNotNull()
            & F.col("run_state").isin(START_STATE, *END_STATES)
        )
        .groupBy(*key_columns)
        .agg(
            *extra_aggs,
            F.min(F.when(is_start, F.col("event_time"))).alias("started_at"),
            first_end["event_time"].alias("ended_at"),
            first_end["run_state"].alias("outcome"),
        )
    )
