"""Stream storage changes and copy logs while the source and destination coexist.

Results are independent of arrival order, micro-batch boundaries and duplicate deliveries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.times import time_bucket
from lakeferry.functions.totals import count_where, total
from lakeferry.migration.copies import Transfer, get_copy_run, read_stored_copies
from lakeferry.migration.storage import apply_changes
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.sources.copy_logs import parse_messages
from lakeferry.sources.estate import Estate
from lakeferry.sources.objects import CONTAINER_KEY, destination_objects
from lakeferry.streaming.feeds import Feed

_SESSION_KEY = [*CONTAINER_KEY, "session_start"]
_SESSION_METRICS = ["log_lines", "copied", "failed", "copied_bytes"]


def stream_catch_up(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    transfer: Transfer | None = None,
) -> DataFrame:
    """Incrementally copy source changes to the destination and return the destination's object listing.

    Copies are recorded in the destination table `objects`, which syncs and the cutover also use. Late-arriving
    changes never overwrite newer ones. Objects that `transfer` fails to copy are retried by the next sync.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    storage_objects = estate.table("storage_objects")
    copy_as_stream(
        estate, run, transfer, "catch_up", lambda df: df.filter("side = 'source'")
    )
    return destination_objects(storage_objects, read_stored_copies(run, transfer)).drop(
        "planned_against"
    )


def copy_as_stream(
    estate: Estate,
    run: Run,
    transfer: Transfer | None,
    name: str,
    filter_changes: Callable[[DataFrame], DataFrame],
) -> None:
    """Copy objects selected by `filter_changes` in micro-batches. Runs with a `transfer` use a separate checkpoint."""
    feed = Feed(estate, "storage_objects", run)
    storage_objects = estate.table("storage_objects")
    stream_name = get_copy_run(run.next(name), transfer).run_id
    feed.drain(
        stream_name,
        filter_changes(feed.rows),
        lambda df, batch_run: apply_changes(df, storage_objects, batch_run, transfer),
    )


def stream_copy_progress(
    spark: SparkSession, input_dir: str, run: Run | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each container's copy log on inactivity gaps longer than `gap_minutes` to expose stalls.

    State is kept in the destination table `copy_sessions`. Each micro-batch merges its log lines with the stored
    sessions of the affected containers and deletes sessions that a late-arriving line has merged into others.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    feed = Feed(estate, "copy_logs", run)
    log_lines = (
        parse_messages(feed.rows)
        .select("line_id", *CONTAINER_KEY, "logged_at", "outcome", "bytes")
        .dropDuplicates(["line_id"])
    )

    def write_batch(new_lines: DataFrame, batch_run: Run) -> None:
        table = batch_run.keyed_destination("copy_sessions", _SESSION_KEY)
        spans = materialize(_aggregate_spans(new_lines, gap_minutes))
        if (stored_sessions := table.before()) is None:
            table.upsert(_merge_spans(spans, gap_minutes))
        else:
            affected_sessions = stored_sessions.join(spans, CONTAINER_KEY, "left_semi")
            sessions = _merge_spans(affected_sessions.unionByName(spans), gap_minutes)
            table.upsert(
                sessions,
                remove=affected_sessions.join(sessions, _SESSION_KEY, "left_anti"),
            )

    feed.drain("copy_sessions", log_lines, write_batch)
    return run.destination("copy_sessions").read()


def _aggregate_spans(log_lines: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each log into `gap_minutes` time buckets, since lines in one bucket always share a session."""
    return (
        log_lines.groupBy(
            *CONTAINER_KEY, time_bucket("logged_at", gap_minutes * 60).alias("slot")
        )
        .agg(
            F.min("logged_at").alias("session_start"),
            F.max("logged_at").alias("session_end"),
            F.count("*").alias("log_lines"),
            count_where("outcome = 'COPIED'").alias("copied"),
            count_where("outcome = 'FAILED'").alias("failed"),
            total("bytes", where="outcome = 'COPIED'").alias("copied_bytes"),
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each container's spans into sessions where they overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy(*CONTAINER_KEY).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            F.expr(f"session_start - INTERVAL {gap_minutes} MINUTES")
            > max_previous_end,
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*CONTAINER_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(metric).alias(metric) for metric in _SESSION_METRICS),
        )
        .drop("session")
    )
