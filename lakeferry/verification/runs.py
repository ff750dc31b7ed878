"""Summarise copy runs and compare job runs before and after the migration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.times import (
    format_duration,
    truncate_to_minute,
    format_minute,
    seconds_between,
)
from lakeferry.functions.totals import count_where, total
from lakeferry.operators.joins import skew_join
from lakeferry.operators.numbering import number_rows
from lakeferry.sources.copy_logs import parse_distinct_lines
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_job_ids, get_original_ids
from lakeferry.sources.objects import CONTAINER_KEY
from lakeferry.sources.run_events import FAILURE_STATES, summarise_runs

# How long the access token of a copy run is valid.
TOKEN_LIFETIME_HOURS = 24


def copy_log_tails(
    spark: SparkSession, input_dir: str, num_lines: int = 5
) -> DataFrame:
    """Return the last `num_lines` lines of each container's copy log, with the log's total line count.

    Spark applies the limit within each task before the shuffle, so a large log never ends up in one partition.
    Messages are fetched only for the returned lines.
    """
    logs = Estate(spark, input_dir).table("copy_logs")
    line_ids = logs.select(*CONTAINER_KEY, "line_id").distinct()
    rank_from_end = F.row_number().over(
        Window.partitionBy(*CONTAINER_KEY).orderBy(F.desc("line_id"))
    )
    tail_lines = line_ids.withColumn("from_end", rank_from_end).filter(
        F.col("from_end") <= num_lines
    )
    line_counts = line_ids.groupBy(*CONTAINER_KEY).agg(F.count("*").alias("log_lines"))
    return (
        logs.join(
            tail_lines.join(line_counts, CONTAINER_KEY), [*CONTAINER_KEY, "line_id"]
        )
        .select(
            *CONTAINER_KEY,
            "from_end",
            "line_id",
            "sync_id",
            "logged_at",
            "message",
            "log_lines",
        )
        .distinct()
    )


def copy_run_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each copy run from its log: status, bytes actually copied, elapsed time and token expiry."""
    run_key = [*CONTAINER_KEY, "sync_id"]
    logs = Estate(spark, input_dir).table("copy_logs")
    token_expiry = F.when(
        F.col("uses_token"),
        truncate_to_minute(f"began + INTERVAL {TOKEN_LIFETIME_HOURS} HOURS"),
    )
    return (
        parse_distinct_lines(
            logs, *run_key, "logged_at", "outcome", "bytes", "clean_exit", "token_start"
        )
        .groupBy(*run_key)
        .agg(
            F.expr(
                "max_by(clean_exit, IF(clean_exit IS NOT NULL, line_id, NULL)) AS clean"
            ),
            count_where("outcome = 'COPIED'").alias("copied"),
            count_where("outcome = 'FAILED'").alias("failed"),
            total("bytes", where="outcome = 'COPIED'").alias("copied_bytes"),
            F.min("logged_at").alias("began"),
            F.max("logged_at").alias("ended"),
            F.bool_or("token_start").alias("uses_token"),
        )
        .select(
            *run_key,
            F.expr(
                "CASE WHEN clean THEN 'success' WHEN NOT clean THEN 'error' ELSE 'unfinished' END AS status"
            ),
            "copied",
            "failed",
            "copied_bytes",
            format_duration(seconds_between("began", "ended")).alias("elapsed"),
            format_minute(token_expiry).alias("token_expiry"),
            (F.col("uses_token") & (F.col("ended") > token_expiry)).alias(
                "outlived_token"
            ),
        )
    )


def compare_job_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each mapped job's run count, failure count and median duration before and after the migration.

    The median is exact and computed by rank, so a job's runs are never collected in a single task.
    """
    estate = Estate(spark, input_dir)
    job_key = ["workspace_id", "side", "job_id"]
    runs = (
        summarise_runs(
            estate.table("run_events").filter("job_id IS NOT NULL"),
            [*job_key, "run_id"],
        )
        .filter("started_at IS NOT NULL AND ended_at IS NOT NULL")
        .select(
            *job_key,
            "outcome",
            seconds_between("started_at", "ended_at").cast("double").alias("seconds"),
            "run_id",
        )
    )
    is_median_row = "outcome = 'SUCCESS' AND abs(2 * row_index + 1 - group_rows) <= 1"
    job_stats = (
        number_rows(runs, [*job_key, "outcome"], ["seconds", "run_id"])
        .groupBy(*job_key)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("outcome").isin(*FAILURE_STATES)).alias("failures"),
            F.expr(f"avg(IF({is_median_row}, seconds, NULL)) AS seconds"),
        )
    )

    def get_side_stats(side: str, id_column: str) -> DataFrame:
        aliases = (
            f"{name} AS {side}_{name}" for name in ("runs", "failures", "seconds")
        )
        return job_stats.filter(F.col("side") == side).selectExpr(
            "workspace_id", f"job_id AS {id_column}", *aliases
        )

    job_id_mapping = get_current_job_ids(estate.table("mapping_lines"))
    comparison = (
        job_id_mapping.join(
            get_side_stats("source", "old_id"), ["workspace_id", "old_id"], "left"
        )
        .join(
            get_side_stats("destination", "new_id"), ["workspace_id", "new_id"], "left"
        )
        .fillna(
            0,
            [
                "source_runs",
                "source_failures",
                "destination_runs",
                "destination_failures",
            ],
        )
    )
    return comparison.select(
        *job_id_mapping.columns, *comparison.drop(*job_id_mapping.columns).columns
    )


def triage_run_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group destination job failures by cause (the first line of the error) and identify regressions.

    For each cause, `unmapped_jobs` counts jobs with no source job, `regressed_jobs` those whose source job never
    failed with that cause, and `open_jobs` those that have not succeeded since their last failure with that cause.
    """
    estate = Estate(spark, input_dir)
    job_key = ["workspace_id", "job_id"]
    events = estate.table("run_events").filter(
        "job_id IS NOT NULL AND event_time IS NOT NULL"
    )
    cause = F.trim(
        F.regexp_extract(F.coalesce("error_text", F.lit("")), r"\A[^\r\n]*", 0)
    )
    failures = events.filter(F.col("run_state").isin(*FAILURE_STATES)).withColumn(
        "cause", cause
    )
    source_failures = failures.filter("side = 'source'").selectExpr(
        "workspace_id", "job_id AS old_id", "cause", "true AS known"
    )
    job_id_mapping = get_original_ids(estate.table("mapping_lines")).withColumnRenamed(
        "new_id", "job_id"
    )
    successes_by_job = events.filter(
        "side = 'destination' AND run_state = 'SUCCESS'"
    ).groupBy(*job_key)
    return (
        failures.filter("side = 'destination'")
        .groupBy(*job_key, "cause")
        .agg(
            F.count_distinct("event_id").alias("times"),
            F.min("event_time").alias("since"),
            F.max("event_time").alias("until"),
        )
        .transform(skew_join, job_id_mapping, job_key, "left")
        .transform(
            skew_join,
            successes_by_job.agg(F.max("event_time").alias("last_success")),
            job_key,
            "left",
        )
        .join(source_failures.distinct(), ["workspace_id", "old_id", "cause"], "left")
        .groupBy("workspace_id", "cause")
        .agg(
            F.sum("times").alias("failures"),
            F.count("*").alias("jobs"),
            F.min("since").alias("first_seen"),
            F.max("until").alias("last_seen"),
            count_where("old_id IS NULL").alias("unmapped_jobs"),
            count_where("old_id IS NOT NULL AND known IS NULL").alias("regressed_jobs"),
            count_where("(last_success > until) IS NOT TRUE").alias("open_jobs"),
        )
    )
