"""Compact the old-to-new id mapping, apply it to run history, and suggest matches for unmapped jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import TEXT
from lakeferry.functions.totals import count_where
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.operators.similarity import find_similar_sets
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.definitions import SETTINGS, get_readable_jobs
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import (
    QUOTED_CSV_OPTIONS,
    get_current_job_ids,
    parse_lines,
    get_recorded_job_pairs,
)
from lakeferry.sources.stored import StoredTable

MAPPING_CSV_SCHEMA = "workspace_id bigint, kind string, old_id string, new_id string, asset_name string, status string"


def compact_id_mapping(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Compact the mapping log to one row per asset, reporting failures and duplicate creations.

    Writes the export tables `id_mapping/table` and `id_mapping/csv`, and quarantines malformed lines.
    """
    raw_lines, run = Estate(spark, input_dir).table("mapping_lines"), run or Run.start(
        spark
    )
    parsed_lines = parse_lines(raw_lines)
    mapping = (
        parsed_lines.filter("well_formed")
        .groupBy("workspace_id", "kind", "old_id")
        .agg(
            F.expr(
                "max_by(struct(new_id, asset_name), struct(new_id IS NOT NULL, line_id)) AS winner"
            ),
            F.count("*").alias("attempts"),
            count_where("new_id IS NULL").alias("failures"),
            F.collect_set("new_id").alias("created"),
        )
        .selectExpr(
            "workspace_id",
            "kind",
            "old_id",
            "winner.*",
            "IF(winner.new_id IS NULL, 'failed', 'mapped') AS status",
            "attempts",
            "failures",
            "sort_array(array_except(created, array(winner.new_id))) AS superseded",
        )
    )
    stored_mapping, _ = run_concurrently(
        spark,
        lambda: run.export("id_mapping/table").replace(mapping).read(),
        lambda: run.quarantine("mapping_lines").replace(
            parsed_lines.filter("NOT well_formed").select(*raw_lines.columns)
        ),
    )
    _get_mapping_csv_table(run).replace(
        stored_mapping.drop("attempts", "failures", "superseded")
    )
    return stored_mapping


def read_mapping_csv(run: Run) -> DataFrame:
    """Read the CSV exported by `compact_id_mapping`.

    CSV does not distinguish null from an empty string. Asset names are never null, so nulls are restored as empty.
    """
    return _get_mapping_csv_table(run).read().fillna({"asset_name": ""})


def _get_mapping_csv_table(run: Run) -> StoredTable:
    return run.export(
        "id_mapping/csv",
        schema=MAPPING_CSV_SCHEMA,
        file_format="csv",
        options=QUOTED_CSV_OPTIONS,
    )


def remap_run_history(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Remap source run events to the new job ids, keeping and flagging unmapped events.

    Jobs created by migration runs on this destination count as mapped. Writes the destination table `run_history`.
    """
    run = run or Run.start(spark)
    estate = MigratedEstate(input_dir, run)
    passthrough_columns = [
        "event_id",
        "workspace_id",
        "run_id",
        "run_state",
        "event_time",
    ]
    history = (
        estate.source("run_events")
        .selectExpr(*passthrough_columns, "job_id AS old_id")
        .distinct()
        .transform(
            skew_join,
            get_current_job_ids(estate.table("mapping_lines")),
            ["workspace_id", "old_id"],
            "left",
        )
        .selectExpr(
            *passthrough_columns,
            "old_id AS old_job_id",
            "new_id AS new_job_id",
            "CASE WHEN old_id IS NULL THEN 'no_job' WHEN new_id IS NULL THEN 'unresolved' ELSE 'mapped' END AS status",
        )
    )
    return run.destination("run_history").replace(history).read()


def match_unmapped_jobs(
    spark: SparkSession, input_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Suggest a destination job for each unmapped source job, based on token similarity of names and task keys.

    Identical token sets are deduplicated before matching, so cloned jobs add no extra comparisons.
    """
    estate = Estate(spark, input_dir)
    mapped_jobs = get_recorded_job_pairs(estate.table("mapping_lines")).selectExpr(
        "workspace_id",
        "stack(2, 'source', old_id, 'destination', new_id) AS (side, job_id)",
    )
    task_keys = SETTINGS.read("$.tasks", [{"task_key": TEXT}])["task_key"]
    text = F.concat_ws(" ", SETTINGS.read("$.name"), task_keys)
    tokens = F.transform(
        F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0),
        lambda token: F.lower(token),
    )
    unmapped_jobs = materialize(
        get_readable_jobs(estate.table("asset_definitions"))
        .select(
            "workspace_id",
            "side",
            "job_id",
            F.sort_array(F.array_distinct(tokens)).alias("tokens"),
        )
        .join(mapped_jobs, ["workspace_id", "side", "job_id"], "left_anti")
    )
    source_jobs = unmapped_jobs.filter("side = 'source'")
    destination_jobs = unmapped_jobs.filter("side = 'destination'")
    destination_groups = destination_jobs.groupBy(
        "workspace_id", F.col("tokens").alias("right_tokens")
    ).agg(F.min("job_id").alias("new_id"), F.count("*").alias("clones"))
    best_matches = (
        skew_join(
            find_similar_sets(source_jobs, destination_jobs, min_similarity),
            destination_groups,
            ["workspace_id", "right_tokens"],
        )
        .groupBy("workspace_id", F.col("left_tokens").alias("tokens"))
        .agg(
            F.expr("min_by(new_id, struct(-similarity, new_id)) AS new_id"),
            F.max("similarity").alias("similarity"),
            F.sum("clones").alias("candidates"),
        )
    )
    return skew_join(source_jobs, best_matches, ["workspace_id", "tokens"]).selectExpr(
        "workspace_id", "job_id AS old_id", "new_id", "similarity", "candidates"
    )
