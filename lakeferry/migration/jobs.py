"""Recreate jobs with new ids and remap the asset ids that their tasks reference."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown
from lakeferry.functions.documents import (
    INTEGER_STRING,
    JsonLeaf,
    nest_under_path,
    edit_members,
    sorted_keys,
    to_json_text,
    parse_error_reason,
    with_parsed_document,
)
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.operators.numbering import number_rows
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.definitions import (
    JOB_CLEANING,
    SETTINGS,
    TASK_REFERENCES,
    replace_job_settings,
    parse_job_definitions,
    explode_job_tasks,
    name_or_unknown,
    get_raw_jobs,
    get_readable_jobs,
)
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import (
    QUOTED_CSV_OPTIONS,
    get_current_ids,
    get_current_ids_for_kind,
    parse_lines,
)
from lakeferry.sources.listings import get_listed_jobs

_SOURCE_JOB_KEY = ["workspace_id", "old_id"]


def migrate_jobs(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Strip read-only fields from every listed source job and idempotently create it with a new id."""
    return move_jobs(Estate(spark, input_dir), run or Run.start(spark))


def move_jobs(estate: Estate, run: Run) -> DataFrame:
    """Export cleaned jobs to `jobs/cleaned`, append new ones to the destination table `jobs`, and record their ids.

    A job already exists if it has a mapping line or an earlier run created it. Results are appended to the
    export table `jobs/id_mapping`, which is also written as CSV; jobs without a usable definition are
    quarantined.
    """
    destination = run.destination("jobs")
    previously_created = destination.before()
    listed_jobs = materialize(get_listed_jobs(estate.table("api_listings")))
    previous_ids = _get_previous_ids(estate, previously_created)
    jobs, max_ids = run_concurrently(
        run.spark,
        lambda: materialize(
            _clean_jobs(estate, listed_jobs).join(previous_ids, _SOURCE_JOB_KEY, "left")
        ),
        lambda: materialize(_get_max_job_ids(estate, listed_jobs, previously_created)),
    )
    to_create = jobs.filter("reason IS NULL AND earlier_id IS NULL").select(
        *_SOURCE_JOB_KEY
    )
    jobs_with_status = jobs.join(
        _assign_ids(to_create, max_ids), _SOURCE_JOB_KEY, "left"
    ).selectExpr(
        *_SOURCE_JOB_KEY,
        "CASE WHEN reason IS NOT NULL THEN 'failed' WHEN earlier_id IS NULL THEN 'created' ELSE 'exists' END AS status",
        "IF(reason IS NULL, earlier_id, NULL) AS earlier_id",
        "IF(reason IS NULL, coalesce(earlier_id, assigned_id), NULL) AS new_id",
        "job_name",
        "kept_keys",
        "clean_json",
    )
    results, _ = run_concurrently(
        run.spark,
        lambda: run.export("jobs/cleaned").replace(jobs_with_status).read(),
        lambda: run.quarantine("jobs").replace(
            jobs.filter("reason IS NOT NULL").select(*_SOURCE_JOB_KEY, "reason", "body")
        ),
    )
    new_jobs = results.filter("status = 'created'")
    if previously_created is not None:
        # An interrupted run may be restarted after a later run has already created its jobs.
        new_jobs = new_jobs.join(previously_created, _SOURCE_JOB_KEY, "left_anti")
    destination.append(
        new_jobs.selectExpr(
            *_SOURCE_JOB_KEY, "new_id AS job_id", "job_name", "clean_json AS body"
        )
    )
    _record_mapping(results, run)
    return results


def _clean_jobs(estate: Estate, listed_jobs: DataFrame) -> DataFrame:
    """Return every listed source job with its cleaned settings, or with a failure `reason` and its raw `body`."""
    definitions = parse_job_definitions(
        estate.source("asset_definitions"), editable=True
    )
    is_readable = F.col("readable")
    fetched_jobs = with_column_no_pushdown(
        definitions, "clean", edit_members(SETTINGS.members(), JOB_CLEANING)
    ).select(
        "workspace_id",
        F.col("job_id").alias("old_id"),
        F.when(is_readable, name_or_unknown(SETTINGS.read("$.name"))).alias("job_name"),
        sorted_keys("clean").alias("kept_keys"),
        to_json_text("clean").alias("clean_json"),
        F.when(~is_readable, F.col("body")).alias("body"),
        F.when(~is_readable, parse_error_reason()).alias("reason"),
    )
    source_ids = (
        listed_jobs.filter("side = 'source'")
        .selectExpr("workspace_id", "job_id AS old_id")
        .distinct()
    )
    reason = F.expr("coalesce(reason, IF(clean_json IS NULL, 'not fetched', NULL))")
    return source_ids.join(fetched_jobs, _SOURCE_JOB_KEY, "left").withColumn(
        "reason", reason
    )


def _get_previous_ids(
    estate: Estate, previously_created: DataFrame | None
) -> DataFrame:
    mapped_ids = get_current_ids_for_kind(
        estate.table("mapping_lines"), "job"
    ).withColumnRenamed("new_id", "earlier_id")
    if previously_created is None:
        return mapped_ids
    unmapped_jobs = previously_created.join(mapped_ids, _SOURCE_JOB_KEY, "left_anti")
    return mapped_ids.unionByName(
        unmapped_jobs.selectExpr(*_SOURCE_JOB_KEY, "job_id AS earlier_id")
    )


def _get_max_job_ids(
    estate: Estate, listed_jobs: DataFrame, previously_created: DataFrame | None
) -> DataFrame:
    """Return each workspace's maximum job id (`last_id`) across both sides, mapping lines and earlier runs."""
    mapping_lines = parse_lines(estate.table("mapping_lines").filter("kind = 'job'"))
    id_sources = [
        get_raw_jobs(estate.table("asset_definitions")),
        listed_jobs,
        mapping_lines.withColumn("job_id", F.explode(F.array("old_id", "new_id"))),
        previously_created,
    ]
    used_ids = union_all(
        df.select("workspace_id", "job_id") for df in id_sources if df is not None
    )
    return used_ids.groupBy("workspace_id").agg(
        F.expr("max(try_cast(job_id AS DECIMAL(37, 0))) AS last_id")
    )


def _assign_ids(jobs: DataFrame, max_ids: DataFrame) -> DataFrame:
    """Assign sequential ids above each workspace's maximum id to avoid collisions."""
    numbered_jobs = number_rows(jobs, ["workspace_id"], ["old_id"])
    return join_per_workspace(numbered_jobs, max_ids, spread_by="old_id").selectExpr(
        *_SOURCE_JOB_KEY,
        "string(greatest(last_id, 0) + (row_index + 1)) AS assigned_id",
    )


def _record_mapping(results: DataFrame, run: Run) -> None:
    mapping = run.export("jobs/id_mapping")
    entries = results.select(
        *_SOURCE_JOB_KEY,
        "new_id",
        "job_name",
        "status",
        F.lit(run.run_id).alias("run_id"),
    )
    if (existing_entries := mapping.before()) is not None:
        entries = entries.join(
            existing_entries, [*_SOURCE_JOB_KEY, "new_id"], "left_anti"
        )
    run.export(
        "jobs/id_mapping_csv", file_format="csv", options=QUOTED_CSV_OPTIONS
    ).replace(mapping.append(entries).read())


def remap_task_references(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Remap the cluster, job, flow and warehouse ids in job tasks, and return every reference.

    The mapping includes jobs created by runs on this destination; unmapped ids are left unchanged.
    The rewritten definitions are written to the export table `jobs/remapped`.
    """
    run = run or Run.start(spark)
    estate = MigratedEstate(input_dir, run)
    definitions = estate.source("asset_definitions")
    task_schema, reference_structs = {}, []
    for kind, (path, leaf) in TASK_REFERENCES.items():
        task_schema |= nest_under_path(path, leaf)
        reference_structs.append(
            F.struct(F.lit(kind).alias("kind"), F.col(f"task.{path}").alias("old_id"))
        )
    references = materialize(
        explode_job_tasks(get_readable_jobs(definitions), task_schema)
        .select(
            "workspace_id",
            "job_id",
            "task_position",
            F.inline(F.array(*reference_structs)),
        )
        .filter("old_id != ''")
        .transform(
            skew_join,
            get_current_ids(estate.table("mapping_lines")),
            ["workspace_id", "kind", "old_id"],
            "left",
        )
    )
    run.export("jobs/remapped").replace(
        _remap_references(definitions, references.filter("new_id IS NOT NULL"))
    )
    return references.selectExpr(
        "workspace_id",
        "job_id",
        "task_position",
        "kind AS ref_kind",
        "old_id AS old_ref",
        "coalesce(new_id, old_id) AS new_ref",
        "new_id IS NOT NULL AS resolved",
    )


def _remap_references(
    definitions: DataFrame, resolved_references: DataFrame
) -> DataFrame:
    job_key = ["workspace_id", "job_id"]
    new_ids = resolved_references.groupBy(*job_key).agg(
        F.expr(
            "map_from_entries(collect_set(struct(kind || ':' || old_id, new_id))) AS new_ids"
        )
    )
    task_changes = {}
    for kind, (path, leaf) in TASK_REFERENCES.items():
        task_changes |= nest_under_path(path, partial(_remap_reference, kind, leaf))
    remapped_body = to_json_text(
        replace_job_settings(
            edit_members(SETTINGS.members(), {"tasks": [task_changes]})
        )
    )
    jobs = with_parsed_document(
        get_raw_jobs(definitions).join(new_ids, job_key, "left"), editable=True
    )
    return jobs.filter("readable").select(
        *job_key, F.nvl2("new_ids", remapped_body, "body").alias("body")
    )


def _remap_reference(kind: str, leaf: JsonLeaf, old: Column) -> Column:
    """Look up a reference's replacement in the job's `new_ids`, preserving its JSON type where possible."""
    new_id = F.try_element_at(
        "new_ids", F.concat(F.lit(f"{kind}:"), old.cast("string"))
    )
    is_string = F.schema_of_variant(old) == "STRING"
    if leaf != INTEGER_STRING:
        return F.coalesce(F.when(is_string, new_id.cast("variant")), old)
    numeric_id = F.when(new_id.rlike(r"\A-?[0-9]+\z"), F.try_parse_json(new_id))
    return F.coalesce(
        F.when(~is_string, F.coalesce(numeric_id, new_id.cast("variant"))), old
    )
