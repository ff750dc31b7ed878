"""Repair references in destination jobs after the referenced assets have been migrated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import (
    INTEGER_STRING,
    MEMBERS,
    RAW,
    TEXT,
    JsonAccessor,
    nest_under_path,
    edit_json,
    edit_members,
    to_json_text,
    parse_error_reason,
    with_parsed_document,
    with_member,
)
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.definitions import (
    SETTINGS,
    TASK_REFERENCES,
    replace_job_settings,
    explode_job_tasks,
    get_raw_jobs,
    get_readable_jobs,
)
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_ids, get_original_ids
from lakeferry.sources.overlays import DEFINITIONS

# JSON path to the task nested inside a for-each task.
NESTED_TASK_PATH = "for_each_task.task"

_JOB_KEY = ["workspace_id", "job_id"]
_REFERENCE_KEY = ["task_position", "depth", "ref_kind"]
_CLUSTER_FIELD = TASK_REFERENCES["cluster"][0]


def relink_destination_jobs(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Remap source ids in destination jobs, and restore the task cluster references removed during cleaning.

    Returns all task references, including nested ones. `borrowed` marks a cluster restored from the source job's task
    with the same key. `new_ref` is the original id if it exists at the destination, otherwise the mapped id if that
    exists. Changed jobs are written to the destination table `edited_definitions`. Unresolved references are left
    unchanged and listed in the export table `jobs/dead_references`; unreadable jobs are quarantined.
    """
    run = (run or Run.start(spark)).part("relink")
    estate = MigratedEstate(input_dir, run, before_run=True)
    definitions = materialize(estate.destination("asset_definitions"))
    references = materialize(
        _resolve_references(
            _extract_task_references(definitions, estate), definitions, estate
        )
    )
    changes = references.filter(
        "new_ref IS NOT NULL AND (borrowed OR new_ref != old_ref)"
    )
    unreadable_jobs = (
        with_parsed_document(get_raw_jobs(definitions))
        .filter("NOT readable")
        .select(*_JOB_KEY, "body")
    )
    run_concurrently(
        spark,
        lambda: DEFINITIONS.store(
            Estate(spark, input_dir), run, _relink_definitions(definitions, changes)
        ),
        lambda: run.export("jobs/dead_references").replace(
            references.filter("new_ref IS NULL")
        ),
        lambda: run.quarantine("destination_jobs").replace(
            unreadable_jobs.withColumn("reason", parse_error_reason())
        ),
    )
    return references


def _extract_task_references(definitions: DataFrame, estate: Estate) -> DataFrame:
    task = JsonAccessor("task")
    reference_columns = {
        kind: task.read(f"$.{path}", leaf)
        for kind, (path, leaf) in TASK_REFERENCES.items()
    }
    tasks = (
        explode_job_tasks(get_readable_jobs(definitions), RAW)
        .select(
            *_JOB_KEY,
            "task_position",
            F.posexplode(_flatten_nested_tasks(F.col("task"))).alias("depth", "task"),
        )
        .withColumns(
            {
                "task_key": F.when(F.col("depth") == 0, task.read("$.task_key")),
                **reference_columns,
            }
        )
        .drop("task")
    )
    source_clusters = (
        explode_job_tasks(
            get_readable_jobs(estate.source("asset_definitions")),
            {"task_key": TEXT, _CLUSTER_FIELD: TEXT},
        )
        .groupBy("workspace_id", F.col("job_id").alias("old_id"), "task.task_key")
        .agg(F.min_by(f"task.{_CLUSTER_FIELD}", "task_position").alias("lent"))
        .join(
            get_original_ids(estate.table("mapping_lines")), ["workspace_id", "old_id"]
        )
        .withColumnRenamed("new_id", "job_id")
    )
    return (
        tasks.join(source_clusters, [*_JOB_KEY, "task_key"], "left")
        .withColumns(
            {
                "lacks_cluster": F.isnull("cluster"),
                "cluster": F.coalesce("cluster", "lent"),
            }
        )
        .unpivot(
            [*_JOB_KEY, "task_position", "depth", "lacks_cluster"],
            list(reference_columns),
            "ref_kind",
            "old_ref",
        )
        .filter("old_ref != ''")
        .selectExpr(
            *_JOB_KEY,
            *_REFERENCE_KEY,
            "old_ref",
            "ref_kind = 'cluster' AND lacks_cluster AS borrowed",
        )
    )


def _resolve_references(
    references: DataFrame, definitions: DataFrame, estate: Estate
) -> DataFrame:
    existing_ids = definitions.selectExpr(
        "workspace_id", "kind", "asset_id AS old_id", "asset_id AS new_id"
    )
    mapped_ids = get_current_ids(estate.table("mapping_lines")).join(
        existing_ids, ["workspace_id", "kind", "new_id"], "left_semi"
    )
    id_lookup = (
        existing_ids.unionByName(mapped_ids)
        .groupBy(
            "workspace_id",
            F.col("kind").alias("ref_kind"),
            F.col("old_id").alias("old_ref"),
        )
        .agg(F.expr("max_by(new_id, new_id = old_id) AS new_ref"))
    )
    resolved = skew_join(
        references, id_lookup, ["workspace_id", "ref_kind", "old_ref"], "left"
    )
    return resolved.select(*references.columns, "new_ref")


def _flatten_nested_tasks(task: Column) -> Column:
    """Return an array of the task and its nested for-each tasks, outermost first."""
    max_depth = F.regexp_count(
        F.to_json(task), F.lit(NESTED_TASK_PATH.partition(".")[0])
    )

    def append_nested_task(acc: Column, _: Column) -> Column:
        return F.array_append(
            acc,
            F.try_variant_get(
                F.element_at(acc, -1), f"$.{NESTED_TASK_PATH}", "variant"
            ),
        )

    return F.array_compact(
        F.aggregate(
            F.array_repeat(F.lit(0), max_depth),
            F.array(task).cast("array<variant>"),
            append_nested_task,
        )
    )


def _relink_definitions(definitions: DataFrame, changes: DataFrame) -> DataFrame:
    entries = F.collect_list(F.struct(F.concat_ws(":", *_REFERENCE_KEY), "new_ref"))
    new_refs = changes.groupBy(*_JOB_KEY).agg(
        F.map_from_entries(entries).alias("new_refs")
    )

    def relink_task(task: Column, position: Column) -> Column:
        levels = F.transform(
            _flatten_nested_tasks(task),
            lambda level, depth: _replace_task_references(level, position, depth),
        )
        null_variant = F.lit(None).cast("variant")
        return F.aggregate(
            F.reverse(levels),
            null_variant,
            lambda inner, outer: _set_nested_field(outer, NESTED_TASK_PATH, inner),
        )

    def relink_tasks(tasks: Column) -> Column:
        return F.to_variant_object(
            F.transform(tasks.cast("array<variant>"), relink_task)
        )

    body = to_json_text(
        replace_job_settings(edit_members(SETTINGS.members(), {"tasks": relink_tasks}))
    )
    jobs = with_parsed_document(
        get_raw_jobs(definitions).join(new_refs, _JOB_KEY), editable=True
    )
    return jobs.withColumn("body", body).selectExpr(
        "workspace_id", "'job' AS kind", "job_id AS asset_id", "body"
    )


def _replace_task_references(task: Column, position: Column, depth: Column) -> Column:
    """Replace a task's references with the entries in the job's `new_refs` for its position and depth."""
    task_array = F.array(task)
    for kind, (path, leaf) in TASK_REFERENCES.items():
        new_ref = F.try_element_at(
            "new_refs", F.concat_ws(":", position, depth, F.lit(kind))
        )
        numeric_id = F.when(
            F.lit(leaf == INTEGER_STRING) & new_ref.rlike(r"\A-?[0-9]+\z"),
            F.try_parse_json(new_ref),
        )
        value = F.coalesce(numeric_id, new_ref.cast("variant"))
        # Wrapping the task in an array lets each step reuse the previous result without duplicating its expression.
        task_array = F.zip_with(
            task_array,
            F.array(value),
            lambda current_task, new_value: _set_nested_field(
                current_task, path, new_value
            ),
        )
    return task_array[0]


def _set_nested_field(json_object: Column, path: str, value: Column) -> Column:
    """Set the field at a dotted path whose parent exists. Return the object unchanged if the value is null."""
    parent_path, _, key = path.rpartition(".")

    def set_member(parent: Column) -> Column:
        return F.to_variant_object(
            with_member(parent.cast(MEMBERS.taken_as), key, value)
        )

    return F.when(value.isNull(), json_object).otherwise(
        edit_json(
            json_object,
            nest_under_path(parent_path, set_member) if parent_path else set_member,
        )
    )
