"""Parse the fetched definitions of jobs and other assets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.documents import (
    INTEGER_STRING,
    DOCUMENT,
    TEXT,
    JsonEdit,
    JsonSchema,
    drop_keys_edit,
    with_parsed_document,
    with_member,
)

# Job settings are either nested under this key or at the top level of the document.
SETTINGS_KEY = "settings"
SETTINGS = DOCUMENT.unwrap(SETTINGS_KEY)

# Job fields that the service assigns and rejects in create requests.
READ_ONLY_JOB_FIELDS = (
    "job_id",
    "created_time",
    "creator_user_name",
    "run_as_user_name",
    "run_as",
    "effective_budget_policy_id",
    "budget_policy_id",
    "deployment",
    "edit_mode",
)
# Task and task dependency fields that are not migrated.
REMOVED_TASK_FIELDS = ("existing_cluster_id", "run_if")
REMOVED_DEPENDENCY_FIELDS = ("outcome",)

TASK_CLEANING: JsonEdit = {
    **drop_keys_edit(REMOVED_TASK_FIELDS),
    "depends_on": [drop_keys_edit(REMOVED_DEPENDENCY_FIELDS)],
}
JOB_CLEANING: JsonEdit = {
    **drop_keys_edit(READ_ONLY_JOB_FIELDS),
    "tasks": [TASK_CLEANING],
}

# Maps each asset kind that a task can reference to the path and type of its ID field.
TASK_REFERENCES = {
    "cluster": ("existing_cluster_id", TEXT),
    "job": ("run_job_task.job_id", INTEGER_STRING),
    "pipeline": ("pipeline_task.pipeline_id", TEXT),
    "warehouse": ("sql_task.warehouse_id", TEXT),
}

UNKNOWN_NAME = "unknown"


def parse_job_definitions(definitions: DataFrame, editable: bool = False) -> DataFrame:
    """Return all fetched jobs by `job_id`, parsed with `with_parsed_document` so that `SETTINGS` can be read."""
    return with_parsed_document(get_raw_jobs(definitions), editable=editable)


def get_raw_jobs(definitions: DataFrame) -> DataFrame:
    return (
        definitions.filter("kind = 'job'")
        .drop("kind")
        .withColumnRenamed("asset_id", "job_id")
    )


def get_readable_jobs(definitions: DataFrame, editable: bool = False) -> DataFrame:
    return parse_job_definitions(definitions, editable).filter("readable")


def is_scheduled() -> Column:
    return SETTINGS.is_object("$.schedule")


def is_active() -> Column:
    """Return whether a job has a schedule that is not paused."""
    return is_scheduled() & ~SETTINGS.read("$.schedule.pause_status").eqNullSafe(
        "PAUSED"
    )


def explode_job_tasks(jobs: DataFrame, task_schema: JsonSchema) -> DataFrame:
    """Return one row per top-level job task, with its `task_position` and the `task` parsed using `task_schema`."""
    tasks = F.posexplode(SETTINGS.read("$.tasks", [task_schema])).alias(
        "task_position", "task"
    )
    return jobs.select("workspace_id", "job_id", tasks)


def replace_job_settings(settings: Column) -> Column:
    """Return the full job document as a map, with its settings replaced by the `settings` map."""
    wrapped = with_member(
        DOCUMENT.members(), SETTINGS_KEY, F.to_variant_object(settings)
    )
    return F.when(DOCUMENT.is_object(f"$.{SETTINGS_KEY}"), wrapped).otherwise(settings)


def name_or_unknown(*names: Column) -> Column:
    """Return the first non-null name, falling back to `UNKNOWN_NAME`."""
    return F.coalesce(*names, F.lit(UNKNOWN_NAME))
