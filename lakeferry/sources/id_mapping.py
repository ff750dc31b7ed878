"""ID mappings: the unquoted `old,new,name` lines appended by runs, and the CSV export format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholder for the new ID when creation failed.
FAILED_ID = "?"

# CSV options that preserve commas, quotes, whitespace and newlines in names on a round trip.
QUOTED_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines at their first two commas into `old_id`, `new_id` and `asset_name`.

    `new_id` is null if creation failed or the line is truncated; `well_formed` lines have all three fields
    and a non-empty old ID.
    """
    return lines.withColumn("parts", F.split("line_text", ",", 3)).selectExpr(
        *lines.columns,
        "get(parts, 0) AS old_id",
        f"IF(array_size(parts) = 3 AND get(parts, 1) NOT IN ('', '{FAILED_ID}'), get(parts, 1), NULL) AS new_id",
        "get(parts, 2) AS asset_name",
        "coalesce(array_size(parts) = 3 AND get(parts, 0) != '', false) AS well_formed",
    )


def get_recorded_job_pairs(lines: DataFrame) -> DataFrame:
    """Return all distinct recorded pairs of old and new job IDs, including superseded ones."""
    created_jobs = parse_lines(lines.filter("kind = 'job'")).filter(
        "well_formed AND new_id IS NOT NULL"
    )
    return created_jobs.select("workspace_id", "old_id", "new_id").distinct()


def get_current_ids(lines: DataFrame) -> DataFrame:
    """Return the latest successfully created `new_id` for each workspace, `kind` and `old_id`."""
    return (
        parse_lines(lines)
        .filter("new_id IS NOT NULL")
        .groupBy("workspace_id", "kind", "old_id")
        .agg(F.max_by("new_id", "line_id").alias("new_id"))
    )


def get_current_ids_for_kind(lines: DataFrame, kind: str) -> DataFrame:
    return get_current_ids(lines.filter(F.col("kind") == kind)).drop("kind")


def get_current_job_ids(lines: DataFrame) -> DataFrame:
    """Return the current job ID mappings, excluding lines with an empty old ID."""
    return get_current_ids_for_kind(lines, "job").filter("old_id != ''")


def get_original_ids(lines: DataFrame) -> DataFrame:
    """Map each job's `new_id` back to its most recently recorded `old_id`."""
    created_jobs = parse_lines(lines.filter("kind = 'job'")).filter(
        "well_formed AND new_id IS NOT NULL"
    )
    return created_jobs.groupBy("workspace_id", "new_id").agg(
        F.max_by("old_id", "line_id").alias("old_id")
    )
