"""Source and destination storage account listings. If a path is listed more than once, its latest entry is used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.compare import pair_sides, sync_action

CONTAINER_KEY = ["workspace_id", "container"]
OBJECT_KEY = [*CONTAINER_KEY, "object_path"]
OBJECT_VALUE_COLUMNS = ["bytes", "modified_at", "content_md5"]

MB = 2**20
GB = 2**30


def get_latest_objects(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each object, given the listing of one side."""
    latest_values = (
        F.expr(f"max_by({column}, entry_id) AS {column}")
        for column in ["entry_id", *OBJECT_VALUE_COLUMNS]
    )
    return entries.groupBy(*OBJECT_KEY).agg(*latest_values)


def destination_objects(entries: DataFrame, copies: DataFrame | None) -> DataFrame:
    """Merge stored `copies` into the destination listing, except those superseded by a later entry.

    `origin` is the side whose entry describes the object; `planned_against` is the latest destination entry ID.
    """
    return (
        get_destination_versions(entries, copies)
        .groupBy(*OBJECT_KEY)
        .agg(current_destination_version())
        .select(*OBJECT_KEY, "standing.*")
    )


def get_destination_versions(entries: DataFrame, copies: DataFrame | None) -> DataFrame:
    """Union all destination entries and stored copies, with the same schema as `destination_objects`."""
    entry_columns = ["entry_id", *OBJECT_VALUE_COLUMNS]
    versions = entries.filter("side = 'destination'").selectExpr(
        *OBJECT_KEY,
        "'destination' AS origin",
        *entry_columns,
        "entry_id AS planned_against",
    )
    if copies is not None:
        versions = versions.union(
            copies.selectExpr(
                *OBJECT_KEY, "'source'", *entry_columns, "planned_against"
            )
        )
    return versions


def current_destination_version() -> Column:
    """Aggregate an object's `get_destination_versions` rows to its current version, ignoring those with a null `origin`."""
    version = F.struct("origin", "entry_id", *OBJECT_VALUE_COLUMNS, "planned_against")
    return F.max_by(
        version, F.when(F.isnotnull("origin"), F.struct("planned_against", "origin"))
    ).alias("standing")


def pair_objects(entries: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """Pair source and destination objects using `pair_sides`, and determine the incremental sync action.

    Stored `copies` are merged as in `destination_objects`. Adds the sync `action`, `pending` (the object needs
    copying) and `differs` (the sizes or checksums are non-null on both sides and do not match).
    """
    stored_copies = (
        None
        if copies is None
        else copies.withColumn("entry_id", F.col("planned_against"))
    )
    return (
        pair_sides(
            entries,
            OBJECT_KEY,
            ["entry_id", *OBJECT_VALUE_COLUMNS],
            "entry_id",
            stored_copies,
            supersedes="entry_id",
        )
        .withColumn(
            "action", sync_action("source_modified_at", "destination_modified_at")
        )
        .selectExpr(
            "*",
            "action IN ('copy_new', 'copy_newer') AS pending",
            """(source_bytes != destination_bytes OR source_content_md5 != destination_content_md5)
               IS TRUE AS differs""",
        )
    )
