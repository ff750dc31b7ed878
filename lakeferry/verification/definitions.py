"""Check migrated jobs and other assets for definition mismatches, duplicates and missing inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import (
    DOCUMENT,
    RAW,
    TEXT,
    canonical_json,
    edit_json,
    with_parsed_document,
)
from lakeferry.functions.paths import is_notebook, notebook_name
from lakeferry.functions.statements import extract_table_names
from lakeferry.functions.text import distinct_names
from lakeferry.operators.compare import SIDES, pair_sides
from lakeferry.operators.joins import skew_join
from lakeferry.sources.assets import (
    ASSET_KEY,
    CLEANING_RULES,
    clean_assets,
    remap_asset_reference,
)
from lakeferry.sources.definitions import SETTINGS, TASK_CLEANING, is_active
from lakeferry.sources.estate import Estate
from lakeferry.sources.id_mapping import get_current_ids, parse_lines

# Settings that must match between a source job and its migrated copy.
COMPARED_JOB_FIELDS = ("job_clusters", "name", "schedule", "tasks")

_INPUT_KEY = ["workspace_id", "input_kind", "input_name"]


def reconcile_job_definitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verify that each migrated job has the same name, schedule, tasks and clusters as its source job.

    Fields are compared as JSON, ignoring anything removed by cleaning. Only their digests are shuffled.
    """
    estate = Estate(spark, input_dir)
    fields = {name: SETTINGS.read(f"$.{name}", RAW) for name in COMPARED_JOB_FIELDS}
    fields["tasks"] = edit_json(fields["tasks"], [TASK_CLEANING])
    settings_map = F.when(
        F.col("readable"),
        F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())),
    )
    jobs = with_parsed_document(
        estate.table("asset_definitions").filter("kind = 'job'")
    ).withColumn("clean", settings_map)
    mapping_lines = estate.table("mapping_lines").filter("kind = 'job'")
    source_jobs, destination_jobs = (
        jobs.filter(F.col("side") == side) for side in SIDES
    )
    return _compare_definitions(
        source_jobs, destination_jobs, mapping_lines, is_unresolved=F.lit(False)
    ).drop("kind")


def reconcile_asset_definitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verify that each migrated cluster, policy, pipeline, warehouse, dashboard and alert matches its source.

    Every migrated setting is compared as JSON. Policy and warehouse references must be remapped to their new
    ids; an asset that matches only because it retained an unmapped id is reported as `unresolved`.
    """
    estate = Estate(spark, input_dir)
    mapping_lines = estate.table("mapping_lines").filter("kind != 'job'")
    assets = clean_assets(estate.table("asset_definitions").filter("kind != 'job'"))
    source_assets = remap_asset_reference(
        assets.filter("side = 'source'"), get_current_ids(mapping_lines)
    )
    is_unresolved = F.expr("old_ref != '' AND new_ref IS NULL")
    return _compare_definitions(
        source_assets,
        assets.filter("side = 'destination'"),
        mapping_lines,
        is_unresolved,
    )


def _compare_definitions(
    source_assets: DataFrame,
    destination_assets: DataFrame,
    mapping_lines: DataFrame,
    is_unresolved: Column,
) -> DataFrame:
    """Join source to destination assets through the id mapping and list the keys whose `clean` settings differ.

    Missing and null settings are treated as equal.
    """
    canonical_settings = F.map_filter(
        F.transform_values("clean", lambda _, value: canonical_json(value)),
        lambda _, text: text != "null",
    )
    digests = F.transform_values(
        canonical_settings, lambda _, text: F.unhex(F.sha2(text, 256))
    )
    mismatch_flags = F.map_zip_with(
        "original", "copy", lambda _, left, right: ~left.eqNullSafe(right)
    )
    differences = F.coalesce(
        F.sort_array(
            F.map_keys(F.map_filter(mismatch_flags, lambda _, differs: differs))
        ),
        F.array(),
    )
    destination_digests = destination_assets.select(
        *ASSET_KEY, digests, F.lit(True)
    ).toDF("workspace_id", "kind", "new_id", "copy", "arrived")
    return (
        source_assets.select(*ASSET_KEY, digests, is_unresolved)
        .toDF("workspace_id", "kind", "old_id", "original", "is_unresolved")
        .join(
            get_current_ids(mapping_lines), ["workspace_id", "kind", "old_id"], "left"
        )
        .join(destination_digests, ["workspace_id", "kind", "new_id"], "left")
        .withColumn("differences", differences)
        .selectExpr(
            "workspace_id",
            "kind",
            "old_id",
            "new_id",
            """CASE WHEN new_id IS NULL THEN 'unmapped' WHEN arrived IS NULL THEN 'missing'
                    WHEN original IS NULL OR copy IS NULL THEN 'unreadable'
                    WHEN size(differences) > 0 THEN 'different'
                    WHEN is_unresolved THEN 'unresolved' ELSE 'identical' END AS status""",
            "differences",
        )
    )


def find_duplicate_assets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate assets left at the destination by reruns, so that they can be removed.

    An asset is a duplicate if it appears in the mapping history but is no longer any asset's current new id.
    `kept_id` identifies its replacement. An `active` duplicate job runs the same workload a second time.
    """
    estate = Estate(spark, input_dir)
    source_key = ["workspace_id", "kind", "old_id"]
    destination_key = ["workspace_id", "kind", "new_id"]
    mapping_lines = parse_lines(estate.table("mapping_lines")).filter(
        "well_formed AND new_id IS NOT NULL"
    )
    latest_ids = mapping_lines.groupBy(*source_key).agg(
        F.max_by("new_id", "line_id").alias("kept_id")
    )
    duplicates = (
        skew_join(mapping_lines, latest_ids, source_key)
        .groupBy(*destination_key)
        .agg(
            F.expr("max_by(struct(old_id, kept_id), line_id) AS last"),
            F.expr("bool_or(new_id = kept_id) AS in_use"),
        )
        .filter("NOT in_use")
        .selectExpr("workspace_id", "kind", "new_id AS asset_id", "last.*")
    )
    existing_duplicates = with_parsed_document(
        estate.destination("asset_definitions").join(duplicates, ASSET_KEY)
    )
    return existing_duplicates.select(
        *duplicates.columns, ((F.col("kind") == "job") & is_active()).alias("active")
    )


def check_asset_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each source pipeline's notebooks and each source dashboard's tables exist at the destination.

    An input is `ok` if it exists at the destination, `missing` if only at the source, else `broken_at_source`.
    Queries in which no fully qualified table name is found are listed as `unparsed` for manual review.
    """
    estate = Estate(spark, input_dir)
    notebooks = estate.table("workspace_files").filter(is_notebook("file_path"))
    available_inputs = (
        notebooks.select(
            "side", "workspace_id", F.lit("notebook"), notebook_name("file_path")
        )
        .union(
            estate.table("catalog_objects").select(
                "side", "workspace_id", F.lit("table"), F.lower("full_name")
            )
        )
        .toDF("side", *_INPUT_KEY)
    )
    inputs = F.when(
        F.col("kind") == "pipeline",
        _build_input_structs("notebook", _extract_pipeline_notebooks()),
    ).otherwise(_extract_query_inputs())
    return (
        with_parsed_document(
            estate.source("asset_definitions").filter(
                "kind IN ('pipeline', 'dashboard')"
            )
        )
        .select(*ASSET_KEY, F.inline(F.array_distinct(inputs)))
        .transform(
            skew_join, pair_sides(available_inputs, _INPUT_KEY), _INPUT_KEY, "left"
        )
        .selectExpr(
            *ASSET_KEY,
            "input_kind",
            "input_name",
            """CASE WHEN input_kind = 'query' THEN 'unparsed' WHEN in_destination THEN 'ok'
                    WHEN in_source THEN 'missing' ELSE 'broken_at_source' END AS status""",
        )
    )


def _extract_pipeline_notebooks() -> Column:
    settings = DOCUMENT.unwrap(CLEANING_RULES["pipeline"].envelope)
    return settings.read("$.libraries", [{"notebook": {"path": TEXT}}])["notebook"][
        "path"
    ]


def _extract_query_inputs() -> Column:
    def build_inputs(query: Column, table_names: Column) -> Column:
        return F.when(
            F.size(table_names) > 0, _build_input_structs("table", table_names)
        ).otherwise(_build_input_structs("query", F.array(query)))

    queries = distinct_names(DOCUMENT.read("$.datasets", [{"query": TEXT}])["query"])
    return F.flatten(
        F.zip_with(queries, F.transform(queries, extract_table_names), build_inputs)
    )


def _build_input_structs(kind: str, names: Column) -> Column:
    input_kind = F.lit(kind).alias("input_kind")
    return F.transform(
        distinct_names(names),
        lambda name: F.struct(input_kind, name.alias("input_name")),
    )
