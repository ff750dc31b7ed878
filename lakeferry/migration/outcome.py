"""A view of the estate with migration results applied, for use by later steps and validation checks."""

from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.compare import union_all
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.assets import ASSET_KEY
from lakeferry.sources.estate import INPUT_TABLES, Estate, table_path
from lakeferry.sources.objects import destination_objects
from lakeferry.sources.overlays import OVERLAYS

# Maps each input table to the destination tables appended to it and the expressions that project them to its schema.
_APPEND_SOURCES = {
    "asset_definitions": {
        "jobs": ["'job' AS kind", "job_id AS asset_id", "body"],
        "assets": ["kind", "asset_id", "body"],
    },
    "mapping_lines": {
        "jobs": [
            "'job' AS kind",
            "concat_ws(',', old_id, job_id, job_name) AS line_text",
        ],
        "assets": ["kind", "concat_ws(',', old_id, asset_id, asset_name) AS line_text"],
    },
    "api_listings": {
        "jobs": ["'jobs' AS kind", """'[{"job_id":' || job_id || '}]' AS body"""],
        "secret_scopes": [
            """stack(2, 'scopes', NULL, to_json(array(scope_name)), 'secrets', scope_name, '[]')
               AS (kind, scope_name, body)"""
        ],
        "secrets": [
            "'secrets' AS kind",
            "scope_name",
            "to_json(array(secret_key)) AS body",
        ],
    },
    "workspace_identities": {
        "identities": [
            "kind",
            "principal",
            "IF(fact = 'membership', array(member), NULL) AS members",
        ]
    },
    "access_grants": {"grants": ["principal", "privilege", "object_type", "full_name"]},
}
# In these tables, appended rows get ids above the maximum input id, so they sort after the input rows.
_SEQUENCE_COLUMNS = {
    "storage_objects": "entry_id",
    "mapping_lines": "line_id",
    "api_listings": "listing_id",
}


class MigratedEstate(Estate):
    """The input tables, with the data in a run's destination folder applied to their destination side.

    With `before_run`, the run's own writes are excluded, so a restart produces the same plan as the first attempt.
    """

    def __init__(self, input_dir: str, run: Run, before_run: bool = False):
        super().__init__(run.spark, input_dir)
        self._run, self._before_run = run, before_run

    @classmethod
    def of(cls, estate: Estate, run: Run, before_run: bool = False) -> Self:
        """Return the migrated view of an estate, filtered to the same workspaces."""
        migrated_estate = cls(estate.input_dir, run, before_run)
        migrated_estate._workspaces = estate._workspaces
        return migrated_estate

    def _read(self, name: str) -> DataFrame:
        df = super()._read(name)
        is_destination = (
            F.col("side") == "destination" if "side" in df.columns else F.lit(True)
        )
        exported = destination = df.filter(is_destination)
        if additions := self._added(name, exported):
            appended = union_all(additions).withColumn("side", F.lit("destination"))
            if name in _SEQUENCE_COLUMNS:
                appended = appended.withColumn(
                    _SEQUENCE_COLUMNS[name],
                    _generate_next_ids(df, _SEQUENCE_COLUMNS[name]),
                )
            destination = union_all([exported, appended]).select(*df.columns)
        if name in OVERLAYS:
            destination = OVERLAYS[name].applied(
                destination, exported, self._stored(OVERLAYS[name].name)
            )
        return (
            df
            if destination is exported
            else df.filter(~is_destination).union(destination)
        )

    def _added(self, name: str, exported: DataFrame) -> list[DataFrame]:
        if (
            name == "storage_objects"
            and (copied_objects := self._stored("objects")) is not None
        ):
            return [
                destination_objects(exported, copied_objects).filter(
                    "origin = 'source'"
                )
            ]
        additions = [
            stored.selectExpr("workspace_id", *select_exprs)
            for stored_name, select_exprs in _APPEND_SOURCES.get(name, {}).items()
            if (stored := self._stored(stored_name)) is not None
        ]
        # An export that contains a created asset was taken after its creation, so the exported row takes precedence.
        return (
            [df.join(exported, ASSET_KEY, "left_anti") for df in additions]
            if name == "asset_definitions"
            else additions
        )

    def _stored(self, name: str) -> DataFrame | None:
        table = self._run.destination(name)
        return table.before() if self._before_run else table.current()


def _generate_next_ids(df: DataFrame, id_column: str) -> Column:
    return (
        df.select(F.zeroifnull(F.max(id_column))).scalar()
        + 1
        + F.monotonically_increasing_id()
    )


def snapshot_estate(
    spark: SparkSession, input_dir: str, target_dir: str, run: Run | None = None
) -> DataFrame:
    """Snapshot the current migration state as a new input folder that any check can run against.

    `target_dir` must not already contain tables. Secret values are set to null. Objects that were synced only in the
    listing appear as present, so copy from the original input. Returns the row count written per table.
    """
    estate = MigratedEstate(input_dir, run or Run.start(spark))

    def write_table(name: str) -> DataFrame:
        df = estate.table(name)
        if "secret_values" in df.columns:
            df = df.withColumn("secret_values", F.lit(None).cast("string"))
        df.write.parquet(table_path(target_dir, name))
        return (
            Estate(spark, target_dir)
            .table(name)
            .agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        )

    return union_all(
        run_concurrently(spark, *(partial(write_table, name) for name in INPUT_TABLES))
    )
