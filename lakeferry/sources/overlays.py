"""Changes that runs have made to the destination, stored separately from its exported data.

A run stores only the rows it writes, each with a hash of the exported row it replaced. A stored row applies
until an export has different data for its key, which means the destination has changed in the meantime.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.compare import union_all
from lakeferry.operators.lineage import materialize_and_measure
from lakeferry.run import Run
from lakeferry.sources.estate import Estate


@dataclass(frozen=True)
class Overlay:
    """The destination table `name`, which holds the changes to the destination side of the input `table`."""

    name: str
    table: str
    key: Sequence[str]

    def store(self, exported: Estate, run: Run, changes: DataFrame) -> None:
        """Upsert `changes`, aligned to the input table's schema. Skip the write if there are none."""
        table = run.keyed_destination(self.name, self.key)
        if table.is_written():
            return
        exported_rows = exported.destination(self.table)
        aligned_changes = union_all([exported_rows.filter("false"), changes]).select(
            *exported_rows.drop("side").columns
        )
        upserts = aligned_changes.join(
            self._revisions(exported_rows), [*self.key], "left"
        )
        upserts, row_count = materialize_and_measure(upserts, "count(*)")
        if row_count:
            table.upsert(upserts)

    def applied(
        self, rows: DataFrame, exported: DataFrame, stored_changes: DataFrame | None
    ) -> DataFrame:
        """Merge `stored_changes` into the destination `rows`, skipping those whose `exported` row has since changed."""
        if stored_changes is None:
            return rows
        current_revisions = self._revisions(exported).withColumnRenamed(
            "planned_against", "revision"
        )
        active_changes = stored_changes.join(
            current_revisions, [*self.key], "left"
        ).filter("planned_against <=> revision")
        active_changes = active_changes.withColumn("side", F.lit("destination")).select(
            *rows.columns
        )
        return (
            rows.join(active_changes, [*self.key], "left_anti")
            .unionByName(active_changes)
            .select(*rows.columns)
        )

    def _revisions(self, exported: DataFrame) -> DataFrame:
        return exported.select(
            *self.key, F.expr("unhex(sha2(to_json(struct(*)), 256)) AS planned_against")
        )


FILES = Overlay("files", "workspace_files", ("workspace_id", "file_path"))
DEFINITIONS = Overlay(
    "edited_definitions", "asset_definitions", ("workspace_id", "kind", "asset_id")
)
CATALOG = Overlay("catalog", "catalog_objects", ("workspace_id", "full_name"))
ADDRESS_LISTS = Overlay(
    "ip_access_lists", "ip_access_lists", ("workspace_id", "list_type", "label")
)

OVERLAYS = {
    overlay.table: overlay for overlay in (FILES, DEFINITIONS, CATALOG, ADDRESS_LISTS)
}
