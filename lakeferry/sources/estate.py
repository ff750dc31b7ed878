"""Raw input tables that describe the source and destination of each migration."""

import copy
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.joins import join_per_workspace
from lakeferry.session import apply_job_settings, run_concurrently


class InputTableSpec(NamedTuple):
    """A table's schema, and a high-cardinality column for spreading a workspace's rows across partitions."""

    schema: str
    spread_by: str


INPUT_TABLES = {
    "migration_requests": InputTableSpec(
        """workspace_id bigint, src_subscription string, src_group string, src_workspace string,
        src_profile string, dst_subscription string, dst_group string, dst_workspace string,
        dst_profile string, dst_vnet string, dst_location string, dst_cidr string, dst_storage_name string,
        src_account string, dst_account string, secret_values string, sync_storage boolean,
        skip_infra boolean, skip_data boolean, dry_run boolean, started_at timestamp_ntz,
        freeze_at timestamp_ntz""",
        spread_by="workspace_id",
    ),
    "cloud_resources": InputTableSpec(
        "workspace_id bigint, side string, kind string, resource_name string, body string",
        spread_by="resource_name",
    ),
    "api_listings": InputTableSpec(
        "listing_id bigint, workspace_id bigint, side string, kind string, scope_name string, body string",
        spread_by="listing_id",
    ),
    "asset_definitions": InputTableSpec(
        "workspace_id bigint, side string, kind string, asset_id string, body string",
        spread_by="asset_id",
    ),
    "mapping_lines": InputTableSpec(
        "line_id bigint, workspace_id bigint, kind string, line_text string",
        spread_by="line_id",
    ),
    "workspace_files": InputTableSpec(
        "workspace_id bigint, side string, file_path string, modified_at timestamp_ntz, file_text string",
        spread_by="file_path",
    ),
    "storage_objects": InputTableSpec(
        """entry_id bigint, workspace_id bigint, side string, container string, object_path string,
        bytes bigint, modified_at timestamp_ntz, content_md5 string, tier string""",
        spread_by="object_path",
    ),
    "copy_logs": InputTableSpec(
        """line_id bigint, workspace_id bigint, container string, sync_id bigint, logged_at timestamp_ntz,
        message string""",
        spread_by="line_id",
    ),
    "workspace_identities": InputTableSpec(
        """workspace_id bigint, side string, kind string, principal string, display_name string,
        active boolean, members array<string>""",
        spread_by="principal",
    ),
    "catalog_objects": InputTableSpec(
        """workspace_id bigint, side string, full_name string, object_type string, data_format string,
        storage_url string, column_list array<struct<col_name string, col_type string, is_nullable boolean>>,
        depends_on array<string>, ddl string""",
        spread_by="full_name",
    ),
    "access_grants": InputTableSpec(
        """workspace_id bigint, side string, principal string, privilege string, object_type string,
        full_name string""",
        spread_by="full_name",
    ),
    "run_events": InputTableSpec(
        """event_id bigint, workspace_id bigint, side string, job_id string, run_id bigint, run_state string,
        event_time timestamp_ntz, received_at timestamp_ntz, trigger_type string, error_text string""",
        spread_by="event_id",
    ),
    "ip_access_lists": InputTableSpec(
        """workspace_id bigint, side string, label string, list_type string, enabled boolean,
        address_ranges array<string>""",
        spread_by="label",
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of Parquet files."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class Estate:
    """Reader for the input tables in a directory, optionally filtered to a subset of workspaces."""

    def __init__(self, spark: SparkSession, input_dir: str):
        apply_job_settings(spark)
        self.spark = spark
        self.input_dir = input_dir
        self._workspaces: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        df = self._read(name)
        if self._workspaces is None:
            return df
        return join_per_workspace(
            df, self._workspaces, INPUT_TABLES[name].spread_by, how="left_semi"
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name].schema).parquet(
            table_path(self.input_dir, name)
        )

    def source(self, name: str) -> DataFrame:
        return self.table(name).filter("side = 'source'")

    def destination(self, name: str) -> DataFrame:
        return self.table(name).filter("side = 'destination'")

    def requests(self) -> DataFrame:
        return self.table("migration_requests")

    def require(self, *names: str) -> None:
        """Raise an error if any of the given tables cannot be read or is missing a declared column."""
        run_concurrently(self.spark, *(partial(self._require, name) for name in names))

    def _require(self, name: str) -> None:
        actual_columns = self.spark.read.parquet(
            table_path(self.input_dir, name)
        ).columns
        if missing_columns := [
            column
            for column in self.table(name).columns
            if column not in actual_columns
        ]:
            raise ValueError(
                f"Table {name} lacks the columns {', '.join(missing_columns)}"
            )

    def limited_to(self, workspaces: DataFrame) -> Self:
        """Return a copy whose tables are filtered to the workspace IDs in `workspaces`."""
        filtered_estate = copy.copy(self)
        filtered_estate._workspaces = workspaces.select("workspace_id")
        return filtered_estate
