"""Migration jobs. Every job can be safely interrupted and rerun."""

from lakeferry.migration.access import replicate_grants, sync_identities
from lakeferry.migration.assets import (
    migrate_clusters,
    migrate_other_assets,
    remap_warehouse_references,
)
from lakeferry.migration.catalog import (
    migrate_catalog,
    rebuild_catalog_with_grants,
    resolve_mount_locations,
)
from lakeferry.migration.creation import create_destination_assets
from lakeferry.migration.cutover import (
    cutover_schedules,
    cutover_storage,
    revoke_source_writes,
)
from lakeferry.migration.databases import register_external_tables, replay_database
from lakeferry.migration.estate import migrate_estate, migrate_workspace_data
from lakeferry.migration.folders import copy_tree, sync_folders
from lakeferry.migration.id_mapping import (
    compact_id_mapping,
    match_unmapped_jobs,
    remap_run_history,
)
from lakeferry.migration.jobs import migrate_jobs, remap_task_references
from lakeferry.migration.mounts import retire_source_paths, rewrite_notebook_paths
from lakeferry.migration.network import migrate_ip_access_lists, migrate_security_rules
from lakeferry.migration.notebooks import export_file_tree, migrate_notebooks
from lakeferry.migration.outcome import snapshot_estate
from lakeferry.migration.relinking import relink_destination_jobs
from lakeferry.migration.secrets import migrate_secrets
from lakeferry.migration.storage import (
    merge_by_checksum,
    replicate_containers,
    sync_storage,
)
from lakeferry.migration.tables import backup_tables, sync_tables, upsert_by_time

__all__ = [
    "backup_tables",
    "compact_id_mapping",
    "copy_tree",
    "create_destination_assets",
    "cutover_schedules",
    "cutover_storage",
    "export_file_tree",
    "match_unmapped_jobs",
    "merge_by_checksum",
    "migrate_catalog",
    "migrate_clusters",
    "migrate_estate",
    "migrate_ip_access_lists",
    "migrate_jobs",
    "migrate_notebooks",
    "migrate_other_assets",
    "migrate_secrets",
    "migrate_security_rules",
    "migrate_workspace_data",
    "rebuild_catalog_with_grants",
    "register_external_tables",
    "relink_destination_jobs",
    "remap_run_history",
    "remap_task_references",
    "remap_warehouse_references",
    "replay_database",
    "replicate_containers",
    "replicate_grants",
    "resolve_mount_locations",
    "retire_source_paths",
    "revoke_source_writes",
    "rewrite_notebook_paths",
    "snapshot_estate",
    "sync_folders",
    "sync_identities",
    "sync_storage",
    "sync_tables",
    "upsert_by_time",
]
