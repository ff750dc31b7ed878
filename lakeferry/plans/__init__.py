"""Plan the migration's steps, their order and their cost without modifying the destination."""

from lakeferry.plans.accounts import expand_role_assignments, name_storage_accounts
from lakeferry.plans.copying import (
    approx_missing_objects,
    build_copy_manifest,
    copy_retry_list,
    detect_moved_objects,
    plan_object_sync,
)
from lakeferry.plans.forecasts import fit_copy_time, predict_copy_failures
from lakeferry.plans.impact import (
    audit_removed_fields,
    audit_unrecreated_settings,
    broken_mount_impact,
    placeholder_secret_impact,
)
from lakeferry.plans.infrastructure import plan_destination_infra
from lakeferry.plans.locations import plan_external_locations, plan_storage_credentials
from lakeferry.plans.network import (
    check_address_ranges,
    expand_firewall_rules,
    plan_subnets,
)
from lakeferry.plans.ordering import (
    catalog_replay_order,
    job_creation_waves,
    job_cutover_groups,
)
from lakeferry.plans.repos import plan_git_folders
from lakeferry.plans.requests import dry_run_plan, validate_requests

__all__ = [
    "approx_missing_objects",
    "audit_removed_fields",
    "audit_unrecreated_settings",
    "broken_mount_impact",
    "build_copy_manifest",
    "catalog_replay_order",
    "check_address_ranges",
    "copy_retry_list",
    "detect_moved_objects",
    "dry_run_plan",
    "expand_firewall_rules",
    "expand_role_assignments",
    "fit_copy_time",
    "job_creation_waves",
    "job_cutover_groups",
    "name_storage_accounts",
    "placeholder_secret_impact",
    "plan_destination_infra",
    "plan_external_locations",
    "plan_git_folders",
    "plan_object_sync",
    "plan_storage_credentials",
    "plan_subnets",
    "predict_copy_failures",
    "validate_requests",
]
