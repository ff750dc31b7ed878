"""Verify that the destination matches the source and report any differences."""

from lakeferry.verification.access import effective_access_drift
from lakeferry.verification.closing import decommission_readiness, follow_up_actions
from lakeferry.verification.definitions import (
    check_asset_inputs,
    find_duplicate_assets,
    reconcile_asset_definitions,
    reconcile_job_definitions,
)
from lakeferry.verification.files import (
    check_init_scripts,
    diff_file_trees,
    job_notebook_closure,
)
from lakeferry.verification.rehearsal import rehearse_migration
from lakeferry.verification.reports import (
    count_drift,
    summary_report,
    validation_checklist,
)
from lakeferry.verification.runs import (
    compare_job_runs,
    copy_log_tails,
    copy_run_outcomes,
    triage_run_failures,
)
from lakeferry.verification.secrets import reconcile_secrets
from lakeferry.verification.storage import (
    reconcile_containers,
    sample_for_verification,
    table_data_coverage,
)
from lakeferry.verification.structure import (
    reconcile_network,
    reconcile_storage_accounts,
    reconcile_table_schemas,
)
from lakeferry.verification.tables import preflight, reconcile_rows, smoke_test

__all__ = [
    "check_asset_inputs",
    "check_init_scripts",
    "compare_job_runs",
    "copy_log_tails",
    "copy_run_outcomes",
    "count_drift",
    "decommission_readiness",
    "diff_file_trees",
    "effective_access_drift",
    "find_duplicate_assets",
    "follow_up_actions",
    "job_notebook_closure",
    "preflight",
    "reconcile_asset_definitions",
    "reconcile_containers",
    "reconcile_job_definitions",
    "reconcile_network",
    "reconcile_rows",
    "reconcile_secrets",
    "reconcile_storage_accounts",
    "reconcile_table_schemas",
    "rehearse_migration",
    "sample_for_verification",
    "smoke_test",
    "summary_report",
    "table_data_coverage",
    "triage_run_failures",
    "validation_checklist",
]
