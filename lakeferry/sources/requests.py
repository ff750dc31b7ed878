"""Parse and validate migration request parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.documents import DOCUMENT, JsonAccessor, with_parsed_document
from lakeferry.functions.paths import account_marker
from lakeferry.functions.text import matched_condition_names, all_non_empty

# A request is rejected if any of these is missing. Missing parameters are reported in this order.
REQUIRED_PARAMETERS = (
    "src_subscription",
    "src_group",
    "src_workspace",
    "src_profile",
    "dst_subscription",
    "dst_group",
    "dst_workspace",
    "dst_profile",
)
ACCOUNT_PARAMETERS = ("src_account", "dst_account")
SECRET_KEY = ["workspace_id", "scope_name", "secret_key"]


def missing_parameters(*names: str) -> Column:
    return matched_condition_names({name: ~all_non_empty(name) for name in names})


def has_accounts() -> Column:
    return all_non_empty(*ACCOUNT_PARAMETERS)


def checked_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, adding `errors`, `warnings` and `accepted` and dropping `secret_values`."""
    warnings = {
        name: F.col("sync_storage") & ~all_non_empty(name)
        for name in ACCOUNT_PARAMETERS
    }
    warnings["secret_values"] = all_non_empty("secret_values") & ~F.col("readable")
    return with_parsed_document(requests, "secret_values").select(
        *requests.drop("secret_values").columns,
        all_non_empty(*REQUIRED_PARAMETERS).alias("accepted"),
        missing_parameters(*REQUIRED_PARAMETERS).alias("errors"),
        matched_condition_names(warnings).alias("warnings"),
    )


def get_freeze_times(requests: DataFrame) -> DataFrame:
    """Return `freeze_at` for each workspace with a scheduled source freeze."""
    return requests.filter("freeze_at IS NOT NULL").select("workspace_id", "freeze_at")


def get_account_mappings(requests: DataFrame) -> DataFrame:
    """Return the `old_marker` and `new_marker` URL substrings for workspaces that change storage account."""
    return requests.filter(has_accounts()).select(
        "workspace_id",
        account_marker("src_account").alias("old_marker"),
        account_marker("dst_account").alias("new_marker"),
    )


def replace_storage_account(text: Column | str) -> Column:
    """Rewrite storage URLs in `text` to the new account. Expects rows left-joined with `get_account_mappings`."""
    return F.coalesce(F.replace(text, "old_marker", "new_marker"), text)


def secret_values(requests: DataFrame) -> DataFrame:
    """Flatten the `secret_values` JSON into rows of `scope_name`, `secret_key` and a non-empty `secret_value`."""
    return (
        with_parsed_document(requests, "secret_values")
        .select(
            "workspace_id", F.explode(DOCUMENT.members()).alias("scope_name", "scope")
        )
        .select(
            "workspace_id",
            "scope_name",
            F.explode(JsonAccessor("scope").members()).alias("secret_key", "value"),
        )
        .select(
            "workspace_id",
            "scope_name",
            "secret_key",
            JsonAccessor("value").read("$").alias("secret_value"),
        )
        .filter("secret_value != ''")
    )
