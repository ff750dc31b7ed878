"""Resolve destination names and settings from request overrides, falling back to inherited or derived values.

These expressions require the migration request columns in the input DataFrame.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.text import all_non_empty, null_if_empty, storage_account_name

# Prefixes added to the destination workspace name to derive the names of its related resources.
NAME_PREFIXES = {
    "vnet": "vnet-",
    "nsg": "nsg-",
    "connector": "ac-",
    "endpoint": "pe-",
    "connection": "pe-conn-",
}


def derived_name(kind: str) -> Column:
    return F.concat(F.lit(NAME_PREFIXES[kind]), "dst_workspace")


def override_or_inherit(override_col: str, inherited_col: Column | str) -> Column:
    return F.coalesce(null_if_empty(override_col), inherited_col)


def new_vnet_name() -> Column:
    return override_or_inherit("dst_vnet", derived_name("vnet"))


def new_vnet_id() -> Column:
    return F.format_string(
        "/subscriptions/%s/resourceGroups/%s/virtualNetworks/%s",
        "dst_subscription",
        "dst_group",
        new_vnet_name(),
    )


def new_subnet_id(subnet_name: Column | str) -> Column:
    return F.concat(new_vnet_id(), F.lit("/subnets/"), subnet_name)


def new_account_name(keep_suffix: bool = False) -> Column:
    """Return the storage account name for `account_index`. A requested name applies only if `lake_count` is 1."""
    generated_name = storage_account_name(
        "dst_workspace", F.col("account_index"), keep_suffix
    )
    use_requested_name = all_non_empty("dst_storage_name") & (F.col("lake_count") == 1)
    return F.when(use_requested_name, F.col("dst_storage_name")).otherwise(
        generated_name
    )
