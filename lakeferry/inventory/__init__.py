"""Inventory the source environment before migration."""

from lakeferry.inventory.config import export_source_config
from lakeferry.inventory.definitions import load_definitions, profile_definition_schema
from lakeferry.inventory.estate import count_by_extension, inventory_estate
from lakeferry.inventory.folders import list_objects, load_file_tree
from lakeferry.inventory.groups import nested_group_members
from lakeferry.inventory.listings import (
    listing_completeness,
    listing_health,
    read_listings,
)
from lakeferry.inventory.resources import (
    export_private_endpoints,
    export_storage_accounts,
    list_security_groups,
)
from lakeferry.inventory.storage import (
    approx_distinct_content,
    approx_size_quantiles,
    folder_sizes,
    size_rollup,
)

__all__ = [
    "approx_distinct_content",
    "approx_size_quantiles",
    "count_by_extension",
    "export_private_endpoints",
    "export_source_config",
    "export_storage_accounts",
    "folder_sizes",
    "inventory_estate",
    "list_objects",
    "list_security_groups",
    "listing_completeness",
    "listing_health",
    "load_definitions",
    "load_file_tree",
    "nested_group_members",
    "profile_definition_schema",
    "read_listings",
    "size_rollup",
]
