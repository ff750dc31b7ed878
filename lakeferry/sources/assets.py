"""Parse and clean non-job asset definitions: clusters, policies, pipelines, warehouses, dashboards and alerts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import lookup_value, with_column_no_pushdown
from lakeferry.functions.documents import (
    DOCUMENT,
    JsonAccessor,
    sorted_keys,
    with_parsed_document,
)
from lakeferry.operators.joins import skew_join

# Cluster fields assigned by the service.
READ_ONLY_CLUSTER_FIELDS = ("cluster_id", "state", "creator_user_name")
# Service-assigned fields for all other asset kinds; {kind} is a placeholder for the asset kind.
READ_ONLY_ASSET_FIELDS = (
    "id",
    "state",
    "created_time",
    "creator_user_name",
    "{kind}_id",
)
# Maps an asset kind to the kind it references. The referenced ID is stored under <referenced kind>_id.
REFERENCED_KINDS = {"cluster": "policy", "dashboard": "warehouse", "alert": "warehouse"}

ASSET_KEY = ["workspace_id", "kind", "asset_id"]


@dataclass(frozen=True)
class CleaningRule:
    """The top-level keys to remove from an asset kind's settings, and the optional key that wraps those settings."""

    remove: Sequence[str] = READ_ONLY_ASSET_FIELDS
    envelope: str | None = None


CLEANING_RULES = {
    "cluster": CleaningRule(remove=READ_ONLY_CLUSTER_FIELDS),
    "pipeline": CleaningRule(envelope="spec"),
}


def clean_assets(
    definitions: DataFrame,
    rules: Mapping[str, CleaningRule] = CLEANING_RULES,
    editable: bool = False,
) -> DataFrame:
    """Apply `with_parsed_document`, then add `clean` (a map of the settings to migrate) and `removed_keys`.

    Asset kinds without a rule use the default `CleaningRule`. Both columns are null if the body cannot be parsed.
    """
    settings = DOCUMENT.members()
    keys_to_remove = _keys_to_remove(CleaningRule())
    for kind, rule in rules.items():
        matches_kind = F.col("kind") == kind
        keys_to_remove = F.when(matches_kind, _keys_to_remove(rule)).otherwise(
            keys_to_remove
        )
        if rule.envelope:
            settings = F.when(
                matches_kind, DOCUMENT.unwrap(rule.envelope).members()
            ).otherwise(settings)
    parsed = with_column_no_pushdown(
        with_parsed_document(definitions, editable=editable), "settings", settings
    )
    return with_column_no_pushdown(parsed, "removed", keys_to_remove).withColumns(
        {
            "clean": F.map_filter(
                "settings", lambda key, _: ~F.array_contains("removed", key)
            ),
            "removed_keys": F.array_intersect(sorted_keys("settings"), "removed"),
        }
    )


def _keys_to_remove(rule: CleaningRule) -> Column:
    return F.array(
        *(F.replace(F.lit(key), F.lit("{kind}"), "kind") for key in rule.remove)
    ).cast("array<string>")


def text_setting(key_expr: str) -> Column:
    """Read a string from the `settings` map added by `clean_assets`. `key_expr` is a SQL expression for the key."""
    return JsonAccessor(f"try_element_at(settings, {key_expr})").read("$")


def remap_asset_reference(assets: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace the referenced asset's ID with its new ID in the `clean` settings from `clean_assets`.

    Adds `old_ref` and `new_ref`. IDs missing from `id_mapping` are left unchanged in the settings.
    """
    id_mapping = id_mapping.filter(F.col("kind").isin(*REFERENCED_KINDS.values()))
    id_mapping = id_mapping.withColumnsRenamed(
        {"kind": "ref_kind", "old_id": "old_ref", "new_id": "new_ref"}
    )

    def remap_value(key: Column, value: Column) -> Column:
        return F.coalesce(
            F.when(key == F.col("ref_key"), F.col("new_ref").cast("variant")), value
        )

    return (
        assets.withColumn("ref_kind", lookup_value("kind", REFERENCED_KINDS))
        .withColumn("ref_key", F.concat("ref_kind", F.lit("_id")))
        .withColumn("old_ref", text_setting("ref_key"))
        .transform(
            skew_join, id_mapping, ["workspace_id", "ref_kind", "old_ref"], "left"
        )
        .withColumn("clean", F.transform_values("clean", remap_value))
    )
