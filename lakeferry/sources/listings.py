"""Parse list API responses: JSON arrays of strings or objects, either top-level or wrapped in an object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown
from lakeferry.functions.documents import (
    INTEGER_STRING,
    DOCUMENT,
    RAW,
    TEXT,
    JsonAccessor,
    with_parsed_document,
)

# The name and type of the field that identifies an item, for each kind of listing.
ITEM_FIELDS = {
    "scopes": ("name", TEXT),
    "secrets": ("key", TEXT),
    "jobs": ("job_id", INTEGER_STRING),
}


def listed_elements() -> Column:
    """Extract the array at the root of `document` or under the key given by `kind`; null if there is none."""
    wrapped_array = F.try_element_at(DOCUMENT.members(), "kind").try_cast(
        "array<variant>"
    )
    return F.coalesce(wrapped_array, DOCUMENT.read("$", [RAW]))


def explode_listing_items(listings: DataFrame, *kinds: str) -> DataFrame:
    """Explode listings of the given kinds into one row per element with a non-empty identifier.

    Adds `position`, `item`, `wrapped` (the array was nested in an object) and `is_record` (the element is an
    object rather than a plain string).
    """
    element = JsonAccessor("element")
    item_exprs = (
        F.when(F.col("kind") == kind, element.read(f"$.{field}", field_type))
        for kind, (field, field_type) in ITEM_FIELDS.items()
        if kind in kinds
    )
    passthrough_columns = listings.drop("body").columns
    elements = with_parsed_document(listings.filter(F.col("kind").isin(*kinds))).select(
        *passthrough_columns,
        F.col("readable").alias("wrapped"),
        F.posexplode(listed_elements()).alias("position", "element"),
    )
    return (
        with_column_no_pushdown(
            elements, "item", F.coalesce(*item_exprs, element.read("$"))
        )
        .filter("item != ''")
        .select(
            *passthrough_columns,
            "position",
            "item",
            "wrapped",
            element.is_object().alias("is_record"),
        )
    )


def get_listed_jobs(listings: DataFrame) -> DataFrame:
    """Return one row per occurrence of a `job_id` in the job listings, ignoring plain string elements."""
    return (
        explode_listing_items(listings, "jobs")
        .filter("is_record")
        .selectExpr("workspace_id", "side", "item AS job_id")
    )
