"""Verify that secrets exist at the destination. Only names are compared, as values cannot be read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import with_parsed_document
from lakeferry.functions.totals import count_where
from lakeferry.operators.compare import label_by_presence, pair_sides
from lakeferry.sources.estate import Estate
from lakeferry.sources.listings import listed_elements, explode_listing_items
from lakeferry.sources.requests import SECRET_KEY


def reconcile_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the keys of each secret scope between source and destination.

    A scope exists on a side if that side lists the scope or any of its keys. A scope on both sides is `incomplete`
    if the destination is missing a key, `unverified` if no source key listing succeeded, and otherwise `complete`.
    """
    estate = Estate(spark, input_dir)
    secret_names = explode_listing_items(
        estate.table("api_listings"), "scopes", "secrets"
    ).selectExpr(
        "workspace_id",
        "side",
        "IF(kind = 'scopes', item, scope_name) AS scope_name",
        "IF(kind = 'scopes', NULL, item) AS secret_key",
    )
    successful_listings = (
        with_parsed_document(estate.source("api_listings").filter("kind = 'secrets'"))
        .filter(F.col("readable") | listed_elements().isNotNull())
        .selectExpr("workspace_id", "scope_name", "true AS answered")
        .distinct()
    )
    status = (
        label_by_presence("missing", "extra")
        .when(F.col("missing_keys") > 0, "incomplete")
        .when(F.isnull("answered"), "unverified")
        .otherwise("complete")
    )
    metrics = {
        "source_keys": "in_source",
        "destination_keys": "in_destination",
        "missing_keys": "NOT in_destination",
        "extra_keys": "NOT in_source",
    }
    return (
        pair_sides(secret_names.filter("scope_name IS NOT NULL"), SECRET_KEY)
        .groupBy("workspace_id", "scope_name")
        .agg(
            *(
                count_where(f"secret_key IS NOT NULL AND {condition}").alias(name)
                for name, condition in metrics.items()
            ),
            F.bool_or("in_source").alias("in_source"),
            F.bool_or("in_destination").alias("in_destination"),
        )
        .join(successful_listings, ["workspace_id", "scope_name"], "left")
        .select("workspace_id", "scope_name", *metrics, status.alias("status"))
    )
