"""Parse list API responses and check them for failures and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import with_parsed_document
from lakeferry.functions.totals import count_where, total
from lakeferry.operators.compare import union_all
from lakeferry.run import Run
from lakeferry.sources.estate import Estate
from lakeferry.sources.listings import (
    ITEM_FIELDS,
    listed_elements,
    get_listed_jobs,
    explode_listing_items,
)


def read_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode list API responses (top-level or wrapped arrays of strings or objects) into one row per named item."""
    items = explode_listing_items(
        Estate(spark, input_dir).table("api_listings"), *ITEM_FIELDS
    )
    return items.select(
        "listing_id",
        "position",
        "workspace_id",
        "side",
        "kind",
        "scope_name",
        "item",
        "wrapped",
    )


def listing_health(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Count listed entities, distinguishing failed API calls from empty responses.

    Failed calls are quarantined with their raw response text.
    """
    listings = Estate(spark, input_dir).table("api_listings")
    run = run or Run.start(spark)
    calls = (
        with_parsed_document(listings)
        .withColumn("length", F.array_size(listed_elements()))
        .withColumn("failed", F.expr("length IS NULL AND NOT readable"))
    )
    run.quarantine("api_listings").replace(
        calls.filter("failed").select(*listings.columns)
    )
    return (
        calls.groupBy("workspace_id", "side", "kind")
        .agg(
            count_where("length > 0").alias("ok_calls"),
            count_where("NOT failed AND coalesce(length, 0) = 0").alias("empty_calls"),
            count_where("failed").alias("failed_calls"),
            total("length").alias("elements"),
        )
        .selectExpr(
            "*",
            """CASE WHEN ok_calls + empty_calls = 0 THEN 'FAILED' WHEN failed_calls > 0 THEN 'PARTIAL'
                    WHEN elements = 0 THEN 'EMPTY' ELSE 'OK' END AS status""",
        )
    )


def listing_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find jobs that were listed but not fetched, fetched but not listed, or whose definition cannot be parsed."""
    estate = Estate(spark, input_dir)
    fetched_jobs = with_parsed_document(
        estate.table("asset_definitions").filter("kind = 'job'")
    ).selectExpr("workspace_id", "side", "asset_id AS job_id", "readable")
    return (
        union_all([fetched_jobs, get_listed_jobs(estate.table("api_listings"))])
        .groupBy("workspace_id", "side", "job_id")
        .agg(
            count_where("readable IS NULL").alias("times_listed"),
            F.max("readable").alias("readable"),
        )
        .selectExpr(
            "workspace_id",
            "side",
            "job_id",
            """CASE WHEN readable IS NULL THEN 'not_fetched' WHEN times_listed = 0 THEN 'not_listed'
                    WHEN NOT readable THEN 'unreadable' END AS problem""",
            "times_listed",
        )
        .filter("problem IS NOT NULL")
    )
