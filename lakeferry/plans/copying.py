"""Plan storage object copies: incremental sync, batching, move detection and retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.bloom import build_bloom_filter, filter_definitely_absent
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.operators.numbering import number_rows
from lakeferry.run import Run
from lakeferry.sources.copy_logs import parse_transfers
from lakeferry.sources.estate import Estate
from lakeferry.sources.objects import GB, OBJECT_KEY, get_latest_objects, pair_objects


def plan_object_sync(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determine each object's incremental sync action, and flag skipped objects that differ from the source."""
    return pair_objects(Estate(spark, input_dir).table("storage_objects")).selectExpr(
        *OBJECT_KEY,
        "action",
        "source_modified_at AS source_modified",
        "destination_modified_at AS destination_modified",
        "IF(pending, coalesce(source_bytes, 0), 0) AS copy_bytes",
        "action = 'skip' AND differs AS silent_drift",
    )


def build_copy_manifest(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    batch_bytes: int = 8 * GB,
) -> DataFrame:
    """Number all pending objects in the estate and split them into batches of about `batch_bytes`.

    Writes the export table `storage/manifest`.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    pending = pair_objects(estate.table("storage_objects")).filter("pending")
    object_sizes = pending.selectExpr(*OBJECT_KEY, "greatest(source_bytes, 0) AS bytes")
    manifest = number_rows(
        object_sizes, group_by=[], order_by=OBJECT_KEY, weight="bytes"
    ).selectExpr(
        *OBJECT_KEY,
        "row_index AS item_no",
        "bytes",
        "weight_before AS offset_bytes",
        f"weight_before div {batch_bytes} AS batch_no",
    )
    return run.export("storage/manifest").replace(manifest).read()


def detect_moved_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find missing objects whose content already exists at the destination under another path.

    Destination objects are deduplicated by content first, so duplicates do not fan out the join.
    """
    estate = Estate(spark, input_dir)
    content_key = ["workspace_id", "content_md5", "bytes"]
    missing = (
        pair_objects(estate.table("storage_objects"))
        .filter("NOT in_destination")
        .selectExpr(
            *OBJECT_KEY, "source_content_md5 AS content_md5", "source_bytes AS bytes"
        )
    )
    destination_by_content = (
        get_latest_objects(estate.destination("storage_objects"))
        .filter("content_md5 IS NOT NULL AND bytes > 0")
        .groupBy(*content_key)
        .agg(
            F.count("*").alias("twins"),
            F.min(F.struct("container", "object_path")).alias("first"),
        )
    )
    return skew_join(missing, destination_by_content, content_key).selectExpr(
        *OBJECT_KEY,
        "bytes",
        "twins",
        "first.container AS from_container",
        "first.object_path AS from_path",
    )


def copy_retry_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List objects whose last copy attempt failed, and whether they still need copying."""
    estate = Estate(spark, input_dir)
    logs = estate.table("copy_logs")
    last_successes = (
        parse_transfers(logs, "COPIED")
        .groupBy(*OBJECT_KEY)
        .agg(F.max("line_id").alias("last_copy"))
    )
    failed_objects = materialize(
        parse_transfers(logs, "FAILED")
        .select(*OBJECT_KEY, "line_id", "logged_at")
        .distinct()
        .transform(skew_join, last_successes, OBJECT_KEY, "left")
        .filter("last_copy IS NULL OR line_id > last_copy")
        .groupBy(*OBJECT_KEY)
        .agg(
            F.count("*").alias("failures"),
            F.max_by("logged_at", "line_id").alias("last_failed_at"),
        )
    )
    listing_entries = estate.table("storage_objects").join(
        failed_objects, OBJECT_KEY, "left_semi"
    )
    return failed_objects.join(
        pair_objects(listing_entries), OBJECT_KEY, "left"
    ).selectExpr(
        *failed_objects.columns,
        "CASE WHEN in_source IS NOT TRUE THEN 'gone' WHEN pending THEN 'retry' ELSE 'present' END AS action",
    )


def approx_missing_objects(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Find missing objects with a Bloom filter, for when the full destination listing cannot be transferred.

    The filter is written to the export table `storage/destination_filter`. Every object returned is
    definitely missing, but the filter's false positives hide about one missing object in 4,000.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    bloom_filter = build_bloom_filter(estate.destination("storage_objects"), OBJECT_KEY)
    saved_filter = run.export("storage/destination_filter").replace(bloom_filter).read()
    missing = filter_definitely_absent(
        estate.source("storage_objects"), OBJECT_KEY, saved_filter
    )
    return get_latest_objects(missing).select(*OBJECT_KEY, "bytes")
