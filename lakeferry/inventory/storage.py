"""Profile storage volume and its distribution across workspaces, containers and folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import ancestor_folders, parent_folder, slash_count
from lakeferry.functions.totals import count_where, total, floor_divide
from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import skew_join
from lakeferry.run import Run
from lakeferry.sources.estate import Estate
from lakeferry.sources.objects import (
    CONTAINER_KEY,
    GB,
    MB,
    get_latest_objects,
    pair_objects,
)

# The quantile rank error is at most 1/2000 of a container's object count.
QUANTILE_ACCURACY = 2000
# Each HyperLogLog sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14

FOLDER_KEY = [*CONTAINER_KEY, "folder"]


def size_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate source storage size per container, per workspace and overall.

    Megabytes and gigabytes are rounded down from each row's byte total rather than summed from rounded values.
    """
    container_totals = (
        get_latest_objects(Estate(spark, input_dir).source("storage_objects"))
        .groupBy(*CONTAINER_KEY)
        .agg(
            F.count("*").alias("objects"),
            count_where("bytes IS NULL").alias("unknown_sizes"),
            total("bytes").alias("total_bytes"),
        )
    )
    metric_cols = ["objects", "unknown_sizes", "total_bytes"]
    sums = [total(col_name).alias(col_name) for col_name in metric_cols]
    # Unlike ROLLUP, a global aggregate returns a total row even when the listing is empty.
    dfs_by_grain = {
        "container": container_totals,
        "workspace": container_totals.groupBy("workspace_id").agg(*sums),
        "total": container_totals.agg(*sums),
    }
    return _union_grains(dfs_by_grain).withColumns(
        {
            "size_mb": floor_divide("total_bytes", MB),
            "size_gb": floor_divide("total_bytes", GB),
        }
    )


def folder_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each source folder's recursive size and pending volume, so a container can be migrated in batches."""
    folders = aggregate_folder_totals(Estate(spark, input_dir).table("storage_objects"))
    return folders.select(
        *FOLDER_KEY,
        slash_count("folder").alias("depth"),
        *folders.drop(*FOLDER_KEY).columns,
    )


def aggregate_folder_totals(
    entries: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Compute recursive source object totals per `folder`, optionally limited to the folders in `wanted`.

    Objects are pre-aggregated by parent folder, so ancestors are exploded per folder rather than per object.
    """
    metrics = {
        "objects": F.count("*"),
        "total_bytes": total("source_bytes"),
        "pending_objects": count_where("pending"),
        "pending_bytes": total("source_bytes", where="pending"),
    }
    subtotals = (
        pair_objects(entries)
        .filter("in_source")
        .groupBy(*CONTAINER_KEY, parent_folder("object_path").alias("parent"))
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max("source_modified_at").alias("modified"),
        )
        .withColumn("folder", F.explode(ancestor_folders("parent")))
    )
    if wanted is not None:
        subtotals = skew_join(
            subtotals, wanted.select(*FOLDER_KEY).distinct(), FOLDER_KEY, "left_semi"
        )
    sums = (F.sum(name).alias(name) for name in metrics)
    return subtotals.groupBy(*FOLDER_KEY).agg(
        *sums, F.max("modified").alias("last_modified")
    )


def approx_size_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate object size quantiles per source container to find containers of very small or very large files."""
    quantiles = F.percentile_approx("bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        get_latest_objects(Estate(spark, input_dir).source("storage_objects"))
        .filter("bytes IS NOT NULL")
        .groupBy(*CONTAINER_KEY)
        .agg(
            F.count("*").alias("objects"),
            F.max("bytes").alias("max_bytes"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_bytes", "p90_bytes", "p99_bytes"])
            ),
        )
    )


def approx_distinct_content(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate distinct checksum counts for the source, the destination and both, per workspace and overall.

    One HyperLogLog sketch per workspace and side is stored in the export table `storage/content_sketches`.
    Later runs merge their listings into these sketches incrementally, without rereading earlier listings.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    sketches = (
        estate.table("storage_objects")
        .filter("side IN ('source', 'destination') AND content_md5 IS NOT NULL")
        .groupBy("workspace_id", "side")
        .agg(
            F.hll_sketch_agg(F.xxhash64("content_md5"), SKETCH_PRECISION).alias(
                "sketch"
            )
        )
    )
    table = run.export("storage/content_sketches")
    if (previous_sketches := table.before()) is not None:
        all_sketches = sketches.unionByName(previous_sketches)
        sketches = all_sketches.groupBy("workspace_id", "side").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    stored = table.replace(sketches).read()
    estimates = [
        _estimate_distinct_count("side = 'source'").alias("source_contents"),
        _estimate_distinct_count("side = 'destination'").alias("destination_contents"),
        _estimate_distinct_count("true").alias("combined_contents"),
    ]
    return _union_grains(
        {
            "workspace": stored.groupBy("workspace_id").agg(*estimates),
            "total": stored.agg(*estimates),
        }
    )


def _estimate_distinct_count(condition: str) -> Column:
    return F.expr(
        f"coalesce(hll_sketch_estimate(hll_union_agg(IF({condition}, sketch, NULL), true)), 0)"
    )


def _union_grains(dfs_by_grain: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(grain).alias("grain"), "*")
        for grain, df in dfs_by_grain.items()
    )
