"""Longest-prefix matching of paths as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.paths import first_segments, slash_count
from lakeferry.operators.joins import skew_join


def match_longest_prefixes(paths: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the longest matching `prefix` and its `target` for each distinct `path` in a workspace.

    A path matches if it equals the prefix or starts with the prefix followed by a slash. Duplicate prefixes
    resolve to the smallest target. To avoid a cross join, each path is exploded into its candidate prefixes,
    up to the maximum prefix depth, and these are used as join keys. Unmatched paths are dropped.
    """
    max_depth = prefixes.select(F.max(slash_count("prefix"))).scalar()
    targets = prefixes.groupBy("workspace_id", "prefix").agg(
        F.min("target").alias("target")
    )
    segment_counts = F.sequence(F.lit(1), F.least(slash_count("path"), max_depth) + 1)
    return (
        paths.select("workspace_id", "path")
        .filter("path IS NOT NULL")
        .distinct()
        .withColumn("cuts", segment_counts)
        .withColumn("segments", F.explode("cuts"))
        .withColumn("prefix", first_segments("path", F.col("segments")))
        .transform(skew_join, targets, ["workspace_id", "prefix"])
        .groupBy("workspace_id", "path")
        .agg(
            F.max_by("prefix", "segments").alias("prefix"),
            F.max_by("target", "segments").alias("target"),
        )
    )


def replace_prefixes(paths: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each path's longest matching prefix with its target, returning the new path as `replaced`."""
    return match_longest_prefixes(paths, prefixes).selectExpr(
        "workspace_id",
        "path",
        "prefix",
        "concat(target, substring(path, length(prefix) + 1)) AS replaced",
    )
