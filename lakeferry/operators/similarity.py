"""An exact Jaccard similarity join of token sets that avoids comparing all pairs.

It uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008), and the bitmap filter of Sandes et al. (2017). None of them produces false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown
from lakeferry.operators.compare import union_sides
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.session import get_shuffle_partitions

# Sets that share a token are salted into blocks of about this size to spread the join across tasks.
SETS_PER_BLOCK = 2000

# Floating-point tolerance, so the filters do not drop a pair that lies exactly on the threshold.
_EPSILON = 1e-9


def find_similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of `tokens` sets within a workspace whose Jaccard similarity is at least `threshold` (> 0).

    `tokens` must be sorted arrays without duplicates. Returns `workspace_id`, `left_tokens`,
    `right_tokens` and `similarity`. Input sets are deduplicated, so each pair appears once.
    """
    prefixes = materialize(
        _explode_prefix_tokens(union_sides(left, right), threshold - _EPSILON)
    )
    left_side = prefixes.filter("side = 'source'").withColumn(
        "block", F.expr("pmod(xxhash64(tokens), blocks)")
    )
    right_side = prefixes.filter("side = 'destination'").withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    join_key = ["workspace_id", "token", "block"]
    # Output size dominates the cost of this join, so small inputs must not be coalesced into one partition.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    min_overlap = f"{threshold / (1 + threshold) - _EPSILON}D * (l.size + r.size)"
    candidates = (
        left_side.repartition(num_partitions, *join_key)
        .alias("l")
        .join(right_side.alias("r").hint("merge"), join_key)
        .filter(f"least(l.size - l.position, r.size - r.position) >= {min_overlap}")
        .filter(
            f"(l.size + r.size - bit_count(l.bitmap ^ r.bitmap)) / 2 >= {min_overlap}"
        )
    )
    return (
        with_column_no_pushdown(
            candidates, "shared", F.array_intersect("l.tokens", "r.tokens")
        )
        .filter("shared[0] = token")
        .selectExpr(
            "workspace_id",
            "sort_array(l.tokens) AS left_tokens",
            "sort_array(r.tokens) AS right_tokens",
            "size(shared) / (l.size + r.size - size(shared)) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def _explode_prefix_tokens(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Explode each set into its prefix: enough of its rarest tokens that any similar set must share one.

    All `tokens` arrays use the same ordering, by ascending frequency, so a pair can be deduplicated by
    keeping only the match on its first shared token.
    """
    prefix_length = f"int(size(ranked) - ceil({threshold}D * size(ranked)) + 1)"
    occurrences = (
        token_sets.select("workspace_id", "side", "tokens")
        .distinct()
        .withColumn("token", F.explode("tokens"))
    )
    frequencies = occurrences.groupBy("workspace_id", "token").agg(
        F.count("*").alias("frequency")
    )
    return (
        skew_join(occurrences, frequencies, ["workspace_id", "token"])
        .groupBy("workspace_id", "side", "tokens")
        .agg(F.expr("sort_array(collect_list(struct(frequency, token))) AS ranked"))
        .selectExpr(
            "workspace_id",
            "side",
            "ranked.token AS tokens",
            "size(ranked) AS size",
            "aggregate(ranked.token, 0L, (bits, t) -> bits ^ shiftleft(1L, pmod(hash(t), 64))) AS bitmap",
            f"posexplode(slice(ranked, 1, {prefix_length})) AS (position, entry)",
        )
        .selectExpr(
            "* EXCEPT (entry)",
            "entry.token",
            f"entry.frequency div {SETS_PER_BLOCK} + 1 AS blocks",
        )
    )
