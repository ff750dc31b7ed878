"""Skew-tolerant joins for data in which a single key may hold a third of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.filesystem import HadoopPath
from lakeferry.operators.lineage import materialize

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 500_000
SALT_BUCKETS = 64


def skew_join(
    rows: DataFrame, grouped: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with a table already grouped by `key`, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and a side
    already grouped by the join key is not reshuffled. Passing its key through a generator forces that shuffle.
    """
    rekeyed = grouped.select(
        F.inline(F.array(F.struct(*key))), *grouped.drop(*key).columns
    )
    return rows.join(rekeyed, key, how)


def join_per_workspace(
    rows: DataFrame,
    lookup: DataFrame,
    spread_by: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `rows` on `workspace_id` with a lookup table that has only one or two rows per workspace.

    The lookup table is broadcast if its files are within the size and row limits. Otherwise `rows` is salted
    by the `spread_by` column, and the lookup table is replicated across all salt buckets.
    """
    can_broadcast = _fits_broadcast_limit(lookup, max_broadcast_bytes)
    if not can_broadcast:
        # The input files also hold rows and columns that the join does not need, so materialize and recheck.
        lookup = materialize(lookup)
        can_broadcast = _fits_broadcast_limit(lookup, max_broadcast_bytes)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), "workspace_id", how)
    salted = rows.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(
        replicated_lookup.hint("merge"), ["workspace_id", "salt"], how
    ).drop("salt")


def _fits_broadcast_limit(rows: DataFrame, max_bytes: int) -> bool:
    files = rows.inputFiles()
    total_bytes = row_count = 0
    for uri in files:
        if not uri.endswith(".parquet"):
            return False
        file = HadoopPath.of_uri(rows.sparkSession, uri)
        total_bytes = total_bytes + file.size()
        row_count = row_count + file.parquet_rows()
        if total_bytes > max_bytes or row_count > MAX_BROADCAST_ROWS:
            return False
    return bool(files)
