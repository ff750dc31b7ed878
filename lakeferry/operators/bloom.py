"""A blocked Bloom filter stored as a DataFrame, so its size is not limited by a single machine's memory.

Each key hashes to one block of eight 64-bit words and sets one bit per word. The filter is built with a
bitwise OR aggregation and probed with a join on the block index. At 24 keys per block, it uses 3 bytes
per key and has a false positive rate of about 1 in 4,000.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 24
MIN_BLOCKS = 1024

_WORDS = range(8)


def build_bloom_filter(
    rows: DataFrame, key: Sequence[str], block_count: int | None = None
) -> DataFrame:
    """Build a Bloom filter over the keys of `rows`, as a DataFrame of at most `block_count` rows.

    The default `block_count` is based on the approximate distinct key count. Every row stores it in `blocks`.
    """
    if block_count is None:
        key_count = rows.select(
            F.approx_count_distinct(F.xxhash64(*key), rsd=0.03)
        ).first()[0]
        block_count = max(key_count // KEYS_PER_BLOCK, MIN_BLOCKS)
    words = (F.bit_or(_bit_mask(key, word)).alias(f"word_{word}") for word in _WORDS)
    bloom_filter = rows.groupBy(_block_index(key, block_count).alias("block")).agg(
        *words
    )
    return bloom_filter.withColumn("blocks", F.lit(block_count).cast("bigint"))


def filter_definitely_absent(
    rows: DataFrame, key: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter."""
    return rows.join(bloom_filter, _might_contain(key, bloom_filter), "left_anti")


def filter_possibly_present(
    rows: DataFrame, key: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key may be in the Bloom filter, including false positives."""
    return rows.join(bloom_filter, _might_contain(key, bloom_filter), "left_semi")


def _might_contain(key: Sequence[str], bloom_filter: DataFrame) -> Column:
    (block_count,) = bloom_filter.select("blocks").first() or [1]
    all_bits_set = F.least(
        *(
            bloom_filter[f"word_{word}"].bitwiseAND(_bit_mask(key, word)) != 0
            for word in _WORDS
        )
    )
    return (bloom_filter["block"] == _block_index(key, block_count)) & all_bits_set


def _block_index(key: Sequence[str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *key), F.lit(block_count))


def _bit_mask(key: Sequence[str], word: int) -> Column:
    bit_index = F.shiftright(F.xxhash64(F.lit("bits"), *key), 6 * word).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
