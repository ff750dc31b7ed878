import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import assign_shards
from lakeferry.llm.jobs import SHARDS, shard_report
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    create_numbered_documents,
    with_clashing_columns,
)
from tests.support import read_input, collect_sorted_rows


def assert_contiguous_positions(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("task_bytes", [2**28, 700])
def test_zero_tolerance_gives_optimal_shard_boundaries(spark, task_bytes):
    ids = [-(2**63), *range(100), *(10**9 + 7**power for power in range(20)), 2**63 - 1]
    docs_df = create_documents(
        spark, [(doc_id, "é" * (doc_id * 37 % 90)) for doc_id in ids]
    )
    sharded_df = assign_shards(
        docs_df, 7, F.col("doc_id"), tolerance=0, task_bytes=task_bytes
    )
    rows = collect_sorted_rows(sharded_df, "doc_id", "size", "shard", "slot")
    offsets = [0, *accumulate(size for _, size, _, _ in rows)]
    boundaries = [
        min(
            range(len(offsets)), key=lambda i: abs(offsets[i] - offsets[-1] * shard / 7)
        )
        for shard in range(8)
    ]
    expected = [
        (shard, slot)
        for shard in range(7)
        for slot in range(boundaries[shard + 1] - boundaries[shard])
    ]
    assert [(shard, slot) for *_, shard, slot in rows] == expected


def test_shard_sizes_are_within_tolerance_regardless_of_partitioning(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 20)) AS text"
    )
    sharded_df = assign_shards(docs_df, 10, tolerance=0.002)
    sizes = [
        size for _, size in collect_sorted_rows(sharded_df.groupBy("shard").sum("size"))
    ]
    assert (
        len(sizes) == 10
        and max(abs(size / (sum(sizes) / 10) - 1) for size in sizes) <= 0.004
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(docs_df.repartition(5), 10, tolerance=0.002)
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    sharded_df = assign_shards(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 5, task_bytes=100_000
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_handles_null_duplicate_and_very_long_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "x" * 2_000_000),
        *[(3, "same")] * 50,
        *((n, "y" * n) for n in range(4, 40)),
    ]
    for key in (None, F.col("doc_id")):
        sharded_df = assign_shards(create_documents(spark, rows), 6, key)
        assert Counter(collect_sorted_rows(sharded_df, "doc_id", "size")) == Counter(
            (n, len(text or "") + 16) for n, text in rows
        )
        assert_contiguous_positions(sharded_df)


def test_skewed_key_is_split_across_shards(spark, as_if_large):
    docs_df = spark.range(1200).selectExpr(
        "IF(id % 3 = 0, 500, id) AS doc_id", "'same' AS text"
    )
    sharded_df = assign_shards(
        with_clashing_columns(docs_df), 12, F.col("doc_id"), task_bytes=900
    )
    positions = [
        (shard * 100 + slot, doc_id)
        for shard, slot, doc_id in collect_sorted_rows(
            sharded_df, "shard", "slot", "doc_id"
        )
    ]
    assert positions == [
        (position, doc_id)
        for position, (doc_id,) in enumerate(collect_sorted_rows(docs_df, "doc_id"))
    ]
    assert_clashing_columns_preserved(sharded_df)
    assert_contiguous_positions(sharded_df)


def test_filters_by_shard_with_large_shard_count(spark):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'' AS text")
    shard_df = assign_shards(docs_df, 1500, F.col("doc_id")).filter("shard = 1234")
    assert collect_sorted_rows(shard_df, "doc_id", "slot") == [(2468, 0), (2469, 1)]


def test_handles_empty_input_small_input_and_clashing_columns(spark):
    assert assign_shards(create_documents(spark, []), 4).count() == 0
    assert collect_sorted_rows(
        assign_shards(create_numbered_documents(spark, ["a", "b"]), 1), "shard", "slot"
    ) == [(0, 0), (0, 1)]
    sharded_df = assign_shards(
        with_clashing_columns(
            create_numbered_documents(spark, ["a", "b"]), "size", "shard", "slot"
        ),
        9,
    )
    assert_clashing_columns_preserved(sharded_df)
    assert all(
        0 <= shard < 9 and slot == 0
        for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot")
    )


def test_report_assigns_every_document_to_balanced_shards(spark, sample_dir):
    report_df = shard_report(spark, sample_dir)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_input(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_rows(report_df.drop("shard", "slot")) == expected
    sizes = dict(collect_sorted_rows(report_df.groupBy("shard").sum("size")))
    assert set(sizes) == set(range(SHARDS))
    assert max(
        abs(size - sum(sizes.values()) / SHARDS) for size in sizes.values()
    ) <= max(map(len, texts.values()))
    assert_contiguous_positions(report_df)
