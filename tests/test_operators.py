import random
from collections import Counter
from itertools import accumulate

import pytest

from lakeferry.operators import similarity
from lakeferry.operators.bloom import build_bloom_filter, filter_definitely_absent
from lakeferry.operators.compare import pair_rows, pair_sides
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.operators.numbering import number_rows
from lakeferry.operators.prefixes import replace_prefixes
from lakeferry.session import SPARK_ERRORS, create_local_dataframe
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows


def test_number_rows_handles_group_spanning_partitions(spark, as_if_large):
    rows = sorted((0 if i % 3 else i % 7, i * 7919 % 1000) for i in range(1000))
    group_sizes = Counter(group for group, _ in rows)
    running_counts = Counter()
    expected = []
    for group, value in rows:
        expected.append((group, value, running_counts[group], group_sizes[group]))
        running_counts[group] += 1
    df = create_local_dataframe(spark, reversed(rows), "g int, value int")
    assert collect_sorted_rows(number_rows(df, ["g"], ["value"])) == expected


def test_number_rows_computes_global_running_totals(spark, as_if_large):
    weights = [i % 5 * 2**33 for i in range(500)]
    numbered_df = number_rows(
        create_local_dataframe(spark, enumerate(weights), "id int, w bigint"),
        [],
        ["id"],
        weight="w",
    )
    assert collect_sorted_rows(numbered_df, "row_index", "weight_before") == list(
        enumerate(accumulate(weights[:-1], initial=0))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how, capsys):
    df = spark.range(900).selectExpr("id", "IF(id % 3 = 0, 0, id % 11) AS workspace_id")
    settings_df = spark.range(8).selectExpr("id AS workspace_id", "id * 2 AS setting")
    salted_df = join_per_workspace(df, settings_df, "id", how, max_broadcast_bytes=0)
    salted_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        join_per_workspace(df, settings_df, "id", how)
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(settings_df, "workspace_id", how)
    )


def test_skew_join_splits_skewed_partition(spark, as_if_large, capsys):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 > 0, -1, id % 97) AS k"
    )
    joined_df = skew_join(df, df.groupBy("k").count(), ["k"], "left")
    assert Counter(row["count"] for row in joined_df.collect())[54_000] == 54_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_pair_sides_uses_latest_row_even_if_value_is_null(spark):
    rows = [
        ("a", "source", 1, 5),
        ("a", "source", 2, None),
        (None, "source", 3, 6),
        (None, "destination", 4, 7),
    ]
    df = create_local_dataframe(spark, rows, "k string, side string, entry int, v int")
    stored_df = create_local_dataframe(spark, [(None, 8), ("z", 9)], "k string, v int")
    paired_df = pair_sides(df, ["k"], ["v"], newest="entry", stored=stored_df)
    assert collect_sorted_rows(
        paired_df, "k", "in_source", "source_v", "in_destination", "destination_v"
    ) == [
        (None, True, 6, True, 8),
        ("a", True, None, False, None),
        ("z", False, None, True, 9),
    ]


def test_pair_rows_rejects_duplicate_keys(spark):
    duplicates_df = create_local_dataframe(
        spark, [(1, "a"), (1, "b")], "k int, v string"
    )
    with pytest.raises(SPARK_ERRORS, match="Repeated key"):
        pair_rows(duplicates_df, duplicates_df.limit(1), ["k"]).collect()


def test_replace_prefixes_matches_only_whole_path_segments(spark):
    prefixes = [
        (1, "/mnt/a", "A"),
        (1, "/mnt/a/b", "B2"),
        (1, "/mnt/a/b", "B1"),
        (2, "/mnt/ab", "other"),
    ]
    paths = [
        (1, path)
        for path in ("/mnt/a", "/mnt/ab", "/mnt/a/bc", "/mnt/a/b" + "/x" * 3000, None)
    ]
    replaced_df = replace_prefixes(
        create_local_dataframe(spark, paths, "workspace_id int, path string"),
        create_local_dataframe(
            spark, prefixes, "workspace_id int, prefix string, target string"
        ),
    )
    assert collect_sorted_rows(replaced_df, "replaced") == [
        ("A",),
        ("A/bc",),
        ("B1" + "/x" * 3000,),
    ]


def test_bloom_filter_at_capacity_is_compact_and_has_no_false_negatives(spark):
    members_df = spark.range(200_000)
    non_members_df = spark.range(200_000, 300_000)
    bloom_df = build_bloom_filter(members_df.union(members_df), ["id"])
    assert bloom_df.count() * 8 * len(bloom_df.columns) <= 4 * members_df.count()
    assert filter_definitely_absent(members_df, ["id"], bloom_df).count() == 0
    assert (
        filter_definitely_absent(non_members_df, ["id"], bloom_df).count()
        >= 0.999 * non_members_df.count()
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "SETS_PER_BLOCK", 20)
    rng = random.Random(5)

    def generate_token_sets():
        sizes = (rng.choice([0, 1, 2, 3, 4, 6, 9, 40]) for _ in range(200))
        return [
            (
                rng.randrange(2),
                sorted({str(int(rng.expovariate(0.2))) for _ in range(n)}),
            )
            for n in sizes
        ]

    left = generate_token_sets()
    right = generate_token_sets()
    scores = {
        (w, tuple(a), tuple(b)): len({*a} & {*b}) / len({*a, *b})
        for w, a in left
        for v, b in right
        if w == v and a
    }
    expected = [
        (w, list(a), list(b), score)
        for (w, a, b), score in scores.items()
        if score >= threshold
    ]
    dfs = (
        create_local_dataframe(spark, rows, "workspace_id int, tokens array<string>")
        for rows in (left, right)
    )
    assert_same_rows(
        collect_sorted_rows(similarity.find_similar_sets(*dfs, threshold)),
        sort_rows(expected),
    )
