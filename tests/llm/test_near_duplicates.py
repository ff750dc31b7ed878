import random
from itertools import combinations

import pytest

from lakeferry.llm import (
    Forest,
    drop_near_duplicates,
    frames,
    near_duplicates,
    similar_pairs,
    with_similarity_classes,
)
from lakeferry.llm.jobs import similarity_report
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    create_numbered_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, read_input, collect_sorted_rows


def get_shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_similar_pairs(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        if 5 * min(len(left_shingles), len(right_shingles)) >= 4 * max(
            len(left_shingles), len(right_shingles)
        ):
            intersection_size = len(left_shingles & right_shingles)
            if 5 * intersection_size >= 4 * (
                union_size := len(left_shingles)
                + len(right_shingles)
                - intersection_size
            ):
                yield left, right, intersection_size / union_size


def brute_force_clusters(rows):
    clusters = [{row_index} for row_index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right, _ in brute_force_similar_pairs(rows):
        link_counts[left], link_counts[right] = (
            link_counts[left] + 1,
            link_counts[right] + 1,
        )
        if clusters[left] is not clusters[right]:
            for row_index in (merged := clusters[left] | clusters[right]):
                clusters[row_index] = merged
    cluster_ids = [
        min({rows[row_index][0] for row_index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), cluster_ids, link_counts))


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_rows():
    chain_words = generate_random_text("chain", 400).split()
    long_text = generate_random_text("long", 150_000)
    texts = [
        *(
            mutate_text(generate_random_text("crowd", 120), 1 + seed % 3, seed)
            for seed in range(120)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(generate_random_text(seed, 40) for seed in range(30)),
        *[generate_random_text("copied", 30)] * 40,
        *(
            None,
            "",
            " \n",
            "one two",
            "one  two",
            "one two three",
            "One two",
            long_text,
            long_text + " more",
        ),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, generate_random_text("twin", 9)),
        (None, generate_random_text(5, 40)),
        (None, generate_random_text("nameless", 9)),
    ]


def test_clusters_and_link_counts_match_brute_force(
    spark, odd_rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    docs_df = with_clashing_columns(
        create_documents(spark, odd_rows), "class_id", "n_links"
    )
    clustered_df = with_similarity_classes(docs_df, block_bytes=20_000)
    assert collect_sorted_rows(
        clustered_df, "doc_id", "class_id", "n_links"
    ) == brute_force_clusters(odd_rows)
    assert_clashing_columns_preserved(clustered_df)


def test_deduplication_keeps_one_row_per_cluster(spark, odd_rows, join_plan):
    rows = [*odd_rows, odd_rows[-1]]
    docs_df = with_clashing_columns(create_documents(spark, rows), "class_id", "leads")
    deduplicated_df = drop_near_duplicates(docs_df, block_bytes=4000)
    representative_ids = {
        class_id for _, class_id, _ in brute_force_clusters(rows[:-4])
    }
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [*(rows[doc_id] for doc_id in representative_ids), rows[-4], rows[-1]]
    )
    assert deduplicated_df.columns == docs_df.columns


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    route_counts = []
    original_routes = near_duplicates._Candidates._routes

    def spy_on_routes(*args):
        routes_df = original_routes(*args)
        route_counts.append(routes_df.count())
        return routes_df

    monkeypatch.setattr(near_duplicates._Candidates, "_routes", spy_on_routes)
    docs_df = create_numbered_documents(
        spark,
        [f"{generate_random_text('crowd', 100)} {doc_id}" for doc_id in range(1000)],
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df, block_bytes=20_000), "doc_id"
    ) == [(0,)]
    assert sum(route_counts) < 5 * 1000


def test_includes_pairs_at_threshold_and_excludes_pairs_below(spark):
    """A 44-word text has 40 shingles. Its 36-word prefix shares 32 (Jaccard 0.8) and its 35-word prefix shares 31."""
    texts = [
        " ".join(generate_random_text(seed, 44).split()[:num_words])
        for seed in range(600)
        for num_words in (44, 36 - seed % 2)
    ]
    assert collect_sorted_rows(
        similar_pairs(create_numbered_documents(spark, texts))
    ) == [(doc_id, doc_id + 1, 0.8) for doc_id in range(0, 1200, 4)]


def test_measured_recall_matches_estimate_for_low_target(spark):
    forest = Forest(target_recall=0.7, trees=4)
    texts = [
        " ".join(generate_random_text(seed, 44).split()[:num_words])
        for seed in range(1500)
        for num_words in (44, 36)
    ]
    recall = (
        similar_pairs(create_numbered_documents(spark, texts), forest).count() / 1500
    )
    assert recall == pytest.approx(forest.recall(forest.depths({})), abs=0.04)


def test_shortens_prefixes_minimally_and_high_collision_trees_last():
    forest = Forest()
    depths = forest.depths({0: 50, 9: 3})
    assert depths[0] == depths[9] == max(depths) == min(depths) + 1
    assert (
        forest.recall(depths)
        >= forest.target_recall
        > forest.recall([*sorted(depths)[1:], max(depths)])
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(threshold=0.1, trees=2)


@pytest.mark.parametrize("texts", [[], ["all alone"]])
def test_empty_or_single_document_corpus_has_no_links(spark, texts):
    docs_df = create_numbered_documents(spark, texts)
    assert collect_sorted_rows(
        with_similarity_classes(docs_df), "class_id", "n_links"
    ) == [(0, 0)] * len(texts)


def test_report_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_input(sample_dir, "documents")]
    assert collect_sorted_rows(
        similarity_report(spark, sample_dir)
    ) == brute_force_clusters(rows)
