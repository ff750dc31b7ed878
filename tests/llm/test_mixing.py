import pytest
from pyspark.sql import functions as F

from lakeferry.llm import (
    OTHER,
    Tempered,
    fit_mixture,
    keyword_topic,
    mixing,
    sample_mixture,
    word_count,
)
from lakeferry.llm.jobs import draw_mixture, mixture_report
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    create_numbered_documents,
    with_clashing_columns,
)
from tests.support import read_input, collect_sorted_rows

TARGET_WEIGHTS = {
    "source": {"books": 2, "forum": 1, "web": 2},
    "lang": {"de": 0.4, "en": 0.6},
    "topic": {"0": 0.3, "1": 0.3, "2": 0.4},
}


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'made up' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' ELSE 'forum' END AS source",
        "IF(id % 7 < 2 OR id % 20 = 9, 'de', 'en') AS lang",
        "id % 11 % 3 AS topic",
        "10 + id % 10 * 3 + id % 13 AS n_tokens",
    )


def disable_broadcast(monkeypatch):
    monkeypatch.setattr(mixing, "MAX_COLLECTED_BYTES", -1)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", -1)


def compute_token_shares(df, column):
    token_counts = dict(
        collect_sorted_rows(df.groupBy(F.col(column).cast("string")).sum("n_tokens"))
    )
    return {
        category: count / sum(token_counts.values())
        for category, count in token_counts.items()
    }


def test_sample_matches_all_target_marginals(corpus):
    mixture = fit_mixture(corpus, TARGET_WEIGHTS, F.col("n_tokens"), budget_share=0.3)
    sampled_df = sample_mixture(corpus, mixture)
    for column, weights in TARGET_WEIGHTS.items():
        assert mixture.expected[column] == pytest.approx(
            mixture.wanted[column], rel=1e-6
        )
        total_weight = sum(weights.values())
        assert compute_token_shares(sampled_df, column) == pytest.approx(
            {category: weight / total_weight for category, weight in weights.items()},
            abs=0.012,
        )
    (sampled_tokens,), (total_tokens,) = (
        df.agg(F.sum("n_tokens")).first() for df in (sampled_df, corpus)
    )
    assert sampled_tokens / total_tokens == pytest.approx(0.3, abs=0.006)


def test_raking_preserves_corpus_odds_ratios(corpus):
    rates = fit_mixture(
        corpus, TARGET_WEIGHTS, F.col("n_tokens"), budget_share=0.1
    ).rates
    for (source, lang, topic), rate in rates.items():
        assert rate * rates["web", "en", "0"] ** 2 == pytest.approx(
            rates[source, "en", "0"]
            * rates["web", lang, "0"]
            * rates["web", "en", topic]
        )


def test_undersized_category_is_fully_sampled_and_logged(corpus, caplog):
    mixture = fit_mixture(
        corpus, {"source": {"books": 9, "web": 1}}, F.col("n_tokens"), budget_share=0.5
    )
    assert (mixture.rates["books",], mixture.rates[OTHER,]) == (1, 0)
    assert (
        mixture.expected["source"]["books"] < mixture.wanted["source"]["books"]
        and "books" in caplog.text
    )


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    mixture = fit_mixture(
        corpus, {"source": Tempered(0.5)}, F.col("n_tokens"), budget_share=0.05
    )
    baseline_ids = collect_sorted_rows(sample_mixture(corpus, mixture), "doc_id")
    assert baseline_ids == collect_sorted_rows(
        sample_mixture(corpus.repartition(7), mixture), "doc_id"
    )
    assert baseline_ids != collect_sorted_rows(
        sample_mixture(corpus, mixture, seed=1), "doc_id"
    )


def test_small_and_null_categories_each_get_a_target_share(spark):
    sources = ["big"] * 6 + ["medium"] * 3 + ["small", "tiny", None]
    docs_df = create_documents(
        spark,
        [(doc_id, "two words", None, source) for doc_id, source in enumerate(sources)],
    )
    mixture = fit_mixture(
        docs_df, {"source": Tempered(0), "lang": Tempered(1)}, word_count(), 0.5
    )
    # Three sources have only 2 tokens against a target of 2.4, so the language target scales the other two rates by 12 / 10.8.
    expected_rates = {"big": 2 / 9, "medium": 4 / 9, "small": 1, "tiny": 1, OTHER: 1}
    assert mixture.wanted["source"] == pytest.approx(dict.fromkeys(expected_rates, 2.4))
    assert mixture.rates == pytest.approx(
        {(source, OTHER): rate for source, rate in expected_rates.items()}
    )


def test_balances_tokens_across_many_sources(spark):
    words_per_doc = {f"site-{i}": 3 + i % 5 for i in range(1000)}
    rows = [
        (doc_id, "word " * words_per_doc[source], "en", source)
        for doc_id, source in enumerate([*words_per_doc] * 40)
    ]
    sampled_df = draw_mixture(create_documents(spark, rows))
    rates = dict(
        collect_sorted_rows(sampled_df.select("source", "probability").distinct())
    )
    assert rates == pytest.approx(
        {source: 2.5 / count for source, count in words_per_doc.items()}
    )


def test_distributed_raking_matches_in_memory_raking(
    corpus, monkeypatch, as_if_large, working_folder
):
    docs_df = corpus.withColumns(
        {
            "source": F.expr("nullif(int(sqrt(doc_id * 17)), 7)"),
            "n_tokens": F.expr("IF(doc_id < 2, NULL, n_tokens)"),
        }
    )
    targets = {
        "topic": {"0": 2, "1": 0, OTHER: 3},
        "lang": Tempered(0.7),
        "source": Tempered(0),
    }
    in_memory_mixture = fit_mixture(
        docs_df, targets, F.col("n_tokens"), 0.3, max_sweeps=3
    )
    expected_ids = collect_sorted_rows(
        sample_mixture(docs_df, in_memory_mixture), "doc_id"
    )
    assert len(in_memory_mixture.wanted["source"]) > 1000 and {0, 1} < set(
        in_memory_mixture.rates.values()
    )

    disable_broadcast(monkeypatch)
    existing_paths = set(working_folder.iterdir())
    distributed_mixture = fit_mixture(
        docs_df, targets, F.col("n_tokens"), 0.3, max_sweeps=3
    )
    assert len(set(working_folder.iterdir()) - existing_paths) == 1
    assert distributed_mixture.rates == pytest.approx(
        in_memory_mixture.rates, rel=1e-12
    )
    for column in targets:
        assert distributed_mixture.wanted[column] == pytest.approx(
            in_memory_mixture.wanted[column], rel=1e-12
        )
    assert (
        collect_sorted_rows(sample_mixture(docs_df, distributed_mixture), "doc_id")
        == expected_ids
    )


def test_distributed_raking_converges_to_targets(corpus, monkeypatch, as_if_large):
    disable_broadcast(monkeypatch)
    targets = {"topic": TARGET_WEIGHTS["topic"], "source": Tempered(0)}
    mixture = fit_mixture(corpus, targets, F.col("n_tokens"), 0.3)
    for column in targets:
        assert mixture.expected[column] == pytest.approx(
            mixture.wanted[column], rel=1e-8
        )
    empty_df = corpus.filter("doc_id < 0")
    assert (
        sample_mixture(
            empty_df, fit_mixture(empty_df, targets, F.col("n_tokens"), 0.3)
        ).count()
        == 0
    )


def test_rate_table_above_size_threshold_is_not_broadcast(corpus, monkeypatch, capsys):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", -1)
    sample_mixture(
        corpus, fit_mixture(corpus, TARGET_WEIGHTS, F.col("n_tokens"), 0.3)
    ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_full_budget_preserves_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (None, None, None, None),
        (1, ""),
        (2, "word " * 500_000),
        (3, "a b"),
        (3, "a b"),
    ]
    docs_df = with_clashing_columns(
        create_documents(spark, rows), "probability", "dimension_0"
    )
    sampled_df = sample_mixture(
        docs_df,
        fit_mixture(
            docs_df, {"source": Tempered(1), "a.b": Tempered(1)}, word_count(), 1
        ),
    )
    assert collect_sorted_rows(sampled_df, "doc_id", "probability") == [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
    ]
    assert_clashing_columns_preserved(sampled_df)
    assert draw_mixture(create_documents(spark, [])).count() == 0


def test_keyword_topic_returns_first_matching_topic(spark):
    docs_df = create_numbered_documents(
        spark, ["x = 1 under the MIT License", "x = 1", "a | b", "plain", None]
    )
    topics = [
        topic
        for _, topic in collect_sorted_rows(docs_df.select("doc_id", keyword_topic()))
    ]
    assert topics == ["legal", "code", "tables", "general", "general"]


def test_report_samples_about_half_of_tokens(spark, sample_dir):
    token_counts = {
        doc["doc_id"]: len(doc["text"].split())
        for doc in read_input(sample_dir, "documents")
    }
    sampled_rows = collect_sorted_rows(
        mixture_report(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert set(sampled_rows) <= set(token_counts.items()) and len(
        set(sampled_rows)
    ) == len(sampled_rows)
    assert sum(count for _, count in sampled_rows) / sum(
        token_counts.values()
    ) == pytest.approx(0.5, abs=0.08)
