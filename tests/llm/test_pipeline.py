import pytest

import corpus_pipeline
from lakeferry.operators.lineage import materialize
from lakeferry.session import create_local_dataframe
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows

CLEAN_DOCUMENTS = [
    (
        doc_id,
        generate_random_text(doc_id, 80),
        ("en", "de")[doc_id % 2],
        ("web", "books", None)[doc_id % 3],
    )
    for doc_id in range(90)
]


def write_inputs(spark, directory, docs_df):
    docs_df.write.parquet(str(directory / "documents.parquet"))
    benchmark_df = create_local_dataframe(
        spark, [(1, generate_random_text("exam", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    boilerplate_rows = [
        (doc_id, f"Home | About\n{text}", *metadata)
        for doc_id, text, *metadata in CLEAN_DOCUMENTS
    ]
    low_quality_rows = [
        (100, None),
        (101, ""),
        (102, "too short"),
        (103, "buy now " * 50),
    ]
    duplicate_rows = [
        boilerplate_rows[0],
        (110, CLEAN_DOCUMENTS[1][1]),
        (111, f"{CLEAN_DOCUMENTS[2][1]} indeed"),
        (None, CLEAN_DOCUMENTS[3][1]),
    ]
    contaminated_and_long_rows = [
        (120, f"{generate_random_text(120, 70)} {generate_random_text('exam', 12)}"),
        (121, generate_random_text("long", 100_000), None, "archive"),
    ]
    docs_df = with_clashing_columns(
        create_documents(
            spark,
            [
                *boilerplate_rows,
                *low_quality_rows,
                *duplicate_rows,
                *contaminated_and_long_rows,
            ],
        ),
        "topic",
        "kept",
        "n_tokens",
    )
    return write_inputs(spark, tmp_path_factory.mktemp("corpus"), docs_df)


def test_each_stage_removes_expected_documents(
    spark, input_dir, tmp_path, working_folder
):
    stages = dict(corpus_pipeline.STAGES)
    docs_df = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for stage_name, expected_extra_ids in [
        ("quality_rules", [0, 110, 111, None, 120, 121]),
        ("near_duplicates", [120, 121]),
        ("decontamination", [121]),
    ]:
        docs_df = materialize(stages[stage_name](spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df, "doc_id") == sort_rows(
            (doc_id,) for doc_id in [*range(90), *expected_extra_ids]
        )
    expected = [(*row, len(row[1])) for row in CLEAN_DOCUMENTS]
    assert (
        collect_sorted_rows(
            docs_df.filter("doc_id < 90"), "doc_id", "text", "lang", "source", "n_chars"
        )
        == expected
    )

    mixed_df = materialize(stages["mixing"](spark, docs_df, input_dir))
    assert mixed_df.dtypes == input_df.dtypes and set() < set(
        collect_sorted_rows(mixed_df)
    ) <= set(collect_sorted_rows(docs_df))
    existing_paths = set(working_folder.iterdir())
    corpus_pipeline.main([input_dir, str(tmp_path / "shards")])
    assert set(working_folder.iterdir()) == existing_paths
    result_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_columns = ("doc_id", "size", "shard", "slot")
    assert collect_sorted_rows(result_df, *shard_columns) == collect_sorted_rows(
        stages["sharding"](spark, mixed_df, input_dir), *shard_columns
    )
    assert collect_sorted_rows(
        result_df.drop("size", "shard", "slot")
    ) == collect_sorted_rows(mixed_df)
    assert_clashing_columns_preserved(result_df)


def test_handles_empty_corpus_and_retains_only_final_stage_output(
    spark, tmp_path, working_folder
):
    assert (
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, create_documents(spark, []))
        ).count()
        == 0
    )
    assert len(list(working_folder.iterdir())) == 1
