"""All chat turns in this module are synthetic test data."""

from pyspark.sql import functions as F

from lakeferry.llm import expand_prefix_targets, parse_turns, trained_text
from lakeferry.llm.expected import CHAT_ROUND_TRIP_SQL
from lakeferry.llm.jobs import chat_example_report
from lakeferry.session import create_local_dataframe
from tests.llm.corpus import generate_fuzz_texts, with_clashing_columns
from tests.support import assert_matches_sql, collect_sorted_rows

CONVERSATION_ROWS = [
    (1, 3, "user", "Bye"),
    (1, 0, "user", "Hi"),
    (1, 2, "assistant", "Well?"),
    (1, 1, "assistant", "Hé"),
]
FIRST_RENDERED_EXAMPLE = (
    "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé<|im_end|>\n"
)
SECOND_RENDERED_EXAMPLE = (
    FIRST_RENDERED_EXAMPLE + "<|im_start|>assistant\nWell?<|im_end|>\n"
)
ADVERSARIAL_FRAGMENTS = [
    "<",
    "|",
    "\\",
    "\n",
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "<\\|",
    "%0A",
    "+",
    " ",
    "😀",
    "$1",
]


def create_turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def test_creates_one_example_per_reply_with_context(spark):
    examples_df = expand_prefix_targets(
        with_clashing_columns(
            create_turns(spark, CONVERSATION_ROWS), "turns", "n_turns", "formatted"
        )
    )
    assert collect_sorted_rows(examples_df) == [
        (1, 2, FIRST_RENDERED_EXAMPLE, 52, 54),
        (1, 3, SECOND_RENDERED_EXAMPLE, 87, 92),
    ]


def test_optionally_includes_end_marker_and_unanswered_turns(spark):
    examples_df = expand_prefix_targets(
        create_turns(spark, CONVERSATION_ROWS), keep_unanswered=True, train_on_end=True
    )
    assert collect_sorted_rows(examples_df.select("n_turns", trained_text())) == [
        (2, "Hé<|im_end|>"),
        (3, "Well?<|im_end|>"),
        (4, ""),
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    fuzz_cases = list(
        zip(
            generate_fuzz_texts(ADVERSARIAL_FRAGMENTS, 300, 3),
            generate_fuzz_texts(ADVERSARIAL_FRAGMENTS, 300, 8, seed=1),
            generate_fuzz_texts(ADVERSARIAL_FRAGMENTS, 300, 8, seed=2),
        )
    )
    rows = [
        row
        for conv_id, (role, question, reply) in enumerate(fuzz_cases)
        for row in [
            (conv_id, 0, role.replace("assistant", "x"), question),
            (conv_id, 1, "assistant", reply),
        ]
    ]
    examples_df = expand_prefix_targets(create_turns(spark, rows))
    assert collect_sorted_rows(examples_df.select("conv_id", trained_text())) == [
        (row[0], row[3]) for row in rows[1::2]
    ]
    assert (
        collect_sorted_rows(
            examples_df.select("conv_id", F.posexplode(parse_turns("text"))),
            "conv_id",
            "pos",
            "col.*",
        )
        == rows
    )
    assert all(
        text.count("<|") == 4 for (text,) in collect_sorted_rows(examples_df, "text")
    )


def test_report_handles_nulls_ties_duplicates_and_long_texts(spark, tmp_path):
    rows = [
        *CONVERSATION_ROWS * 2,
        *[
            (None, 0, "user", None),
            (None, None, "assistant", "last"),
            (None, 5, None, "who"),
        ],
        *[(2, 0, "system", ""), (3, 0, "assistant", None), (3, 0, "assistant", "tie")],
        *[
            (4, 0, "user", "<|\\ " * 500_000),
            (4, 1, "assistant", "<" + "\\" * 500_000 + "|"),
        ],
        *(
            (5, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(1153)
        ),
    ]
    create_turns(spark, rows).write.parquet(str(tmp_path / "conversations.parquet"))
    assert_matches_sql(
        chat_example_report(create_turns(spark, rows)),
        str(tmp_path),
        CHAT_ROUND_TRIP_SQL,
    )
    assert chat_example_report(create_turns(spark, [])).count() == 0


def test_expands_long_conversation_across_partitions(spark):
    examples_df = expand_prefix_targets(
        create_turns(spark, [(1, turn, "assistant", "") for turn in range(1100)])
    )
    rows = collect_sorted_rows(examples_df.select("n_turns", F.spark_partition_id()))
    assert [n_turns for n_turns, _ in rows] == list(range(1, 1101)) and len(
        {partition_id for _, partition_id in rows}
    ) > 2


def test_report_matches_reference_sql_with_one_shuffle(spark, sample_dir):
    report_df = chat_example_report(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert_matches_sql(report_df, sample_dir, CHAT_ROUND_TRIP_SQL)
