"""Convert conversations into training examples whose loss mask covers only the final reply.

Each turn is formatted as `<|im_start|>ROLE\\nTEXT<|im_end|>\\n`. To prevent special token injection, the role is
percent-encoded, and a backslash is inserted after every `<` followed by zero or more backslashes and a `|`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Conversations with more turns than this are split into chunks and expanded across multiple tasks.
LONG_CONVERSATION_TURNS = 1024
TURNS_PER_CHUNK = 64


def expand_prefix_targets(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    train_on_end: bool = False,
) -> DataFrame:
    """Build one training example per `trained_role` turn, with all preceding turns as context.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Each example has `conv_id`,
    `n_turns`, the formatted `text`, and a loss mask given as the code point range `[loss_start, loss_end)`. The
    mask covers the reply, plus its end token if `train_on_end` is set. Turns after the last reply are dropped
    unless `keep_unanswered` is set, which adds one example of their full conversation with an empty mask.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Empty input gives
    empty output. Nothing is truncated, so each conversation, like its last example, must fit in a single row.
    Conversations are shuffled before they are expanded.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
        ).alias("turns"),
        F.count("*").alias("length"),
        F.lit(1).alias("first"),
    )
    if (
        not conversations.select("length")
        .filter(F.col("length") > LONG_CONVERSATION_TURNS)
        .isEmpty()
    ):
        conversations = _chunk_long_conversations(conversations)
    positions = F.sequence("first", F.size("turns"))

    def is_reply(position: Column) -> Column:
        return F.element_at("turns", position)["role"] == trained_role

    def is_example_end(position: Column) -> Column:
        return is_reply(position) | (
            F.lit(keep_unanswered) & (position == F.col("length"))
        )

    n_turns = F.col("n_turns")
    examples = (
        conversations.withColumn("formatted", F.transform("turns", _format_turn))
        .withColumn("n_turns", F.explode(F.filter(positions, is_example_end)))
        .withColumn("text", F.array_join(F.slice("formatted", 1, n_turns), ""))
    )
    reply_end = F.length("text") - len(TURN_END + "\n")
    reply_start = reply_end - F.length(
        escape_special_tokens(F.element_at("turns", n_turns)["text"])
    )
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        F.when(is_reply(n_turns), reply_start).otherwise(0).alias("loss_start"),
        F.when(is_reply(n_turns), reply_end + len(TURN_END) * train_on_end)
        .otherwise(0)
        .alias("loss_end"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted example back into the original `role` and `text` of each turn."""
    bodies = F.regexp_extract_all(
        formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E\n")
    )
    return F.transform(
        bodies,
        lambda body: F.struct(
            F.url_decode(F.substring_index(body, "\n", 1)).alias("role"),
            unescape_special_tokens(F.substr(body, F.instr(body, "\n") + 1)).alias(
                "text"
            ),
        ),
    )


def trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape_special_tokens(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _chunk_long_conversations(conversations: DataFrame) -> DataFrame:
    """Chunk and repartition long conversations to avoid skew, since output size is quadratic in their length.

    Each chunk holds all turns up to its end and produces only the examples from its `first` turn onward.
    """
    is_long = F.col("length") > LONG_CONVERSATION_TURNS
    chunks = (
        conversations.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.size("turns"), F.lit(TURNS_PER_CHUNK))),
        )
        .withColumn("turns", F.slice("turns", 1, F.col("first") + TURNS_PER_CHUNK - 1))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
    )
    return conversations.filter(~is_long).union(chunks)


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.url_encode(turn["role"]),
        F.lit("\n"),
        escape_special_tokens(turn["text"]),
        F.lit(TURN_END + "\n"),
    )
