"""Jobs that run each operator with production settings on the full tables in an input directory.

The jobs report per-document counts and digests, which are small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.chat import expand_prefix_targets, parse_turns, trained_text
from lakeferry.llm.decontamination import find_contamination
from lakeferry.llm.frames import read_table, text_or_empty
from lakeferry.llm.mixing import (
    Tempered,
    fit_mixture,
    keyword_topic,
    sample_mixture,
    word_count,
)
from lakeferry.llm.near_duplicates import with_similarity_classes
from lakeferry.llm.pii import find_personal_data, made_up_examples, train_span_model
from lakeferry.llm.pii.candidates import CERTAIN_GENERATORS
from lakeferry.llm.quality import assess_quality
from lakeferry.llm.repeats import remove_repeated_passages
from lakeferry.llm.segments import resolve_tokenizer_path
from lakeferry.llm.sharding import assign_shards
from lakeferry.llm.token_counts import chars_within, token_count, with_prefix_counts
from lakeferry.llm.token_files import read_token_files, write_token_files
from lakeferry.session import scratch_folder

CONTEXT_TOKENS = 512
END_OF_DOCUMENT = 2
SHARDS = 40
# Sample half of the tokens, split evenly across sources, and slightly upweight rare languages and topics.
MIXTURE_BUDGET = 0.5
MIXTURE_TARGETS = {"topic": Tempered(0.9), "lang": Tempered(0.7), "source": Tempered(0)}


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, plus counts by kind and a digest of the `certain` ones."""
    model = train_span_model(made_up_examples(spark))
    annotated = find_personal_data(read_table(spark, input_dir, "documents"), model)
    certain_spans = F.filter("pii_spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return annotated.select(
        "doc_id",
        *(count_spans(generator.kind) for generator in CERTAIN_GENERATORS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def token_count_report(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's bytes and tokens, whether it exceeds the context length, and how many characters fit."""
    docs = read_table(spark, input_dir, "documents")
    return with_prefix_counts(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    ).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > CONTEXT_TOKENS).alias("over_limit"),
        chars_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def shard_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's shard and slot, with shards balanced by byte size.

    This strategy does not support adding a shard incrementally, so `grown_shard` is null.
    """
    docs = read_table(spark, input_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality metrics, filter result and boilerplate counts."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = assess_quality(read_table(spark, input_dir, "documents"))
    return assessed.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def draw_mixture(docs: DataFrame) -> DataFrame:
    """Sample documents to match the production mixture, adding `topic`, `n_tokens` and `probability` columns."""
    annotated = docs.withColumns({"topic": keyword_topic(), "n_tokens": word_count()})
    return sample_mixture(
        annotated,
        fit_mixture(annotated, MIXTURE_TARGETS, F.col("n_tokens"), MIXTURE_BUDGET),
    )


def mixture_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the categories, token count and sampling probability of each document in the production mixture."""
    sampled = draw_mixture(read_table(spark, input_dir, "documents"))
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def similarity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents similar to it."""
    return with_similarity_classes(read_table(spark, input_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    annotated = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return annotated.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_file_report(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip the corpus through token files and report each document's offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, input_dir, "documents"),
        folder,
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    tokenized = read_token_files(spark, folder, packed=True)
    return tokenized.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def chat_example_report(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, parse them back, and report counts and digests per conversation."""
    examples = expand_prefix_targets(turns, keep_unanswered=True)
    parsed = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_sort(
            F.collect_list(F.struct("n_turns", trained_text().alias("text")))
        ).alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return parsed.withColumn("loss", F.array_join("trained.text", "")).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return remove_repeated_passages(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")
