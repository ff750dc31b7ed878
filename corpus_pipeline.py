"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage is materialized as Parquet in the shared checkpoint directory, so losing an executor only reruns tasks of
the current stage. Once a stage is written, its intermediate tables and the previous stage's output are deleted.
Each stage takes the Spark session, the previous stage's output, and the input directory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import (
    assign_shards,
    drop_near_duplicates,
    filter_by_quality,
    remove_contaminated,
)
from lakeferry.llm.frames import read_table
from lakeferry.llm.jobs import SHARDS, draw_mixture
from lakeferry.operators.lineage import materialize_step, release, releasing_tables
from lakeferry.session import build_session, using_shuffle_cleanup


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive and boilerplate-heavy documents."""
    return filter_by_quality(docs).withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table in the input directory."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture of sources, languages and topics."""
    return draw_mixture(
        docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    ).select("row.*")


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by byte size, adding `size`, `shard` and `slot` columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the input directory.

    The first stage drops null or empty text and the second removes duplicate rows. Null sources and languages are
    treated as a separate category, and null ids rank last. Text is not truncated. Empty input produces empty
    output. Extra columns pass through; only `n_chars`, `size`, `shard` and `slot` are overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    with using_shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize_step(
                partial(stage, spark, docs, sf_dir)
            )
            release(previous_docs)
    return docs


@releasing_tables()
def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with the tables documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder that gets one subfolder per shard")
    arguments = parser.parse_args(argv)
    shards = run(build_session(), arguments.input).sortWithinPartitions("shard", "slot")
    shards.write.partitionBy("shard").parquet(arguments.output)


if __name__ == "__main__":
    main()
