import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeferry.llm.frames import join_findings
from tests.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("found", [0, 900])
def test_joins_findings_to_documents_with_each_join_strategy(
    spark, join_plan, how, found
):
    join_keys = [
        None if row_id % 11 == 0 else row_id if row_id % 3 else 0
        for row_id in range(3000)
    ]
    docs_df = spark.range(3000).selectExpr(
        "id AS block", "IF(id % 11 = 0, NULL, IF(id % 3 = 0, 0, id)) AS key"
    )
    findings_df = spark.range(0, found, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("finding")
    )
    findings_by_key = {key: -key for key in range(0, found, 2)}
    expected = [
        (key, row_id, findings_by_key.get(key))
        for row_id, key in enumerate(join_keys)
        if how == "left" or key in findings_by_key
    ]
    assert collect_sorted_rows(
        join_findings(docs_df, findings_df, "key", "32", how)
    ) == sort_rows(expected)


def test_prepares_each_document_once_and_prefilter_reduces_shuffle(spark, join_plan):
    observations = []

    def observe_row_count(docs_df):
        observations.append(Observation())
        return docs_df.observe(observations[-1], F.count("*").alias("rows"))

    findings_df = spark.range(0, 50_000, 10).withColumn("finding", F.lit(1))
    assert (
        len(
            join_findings(
                spark.range(50_000), findings_df, "id", "32", prepare=observe_row_count
            ).toArrow()
        )
        == 50_000
    )
    joined_count, *bypassed_counts = (
        observation.get["rows"] for observation in observations
    )
    assert joined_count + sum(bypassed_counts) == 50_000
    assert (joined_count < 7000) == (join_plan == "filtered")
