"""Models trained on the copy logs to forecast copy duration and failure risk."""

import math
from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.totals import total
from lakeferry.operators.joins import join_per_workspace
from lakeferry.operators.lineage import materialize, materialize_and_measure
from lakeferry.operators.numbering import number_rows
from lakeferry.run import Run
from lakeferry.session import run_concurrently, create_local_dataframe
from lakeferry.sources.copy_logs import parse_transfers
from lakeferry.sources.estate import Estate
from lakeferry.sources.objects import MB, pair_objects

# Features of the failure model. The baseline uses only the first, object size.
FAILURE_FEATURES = (
    "log_bytes",
    "greatest(log_bytes - ln(1e9), 0)",
    "long_path",
    *(f"time_of_day = {bucket}" for bucket in range(1, 8)),
)
LONG_PATH_CHARACTERS = 128

_PROBABILITY_EPSILON = 1e-6


def fit_copy_time(
    spark: SparkSession, input_dir: str, min_examples: int = 30
) -> DataFrame:
    """Fit copy time as overhead plus time per megabyte, and forecast each workspace's remaining copy time.

    A workspace with at least `min_examples` logged copies, not all the same size, gets its own linear
    regression. The others fall back to a pooled regression over all examples.
    """
    estate = Estate(spark, input_dir)
    copied = parse_transfers(estate.table("copy_logs"), "COPIED")
    examples = copied.select("line_id", "workspace_id", "bytes", "millis").distinct()
    fits = materialize(
        examples.rollup("workspace_id").agg(
            F.count("*").alias("examples"),
            F.expr(
                f"""IF(min(bytes) < max(bytes),
                       struct(regr_intercept(millis, bytes / {MB}) AS overhead_ms,
                              regr_slope(millis, bytes / {MB}) AS ms_per_mb), NULL) AS line"""
            ),
        )
    )
    pooled_fit = fits.filter("workspace_id IS NULL").select("line").scalar()
    has_workspace_fit = F.col("line").isNotNull() & (F.col("examples") >= min_examples)
    pending = pair_objects(estate.table("storage_objects")).filter("pending")
    predicted_ms = F.expr(
        f"line.overhead_ms + line.ms_per_mb * coalesce(source_bytes, 0) / {MB}"
    )
    return (
        join_per_workspace(pending, fits, spread_by="object_path", how="left")
        .withColumns(
            {
                "model": F.when(has_workspace_fit, "own").otherwise("pooled"),
                "examples": F.coalesce("examples", F.lit(0)),
                "line": F.when(has_workspace_fit, F.col("line")).otherwise(pooled_fit),
            }
        )
        .groupBy(
            "workspace_id", "model", "examples", "line.overhead_ms", "line.ms_per_mb"
        )
        .agg(
            F.count("*").alias("pending_objects"),
            total("source_bytes").alias("pending_bytes"),
            F.sum(F.when(predicted_ms < 0, 0.0).otherwise(predicted_ms)).alias(
                "forecast_ms"
            ),
        )
    )


def predict_copy_failures(
    spark: SparkSession,
    input_dir: str,
    run: Run | None = None,
    train_before: str = "2025-03-14",
) -> DataFrame:
    """Train on transfers logged before `train_before`, and predict the failure probability of the rest.

    Features are limited to what is known before a transfer: size, path length and time of day. The model is
    saved under `copy_failures/models` in the export directory and reloaded for scoring. The export table
    `copy_failures/quality` compares it with a size-only baseline. Without training data, both models
    predict 0.5 and `is_fallback` is set in that table.
    """
    estate = Estate(spark, input_dir)
    run = run or Run.start(spark)
    transfers = parse_transfers(estate.table("copy_logs")).selectExpr(
        "line_id",
        "workspace_id",
        "outcome = 'FAILED' AS failed",
        "log1p(bytes) AS log_bytes",
        f"length(object_path) > {LONG_PATH_CHARACTERS} AS long_path",
        "hour(logged_at) div 3 AS time_of_day",
        f"logged_at < TIMESTAMP_NTZ '{datetime.fromisoformat(train_before)}' AS is_training",
    )
    features_df, train_size = materialize_and_measure(
        transfers.distinct(), "count_if(is_training)"
    )
    test_df = features_df.filter("NOT is_training")
    train_df = features_df.filter("is_training").select(
        "failed", "log_bytes", "long_path", "time_of_day"
    )
    if not train_size:
        train_df = create_local_dataframe(
            spark,
            [(failed, 0.0, False, 0) for failed in (False, True)],
            train_df.schema.toDDL(),
        )
    model, baseline = _train_models(train_df, train_size or 2)
    # Each attempt saves to its own directory, so a restart never encounters a partially written model.
    model_dir = f"{run.export_dir}/copy_failures/models/{run.attempt().run_id}"
    model.save(model_dir)
    saved_model = LogisticRegressionModel.load(model_dir)
    scored_df = test_df.withColumns(
        {
            "risk": _failure_probability(saved_model),
            "baseline_risk": _failure_probability(baseline),
        }
    )
    model_metadata = {
        "model_dir": F.lit(model_dir),
        "is_fallback": F.lit(not train_size),
    }
    run.export("copy_failures/quality").replace(
        _evaluate_models(scored_df).withColumns(model_metadata)
    )
    return scored_df.select("line_id", "workspace_id", "failed", "risk")


def _feature_columns(num_features: int) -> list[Column]:
    return [F.expr(f"double({feature})") for feature in FAILURE_FEATURES[:num_features]]


def _train_models(
    train_df: DataFrame, train_size: int
) -> tuple[LogisticRegressionModel, LogisticRegressionModel]:
    """Train the baseline and full models, and return the one with the lower BIC, followed by the baseline.

    Transfers with identical features and label are aggregated into one weighted example.
    """
    weighted_df = materialize(
        train_df.groupBy(*train_df.columns)
        .count()
        .withColumn("label", F.expr("double(failed)"))
    )

    def fit(num_features: int, reg_param: float) -> LogisticRegressionModel:
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, tol=1e-10, family="binomial"
        )
        return estimator.fit(
            weighted_df.withColumn(
                "features", array_to_vector(F.array(*_feature_columns(num_features)))
            )
        )

    def compute_bic(model: LogisticRegressionModel) -> float:
        return 2 * train_size * model.summary.objectiveHistory[
            -1
        ] + model.numFeatures * math.log(train_size)

    baseline, full_model = run_concurrently(
        train_df.sparkSession,
        partial(fit, 1, 0.0),
        partial(fit, len(FAILURE_FEATURES), 1 / train_size),
    )
    return min(baseline, full_model, key=compute_bic), baseline


def _failure_probability(model: LogisticRegressionModel) -> Column:
    """Return the model's failure probability as a column expression, clipped to exclude 0 and 1."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(
            model.coefficients, _feature_columns(model.numFeatures)
        )
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return F.greatest(
        F.lit(_PROBABILITY_EPSILON),
        F.least(F.lit(1 - _PROBABILITY_EPSILON), probability),
    )


def _evaluate_models(scored_df: DataFrame) -> DataFrame:
    """Compute the exact rank-based ROC AUC and the mean log loss of both models."""
    stats_by_score = (
        scored_df.selectExpr(
            "failed",
            "stack(2, 'trained', risk, 'baseline', baseline_risk) AS (model, chance)",
        )
        .groupBy("model", "chance")
        .agg(
            F.expr("double(count_if(failed)) AS failures"),
            F.expr("double(count_if(NOT failed)) AS copies"),
            F.expr("-sum(ln(IF(failed, chance, 1 - chance))) AS loss"),
        )
    )
    return (
        number_rows(stats_by_score, ["model"], ["chance"], weight="copies")
        .groupBy("model")
        .agg(
            F.expr(
                "try_divide(sum(failures * (weight_before + copies / 2)), sum(failures) * sum(copies)) AS roc_area"
            ),
            F.expr("sum(loss) / sum(failures + copies) AS log_loss"),
        )
    )
