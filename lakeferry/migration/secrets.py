"""Migrate secrets. Secret values cannot be exported, so they are read from the request's value file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.times import epoch_seconds
from lakeferry.operators.compare import pair_sides
from lakeferry.operators.joins import join_per_workspace, skew_join
from lakeferry.run import Run
from lakeferry.session import run_concurrently
from lakeferry.sources.estate import Estate
from lakeferry.sources.listings import explode_listing_items
from lakeferry.sources.requests import SECRET_KEY, secret_values

# Secrets with no supplied value get this prefix followed by the run's start time in epoch seconds.
PLACEHOLDER_PREFIX = "PLACEHOLDER_MIGRATE_ME_"

SCOPE_KEY = ["workspace_id", "scope_name"]


def migrate_secrets(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Recreate secret scopes and keys, and report whether each key has a real value or a placeholder."""
    return move_secrets(Estate(spark, input_dir), run or Run.start(spark))


def move_secrets(estate: Estate, run: Run) -> DataFrame:
    """Populate the destination tables `secret_scopes` and `secrets`, and export key names to `secrets/keys`.

    Real values are written only to `secrets`. A placeholder never overwrites a real value stored by
    a previous run.
    """
    requests = estate.requests()
    placeholders = requests.select(
        "workspace_id",
        F.concat(F.lit(PLACEHOLDER_PREFIX), epoch_seconds("started_at")).alias(
            "placeholder"
        ),
    )
    scope_table = run.destination("secret_scopes")
    listed_scopes = explode_listing_items(
        estate.table("api_listings"), "scopes"
    ).withColumn("scope_name", F.col("item"))
    scopes = join_per_workspace(
        pair_sides(listed_scopes, SCOPE_KEY, stored=scope_table.before()),
        placeholders,
        "scope_name",
        how="left",
    ).withColumn("moves", F.expr("in_source AND placeholder IS NOT NULL"))
    keys_to_migrate = (
        explode_listing_items(estate.source("api_listings"), "secrets")
        .selectExpr(*SCOPE_KEY, "item AS secret_key")
        .distinct()
        .transform(skew_join, scopes.filter("moves"), SCOPE_KEY)
        .selectExpr(*SECRET_KEY, "placeholder", "in_destination AS scope_existed")
    )
    secret_keys, _ = run_concurrently(
        run.spark,
        lambda: run.export("secrets/keys").replace(keys_to_migrate).read(),
        lambda: scope_table.add_missing(
            scopes.filter("moves OR in_destination").select(*SCOPE_KEY)
        ),
    )
    stored_secrets = _upsert_secret_values(
        secret_keys.join(secret_values(requests), SECRET_KEY, "left"), run
    )
    return secret_keys.join(
        stored_secrets.select(*SECRET_KEY, "status"), SECRET_KEY
    ).selectExpr(
        *SECRET_KEY,
        "status",
        "IF(status = 'placeholder', placeholder, NULL) AS placeholder",
        "scope_existed",
    )


def _upsert_secret_values(keys_with_values: DataFrame, run: Run) -> DataFrame:
    table = run.keyed_destination("secrets", SECRET_KEY)
    secrets = keys_with_values.selectExpr(
        *SECRET_KEY,
        "IF(secret_value IS NULL, 'placeholder', 'migrated') AS status",
        "coalesce(secret_value, placeholder) AS secret_value",
    )
    if (existing_secrets := table.before()) is not None:
        existing_values = existing_secrets.selectExpr(
            *SECRET_KEY, "struct(status, secret_value) AS known"
        )
        needs_upsert = "known IS NULL OR status = 'migrated' AND known != struct(status, secret_value)"
        secrets = (
            secrets.join(existing_values, SECRET_KEY, "left")
            .filter(needs_upsert)
            .drop("known")
        )
    return table.upsert(secrets).read()
