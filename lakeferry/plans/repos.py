"""Plan the migration of Git folders, which are relinked at the destination rather than copied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.totals import count_where
from lakeferry.operators.joins import skew_join
from lakeferry.sources.estate import Estate
from lakeferry.sources.files import pair_files

# Git folder paths have the form /Repos/<owner>/<repository>.
REPOS_ROOT = "/Repos/"


def plan_git_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the source Git folders and the action each requires at the destination.

    A folder missing from the destination is marked `link`, or `no_owner` if its owner does not exist there yet.
    An existing folder is marked `current`, or `pull` if any files are missing or cannot be verified as identical.
    """
    estate = Estate(spark, input_dir)
    files = estate.table("workspace_files").filter(
        F.col("file_path").startswith(REPOS_ROOT)
    )
    owners = estate.destination("workspace_identities").selectExpr(
        "workspace_id", "lower(principal) AS owner"
    )
    return (
        pair_files(files)
        .withColumn(
            "repo_path",
            F.regexp_substr("file_path", F.lit(rf"\A{REPOS_ROOT}[^/]+/[^/]+(?=/)")),
        )
        .groupBy("workspace_id", "repo_path")
        .agg(
            count_where("in_source").alias("files"),
            count_where("source_digest = destination_digest").alias("equal_files"),
            F.bool_or("in_destination").alias("linked"),
        )
        .filter("repo_path IS NOT NULL AND files > 0")
        .withColumn("owner", F.expr("lower(split_part(repo_path, '/', 3))"))
        .transform(
            skew_join,
            owners.distinct().withColumn("has_owner", F.lit(True)),
            ["workspace_id", "owner"],
            "left",
        )
        .selectExpr(
            "workspace_id",
            "repo_path",
            "owner",
            "files",
            "equal_files",
            """CASE WHEN equal_files = files THEN 'current' WHEN linked THEN 'pull'
                    WHEN has_owner THEN 'link' ELSE 'no_owner' END AS action""",
        )
    )
