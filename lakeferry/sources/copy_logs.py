"""Parse the copy tool's log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown

# Known message formats; all other lines are treated as noise.
TRANSFER_PREFIX_PATTERN = r"\A(?:COPIED|FAILED) bytes=[0-9]{1,15} ms=[0-9]{1,15} path="
SAS_START_MESSAGE = "START auth=sas"
END_PREFIX = "END exit="
CLEAN_EXIT_MESSAGE = "END exit=0"


def parse_messages(lines: DataFrame) -> DataFrame:
    """Parse each `message` into structured columns.

    Transfer lines set `outcome` (`COPIED` or `FAILED`), `bytes`, `millis` and `object_path`. End-of-run
    lines set `clean_exit`. `token_start` marks the start of a run that uses an expiring SAS token.
    """
    lines_with_prefix = with_column_no_pushdown(
        lines, "head", F.regexp_substr("message", F.lit(TRANSFER_PREFIX_PATTERN))
    )
    return lines_with_prefix.selectExpr(
        *lines.columns,
        "split_part(head, ' ', 1) AS outcome",
        "bigint(split_part(split_part(head, ' ', 2), '=', 2)) AS bytes",
        "bigint(split_part(split_part(head, ' ', 3), '=', 2)) AS millis",
        "substring(message, length(head) + 1) AS object_path",
        f"IF(startswith(message, '{END_PREFIX}'), message = '{CLEAN_EXIT_MESSAGE}', NULL) AS clean_exit",
        f"message <=> '{SAS_START_MESSAGE}' AS token_start",
    )


def parse_distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select `line_id` and the given columns from `parse_messages`, deduplicating redelivered lines.

    Parses before deduplicating to keep long messages out of the shuffle.
    """
    return parse_messages(lines).select("line_id", *columns).distinct()


def parse_transfers(lines: DataFrame, outcome: str = "") -> DataFrame:
    """Apply `parse_messages` to transfer lines only, optionally filtered by `outcome`. Does not deduplicate."""
    return parse_messages(lines.filter(F.col("message").startswith(outcome))).filter(
        "outcome IS NOT NULL"
    )
