"""Workspace notebooks and other text files, compared by SHA-256 hash to avoid shuffling their contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.compare import SIDES, pair_sides

FILE_KEY = ["workspace_id", "file_path"]


def pair_files(files: DataFrame) -> DataFrame:
    """Pair source and destination files, keeping `bytes`, `digest` and `lf_digest` (CRLF as LF) but not the text."""
    file_digests = files.selectExpr(
        *FILE_KEY,
        "side",
        "bigint(octet_length(file_text)) AS bytes",
        "unhex(sha2(file_text, 256)) AS digest",
        r"IF(contains(file_text, '\r'), unhex(sha2(replace(file_text, '\r\n', '\n'), 256)), NULL) AS lf_digest",
    )
    return pair_sides(
        file_digests, FILE_KEY, ["bytes", "digest", "lf_digest"], unique=True
    ).withColumns(
        {
            f"{side}_lf_digest": F.coalesce(f"{side}_lf_digest", f"{side}_digest")
            for side in SIDES
        }
    )
