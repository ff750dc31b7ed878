"""String helpers for missing values, validation findings and name generation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storage account names are at most 24 lowercase letters and digits; generated names end in adls<index>.
ACCOUNT_NAME_LENGTH = 24
ACCOUNT_NAME_SUFFIX = "adls"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def null_if_empty_id(text: Column | str) -> Column:
    """Convert empty ids to null, including the literal string `null` that tools emit for missing ids."""
    return F.nullif(null_if_empty(text), F.lit("null"))


def all_non_empty(*columns: str) -> Column:
    """Check that all columns are non-null and non-empty. The result is never null."""
    return F.expr(" AND ".join(f"coalesce({column}, '') != ''" for column in columns))


def distinct_names(names: Column | str) -> Column:
    """Deduplicate an array of names and remove nulls and empty strings."""
    return F.array_except(names, F.expr("array('', NULL)"))


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that evaluate to true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def storage_account_name(
    workspace: Column | str, index: Column, keep_suffix: bool = False
) -> Column:
    """Generate a valid storage account name from a workspace name and account index.

    Truncating the full name can remove the index and cause name collisions. With `keep_suffix`, only
    the workspace part is truncated.
    """
    base = F.lower(F.regexp_replace(workspace, "[^A-Za-z0-9]", ""))
    suffix = F.concat(F.lit(ACCOUNT_NAME_SUFFIX), index.cast("string"))
    if keep_suffix:
        base = F.left(base, ACCOUNT_NAME_LENGTH - F.length(suffix))
    return F.substring(F.concat(base, suffix), 1, ACCOUNT_NAME_LENGTH)


def count_occurrences(text: Column | str, substr: Column) -> Column:
    """Count non-overlapping occurrences of a literal, non-empty substring."""
    return (
        (F.octet_length(text) - F.octet_length(F.replace(text, substr)))
        / F.octet_length(substr)
    ).cast("int")


def decode_unicode_escapes(text: Column | str) -> Column:
    """Decode four-digit JSON Unicode escapes, leaving other backslashes unchanged."""
    pattern = r"(?:\\u[0-9A-Fa-f]{4})++"

    def decode_match(match: Column) -> Column:
        return F.try_parse_json(F.concat(F.lit('"'), match, F.lit('"'))).cast("string")

    return replace_matches(
        text,
        pattern,
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), decode_match),
    )


def replace_matches(
    text: Column | str, pattern: str, replacements: Column | str
) -> Column:
    """Replace the n-th match of the pattern with the n-th element of `replacements`."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda part, repl: F.concat_ws("", part, repl),
    )
    return F.array_join(parts, "")
