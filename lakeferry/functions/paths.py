"""Helpers for slash-separated paths and storage URLs. Case, whitespace and Unicode form are not normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Notebook file extensions, matched case-insensitively.
NOTEBOOK_EXTENSIONS = ("py", "sql", "scala", "r")
# Matches the full name of a partially written file.
PARTIAL_FILE_PATTERN = r"\.[0-9a-f]{32}\.lakeferry-partial"

# Markers used by `escape_path`: the suffix of an escaped segment, the suffix of each non-final chunk, and the top
# directory for relative paths. The chunk size fits the 255-byte file name limit regardless of encoding.
_ESCAPED = "~~e"
_CONTINUED = "~~c"
_RELATIVE = "~~r"
_CHUNK_CHARACTERS = 60
_MAX_NAME_BYTES = 255

_NOTEBOOK_EXTENSION_PATTERN = rf"(?i)\.({'|'.join(NOTEBOOK_EXTENSIONS)})\z"


def last_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def extension(path: Column | str) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)\z", 1))


def is_notebook(path: Column | str) -> Column:
    return F.regexp_like(path, F.lit(_NOTEBOOK_EXTENSION_PATTERN))


def notebook_name(path: Column | str) -> Column:
    """Strip the notebook extension to get the path that jobs and includes reference."""
    return F.regexp_replace(path, _NOTEBOOK_EXTENSION_PATTERN, "")


def escape_path(path: Column, is_also_folder: Column | bool = False) -> Column:
    """Encode a path as an absolute path that is safe to store under any root. Reversed by `unescape_path`.

    Escapes empty, dot and overlong segments, segments that look like escaped names or partial files, and the
    file name if `is_also_folder` is true. All other segments are unchanged.
    """

    def escape_segment(segment: Column) -> Column:
        segment = F.regexp_replace(
            segment, f"(?s)(.{{{_CHUNK_CHARACTERS}}})(?=.)", f"$1{_CONTINUED}/"
        )
        for character in "%+\0":
            segment = F.replace(
                segment, F.lit(character), F.lit(f"%{ord(character):02X}")
            )
        return F.concat(segment, F.lit(_ESCAPED))

    def escape_if_needed(segment: Column, index: Column) -> Column:
        is_unsafe = segment.rlike(
            rf"\A(?:\.{{0,2}}|{PARTIAL_FILE_PATTERN})\z|\x00|~~[a-z]+\z"
        )
        is_file = index == slash_count(path) - path.startswith("/").cast("int")
        needs_escape = (
            is_unsafe
            | (F.octet_length(segment) > _MAX_NAME_BYTES)
            | (is_file & F.lit(is_also_folder))
        )
        return F.when(
            needs_escape,
            F.concat(escape_segment(segment), F.when(is_file, "f").otherwise("")),
        ).otherwise(segment)

    segments = F.transform(
        F.split(F.regexp_replace(path, r"\A/", ""), "/"), escape_if_needed
    )
    return F.concat(
        F.when(path.startswith("/"), "/").otherwise(f"/{_RELATIVE}/"),
        F.array_join(segments, "/"),
    )


def unescape_path(escaped_path: Column | str) -> Column:
    """Restore the original path from the output of `escape_path`."""

    def unescape_segment(segment: Column) -> Column:
        stripped = F.regexp_replace(segment, rf"{_ESCAPED}f?\z", "")
        return F.coalesce(
            F.when(stripped != segment, F.try_url_decode(stripped)), segment
        )

    reassembled_path = F.regexp_replace(
        escaped_path, rf"\A/{_RELATIVE}/|{_CONTINUED}/", ""
    )
    return F.array_join(
        F.transform(F.split(reassembled_path, "/"), unescape_segment), "/"
    )


def strip_trailing_slashes(path: Column | str) -> Column:
    return F.rtrim(path, F.lit("/"))


def slash_count(path: Column | str) -> Column:
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including the last slash, or an empty string if it has no slash."""
    return F.left(path, F.length(path) - F.length(last_segment(path)))


def ancestor_folders(path: Column | str) -> Column:
    """Return the root and every slash-terminated prefix: `a/b/c` gives an empty string, `a/` and `a/b/`."""
    return F.transform(
        F.sequence(F.lit(0), slash_count(path)),
        lambda depth: F.when(depth == 0, "").otherwise(
            F.concat(first_segments(path, depth), F.lit("/"))
        ),
    )


def first_segments(path: Column | str, count: Column) -> Column:
    return F.call_function("substring_index", path, F.lit("/"), count)


def mount_path(url: Column | str) -> Column:
    """Return the `/mnt/...` path of a URL, or null if the URL does not use a mount point."""
    return F.nullif(F.regexp_extract(url, r"(?s)\A(?:dbfs:)?(/mnt/.*)", 1), F.lit(""))


def account_marker(account: Column | str) -> Column:
    """Build the `@<account>.` substring that identifies the account in a storage URL."""
    return F.concat(F.lit("@"), account, F.lit("."))
