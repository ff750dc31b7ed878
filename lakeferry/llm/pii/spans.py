"""SQL expression builders for text spans. Evaluation cost stays near linear regardless of the number of spans.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def inclusive_scan_sql(array_name: str, combine_fn: str) -> str:
    """Return SQL for the inclusive scan of a named array with a binary function, in O(log n) passes."""
    return f"""aggregate(sequence(0, int(log2(greatest(size({array_name}), 1)))), {array_name}, (scanned, pass) ->
        transform(scanned, (total, place) -> IF(place < shiftleft(1, pass), total,
            {combine_fn}(total, scanned[place - shiftleft(1, pass)]))))"""


def regex_spans_sql(text: str, pattern: str, kind: str) -> str:
    """Return SQL for a pattern's leftmost non-overlapping matches, each with its `kind`, `start`, `end` and `value`."""
    end_deltas = f"""zip_with(found, slice(split({text}, {sql_literal(pattern)}), 1, size(found)),
        (match, gap) -> length(gap) + length(match))"""
    spans = f"""zip_with(found, {let("strides", end_deltas, inclusive_scan_sql("strides", "`+`"))}, (match, stop) ->
        struct({sql_literal(kind)} AS kind, stop - length(match) AS start, stop AS end, match AS value))"""
    matches = f"regexp_extract_all({text}, {sql_literal(pattern)}, 0)"
    return let("found", matches, f"IF(size(found) = 0, array(), {spans})")


def indexed_text_sql(text: str) -> str:
    """Return SQL that encodes text as fixed-width UTF-32, so `substring_sql` can slice it without scanning from the start."""
    return f"encode({text}, 'UTF-32')"


def substring_sql(indexed_text: str, start: str, end: str) -> str:
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    byte_slice = (
        f"substring({indexed_text}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"
    )
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"
