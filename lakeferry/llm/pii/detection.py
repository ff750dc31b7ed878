"""Apply the candidate generators and the model to documents, in one pass of built-in expressions with no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown
from lakeferry.llm.pii.candidates import (
    CERTAIN_GENERATORS,
    KINDS,
    POSSIBLE_GENERATORS,
    features,
    candidate_spans_sql,
)
from lakeferry.llm.pii.model import SpanModel
from lakeferry.llm.pii.spans import (
    substring_sql,
    indexed_text_sql,
    let,
    sql_literal,
    inclusive_scan_sql,
)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `pii_spans`: the `kind`, `start`, `end`, `probability` and `certain` flag of each PII finding in `text`.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are flagged `certain`
    and always included. Any other candidate is included if its probability reaches the model's threshold, unless
    another finding contains it. Spans are sorted by start and then by kind, use code point offsets, and may overlap.

    Null or empty texts have no spans. Texts are never truncated. Every row is kept and processed independently.
    An existing `pii_spans` column is replaced.
    """
    scored_span = _finding_sql(
        let("measured", features("wide"), model.probability("measured")), certain=False
    )
    threshold = model.threshold("span.kind")
    accepted_spans = f"filter(transform(proposed, span -> {scored_span}), span -> span.probability >= {threshold})"
    predicted_spans = let(
        "proposed",
        candidate_spans_sql("body", POSSIBLE_GENERATORS),
        f"IF(size(proposed) = 0, array(), {let('wide', indexed_text_sql('body'), accepted_spans)})",
    )
    certain_spans = f"transform({candidate_spans_sql('body', CERTAIN_GENERATORS)}, span -> {_finding_sql('1D', certain=True)})"
    # In this order, a span is contained in another if and only if an earlier span ends at or after its end.
    widest_first = _sort_spans_sql(
        f"concat({certain_spans}, {predicted_spans})",
        "span.start, -span.end, NOT span.certain, -span.probability",
    )
    outermost_spans = _with_running_max_end(
        widest_first,
        "filter(spans, (span, place) -> span.certain OR span.end > reach[place])",
    )
    sorted_spans = _sort_spans_sql(
        outermost_spans,
        f"span.start, array_position(array({', '.join(map(sql_literal, KINDS))}), span.kind)",
    )
    return with_column_no_pushdown(
        docs, "pii_spans", F.expr(let("body", "coalesce(text, '')", sorted_spans))
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Run `find_personal_data` and add `redacted_text`, in which each span is replaced by a tag such as `[EMAIL]`.

    Overlapping spans are merged and take the tag of the first span. A null text stays null.
    """
    preceding_text = substring_sql("wide", "reach[place]", "span.start")
    segment = f"IF(span.start < reach[place], '', concat({preceding_text}, '[', upper(span.kind), ']'))"
    trailing_text = substring_sql("wide", "element_at(reach, -1)", "length(text)")
    tagged_text = _with_running_max_end(
        "pii_spans",
        f"concat(array_join(transform(spans, (span, place) -> {segment}), ''), {trailing_text})",
    )
    redacted_text = f"IF(size(pii_spans) = 0, text, {let('wide', indexed_text_sql('text'), tagged_text)})"
    return find_personal_data(docs, model).withColumn(
        "redacted_text", F.expr(redacted_text)
    )


def _finding_sql(probability: str, certain: bool) -> str:
    return f"struct(span.kind, span.start, span.end, {probability} AS probability, {certain} AS certain)"


def _sort_spans_sql(spans: str, sort_keys: str) -> str:
    return f"transform(sort_array(transform({spans}, span -> struct({sort_keys}, span AS item))), ranked -> ranked.item)"


def _with_running_max_end(spans: str, body: str) -> str:
    """Return SQL that binds `spans` and `reach` in `body`, where `reach[i]` is the maximum end of the first `i` spans."""
    ends = "array_prepend(transform(spans, span -> span.end), 0)"
    return let(
        "spans",
        spans,
        let("reach", let("ends", ends, inclusive_scan_sql("ends", "greatest")), body),
    )
