"""Detect and redact personal data (PII): regexes generate candidate spans, and boosted trees classify them."""

from lakeferry.llm.pii.detection import find_personal_data, redact_personal_data
from lakeferry.llm.pii.examples import made_up_examples
from lakeferry.llm.pii.model import SpanModel, train_span_model

__all__ = [
    "SpanModel",
    "find_personal_data",
    "made_up_examples",
    "redact_personal_data",
    "train_span_model",
]
