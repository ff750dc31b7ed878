"""Operators that prepare a text corpus for training language models."""

from lakeferry.llm.chat import expand_prefix_targets, parse_turns, trained_text
from lakeferry.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from lakeferry.llm.forest import Forest
from lakeferry.llm.mixing import (
    OTHER,
    Mixture,
    Tempered,
    fit_mixture,
    keyword_topic,
    sample_mixture,
    word_count,
)
from lakeferry.llm.near_duplicates import (
    drop_near_duplicates,
    similar_pairs,
    with_similarity_classes,
)
from lakeferry.llm.pii import (
    SpanModel,
    find_personal_data,
    made_up_examples,
    redact_personal_data,
    train_span_model,
)
from lakeferry.llm.quality import QualityRules, assess_quality, filter_by_quality
from lakeferry.llm.repeats import remove_repeated_passages
from lakeferry.llm.sharding import assign_shards
from lakeferry.llm.token_counts import (
    chars_within,
    token_count,
    truncated,
    with_prefix_counts,
)
from lakeferry.llm.token_files import read_token_files, write_token_files
from lakeferry.session import pickle_module_by_value

pickle_module_by_value(__name__)

__all__ = [
    "OTHER",
    "Forest",
    "Mixture",
    "QualityRules",
    "SpanModel",
    "Tempered",
    "assess_quality",
    "assign_shards",
    "chars_within",
    "drop_near_duplicates",
    "expand_prefix_targets",
    "filter_by_quality",
    "find_contamination",
    "find_personal_data",
    "fit_mixture",
    "keyword_topic",
    "longest_matches",
    "made_up_examples",
    "parse_turns",
    "read_token_files",
    "redact_personal_data",
    "remove_contaminated",
    "remove_repeated_passages",
    "sample_mixture",
    "similar_pairs",
    "token_count",
    "train_span_model",
    "trained_text",
    "truncated",
    "with_prefix_counts",
    "with_similarity_classes",
    "word_count",
    "write_token_files",
]
