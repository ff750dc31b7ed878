"""All addresses, numbers, keys and passwords in this module are synthetic test data."""

import hashlib
import re

import pytest

from lakeferry.llm import (
    find_personal_data,
    made_up_examples,
    redact_personal_data,
    train_span_model,
)
from lakeferry.llm.jobs import personal_data_report
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    generate_fuzz_texts,
    create_numbered_documents,
    with_clashing_columns,
)
from tests.support import read_input, collect_sorted_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card_number(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(made_up_examples(spark))


def test_rule_based_spans_match_reference_patterns(spark, model):
    fragments = [
        *"a@.. -+_(é😀\n",
        "b.c",
        "x@y.z",
        "1",
        "0255",
        "256",
        "7.8",
        ".9",
        "4111 1111",
        "11111111",
        "+49 30",
        "0000",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "a@b.c.@d.e",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        *generate_fuzz_texts(fragments, 2500, 22),
    ]
    rows = (
        find_personal_data(create_numbered_documents(spark, texts), model)
        .orderBy("doc_id")
        .select("pii_spans")
        .collect()
    )
    rule_spans = [[span[:3] for span in spans if span.certain] for (spans,) in rows]
    assert rule_spans == list(map(brute_force_pii_spans, texts))
    assert {span[0] for spans in rule_spans for span in spans} == set(
        REFERENCE_PII_RULES
    )


def test_held_out_accuracy_and_calibration(spark, model):
    true_spans, predictions = set(), {}
    for example_id, (_, labeled_spans, detected_spans) in enumerate(
        find_personal_data(made_up_examples(spark, 2000, 1), model).collect()
    ):
        rule_spans = [span for span in detected_spans if span.certain]
        true_spans |= {
            (example_id, *span)
            for span in labeled_spans
            if not any(
                rule_span.start <= span.start and span.end <= rule_span.end
                for rule_span in rule_spans
            )
        }
        predictions |= {
            (example_id, *span[:3]): span.probability
            for span in detected_spans
            if not span.certain
        }
    precision = len(true_spans & predictions.keys()) / len(predictions)
    assert (
        precision > 0.95
        and len(true_spans & predictions.keys()) / len(true_spans) > 0.93
    )
    assert sum(predictions.values()) / len(predictions) == pytest.approx(
        precision, abs=0.03
    )


def test_redacts_unseen_sentences_based_on_context(spark, model):
    expected_redactions = {
        "Please call 0171 2345678 after six.": "Please call [PHONE] after six.",
        "Your order 0171 2345678 has shipped.": None,
        "Her SSN is 219-09-9999, she said.": "Her SSN is [NATIONAL_ID], she said.",
        "He was born 12.03.1984 in Lyon.": "He was born [BIRTH_DATE] in Lyon.",
        "The law of 12.03.1984 still holds.": None,
        'export TOKEN="3f786850e387550fdab836ed7e6dc881de23001b"': 'export TOKEN="[SECRET]"',
        "Reverts commit 3f786850e387550fdab836ed7e6dc881de23001b.": None,
        "Pay to DE89 3704 0044 0532 0130 00 by Friday.": "Pay to [IBAN] by Friday.",
        "Ask jo [at] example [dot] org or zoë@example.org!": "Ask [EMAIL] or [EMAIL]!",
        "﻿😀 4111111111111111 5500000000000004 and +1 (202) 555-0143": "﻿😀 [CARD] [CARD] and [PHONE]",
        "From 1990-2005 it grew by 12 500 000 people, at 14:35:20.": None,
    }
    actual = dict(
        collect_sorted_rows(
            redact_personal_data(
                create_numbered_documents(spark, expected_redactions), model
            ),
            "text",
            "redacted_text",
        )
    )
    assert actual == {
        text: expected or text for text, expected in expected_redactions.items()
    }


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + " @1",
        "1 " * 150_000,
        "7" * 300_000,
        "x@" + "y." * 150_000 + "z",
        "é a@b.cd " * 20_000,
    ]
    redacted_df = redact_personal_data(create_numbered_documents(spark, texts), model)
    assert [
        text for _, text in collect_sorted_rows(redacted_df, "doc_id", "redacted_text")
    ] == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_handles_nulls_duplicates_empty_input_and_clashing_columns(spark, model):
    rows = [(None, None), (1, ""), (2, "at 10.0.0.1"), (2, "at 10.0.0.1")]
    docs_df = with_clashing_columns(
        create_documents(spark, rows),
        "pii_spans",
        "redacted_text",
        "kind",
        "start",
        "before",
    )
    redacted_df = redact_personal_data(docs_df, model)
    assert collect_sorted_rows(redacted_df, "doc_id", "redacted_text") == [
        (None, None),
        (1, ""),
        (2, "at [IP]"),
        (2, "at [IP]"),
    ]
    assert_clashing_columns_preserved(redacted_df)
    assert redact_personal_data(create_documents(spark, []), model).count() == 0


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="more texts"):
        train_span_model(made_up_examples(spark, 1))


def test_report_matches_reference_patterns_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    report_df = personal_data_report(spark, sample_dir)
    assert not re.search(
        "Exchange|Python", report_df._jdf.queryExecution().executedPlan().toString()
    )
    texts = {doc["doc_id"]: doc["text"] for doc in read_input(sample_dir, "documents")}
    rows = collect_sorted_rows(report_df)
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        rule_spans = [
            ":".join(map(str, span)) for span in brute_force_pii_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(pii_type) for span in rule_spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        assert digest == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'(?i)token = "(\w+)"', texts[doc_id])
        ]
        card_candidates = re.finditer("[0-9]{16}", texts[doc_id])
        card_spans = [
            f"card:{match.start()}:{match.end()}"
            for match in card_candidates
            if is_card_number(match[0])
        ]
        assert set(reported_spans.split(",")) - {""} == {
            *rule_spans,
            *secret_spans,
            *card_spans,
        }
