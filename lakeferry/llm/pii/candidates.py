"""Candidate span generators, and the features used to classify each span.

The patterns use possessive quantifiers and lookbehinds to avoid recursion and rescanning on long character runs.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from lakeferry.llm.pii.spans import substring_sql, let, sql_literal, regex_spans_sql

CONTEXT_CHARS = 40

_DIGIT = "[0-9]"
_AT = "@"


class CandidateGenerator(NamedTuple):
    """Generates each `span` that matches `pattern` and the SQL predicate `valid`. Skips texts not matching `trigger`."""

    kind: str
    trigger: str
    pattern: str
    valid: str = "true"


def _count_chars_sql(char_class: str) -> str:
    return f"length(regexp_replace(span.value, {sql_literal(f'[^{char_class}]+')}, ''))"


_PASSES_LUHN = let(
    "digits",
    "reverse(regexp_replace(span.value, '[^0-9]+', ''))",
    """IF(length(digits) BETWEEN 12 AND 19, aggregate(
        transform(split(digits, ''), (digit, place) -> int(digit) * (1 + place % 2)),
        0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0, false)""",
)
_PASSES_MOD_97 = let(
    "account",
    "upper(replace(span.value, ' ', ''))",
    """IF(account RLIKE '^[A-Z]{2}[0-9]{2}[A-Z0-9]{8,30}$', aggregate(
        split(concat(substring(account, 5), left(account, 4)), ''),
        0, (rest, symbol) -> (rest * IF(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97) = 1, false)""",
)
_HAS_VALID_OCTETS = "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS double) <= 255, false))"

# Formats that are always PII, regardless of context. Their order here breaks ties in the output.
CERTAIN_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _HAS_VALID_OCTETS
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _PASSES_LUHN),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_count_chars_sql('0-9')} BETWEEN 9 AND 15",
    ),
)

_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_SECRET_NAMES = (
    "password|passwd|passphrase|pwd|secret|token|api[_ -]?key|access[_ -]?key"
)

# Formats that may be PII. Their matches can overlap each other and those of `CERTAIN_GENERATORS`.
POSSIBLE_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    ),
    CandidateGenerator(
        "email",
        r"(?i)[\[({](?:at|dot)| dot ",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_OBFUSCATED_AT}[\w-]++(?:(?:{_OBFUSCATED_DOT}|\.)[a-z]{{2,}}+)++",
    ),
    CandidateGenerator(
        "secret",
        "[:=]",
        rf"""(?i)(?<=[:=][ "']{{0,2}})(?<=(?:{_SECRET_NAMES})["']? ?[:=] ?["']?)[^\s"',;]{{6,}}+""",
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{20,}+={0,2}",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![\w:])(?=[0-9A-Fa-f:]{6})(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![\w+./-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?!\w)",
        f"{_count_chars_sql('0-9')} >= 7",
    ),
    CandidateGenerator(
        "national_id", _DIGIT, r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})(?!\w)",
    ),
)

KINDS = tuple(
    dict.fromkeys(
        generator.kind for generator in (*CERTAIN_GENERATORS, *POSSIBLE_GENERATORS)
    )
)

# Context keywords that indicate each kind of PII, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server|adresse|dirección",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|appelez|teléfono|móvil",
    "secret": f"{_SECRET_NAMES}|key|bearer|credentials?|passwort|contraseña|clave",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento",
}
# Context keywords that indicate the following number or code is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|ticket|tracking|serial|isbn|sku|part|version|build|commit|checksum|sha[0-9]*|md5|total|price|"
    "published|updated|example|rechnung|bestellung|commande|facture|pedido|factura"
)


def _preceded_by_keyword_sql(keywords: str) -> str:
    """Return SQL that checks whether a keyword appears shortly before the span, with no digits in between."""
    return "before RLIKE " + sql_literal(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^0-9\n]{{0,20}}\z"
    )


def _span_matches_sql(pattern: str) -> str:
    return f"span.value RLIKE {sql_literal(pattern)}"


FEATURES = {
    **{f"is_{kind}": f"span.kind = '{kind}'" for kind in KINDS},
    "length": "length(span.value)",
    "digits": _count_chars_sql("0-9"),
    "letters": _count_chars_sql(r"\p{L}"),
    "separators": _count_chars_sql(r" ./:_-"),
    "class_changes": "regexp_count(span.value, '[a-z][A-Z0-9]|[A-Z][0-9]|[0-9][A-Za-z]') / length(span.value)",
    "passes_luhn": _PASSES_LUHN,
    "passes_mod_97": _PASSES_MOD_97,
    "is_hexadecimal": _span_matches_sql("^[0-9A-Fa-f-]+$"),
    "has_key_prefix": _span_matches_sql("^(?:AKIA|AIza|gh[pos]_|xox[bp]-|sk[_-]|eyJ)"),
    "has_placeholder": _span_matches_sql(
        r"(?i)^[<$\[{*]|your|xxx|\(|^(?:string|required|optional)$"
    ),
    "has_spelled_at": _span_matches_sql(r"(?i)[\[({]at[\])}]"),
    "has_domain": _span_matches_sql(
        r"(?i)(?:\.|dot[\])}]? ?)(?:com|org|net|edu|gov|info|[a-z]{2})$"
    ),
    "has_phone_groups": _span_matches_sql(
        r"^(?:\([0-9]+\)|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$|0[1-9](?:[ .][0-9]{2}){4}$)"
    ),
    "has_id_groups": _span_matches_sql("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    "has_address_groups": _span_matches_sql(
        "^[0-9A-Fa-f]{4}:(?:.*:){6}|^[0-9A-Fa-f]{4}.*::"
    ),
    "announced": f"CASE span.kind {' '.join(f'WHEN {sql_literal(kind)} THEN {_preceded_by_keyword_sql(keywords)}' for kind, keywords in _CONTEXT_KEYWORDS.items())} END",
    "announced_harmless": _preceded_by_keyword_sql(_NON_PII_KEYWORDS),
    "assigned": "before RLIKE " + sql_literal(r"""[:=] ?["']?\z"""),
    "followed_by_unit": "after RLIKE "
    + sql_literal(r"(?i)^ ?(?:%|€|(?:usd|eur|km|kg|bytes|ms|people|units)\b)"),
}


def candidate_spans_sql(text: str, generators: Sequence[CandidateGenerator]) -> str:
    """Return SQL for the array of all candidate spans that the generators find in a text."""
    parts = []
    for trigger, group in groupby(generators, lambda generator: generator.trigger):
        span_exprs = (
            f"filter({regex_spans_sql(text, generator.pattern, generator.kind)}, span -> {generator.valid})"
            for generator in group
        )
        parts.append(
            f"IF({text} RLIKE {sql_literal(trigger)}, concat({', '.join(span_exprs)}), array())"
        )
    return f"concat({', '.join(parts)})"


def features(indexed_text: str) -> str:
    """Return SQL that computes the `FEATURES` of `span` as an array of doubles."""
    feature_vector = (
        f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
    )
    left_context = substring_sql(
        indexed_text, f"greatest(span.start - {CONTEXT_CHARS}, 0)", "span.start"
    )
    return let(
        "before",
        left_context,
        let(
            "after",
            substring_sql(indexed_text, "span.end", f"span.end + {CONTEXT_CHARS}"),
            feature_vector,
        ),
    )
