"""Synthetic labelled sentences for training an initial model. All names, numbers and keys are randomly generated."""

import random
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakeferry.session import create_local_dataframe

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders and their alphabets. Any other character, or one escaped with a backslash, is a literal.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = "the and of to in is for with und der die mit le la et de pour el los con que".split()
_NO_CONTEXT = ("",)
_BUSINESS_PREFIXES = (
    "order ",
    "Invoice no. ",
    "ticket #",
    "tracking number: ",
    "serial ",
    "SKU ",
    "Rechnung ",
    "pedido ",
)

_ValueFactory = Callable[[random.Random], str]


def _template_factory(*templates: str) -> _ValueFactory:
    def generate(chance: random.Random) -> str:
        chars = iter(chance.choice(templates))
        return "".join(
            next(chars) if char == "\\" else chance.choice(_ALPHABETS.get(char, char))
            for char in chars
        )

    return generate


def _card_factory(valid: bool) -> _ValueFactory:
    def generate(chance: random.Random) -> str:
        payload = _template_factory("!##############")(chance)
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(payload)
        )
        number = payload + str(
            (-luhn_sum + (0 if valid else chance.randint(1, 9))) % 10
        )
        return chance.choice(["", "", " ", "-", "."]).join(
            number[start : start + 4] for start in range(0, 16, 4)
        )

    return generate


def _generate_iban(chance: random.Random) -> str:
    country, account = chance.choice(["DE", "FR", "ES", "GB", "NL"]), _template_factory(
        "#" * 14, "#" * 18, "#" * 23
    )(chance)
    check_digits = (
        98 - int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    iban = f"{country}{check_digits:02d}{account}"
    return chance.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )


class _ExamplePattern(NamedTuple):
    """A value factory with its possible prefixes (`leads`) and suffixes (`tails`). `kind` is None for non-PII values."""

    kind: str | None
    make: _ValueFactory
    leads: tuple[str, ...]
    tails: tuple[str, ...] = ("", "", ".", ",")


_HEXADECIMAL = _template_factory("%" * 32, "%" * 40, "%" * 64)
_DATE = _template_factory("19##-0!-1#", "1#.0!.19##", "!/2#/200#")
_AMBIGUOUS_NUMBER = _template_factory(
    "!#########",
    "0### ######",
    "0##/#######",
    "!## ### ###",
    "!##-####",
    "0#### ### ###",
)
_PHONE_PREFIXES = (
    "phone: ",
    "Tel. ",
    "call me at ",
    "mobile ",
    "Fax: ",
    "Telefon ",
    "téléphone : ",
    "teléfono ",
)
_SECRET_PREFIXES = (
    'token = "',
    "API_KEY=",
    "secret: ",
    "access_key = '",
    "Authorization: Bearer ",
    '"api-key": "',
)

_PATTERNS = (
    _ExamplePattern(
        "email",
        _template_factory("~~~é~@~~~~~.fr", "~ü~~~.~~~~@~~ö~~.de", "~~ñ~~#@~~~~.com"),
        ("", "mail ", "correo: "),
    ),
    _ExamplePattern(
        "email",
        _template_factory(
            "~~~~ [at] ~~~~~ [dot] com", "~~~.~~~(at)~~~~.org", "~~~~{at}~~~{dot}de"
        ),
        ("", "e-mail "),
    ),
    _ExamplePattern(
        "email",
        _template_factory("~~~~~ at ~~~~~~ dot com", "~~~~ at ~~~~ dot net"),
        ("", "write to ", "contact "),
    ),
    _ExamplePattern(
        None,
        _template_factory("~~~~@~~~~~", "~~~~~@#", "~~~@v#", "look at the dot above"),
        ("", "install ", "ssh "),
    ),
    _ExamplePattern(
        "secret",
        _template_factory("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
        ("", "", *_SECRET_PREFIXES),
    ),
    _ExamplePattern("secret", _HEXADECIMAL, _SECRET_PREFIXES, ('"', "'", "")),
    _ExamplePattern(
        "secret",
        _template_factory("*" * 24, "*" * 40, "^" * 40),
        _SECRET_PREFIXES,
        ('"', "'", ""),
    ),
    _ExamplePattern(
        "secret",
        _template_factory("~~~~~~##", "**********", "~~~~_~~~#\\!"),
        ("password: ", "pwd=", 'passwd = "'),
        ("", '"'),
    ),
    _ExamplePattern(
        None,
        _template_factory(
            "<your-key>", "${~~~~~~}", "\\*" * 8, "required", "get_~~~~()", "xxxxxxxx"
        ),
        _SECRET_PREFIXES[:4],
    ),
    _ExamplePattern(
        None, _HEXADECIMAL, ("", "commit ", "sha256: ", "checksum = ", "md5 ", "build ")
    ),
    _ExamplePattern(
        None,
        _template_factory(
            "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%", "~~~~~-~~~~~~-20##-~~~~~", "*" * 22
        ),
        ("", "id="),
    ),
    _ExamplePattern(
        None,
        _template_factory("~~~/~~~~~_v#/~~~~~~~~~~", "~~~~~~~~~~~~~~~~~~~~##"),
        ("", "file: "),
    ),
    _ExamplePattern(
        "ip",
        _template_factory(
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2%%%:%%%::%%%%:%%",
            "fe80::%%%:%%%%",
        ),
        ("", "IP "),
    ),
    _ExamplePattern(
        None,
        _template_factory("1#:3#:4#", "0#:1#:2#:###", "!#:!:!#", "!###:!#:!#"),
        ("", "at ", "server time "),
    ),
    _ExamplePattern(
        "card", _card_factory(valid=True), ("", "", "card ", "Visa: ", "tarjeta ")
    ),
    _ExamplePattern(
        "card",
        _card_factory(valid=False),
        ("card number: ", "Mastercard ", "Kreditkarte ", "carte "),
    ),
    _ExamplePattern(None, _card_factory(valid=False), _NO_CONTEXT),
    _ExamplePattern(None, _card_factory(valid=False), _BUSINESS_PREFIXES),
    _ExamplePattern(
        "phone",
        _template_factory(
            "(!##) !##-####", "!##-!##-####", "!##.!##.####", "0! ## ## ## ##"
        ),
        ("", "", *_PHONE_PREFIXES),
    ),
    _ExamplePattern("phone", _AMBIGUOUS_NUMBER, _PHONE_PREFIXES),
    _ExamplePattern(None, _AMBIGUOUS_NUMBER, _BUSINESS_PREFIXES),
    _ExamplePattern(None, _template_factory("!##-!##-####"), _BUSINESS_PREFIXES),
    _ExamplePattern(
        None,
        _template_factory(
            "!######",
            "!#########",
            "19##-20##",
            "!# ### ###",
            "!#.######",
            "!# !# !# !#",
        ),
        _NO_CONTEXT,
    ),
    _ExamplePattern(
        None,
        _template_factory("!#.1##.1#.2#", "1##.1##.1##.1##", "!##.!##.!##.!##"),
        ("", "version "),
    ),
    _ExamplePattern(
        None,
        _template_factory("!## ### ###", "!#.###.###"),
        ("", "total ", "price: "),
        (" EUR", " bytes", " people", " km"),
    ),
    _ExamplePattern(
        "national_id",
        _template_factory("!##-##-####"),
        ("", "SSN ", "social security number: "),
    ),
    _ExamplePattern(
        "national_id",
        _template_factory("!########", "!## ## ####"),
        ("SSN: ", "taxpayer id ", "national ID "),
    ),
    _ExamplePattern(
        None, _template_factory("!########", "!##-##-####"), _BUSINESS_PREFIXES
    ),
    _ExamplePattern(None, _template_factory("!########"), _NO_CONTEXT),
    _ExamplePattern(
        "iban", _generate_iban, ("", "", "IBAN: ", "Konto ", "transfer to ")
    ),
    _ExamplePattern(
        None,
        _template_factory("AB##########", "XK##^^^^^^^^^^^^", "RS## #### ####"),
        ("", *_BUSINESS_PREFIXES),
    ),
    _ExamplePattern(
        "birth_date",
        _DATE,
        ("born on ", "DOB: ", "date of birth ", "geboren am ", "fecha de nacimiento: "),
    ),
    _ExamplePattern(None, _DATE, ("", "on ", "published ", "updated: ", "am ")),
)


def made_up_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic sentences (`text`) with their PII `spans`. About half are hard negatives."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        words = [
            *_FILLER_WORDS,
            *(_template_factory("~~~~", "~~~~~~~")(rng) for _ in range(3)),
        ]
        return " ".join(rng.choices(words, k=rng.randint(0, 8)))

    def generate_example(pattern: _ExamplePattern) -> tuple[str, list[dict]]:
        prefix = rng.choice([str, str, str, str.upper])(rng.choice(pattern.leads))
        left_context = f"{generate_filler()} {prefix}".lstrip()
        value = pattern.make(rng)
        span = {
            "kind": pattern.kind,
            "start": len(left_context),
            "end": len(left_context) + len(value),
        }
        return (
            f"{left_context}{value}{rng.choice(pattern.tails)} {generate_filler()}",
            ([span] if pattern.kind else []),
        )

    return create_local_dataframe(
        spark, map(generate_example, rng.choices(_PATTERNS, k=count)), LABELLED_SCHEMA
    )
