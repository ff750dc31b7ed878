"""Read, edit and compare schemaless JSON documents using Spark's VARIANT type.

Reads take a schema that mirrors the JSON structure: a dict for an object, a one-element
list for an array, and a `JsonLeaf` for a value, as in `{"subnets": [{"name": TEXT}]}`. A value that is
null, missing or of a different JSON type than its schema specifies is read as null.
"""

import dataclasses
import secrets
from collections.abc import Callable, Iterable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import with_column_no_pushdown


class JsonLeaf(NamedTuple):
    """A SQL template for reading one JSON value, where `{0}` is the value extracted as type `taken_as`."""

    sql: str
    taken_as: str = "variant"


TEXT = JsonLeaf("IF(schema_of_variant({0}) = 'STRING', CAST({0} AS STRING), NULL)")
BOOLEAN = JsonLeaf("IF(schema_of_variant({0}) = 'BOOLEAN', CAST({0} AS BOOLEAN), NULL)")
# An integer as an exact decimal string. Integers wider than 64 bits are stored as decimals.
INTEGER_STRING = JsonLeaf(
    "IF(schema_of_variant({0}) RLIKE '^(BIGINT|DECIMAL.(19|[23][0-9]),0.)$', CAST({0} AS STRING), NULL)"
)
# The array length, or 0 for non-arrays. Elements that cannot be cast to boolean become nulls.
ARRAY_LENGTH = JsonLeaf("coalesce(array_size({0}), 0)", taken_as="array<boolean>")
# An object as a map of VARIANT values.
MEMBERS = JsonLeaf("{0}", taken_as="map<string, variant>")
RAW = JsonLeaf("{0}")

JsonSchema = JsonLeaf | list["Shape"] | dict[str, "Shape"]

# In an edit, DROP removes a member and a function maps the old value to the new one.
DROP = None
JsonEdit = Callable[[Column], Column] | list["Edit"] | dict[str, "Edit | None"]

# Limits of Spark's JSON parser: nesting depth and string length.
MAX_DEPTH = 999
MAX_STRING_CHARACTERS = 20_000_000

# Randomized so that input data cannot spoof the sentinel.
_END_SENTINEL = f"end of document {secrets.token_hex(8)}"
_NUMBER_MARKER = "lakeferry:verbatim-number"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_EXACT_INTEGER = r"(?:0|-?[1-9]\d{0,37}+)(?![.\deE])"
_NEITHER_STRING_NOR_NUMBER = r'[^"\d-]++'


@dataclasses.dataclass(frozen=True)
class JsonAccessor:
    """Accessor for the JSON value at path `root` in a VARIANT column.

    Extracting a subtree from a VARIANT makes a full copy, so values are addressed by path and only the
    requested leaves are extracted.
    """

    column: str
    root: str = "$"
    envelope: str | None = None

    def unwrap(self, envelope: str) -> Self:
        """Return an accessor for the object under the key `envelope`, falling back to the value itself."""
        return dataclasses.replace(self, envelope=envelope)

    def read(self, path: str, schema: JsonSchema = TEXT) -> Column:
        """Extract the typed value at a JSON path such as `$.sku.name`."""
        return F.expr(
            _build_cast_sql(self._get_sql(path, _extraction_type(schema)), schema)
        )

    def is_object(self, path: str = "$") -> Column:
        return F.expr(f"{self._get_sql(path, 'struct<>')} IS NOT NULL")

    def members(self) -> Column:
        return self.read("$", MEMBERS)

    def _get_sql(self, path: str, data_type: str) -> str:
        def get(relative_path: str, target_type: str) -> str:
            return f"try_variant_get({self.column}, '{self.root}{relative_path}', '{target_type}')"

        suffix = path.removeprefix("$")
        if self.envelope is None:
            return get(suffix, data_type)
        prefix = f".{self.envelope}"
        return f"IF({get(prefix, 'struct<>')} IS NULL, {get(suffix, data_type)}, {get(prefix + suffix, data_type)})"


def _extraction_type(schema: JsonSchema) -> str:
    if isinstance(schema, JsonLeaf):
        return schema.taken_as
    if isinstance(schema, list):
        return f"array<{_extraction_type(schema[0])}>"
    fields = (
        f"{key}: {_extraction_type(subschema)}" for key, subschema in schema.items()
    )
    return f"struct<{', '.join(fields)}>"


def _build_cast_sql(value: str, schema: JsonSchema, depth: int = 0) -> str:
    if isinstance(schema, JsonLeaf):
        return schema.sql.format(value)
    if isinstance(schema, list):
        element = f"element_{depth}"
        return f"transform({value}, {element} -> {_build_cast_sql(element, schema[0], depth + 1)})"
    fields = (
        f"'{key}', {_build_cast_sql(f'{value}.{key}', subschema, depth)}"
        for key, subschema in schema.items()
    )
    return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"


# Accessor for the value parsed by `with_parsed_document`.
DOCUMENT = JsonAccessor("document", root="$[0]")


def with_parsed_document(
    df: DataFrame, text: Column | str = "body", *, editable: bool = False
) -> DataFrame:
    """Parse a JSON string into `DOCUMENT` and add a `readable` flag that is true for valid JSON objects.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped in an array
    with a trailing sentinel and accepted only if the sentinel is parsed as the second element.

    VARIANT would convert `1.0` to `1` and round very long numbers. With `editable`, such numbers are
    wrapped as tagged strings, which `to_json_text` unwraps.
    """
    if editable:
        next_number_pattern = rf"\G((?:{_STRING}|{_EXACT_INTEGER}|{_NEITHER_STRING_NOR_NUMBER})*+)({_NUMBER})"
        text = F.regexp_replace(
            text, next_number_pattern, f'$1["{_NUMBER_MARKER}","$2"]'
        )
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    validated = F.expr(
        f"IF(try_variant_get(document, '$[1]', 'string') = '{_END_SENTINEL}', document, NULL)"
    )
    parsed_df = with_column_no_pushdown(
        with_column_no_pushdown(df, "document", wrapped), "document", validated
    )
    return parsed_df.withColumn("readable", DOCUMENT.is_object())


def parse_error_reason(text: Column | str = "body") -> Column:
    """Return why the input is not `readable`: it is not a JSON object or exceeds the parser's depth or size limit."""
    brackets = F.split(F.regexp_replace(text, rf'{_STRING}|[^\[\]{{}}"]++|"', ""), "")

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    too_deep = F.aggregate(brackets, F.lit([0, 0]), track_depth)[1] > MAX_DEPTH
    exceeds_limits = F.regexp_like(text, F.lit(r"\A\s*+\{")) & (
        (F.length(text) > MAX_STRING_CHARACTERS) | too_deep
    )
    return F.when(exceeds_limits, "beyond the limits of the JSON parser").otherwise(
        "not a JSON object"
    )


def to_json_text(value: Column | str) -> Column:
    """Serialize a value from an `editable` document to JSON, preserving the original number formatting."""
    return F.regexp_replace(
        F.to_json(value), rf'\["{_NUMBER_MARKER}","([^"]*)"\]', "$1"
    )


def sorted_keys(members: Column | str) -> Column:
    return F.sort_array(F.map_keys(members))


def edit_json(value: Column, edits: JsonEdit) -> Column:
    """Apply edits that mirror the JSON structure to a VARIANT, as in `{"tasks": [{"run_if": DROP}]}`.

    All other values, types and array order are preserved. An edit is a no-op if its target is missing or
    is not the expected object or array.
    """
    if callable(edits):
        return edits(value)
    if isinstance(edits, list):
        edited = F.transform(
            F.try_variant_get(value, "$", "array<variant>"),
            lambda item: edit_json(item, edits[0]),
        )
    else:
        edited = edit_members(F.try_variant_get(value, "$", MEMBERS.taken_as), edits)
    return F.coalesce(F.to_variant_object(edited), value)


def edit_members(members: Column, edits: dict[str, JsonEdit | None]) -> Column:
    """Apply edits to a `MEMBERS` map and return the updated map. See `edit_json` for the edit format."""
    keys_to_drop = [key for key, edit in edits.items() if edit is DROP]
    updates = {key: edit for key, edit in edits.items() if edit is not DROP}

    def edit_member(key: Column, member: Column) -> Column:
        return F.coalesce(
            *(
                F.when(key == name, edit_json(member, edit))
                for name, edit in updates.items()
            ),
            member,
        )

    if keys_to_drop:
        members = F.map_filter(members, lambda key, _: ~key.isin(keys_to_drop))
    return F.transform_values(members, edit_member) if updates else members


def drop_keys_edit(keys: Iterable[str]) -> dict[str, None]:
    """Build an edit that removes the given keys from an object."""
    return dict.fromkeys(keys, DROP)


def nest_under_path(path: str, spec: JsonSchema | JsonEdit) -> dict:
    """Nest a schema or edit under a dotted path such as `sql_task.warehouse_id`."""
    for key in reversed(path.split(".")):
        spec = {key: spec}
    return spec


def with_member(members: Column, key: str, value: Column) -> Column:
    """Upsert `key` with the VARIANT `value` into a `MEMBERS` map."""
    return F.map_concat(
        F.map_filter(members, lambda name, _: name != key),
        F.create_map(F.lit(key), value),
    )


def canonical_json(value: Column) -> Column:
    """Serialize a value to canonical JSON for equality comparison, treating a missing value as JSON null.

    VARIANT already sorts keys and normalizes whitespace, escapes and plain numbers. Numbers in scientific
    notation are still serialized as doubles, so they are expanded to decimal notation here.
    """

    def expand_exponent(token: Column) -> Column:
        decimals = (token.try_cast(f"decimal(38, {scale})") for scale in (0, 19, 37))
        lossless = (
            F.when(d.cast("double") == token.try_cast("double"), d.cast("variant"))
            for d in decimals
        )
        return F.coalesce(
            F.when(
                token.rlike(r"^-?\d+\.(0|\d+E-?\d+)$"), F.to_json(F.coalesce(*lossless))
            ),
            token,
        )

    def normalize_numbers(text: Column) -> Column:
        tokens = F.regexp_extract_all(
            text, F.lit(f"{_STRING}|{_NUMBER}|{_NEITHER_STRING_NOR_NUMBER}"), 0
        )
        has_double = text.rlike(r"\d(\.0|E-?\d+)([,\]}]|$)")
        return F.when(
            has_double, F.array_join(F.transform(tokens, expand_exponent), "")
        ).otherwise(text)

    return F.transform(
        F.array(F.coalesce(F.to_json(value), F.lit("null"))), normalize_numbers
    )[0]
