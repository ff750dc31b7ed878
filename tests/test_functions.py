import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeferry.functions import documents, paths, text, times
from lakeferry.functions.documents import (
    INTEGER_STRING,
    DOCUMENT,
    DROP,
    BOOLEAN,
    ARRAY_LENGTH,
    RAW,
    TEXT,
)
from lakeferry.functions.hashing import fingerprint
from lakeferry.session import create_local_dataframe


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def evaluate_json(spark, expression, bodies):
    parsed_df = documents.with_parsed_document(
        create_local_dataframe(spark, [(body,) for body in bodies], "body string")
    )
    return [row[0] for row in parsed_df.select(expression).collect()]


@pytest.mark.parametrize("editable", [False, True])
def test_only_single_valid_json_object_is_readable(spark, editable):
    # The malformed inputs are synthetic test data.
    valid_bodies = ["{}", ' {"a": 1.5}\n', '{"a": 1, "a": 2}']
    invalid_bodies = [
        None,
        "",
        "[]",
        '"{}"',
        "1.5",
        '{"a": 1',
        "{} x",
        "{}}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "{1.5: 2}",
    ]
    invalid_bodies += [
        f'{{"a": {number}}}'
        for number in ("NaN", "1,", "01.5", "1.", "-", "1e", "1.5 2")
    ]
    bodies_df = create_local_dataframe(
        spark, [(body,) for body in valid_bodies + invalid_bodies], "body string"
    )
    parsed_df = documents.with_parsed_document(bodies_df, editable=editable)
    readable = [row.readable for row in parsed_df.select("readable").collect()]
    assert readable == [True] * len(valid_bodies) + [False] * len(invalid_bodies)


def test_editable_document_preserves_number_formatting(spark):
    numbers = ",".join(["1.0", "-0", "1E+400", "0.10", "9" * 50, "7"] * 5000)
    retained_fields = rf'"n":[{numbers}],"text":"1.0 \"2.0\" \\"'
    parsed_df = documents.with_parsed_document(
        create_local_dataframe(
            spark, [(f'{{"id":2.5,{retained_fields}}}',)], "body string"
        ),
        editable=True,
    )
    edited = documents.to_json_text(
        documents.edit_members(DOCUMENT.members(), {"id": DROP})
    )
    assert tuple(parsed_df.select(edited, DOCUMENT.read("$.id", TEXT)).first()) == (
        f"{{{retained_fields}}}",
        None,
    )


def test_mismatched_json_type_is_treated_as_missing(spark):
    values = [
        '"7"',
        "7",
        "7.0",
        "12345678901234567890123",
        "true",
        '"true"',
        "[1, null]",
        "{}",
        "null",
    ]
    parsed_df = documents.with_parsed_document(
        create_local_dataframe(spark, [(value,) for value in values], "body string")
    )
    rows = parsed_df.select(
        *(
            DOCUMENT.read("$", leaf_type)
            for leaf_type in (TEXT, INTEGER_STRING, BOOLEAN, ARRAY_LENGTH)
        )
    ).collect()
    strings, integer_strings, booleans, lengths = map(list, zip(*rows))
    assert strings == ["7", None, None, None, None, "true", None, None, None]
    assert integer_strings == [
        None,
        "7",
        None,
        "12345678901234567890123",
        None,
        None,
        None,
        None,
        None,
    ]
    assert booleans == [None, None, None, None, True, None, None, None, None]
    assert lengths == [0, 0, 0, 0, 0, 0, 2, 0, 0]


def test_integers_are_read_without_precision_loss(spark):
    integers = ["0", "-5", "9007199254740993", "1" + "0" * 20, "-" + "9" * 38]
    assert (
        evaluate_json(spark, DOCUMENT.read("$", INTEGER_STRING), integers) == integers
    )


def test_schema_mismatch_does_not_affect_sibling_values(spark):
    bodies = [
        '{"in": {"a": [1, {"b": "x", "B": "y"}, {"b": 2}, null]}}',
        '{"in": [], "a": [{"b": "z"}]}',
        '{"a": {}}',
    ]
    values = DOCUMENT.unwrap("in").read("$.a", [{"b": TEXT}])["b"]
    assert evaluate_json(spark, values, bodies) == [
        [None, "x", None, None],
        ["z"],
        None,
    ]


def test_edit_json_changes_only_specified_paths(spark):
    original = {
        "id": 1,
        "deep": {"id": 2},
        "list": [{"id": 3, "n": None}, 4.5, None, ["id"]],
        "big": 2**70,
    }
    edited = documents.edit_json(
        DOCUMENT.read("$", RAW),
        {"id": DROP, "list": [{"id": DROP}], "absent": {"id": DROP}},
    )
    [result] = evaluate_json(spark, F.to_json(edited), [json.dumps(original)])
    assert json.loads(result) == {
        "deep": {"id": 2},
        "list": [{"n": None}, 4.5, None, ["id"]],
        "big": 2**70,
    }


@pytest.mark.parametrize(
    ("first", "second", "equal"),
    [
        ('{"a": 1, "b": "\\u00e9"}', '{"b":"é","a":1.0}', True),
        (
            "[1e3, 2.5e7, 1e-4, 1e30, -0e0]",
            "[1000, 25000000, 0.00010, 1000000000000000000000000000000, 0]",
            True,
        ),
        ("null", None, True),
        ("[1, 2]", "[2, 1]", False),
        ('["1.0", 1e0]', '["1", 1]', False),
        ("9007199254740993", "9007199254740992", False),
        ('{"a": null}', "{}", False),
        ("1", "true", False),
    ],
)
def test_canonical_json_compares_by_value(spark, first, second, equal):
    canonical = evaluate_json(
        spark, documents.canonical_json(DOCUMENT.read("$", RAW)), [first, second]
    )
    assert (canonical[0] == canonical[1]) is equal


def test_extension_and_notebook_detection(spark):
    file_paths = ["/a/.keep", "/a.py.bak", "/v1.2/plain", "/dot.", "/x.R", "/x.py\n"]
    assert evaluate(spark, paths.extension("value"), file_paths) == [
        "keep",
        "bak",
        "",
        "",
        "r",
        "py\n",
    ]
    assert evaluate(spark, paths.is_notebook("value"), file_paths) == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]


def test_ancestor_folders_are_not_normalized(spark):
    folders = evaluate(spark, paths.ancestor_folders("value"), ["x", "a//x", "/a/"])
    assert folders == [[""], ["", "a/", "a//"], ["", "/", "/a/"]]


def test_storage_account_name_optionally_preserves_suffix(spark):
    workspace_names = ["Ünited-Analytics_Platform-2025"]
    assert evaluate(
        spark, text.storage_account_name("value", F.lit(12)), workspace_names
    ) == ["nitedanalyticsplatform20"]
    name_with_suffix = text.storage_account_name("value", F.lit(12), keep_suffix=True)
    assert evaluate(spark, name_with_suffix, workspace_names) == [
        "nitedanalyticsplatadls12"
    ]


def test_decodes_unicode_escapes_and_preserves_other_backslashes(spark):
    escaped = [r"été", r"😀!", r"a\n\u12", ""]
    assert evaluate(spark, text.decode_unicode_escapes("value"), escaped) == [
        "été",
        "😀!",
        r"a\n\u12",
        "",
    ]


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate(
        spark, times.epoch_seconds("value"), timestamps, "timestamp_ntz"
    ) == [1741487459, -1]
    minute = times.format_minute(times.truncate_to_minute("value"))
    assert evaluate(spark, minute, timestamps, "timestamp_ntz") == [
        "2025-03-09T02:30Z",
        "1969-12-31T23:59Z",
    ]


def test_format_duration(spark):
    durations = evaluate(
        spark,
        times.format_duration(F.col("value")),
        [7507.9, 0.0, -0.1, None],
        "double",
    )
    assert durations == ["125m 7s", "0m 0s", None, None]


def test_fingerprint_ignores_row_and_map_order_but_detects_content_changes(spark):
    def compute_fingerprint(*rows):
        df = create_local_dataframe(
            spark, rows, "a string, b string, c array<int>, d map<string, int>"
        ).repartition(2)
        return df.agg(fingerprint(df.schema)).first()[0]

    row = ("x", None, [1, None], {"k": 1, "l": None})
    other_row = ("y", "z", None, None)
    assert compute_fingerprint(row, other_row) == compute_fingerprint(
        other_row, ("x", None, [1, None], {"l": None, "k": 1})
    )
    variants = [
        (),
        (row,),
        (row, row),
        (row, row, row),
        (("x", "", *row[2:]),),
        ((None, "x", *row[2:]),),
        (("x", None, [None, 1], row[3]),),
        ((*row[:3], {"k": None, "l": 1}),),
    ]
    assert len({compute_fingerprint(*rows) for rows in variants}) == len(variants)
