"""Tests that compare JSON parsing with Python's parser. The malformed inputs are synthetic."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from siltworks.functions.json_text import is_json, object_keys
from siltworks.operators.json_profile import key_counts, leaf_counts
from siltworks.operators.shred import (
    JSON,
    JSON_ITEMS,
    Field,
    select_fields,
    extract_json_fields,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

FIELDS = [
    Field("scalar", "a"),
    Field("nested", "b.a"),
    Field("fragment", "b.c", JSON),
    Field("items", "c", JSON_ITEMS),
]
INVALID_JSON = [
    *(
        "",
        " ",
        "{",
        '{"a":1',
        '{"a":"x',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
    ),
    *(
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\\q"}',
        '{"a":1,"z":"\t"}',
    ),
    *(
        '{"a":1,"b":{"a":tru}}',
        '{"a":1}],"x":[1',
        '{"a":1},{}]}',
        "<html>",
        '{"a":"\\q,"b":1}',
    ),
    '{"a":7},{"__end_of_text__":""}]} junk',
]

json_strings = st.text('[]{}":,\\/ a1é🚀\n\tuD8') | st.sampled_from(
    ["[1]", '{"a":1}', "5", "\\uD83D"]
)
values = st.recursive(
    st.none() | st.booleans() | st.integers() | json_strings,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("aAbc"), children),
    max_leaves=6,
)
json_objects = st.fixed_dictionaries(
    {
        "a": values,
        "b": st.fixed_dictionaries({"a": values, "c": values}),
        "c": st.lists(values),
    }
)


@st.composite
def texts(draw):
    """Generate JSON text with varied formatting, sometimes with a substring removed.

    Text with Unicode escapes is left intact: a lone surrogate has no UTF-8 encoding to assert on.
    """
    text = json.dumps(
        draw(json_objects | values),
        ensure_ascii=draw(st.booleans()),
        indent=draw(st.none() | st.just(1)),
    )
    if draw(st.integers(0, 3)) or "\\u" in text:
        return text
    start = draw(st.integers(0, len(text)))
    return text[:start] + text[start + draw(st.integers(1, 40)) :]


def parse_in_python(text):
    def get_field(value, key):
        return value.get(key) if isinstance(value, dict) else None

    def to_compact_json(value):
        if value is not None:
            return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    def format_scalar(value):
        if not isinstance(value, (dict, list)):
            return value if isinstance(value, str) else to_compact_json(value)

    try:
        root = json.loads(text)
    except ValueError:
        return None, None, None, None, "invalid"
    nested = get_field(root, "b")
    items = get_field(root, "c")
    return (
        format_scalar(get_field(root, "a")),
        format_scalar(get_field(nested, "a")),
        to_compact_json(get_field(nested, "c")),
        [to_compact_json(item) for item in items] if isinstance(items, list) else None,
        "object" if isinstance(root, dict) else "other",
    )


def documents(spark, json_texts):
    return make_df(spark, "text string", [(text,) for text in json_texts])


@settings(
    max_examples=40,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(texts(), min_size=15, max_size=30))
def test_json_extraction_matches_python_parser(spark, batch):
    for text, *actual in extract_json_fields(
        documents(spark, batch), "text", FIELDS, kind_as="kind"
    ).collect():
        assert tuple(actual) == parse_in_python(text), text


def test_invalid_json_yields_nulls(spark):
    invalid_df = documents(spark, [*INVALID_JSON, None])
    parsed_df = extract_json_fields(invalid_df, "text", FIELDS, kind_as="kind").drop(
        "text"
    )
    assert set(parsed_df.collect()) == {(None, None, None, None, "invalid")}
    assert set(invalid_df.select(is_json("text"), object_keys("text")).collect()) == {
        (False, None)
    }


def test_long_strings_are_not_truncated(spark):
    long_string = "[" + 'a\\"' * 200_000
    row = extract_json_fields(
        documents(spark, [json.dumps({"a": long_string, "c": [long_string]})]),
        "text",
        FIELDS,
    ).first()
    assert (row.scalar, row["items"]) == (long_string, [json.dumps(long_string)])


def test_strict_extraction_fails_on_uncastable_scalar_but_not_on_container(spark):
    def extract_int(text):
        parsed_df = extract_json_fields(
            documents(spark, [text]), "text", [Field("n", "n", "int")], strict=True
        )
        return parsed_df.first().n

    assert [extract_int(text) for text in ('{"n":"4"}', '{"n":[4]}', '{"n":"x"')] == [
        4,
        None,
        None,
    ]
    with pytest.raises(Exception, match=r"n does not fit int: \[4\]"):
        extract_int('{"n":"[4]"}')


@pytest.mark.parametrize(
    ("to", "misfit"),
    [("int", "2147483648"), ("int", "1,2"), ("bigint", "1.0"), ("double", "")],
)
def test_uncastable_value_is_detected_among_valid_numbers(spark, to, misfit):
    df = documents(spark, [json.dumps({"a": "7", "b": misfit})])
    fields = [Field(name, name, to) for name in "abc"]
    assert collect_sorted_rows(
        extract_json_fields(df, "text", fields), "a", "b", "c"
    ) == [(7, None, None)]
    with pytest.raises(Exception, match=f"b does not fit {to}"):
        extract_json_fields(df, "text", fields, strict=True).collect()


def test_overlapping_or_unknown_fields_are_rejected(spark):
    with pytest.raises(ValueError, match="overlaps"):
        extract_json_fields(
            documents(spark, []), "text", [Field("x", "a", JSON), Field("y", "a.b")]
        )
    with pytest.raises(ValueError, match="nope"):
        select_fields(FIELDS, ["nope"])


def test_keys_are_decoded_and_counted_once_per_row(spark):
    json_texts = [
        '{"a":1,"a":2,"A":null}',
        '{"\\u0061":{"nested":1}}',
        '[{"a":1}]',
        '{"a":',
        None,
    ]
    assert collect_sorted_rows(key_counts(documents(spark, json_texts), "text")) == [
        ("A", 1),
        ("a", 2),
    ]


def test_leaves_are_found_at_any_depth(spark):
    nested_json = (
        '{"a":{"b":[{"c":1},{"c":"1"},{"c":2.5},[[]]]},"x.y":{},"":null,"t":true}'
    )
    json_texts = [nested_json, nested_json, "{}", "[1]", None, *INVALID_JSON]
    expected = Counter(
        2 * [("a.b[].c", "number"), ("a.b[].c", "string"), ("a.b[][]", "array")]
        + 2 * [("x.y", "object"), ("", "null"), ("t", "boolean")]
    )
    actual = collect_sorted_rows(leaf_counts(documents(spark, json_texts), "text"))
    assert actual == sort_rows((*leaf, count) for leaf, count in expected.items())


def test_key_and_leaf_counts_handle_deeply_nested_json(spark):
    def make_nested_json(depth, content):
        return '{"a":' + "[" * depth + content + "]" * depth + ', "b": {}}'

    malformed_texts = [
        make_nested_json(30_000, content)
        for content in ("1,", '{"c"}', '{"c":1,}', "NaN", "1 2", "}")
    ]
    df = documents(
        spark,
        [
            make_nested_json(1100, "1"),
            make_nested_json(30_000, '{"c":[],"d":"]"},null'),
            *malformed_texts,
        ],
    )
    assert collect_sorted_rows(key_counts(df, "text")) == [("a", 2), ("b", 2)]
    deep_path = "a" + "[]" * 30_000
    assert collect_sorted_rows(leaf_counts(df, "text")) == sort_rows(
        [("a" + "[]" * 1100, "number", 1), ("b", "object", 2), (deep_path, "null", 1)]
        + [(f"{deep_path}.c", "array", 1), (f"{deep_path}.d", "string", 1)]
    )
