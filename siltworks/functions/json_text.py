"""Strict JSON parsing for string columns.

Spark's built-in JSON functions accept single quotes, ``NaN`` and trailing content after the first
value. Raw payloads are often truncated or concatenated, so these expressions require the entire
string to be exactly one valid JSON value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.functions.sql_text import let_sql, literal_sql, name_sql

# Randomized per process so that a payload cannot spoof the sentinel and appear complete.
END_SENTINEL = f"end_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)
_SENTINEL_ITEM = f'{{"{END_SENTINEL}":""}}'
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def _parse_with_sentinel_sql(expr: str, item_type: str) -> str:
    """Parse ``expr`` as the first element of an ``items`` array, followed by an end sentinel.

    The sentinel is the second element only if ``expr`` holds exactly one value. The ``corrupt``
    field is set on any syntax or type error.
    """
    wrapped = f"""concat('{{"items":[', {expr}, ',{_SENTINEL_ITEM}]}}')"""
    schema = literal_sql(f"items array<{item_type}>, corrupt string")
    return f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})"


def is_json_sql(expr: str) -> str:
    """Check whether ``expr`` holds exactly one valid JSON value of any type; false for null."""
    is_complete = f"_any.corrupt IS NULL AND slice(_any.items, 2, 2) <=> array('{_SENTINEL_ITEM}')"
    return let_sql("_any", _parse_with_sentinel_sql(expr, "string"), is_complete)


def parse_object_sql(expr: str, object_type: str) -> str:
    """Parse a JSON object as a map, or a struct with an ``END_SENTINEL`` field; null if invalid.

    A nested value that does not match the schema becomes null without affecting the others.
    """
    is_complete = (
        f"size(_p.items) = 2 AND get(_p.items, 1)['{END_SENTINEL}'] IS NOT NULL"
    )
    is_valid = f"{is_complete} AND (_p.corrupt IS NULL OR {is_json_sql(expr)})"
    parsed = _parse_with_sentinel_sql(expr, object_type)
    return let_sql("_p", parsed, f"CASE WHEN {is_valid} THEN _p.items[0] END")


def blank_strings_sql(expr: str) -> str:
    """Replace each string value in valid JSON with an empty string, keeping keys and structure."""
    key_or_value_pattern = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
    return f"regexp_replace({expr}, r'{key_or_value_pattern}', '$1$2$3')"


def is_json(column: str) -> Column:
    """Check whether a string column holds one valid JSON value of any type; false for null."""
    return F.expr(is_json_sql(name_sql(column)))


def object_keys(column: str) -> Column:
    """Return the distinct, decoded top-level keys; null unless the value is a valid JSON object."""
    members = F.expr(parse_object_sql(name_sql(column), "map<string,string>"))
    return F.array_distinct(F.map_keys(members))


def string_items(column: str) -> Column:
    """Extract only the string elements of a JSON array; null if the value is not an array."""
    masked_items = F.from_json(
        F.expr(blank_strings_sql(name_sql(column))), "array<string>"
    )
    items = F.from_json(column, "array<string>")
    return F.array_compact(
        F.zip_with(items, masked_items, lambda item, masked: F.when(masked == "", item))
    )


def row_as_json(*columns: Column | str) -> Column:
    """Serialize the columns as one compact JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
