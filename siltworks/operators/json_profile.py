"""Profile a JSON column without prior knowledge of its keys, paths or nesting depth.

No built-in function traverses arbitrary nesting, and Spark's parser is limited to 1,000 levels,
so each Arrow batch is parsed in Python and pre-aggregated into counts before the shuffle.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.session import add_package_to_worker_path

_JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
_NEXT_DELIMITER = re.compile(r"[ \t\n\r]*([\[\]{},:]?)")


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each top-level ``json_key`` in the valid JSON objects."""
    return _row_counts(df.select(column), zip, ["json_key"])


def leaf_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each leaf ``path`` and ``value_kind`` in the valid JSON objects.

    A leaf is a scalar, a null or an empty container. A path joins keys with ``.`` and adds
    ``[]`` for each array level.
    """
    return _row_counts(df.select(column), _leaves, ["path", "value_kind"])


def _row_counts(
    json_df: DataFrame,
    extract_keys: Callable[[dict], Iterable[tuple]],
    key_cols: Sequence[str],
) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(extract_keys(_parse_object(text)))
            if counts:
                arrays = [
                    list(map(_sanitize_surrogates, column)) for column in zip(*counts)
                ]
                yield pa.record_batch(
                    [*arrays, list(counts.values())], [*key_cols, "row_count"]
                )

    add_package_to_worker_path(json_df.sparkSession)
    schema = ", ".join([*(f"{name} string" for name in key_cols), "row_count bigint"])
    partial_counts = json_df.dropna().mapInArrow(count_per_batch, schema)
    return partial_counts.groupBy(*key_cols).agg(F.sum("row_count").alias("row_count"))


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which are valid in JSON but cannot be encoded as UTF-8."""
    return text.encode(errors="replace").decode()


def _leaves(document: dict) -> set[tuple[str, str]]:
    leaves, stack = set(), list(document.items())
    while stack:
        path, value = stack.pop()
        value_type = type(value)
        if value_type is dict and value:
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif value_type is list and value:
            stack += [(f"{path}[]", child) for child in value]
        else:
            leaves.add((path, _JSON_TYPE_NAMES.get(value_type, "null")))
    return leaves


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Only a number's type matters, not its value, so use len to skip the numeric conversion.
_DECODER = json.JSONDecoder(
    parse_float=len, parse_int=len, parse_constant=_reject_constant
)


def _parse_object(text: str) -> dict:
    """Parse ``text``, returning an empty dict unless it is a valid JSON object."""
    try:
        try:
            document = _DECODER.decode(text)
        except RecursionError:
            document = _decode_without_recursion(text)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def _tokens(text: str) -> Iterator[tuple[str, object]]:
    """Yield ``(token, value)`` for each delimiter, ``string`` and ``scalar``, then ``end``."""
    pos = 0
    while (match := _NEXT_DELIMITER.match(text, pos))[1] or match.end() < len(text):
        value, pos = (
            (None, match.end()) if match[1] else _DECODER.raw_decode(text, match.end())
        )
        yield match[1] or ("string" if isinstance(value, str) else "scalar"), value
    yield "end", None


def _decode_without_recursion(text: str) -> object:
    value_tokens = ("{", "[", "string", "scalar")
    stack: list = [[]]
    expected_tokens, key = value_tokens, None
    for token, value in _tokens(text):
        if token not in expected_tokens:
            raise ValueError(f"unexpected {token}")
        in_object = isinstance(stack[-1], dict)
        if token in (",", ":"):
            expected_tokens = (
                ("string",) if token == "," and in_object else value_tokens
            )
        elif token == "string" and "scalar" not in expected_tokens:
            expected_tokens, key = (":",), value
        else:
            value = {"{": {}, "[": []}.get(token, value)
            if token in ("}", "]"):
                stack.pop()
            elif in_object:
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            if token in ("{", "["):
                stack.append(value)
                expected_tokens = (
                    ("string", "}") if token == "{" else (*value_tokens, "]")
                )
            else:
                closing_token = "}" if isinstance(stack[-1], dict) else "]"
                expected_tokens = (",", closing_token) if len(stack) > 1 else ("end",)
    return stack[0][0]
