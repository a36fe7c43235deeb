"""Extract named, typed columns from a JSON string column with one parse per row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from siltworks.functions.casts import (
    all_simple_format_sql,
    normalize_for_cast_sql,
    native_cast_sql,
    raise_cast_error_sql,
)
from siltworks.functions.json_text import (
    END_SENTINEL,
    blank_strings_sql,
    is_json_sql,
    parse_object_sql,
)
from siltworks.functions.sql_text import (
    concat_non_null_sql,
    let_sql,
    literal_sql,
    name_sql,
)

TEXT = "string"
JSON = "json"
JSON_ITEMS = "json_items"


@dataclass(frozen=True)
class Field:
    """An output column ``name``, extracted from the dotted, case-sensitive JSON ``path``.

    ``type`` determines how the value is extracted:

    * ``TEXT``: a scalar as a string; null for an object or an array.
    * A type from :mod:`siltworks.functions.casts`: a scalar cast to that type.
    * ``JSON``: any value as compact JSON.
    * ``JSON_ITEMS``: the elements of an array, each as compact JSON.
    """

    name: str
    path: str
    type: str = TEXT

    @property
    def is_cast(self) -> bool:
        return self.type not in (TEXT, JSON, JSON_ITEMS)


def select_fields(
    fields: Sequence[Field], requested: Iterable[str | Field]
) -> list[Field]:
    """Resolve ``requested`` names against ``fields`` and deduplicate. Fewer fields parse faster."""
    fields_by_name = {field.name: field for field in fields}
    selected = [fields_by_name.get(item, item) for item in requested]
    unknown = [item for item in selected if not isinstance(item, Field)]
    if unknown:
        raise ValueError(f"unknown fields: {unknown}")
    return list(dict.fromkeys(selected))


def as_text_fields(fields: Sequence[Field]) -> list[Field]:
    """Return copies of the scalar ``fields`` with type ``TEXT``, so they are not cast."""
    return [replace(field, type=TEXT) for field in fields]


def extract_json_fields(
    df: DataFrame,
    column: str,
    fields: Sequence[Field],
    *,
    strict: bool = False,
    kind_as: str | None = None,
) -> DataFrame:
    """Add one column per field, extracted from the JSON string in ``column``.

    Input that is not a valid JSON object yields nulls. A value that cannot be cast becomes null,
    or fails the job if ``strict``. ``kind_as`` names an extra column that classifies the input
    as an ``object``, some ``other`` JSON value, or ``invalid``.

    The parser returns the same text for ``"[1]"`` and ``[1]``. Only the rare ambiguous rows are
    parsed again, with their strings blanked, to determine which values are strings. Casts run in
    a regular projection after the parse, so they benefit from code generation and column pruning.
    """
    json_sql = name_sql(column)
    schema = _build_json_schema(fields)
    blanked = f"from_json({blank_strings_sql(json_sql)}, {literal_sql(schema)})"
    parse_exprs = {
        field.name: _text_sql(field) for field in fields if not field.is_cast
    }
    output_exprs = {field.name: name_sql(field.name) for field in fields}
    for dtype in dict.fromkeys(field.type for field in fields if field.is_cast):
        cast_fields = [field for field in fields if field.type == dtype]
        array_col = f"_texts{len(parse_exprs)}"
        parse_exprs[array_col] = _castable_texts_sql(cast_fields, blanked, strict)
        for index, field in enumerate(cast_fields):
            output_exprs[field.name] = native_cast_sql(
                f"get({array_col}, {index})", dtype
            )
    if kind_as:
        non_object_kind = f"if({is_json_sql(json_sql)}, 'other', 'invalid')"
        parse_exprs[kind_as] = f"if(_doc IS NOT NULL, 'object', {non_object_kind})"
        output_exprs[kind_as] = name_sql(kind_as)

    is_ambiguous = _is_ambiguous_sql(
        [field for field in fields if not field.is_cast], json_sql
    )
    row_sql = f"array(struct({', '.join(_aliased_sql(parse_exprs))}))"
    row_sql = let_sql(
        "_blanked", f"CASE WHEN {is_ambiguous} THEN {blanked} END", row_sql
    )
    row_sql = let_sql("_doc", parse_object_sql(json_sql, schema), row_sql)
    # The generator blocks predicate pushdown, which would duplicate the parse in each filter.
    parsed_df = df.selectExpr("*", f"inline({row_sql})")
    return parsed_df.selectExpr(*map(name_sql, df.columns), *_aliased_sql(output_exprs))


def _aliased_sql(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {name_sql(name)}" for name, expression in expressions.items()
    ]


def _build_json_schema(fields: Sequence[Field]) -> str:
    """Build a struct DDL schema for the requested paths, reading leaf values as strings."""
    tree: dict = {END_SENTINEL: "string"}
    for field in fields:
        *parents, leaf = field.path.split(".")
        leaf_type = "array<string>" if field.type == JSON_ITEMS else "string"
        node = tree
        for key in parents:
            node = node.setdefault(key, {}) if isinstance(node, dict) else node
        if not isinstance(node, dict) or node.setdefault(leaf, leaf_type) != leaf_type:
            raise ValueError(f"path {field.path!r} overlaps the path of another field")
    return _struct_ddl(tree)


def _struct_ddl(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    field_ddls = [
        f"{name_sql(key)}:{_struct_ddl(child)}" for key, child in node.items()
    ]
    return f"struct<{','.join(field_ddls)}>"


def _field_path_sql(root: str, field: Field) -> str:
    return ".".join([root, *map(name_sql, field.path.split("."))])


def _is_ambiguous_sql(fields: Sequence[Field], json_sql: str) -> str:
    """Build a predicate for whether any field could be either a string or another JSON type."""
    scalars, conditions = [], []
    for field in fields:
        value = _field_path_sql("_doc", field)
        if field.type == JSON:
            conditions.append(_may_be_string_sql(f"array({value})", json_sql))
        elif field.type == JSON_ITEMS:
            conditions.append(_may_be_string_sql(value, json_sql))
        else:
            scalars.append(value)
    return " OR ".join([_has_bracket_sql(scalars), *conditions])


def _has_bracket_sql(values: Sequence[str]) -> str:
    has_bracket = "contains(_scalars, '[') OR contains(_scalars, '{')"
    return (
        let_sql("_scalars", concat_non_null_sql(values), has_bracket)
        if values
        else "false"
    )


def _may_be_string_sql(values: str, json_sql: str) -> str:
    """Build a predicate for whether any of ``values`` could be a JSON string.

    A value is known to be a container only if no string in the JSON starts with the same bracket.
    """
    return rf"""exists(
        array_distinct(transform({values}, item -> left(item, 1))),
        opening -> opening NOT IN ('[', '{{')
            OR contains({json_sql}, concat('"', opening))
            OR contains({json_sql}, concat(r'\u00', left(hex(opening), 1))))"""


def _text_sql(field: Field) -> str:
    value = _field_path_sql("_doc", field)
    blanked = _field_path_sql("_blanked", field)
    if field.type == JSON:
        return _compact_json_sql(value, blanked)
    if field.type == JSON_ITEMS:
        return f"transform({value}, (item, i) -> {_compact_json_sql('item', f'get({blanked}, i)')})"
    # Once strings are blanked, only objects and arrays still start with a bracket.
    return f"if(ascii({blanked}) IN (ascii('['), ascii('{{')), NULL, {value})"


def _castable_texts_sql(fields: Sequence[Field], blanked: str, strict: bool) -> str:
    """Build a SQL array of castable strings for fields of the same type.

    Values are validated individually only in rows that fail the simple-format check.
    """

    def validated_sql(field: Field) -> str:
        castable = normalize_for_cast_sql(_field_path_sql("_doc", field), field.type)
        if not strict:
            return castable
        error_sql = raise_cast_error_sql(_text_sql(field), field.type, field.name)
        return f"if({native_cast_sql(castable, field.type)} IS NULL, {error_sql}, {castable})"

    raw_values = (
        f"array({', '.join(_field_path_sql('_doc', field) for field in fields)})"
    )
    is_simple_format = all_simple_format_sql("_texts", fields[0].type)
    validated = f"array({', '.join(map(validated_sql, fields))})"
    if strict:
        is_ambiguous = _has_bracket_sql(["_texts"])
        validated = let_sql(
            "_blanked", f"CASE WHEN {is_ambiguous} THEN {blanked} END", validated
        )
    return let_sql("_texts", raw_values, f"if({is_simple_format}, _texts, {validated})")


def _compact_json_sql(value: str, blanked: str) -> str:
    """Build SQL that converts the parser's output to compact JSON.

    The parser strips the quotes from strings, and inside containers it writes characters above
    U+FFFF as escaped surrogate pairs. Quoting the text, removing the extra backslash from those
    escapes and parsing it again decodes only the surrogate pairs.
    """
    quoted = f"to_json(array({value}))"
    unescaped = rf"regexp_replace({quoted}, r'(\\\\\\\\)|\\(\\uD[89A-F])', '$1$2')"
    return rf"""CASE
        WHEN {blanked} = '' THEN trim(BOTH '[]' FROM {quoted})
        WHEN contains({value}, r'\uD') THEN from_json({unescaped}, 'array<string>')[0]
        ELSE {value} END"""
