"""String expressions for paths, resource names and URLs."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert form encoding to URL path percent-encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def last_segment(column: Column | str, separator: str) -> Column:
    """Return the text after the last ``separator`` (e.g. a URN's id), or all of it if absent."""
    return F.substring_index(column, separator, -1)


def parent_folder(path: Column) -> Column:
    """Return the second-to-last ``/`` segment of a path, or null if there is none."""
    return F.when(
        path.contains("/"), F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    )


def null_to_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def empty_to_null(column: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(column, F.lit(""))


def percent_encode(column: Column | str) -> Column:
    """Percent-encode as UTF-8, leaving only ASCII letters, digits and ``_.-~/`` unescaped."""
    encoded = F.url_encode(column)
    for form_encoded, path_encoded in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with that column's value; null if any is null."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name is not None:
            parts.append(values[field_name].cast("string"))
    return F.concat(*parts)
