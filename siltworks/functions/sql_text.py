"""Helpers for building expressions as Spark SQL strings.

Wide tables need hundreds of expression nodes. With the ``Column`` API, each node costs a round trip
from Python to the JVM; a SQL string needs only one for the whole expression. Functions with the
``_sql`` suffix take and return SQL strings.
"""

from __future__ import annotations

from collections.abc import Iterable


def name_sql(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal_sql(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def concat_non_null_sql(exprs: Iterable[str]) -> str:
    """Concatenate the non-null values so that a single predicate can check them all."""
    return "concat_ws(" + ", ".join(["''", *exprs]) + ")"


def let_sql(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once.

    Spark SQL has no ``let``, but ``aggregate`` over an empty array passes its initial value to the
    finish lambda.
    """
    return f"aggregate(array(), {value}, (kept, item) -> kept, {name} -> {body})"
