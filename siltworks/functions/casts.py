"""Cast strings to numbers and dates. Invalid values become null (lenient) or raise (strict).

Supported types are ``int``, ``bigint``, ``float``, ``double``, ``decimal(p,s)`` and ``short_date``,
a valid ``month/day/yy`` date from 1970 to 2069. ``1.0`` is not a valid integer, and decimals round
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.functions.sql_text import literal_sql, name_sql

SHORT_DATE = "short_date"

# Unlike Spark's casts, these reject "NaN", "0x1p3", "1d" and surrounding control characters.
_INTEGER_PATTERN = r"r'\A *[+-]?[0-9]+ *\z'"
_NUMBER_PATTERN = r"r'\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z'"
_SHORT_DATE_PATTERN = r"r'\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z'"
# Common formats that are guaranteed to cast to each type.
_SIMPLE_FORMAT_PATTERNS = {
    "int": "[0-9]{1,9}+",
    "bigint": "[0-9]{1,18}+",
    "float": r"[0-9]++\.?+[0-9]*+",
    "double": r"[0-9]++\.?+[0-9]*+",
    "decimal(38,0)": r"[0-9]{1,18}+\.?+[0-9]{0,18}+",
}


def all_simple_format_sql(array_expr: str, dtype: str) -> str:
    """Check in one regex match that all non-null elements use the simple format for ``dtype``."""
    if dtype not in _SIMPLE_FORMAT_PATTERNS:
        return "false"
    all_match = rf"array_join({array_expr}, ',') RLIKE r'\A{_SIMPLE_FORMAT_PATTERNS[dtype]}(?:,{_SIMPLE_FORMAT_PATTERNS[dtype]})*+\z'"
    has_comma = f"contains(array_join({array_expr}, ''), ',')"
    return f"({all_match} AND NOT {has_comma}) OR array_max({array_expr}) IS NULL"


def lenient_cast_sql(expr: str, dtype: str) -> str:
    """Cast ``expr`` to ``dtype``, returning null for invalid values."""
    return native_cast_sql(normalize_for_cast_sql(expr, dtype), dtype)


def native_cast_sql(expr: str, dtype: str) -> str:
    """Apply ``try_cast`` to a string in a simple format or from :func:`normalize_for_cast_sql`."""
    return f"try_cast({expr} AS {'date' if dtype == SHORT_DATE else dtype})"


def normalize_for_cast_sql(expr: str, dtype: str) -> str:
    """Normalize ``expr`` so Spark casts it to ``dtype`` correctly; null if it is malformed."""
    if dtype in ("int", "bigint"):
        pattern, normalized = _INTEGER_PATTERN, expr
    elif dtype in ("float", "double"):
        pattern, normalized = _NUMBER_PATTERN, expr
    elif dtype.startswith("decimal"):
        # Spark's decimal cast treats "0e50" as an overflow and fails on "1e-999999999".
        pattern = _NUMBER_PATTERN
        normalized = f"if(try_cast({expr} AS double) = 0, '0', {expr})"
    elif dtype == SHORT_DATE:
        year = f"substr({expr}, -2)"
        month_day = f"substring_index({expr}, '/', 2)"
        century = f"if({year} < '70', '20', '19')"
        normalized = f"concat({century}, {year}, '-', replace({month_day}, '/', '-'))"
        pattern = _SHORT_DATE_PATTERN
    else:
        raise ValueError(f"cannot cast text to {dtype!r}")
    return f"CASE WHEN {expr} RLIKE {pattern} THEN {normalized} END"


def raise_cast_error_sql(expr: str, dtype: str, label: str) -> str:
    """Fail the job with an error showing the invalid value, unless ``expr`` is null."""
    error_prefix = literal_sql(f"{label} does not fit {dtype}: ")
    return f"CASE WHEN {expr} IS NOT NULL THEN raise_error(concat({error_prefix}, {expr})) END"


def lenient_cast(column: str, dtype: str) -> Column:
    """Cast a string column to ``dtype``, returning null for invalid values."""
    return F.expr(lenient_cast_sql(name_sql(column), dtype))


def strict_cast(column: str, dtype: str) -> Column:
    """Cast a string column to ``dtype``, failing the job on an invalid value."""
    return F.coalesce(
        lenient_cast(column, dtype),
        F.expr(raise_cast_error_sql(name_sql(column), dtype, column)),
    )


def is_uncastable(column: str, dtype: str) -> Column:
    """Check whether a string value is non-null but cannot be cast to ``dtype``."""
    expr = name_sql(column)
    return F.expr(f"{expr} IS NOT NULL AND {lenient_cast_sql(expr, dtype)} IS NULL")
