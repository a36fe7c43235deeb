"""Hash keys. All are lower-case hex MD5 digests of UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Represents null in a surrogate key. Existing stored keys depend on this value.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Hash the columns joined by ``-``. Never null: null inputs are replaced by a placeholder."""
    placeholder = F.lit(NULL_PLACEHOLDER)
    string_cols = [F.coalesce(column.cast("string"), placeholder) for column in columns]
    return F.md5(F.concat_ws("-", *string_cols))


def concat_key(*columns: Column | str) -> Column:
    """Hash string columns concatenated without a separator; null if any input is null."""
    return F.md5(F.concat(*columns))


def hash_identifier(identifier: Column | str) -> Column:
    """Hash a user id to pseudonymize it in landing zone files."""
    return F.md5(identifier)
