"""Read and write TSV with no header, quoting or escaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.text import empty_to_null, null_to_empty

_SEPARATORS = "\t\r\n"


def as_value(column: str) -> Column:
    """Sanitize a string column for TSV: nulls become empty strings and separators become spaces."""
    value = null_to_empty(column)
    for separator in _SEPARATORS:
        value = F.replace(value, F.lit(separator), F.lit(" "))
    return value


def to_tsv_line(columns: Sequence[str]) -> Column:
    """Serialize the string columns as one TSV line."""
    return F.concat_ws("\t", *map(as_value, columns)).alias("value")


def parse_tsv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split ``value`` into ``columns``. Missing fields are null; extras stay in the last column."""
    fields = [F.get("_values", index).alias(name) for index, name in enumerate(columns)]
    split_lines = lines.withColumn(
        "_values", F.split("value", "\t", len(columns))
    ).drop("value")
    return split_lines.select("*", *fields).drop("_values")


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as TSV to the directory ``path``, which must not exist."""
    df.select(to_tsv_line(df.columns)).write.text(path)


def read_tsv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the TSV files under ``path`` as string ``columns``, converting empty values to null."""
    parsed = parse_tsv_lines(spark.read.text(path, recursiveFileLookup=True), columns)
    return parsed.select(*(empty_to_null(name).alias(name) for name in columns))
