"""Data quality checks. Each returns its violations; an empty result means the check passes."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from siltworks.functions.sql_text import literal_sql, name_sql
from siltworks.operators.joins import union_all
from siltworks.operators.reconcile import Side, compare_sums

log = logging.getLogger(__name__)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their ``row_count``."""
    counts = (
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def find_mistyped_columns(
    df: DataFrame, columns: Sequence[str], expected_type: type[DataType] = NumericType
) -> list[str]:
    """Return the ``columns`` whose schema type is not an instance of ``expected_type``."""
    return [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, expected_type)
    ]


def find_sum_mismatch(left: Side, right: Side, mode: str = "joined") -> DataFrame:
    """Return the ``compare_sums`` row for ``mode``, including ``diff``, if the sums differ."""
    return compare_sums(left, right).filter((F.col("mode") == mode) & ~F.col("passed"))


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for the ``rows`` of the table named ``model``.

    ``custom`` maps a ``(column, test name)`` to that test's violations.
    """

    model: str
    rows: DataFrame
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    numeric: Sequence[str] = ()
    custom: Mapping[tuple[str, str], DataFrame] = field(default_factory=dict)

    def assertions(self) -> list[tuple[str, str]]:
        """Return every ``(column, test name)`` pair to check."""
        return [
            *((column, "not_null") for column in self.not_null),
            *((column, "unique") for column in self.unique),
            *((column, "numeric_type") for column in self.numeric),
            *self.custom,
        ]

    def violations(self, column: str, test: str) -> DataFrame:
        """Return the violations of one assertion. Every value of a mistyped column is included."""
        if test == "not_null":
            return find_null_rows(self.rows, column)
        if test == "unique":
            return find_duplicate_values(self.rows, column)
        if test == "numeric_type":
            is_mistyped = bool(find_mistyped_columns(self.rows, [column]))
            return self.rows.select(column).filter(F.lit(is_mistyped))
        return self.custom[column, test]


def register_violation_views(suite: Sequence[Expectations]) -> None:
    """Register each assertion's violations as the temp view ``<model>__<column>__<test>``."""
    for table in suite:
        for column, test in table.assertions():
            view_name = f"{table.model}__{column}__{test}"
            table.violations(column, test).createOrReplaceTempView(view_name)


def find_duplicate_keys(suite: Sequence[Expectations]) -> DataFrame:
    """Return ``model``, ``column_name``, ``key_value`` and ``row_count`` per duplicate key."""
    return _value_counts(suite, ["unique"]).filter("row_count > 1").drop("test")


def run_checks(suite: Sequence[Expectations]) -> DataFrame:
    """Return ``model``, ``column_name``, ``test``, ``failures`` and ``passed`` per assertion.

    Each table is scanned once for all its null and uniqueness checks. Every assertion is
    evaluated, even if others fail.
    """
    failure_dfs = [_list_declared_checks(suite)]
    if any(table.not_null or table.unique for table in suite):
        failures = F.expr(
            "if(test = 'unique', bigint(row_count > 1), row_count)"
        ).alias("failures")
        counts = _value_counts(suite, ["not_null", "unique"])
        failure_dfs.append(counts.select("model", "column_name", "test", failures))
    for table in suite:
        for (column, test), violations in table.custom.items():
            failure_dfs.append(
                violations.selectExpr(*_labels(table, column, test), "1L AS failures")
            )
    return (
        union_all(failure_dfs)
        .groupBy("model", "column_name", "test")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def log_failures(results: DataFrame) -> None:
    """Log a warning for each failed assertion in the results of :func:`run_checks`."""
    for row in results.filter("NOT passed").collect():
        log.warning(
            "%s.%s fails %s %d times",
            row.model,
            row.column_name,
            row.test,
            row.failures,
        )


def _labels(table: Expectations, column: str, test: str) -> list[str]:
    labels = {"model": table.model, "column_name": column, "test": test}
    return [f"{literal_sql(value)} AS {name}" for name, value in labels.items()]


def _check_struct_sql(
    table: Expectations, column: str, test: str, value_sql: str
) -> str:
    return f"struct({', '.join(_labels(table, column, test))}, {value_sql})"


def _list_declared_checks(suite: Sequence[Expectations]) -> DataFrame:
    """Return one row per assertion, counting only failures detectable from the schema."""
    structs = []
    for table in suite:
        mistyped_columns = find_mistyped_columns(table.rows, table.numeric)
        for column, test in table.assertions():
            failures = int(test == "numeric_type" and column in mistyped_columns)
            structs.append(
                _check_struct_sql(table, column, test, f"{failures}L AS failures")
            )
    return suite[0].rows.sparkSession.sql(f"SELECT inline(array({', '.join(structs)}))")


def _value_counts(suite: Sequence[Expectations], tests: Sequence[str]) -> DataFrame:
    """Count rows per non-null value for ``unique`` checks and null rows for ``not_null`` checks."""
    unpivoted_dfs = []
    for table in suite:
        structs = [
            _check_struct_sql(
                table, column, test, f"string({name_sql(column)}) AS key_value"
            )
            for column, test in table.assertions()
            if test in tests
        ]
        if structs:
            unpivoted_dfs.append(
                table.rows.selectExpr(f"inline(array({', '.join(structs)}))")
            )
    return (
        union_all(unpivoted_dfs)
        .filter("(test = 'not_null') = (key_value IS NULL)")
        .groupBy("model", "column_name", "test", "key_value")
        .agg(F.count("*").alias("row_count"))
    )
