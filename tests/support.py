"""Test helpers for building DataFrames, comparing results and injecting job failures."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.sources.files import HadoopPath
from siltworks.sources.raw import SCHEMAS, table_path


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def before_each_write(callback: Callable[[DataFrame, str], None]) -> Iterator[None]:
    """Call ``callback(df, path)`` before each write and checkpoint. Checkpoints pass an empty path."""
    df_class = type(SparkSession.active().range(0))
    original_checkpoint = df_class.checkpoint

    def wrap_write(write: Callable) -> Callable:
        def patched_write(writer: DataFrameWriter, path: str, **options) -> None:
            callback(writer._df, path)
            write(writer, path, **options)

        return patched_write

    def patched_checkpoint(df: DataFrame) -> DataFrame:
        callback(df, "")
        return original_checkpoint(df)

    patches = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("save", "parquet")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        with mock.patch.object(df_class, "checkpoint", patched_checkpoint):
            yield


@contextmanager
def stopped_before_publishing(path_part: str) -> Iterator[None]:
    """Inject a failure just before a matching path is modified, and assert that the job raises it.

    Staging writes still succeed unless ``path_part`` itself contains ``_staged``.
    """
    original_publish = HadoopPath.publish_as

    def fail_if_matches(path: str) -> None:
        if path_part in path and ("_staged" in path) == ("_staged" in path_part):
            raise InterruptedError("stopped by the test")

    def patched_publish(source: HadoopPath, target: HadoopPath) -> None:
        fail_if_matches(target.path)
        original_publish(source, target)

    with mock.patch.object(HadoopPath, "publish_as", patched_publish):
        with before_each_write(lambda _, path: fail_if_matches(f"{path}/")):
            with pytest.raises(Exception, match="stopped by the test"):
                yield


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the non-empty part files under ``directory``."""
    return {file for file in Path(directory).rglob("part-*") if file.stat().st_size}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floats last so rounding error cannot reorder rows."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    if columns:
        table = table.select(columns)
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (0,) if value is None else (1, value)
            for value in row
            if type(value) is not float
        ]
        return (
            [value is not None for value in row],
            non_floats,
            [v for v in row if type(v) is float],
        )

    return sorted(rows, key=sort_key)


def _values_equal(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_types(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}; "
            f"extra: {list(extra)[:2]}; missing: {list(missing)[:2]}"
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
