"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.llm.ragged import lengths_to_offsets, run_offsets
from siltworks.session import add_package_to_worker_path

# Columnar output: maps each column name to a list or array of values.
Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields column mappings instead of record batches."""
    add_package_to_worker_path(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return rows.mapInArrow(apply, spark_schema)


def slice_text_batches(batches: Batches, slice_bytes: int) -> Batches:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // slice_bytes)):
            yield batch[start:end]


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch rows sorted by integer ``keys`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()[0]
        if last_group_start := run_offsets(*(rows[key].to_numpy() for key in keys))[-2]:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    slice_bytes: int = 256 * 1024,
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``added_schema`` columns from ``func``."""
    passthrough_schema = rows.drop("text").schema

    def apply(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield {name: batch[name] for name in passthrough_schema.names} | func(
                batch["text"]
            )

    return map_partitions(
        rows, apply, f"{passthrough_schema.toNullable().toDDL()}, {added_schema}"
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns | None],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group by non-null integer ``keys`` and apply ``func`` to each group, sorted by ``order_by``.

    The caller must bound the group size. Unlike ``applyInArrow``, this puts many groups in one
    Arrow batch, which reduces overhead when there are millions of two-row groups.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_cols = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_cols).tolist()):
                yield tuple(column[start] for column in key_cols), batch.slice(
                    start, end - start
                )

    def apply(batches: Batches) -> Iterator[Columns]:
        for _, slices in groupby(split_by_key(batches), itemgetter(0)):
            if columns := func(pa.Table.from_batches([batch for _, batch in slices])):
                yield columns

    partitioned_df = rows.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_partitions(partitioned_df, apply, schema)
