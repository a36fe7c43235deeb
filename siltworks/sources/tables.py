"""Output tables: plain Parquet directories, overwritten by Spark and readable by any tool.

A table directory contains only current rows. Tables support one writer at a time, and concurrent
readers may see a partial update. Rerun the job to complete an interrupted write.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.operators.joins import join_on
from siltworks.operators.latest import latest_per_key
from siltworks.operators.merge import (
    find_changed_keys,
    diff_keys,
    replace_slices,
    split_by_key_count,
)
from siltworks.scratch import with_size_statistics, spool
from siltworks.sources.catalog import register_stored_table
from siltworks.sources.files import HadoopPath
from siltworks.sources.layouts import (
    BUCKET_COUNT_SEPARATOR,
    DEFAULT_PARTITION,
    PartitionLayout,
)

BUCKETS_CONFIG_KEY = "spark.siltworks.buckets"
DEFAULT_BUCKETS = 8
# At or above this ratio of incoming to existing rows, key lookups cost more than a bulk rewrite.
BULK_THRESHOLD_RATIO = 0.25

MergeFn = Callable[[DataFrame], DataFrame]


class Table:
    """An unpartitioned table stored at ``path``."""

    _COMPRESSION = "zstd"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._entry_prefix = "part-"
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._entries())

    def read(self) -> DataFrame:
        """Read the table. Materialize the result elsewhere if it is needed after the next write."""
        return self.spark.read.schema(self._columns()).parquet(self.path)

    def replace(self, df: DataFrame) -> Self:
        """Overwrite the table with ``df``, which must not read from this table."""
        self._refuse_foreign_files()
        df.write.parquet(self.path, mode="overwrite", compression=self._COMPRESSION)
        self._schema = df.schema
        return self

    def register(self, name: str) -> DataFrame:
        """Register the directory in the catalog as the external table ``name``."""
        return register_stored_table(self.spark, name, self.path, self._columns())

    def _entries(self) -> list[str]:
        names = HadoopPath(self.spark, self.path).names()
        return [name for name in names if not name.startswith(("_", "."))]

    def _refuse_foreign_files(self) -> None:
        if any(not name.startswith(self._entry_prefix) for name in self._entries()):
            raise FileExistsError(
                f"{self.path} holds files that are not part of this table"
            )

    def _columns(self) -> StructType:
        if self._schema is None:
            if not self.exists():
                raise FileNotFoundError(f"no table has been stored at {self.path}")
            self._schema = self.spark.read.parquet(
                f"{self.path}/{self._entries()[0]}"
            ).schema
        return self._schema


class PartitionedTable(Table):
    """A table with one directory per partition, such as ``mart/by_date=2024-03-01``.

    A merge reads the same partitions it overwrites, so the result is first written to a hidden
    staging directory. If the overwrite is interrupted, the next update starts by completing it
    from the staged data.
    """

    _FORMAT = "parquet"

    def __init__(self, spark: SparkSession, path: str, layout: PartitionLayout):
        super().__init__(spark, path)
        self.layout = layout
        self._entry_prefix = f"{layout.name}="

    def partitions(self) -> list[str]:
        return [name.removeprefix(self._entry_prefix) for name in self._entries()]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, at most one per bucket or day."""
        return self._distinct_partitions(self._placed(df))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions.

        The filter is true for every row. Spark combines it with a caller's ``column = value``
        predicate to prune the scan to a single partition.
        """
        partition_filter = F.col(self.layout.name) == self.layout.partition_of(
            self._buckets()
        )
        return self._scan(partitions).filter(partition_filter).drop(self.layout.name)

    def replace(self, df: DataFrame) -> Self:
        self._refuse_foreign_files()
        with_partition = df.withColumn(
            self.layout.name, self.layout.partition_of(self._new_buckets())
        )
        self._write(self._clustered(with_partition), "static")
        return self

    def register(self, name: str) -> DataFrame:
        schema = self._columns()
        partition_column = self.layout.name
        return register_stored_table(
            self.spark, name, self.path, schema, partition_column, self._FORMAT
        )

    def replace_partitions(self, df: DataFrame) -> Self:
        """Overwrite the partitions present in ``df``, staged so that all or none are replaced."""
        self.finish_stopped_write()
        self._stage_and_overwrite(self._clustered(self._placed(df)), ())
        return self

    def merge(
        self,
        incoming: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFn,
        *,
        partitions: Collection[str] | None = None,
        batch: int | None = None,
    ) -> Self:
        """Replace existing rows that match the ``incoming`` keys with ``merge_fn(matched_rows)``.

        Matches are looked up in ``partitions``, which defaults to the partitions of ``incoming``.
        Unmatched rows in them are copied without a shuffle if the key set is small, and other
        partitions are not rewritten. ``incoming`` is evaluated more than once, so pass a stored
        or materialized DataFrame.

        Pass a ``batch`` ID if ``merge_fn`` is not idempotent. The ID is stored with the merged
        rows, and batches that have already been applied are skipped.
        """
        self.finish_stopped_write()

        def merge_with_batch_id(existing: DataFrame) -> DataFrame:
            if batch is None:
                return merge_fn(existing)
            return merge_fn(existing.drop("batch")).withColumn(
                "batch", F.lit(batch).cast("long")
            )

        if not self.exists():
            return self.replace_partitions(merge_with_batch_id(incoming.limit(0)))
        target_partitions = (
            self.partitions_of(incoming) if partitions is None else partitions
        )
        if (
            batch is None
            or self.read(target_partitions).filter(F.col("batch") >= batch).count() == 0
        ):
            self._merge(
                with_size_statistics(incoming.select(*keys).distinct()),
                target_partitions,
                merge_with_batch_id,
            )
        return self

    def upsert(self, incoming: DataFrame, keys: Sequence[str]) -> Self:
        """Replace rows with matching keys and insert the rest. Keys must determine the partition.

        Only partitions whose data changes are rewritten.
        """
        self.finish_stopped_write()
        if not self.exists():
            return self.replace(incoming)
        existing = self._scan(self.partitions_of(incoming))
        partition_column = self.layout.name
        changed_keys = spool(
            find_changed_keys(
                existing, self._placed(incoming), [partition_column, *keys]
            )
        )
        updates = join_on(incoming, changed_keys, keys, "semi")
        self._merge(
            changed_keys.select(*keys),
            self._distinct_partitions(changed_keys),
            lambda _: updates,
        )
        return self

    def arrange_mergeable(
        self,
        df: DataFrame,
        key: str,
        within: Sequence[str] = (),
        tasks: int | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``split_mergeable``, but materialize the result clustered by table partition.

        ``key`` must determine the partition. A single shuffle co-locates rows by partition and
        key. Skewed partitions and null keys are spread across tasks, while rows sharing a non-null
        key stay together. The number of ``tasks`` defaults to the session's shuffle settings.
        """
        partition_column = self.layout.name
        salted = df.withColumn("_spread", F.when(F.col(key).isNull(), F.xxhash64("*")))
        key_count = F.count("*").over(
            Window.partitionBy(partition_column, key, "_spread", *within)
        )
        with_counts = self._in_ranges(salted, key, "_spread", tasks=tasks).withColumn(
            "_rows", key_count
        )
        return split_by_key_count(
            spool(with_counts.drop(partition_column, "_spread")), key
        )

    def upsert_arranged(self, incoming: DataFrame, keys: Sequence[str]) -> Self:
        """Like :meth:`upsert`, but avoid reshuffling rows from :meth:`arrange_mergeable`."""
        self.finish_stopped_write()
        with_partition = self._placed(incoming)
        partition_column = self.layout.name
        if not self.exists():
            self._write(with_partition, "static")
            return self
        target_partitions = self.partitions_of(incoming)
        if not self.is_bulk(incoming, target_partitions):
            return self.upsert(incoming, keys)
        key_diff = spool(
            diff_keys(
                self._scan(target_partitions), with_partition, [partition_column, *keys]
            )
        )
        if changed_partitions := self._distinct_partitions(
            key_diff.filter("is_incoming")
        ):
            unmatched_keys = with_size_statistics(
                key_diff.filter("NOT is_incoming").select(*keys)
            )
            retained = self._clustered(
                join_on(self._scan(changed_partitions), unmatched_keys, keys, "semi")
            )
            self._stage_and_overwrite(
                retained.unionByName(
                    with_partition.filter(
                        F.col(partition_column).isin(changed_partitions)
                    )
                ),
                (),
            )
        return self

    def keep_latest(
        self, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Merge and keep each key's latest row by ``order_by``. Keys must determine the partition."""
        self.finish_stopped_write()
        combined = incoming
        if self.exists():
            target_partitions = self.partitions_of(incoming)

            def merge_latest(existing: DataFrame) -> DataFrame:
                return latest_per_key(existing.unionByName(incoming), keys, order_by)

            if not target_partitions or not self.is_bulk(incoming, target_partitions):
                return self.merge(
                    incoming, keys, merge_latest, partitions=target_partitions
                )
            combined = self.read(target_partitions).unionByName(incoming)
        latest = latest_per_key(
            self._in_ranges(combined, *keys), [self.layout.name, *keys], order_by
        )
        self._stage_and_overwrite(self._in_order(latest), ())
        return self

    def is_bulk(self, incoming: DataFrame, partitions: Collection[str]) -> bool:
        """Return whether ``incoming`` meets the bulk threshold relative to ``partitions``."""
        return incoming.count() >= BULK_THRESHOLD_RATIO * self._scan(partitions).count()

    def finish_stopped_write(self) -> None:
        """Commit the pending staged write, if any, and clear the staging directory."""
        staging_dir = self._stage()
        if not (staging_dir / "_ready").exists():
            return
        manifest = json.loads((staging_dir / "_ready").read_text())
        staged = self.spark.read.schema(manifest["schema"]).parquet(staging_dir.path)
        self._write(staged, "dynamic", manifest["emptied"])
        (staging_dir / "_ready").publish_as(staging_dir / "_done")
        self._no_rows("value string").write.mode("overwrite").text(staging_dir.path)

    def _merge(
        self, keys_df: DataFrame, partitions: Collection[str], merge_fn: MergeFn
    ) -> None:
        if partitions:
            existing = self.read(partitions)
            updates = self._placed(
                merge_fn(join_on(existing, keys_df, keys_df.columns, "semi"))
            )
            merged = replace_slices(
                self._placed(existing), self._clustered(updates), keys_df
            )
            self._stage_and_overwrite(merged, partitions)

    def _stage_and_overwrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        staging_dir = self._stage()
        schema = df.schema.toNullable().toDDL()
        df.write.parquet(
            staging_dir.path, mode="overwrite", compression=Table._COMPRESSION
        )
        empty_partitions = set(partitions) & set(self.partitions())
        if empty_partitions:
            staged = self.spark.read.schema(schema).parquet(staging_dir.path)
            empty_partitions -= set(self._distinct_partitions(staged))
        staging_dir.publish_text(
            "_ready",
            json.dumps({"schema": schema, "emptied": sorted(empty_partitions)}),
        )
        self.finish_stopped_write()

    def _write(
        self, df: DataFrame, overwrite_mode: str, empty_partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the whole table (``static``) or only the partitions in ``df`` (``dynamic``).

        Dynamic overwrite skips partitions that receive no rows, so each of ``empty_partitions`` is
        overwritten with an empty file. An empty file also preserves the schema of an empty table.
        """
        partition_column = self.layout.name
        writer = self._writer(self._in_order(df))
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            partition_column
        ).save(self.path)
        self._schema = df.drop(partition_column).schema
        for partition in empty_partitions if self.exists() else [DEFAULT_PARTITION]:
            self._writer(self._no_rows(self._schema)).save(self._folder(partition))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self._FORMAT).option("compression", self._COMPRESSION)
        return writer.mode("overwrite")

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        schema = StructType(list(self._columns())).add(self.layout.name, "string")
        reader = (
            self.spark.read.format(self._FORMAT)
            .schema(schema)
            .option("basePath", self.path)
        )
        if partitions is None:
            return reader.load(self.path)
        partition_dirs = [
            self._folder(name) for name in self.partitions() if name in partitions
        ]
        return reader.load(partition_dirs) if partition_dirs else self._no_rows(schema)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.layout.name, self.layout.partition_of(self._buckets())
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column, splitting skewed partitions and coalescing small ones."""
        return df.hint("rebalance", self.layout.name)

    def _in_ranges(
        self, df: DataFrame, *keys: str, tasks: int | None = None
    ) -> DataFrame:
        num_partitions_arg = [tasks] if tasks else []
        return self._placed(df).repartitionByRange(
            *num_partitions_arg, self.layout.name, *keys
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.layout.name, *self.layout.order)

    def _distinct_partitions(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select(self.layout.name).distinct().collect()]

    def _buckets(self) -> int:
        """Return the bucket count encoded in the partition names. It is fixed until a rebuild."""
        counts = (
            name.partition(BUCKET_COUNT_SEPARATOR)[2] for name in self.partitions()
        )
        return int(next(filter(None, counts), self._new_buckets()))

    def _new_buckets(self) -> int:
        return int(self.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self._entry_prefix}{partition}"

    def _stage(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_staged/rows")

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)
