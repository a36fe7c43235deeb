"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from siltworks.session import session_settings
from siltworks.sources.files import HadoopPath

_SMALL_TABLE_THRESHOLD_BYTES = 10 * 1024 * 1024
_FILES_PER_CORE = 2
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="siltworks-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return Path(temp_dir.name).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that exists for the lifetime of the application."""
    return HadoopPath(spark, get_shared_folder(spark)).temporary_folder(label)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back.

    This has more startup overhead than :func:`materialize`, but enables column pruning and lets
    Spark plan joins from the actual size instead of an estimate whose error compounds in loops.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'spool')}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_size_statistics(df: DataFrame) -> DataFrame:
    """Return ``df`` with size statistics that are reliable for broadcast join planning.

    Spark overestimates aggregates of large tables, and shuffles the other side of a join before
    runtime statistics are available. Unless the estimate is already small, ``df`` is spooled.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df if estimated_bytes <= _SMALL_TABLE_THRESHOLD_BYTES else spool(df)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a result that is much smaller than the job's input before writing it.

    Shuffle partitions are sized for the input, so one file per partition would produce small files
    that cost more to create, commit and reopen than their rows cost to process.
    """
    return df.coalesce(
        _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class Workspace:
    """Scratch storage for a job whose intermediate results are about as large as its input.

    A step's shuffle files are no longer needed once it is materialized, so Spark is configured to
    delete them immediately instead of waiting for garbage collection.
    """

    folder: str

    def spool(self, df: DataFrame, *, for_ranges: bool = False) -> DataFrame:
        """Materialize ``df`` like :func:`spool`; the result is valid until the workspace closes.

        ``for_ranges`` writes small Parquet pages so that filters on a sorted column can skip
        non-matching pages. Such data is read many times, so it uses the faster Snappy codec.
        """
        spark = df.sparkSession
        path = f"{self.folder}/{uuid.uuid4().hex}"
        writer = df.write.options(**_SMALL_PAGE_OPTIONS) if for_ranges else df.write
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            writer.parquet(path, compression="snappy" if for_ranges else "zstd")
        return spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the job's final result outside the workspace so it survives cleanup."""
        return Workspace(create_scratch_folder(df.sparkSession, "result")).spool(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a new :class:`Workspace` on shared storage, and delete it on exit."""
    with HadoopPath(spark, get_shared_folder(spark)).working_folder("steps") as folder:
        yield Workspace(folder)
