"""Read landing files as a stream and process all available input in micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from siltworks.sources.raw import SCHEMAS

FILES_PER_BATCH = 1000


def stream_raw(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` using the declared schema of a raw ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter, root: str) -> None:
    """Process all available input, then stop. The next call resumes from the checkpoint.

    The checkpoint is stored under ``root``, next to the job's tables. No job sets a watermark,
    because late files are corrections and must not be dropped.
    """
    checkpointed_writer = writer.option("checkpointLocation", f"{root}/progress")
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


class StreamJob(ABC):
    """Base class for jobs that merge each micro-batch of a stream into tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream. New or updated result rows are passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, as an interrupted batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def run(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run."""
        writer = self.prepare(stream).writeStream.outputMode("update")
        run_available_now(writer.foreachBatch(self.apply), self.root)
