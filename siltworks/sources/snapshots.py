"""The snapshot log: one JSON Lines directory per load, named after the load time.

Each snapshot is stored at ``<root>/<load time>/<name>.json``. This is either a single file or, as
written here, a directory of part files treated as one logical file. Many file systems disallow
colons, so they are encoded as ``%3A`` on write; both forms are accepted on read.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.json_text import row_as_json
from siltworks.sources.catalog import register_text_table, source_file_path
from siltworks.sources.files import HadoopPath

_ENCODED_COLON = "%3A"


def snapshot_folder(root: str, load_time: datetime) -> str:
    """Return the snapshot directory for ``load_time``."""
    return f"{root}/{load_time.isoformat(' ').replace(':', _ENCODED_COLON)}"


def has_snapshot(spark: SparkSession, root: str, load_time: datetime) -> bool:
    """Return whether the snapshot for ``load_time`` has been published."""
    return HadoopPath(spark, snapshot_folder(root, load_time)).exists()


def write_snapshot(df: DataFrame, root: str, load_time: datetime, name: str) -> None:
    """Append ``df`` to the log as a new snapshot, one JSON object per line.

    Data is written to a hidden staging directory and renamed on completion, so readers never see
    a partial write. An existing snapshot is never overwritten.
    """
    spark = df.sparkSession
    staging_dir = HadoopPath(spark, root) / f"_draft-{uuid.uuid4().hex}"
    df.select(row_as_json("*")).write.text(f"{staging_dir.path}/{name}.json")
    staging_dir.publish_as(HadoopPath(spark, snapshot_folder(root, load_time)))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read every line under ``root`` as ``file_path`` and an unparsed ``json_payload``."""
    reader = spark.read.schema("json_payload string")
    return _with_file_path(reader.text(root, recursiveFileLookup=True))


def stream_snapshots(spark: SparkSession, root: str, files_per_batch: int) -> DataFrame:
    """Like :func:`read_snapshots`, but as a stream that ingests each new file once."""
    reader = spark.readStream.schema("json_payload string")
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_path(reader.text(root, recursiveFileLookup=True))


def register_snapshots(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Create or replace ``table`` over the log and read it like :func:`read_snapshots`."""
    return _with_file_path(register_text_table(spark, table, root, "json_payload"))


def _with_file_path(lines: DataFrame) -> DataFrame:
    path = F.replace(source_file_path(), F.lit(_ENCODED_COLON), F.lit(":"))
    logical_path = F.regexp_replace(path, r"\.json/part-[^/]*\z", ".json")
    return lines.select(logical_path.alias("file_path"), "json_payload")
