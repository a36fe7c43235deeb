"""Envelope records stored as six-column TSV lines, partitioned by day::

dims/campaigns/by_day=2024-03-31/part-....txt
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.plans.landing.platforms import Entity
from siltworks.plans.landing.records import owner_columns
from siltworks.sources.layouts import by_day
from siltworks.sources.tables import PartitionedTable


class LandedLines(PartitionedTable):
    """Text table of an entity's lines (``value``), with their ``day`` and ``owner`` key prefix."""

    _FORMAT, _COMPRESSION = "text", "none"

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        super().__init__(spark, f"{root}/{entity.folder}", by_day("day", "owner"))
        self.entity = entity

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        day = F.col(self.layout.name).try_cast("date")
        owner = F.substring_index("value", "\t", len(owner_columns(self.entity)))
        return self._scan(partitions).select(
            day.alias("day"), owner.alias("owner"), "value"
        )

    def _columns(self) -> StructType:
        return StructType().add("value", "string")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df.drop("day", "owner"))


def line_digest() -> Column:
    """Return a hash that identifies a line within its owner and day."""
    return F.xxhash64("value").alias("digest")
