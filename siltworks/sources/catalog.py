"""Register views and external tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.functions.sql_text import literal_sql, name_sql
from siltworks.sources.files import HadoopPath


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view, without materializing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_text_table(
    spark: SparkSession, name: str, root: str, column: str
) -> DataFrame:
    """Create or replace a text table over all files under ``root`` and return it."""
    definition = (
        f"({name_sql(column)} STRING) USING text OPTIONS (recursiveFileLookup 'true')"
    )
    _recreate_external_table(spark, name, definition, root)
    return spark.table(name)


def register_stored_table(
    spark: SparkSession,
    name: str,
    root: str,
    schema: StructType,
    partition_column: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Create or replace the external table ``name`` at ``root`` and return it."""
    definition = f"({schema.toNullable().toDDL()}) USING {file_format}"
    if partition_column is None:
        _recreate_external_table(spark, name, definition, root)
    else:
        partition_clause = f"PARTITIONED BY ({name_sql(partition_column)} STRING)"
        _recreate_external_table(spark, name, f"{definition} {partition_clause}", root)
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _recreate_external_table(
    spark: SparkSession, name: str, definition: str, root: str
) -> None:
    """Drop and recreate an external table. Reject managed tables, which lose data when dropped."""
    # The catalog resolves relative paths against the warehouse and reads missing paths as empty.
    location = HadoopPath(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"no files for table {name} at {root}")
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    path_sql = literal_sql(location.absolute())
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) {definition} LOCATION {path_sql}",
        {"name": name},
    )


def source_file_path() -> Column:
    """Return the decoded path of each row's source file. Spark reports it as an encoded URI."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
