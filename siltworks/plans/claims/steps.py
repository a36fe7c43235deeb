"""Intermediate steps of the claims pipeline, exposed as queries for tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.casts import SHORT_DATE, lenient_cast
from siltworks.functions.dates import date_parts
from siltworks.operators.checks import find_null_rows, find_duplicate_values
from siltworks.operators.latest import filter_max_per_key, max_per_key
from siltworks.operators.shred import select_fields, extract_json_fields, as_text_fields
from siltworks.plans.claims import models
from siltworks.plans.claims.fields import (
    CLAIM_COLUMNS,
    CLAIM_FIELDS,
    ITEM_KEY_COLUMNS,
    WHOLE_AMOUNT_TYPE,
)
from siltworks.plans.claims.models import ITEM_FIELDS, VERSION
from siltworks.plans.claims.queries import read_bronze_lines, read_current_items
from siltworks.scratch import spool


def _read_field_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    fields = as_text_fields(select_fields(CLAIM_FIELDS, columns))
    return extract_json_fields(
        read_bronze_lines(spark, data_dir), "json_payload", fields
    ).select("_path", *columns)


def _count_raw_values(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    raw_fields = _read_field_texts(spark, data_dir, *columns)
    unpivoted = raw_fields.unpivot([], list(columns), "column_name", "text")
    return unpivoted.groupBy("column_name", "text").agg(
        F.count("*").alias("line_count")
    )


def claim_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's 20 claim fields as raw strings, before casting."""
    return _read_field_texts(spark, data_dir, *CLAIM_COLUMNS)


def claim_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's 20 typed claim columns, before keys and version numbers are added."""
    parsed = extract_json_fields(
        read_bronze_lines(spark, data_dir), "json_payload", CLAIM_FIELDS
    )
    return parsed.select("_path", *CLAIM_COLUMNS)


def number_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw amount or unit count, cast to both an integer and an amount."""
    raw_values = _count_raw_values(
        spark, data_dir, "charge_amount", "allowed_amount", "units"
    )
    return raw_values.withColumns(
        {
            "as_integer": lenient_cast("text", "int"),
            "as_amount": lenient_cast("text", WHOLE_AMOUNT_TYPE),
        }
    )


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ``received_date`` string with its parsed date."""
    raw_values = _count_raw_values(spark, data_dir, "received_date").drop("column_name")
    return raw_values.withColumn("received_date", lenient_cast("text", SHORT_DATE))


def received_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current items per received date and add year, month and day columns."""
    items_by_date = read_current_items(spark, data_dir).groupBy("received_date")
    date_columns = dict(zip(("year", "month", "day"), date_parts("received_date")))
    return items_by_date.agg(F.count("*").alias("item_count")).withColumns(date_columns)


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot file with its line count and the load time parsed from its path."""
    lines_by_file = read_bronze_lines(spark, data_dir).groupBy("_path", "converted_at")
    return lines_by_file.agg(F.count("*").alias("line_count"))


def claim_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's ``item_key`` and ``primary_key`` with their source columns."""
    parsed = models.parse_claim_lines(read_bronze_lines(spark, data_dir), ITEM_FIELDS)
    primary_key = models.primary_key().alias("primary_key")
    return parsed.select(*ITEM_KEY_COLUMNS, "converted_at", "item_key", primary_key)


def item_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's version number with its source file and load time."""
    lines = read_bronze_lines(spark, data_dir)
    parsed = models.parse_claim_lines(lines, ITEM_FIELDS)
    versioned = models.assign_version_numbers(parsed, models.find_hot_items(lines))
    return versioned.select("item_key", VERSION, "_path", "converted_at")


def highest_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest version number for each item."""
    return max_per_key(item_version_numbers(spark, data_dir), ["item_key"], VERSION)


def current_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and load time of each item's latest version."""
    return filter_max_per_key(
        spool(item_version_numbers(spark, data_dir)), ["item_key"], VERSION
    )


def lines_without_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze lines that fail the not-null check on load time."""
    return find_null_rows(read_bronze_lines(spark, data_dir), "converted_at")


def repeated_code_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys that fail the code dimension's uniqueness check."""
    return find_duplicate_values(
        models.dim_codes(read_current_items(spark, data_dir)), "primary_key"
    )
