"""The claims tables: bronze lines, item versions, current items and the derived star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.dates import date_parts, load_time, format_timestamp_millis
from siltworks.functions.keys import surrogate_key
from siltworks.functions.text import parent_folder
from siltworks.operators.latest import latest_per_key
from siltworks.operators.ordered import SAMPLE_FRACTION, hot_keys, number_rows
from siltworks.operators.shred import Field, select_fields, extract_json_fields
from siltworks.plans.claims.fields import (
    CLAIM_COLUMNS,
    CLAIM_FIELDS,
    DESCRIPTION_COLUMN,
    DIAGNOSIS_COLUMNS,
    ITEM_KEY_COLUMNS,
    SERVICE_COLUMNS,
)

VERSION = "item_key_version"
VERSION_COLUMNS = (
    "primary_key",
    "item_key",
    VERSION,
    "_path",
    "converted_at",
    *CLAIM_COLUMNS,
)
ITEM_FIELDS = select_fields(CLAIM_FIELDS, ITEM_KEY_COLUMNS)


def build_bronze(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return snapshot lines with ``_path`` and ``converted_at``, the load time in that path."""
    with_load_name = snapshots.withColumn(
        "load_name", parent_folder(F.col("file_path"))
    )
    converted_at = load_time(F.col("load_name")).alias("converted_at")
    return with_load_name.select(
        F.col("file_path").alias("_path"), converted_at, "json_payload", *extra_columns
    )


def parse_claim_lines(
    lines: DataFrame, fields: Sequence[Field] = CLAIM_FIELDS
) -> DataFrame:
    """Add the claim columns and ``item_key`` to bronze lines. Unparseable values become null."""
    return extract_json_fields(lines, "json_payload", fields).withColumn(
        "item_key", item_key()
    )


def with_item_key(lines: DataFrame) -> DataFrame:
    """Add only ``item_key``, so callers can defer full parsing until after filtering."""
    return parse_claim_lines(lines, ITEM_FIELDS).drop(*ITEM_KEY_COLUMNS)


def item_key() -> Column:
    """Return the surrogate key of a claim item. All malformed lines share the same key."""
    return surrogate_key(*map(F.col, ITEM_KEY_COLUMNS))


def primary_key() -> Column:
    """Return the surrogate key of a claim item within a single load."""
    return surrogate_key(
        *map(F.col, ITEM_KEY_COLUMNS), format_timestamp_millis(F.col("converted_at"))
    )


def version_order() -> list[Column | str]:
    """Return the version sort keys: load time (ascending, nulls last), file path, then payload."""
    return [F.col("converted_at").isNull(), "converted_at", "_path", "json_payload"]


def assign_version_numbers(
    parsed_lines: DataFrame, hot_items: Sequence[int] | None = None
) -> DataFrame:
    """Add ``primary_key`` and a per-item version number, starting at 1, to parsed lines."""
    versioned_lines = number_rows(
        parsed_lines, ["item_key"], version_order(), VERSION, hot=hot_items
    )
    return versioned_lines.withColumn("primary_key", primary_key())


def find_hot_items(lines: DataFrame) -> list[int]:
    """Detect skewed item keys with too many lines for one task. Only a sample is parsed."""
    return hot_keys(with_item_key(lines.sample(SAMPLE_FRACTION, seed=0)), ["item_key"])


def versions(lines: DataFrame, fields: Sequence[Field] = CLAIM_FIELDS) -> DataFrame:
    """Return one parsed row per bronze line. Versions increment on each load, even if unchanged."""
    return assign_version_numbers(
        parse_claim_lines(lines, fields), find_hot_items(lines)
    ).select(*VERSION_COLUMNS)


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return each item's latest bronze line, with its ``item_key`` and version number."""
    return latest_per_key(
        with_item_key(lines), ["item_key"], version_order(), **{VERSION: F.count("*")}
    )


def parse_versions(
    versioned_lines: DataFrame,
    *extra_columns: str,
    fields: Sequence[Field] = CLAIM_FIELDS,
) -> DataFrame:
    """Parse lines that already have an item key and version number into version rows."""
    parsed_lines = extract_json_fields(
        versioned_lines, "json_payload", fields
    ).withColumn("primary_key", primary_key())
    return parsed_lines.select(
        *(name for name in VERSION_COLUMNS if name in parsed_lines.columns),
        *extra_columns,
    )


def current(lines: DataFrame, fields: Sequence[Field] = CLAIM_FIELDS) -> DataFrame:
    """Return each item's latest version directly from bronze, without numbering every line."""
    return parse_versions(get_latest_lines(lines), fields=fields)


def get_current_versions(item_versions: DataFrame) -> DataFrame:
    """Return each item's latest version from rows that already have version numbers."""
    return latest_per_key(item_versions, ["item_key"], [VERSION])


def fact_items(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the fact table of current item amounts and codes, with the year and month received."""
    year, month, _ = date_parts("received_date")
    return items.select(
        "item_key",
        "claimant_id",
        "claim_item_id",
        "received_date",
        year.alias("received_year"),
        month.alias("received_month"),
        "charge_amount",
        "allowed_amount",
        *DIAGNOSIS_COLUMNS,
        "claim_code",
        "units",
        "oi_in_network",
        *extra_columns,
    )


def dim_codes(items: DataFrame) -> DataFrame:
    """Build the service code dimension from the current items.

    A service with multiple descriptions produces duplicate ``primary_key`` values.
    """
    code, *modifiers = SERVICE_COLUMNS
    services = items.select(code, DESCRIPTION_COLUMN, *modifiers).distinct()
    return services.select(
        surrogate_key(*map(F.col, SERVICE_COLUMNS)).alias("primary_key"), "*"
    )


def dim_providers(items: DataFrame) -> DataFrame:
    """Return the provider and service address of each current item."""
    return items.select(
        "item_key", "service_provider", "service_address_3", "service_address_2"
    )
