"""Change history of claim items across loads. Every function takes bronze lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.amounts import sum_or_zero, sums
from siltworks.functions.dates import timestamp_ntz_lit
from siltworks.operators.history import changed_fields, build_validity_intervals
from siltworks.operators.latest import latest_per_key
from siltworks.operators.ordered import number_rows
from siltworks.operators.shred import extract_json_fields
from siltworks.plans.claims import models
from siltworks.plans.claims.fields import CLAIM_COLUMNS, CLAIM_FIELDS, ITEM_KEY_COLUMNS
from siltworks.plans.claims.models import VERSION
from siltworks.scratch import spool


def change_log(lines: DataFrame) -> DataFrame:
    """Return a row per claim column whose parsed value differs from the item's previous version."""
    states = models.parse_claim_lines(lines).withColumn(
        "state", F.struct(*CLAIM_COLUMNS)
    )
    versioned_states = number_rows(
        states.drop(*CLAIM_COLUMNS),
        ["item_key"],
        models.version_order(),
        VERSION,
        previous=["state"],
        hot=models.find_hot_items(lines),
    )
    field_changes = changed_fields(
        "previous_state", "state", CLAIM_COLUMNS, "column_name"
    )
    changed_versions = versioned_states.filter("state <> previous_state")
    return changed_versions.select("item_key", VERSION, "converted_at", field_changes)


def get_item_states_by_load(lines: DataFrame) -> DataFrame:
    """Return the claim columns of each item's latest version within each timestamped load."""
    timestamped_lines = models.with_item_key(lines.filter("converted_at IS NOT NULL"))
    latest_lines = latest_per_key(
        timestamped_lines, ["item_key", "converted_at"], ["_path", "json_payload"]
    )
    return extract_json_fields(latest_lines, "json_payload", CLAIM_FIELDS).drop(
        "_path", "json_payload"
    )


def validity_intervals(lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals per item. Absence from a load does not close an interval."""
    return build_validity_intervals(
        get_item_states_by_load(lines),
        ["item_key"],
        "converted_at",
        CLAIM_COLUMNS,
        "load_count",
    )


def get_items_as_of(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Return each item's latest version among lines with ``landed_at`` at or before ``as_of``.

    ``changed_since`` flags items whose current claim columns differ from that version. The as-of
    and current lines of an item are selected in a single pass.
    """
    has_landed = F.col("landed_at") <= timestamp_ntz_lit(as_of)
    current_and_as_of = latest_per_key(
        models.with_item_key(lines),
        ["item_key"],
        models.version_order(),
        then=F.max(F.when(has_landed, F.struct(*models.version_order()))),
        **{VERSION: F.count_if(has_landed)},
    )
    current_items = extract_json_fields(
        current_and_as_of.filter(F.col(VERSION) > 0), "json_payload", CLAIM_FIELDS
    )
    as_of_lines = current_items.select(
        "item_key", VERSION, "then.*", F.struct(*CLAIM_COLUMNS).alias("now")
    )
    return (
        models.parse_versions(as_of_lines, "now")
        .withColumn("changed_since", F.struct(*CLAIM_COLUMNS) != F.col("now"))
        .drop("now")
    )


def diff_loads(lines: DataFrame) -> DataFrame:
    """Count each load's added, removed, changed and unchanged items against the previous load."""
    item_window = Window.partitionBy("item_key").orderBy("converted_at")
    state = F.struct(*CLAIM_COLUMNS)
    transitions = get_item_states_by_load(lines).select(
        "converted_at",
        "charge_amount",
        F.lag("converted_at").over(item_window).alias("last_seen"),
        (state != F.lag(state).over(item_window)).alias("differs"),
    )
    cohorts = transitions.groupBy("converted_at", "last_seen").agg(
        F.count("*").alias("items"),
        F.count_if("differs").alias("differing"),
        sum_or_zero("charge_amount").alias("charged"),
    )
    # Only the cohort with the latest last_seen can have been in the previous load.
    load_totals = cohorts.groupBy("converted_at").agg(
        *sums("items", "charged"),
        F.max(F.struct("last_seen", "items", "differing")).alias("recent"),
    )

    # This unpartitioned window only processes one row per load.
    load_window = Window.orderBy("converted_at")
    previous_load = F.lag("converted_at").over(load_window)
    is_carried_over = F.col("recent.last_seen") == previous_load
    retained_count = F.when(is_carried_over, F.col("recent.items")).otherwise(0)
    changed_count = F.when(is_carried_over, F.col("recent.differing")).otherwise(0)
    return load_totals.select(
        "converted_at",
        previous_load.alias("previous_load"),
        (F.col("items") - retained_count).alias("added"),
        (F.lag("items", default=0).over(load_window) - retained_count).alias("removed"),
        changed_count.alias("changed"),
        (retained_count - changed_count).alias("unchanged"),
        (F.col("charged") - F.lag("charged", default=0).over(load_window)).alias(
            "charge_delta"
        ),
    )


def find_removed_items(lines: DataFrame) -> DataFrame:
    """Return the last known state of items present in an earlier load but not in the latest."""
    timestamped_lines = lines.filter("converted_at IS NOT NULL")
    newest_first = Window.orderBy(F.desc("converted_at"))
    older_loads = spool(
        timestamped_lines.select("converted_at")
        .distinct()
        .withColumn("missing_since", F.lag("converted_at").over(newest_first))
        .withColumn("loads_missed", F.count("*").over(newest_first) - 1)
        .filter("loads_missed > 0")
    )
    removed_lines = models.get_latest_lines(timestamped_lines).join(
        older_loads, "converted_at"
    )
    return extract_json_fields(removed_lines, "json_payload", CLAIM_FIELDS).select(
        "item_key",
        *ITEM_KEY_COLUMNS,
        "charge_amount",
        "allowed_amount",
        F.col("converted_at").alias("last_seen"),
        "missing_since",
        "loads_missed",
    )
