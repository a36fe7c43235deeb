"""Query entry points that run the claims jobs on a directory of raw tables.

Each takes a Spark session and that directory. Output tables are written to a new warehouse in the
session's shared scratch space; call the underlying jobs directly to choose the location.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.checks import register_violation_views, run_checks
from siltworks.operators.shred import select_fields
from siltworks.plans.claims import (
    estimates,
    history,
    learning,
    models,
    quality,
    reports,
)
from siltworks.plans.claims.fields import (
    ADDRESS_COLUMNS,
    AMOUNT_COLUMNS,
    CLAIM_FIELDS,
    DESCRIPTION_COLUMN,
    DIAGNOSIS_COLUMNS,
    ITEM_KEY_COLUMNS,
    SERVICE_COLUMNS,
)
from siltworks.plans.claims.incremental import ClaimsHistory, with_merge_action
from siltworks.plans.claims.warehouse import BRONZE_VIEW, ClaimsWarehouse
from siltworks.scratch import create_scratch_folder, spool
from siltworks.sources.catalog import publish_view
from siltworks.sources.raw import landed_before, read_raw

DEFAULT_AS_OF_TIME = datetime(2024, 3, 30, 12)
FIRST_MERGE_CUTOFF = datetime(2024, 3, 31)


def create_scratch_warehouse(spark: SparkSession) -> ClaimsWarehouse:
    """Create an empty temporary warehouse scoped to the Spark application."""
    return ClaimsWarehouse(spark, create_scratch_folder(spark, "claims"))


def read_bronze_lines(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the snapshot table in ``data_dir`` as bronze lines."""
    return models.build_bronze(
        read_raw(spark, data_dir, "claim_snapshots"), *extra_columns
    )


def read_current_items(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the current items from the snapshot table in ``data_dir`` without writing a table.

    If ``columns`` are given, only those and the item key columns are parsed.
    """
    fields = (
        select_fields(CLAIM_FIELDS, [*ITEM_KEY_COLUMNS, *columns])
        if columns
        else CLAIM_FIELDS
    )
    return models.current(read_bronze_lines(spark, data_dir), fields)


def claims_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of every snapshot line with its source file and load time."""
    return publish_view(
        models.build_bronze(read_raw(spark, data_dir, "claim_snapshots")), BRONZE_VIEW
    )


def claims_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table: one typed, keyed and numbered item version per line."""
    versions = models.versions(read_bronze_lines(spark, data_dir))
    return create_scratch_warehouse(spark).versions.replace(versions).read()


def claims_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest version of each claim item."""
    return (
        create_scratch_warehouse(spark)
        .current.replace(read_current_items(spark, data_dir))
        .read()
    )


def claims_fact_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of current items."""
    facts = models.fact_items(read_current_items(spark, data_dir))
    return create_scratch_warehouse(spark).fact_items.replace(facts).read()


def claims_dim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dimension of codes, modifiers and descriptions in current use."""
    codes = models.dim_codes(
        read_current_items(spark, data_dir, *SERVICE_COLUMNS, DESCRIPTION_COLUMN)
    )
    return create_scratch_warehouse(spark).dim_codes.replace(codes).read()


def claims_dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dimension holding each current item's provider and address."""
    providers = models.dim_providers(
        read_current_items(spark, data_dir, *ADDRESS_COLUMNS)
    )
    return create_scratch_warehouse(spark).dim_providers.replace(providers).read()


def claims_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the claims data quality checks and register each check's violations as a view."""
    suite = quality.build_expectations_from_lines(read_bronze_lines(spark, data_dir))
    register_violation_views(suite)
    return run_checks(suite)


def claims_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_MERGE_CUTOFF
) -> DataFrame:
    """Load files landed before ``cutoff``, merge the rest, and return each item's merge action."""
    snapshots = read_raw(spark, data_dir, "claim_snapshots")
    target = ClaimsHistory(spark, create_scratch_folder(spark, "claims-history"))
    target.merge(snapshots.filter(landed_before(cutoff)))
    previous_versions = spool(target.current.read().select("item_key", models.VERSION))
    target.merge(snapshots.filter(~landed_before(cutoff)))
    return with_merge_action(target.current.read(), previous_versions)


def claims_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level changes between consecutive versions of each item."""
    return history.change_log(read_bronze_lines(spark, data_dir))


def claims_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each item's history compacted into validity intervals (SCD Type 2)."""
    intervals = history.validity_intervals(read_bronze_lines(spark, data_dir))
    return create_scratch_warehouse(spark).validity_intervals.replace(intervals).read()


def claims_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time view of the items as they were known at ``as_of``."""
    return history.get_items_as_of(
        read_bronze_lines(spark, data_dir, "landed_at"), as_of
    )


def claims_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load with the previous load."""
    return history.diff_loads(read_bronze_lines(spark, data_dir))


def claims_removed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that are still treated as current but are missing from the latest load."""
    return history.find_removed_items(read_bronze_lines(spark, data_dir))


def claims_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected JSON keys per load."""
    return quality.detect_schema_drift(read_bronze_lines(spark, data_dir))


def claims_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values nulled by lenient casts per load and column, and write them to a table."""
    return quality.audit_cast_failures(
        read_bronze_lines(spark, data_dir), create_scratch_warehouse(spark).lost_values
    )


def claims_provider_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges, allowed amounts and savings per provider and month."""
    items = read_current_items(
        spark, data_dir, "received_date", "oi_in_network", *AMOUNT_COLUMNS
    )
    return reports.provider_monthly(items)


def claims_code_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles per code and modifier combination."""
    items = read_current_items(
        spark, data_dir, *SERVICE_COLUMNS, DESCRIPTION_COLUMN, "charge_amount", "units"
    )
    return reports.code_prices(items)


def claims_charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items billed at more than three times the median unit charge for their code."""
    items = read_current_items(spark, data_dir, "claim_code", "charge_amount", "units")
    return reports.find_charge_outliers(items)


def claims_duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that duplicate a billed service within seven days."""
    items = read_current_items(
        spark, data_dir, *SERVICE_COLUMNS, "received_date", "charge_amount"
    )
    return reports.find_duplicate_billing(items)


def claims_diagnosis_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item counts, claimant counts and allowed spend per diagnosis."""
    return reports.diagnosis_spend(
        read_current_items(spark, data_dir, *DIAGNOSIS_COLUMNS, "allowed_amount")
    )


def claims_top_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's top five claimants by allowed spend."""
    return reports.top_claimants(read_current_items(spark, data_dir, "allowed_amount"))


def claims_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claimant's episodes of care and their cost."""
    return reports.build_care_episodes(
        read_current_items(spark, data_dir, "received_date", *AMOUNT_COLUMNS)
    )


def claims_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers that are connected by shared service addresses."""
    return reports.provider_groups(
        models.dim_providers(read_current_items(spark, data_dir, *ADDRESS_COLUMNS))
    )


def claims_claimants_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claimants at three aggregation levels by merging stored sketches."""
    sketches = estimates.claimant_sketches(read_current_items(spark, data_dir))
    sketch_table = create_scratch_warehouse(spark).claimant_sketches.replace(sketches)
    return estimates.estimate_claimant_counts(sketch_table.read())


def claims_charge_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge quantiles per load and code to detect price shifts."""
    return estimates.estimate_charge_quantiles(read_bronze_lines(spark, data_dir))


def claims_field_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for each claim column per load."""
    return estimates.profile_fields(read_bronze_lines(spark, data_dir))


def claims_allowed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return its predicted allowed amount for each item."""
    model_path = create_scratch_warehouse(spark).allowed_model
    return learning.train_allowed_model(read_current_items(spark, data_dir), model_path)


def claims_denial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return its predicted denial probability for each item."""
    model_path = create_scratch_warehouse(spark).denial_model
    return learning.train_denial_model(read_current_items(spark, data_dir), model_path)


def claims_provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into peer groups by billing pattern."""
    centroids_table = create_scratch_warehouse(spark).segment_centres
    return learning.segment_providers(
        read_current_items(spark, data_dir), centroids_table
    )
