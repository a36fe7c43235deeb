"""Hourly claims refresh: snapshot the extract, then rebuild and validate all tables from the log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from siltworks.functions.dates import timestamp_ntz_lit
from siltworks.operators.checks import log_failures, run_checks
from siltworks.operators.shred import Field
from siltworks.plans.claims import models
from siltworks.plans.claims.fields import CLAIM_FIELDS
from siltworks.plans.claims.quality import build_expectations
from siltworks.plans.claims.warehouse import BRONZE_VIEW, SOURCE_TABLE, ClaimsWarehouse
from siltworks.session import run_concurrently
from siltworks.sources.catalog import publish_view
from siltworks.sources.csv_extract import read_csv_extract
from siltworks.sources.snapshots import has_snapshot, register_snapshots, write_snapshot

log = logging.getLogger(__name__)


def snapshot_extract(
    warehouse: ClaimsWarehouse,
    extract_path: str,
    snapshot_root: str,
    load_time: datetime,
) -> None:
    """Append the CSV files at ``extract_path`` to the snapshot log unless the load already exists.

    Overlong records are quarantined first, so they are always saved before a load is published.
    """
    if has_snapshot(warehouse.spark, snapshot_root, load_time):
        log.info("the load of %s is already in %s", load_time, snapshot_root)
        return
    parsed = read_csv_extract(warehouse.spark, extract_path)
    overlong = parsed.overlong.withColumn("converted_at", timestamp_ntz_lit(load_time))
    warehouse.overlong_records.upsert(overlong, ["converted_at"])
    write_snapshot(parsed.records, snapshot_root, load_time, "claims")


def refresh_claims(
    warehouse: ClaimsWarehouse,
    extract_path: str,
    snapshot_root: str,
    load_time: datetime,
    *,
    archive: DataFrame | None = None,
    fields: Sequence[Field] = CLAIM_FIELDS,
) -> None:
    """Load the extract and rebuild the history, current state, star schema and check results.

    ``archive`` holds ``file_path`` and ``json_payload`` for earlier loads that were compacted
    into a table and are no longer under ``snapshot_root``. Failed checks are stored and logged
    but do not drop rows. Retry an interrupted run with the same ``load_time``: the extract is
    loaded exactly once.
    """
    snapshot_extract(warehouse, extract_path, snapshot_root, load_time)
    snapshots = register_snapshots(warehouse.spark, SOURCE_TABLE, snapshot_root)
    if archive is not None:
        snapshots = snapshots.unionByName(archive.select(*snapshots.columns))
    lines = publish_view(models.build_bronze(snapshots), BRONZE_VIEW)

    results = run_checks(
        build_expectations(lines, *rebuild_tables(warehouse, lines, fields))
    )
    log_failures(warehouse.checks.replace(results).read())


def rebuild_tables(
    warehouse: ClaimsWarehouse, lines: DataFrame, fields: Sequence[Field] = CLAIM_FIELDS
) -> list[DataFrame]:
    """Overwrite and return the versions, current items, fact table and both dimension tables."""
    versions = warehouse.versions.replace(models.versions(lines, fields)).read()
    current = warehouse.current.replace(models.get_current_versions(versions)).read()
    star_tables = run_concurrently(
        warehouse.spark,
        lambda: warehouse.fact_items.replace(models.fact_items(current)).read(),
        lambda: warehouse.dim_codes.replace(models.dim_codes(current)).read(),
        lambda: warehouse.dim_providers.replace(models.dim_providers(current)).read(),
    )
    return [versions, current, *star_tables]


def item_overview(warehouse: ClaimsWarehouse) -> DataFrame:
    """Join each stored fact row to its provider, address, version and load time."""
    lineage = warehouse.current.read().select(
        "item_key", models.VERSION, "converted_at"
    )
    enriched_facts = warehouse.fact_items.read().join(
        warehouse.dim_providers.read(), "item_key"
    )
    return enriched_facts.join(lineage, "item_key")
