"""End-to-end pipeline for the search platform: extract, land, and merge into the mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.text import empty_to_null
from siltworks.operators.merge import with_upsert_action
from siltworks.plans.ads import models
from siltworks.plans.ads.mart import merge_and_check, store_star, estimate_task_count
from siltworks.plans.ads.warehouse import AdsWarehouse
from siltworks.plans.landing.extract import ResponseLog, run_extract
from siltworks.plans.landing.platforms import Entity
from siltworks.plans.landing.records import ACCOUNT_KEY, ENVELOPE_COLUMNS
from siltworks.plans.landing.zone import LandingZone
from siltworks.scratch import spool
from siltworks.sources.paged_api import FetcherFactory
from siltworks.sources.tsv import parse_tsv_lines

PLATFORM = "search"
AD_REPORT, AD_LISTING = "adperformance", "ads"

# Maps each raw ad table column to its source column in a landed line.
_RAW_COLUMNS = {
    "personid": "person_id",
    "accountid": "account_id",
    "adid": "entity_id",
    "json_payload": "json_payload",
}


def extract_to_mart(
    zone: LandingZone,
    log: ResponseLog,
    warehouse: AdsWarehouse,
    logins_df: DataFrame,
    connect: FetcherFactory,
    today: date,
    connections: int | None = None,
) -> DataFrame:
    """Extract all entities into ``zone``, rebuild the fact and dimension, and merge into the mart.

    A restated report overwrites the metrics for its keys; keys missing from a refetch remain in
    the mart. Failed responses and rejected rows are quarantined, and check results are stored.
    Resume an interrupted run with the same ``log``, and use a separate log for each new run.

    Returns the mart with an ``action`` column indicating whether this call ``inserted``,
    ``updated`` or ``kept`` each row. The result is valid until the next run.
    """
    report_entity = zone.platform.entity(AD_REPORT)
    listing_entity = zone.platform.entity(AD_LISTING)
    run_extract(zone, log, logins_df, connect, today, connections)
    # The landing folders contain no superseded lines, so report versions need no deduplication.
    reports_df = read_landed_ads(zone, report_entity)
    facts_df = models.aggregate_reports(
        reports_df, tasks=estimate_task_count(reports_df)
    )
    facts_df, ads_df = store_star(
        warehouse,
        facts_df,
        models.build_dimension(read_landed_ads(zone, listing_entity)),
    )

    existing_df = (
        warehouse.mart.read() if warehouse.mart.exists() else facts_df.limit(0)
    )
    existing_keys_df = spool(existing_df.select("pkey"))
    merged_df = merge_and_check(warehouse, facts_df, ads_df)
    return with_upsert_action(
        warehouse.mart.read(), existing_keys_df, merged_df, ["pkey"]
    )


def read_landed_ads(zone: LandingZone, entity: Entity) -> DataFrame:
    """Register an entity's folder as ``landed_<platform>_<entity>``; read it as a raw ad table.

    ``sourcefile`` identifies a line's source page by account, URL (with the page token) and day.
    """
    lines_table = zone.lines(entity)
    lines_df = parse_tsv_lines(
        lines_table.register(f"landed_{zone.platform.name}_{entity.name}"),
        ENVELOPE_COLUMNS,
    )
    day = F.col(lines_table.layout.name)
    return lines_df.select(
        F.concat_ws(":", *map(F.url_encode, ACCOUNT_KEY), "url", day).alias(
            "sourcefile"
        ),
        day.try_cast("timestamp_ntz").alias("landed_at"),
        *(
            empty_to_null(source).alias(target)
            for target, source in _RAW_COLUMNS.items()
        ),
    )
