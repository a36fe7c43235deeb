"""Ad mart pipeline: stage raw tables, build the star schema, upsert the mart and run checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from siltworks.operators.checks import log_failures, run_checks
from siltworks.operators.joins import union_labelled
from siltworks.plans.ads import models
from siltworks.plans.ads.quality import build_expectations
from siltworks.plans.ads.warehouse import MART_VIEW, AdsWarehouse
from siltworks.session import run_concurrently
from siltworks.sources.catalog import publish_view

ROWS_PER_TASK_SETTING = "spark.siltworks.rowsPerTask"
# This many fact rows use about 75 MB during an aggregation or sort.
DEFAULT_ROWS_PER_TASK = 150_000

_STAGING_COLUMNS = (
    "sourcefile",
    "landed_at",
    "personid",
    "accountid",
    "mccid",
    "adid",
    "json_payload",
)


def stage_raw_tables(
    warehouse: AdsWarehouse, raw_tables: Mapping[str, DataFrame]
) -> None:
    """Overwrite each named staging table with an unchanged copy of its raw table."""
    writes = [
        partial(warehouse.staging[name].replace, df) for name, df in raw_tables.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def read_staging_tables(warehouse: AdsWarehouse) -> DataFrame:
    """Union all staging tables, adding ``source_table`` and filling missing columns with nulls."""
    staged = {name: table.read() for name, table in warehouse.staging.items()}
    return union_labelled(staged, "source_table").select(
        "source_table", *_STAGING_COLUMNS
    )


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the tasks needed to process a stored table without spilling; None if one suffices."""
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    full_tasks = df.count() // rows_per_task
    return (
        max(full_tasks + 1, spark.sparkContext.defaultParallelism)
        if full_tasks
        else None
    )


def merge_view(
    warehouse: AdsWarehouse, view: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Upsert the view into the mart on ``pkey``, and return the rows that were merged.

    Rows with a null or duplicate key overwrite the quarantine table, with the rejection reason.
    Nothing is deleted from the mart, and only date partitions that changed are rewritten.
    """
    accepted, rejected = warehouse.mart.arrange_mergeable(view, "pkey", tasks=tasks)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.refused.replace(rejected),
        lambda: warehouse.mart.upsert_arranged(accepted, ["pkey"]),
    )
    return accepted


def rebuild_star(
    warehouse: AdsWarehouse,
    reports: DataFrame,
    objects: DataFrame,
    *,
    exact_markers: bool = False,
) -> list[DataFrame]:
    """Rebuild, overwrite and return the fact and dimension tables."""
    facts = models.fact(
        reports, exact_markers=exact_markers, tasks=estimate_task_count(reports)
    )
    return store_star(
        warehouse, facts, models.build_dimension(objects, exact_markers=exact_markers)
    )


def store_star(
    warehouse: AdsWarehouse, facts: DataFrame, ads: DataFrame
) -> list[DataFrame]:
    """Overwrite the fact and dimension tables with ``facts`` and ``ads``, and read them back."""
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.fact.replace(facts).read(),
        lambda: warehouse.dim.replace(ads).read(),
    )


def build_mart(
    warehouse: AdsWarehouse,
    raw_tables: Mapping[str, DataFrame],
    *,
    exact_markers: bool = False,
) -> None:
    """Run the full pipeline on the four raw tables. Safe to rerun after an interruption.

    Failed checks are stored and logged and do not stop the run.
    """
    stage_raw_tables(warehouse, raw_tables)
    reports, objects = (
        warehouse.staging[name].read() for name in ("ad_reports", "ad_objects")
    )
    facts, ads = rebuild_star(warehouse, reports, objects, exact_markers=exact_markers)
    merge_and_check(warehouse, facts, ads)


def merge_and_check(
    warehouse: AdsWarehouse, facts: DataFrame, ads: DataFrame
) -> DataFrame:
    """Upsert the star schema view into the mart, save check results and return the merged rows."""
    view = publish_view(models.build_mart_view(facts, ads), MART_VIEW)
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: merge_view(warehouse, view, estimate_task_count(facts)),
        lambda: warehouse.checks.replace(
            run_checks(build_expectations(facts, ads, view))
        ),
    )
    log_failures(warehouse.checks.read())
    return merged
