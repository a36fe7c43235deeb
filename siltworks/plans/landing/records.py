"""Build envelope records: one per response element, with its request metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.dates import in_lookback
from siltworks.functions.keys import hash_identifier
from siltworks.functions.text import null_to_empty
from siltworks.operators.latest import latest_per_key
from siltworks.operators.shred import Field, extract_json_fields
from siltworks.plans.landing.platforms import PAGE_SIZE, Entity
from siltworks.plans.landing.responses import RECENCY_COLUMNS, RUN_KEY, is_successful

NO_DATA_MARKER = '{"msg": "no data"}'

# The six columns of a landed line, in order.
ENVELOPE_COLUMNS = (
    "user_hash",
    "person_id",
    "account_id",
    "entity_id",
    "url",
    "json_payload",
)
LOGIN_KEY = ("user_hash", "person_id")
ACCOUNT_KEY = (*LOGIN_KEY, "account_id")
REPORT_SLICE_KEY = (*ACCOUNT_KEY, "day")


def explode_elements(responses_df: DataFrame) -> DataFrame:
    """Explode ``elements`` into ``json_payload`` rows. A no-data response yields one marker row."""
    payloads = F.coalesce("elements", F.array(F.lit(NO_DATA_MARKER)))
    return responses_df.withColumn("json_payload", F.explode(payloads)).drop("elements")


def with_ids(
    records_df: DataFrame, entity: Entity, fields: Sequence[Field] = ()
) -> DataFrame:
    """Extract ``entity_id`` and any additional ``fields`` from each record's payload.

    Missing ids become empty strings, matching the landed line format.
    """
    parsed_df = extract_json_fields(
        records_df, "json_payload", [Field("entity_id", entity.id_path), *fields]
    )
    account_column = "entity_id" if entity.lists_accounts else "account_id"
    return parsed_df.withColumns(
        {
            "entity_id": null_to_empty("entity_id"),
            "account_id": null_to_empty(account_column),
        }
    )


def to_records(
    responses_df: DataFrame, entity: Entity, fields: Sequence[Field] = ()
) -> DataFrame:
    """Explode responses into records with ids and extra ``fields``, applying the entity filter."""
    if not entity.wanted:
        return with_ids(explode_elements(responses_df), entity, fields)
    filter_field = Field("_filtered", entity.filter_path)
    records_df = with_ids(
        explode_elements(responses_df), entity, [*fields, filter_field]
    )
    is_allowed = F.col("_filtered").isin(*entity.wanted)
    return records_df.filter(is_allowed | (F.col("outcome") == "no_data")).drop(
        "_filtered"
    )


def get_listing_responses(pages_df: DataFrame, entity: Entity) -> DataFrame:
    """Filter reachable pages to one entity, and add ``user_hash`` and the landing ``day``."""
    return pages_df.filter(F.col("entity") == entity.name).withColumns(
        {"user_hash": hash_identifier("user_id"), "day": F.col("run_day")}
    )


def get_listing_records(
    pages_df: DataFrame, entity: Entity, fields: Sequence[Field] = ()
) -> DataFrame:
    """Extract the records from an entity's reachable pages."""
    return to_records(get_listing_responses(pages_df, entity), entity, fields)


def discover_accounts(pages_df: DataFrame, accounts_entity: Entity) -> DataFrame:
    """Return the distinct ``account_id`` values landed by each run's accounts listing."""
    accounts_df = get_listing_records(pages_df, accounts_entity).filter(
        "account_id <> ''"
    )
    return accounts_df.select(*RUN_KEY, "account_id").distinct()


def get_report_responses(
    classified_df: DataFrame, entity: Entity, lookback_days: int
) -> DataFrame:
    """Return a daily report's successful responses for days in their run's lookback window."""
    is_in_lookback = in_lookback("report_day", "run_day", lookback_days)
    return classified_df.filter(
        (F.col("entity") == entity.name) & is_in_lookback & is_successful()
    ).select(
        hash_identifier("user_id").alias("user_hash"),
        "person_id",
        "account_id",
        F.col("report_day").alias("day"),
        *RECENCY_COLUMNS,
        "url",
        "elements",
    )


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the most recently fetched response for each account and day."""
    return latest_per_key(responses_df, REPORT_SLICE_KEY, RECENCY_COLUMNS)


def owner_columns(entity: Entity) -> tuple[str, ...]:
    """Return the login key for the accounts listing, or the account key for any other entity."""
    return LOGIN_KEY if entity.lists_accounts else ACCOUNT_KEY


def landing_key(entity: Entity) -> Column:
    """Build the key that identifies a record's source page or report day."""
    owner_key = owner_columns(entity)
    day = F.col("day").cast("string")
    page_parts = (
        [F.lit(str(PAGE_SIZE)), F.col("page_num").cast("string")]
        if entity.is_paged
        else []
    )
    return F.concat_ws(
        ":", *owner_key, F.lit(entity.folder.replace("/", "-")), day, day, *page_parts
    )


def to_landing_rows(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Project records to ``folder``, ``landing_key`` and the six envelope columns."""
    folder = F.lit(entity.folder).alias("folder")
    return records_df.select(
        folder, landing_key(entity).alias("landing_key"), *ENVELOPE_COLUMNS
    )
