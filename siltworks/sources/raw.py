"""The raw input tables and their declared schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.dates import timestamp_ntz_lit

_LANDED_ADS_SCHEMA = (
    "sourcefile string, landed_at timestamp_ntz, personid string, {account} string, "
    "adid string, json_payload string"
)
_RESPONSES_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, user_id string, person_id string, "
    "account_id string, entity string, run_day date, report_day date, page_token string, "
    "url string, body string"
)

SCHEMAS = {
    "claim_csv": "csv_path string, record_no bigint, record_text string",
    "claim_snapshots": "file_path string, landed_at timestamp_ntz, json_payload string",
    "ad_reports": _LANDED_ADS_SCHEMA.format(account="accountid"),
    "ad_objects": _LANDED_ADS_SCHEMA.format(account="accountid"),
    "ad_matches": _LANDED_ADS_SCHEMA.format(account="mccid"),
    "ad_basic_reports": _LANDED_ADS_SCHEMA.format(account="accountid"),
    "api_responses": _RESPONSES_SCHEMA,
    "platform_responses": f"{_RESPONSES_SCHEMA}, platform string",
    "ad_contents": "content_key string, kind string, fetched_at timestamp_ntz, body string",
    "ad_accounts": "account_id string, platform string, user_id string, person_id string",
    "ad_entities": "platform string, entity string, kind string, enabled boolean",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name``, either a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def landed_before(cutoff: datetime) -> Column:
    """Return a predicate for raw rows that landed before ``cutoff``."""
    return F.col("landed_at") < timestamp_ntz_lit(cutoff)
