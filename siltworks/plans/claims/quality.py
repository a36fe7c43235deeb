"""Data quality checks for claims: expectations, cast failures and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.amounts import sum_or_zero
from siltworks.functions.casts import is_uncastable
from siltworks.functions.json_text import object_keys
from siltworks.functions.text import null_to_empty, parent_folder
from siltworks.operators.checks import Expectations
from siltworks.operators.joins import join_on
from siltworks.operators.shred import select_fields, extract_json_fields, as_text_fields
from siltworks.plans.claims import models
from siltworks.plans.claims.fields import CLAIM_FIELDS, ITEM_KEY_COLUMNS
from siltworks.scratch import materialize, spool
from siltworks.sources.tables import Table


def build_expectations(
    lines: DataFrame,
    versions: DataFrame,
    current: DataFrame,
    fact_items: DataFrame,
    dim_codes: DataFrame,
    dim_providers: DataFrame,
) -> list[Expectations]:
    """Build the 21 not-null and uniqueness checks for the claims tables."""
    lineage = ("_path", "converted_at")
    row_key = ("primary_key",)
    item_key = ("item_key",)
    required = (*row_key, *lineage, *item_key, models.VERSION)
    return [
        Expectations("claims_bronze", lines, not_null=lineage),
        Expectations("claims_versions", versions, not_null=required, unique=row_key),
        Expectations(
            "claims_current", current, not_null=required, unique=row_key + item_key
        ),
        Expectations(
            "claims_fact_items", fact_items, not_null=item_key, unique=item_key
        ),
        Expectations("claims_dim_codes", dim_codes, not_null=row_key, unique=row_key),
        Expectations(
            "claims_dim_providers", dim_providers, not_null=item_key, unique=item_key
        ),
    ]


def build_expectations_from_lines(lines: DataFrame) -> list[Expectations]:
    """Call :func:`build_expectations` on temporary tables derived from bronze ``lines``."""
    versions = spool(models.versions(lines))
    current = spool(models.get_current_versions(versions))
    star_tables = (
        models.fact_items(current),
        models.dim_codes(current),
        models.dim_providers(current),
    )
    return build_expectations(lines, versions, current, *star_tables)


def profile_loads(snapshots: DataFrame) -> DataFrame:
    """Count lines, distinct lines and bytes per load folder without parsing the JSON.

    Lines are grouped by their SHA-256 hash to shuffle 32 bytes instead of the full payload.
    """
    counts_by_hash = snapshots.groupBy(
        null_to_empty(parent_folder(F.col("file_path"))).alias("load_name"),
        F.unhex(F.sha2("json_payload", 256)),
    ).agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("json_payload")).alias("bytes"),
    )
    return counts_by_hash.groupBy("load_name").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("distinct_lines"),
        F.sum("bytes").alias("byte_count"),
    )


def audit_cast_failures(lines: DataFrame, failures_table: Table) -> DataFrame:
    """Count successful casts, missing values and cast failures per load and typed column.

    Overwrites ``failures_table`` with each uncastable value and its column, file and row count.
    """
    fields = [field for field in CLAIM_FIELDS if field.is_cast]
    cast_results = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).isNull().alias("is_absent"),
            F.when(is_uncastable(field.name, field.type), F.col(field.name)).alias(
                "lost_value"
            ),
        )
        for field in fields
    ]
    counts = materialize(
        extract_json_fields(lines, "json_payload", as_text_fields(fields))
        .select("converted_at", "_path", F.inline(F.array(*cast_results)))
        .groupBy("converted_at", "_path", "column_name", "is_absent", "lost_value")
        .agg(F.count("*").alias("row_count"))
    )
    row_count = F.col("row_count")
    is_absent = F.col("is_absent")
    is_cast_failure = F.col("lost_value").isNotNull()
    failures_table.replace(counts.filter(is_cast_failure).drop("is_absent"))
    return counts.groupBy("converted_at", "column_name").agg(
        sum_or_zero(F.when(~is_absent & ~is_cast_failure, row_count)).alias(
            "typed_count"
        ),
        sum_or_zero(F.when(is_absent, row_count)).alias("absent_count"),
        sum_or_zero(F.when(is_cast_failure, row_count)).alias("lost_count"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report missing and unexpected JSON keys per load, with the number of affected lines."""
    key_sets = materialize(
        lines.groupBy("converted_at", object_keys("json_payload").alias("keys")).count()
    ).filter("keys IS NOT NULL")
    expected = F.lit([field.path for field in CLAIM_FIELDS])
    drifted_keys = F.concat(
        F.array_except(expected, "keys"), F.array_except("keys", expected)
    )
    drift_type = F.when(
        F.array_contains(expected, F.col("json_key")), "missing"
    ).otherwise("unexpected")
    per_key = (
        key_sets.select(
            "converted_at", "count", F.explode(drifted_keys).alias("json_key")
        )
        .groupBy("converted_at", "json_key", drift_type.alias("drift"))
        .agg(F.sum("count").alias("line_count"))
    )
    per_load = key_sets.groupBy("converted_at").agg(F.sum("count").alias("load_lines"))
    return join_on(per_key, per_load, ["converted_at"])


def count_lines_by_key(lines: DataFrame) -> DataFrame:
    """Count total lines, malformed lines and incomplete keys per load and ``primary_key``."""
    parsed = extract_json_fields(
        lines,
        "json_payload",
        select_fields(CLAIM_FIELDS, ITEM_KEY_COLUMNS),
        kind_as="kind",
    )
    is_incomplete = F.expr(
        " OR ".join(f"{column} IS NULL" for column in ITEM_KEY_COLUMNS)
    )
    return parsed.groupBy(
        "converted_at", models.primary_key().alias("primary_key")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("kind") != "object").alias("broken_lines"),
        F.count_if(is_incomplete).alias("incomplete_keys"),
    )
