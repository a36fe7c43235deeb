"""Data quality checks for ad data: expectations, metric validation and mart reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.amounts import sum_or_zero
from siltworks.functions.casts import is_uncastable
from siltworks.operators.checks import Expectations, find_null_rows, find_sum_mismatch
from siltworks.operators.joins import union_all
from siltworks.operators.reconcile import Side
from siltworks.operators.shred import extract_json_fields, as_text_fields
from siltworks.plans.ads.fields import AD_KEY, DIM_KEY, FACT_KEY, METRIC_FIELDS, METRICS
from siltworks.plans.ads.models import has_data


def impressions_by_ad(rows: DataFrame) -> Side:
    """Wrap ``rows`` as one side of an impressions reconciliation keyed on ``adid``."""
    return Side(rows, key="adid", amount="impressions")


def build_key_expectations(facts: DataFrame, ads: DataFrame) -> list[Expectations]:
    """Build not-null and uniqueness checks on ``pkey`` for the fact and dimension tables."""
    return [
        Expectations("ads_fact", facts, not_null=["pkey"], unique=["pkey"]),
        Expectations("ads_dim", ads, not_null=["pkey"], unique=["pkey"]),
    ]


def build_expectations(
    facts: DataFrame, ads: DataFrame, view: DataFrame
) -> list[Expectations]:
    """Build the 27 checks for the fact table, the dimension table and the mart view."""
    mismatch = find_sum_mismatch(impressions_by_ad(view), impressions_by_ad(facts))
    custom_checks = {("impressions", "sums_match"): mismatch}
    return [
        *build_key_expectations(facts, ads),
        Expectations("ads_mart_view", view, numeric=METRICS, custom=custom_checks),
    ]


def find_invalid_metrics(raw_df: DataFrame) -> DataFrame:
    """Count uncastable values that would fail a build, by file, ``metric`` and ``bad_value``."""
    violations = [
        F.when(
            is_uncastable(field.name, field.type),
            F.struct(
                F.lit(field.name).alias("metric"), F.col(field.name).alias("bad_value")
            ),
        )
        for field in METRIC_FIELDS
    ]
    return (
        extract_json_fields(
            raw_df.filter(has_data()), "json_payload", as_text_fields(METRIC_FIELDS)
        )
        .select("sourcefile", F.inline(F.array_compact(F.array(*violations))))
        .groupBy("sourcefile", "metric", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_null_key_rows(facts: DataFrame, ads: DataFrame) -> DataFrame:
    """Return fact and dimension rows with a null ``pkey``, listing their missing key columns."""
    null_key_dfs = []
    for model, df, key_cols in (
        ("ads_fact", facts, FACT_KEY),
        ("ads_dim", ads, DIM_KEY),
    ):
        missing = F.concat_ws(
            ",", *(F.when(F.col(name).isNull(), name) for name in key_cols)
        )
        columns = [
            F.lit(model).alias("model"),
            "sourcefile",
            *AD_KEY,
            missing.alias("missing_columns"),
        ]
        null_key_dfs.append(find_null_rows(df, "pkey").select(*columns))
    return union_all(null_key_dfs)


def reconcile_by_ad(
    facts: DataFrame, ads: DataFrame, view: DataFrame, mart: DataFrame
) -> DataFrame:
    """Find ads ``multiplied`` by the view, ``refused`` by the mart or ``unlisted`` in the dimension."""
    layers = {"fact": facts, "view": view, "mart": mart}
    tagged = [
        df.select("adid", "impressions", F.lit(name).alias("layer"))
        for name, df in layers.items()
    ]
    tagged.append(ads.dropna(subset="adid").select("adid", F.lit("dim").alias("layer")))
    layer = F.col("layer")
    impressions = F.col("impressions")
    measures = {f"{name}_rows": F.count_if(layer == name) for name in layers} | {
        f"{name}_impressions": sum_or_zero(F.when(layer == name, impressions))
        for name in layers
    }
    problem = (
        F.when(measures["view_rows"] > measures["fact_rows"], "multiplied")
        .when(measures["mart_rows"] < measures["fact_rows"], "refused")
        .when(F.count_if(layer == "dim") == 0, "unlisted")
    )
    return (
        union_all(tagged)
        .groupBy("adid")
        .agg(
            problem.alias("problem"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .filter("fact_rows > 0 AND problem IS NOT NULL")
    )
