"""Predict an ad's conversions from its clicks, before late-arriving conversions are reported.

The model is multiplicative: clicks times the overall conversion rate, times one multiplier each
for the placement, account, campaign and ad. Multipliers are fitted sequentially as the ratio of
observed to expected conversions, shrunk towards 1 where data is sparse; unseen levels default to 1.
They are stored as tables rather than vectors, so the model scales to any number of ads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.amounts import sum_or_zero, sums
from siltworks.operators.joins import join_on
from siltworks.scratch import materialize
from siltworks.sources.measures import save_metrics

FACTORS = {
    "placement": ("device", "adnetworktype"),
    "account": ("accountid",),
    "campaign": ("accountid", "campaignid"),
    "ad": ("accountid", "adid"),
}
# Smoothing pseudo-count added to both the observed and expected conversions of each level.
PRIOR_CONVERSIONS = 10.0

_FACTOR_COLUMNS = tuple(
    dict.fromkeys(column for keys in FACTORS.values() for column in keys)
)


def build_examples(facts: DataFrame, test_from: date) -> DataFrame:
    """Sum clicks and conversions per ``pkey``, holding out dates on or after ``test_from``."""
    attribute_aggs = [F.max(name).alias(name) for name in (*_FACTOR_COLUMNS, "date")]
    grouped = facts.dropna(subset="pkey").groupBy("pkey")
    totals = grouped.agg(*sums("clicks", "conversions"), *attribute_aggs)
    split = F.when(F.col("date") < test_from.isoformat(), "train").otherwise("test")
    return totals.filter("clicks > 0 AND conversions >= 0").withColumn("split", split)


def fit(train_df: DataFrame, path: str) -> None:
    """Fit the base rate and each factor's multipliers, and save them to a new directory ``path``."""
    totals = materialize(
        train_df.groupBy(*_FACTOR_COLUMNS).agg(*sums("clicks", "conversions"))
    )
    # Smooth with half a conversion and one extra click to keep the rate above 0.
    rate = (sum_or_zero("conversions") + 0.5) / (sum_or_zero("clicks") + 1)
    totals.agg(rate.alias("rate")).write.parquet(f"{path}/overall")
    totals = _apply_base_rate(totals, path)
    observed = F.sum("conversions") + PRIOR_CONVERSIONS
    expected = F.sum("expected_conversions") + PRIOR_CONVERSIONS
    for factor, keys in FACTORS.items():
        multipliers = totals.groupBy(*keys).agg(
            (observed / expected).alias("multiplier")
        )
        multipliers.write.parquet(f"{path}/{factor}")
        totals = _apply_factor(totals, path, factor)


def score_conversions(df: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``expected_conversions`` and its base-rate ``flat_expectation``."""
    df = _apply_base_rate(df, path)
    df = df.withColumn("flat_expectation", F.col("expected_conversions"))
    for factor in FACTORS:
        df = _apply_factor(df, path, factor)
    return df


def train_conversion_model(facts: DataFrame, path: str, test_from: date) -> DataFrame:
    """Fit and save the model, record its deviance on the holdout set, and score all dates."""
    examples = materialize(build_examples(facts, test_from))
    fit(examples.filter("split = 'train'"), path)
    scored = score_conversions(examples, path)
    deviances = scored.filter("split = 'test'").agg(
        F.sum(_poisson_deviance("expected_conversions")).alias("deviance"),
        F.sum(_poisson_deviance("flat_expectation")).alias("flat_rate_deviance"),
    )
    save_metrics(facts.sparkSession, path, deviances.first().asDict())
    return scored.select(
        "pkey", "split", "clicks", "conversions", "expected_conversions"
    )


def _apply_base_rate(df: DataFrame, path: str) -> DataFrame:
    (rate,) = (
        df.sparkSession.read.schema("rate double").parquet(f"{path}/overall").first()
    )
    return df.withColumn("expected_conversions", F.col("clicks") * rate)


def _apply_factor(df: DataFrame, path: str, factor: str) -> DataFrame:
    keys = FACTORS[factor]
    schema = ", ".join([*(f"{key} string" for key in keys), "multiplier double"])
    multipliers = df.sparkSession.read.schema(schema).parquet(f"{path}/{factor}")
    adjusted = F.col("expected_conversions") * F.coalesce("multiplier", F.lit(1.0))
    joined = join_on(df, multipliers, keys, "left")
    return joined.withColumn("expected_conversions", adjusted).drop("multiplier")


def _poisson_deviance(prediction_col: str) -> Column:
    observed = F.col("conversions")
    expected = F.col(prediction_col)
    return (
        F.when(
            observed > 0, observed * F.log(observed / expected) - observed
        ).otherwise(0)
        + expected
    )
