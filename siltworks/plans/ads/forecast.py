"""Forecast daily cost per account for budget pacing.

A forecast is the account's recent level times a weekday seasonal index. The index is pooled over
all accounts with equal weight. The level is an exponentially weighted mean of the account's
seasonally adjusted daily cost. The half-life is selected by backtesting, because spend is stable
for months in some account portfolios and only for days in others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.amounts import sums_or_zero
from siltworks.operators.joins import union_all
from siltworks.plans.ads.deliveries import extract_report_days
from siltworks.plans.ads.models import build_fact_lines, filter_valid_dates
from siltworks.scratch import materialize

HALF_LIVES = (1, 2, 4, 8, 16)
BACKTEST_AGES = (7, 14, 21)
# Quantile of an account's absolute backtest errors used as the prediction interval margin.
BAND_COVERAGE = 0.8


def daily_cost(reports: DataFrame) -> DataFrame:
    """Sum cost per account and day. Days with an empty file cost 0; days with none are omitted."""
    costs = filter_valid_dates(build_fact_lines(reports, ["cost"])).select(
        "accountid", "report_day", "cost"
    )
    reported_days = extract_report_days(reports).select("accountid", "report_day")
    combined = union_all([costs, reported_days]).dropna(subset="accountid")
    return combined.groupBy("accountid", "report_day").agg(*sums_or_zero("cost"))


def forecast_spend(
    daily_costs: DataFrame, today: date, horizon_days: int = 7
) -> DataFrame:
    """Return daily ``forecast_cost`` per account, with a ``low_cost`` to ``high_cost`` interval.

    The forecast starts at ``today`` and uses only earlier days, so a past date gives a backtest.
    ``history_days`` counts all of the account's observed days, regardless of age.
    """
    age = F.datediff(F.lit(today), "report_day")
    # Decay weights from each account's latest day so that they cannot all underflow to zero.
    staleness = age - F.min(age).over(Window.partitionBy("accountid"))
    history = materialize(
        daily_costs.filter(age > 0).withColumns({"age": age, "staleness": staleness})
    )
    indexes = _weekday_seasonal_indexes(history)

    def get_seasonal_index(date_col: str) -> Column:
        return F.get(F.lit(indexes), F.weekday(date_col))

    history = history.withColumn(
        "adjusted", F.col("cost") / get_seasonal_index("report_day")
    )
    errors = materialize(_backtest_errors(history))
    total_errors = dict(errors.groupBy("half_life").agg(F.sum("error")).collect())
    half_life = min(HALF_LIVES, key=lambda candidate: total_errors.get(candidate, 0.0))

    weight = F.when(
        F.col("adjusted").isNotNull(), F.pow(0.5, F.col("staleness") / half_life)
    )
    levels = history.groupBy("accountid").agg(
        F.count("cost").alias("history_days"),
        F.greatest(F.sum(weight * F.col("adjusted")) / F.sum(weight), F.lit(0.0)).alias(
            "level"
        ),
    )
    margins = (
        errors.filter(F.col("half_life") == half_life)
        .groupBy("accountid")
        .agg(F.percentile("error", BAND_COVERAGE).alias("margin"))
    )
    accounts = levels.join(margins, "accountid", "left")
    level = F.col("level")
    margin = F.coalesce("margin", "level")
    index = get_seasonal_index("forecast_day")
    return (
        accounts.withColumn(
            "days_ahead", F.explode(F.lit(list(range(1, horizon_days + 1))))
        )
        .withColumn("forecast_day", F.date_add(F.lit(today), F.col("days_ahead") - 1))
        .select(
            "accountid",
            "forecast_day",
            "days_ahead",
            (level * index).alias("forecast_cost"),
            (F.greatest(level - margin, F.lit(0.0)) * index).alias("low_cost"),
            ((level + margin) * index).alias("high_cost"),
            "history_days",
        )
    )


def _weekday_seasonal_indexes(history: DataFrame) -> list[float]:
    """Return Monday-to-Sunday ratios of cost to account mean, smoothed with one extra ratio of 1."""
    abs_cost = F.abs("cost")
    relative_cost = F.try_divide(
        abs_cost, F.avg(abs_cost).over(Window.partitionBy("accountid"))
    )
    pooled = (
        history.select(
            F.weekday("report_day").alias("weekday"), relative_cost.alias("relative")
        )
        .dropna()
        .groupBy("weekday")
        .agg((F.sum("relative") + 1) / (F.count("*") + 1))
    )
    indexes = dict(pooled.collect())
    return [indexes.get(weekday, 1.0) for weekday in range(7)]


def _backtest_errors(history: DataFrame) -> DataFrame:
    """Compute each half-life's daily absolute errors over the week after each backtest origin."""
    age = F.col("age")
    origin = F.col("origin")
    adjusted = F.col("adjusted")
    window = Window.partitionBy("accountid", "half_life", "origin")
    weight = F.when(age > origin, F.pow(0.5, age / F.col("half_life")))
    level = F.try_divide(
        F.sum(weight * adjusted).over(window), F.sum(weight).over(window)
    )
    return (
        history.dropna(subset="adjusted")
        .withColumn("half_life", F.explode(F.lit(list(HALF_LIVES))))
        .withColumn("origin", F.explode(F.lit(list(BACKTEST_AGES))))
        .withColumn("error", F.abs(adjusted - level))
        .filter(age.between(origin - 6, origin) & F.col("error").isNotNull())
        .select("accountid", "half_life", "error")
    )
