"""Tests for model training and evaluation on holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltworks.plans.ads import conversions, forecast
from siltworks.plans.ads import models as ad_models
from siltworks.plans.ads.queries import HOLDOUT_START_DATE, read_raw_reports
from siltworks.plans.claims import learning, models
from siltworks.plans.claims.queries import read_current_items
from siltworks.scratch import materialize
from siltworks.sources.measures import read_metrics
from siltworks.sources.tables import Table
from tests.rows import (
    make_ad_row,
    make_claim_json,
    make_snapshot_row,
    make_raw_df,
    report,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

HOLDOUT_CONDITION = "item_key < '4'"


@pytest.fixture(scope="module")
def items(spark, medium_tables):
    return materialize(read_current_items(spark, medium_tables))


def make_claim_items_df(spark, *payloads):
    snapshot_rows = [make_snapshot_row("x", payload) for payload in payloads]
    return models.current(
        models.build_bronze(make_raw_df(spark, "claim_snapshots", snapshot_rows))
    )


def test_allowed_model_beats_constant_ratio_baseline_without_leakage(
    spark, items, tmp_path
):
    scores_df = learning.train_allowed_model(items, str(tmp_path / "a"))
    scores_pdf = scores_df.toPandas().astype(
        {"charge_amount": float, "allowed_amount": float}
    )
    train = scores_pdf[scores_pdf.split == "train"]
    test = scores_pdf[scores_pdf.split == "test"]
    baseline = (
        test.charge_amount * train.allowed_amount.sum() / train.charge_amount.sum()
    )
    model_error, baseline_error = (
        (predictions / test.allowed_amount - 1).abs().median()
        for predictions in (test.predicted_allowed, baseline)
    )
    assert model_error <= 0.7 * baseline_error
    assert (
        np.isfinite(scores_pdf.predicted_allowed).all()
        and (scores_pdf.predicted_allowed >= 0).all()
    )
    reported_error = read_metrics(spark, str(tmp_path / "a"))["median_error"]
    assert reported_error == pytest.approx(model_error, abs=0.01)

    perturbed_amount = F.expr(
        f"if({HOLDOUT_CONDITION}, allowed_amount * 9, allowed_amount)"
    )
    refit_scores_df = learning.train_allowed_model(
        items.withColumn("allowed_amount", perturbed_amount), str(tmp_path / "b")
    )
    assert_same_rows(
        refit_scores_df.drop("allowed_amount"), scores_df.drop("allowed_amount")
    )

    unseen_df = make_claim_items_df(
        spark, make_claim_json("new", CHARGE_AMT="9" * 38, units=-1)
    )
    prediction = (
        learning.score_allowed(unseen_df, str(tmp_path / "a")).first().predicted_allowed
    )
    assert 0 <= prediction < math.inf


def test_denial_model_meets_auc_threshold_without_leakage(spark, items, tmp_path):
    scores_df = learning.train_denial_model(items, str(tmp_path / "a"))
    test = scores_df.where("split = 'test'").toPandas()
    denied_scores, paid_scores = (
        test.denial_probability[test.denied == x].to_numpy() for x in (True, False)
    )
    auc = (np.sign(denied_scores[:, None] - paid_scores).mean() + 1) / 2
    assert auc >= 0.7
    reported_auc = read_metrics(spark, str(tmp_path / "a"))["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=0.01)
    assert_same_rows(learning.score_denials(items, str(tmp_path / "a")), scores_df)

    perturbed_amount = F.expr(
        f"if({HOLDOUT_CONDITION}, allowed_amount * 0, allowed_amount)"
    )
    refit_scores_df = learning.train_denial_model(
        items.withColumn("allowed_amount", perturbed_amount), str(tmp_path / "b")
    )
    assert_same_rows(refit_scores_df.drop("denied"), scores_df.drop("denied"))


def test_models_fall_back_to_priors_without_training_data(spark, tmp_path):
    pending_df = make_claim_items_df(spark, make_claim_json(CHARGE_AMT=80))
    assert (
        learning.train_allowed_model(pending_df, str(tmp_path / "a"))
        .first()
        .predicted_allowed
        == 80
    )
    assert (
        learning.train_denial_model(pending_df, str(tmp_path / "b"))
        .first()
        .denial_probability
        == 0.5
    )


def test_within_segment_variance_is_at_most_half_of_total(spark, items, tmp_path):
    centroids_table = Table(spark, str(tmp_path))
    providers_pdf = learning.segment_providers(items, centroids_table).toPandas()
    features = providers_pdf[list(learning.SEGMENT_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(providers_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.5 * (scaled**2).sum().sum()
    assert set(providers_pdf.segment) <= set(range(5))
    segment_sizes = dict(
        collect_sorted_rows(centroids_table.read(), "segment", "providers")
    )
    assert segment_sizes == dict(providers_pdf.segment.value_counts())


def test_providers_with_identical_features_share_a_segment(spark, tmp_path):
    items_df = make_claim_items_df(
        spark, *(make_claim_json(name, CHARGE_AMT=9, ALLOWED_AMT=3) for name in "abc")
    )
    segments_df = learning.segment_providers(items_df, Table(spark, str(tmp_path)))
    assert collect_sorted_rows(segments_df, "segment") == [(0,)] * 3


def test_conversion_model_beats_constant_rate_baseline_without_leakage(
    spark, medium_tables, tmp_path
):
    facts_df = ad_models.build_fact_lines(
        read_raw_reports(spark, medium_tables), ["clicks", "conversions"]
    )
    scores_df = conversions.train_conversion_model(
        facts_df, str(tmp_path / "a"), HOLDOUT_START_DATE
    )
    scores_pdf = scores_df.toPandas()
    train = scores_pdf[scores_pdf.split == "train"]
    test = scores_pdf[scores_pdf.split == "test"]

    def compute_deviance(predicted):
        observed = test.conversions
        return (
            observed * np.log((observed / predicted).where(observed > 0, 1))
            - observed
            + predicted
        ).sum()

    baseline = test.clicks * train.conversions.sum() / train.clicks.sum()
    assert compute_deviance(test.expected_conversions) <= 0.85 * compute_deviance(
        baseline
    )
    assert (scores_pdf.expected_conversions > 0).all()
    reported_deviance = read_metrics(spark, str(tmp_path / "a"))["deviance"]
    assert reported_deviance == pytest.approx(
        compute_deviance(test.expected_conversions)
    )

    perturbed_conversions = F.expr("conversions * if(date >= '2024-03-01', 5, 1)")
    perturbed_df = facts_df.withColumn("conversions", perturbed_conversions)
    refit_scores_df = conversions.train_conversion_model(
        perturbed_df, str(tmp_path / "b"), HOLDOUT_START_DATE
    )
    assert_same_rows(refit_scores_df.drop("conversions"), scores_df.drop("conversions"))


def test_expected_conversions_are_positive_when_none_were_observed(spark, tmp_path):
    rows = [
        make_ad_row("f", day, report(day, clicks=3, conversions=0))
        for day in ("2024-01-01", "x")
    ]
    facts_df = ad_models.fact(
        make_raw_df(spark, "ad_reports", rows), ["clicks", "conversions"]
    )
    scores = conversions.train_conversion_model(
        facts_df, str(tmp_path), HOLDOUT_START_DATE
    ).collect()
    assert len(scores) == 2 and all(0 < row.expected_conversions < 1 for row in scores)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_tables):
    daily_cost_df = materialize(
        forecast.daily_cost(read_raw_reports(spark, medium_tables))
    )
    actual_costs = {
        (account, day): cost for account, day, cost in daily_cost_df.collect()
    }
    errors, naive_errors, within_interval = [], [], []
    for as_of_date in (date(2024, 3, 4), date(2024, 3, 18), date(2024, 3, 25)):
        for row in forecast.forecast_spend(daily_cost_df, as_of_date).collect():
            cost = actual_costs.get((row.accountid, row.forecast_day))
            prior_week_cost = actual_costs.get(
                (row.accountid, row.forecast_day - timedelta(7))
            )
            if cost is not None and prior_week_cost is not None:
                errors.append(abs(row.forecast_cost - cost))
                naive_errors.append(abs(prior_week_cost - cost))
                within_interval.append(row.low_cost <= cost <= row.high_cost)
    assert sum(errors) < 0.9 * sum(naive_errors)
    assert 0.65 < np.mean(within_interval) < 0.95


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    monday = date(2024, 4, 1)
    days = [monday - timedelta(days_ago) for days_ago in range(1, 57)]
    rows = [
        (str(n), day, 50.0 if day.weekday() > 4 else 100.0)
        for day in days
        for n in range(20)
    ]
    rows += [("0", monday, 1e9), ("dormant", date(2023, 1, 1), 5.0)]
    daily_cost_df = make_df(
        spark, "accountid string, report_day date, cost double", rows
    )
    forecast_rows = (
        forecast.forecast_spend(daily_cost_df, monday).orderBy("days_ahead").collect()
    )
    active_forecast = [
        row.forecast_cost for row in forecast_rows if row.accountid == "0"
    ]
    dormant_forecast = [
        row.forecast_cost for row in forecast_rows if row.accountid == "dormant"
    ]
    assert active_forecast == pytest.approx([100] * 5 + [50] * 2, rel=0.02)
    assert dormant_forecast == pytest.approx([10] * 5 + [5] * 2, rel=0.02)
