"""Models trained on the current claim items: allowed amount, denial risk and provider segments.

Items whose key starts with 0 to 3 form a 25% holdout set for evaluation. Codes and names are
hashed into a fixed number of features, so model size does not grow with the data and unseen
categories need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.amounts import ratio
from siltworks.plans.claims.fields import SERVICE_COLUMNS
from siltworks.scratch import materialize
from siltworks.session import run_concurrently
from siltworks.sources.measures import save_metrics
from siltworks.sources.tables import Table

HOLDOUT_PREFIXES = ("0", "1", "2", "3")
SEGMENT_FEATURES = ("log_mean_charge", "allowed_ratio", "in_network_share")

_CATEGORICAL_FEATURES = (*SERVICE_COLUMNS, "type", "oi_in_network", "service_provider")
_FEATURE_COLUMNS = (
    *_CATEGORICAL_FEATURES,
    "lacks_diagnosis",
    "log_charge",
    "log_units",
)
_NUM_HASHED_FEATURES = 2**16
_TYPICAL_CHARGE = 500
_ROWS_PER_TASK = 250_000
_ITERATIONS = 40


def _with_features(items: DataFrame) -> DataFrame:
    """Filter to items with a positive charge and derive their ``split`` and feature columns."""
    split = (
        F.when(F.col("allowed_amount").isNull(), "pending")
        .when(F.substring("item_key", 1, 1).isin(*HOLDOUT_PREFIXES), "test")
        .otherwise("train")
    )
    return items.filter("charge_amount > 0").select(
        "item_key",
        split.alias("split"),
        "charge_amount",
        "allowed_amount",
        *_CATEGORICAL_FEATURES,
        F.col("diagnostic_code_1").isNull().alias("lacks_diagnosis"),
        F.log(F.col("charge_amount").cast("double") / _TYPICAL_CHARGE).alias(
            "log_charge"
        ),
        F.log(F.greatest("units", F.lit(1))).alias("log_units"),
    )


def _fit(
    features: DataFrame,
    label: Column,
    prior_labels: Sequence[float],
    estimator: Estimator,
    l2_penalty: float,
    path: str,
) -> None:
    """Fit a feature hasher and ``estimator`` on the training split and save them under ``path``.

    One featureless example per prior label keeps the fit defined when there are no rows, or
    only one class. ``l2_penalty`` is divided by the row count, so it weakens as the data grows.
    """
    train = features.filter("split = 'train'").select(
        "item_key", *_FEATURE_COLUMNS, label.alias("label")
    )
    priors = features.sparkSession.range(1).select(
        F.explode(F.lit(list(prior_labels))).alias("label")
    )
    example_count = train.count() + len(prior_labels)
    examples = (
        train.unionByName(priors, allowMissingColumns=True)
        .repartition(math.ceil(example_count / _ROWS_PER_TASK), "item_key")
        .sortWithinPartitions("item_key", "label")
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator.setParams(
        regParam=l2_penalty / example_count, standardization=False, maxIter=_ITERATIONS
    )
    Pipeline(stages=[hasher, estimator]).fit(examples).save(f"{path}/pipeline")


def _predict(features: DataFrame, path: str) -> DataFrame:
    return PipelineModel.load(f"{path}/pipeline").transform(features)


def _prepare_allowed_features(items: DataFrame) -> DataFrame:
    return _with_features(items.filter("allowed_amount IS NULL OR allowed_amount > 0"))


def _predict_allowed(features: DataFrame, path: str) -> DataFrame:
    predicted = F.col("charge_amount").cast("double") * F.exp("prediction")
    return _predict(features, path).select(
        "item_key",
        "split",
        "charge_amount",
        "allowed_amount",
        predicted.alias("predicted_allowed"),
    )


def score_allowed(items: DataFrame, path: str) -> DataFrame:
    """Predict the allowed amount of paid and pending items with the model stored at ``path``."""
    return _predict_allowed(_prepare_allowed_features(items), path)


def train_allowed_model(items: DataFrame, path: str) -> DataFrame:
    """Train and evaluate the allowed-amount model, and return the scored items.

    The model is a ridge regression on the log of the allowed-to-charge ratio. It is saved to
    ``path``, which must be a new directory.
    """
    features = materialize(_prepare_allowed_features(items))
    allowed_ratio = ratio("allowed_amount", "charge_amount")
    _fit(
        features,
        F.log(allowed_ratio),
        [0.0],
        LinearRegression(solver="l-bfgs"),
        0.2,
        path,
    )
    scores = _predict_allowed(features, path)

    allowed, charge = (
        F.col(name).cast("double") for name in ("allowed_amount", "charge_amount")
    )
    baseline_ratio = (
        features.filter("split = 'train'")
        .agg(F.sum(allowed) / F.sum(charge))
        .first()[0]
    )
    errors = {
        "median_error": F.abs(F.col("predicted_allowed") / allowed - 1),
        "flat_share_median_error": F.abs(charge * F.lit(baseline_ratio) / allowed - 1),
    }
    medians = [
        F.percentile_approx(error, 0.5).alias(name) for name, error in errors.items()
    ]
    metrics = scores.filter("split = 'test'").agg(*medians).first()
    save_metrics(items.sparkSession, path, metrics.asDict())
    return scores


def _predict_denials(features: DataFrame, path: str) -> DataFrame:
    return _predict(features, path).select(
        "item_key",
        "split",
        (F.col("allowed_amount") == 0).alias("denied"),
        vector_to_array("probability")[1].alias("denial_probability"),
    )


def score_denials(items: DataFrame, path: str) -> DataFrame:
    """Predict each item's denial (zero allowed amount) probability with the model at ``path``."""
    return _predict_denials(_with_features(items), path)


def train_denial_model(items: DataFrame, path: str) -> DataFrame:
    """Train and evaluate a logistic regression denial model, and return the scored items.

    The model is saved to ``path``, which must be a new directory.
    """
    features = materialize(_with_features(items))
    denied = (F.col("allowed_amount") == 0).cast("double")
    _fit(features, denied, [0.0, 1.0], LogisticRegression(family="binomial"), 2.0, path)
    scores = _predict_denials(features, path)

    holdout = scores.filter("split = 'test'").withColumn(
        "label", F.col("denied").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="denial_probability").evaluate(
        holdout
    )
    save_metrics(items.sparkSession, path, {"area_under_roc": auc})
    return scores


def build_provider_features(items: DataFrame) -> DataFrame:
    """Compute :data:`SEGMENT_FEATURES` per provider from adjudicated items with positive charges."""
    adjudicated_items = items.dropna(
        subset=["service_provider", "allowed_amount"]
    ).filter("charge_amount > 0")
    totals = adjudicated_items.groupBy("service_provider").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("oi_in_network") == "Y").alias("in_network"),
        F.sum("charge_amount").alias("charged"),
        F.sum("allowed_amount").alias("allowed"),
    )
    return totals.select(
        "service_provider",
        F.log(ratio("charged", "items")).alias("log_mean_charge"),
        ratio("allowed", "charged").alias("allowed_ratio"),
        ratio("in_network", "items").alias("in_network_share"),
    )


def segment_providers(
    items: DataFrame, centroids_table: Table, num_segments: int = 5, num_inits: int = 4
) -> DataFrame:
    """Cluster providers on their standardised features and store each segment's centroid.

    K-means finds a local optimum, so the lowest-cost model of ``num_inits`` runs is kept.
    """
    spark = items.sparkSession
    providers = materialize(build_provider_features(items))
    provider_count, *feature_stats = providers.agg(
        F.count("*"),
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_FEATURES),
    ).first()
    if provider_count:
        scaled_features = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
        ]
        features = providers.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        estimators = [
            KMeans(k=num_segments, seed=seed, predictionCol="segment")
            for seed in range(num_inits)
        ]
        models = run_concurrently(
            spark, *(partial(estimator.fit, features) for estimator in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(features).drop("features")
    else:
        assignments = providers.withColumn("segment", F.lit(0))
    means = [F.avg(name).alias(name) for name in SEGMENT_FEATURES]
    centroids_table.replace(
        assignments.groupBy("segment").agg(F.count("*").alias("providers"), *means)
    )
    return assignments
