"""Holdout evaluation metrics, stored alongside the fitted model."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from siltworks.sources.files import HadoopPath

log = logging.getLogger(__name__)

_METRICS_FILE = "measures.json"


def save_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and save them in ``model_dir``."""
    log.info("held-out measures of %s: %s", model_dir, metrics)
    HadoopPath(spark, model_dir).publish_text(_METRICS_FILE, json.dumps(metrics))


def read_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Read the metrics saved in ``model_dir``."""
    return json.loads((HadoopPath(spark, model_dir) / _METRICS_FILE).read_text())
