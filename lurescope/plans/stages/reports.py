"""Helpers for evaluating a model on held-out data and saving the report alongside it."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import materialize
from lurescope.errors import UnusableDataError
from lurescope.functions.labels import CLASS_NAMES
from lurescope.operators.metrics import sweep_thresholds
from lurescope.operators.ranking import area_under_roc
from lurescope.sources import store

log = logging.getLogger(__name__)


def evaluate_at_thresholds(
    scores: DataFrame, thresholds_pct: Sequence[int]
) -> list[dict]:
    """Evaluate `score` against `label` at each threshold.

    Each result holds the row count `n`, confusion matrix counts, precision, recall and AUC.
    """
    run_df = materialize(
        scores.select(F.lit("held-out").alias("run_name"), "label", "score")
    )
    auc_df = area_under_roc(run_df).withColumn("n", F.col("n_phish") + F.col("n_legit"))
    rows = sweep_thresholds(run_df, thresholds_pct).join(auc_df, "run_name").collect()
    if not rows:
        raise UnusableDataError("No held-out row is left to judge the model on.")
    return sorted((row.asDict() for row in rows), key=lambda row: row["threshold_pct"])


def format_metrics(result: Mapping, *names: str) -> dict:
    """Select the named metrics from `result`, rounding floats to four decimal places."""
    return {
        name: (
            round(result[name], 4) if isinstance(result[name], float) else result[name]
        )
        for name in names
    }


def confusion_matrix(result: Mapping) -> dict:
    """Build a confusion matrix with true classes as rows and predicted classes as columns."""
    matrix = [[result["tn"], result["fp"]], [result["fn"], result["tp"]]]
    return {"labels": CLASS_NAMES, "matrix": matrix}


def rank_features_by_weight(weights: Mapping[str, float]) -> list[str]:
    """Return feature names sorted by descending absolute weight."""
    return sorted(weights, key=lambda name: (-abs(weights[name]), name))


def save_report(spark: SparkSession, model_dir: str, report: dict) -> None:
    store.write_json(spark, f"{model_dir}/report.json", report)
    log.info("Saved %s in %s: %s", report["model"], model_dir, report["metrics"])
