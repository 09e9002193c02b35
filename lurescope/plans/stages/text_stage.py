"""Text model training stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import create_local_df
from lurescope.models.text import TextModel, fit_calibrated_model
from lurescope.operators import metrics
from lurescope.operators.metrics import SCREENING_THRESHOLD
from lurescope.operators.ranking import RECALL_TARGET_PCT
from lurescope.plans.stages.reports import confusion_matrix, format_metrics, save_report
from lurescope.plans.stages.split_stage import TrainingSet
from lurescope.sources import bundle

_RESULT_SCHEMA = (
    "n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
    "precision double, recall double, f1 double, brier double, brier_before double, "
    "recall_before double, meets_target boolean"
)


def fit(dataset: TrainingSet) -> tuple[TextModel, TextModel]:
    """Fit the text model and return its calibrated and uncalibrated versions."""
    return fit_calibrated_model(dataset.train, dataset.split.fold_sizes, dataset.lists)


def score_before_and_after_calibration(
    df: DataFrame, model: TextModel, uncalibrated: TextModel
) -> DataFrame:
    """Add the calibrated `probability` and uncalibrated `probability_before` columns."""
    return model.score(uncalibrated.score(df, "probability_before"))


def _evaluate(dataset: TrainingSet, model: TextModel, uncalibrated: TextModel) -> dict:
    calibrated_prob = F.col("probability")
    uncalibrated_prob = F.col("probability_before")
    summary_df = score_before_and_after_calibration(
        dataset.test, model, uncalibrated
    ).agg(
        (dataset.split.n_rows - F.count("*")).alias("n_train"),
        F.count("*").alias("n_test"),
        *metrics.confusion_aggregates(calibrated_prob >= SCREENING_THRESHOLD),
        metrics.brier(calibrated_prob).alias("brier"),
        metrics.brier(uncalibrated_prob).alias("brier_before"),
        metrics.recall_at(uncalibrated_prob, SCREENING_THRESHOLD).alias(
            "recall_before"
        ),
    )
    result = metrics.with_rates(summary_df).first().asDict()
    return result | {"meets_target": result["recall"] >= RECALL_TARGET_PCT / 100}


def _build_report(result: dict) -> dict:
    return {
        "model": "text_model",
        "threshold": SCREENING_THRESHOLD,
        "counts": format_metrics(result, "n_train", "n_test"),
        "metrics": format_metrics(result, *metrics.RATES, "meets_target"),
        "calibration": format_metrics(
            result, "brier_before", "brier", "recall_before", "recall"
        ),
        "confusion_matrix": confusion_matrix(result),
    }


def run(dataset: TrainingSet) -> DataFrame:
    """Fit and save the text model, then reload and evaluate the saved copy."""
    workspace = dataset.workspace
    spark = dataset.workspace.spark
    model, uncalibrated = fit(dataset)
    with workspace.publish("text_model", workspace.require("split")) as version_dir:
        bundle.save_ensembles(spark, version_dir, model)
        result = _evaluate(
            dataset,
            bundle.load_text_model(spark, version_dir, dataset.lists),
            uncalibrated,
        )
        save_report(spark, version_dir, _build_report(result))
    return create_local_df(spark, [result], _RESULT_SCHEMA)
