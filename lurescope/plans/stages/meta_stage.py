"""Meta model training stage.

The text and URL models give overly optimistic scores on their own training data. To avoid
leakage, the meta model trains on part of their held-out rows and is evaluated on the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import materialize, create_local_df
from lurescope.errors import UnusableDataError
from lurescope.models.meta import META_INPUTS, MetaModel, Regression, fit_meta_model
from lurescope.operators.cascade import with_meta_inputs
from lurescope.operators.features import as_content
from lurescope.operators.splits import sum_class_sizes
from lurescope.plans.stages.reports import (
    rank_features_by_weight,
    confusion_matrix,
    format_metrics,
    save_report,
    evaluate_at_thresholds,
)
from lurescope.plans.stages.split_stage import TrainingSet
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources import bundle
from lurescope.sources.tables import read_table

BASE_MODELS = ("text_model", "url_model")
THRESHOLDS_PCT = (50, 60)

_RESULT_SCHEMA = (
    "threshold_pct int, n_meta_train bigint, n_meta_test bigint, tn bigint, fp bigint, fn bigint, "
    "tp bigint, precision double, recall double, auc double"
)


def _get_base_model_dirs(workspace: Workspace) -> dict[str, str]:
    """Return the text and URL model directories; both must be trained on the current split."""
    model_dirs = workspace.require(*BASE_MODELS)
    split_inputs = workspace.require("split")
    stale_stages = [
        stage for stage in model_dirs if not workspace.finished(stage, split_inputs)
    ]
    if stale_stages:
        raise UnusableDataError(
            f"Retrain {' and '.join(stale_stages)} first: the split has changed, so the held-out rows "
            "are no longer unseen."
        )
    return model_dirs


def _evaluate(
    dataset: TrainingSet, holdout_df: DataFrame, model: MetaModel
) -> list[dict]:
    test_df = holdout_df.where(F.col("role") == "meta_test")
    results = evaluate_at_thresholds(
        test_df.withColumn("score", model.probability(F.col("inputs"))), THRESHOLDS_PCT
    )
    n_meta_train = sum(sum_class_sizes(dataset.split.meta_fold_sizes).values())
    return [
        result | {"n_meta_train": n_meta_train, "n_meta_test": result["n"]}
        for result in results
    ]


def _build_report(results: list[dict], uncalibrated: Regression) -> dict:
    coefficients = dict(zip(META_INPUTS, uncalibrated.weights))
    return {
        "model": "meta_model",
        "feature_order": META_INPUTS,
        "counts": format_metrics(results[0], "n_meta_train", "n_meta_test"),
        "metrics": format_metrics(results[0], "auc"),
        "thresholds": [
            format_metrics(result, "threshold_pct", "precision", "recall")
            | {"confusion_matrix": confusion_matrix(result)}
            for result in results
        ],
        "coefficients": format_metrics(
            coefficients, *rank_features_by_weight(coefficients)
        ),
    }


def run(dataset: TrainingSet) -> DataFrame:
    """Fit and evaluate the meta model, then save it together with its two base models."""
    workspace = dataset.workspace
    spark = dataset.workspace.spark
    model_dirs = _get_base_model_dirs(workspace)
    text_model = bundle.load_text_model(spark, model_dirs["text_model"], dataset.lists)
    forest = bundle.load_forest(spark, model_dirs["url_model"])
    holdout_df = with_meta_inputs(
        as_content(dataset.test), text_model, forest, dataset.lists
    )
    holdout_df = materialize(
        holdout_df.select("label", "inputs", "role", F.col("meta_fold").alias("fold"))
    )
    train_df = holdout_df.where(F.col("role") == "meta_train")
    model, uncalibrated = fit_meta_model(train_df, dataset.split.meta_fold_sizes)
    results = _evaluate(dataset, holdout_df, model)
    with workspace.publish("meta_model", model_dirs) as version_dir:
        bundle.save_ensembles(spark, version_dir, text_model, model)
        bundle.save_trees(
            read_table(spark, model_dirs["url_model"], "model_trees"), version_dir
        )
        save_report(spark, version_dir, _build_report(results, uncalibrated))
    return create_local_df(spark, results, _RESULT_SCHEMA)
