"""URL model training stage. Emails without links carry no URL signal and are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import run_concurrently, materialize, create_local_df
from lurescope.models.forest import (
    URL_INPUTS,
    Forest,
    export_nodes,
    fit_forest,
    get_feature_importances,
)
from lurescope.operators.features import as_content, with_clean_text, with_url_features
from lurescope.operators.gate import evaluate_probes
from lurescope.plans.stages.reports import (
    rank_features_by_weight,
    confusion_matrix,
    format_metrics,
    save_report,
    evaluate_at_thresholds,
)
from lurescope.plans.stages.split_stage import TrainingSet
from lurescope.sources import bundle
from lurescope.word_lists import WordLists

AUC_TARGET = 0.92
THRESHOLD_PCT = 50

_RESULT_SCHEMA = (
    "n_with_url bigint, n_skipped bigint, n_train bigint, n_test bigint, tn bigint, fp bigint, "
    "fn bigint, tp bigint, auc double, precision double, recall double, meets_target boolean"
)


def get_rows_with_links(df: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return `label`, `split` and `links` for rows that contain at least one URL."""
    features_df = with_url_features(with_clean_text(as_content(df)), word_lists)
    return features_df.where("links.has_url").select("label", "split", "links")


def _evaluate(dataset: TrainingSet, features_df: DataFrame, forest: Forest) -> dict:
    test_df = features_df.where(F.col("split") == "test")
    (result,) = evaluate_at_thresholds(
        test_df.withColumn("score", forest.score(F.col("links"))), [THRESHOLD_PCT]
    )
    n_with_url = features_df.count()
    return result | {
        "n_with_url": n_with_url,
        "n_skipped": dataset.split.n_rows - n_with_url,
        "n_train": n_with_url - result["n"],
        "n_test": result["n"],
        "meets_target": result["auc"] is not None and result["auc"] >= AUC_TARGET,
    }


def _summarize_probes(
    cases: DataFrame | None, forest: Forest, word_lists: WordLists
) -> dict | None:
    if cases is None:
        return None
    counts = F.count("*").alias("n_probes"), F.count_if("passed").alias("n_passed")
    return evaluate_probes(cases, forest, word_lists).agg(*counts).first().asDict()


def _build_report(
    result: dict, importances: dict[str, float], probes: dict | None
) -> dict:
    return {
        "model": "url_model",
        "feature_order": URL_INPUTS,
        "counts": format_metrics(
            result, "n_with_url", "n_skipped", "n_train", "n_test"
        ),
        "metrics": format_metrics(result, "auc", "precision", "recall", "meets_target"),
        "confusion_matrix": confusion_matrix(result),
        "feature_importances": format_metrics(
            importances, *rank_features_by_weight(importances)
        ),
        "probes": probes,
    }


def run(
    dataset: TrainingSet,
    cases: DataFrame | None = None,
    max_per_pattern: int | None = None,
) -> DataFrame:
    """Fit and save the URL model, then evaluate it on the test set and any probes in `cases`."""
    workspace = dataset.workspace
    spark = dataset.workspace.spark
    features_df = materialize(get_rows_with_links(dataset.rows, dataset.lists))
    mllib_model = fit_forest(
        features_df.where(F.col("split") == "train"),
        dataset.split.seed,
        max_per_pattern,
    )
    with workspace.publish("url_model", workspace.require("split")) as version_dir:
        bundle.save_trees(
            export_nodes(spark, mllib_model, f"{version_dir}/mllib"), version_dir
        )
        forest = bundle.load_forest(spark, version_dir)
        tasks = lambda: _evaluate(
            dataset, features_df, forest
        ), lambda: _summarize_probes(cases, forest, dataset.lists)
        result, probes = run_concurrently(spark, lambda task: task(), tasks)
        save_report(
            spark,
            version_dir,
            _build_report(result, get_feature_importances(mllib_model), probes),
        )
    return create_local_df(spark, [result], _RESULT_SCHEMA)
