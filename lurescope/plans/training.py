"""Jobs that train, evaluate and save the three models of the cascade.

The jobs share a workspace (`output`), where each writes its model and a report.json. The
workspace's meta_model folder is a complete bundle, ready for the scoring jobs. The corpus is read
from the input tables, unless `corpus_dir` points to the output of `build_corpus`.
"""

from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import run_concurrently, create_local_df
from lurescope.models.forest import fit_forest, get_feature_importances
from lurescope.plans.stages import meta_stage, text_stage, url_stage
from lurescope.plans.stages.reports import rank_features_by_weight
from lurescope.plans.stages.split_stage import TrainingSet
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources.tables import find_table, read_table


def _training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    corpus_dir: str | None = None,
) -> TrainingSet:
    return TrainingSet.load(
        Workspace.at(spark, output), corpus_dir or data_dir, data_dir
    )


def train_text_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Train the calibrated text model and compare it with the uncalibrated model."""
    return text_stage.run(_training_set(spark, data_dir, output, corpus_dir))


def train_url_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    corpus_dir: str | None = None,
    max_per_pattern: int | None = None,
) -> DataFrame:
    """Train the random forest on URL features and evaluate it on gate_cases, if present.

    Uses all training rows, unless `max_per_pattern` caps the rows with identical features.
    """
    has_cases = find_table(spark, data_dir, "gate_cases")
    cases = read_table(spark, data_dir, "gate_cases") if has_cases else None
    return url_stage.run(
        _training_set(spark, data_dir, output, corpus_dir), cases, max_per_pattern
    )


def train_meta_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Train the meta model on the scores of the two base models saved in the workspace `output`.

    If no workspace is given, the base models are first trained in a new one.
    """
    if output:
        Workspace(spark, output).require(*meta_stage.BASE_MODELS)
    data = _training_set(spark, data_dir, output, corpus_dir)
    if not output:
        run_concurrently(spark, lambda stage: stage.run(data), [text_stage, url_stage])
    return meta_stage.run(data)


def calibrated_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text model and score the whole corpus; only the 'test' rows are out of sample."""
    data = _training_set(spark, data_dir)
    scored = text_stage.score_before_and_after_calibration(
        data.rows, *text_stage.fit(data)
    )
    return scored.select(
        "email_id", "label", "split", "probability_before", "probability"
    )


def url_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and rank the URL features by importance, to check that none dominates."""
    data = _training_set(spark, data_dir)
    forest = fit_forest(
        url_stage.get_rows_with_links(data.train, data.lists), data.split.seed
    )
    importances = get_feature_importances(forest)
    rows = [
        {"feature": name, "importance": importances[name], "rank": rank}
        for rank, name in enumerate(rank_features_by_weight(importances), 1)
    ]
    return create_local_df(spark, rows, "feature string, importance double, rank int")
