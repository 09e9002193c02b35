"""Jobs that evaluate model runs using their logged holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import materialize, new_scratch_path
from lurescope.models.isotonic import with_isotonic_calibration
from lurescope.models.sigmoid import fit_sigmoids
from lurescope.operators import metrics, ranking, run_audits
from lurescope.sources import store
from lurescope.sources.tables import read_mail, read_table, read_word_lists


def _read_holdout_scores(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> DataFrame:
    return metrics.clean_holdout_rows(
        read_table(spark, data_dir, "holdout_scores"), "label", *value_cols
    )


def binary_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = metrics.SCREENING_THRESHOLD,
) -> DataFrame:
    """Compute each run's confusion matrix and rates, and write one JSON report per run."""
    metrics_df = materialize(
        metrics.metrics_at_threshold(
            _read_holdout_scores(spark, data_dir, "score"), threshold
        )
    )
    reports_df = metrics.format_metrics_documents(metrics_df, threshold).withColumn(
        "run", F.col("run_name")
    )
    with store.new_version(
        spark, output or new_scratch_path(spark, "metrics")
    ) as version_dir:
        reports_df.write.partitionBy("run").json(version_dir)
    return metrics_df


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at each of the cascade's thresholds."""
    return metrics.sweep_thresholds(_read_holdout_scores(spark, data_dir, "score"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each run."""
    return metrics.report_by_class(_read_holdout_scores(spark, data_dir, "score"))


def calibration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's Brier score and recall before and after calibration."""
    return metrics.compare_calibration(
        _read_holdout_scores(spark, data_dir, "margin", "score")
    )


def logit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate neural network runs, which log two logits instead of a probability."""
    return metrics.metrics_from_logits(read_table(spark, data_dir, "holdout_scores"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return ranking.area_under_roc(_read_holdout_scores(spark, data_dir, "score"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each run's ROC AUC without sorting its scores."""
    return ranking.bounded_area_under_roc(
        _read_holdout_scores(spark, data_dir, "score")
    )


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's highest threshold that achieves at least 95% phishing recall."""
    return ranking.threshold_for_recall(_read_holdout_scores(spark, data_dir, "score"))


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator for each run that has both classes and non-constant margins."""
    fits_df = fit_sigmoids(_read_holdout_scores(spark, data_dir, "margin"), "run_name")
    is_valid_fit = F.col("has_spread") & (F.col("n_phish") > 0) & (F.col("n_legit") > 0)
    return fits_df.where(is_valid_fit).drop("has_spread")


def fit_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibrator on each run's margins and apply it to that run's rows."""
    return with_isotonic_calibration(
        _read_holdout_scores(spark, data_dir, "margin"), "run_name"
    ).drop("label")


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for holdout texts that may have leaked into its training data."""
    return run_audits.find_leaked_texts(
        read_table(spark, data_dir, "holdout_scores"),
        read_table(spark, data_dir, "corpus"),
    )


def error_rates_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error rates by data slice to expose bias hidden by overall metrics."""
    corpus_df = read_mail(spark, data_dir, "corpus")
    word_lists = read_word_lists(spark, data_dir)
    return run_audits.errors_by_slice(
        _read_holdout_scores(spark, data_dir, "score"), corpus_df, word_lists
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's top 20 false positives and top 20 false negatives by confidence."""
    return run_audits.most_confident_errors(
        _read_holdout_scores(spark, data_dir, "score"),
        read_table(spark, data_dir, "corpus"),
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise on the emails both scored, to see if a costlier model is justified."""
    return run_audits.pairwise_run_agreement(
        read_table(spark, data_dir, "holdout_scores")
    )
