"""Ranking metrics computed without sorting all of a run's scores in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.cluster import materialize
from lurescope.functions.expressions import nested_literal, count_at_most
from lurescope.functions.labels import class_counts, is_phishing
from lurescope.operators.relational import SALTS, join_salted, running_totals

RECALL_TARGET_PCT = 95

_N_QUANTILES = 500


def roc_points(scores: DataFrame) -> DataFrame:
    """Return class counts per run and distinct score, with `tp` and `fp` at that threshold."""
    counts_by_score = scores.groupBy("run_name", "score").agg(*class_counts())
    return running_totals(
        counts_by_score,
        ["run_name"],
        [F.desc("score")],
        {"tp": "n_phish", "fp": "n_legit"},
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute the exact AUC per run, counting ties as half. AUC is null for single-class runs."""
    n_phish = F.sum("n_phish")
    n_legit = F.sum("n_legit")
    u_statistic = F.sum(F.col("n_legit") * (F.col("tp") - F.col("n_phish") / 2))
    return (
        roc_points(scores)
        .groupBy("run_name")
        .agg(
            n_phish.alias("n_phish"),
            n_legit.alias("n_legit"),
            F.try_divide(u_statistic, n_phish.cast("double") * n_legit).alias("auc"),
        )
    )


def threshold_for_recall(
    scores: DataFrame, target_pct: int = RECALL_TARGET_PCT
) -> DataFrame:
    """Return each run's highest threshold that meets the target recall, with its metrics."""
    n_phish = F.col("all_tp")
    candidates = roc_points(scores).where(
        (n_phish > 0) & (100 * F.col("tp") >= target_pct * n_phish)
    )
    tp, fp = F.min("tp"), F.min("fp")
    return candidates.groupBy("run_name").agg(
        F.max("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        (tp / F.max(n_phish)).alias("recall"),
    )


def _histogram(scores: DataFrame) -> DataFrame:
    """Return class counts per run and score bin. `passed` and `between` define the bin order.

    Bin edges are quantiles of the run's phishing scores. Scores equal to an edge get a separate
    bin, so a bin between two edges has few phishing rows regardless of the score distribution.
    """
    # Salt by partition ID because many rows may be identical in all three columns.
    salt = (F.spark_partition_id() % SALTS).alias("salt")
    scores = materialize(scores.select("run_name", "label", "score", salt))
    probabilities = nested_literal(
        [i / _N_QUANTILES for i in range(_N_QUANTILES + 1)], "array<double>"
    )
    quantiles = F.percentile_approx(
        F.when(is_phishing(), F.col("score")), probabilities
    )
    bin_edges = materialize(
        scores.groupBy("run_name").agg(F.array_distinct(quantiles).alias("cuts"))
    )
    return (
        join_salted(scores, bin_edges, "run_name", bin_edges.count() * _N_QUANTILES)
        .withColumn(
            "passed", count_at_most(F.col("cuts"), F.col("score"), _N_QUANTILES + 1)
        )
        .withColumn(
            "between", ~F.get("cuts", F.col("passed") - 1).eqNullSafe(F.col("score"))
        )
        .groupBy("run_name", "passed", "between")
        .agg(*class_counts())
    )


def bounded_area_under_roc(scores: DataFrame) -> DataFrame:
    """Approximate each run's AUC from a fixed-size histogram, with bounds on the exact value.

    Only pairs in the same bin between two edges have an unknown order, about one in 500.
    """
    lower_bins = (
        Window.partitionBy("run_name")
        .orderBy("passed", "between")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_phish = F.col("n_phish").cast("double")
    n_pairs = F.sum(n_phish) * F.sum("n_legit")
    u_statistic = F.sum(n_phish * (F.col("legit_below") + F.col("n_legit") / 2))
    error_bound = F.sum(
        F.when(F.col("between"), n_phish * F.col("n_legit") / 2).otherwise(0)
    )
    return (
        _histogram(scores)
        .withColumn("legit_below", F.zeroifnull(F.sum("n_legit").over(lower_bins)))
        .groupBy("run_name")
        .agg(
            F.sum("n_phish").alias("n_phish"),
            F.sum("n_legit").alias("n_legit"),
            F.try_divide(u_statistic, n_pairs).alias("auc"),
            F.try_divide(u_statistic - error_bound, n_pairs).alias("auc_low"),
            F.try_divide(u_statistic + error_bound, n_pairs).alias("auc_high"),
        )
    )
