"""Classification metrics per model run, each from a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.expressions import ratio, sigmoid, softplus
from lurescope.functions.labels import CLASS_NAMES, is_legitimate, is_phishing

# The first-stage threshold is below 0.5 because a false negative costs more than a false positive.
SCREENING_THRESHOLD = 0.35
EVEN_THRESHOLD = 0.5
CASCADE_THRESHOLDS_PCT = (20, 35, 50, 60)

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
RATES = ("accuracy", "precision", "recall", "f1")


def clean_holdout_rows(holdout_df: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns, drop rows with nulls in them and deduplicate by run and email."""
    df = holdout_df.select("run_name", "email_id", *required_cols)
    for name in required_cols:
        df = df.where(F.col(name).isNotNull())
    return df.dropDuplicates(["run_name", "email_id"])


def confusion_aggregates(predicted: Column) -> list[Column]:
    """Return the tn, fp, fn and tp aggregates for a boolean phishing prediction."""
    outcomes = (
        is_legitimate() & ~predicted,
        is_legitimate() & predicted,
        is_phishing() & ~predicted,
        is_phishing() & predicted,
    )
    return [
        F.count_if(outcome).alias(name)
        for name, outcome in zip(CONFUSION_COLUMNS, outcomes)
    ]


def _rates(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    return {
        "accuracy": ratio(tp + tn, tn + fp + fn + tp),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1, computed from the confusion matrix columns."""
    return counts_df.withColumns(_rates(*map(F.col, CONFUSION_COLUMNS)))


def brier(probability: Column) -> Column:
    return F.avg((probability - F.col("label")) ** 2)


def recall_at(probability: Column, threshold: float) -> Column:
    return ratio(
        F.count_if(is_phishing() & (probability >= threshold)),
        F.count_if(is_phishing()),
    )


def metrics_at_threshold(
    scores_df: DataFrame, threshold: float = SCREENING_THRESHOLD
) -> DataFrame:
    """Compute the row count, confusion matrix and classification metrics for each run."""
    counts_df = scores_df.groupBy("run_name").agg(
        F.count("*").alias("n"), *confusion_aggregates(F.col("score") >= threshold)
    )
    return with_rates(counts_df)


def format_metrics_documents(metrics_df: DataFrame, threshold: float) -> DataFrame:
    """Nest and round the output of `metrics_at_threshold` for JSON export."""
    labels = F.lit(list(CLASS_NAMES))
    matrix = F.array(F.array("tn", "fp"), F.array("fn", "tp"))
    return metrics_df.select(
        "run_name",
        "n",
        F.lit(threshold).alias("threshold"),
        F.struct(*(F.bround(rate, 4).alias(rate) for rate in RATES)).alias("metrics"),
        F.struct(labels.alias("labels"), matrix.alias("matrix")).alias(
            "confusion_matrix"
        ),
    )


def sweep_thresholds(
    scores_df: DataFrame, thresholds_pct: Sequence[int] = CASCADE_THRESHOLDS_PCT
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each run at each threshold."""
    threshold_stats = [
        F.struct(
            F.lit(percent).alias("threshold_pct"),
            *confusion_aggregates(F.col("score") >= percent / 100),
        )
        for percent in thresholds_pct
    ]
    counts_df = scores_df.groupBy("run_name").agg(
        F.array(*threshold_stats).alias("lines")
    )
    return with_rates(counts_df.select("run_name", F.inline("lines"))).drop(
        "accuracy", "f1"
    )


def compare_calibration(
    scores_df: DataFrame, threshold: float = SCREENING_THRESHOLD
) -> DataFrame:
    """Compute each run's Brier score and recall before and after calibration."""
    stage_stats = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n"),
            brier(probability).alias("brier"),
            recall_at(probability, threshold).alias("recall"),
        )
        for stage, probability in (
            ("before", sigmoid(F.col("margin"))),
            ("after", F.col("score")),
        )
    ]
    return (
        scores_df.groupBy("run_name")
        .agg(F.array(*stage_stats).alias("lines"))
        .select("run_name", F.inline("lines"))
    )


def report_by_class(
    scores_df: DataFrame, threshold: float = EVEN_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, f1 and support, macro/weighted averages and accuracy."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    legit_rates = _rates(tp, fn, fp, tn)
    phish_rates = _rates(tn, fp, fn, tp)
    n_legit = tn + fp
    n_phish = fn + tp
    n = tn + fp + fn + tp
    rate_names = ("precision", "recall", "f1")
    macro_avg = {
        rate: (legit_rates[rate] + phish_rates[rate]) / 2 for rate in rate_names
    }
    weighted_avg = {
        rate: ratio(legit_rates[rate] * n_legit + phish_rates[rate] * n_phish, n)
        for rate in rate_names
    }
    report_rows = [
        F.struct(
            F.lit(name).alias("line"),
            *(
                rates.get(rate, F.lit(None)).cast("double").alias(rate)
                for rate in rate_names
            ),
            support.alias("support"),
        )
        for name, rates, support in (
            ("legitimate", legit_rates, n_legit),
            ("phishing", phish_rates, n_phish),
            ("accuracy", {"f1": phish_rates["accuracy"]}, n),
            ("macro avg", macro_avg, n),
            ("weighted avg", weighted_avg, n),
        )
    ]
    counts_df = scores_df.groupBy("run_name").agg(
        *confusion_aggregates(F.col("score") >= threshold)
    )
    return counts_df.select("run_name", F.inline(F.array(*report_rows)))


def logit_margin() -> Column:
    """Return the phishing logit minus the legitimate logit, or null unless `logits` has length 2."""
    return F.when(F.size("logits") == 2, F.get("logits", 1) - F.get("logits", 0))


def metrics_from_logits(holdout_df: DataFrame) -> DataFrame:
    """Compute cross-entropy, classification metrics and skipped-row counts for two-logit runs."""
    margin = F.col("margin")
    margins_df = holdout_df.select(
        "run_name",
        "email_id",
        "label",
        F.when(F.col("label").isNotNull(), logit_margin()).alias("margin"),
    )
    counts_df = (
        margins_df.dropDuplicates(["run_name", "email_id"])
        .groupBy("run_name")
        .agg(
            F.count(margin).alias("n"),
            F.count_if(margin.isNull()).alias("n_skipped"),
            F.avg(softplus(F.when(is_phishing(), -margin).otherwise(margin))).alias(
                "loss"
            ),
            *confusion_aggregates(margin > 0),
        )
    )
    return with_rates(counts_df.where(F.col("n") > 0)).drop(*CONFUSION_COLUMNS)
