"""Run diagnostics: data leakage, error rates by slice, top errors and agreement between runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.cluster import broadcast_if_small, materialize
from lurescope.functions.expressions import or_unknown, sum_where
from lurescope.functions.labels import class_counts, is_legitimate, is_phishing
from lurescope.functions.text import clean_text, digest, has_text, preview
from lurescope.functions.urls import has_url
from lurescope.operators.features import as_content, with_context_features
from lurescope.operators.metrics import (
    EVEN_THRESHOLD,
    SCREENING_THRESHOLD,
    confusion_aggregates,
    logit_margin,
)
from lurescope.operators.relational import top_per_group
from lurescope.word_lists import WordLists


def find_leaked_texts(holdout: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count each run's holdout emails whose text also appears in rows that no run holds out."""
    digests = corpus.select(
        "email_id", "label", F.when(has_text("text"), digest("text")).alias("digest")
    )
    # After this join, training rows have a null run and IDs not in the corpus have a null label.
    digest_counts = (
        digests.join(
            holdout.select("run_name", "email_id").distinct(), "email_id", "full"
        )
        .groupBy("digest", "run_name", "label")
        .agg(F.count("*").alias("n"))
    )
    # Each digest has one row per run and label, so duplicate texts cannot skew the window.
    train_label = F.when(
        F.col("run_name").isNull() & F.col("digest").isNotNull(), F.col("label")
    )
    holdout_counts = digest_counts.withColumn(
        "trained_as", F.collect_set(train_label).over(Window.partitionBy("digest"))
    ).where(F.col("run_name").isNotNull())
    checks = {
        "n_missing": F.col("label").isNull(),
        "n_leaked": F.size("trained_as") > 0,
        "n_other_label": F.size(F.array_remove("trained_as", F.col("label"))) > 0,
    }
    return (
        holdout_counts.groupBy("run_name")
        .agg(
            F.sum("n").alias("n_held_out"),
            *(
                sum_where(condition, "n").alias(name)
                for name, condition in checks.items()
            ),
        )
        .withColumn("passed", (F.col("n_leaked") == 0) & (F.col("n_missing") == 0))
    )


def errors_by_slice(
    scores: DataFrame,
    corpus: DataFrame,
    word_lists: WordLists,
    threshold: float = SCREENING_THRESHOLD,
) -> DataFrame:
    """Report false positives and negatives by run, language, financial context and URL presence."""
    slices = with_context_features(as_content(corpus), word_lists).select(
        "email_id",
        or_unknown("lang"),
        "context.financial_context",
        has_url(clean_text("content")).alias("has_url"),
    )
    group_cols = ["run_name", "lang", "financial_context", "has_url"]
    return (
        scores.join(slices, "email_id")
        .groupBy(*group_cols)
        .agg(*class_counts(), *confusion_aggregates(F.col("score") >= threshold))
        .select(
            *group_cols,
            "n_legit",
            "n_phish",
            "fp",
            "fn",
            F.try_divide("fp", "n_legit").alias("false_positive_rate"),
            F.try_divide("fn", "n_phish").alias("miss_rate"),
        )
    )


def most_confident_errors(
    scores: DataFrame,
    corpus: DataFrame,
    top_k: int = 20,
    threshold: float = SCREENING_THRESHOLD,
) -> DataFrame:
    """Return each run's `top_k` most confident errors of each kind, with a text preview."""
    score = F.col("score")
    errors = (
        scores.where((score >= threshold) != is_phishing())
        .withColumn(
            "kind",
            F.when(is_legitimate(), "false_positive").otherwise("false_negative"),
        )
        .withColumn("confidence", F.when(is_legitimate(), score).otherwise(-score))
    )
    order_by = [F.desc("confidence"), F.asc("email_id")]
    top_errors = materialize(
        top_per_group(errors, ["run_name", "kind"], order_by, top_k)
    )
    error_ids = broadcast_if_small(top_errors.select("email_id"), top_errors.count())
    all_previews = corpus.select("email_id", preview("text").alias("preview"))
    error_previews = all_previews.join(error_ids, "email_id", "left_semi")
    return top_errors.join(error_previews, "email_id", "left").select(
        "run_name", "kind", "rank", "email_id", "score", "preview"
    )


def pairwise_run_agreement(
    holdout: DataFrame, threshold: float = EVEN_THRESHOLD
) -> DataFrame:
    """For each pair of runs, count shared emails that both, one or neither classified correctly.

    Emails are first aggregated by their pattern of per-run outcomes. Runs are paired only within
    those patterns, whose number depends on the number of runs rather than the email volume.
    """
    predicted = F.coalesce(F.col("score") >= threshold, logit_margin() > 0)
    patterns = (
        holdout.withColumn("right", predicted.cast("int") == F.col("label"))
        .dropna(subset="right")
        .groupBy("email_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("run_name", "right"))).alias("outcomes")
        )
        .groupBy("outcomes")
        .agg(F.count("*").alias("n"))
    )
    remaining_outcomes = F.slice("outcomes", F.col("at") + 2, F.size("outcomes"))
    pairs = patterns.select("*", F.posexplode("outcomes").alias("at", "a")).select(
        "n", "a", F.explode(remaining_outcomes).alias("b")
    )
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    conditions = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    run_cols = F.col("a.run_name").alias("run_a"), F.col("b.run_name").alias("run_b")
    return pairs.groupBy(*run_cols).agg(
        F.sum("n").alias("n_shared"),
        *(
            sum_where(condition, "n").alias(name)
            for name, condition in conditions.items()
        ),
    )
