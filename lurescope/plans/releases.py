"""Jobs that validate a model bundle on emails with known outcomes before release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.operators.features import as_content
from lurescope.operators.gate import evaluate_cases, evaluate_probes
from lurescope.operators.signal_audits import outcomes_by_exit, precision_by_rule
from lurescope.sources.bundle import load_cascade, load_forest
from lurescope.sources.tables import read_mail, read_word_lists


def _evaluate_gate_cases(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    cascade = load_cascade(spark, data_dir, model_dir)
    return evaluate_cases(read_mail(spark, data_dir, "gate_cases"), cascade)


def cascade_regression_gate(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate a bundle on all regression test cases and report whether each passes."""
    outcome_cols = ("too_high", "too_low", "forbidden_reason", "passed")
    results_df = _evaluate_gate_cases(spark, data_dir, model_dir)
    return results_df.select(
        "case_id", "case_group", "verdict", "risk_score", "reasons", *outcome_cols
    )


def gate_failures(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List a bundle's failed regression test cases with their predictions and email previews."""
    risk_cols = ("risk_score", "min_risk", "max_risk")
    failed_df = _evaluate_gate_cases(spark, data_dir, model_dir).where(~F.col("passed"))
    return failed_df.select(
        "case_id", "case_group", *risk_cols, "verdict", "reasons", "preview"
    )


def url_model_probes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the URL model on standalone URLs that are expected to score low or high."""
    forest = load_forest(spark, model_dir or data_dir)
    word_lists = read_word_lists(spark, data_dir)
    return evaluate_probes(read_mail(spark, data_dir, "gate_cases"), forest, word_lists)


def explanation_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each explanation rule's trigger frequency and precision on the corpus."""
    emails_df = as_content(read_mail(spark, data_dir, "corpus"))
    return precision_by_rule(emails_df, read_word_lists(spark, data_dir))


def cascade_exit_audit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the compute saved by early exits with the phishing they miss on the corpus."""
    cascade = load_cascade(spark, data_dir, model_dir)
    return outcomes_by_exit(as_content(read_mail(spark, data_dir, "corpus")), cascade)
