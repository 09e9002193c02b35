"""Model validation against regression cases with tester-defined risk bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.expressions import nested_literal, let
from lurescope.functions.text import clean_text, preview
from lurescope.functions.urls import has_url
from lurescope.models.forest import Forest
from lurescope.operators.cascade import Cascade, guard_stage, score_mail, with_url_score
from lurescope.operators.features import as_content
from lurescope.word_lists import WordLists

MAX_CASE_GROUPS = 10_000
# Default risk bounds per group, applied to cases that set neither bound.
GROUP_MAX_RISK = {
    "must_be_legitimate": 45,
    "french_legitimate": 45,
    "legitimate_with_links": 40,
    "url_probe_legitimate": 15,
}
GROUP_MIN_RISK = {
    "must_be_phishing": 70,
    "french_phishing": 70,
    "url_probe_phishing": 85,
}


def is_probe() -> Column:
    """Check whether a case is a URL-only probe for the URL model rather than a full email."""
    return F.col("case_group").startswith("url_probe")


def _breaches(risk: Column) -> dict[str, Column]:
    """Return risk bound violation flags. Bounds are inclusive, and null bounds are ignored."""
    return {
        "too_high": F.coalesce(risk > F.col("max_risk"), F.lit(False)),
        "too_low": F.coalesce(risk < F.col("min_risk"), F.lit(False)),
    }


def evaluate_cases(cases_df: DataFrame, cascade: Cascade) -> DataFrame:
    """Score the full-email cases and flag risk bound violations and forbidden reason codes."""
    emails_df = as_content(
        cases_df.where(~is_probe()).withColumn("preview", preview("text"))
    )
    forbidden_codes = F.transform("forbidden", lambda code: F.upper(F.trim(code)))
    return (
        score_mail(emails_df, cascade)
        .withColumns(_breaches(F.col("risk_score")))
        .withColumn(
            "forbidden_reason",
            F.coalesce(F.arrays_overlap("reasons", forbidden_codes), F.lit(False)),
        )
        .withColumn(
            "passed",
            ~(F.col("too_high") | F.col("too_low") | F.col("forbidden_reason")),
        )
    )


def evaluate_probes(cases_df: DataFrame, forest: Forest, lists: WordLists) -> DataFrame:
    """Score the URL-only cases with the URL model alone."""
    too_high, too_low = _breaches(100 * F.col("url_score")).values()
    return with_url_score(as_content(cases_df.where(is_probe())), forest, lists).select(
        "case_id",
        "case_group",
        "has_url",
        "url_score",
        (~too_high & ~too_low).alias("passed"),
    )


def with_case_status(cases_df: DataFrame) -> DataFrame:
    """Apply group defaults to cases without bounds and add a validation `status`.

    The status is 'bad_bounds' for missing or invalid bounds, 'unpassable' for a text that must
    score above 0 but always scores 0, and 'installed' otherwise.
    """
    min_risk = F.col("min_risk")
    max_risk = F.col("max_risk")
    is_unbounded = min_risk.isNull() & max_risk.isNull()

    def apply_group_default(bound: Column, group_defaults: dict[str, int]) -> Column:
        default_bound = F.try_element_at(
            nested_literal(group_defaults, "map<string,double>"), "case_group"
        )
        return F.when(is_unbounded, default_bound).otherwise(bound)

    def always_scores_zero(text: Column) -> Column:
        return F.when(is_probe(), ~has_url(text)).otherwise(
            guard_stage(text).isNotNull()
        )

    has_bad_bounds = (
        is_unbounded
        | ~min_risk.between(0, 100)
        | ~max_risk.between(0, 100)
        | (min_risk > max_risk)
    )
    is_unpassable = (min_risk > 0) & let(clean_text("text"), always_scores_zero)
    status = (
        F.when(has_bad_bounds, "bad_bounds")
        .when(is_unpassable, "unpassable")
        .otherwise("installed")
    )
    return cases_df.withColumns(
        {
            "max_risk": apply_group_default(max_risk, GROUP_MAX_RISK),
            "min_risk": apply_group_default(min_risk, GROUP_MIN_RISK),
        }
    ).withColumn("status", status)
