"""Validate supplemental emails against the rules used to generate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.expressions import nested_literal
from lurescope.functions.labels import LEGITIMATE, PHISHING, is_legitimate, is_phishing
from lurescope.functions.text import has_text
from lurescope.operators.features import with_all_features, with_clean_text
from lurescope.operators.relational import compute_once
from lurescope.word_lists import WordLists

BRANCH_LABELS = {
    "legit_notices": LEGITIMATE,
    "french_legit": LEGITIMATE,
    "phish_links": PHISHING,
    "french_phish": PHISHING,
}


def _validation_checks() -> dict[str, Column]:
    label = F.col("label")
    links = F.col("links")
    context = F.col("context")
    expected_label = F.coalesce(
        F.try_element_at(nested_literal(BRANCH_LABELS, "map<string,int>"), "branch"),
        label,
    )
    is_blank = ~has_text("content")
    has_bad_label = ~(
        label.isin(LEGITIMATE, PHISHING) & (label == expected_label)
    ).eqNullSafe(True)
    is_usable_legit, is_usable_phish = (
        ~is_blank & ~has_bad_label & in_class
        for in_class in (is_legitimate(), is_phishing())
    )
    link_risk = F.greatest(
        links["max_tld_risk_score"], links["domain_typosquatting_score"]
    )
    has_risky_link = links["has_ip_url"] | (link_risk > 0)
    has_link_signal = (
        has_risky_link
        | links["has_auth_keyword_in_path"]
        | links["has_redirect_keyword"]
    )
    return {
        "blank": is_blank,
        "bad_label": has_bad_label,
        "urgency": is_usable_legit & (context["urgency_score"] > 0),
        "threat": is_usable_legit & context["threatening_language"],
        "credential": is_usable_legit & context["credential_request"],
        "risky_link": is_usable_legit & has_risky_link,
        "no_link": is_usable_phish & ~links["has_url"],
        "plain_link": is_usable_phish & links["has_url"] & ~has_link_signal,
    }


def with_validation_errors(supplement: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add `faults`, the names of the failed checks, and `accepted`, true if no check failed."""
    features_df = with_all_features(
        with_clean_text(supplement.withColumn("content", F.col("text"))), word_lists
    )
    errors = F.array(
        *(F.when(condition, name) for name, condition in _validation_checks().items())
    )
    validated_df = compute_once(
        features_df, faults=F.array_compact(errors), text=F.col("content")
    )
    return validated_df.select(
        *supplement.columns, "faults", (F.size("faults") == 0).alias("accepted")
    )


def validation_errors_by_branch(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy("branch").agg(
        F.count("*").alias("n_read"),
        F.count_if("accepted").alias("n_accepted"),
        *(
            F.count_if(F.array_contains("faults", name)).alias(name)
            for name in _validation_checks()
        ),
    )
