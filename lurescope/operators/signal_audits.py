"""Evaluate the cascade's signals on labelled emails, reading text from the `content` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.cluster import create_local_df
from lurescope.functions.cues import find_cues
from lurescope.functions.expressions import ratio, string_array_literal
from lurescope.functions.labels import class_counts, phishing_rate
from lurescope.functions.verdicts import PHISHING_THRESHOLD, RULE_MESSAGES
from lurescope.operators.cascade import Cascade, score_mail_with_meta_score
from lurescope.operators.features import (
    with_clean_text,
    with_rule_codes,
    with_url_features,
)
from lurescope.word_lists import CUE_LISTS, WordLists

_LINK_SHARES = {
    "risky_tld_share": "max_tld_risk_score",
    "ip_share": "has_ip_url",
    "typosquat_share": "domain_typosquatting_score",
    "redirect_share": "has_redirect_keyword",
    "auth_share": "has_auth_keyword_in_path",
}


def phishing_rate_by_phrase(emails: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return the class counts and phishing rate of the emails that contain each cue phrase."""
    counts = (
        emails.select("label", find_cues("content", word_lists).alias("cues"))
        .select("label", F.explode("cues").alias("entry"))
        .groupBy("entry")
        .agg(*class_counts())
    )
    phrases = [
        {"list_name": name, "entry": entry}
        for name in CUE_LISTS
        for entry in word_lists.distinct(name)
    ]
    return (
        create_local_df(emails.sparkSession, phrases, "list_name string, entry string")
        .join(counts, "entry", "left")
        .fillna(0)
        .select("list_name", "entry", "n_phish", "n_legit", phishing_rate())
    )


def link_signals_by_source(emails: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compute the share of emails with URLs that trigger each link signal, by source and label."""
    links = F.col("links")
    has_url = links["has_url"]
    shares = [
        F.avg(F.when(has_url, F.signum(links[feature].cast("double")))).alias(name)
        for name, feature in _LINK_SHARES.items()
    ]
    return (
        with_url_features(with_clean_text(emails), word_lists)
        .groupBy("source", "label")
        .agg(
            F.count("*").alias("n_emails"),
            F.count_if(has_url).alias("n_with_url"),
            *shares,
            F.avg(F.when(has_url, links["url_count"])).alias("mean_url_count"),
        )
    )


def precision_by_rule(emails: DataFrame, word_lists: WordLists) -> DataFrame:
    """Report each explanation rule's matches, precision, recall and how often it fires alone."""
    combinations = (
        with_rule_codes(emails, word_lists).groupBy("codes").agg(*class_counts())
    )
    # A zero-count placeholder row keeps every rule in the result when the input is empty.
    placeholder_df = create_local_df(
        emails.sparkSession,
        [{"codes": [], "n_phish": 0, "n_legit": 0}],
        "codes array<string>, n_phish bigint, n_legit bigint",
    )
    is_match = F.array_contains("codes", F.col("code")).cast("int")
    is_only_match = (F.col("codes") == F.array("code")).cast("int")
    n_phish = F.sum(is_match * F.col("n_phish"))
    n_legit = F.sum(is_match * F.col("n_legit"))
    return (
        combinations.unionByName(placeholder_df)
        .withColumn("code", F.explode(string_array_literal(RULE_MESSAGES)))
        .groupBy("code")
        .agg(
            n_phish.alias("n_phish"),
            n_legit.alias("n_legit"),
            F.sum(is_only_match * (F.col("n_phish") + F.col("n_legit"))).alias(
                "n_alone"
            ),
            ratio(n_phish, n_phish + n_legit).alias("precision"),
            ratio(n_phish, F.sum("n_phish")).alias("recall"),
        )
    )


def outcomes_by_exit(emails: DataFrame, cascade: Cascade) -> DataFrame:
    """Count emails by exit stage and verdict, and how many the meta-model would have flagged."""
    counts = (
        score_mail_with_meta_score(emails, cascade)
        .groupBy("exit_stage", "verdict")
        .agg(
            *class_counts(),
            F.count("*").alias("n"),
            F.count_if(F.col("meta_score") > PHISHING_THRESHOLD).alias(
                "n_meta_phishing"
            ),
        )
    )
    # The unpartitioned window is safe: there are at most six combinations of stage and verdict.
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select(
        "exit_stage",
        "verdict",
        "n_phish",
        "n_legit",
        share.alias("share"),
        "n_meta_phishing",
    )
