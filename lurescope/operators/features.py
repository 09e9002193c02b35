"""Feature extraction. Every step is a row-wise transformation, so email text is never shuffled.

The steps read the raw email from `content`. They add `text` (cleaned), `links` (a struct of the
ten URL features) and `context` (a struct of the eight context features).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions import urls
from lurescope.functions.cues import (
    context_features,
    encode_context_features,
    find_cues,
    filter_matched_cues,
)
from lurescope.functions.expressions import nested_literal, ratio, cache_expression
from lurescope.functions.similarity import closest_brand, typosquat_score
from lurescope.functions.text import clean_text
from lurescope.functions.verdicts import rule_codes
from lurescope.operators.relational import compute_once, deduplicate_per_message
from lurescope.word_lists import CUE_LISTS, WordLists


def as_content(df: DataFrame) -> DataFrame:
    """Rename `text` to `content` so that stored texts are analysed exactly like inbox emails."""
    return df.withColumnRenamed("text", "content")


@cache_expression
def _cleaned_content() -> Column:
    return clean_text("content")


def with_clean_text(emails_df: DataFrame) -> DataFrame:
    return emails_df.withColumn("text", _cleaned_content())


@cache_expression
def _signals_per_link(lists: WordLists) -> Column:
    normalized_urls = F.transform(urls.find_urls("text"), urls.normalize_url)
    return F.transform(
        normalized_urls, lambda url: urls.extract_link_signals(url, lists)
    )


@cache_expression
def _aggregate_link_signals(lists: WordLists) -> Column:
    signals = F.col("_signals")
    closest = F.col("_closest")
    anchors = urls.inspect_anchors("content", lists)
    has_anchor_mismatch = F.exists(
        anchors, lambda anchor: anchor["shown_domain"].isNotNull()
    )

    def any_link_has(flag: str) -> Column:
        return F.array_contains(signals[flag], True)

    n_urls = F.size(signals)
    n_known_urls = F.size(F.array_remove(signals["known_domain"], False))
    return F.struct(
        (n_urls > 0).alias("has_url"),
        n_urls.alias("url_count"),
        any_link_has("risky_tld").cast("double").alias("max_tld_risk_score"),
        any_link_has("is_ip").alias("has_ip_url"),
        F.zeroifnull(F.array_max(signals["depth"])).alias("max_subdomain_depth"),
        any_link_has("has_redirect").alias("has_redirect_keyword"),
        any_link_has("has_auth").alias("has_auth_keyword_in_path"),
        typosquat_score(closest).alias("domain_typosquatting_score"),
        ((n_urls > 0) & has_anchor_mismatch).alias("url_text_mismatch"),
        F.bround(ratio(n_known_urls, n_urls), 3).alias("legitimate_domain_ratio"),
    )


def _with_links(
    emails_df: DataFrame, lists: WordLists, **extra_cols: Column
) -> DataFrame:
    """Add `links`. Arrow UDFs in `extra_cols` share the same round trip to the Python worker."""
    signals_df = emails_df.withColumn("_signals", _signals_per_link(lists)).withColumns(
        {"_closest": closest_brand("_signals.domain_label", lists), **extra_cols}
    )
    return compute_once(signals_df, links=_aggregate_link_signals(lists)).drop(
        "_signals", "_closest"
    )


def with_url_features(emails_df: DataFrame, lists: WordLists) -> DataFrame:
    """Add `links` from the visible links of `text` and the anchors of `content`."""
    return _with_links(emails_df, lists)


@cache_expression
def _content_context_features(lists: WordLists) -> Column:
    return context_features("content", F.col("_cues"), lists)


def _with_context(emails_df: DataFrame, lists: WordLists) -> DataFrame:
    return emails_df.withColumn("context", _content_context_features(lists)).drop(
        "_cues"
    )


def with_context_features(emails_df: DataFrame, lists: WordLists) -> DataFrame:
    """Add `context`, computed from the raw `content`."""
    return _with_context(
        emails_df.withColumn("_cues", find_cues("content", lists)), lists
    )


def with_all_features(emails_df: DataFrame, lists: WordLists) -> DataFrame:
    """Add `links` and `context` to emails that already have a cleaned `text` column."""
    return _with_context(
        _with_links(emails_df, lists, _cues=find_cues("content", lists)), lists
    )


def with_rule_codes(emails_df: DataFrame, lists: WordLists) -> DataFrame:
    """Add `codes`, the explanation rules triggered by each raw email."""
    features_df = with_all_features(with_clean_text(emails_df), lists)
    return compute_once(features_df, codes=rule_codes(F.col("links"), F.col("context")))


def cue_evidence(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Return the matched cue phrases, one row per message and cue list with a match."""
    phrases_by_list = {name: lists.entries(name) for name in CUE_LISTS}
    matches_by_list = F.transform_values(
        nested_literal(phrases_by_list, "map<string,array<string>>"),
        lambda _, phrases: filter_matched_cues(F.col("cues"), phrases),
    )
    exploded_matches = F.explode(
        F.map_filter(matches_by_list, lambda _, phrases: F.size(phrases) > 0)
    )
    cues_df = inbox_df.select("message_id", find_cues("content", lists).alias("cues"))
    return (
        deduplicate_per_message(cues_df.where(F.size("cues") > 0))
        .select("message_id", exploded_matches.alias("list_name", "phrases"))
        .select("message_id", "list_name", F.size("phrases").alias("n_hits"), "phrases")
    )


def cleaning_skew(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Compare each context feature's mean on raw and cleaned text, and count changed messages."""
    features_df = (
        with_clean_text(inbox_df)
        .withColumns(
            {"raw": find_cues("content", lists), "clean": find_cues("text", lists)}
        )
        .select(
            "message_id",
            context_features("content", F.col("raw"), lists).alias("raw"),
            context_features("text", F.col("clean"), lists).alias("clean"),
        )
    )
    raw = encode_context_features(F.col("raw"))
    clean = encode_context_features(F.col("clean"))
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(raw[name]).alias("mean_raw"),
            F.avg(clean[name]).alias("mean_clean"),
            F.count_if(raw[name] != clean[name]).alias("n_changed"),
        )
        for name in raw
    ]
    return (
        deduplicate_per_message(features_df)
        .agg(F.array(*feature_stats).alias("lines"))
        .select(F.inline("lines"))
    )
