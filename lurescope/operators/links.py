"""Extraction of link-, host- and anchor-level tables from raw emails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions import urls
from lurescope.functions.expressions import let, array_value_counts
from lurescope.functions.markup import anchor_href, extract_anchor_segments
from lurescope.functions.similarity import closest_brand, typosquat_score
from lurescope.operators.features import with_clean_text
from lurescope.operators.relational import compute_once, deduplicate_per_message
from lurescope.word_lists import WordLists


def explode_links(emails_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per visible link in `content`, with `url_no`, `raw_url`, `url` and `host`."""
    exploded_urls = F.posexplode(urls.find_urls("text")).alias("position", "raw_url")
    return (
        with_clean_text(emails_df)
        .select(*keep_cols, exploded_urls)
        .select(*keep_cols, (F.col("position") + 1).alias("url_no"), "raw_url")
        .withColumn("url", urls.normalize_url("raw_url"))
        .withColumn("host", urls.host_of(F.col("url")))
    )


def with_host_parts(links_df: DataFrame, lists: WordLists) -> DataFrame:
    """Add `parts` (the parsed `host`) and the registered `domain`."""
    parsed_df = compute_once(links_df, parts=urls.split_host(F.col("host"), lists))
    return parsed_df.withColumn("domain", urls.domain_of(F.col("parts")))


def links_to_domains(
    emails_df: DataFrame, lists: WordLists, *keep_cols: str
) -> DataFrame:
    """Return `url_no`, `host` and `domain` for the links that have a registered domain."""
    links_df = with_host_parts(explode_links(emails_df, *keep_cols), lists)
    return links_df.where(F.col("domain").isNotNull()).select(
        *keep_cols, "url_no", "host", "domain"
    )


def deduplicate_links(links_df: DataFrame) -> DataFrame:
    return deduplicate_per_message(links_df, "url_no")


def parse_links(inbox_df: DataFrame) -> DataFrame:
    """Parse each link into host, path and query; all three are null for a malformed URL."""
    host = F.col("host")
    return deduplicate_links(explode_links(inbox_df, "message_id")).select(
        "message_id",
        "url_no",
        host,
        F.when(host.isNotNull(), urls.extract_path("url")).alias("path"),
        F.when(host.isNotNull(), urls.extract_query("url")).alias("query"),
        urls.is_ip(host).alias("is_ip"),
        host.isNull().alias("malformed"),
    )


def linked_hosts(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Return each distinct host with its parsed components and link count."""
    hosts_df = (
        deduplicate_links(explode_links(inbox_df, "message_id"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_urls"))
    )
    parts = F.col("parts")
    return with_host_parts(hosts_df, lists).select(
        "host",
        "parts.*",
        urls.extract_tld(parts).alias("tld"),
        "domain",
        urls.get_subdomain_depth(parts).alias("depth"),
        "n_urls",
    )


def resplit_hosts(hosts_df: DataFrame, lists: WordLists) -> DataFrame:
    """Re-parse the output of `linked_hosts` using different word lists.

    `entry` is the matching suffix rule, and `changed` flags hosts whose suffix changed.
    """
    return with_host_parts(hosts_df, lists).select(
        "host",
        urls.suffix_rule(F.col("host"), lists).alias("entry"),
        "parts.*",
        "domain",
        (F.col("parts.suffix") != F.col("suffix")).alias("changed"),
        "n_urls",
    )


def linked_labels(emails_df: DataFrame, lists: WordLists) -> DataFrame:
    """Return the distinct non-empty domain labels that the emails link to."""
    domain_labels_df = with_host_parts(explode_links(emails_df), lists).select(
        "parts.domain_label"
    )
    return domain_labels_df.where(F.col("domain_label") != "").distinct()


def flag_links(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Compute the risk flags for each link."""
    flags = ("risky_tld", "brand_label", "known_domain", "has_redirect", "has_auth")
    signals_df = explode_links(inbox_df, "message_id").withColumn(
        "signals", urls.extract_link_signals(F.col("url"), lists)
    )
    return deduplicate_links(
        signals_df.select(
            "message_id", "url_no", *(f"signals.{flag}" for flag in flags)
        )
    )


def inspect_anchors(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Return each HTML anchor with its target domain and any mismatched domain in its text."""
    exploded_anchors = F.posexplode(urls.inspect_anchors("content", lists)).alias(
        "at", "anchor"
    )
    anchors_df = inbox_df.select("message_id", exploded_anchors).select(
        "message_id",
        (F.col("at") + 1).alias("anchor_no"),
        "anchor.*",
        F.col("anchor.shown_domain").isNotNull().alias("mismatch"),
    )
    return deduplicate_per_message(anchors_df, "anchor_no")


def _hosts_only_in_anchors(inbox_df: DataFrame) -> DataFrame:
    def extract_web_host(href: Column) -> Column:
        return F.when(
            urls.is_web_url(href), let(urls.ensure_scheme(href), urls.host_of)
        )

    def keep_if_hidden(anchor_entry: Column, combined_entry: Column) -> Column:
        return F.when(anchor_entry["n"] == combined_entry["n"], anchor_entry)

    target_hosts = F.transform(
        F.transform(extract_anchor_segments("content"), anchor_href), extract_web_host
    )
    visible_hosts = F.transform(
        F.transform(urls.find_urls("text"), urls.normalize_url), urls.host_of
    )
    combined_counts = array_value_counts(
        F.concat("targets", F.array_intersect("targets", visible_hosts))
    )
    hidden_hosts = F.array_compact(
        F.zip_with(
            array_value_counts(F.col("targets")), combined_counts, keep_if_hidden
        )
    )
    targets_df = compute_once(
        inbox_df, targets=F.array_remove(F.array_compact(target_hosts), "")
    )
    return with_clean_text(targets_df.where(F.size("targets") > 0)).select(
        "message_id", F.inline(hidden_hosts).alias("host", "n_anchors")
    )


def find_hidden_hosts(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Find hosts in a message's anchor targets but not its visible links, and flag their risks."""
    hidden_df = with_host_parts(
        deduplicate_per_message(_hosts_only_in_anchors(inbox_df), "host"), lists
    )
    closest = closest_brand(F.array("parts.domain_label"), lists)
    is_risky = F.col("is_ip") | F.col("risky_tld") | (F.col("typosquat_score") > 0)
    return hidden_df.select(
        "message_id",
        "host",
        "n_anchors",
        urls.is_ip(F.col("host")).alias("is_ip"),
        urls.has_risky_tld(F.col("parts"), lists).alias("risky_tld"),
        typosquat_score(closest).alias("typosquat_score"),
    ).withColumn("risky", is_risky)
