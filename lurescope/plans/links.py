"""Jobs that analyse the links in emails: URLs, hosts, anchors and lookalike domains.

Hosts are split using the `public_suffix` word list, or the rules imported into `suffix_dir`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import broadcast_if_small, new_scratch_path
from lurescope.functions.labels import class_counts
from lurescope.models.forest import URL_INPUTS, url_inputs
from lurescope.operators import domains, links, watchlist
from lurescope.operators.corpus import DEFAULT_RULES, ReadingRules
from lurescope.operators.features import as_content, with_clean_text, with_url_features
from lurescope.operators.relational import deduplicate_per_message
from lurescope.operators.signal_audits import link_signals_by_source
from lurescope.plans.ingest import read_valid_mail
from lurescope.sources import store
from lurescope.sources.tables import read_mail, read_table, read_word_lists
from lurescope.word_lists import WordLists

log = logging.getLogger(__name__)


def _read_inbox_and_lists(
    spark: SparkSession, data_dir: str, suffix_dir: str | None
) -> tuple[DataFrame, WordLists]:
    return read_mail(spark, data_dir, "inbox"), read_word_lists(
        spark, data_dir, suffix_dir
    )


def extract_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's visible URLs in raw and normalized form."""
    links_df = links.explode_links(read_mail(spark, data_dir, "inbox"), "message_id")
    return links.deduplicate_links(links_df.drop("host"))


def parse_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each URL into host, path and query, flagging numeric and malformed hosts."""
    return links.parse_links(read_mail(spark, data_dir, "inbox"))


def split_hosts(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Split every linked host into subdomain, registered domain and public suffix."""
    return links.linked_hosts(*_read_inbox_and_lists(spark, data_dir, suffix_dir))


def url_risk_flags(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Compute risk flags for each URL from its suffix, brand, and redirect or login keywords."""
    return links.flag_links(*_read_inbox_and_lists(spark, data_dir, suffix_dir))


def typosquat_scores(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Return the imitated brand and a similarity score for each linked domain label."""
    inbox_df, word_lists = _read_inbox_and_lists(spark, data_dir, suffix_dir)
    return domains.find_imitated_brands(
        links.linked_labels(inbox_df, word_lists), word_lists
    )


def edit_distance_lookalikes(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Match each linked domain label to all brands within a small edit distance."""
    inbox_df, word_lists = _read_inbox_and_lists(spark, data_dir, suffix_dir)
    return domains.fuzzy_match_brands(
        links.linked_labels(inbox_df, word_lists), word_lists
    )


def anchor_mismatches(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Check each HTML link for a domain mismatch between its anchor text and its href."""
    return links.inspect_anchors(*_read_inbox_and_lists(spark, data_dir, suffix_dir))


def hidden_link_risks(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Assess the risk of hosts that appear only in hrefs, which the URL features do not cover."""
    return links.find_hidden_hosts(*_read_inbox_and_lists(spark, data_dir, suffix_dir))


def url_features(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Compute the ten per-message URL features used by the URL model and the explanation rules."""
    inbox_df, word_lists = _read_inbox_and_lists(spark, data_dir, suffix_dir)
    features_df = with_url_features(with_clean_text(inbox_df), word_lists)
    return deduplicate_per_message(features_df.select("message_id", "links.*"))


def url_training_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffix_dir: str | None = None,
) -> DataFrame:
    """Write the URL feature matrix for corpus emails with links, and report the number skipped."""
    emails_df = with_clean_text(as_content(read_mail(spark, data_dir, "corpus")))
    word_lists = read_word_lists(spark, data_dir, suffix_dir)
    with_urls_df = with_url_features(emails_df, word_lists).where("links.has_url")
    matrix_df = with_urls_df.select(
        "email_id", "label", url_inputs(F.col("links")).alias("features")
    )
    n_skipped = read_table(spark, data_dir, "corpus").count() - F.count("*")
    with store.new_version(
        spark, output or new_scratch_path(spark, "url-matrix")
    ) as version_dir:
        stored_df = store.write_and_reload(matrix_df, f"{version_dir}/matrix.parquet")
        counts = (
            stored_df.agg(*class_counts(), n_skipped.alias("n_skipped"))
            .first()
            .asDict()
        )
        store.write_json(
            spark, f"{version_dir}/report.json", {**counts, "feature_order": URL_INPUTS}
        )
    log.info("Wrote the URL matrix to %s: %s", version_dir, counts)
    return stored_df


def url_signal_prevalence(
    spark: SparkSession,
    data_dir: str,
    rules: ReadingRules = DEFAULT_RULES,
    suffix_dir: str | None = None,
) -> DataFrame:
    """Report URL signal prevalence by source and class, to check for enough training examples."""
    emails_df = as_content(read_valid_mail(spark, data_dir, rules))
    return link_signals_by_source(
        emails_df, read_word_lists(spark, data_dir, suffix_dir)
    )


def domain_phishing_rates(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Compute the phishing rate of each domain in the corpus, for validating the word lists."""
    emails_df = as_content(read_mail(spark, data_dir, "corpus"))
    return domains.phishing_rate_by_domain(
        emails_df, read_word_lists(spark, data_dir, suffix_dir)
    )


def brand_impersonation_report(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Report how many emails link to each brand's legitimate and impersonating domains."""
    return domains.impersonation_by_brand(
        *_read_inbox_and_lists(spark, data_dir, suffix_dir)
    )


def approx_frequent_domains(
    spark: SparkSession, data_dir: str, suffix_dir: str | None = None
) -> DataFrame:
    """Find the most frequently linked domains and estimate each one's distinct recipient count."""
    return domains.find_frequent_domains(
        *_read_inbox_and_lists(spark, data_dir, suffix_dir)
    )


def lookalike_watchlist(
    spark: SparkSession,
    data_dir: str,
    watch_words: Sequence[str] = watchlist.WATCH_WORDS,
) -> DataFrame:
    """Generate lookalike domains of the protected brands for monitoring or blocking."""
    return watchlist.watched_domains(
        spark, read_word_lists(spark, data_dir), watch_words
    )


def lookalike_watch_hits(
    spark: SparkSession,
    data_dir: str,
    watch_words: Sequence[str] = watchlist.WATCH_WORDS,
    suffix_dir: str | None = None,
) -> DataFrame:
    """Aggregate watchlist hits by domain, including each domain's reach and active period."""
    inbox_df, word_lists = _read_inbox_and_lists(spark, data_dir, suffix_dir)
    hits_df = watchlist.find_watchlist_hits(
        inbox_df,
        watchlist.materialize_watched_labels(spark, word_lists, watch_words),
        word_lists,
    )
    return watchlist.summarize_hits_by_domain(hits_df)


def decorated_brand_hosts(
    spark: SparkSession,
    data_dir: str,
    watch_words: Sequence[str] = watchlist.WATCH_WORDS + watchlist.FRENCH_WATCH_WORDS,
    suffix_dir: str | None = None,
) -> DataFrame:
    """Find linked combosquatting hosts (a protected brand plus a watch word) under any suffix."""
    return watchlist.find_combosquatting_hosts(
        *_read_inbox_and_lists(spark, data_dir, suffix_dir), watch_words
    )


def compare_suffix_rules(
    spark: SparkSession, data_dir: str, suffix_dir: str
) -> DataFrame:
    """Split linked hosts using the imported suffix rules and flag differences from the default."""
    inbox_df, imported_lists = _read_inbox_and_lists(spark, data_dir, suffix_dir)
    baseline_df = links.linked_hosts(inbox_df, read_word_lists(spark, data_dir))
    hosts_df = links.resplit_hosts(baseline_df, imported_lists)
    suffix_rules_df = read_table(spark, suffix_dir, "suffix_rules")
    suffix_rules_df = broadcast_if_small(
        suffix_rules_df, len(imported_lists.entries("public_suffix"))
    )
    return hosts_df.join(suffix_rules_df, "entry", "left").select(
        "host",
        "rule",
        "suffix",
        "subdomain",
        "domain_label",
        "domain",
        "changed",
        "n_urls",
    )
