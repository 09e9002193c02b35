"""Build and match a watchlist of lookalike domains that could impersonate protected brands."""

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import broadcast_if_small, materialize, create_local_df
from lurescope.functions import urls
from lurescope.functions.expressions import (
    nested_literal,
    array_value_counts,
    string_array_literal,
)
from lurescope.operators.features import with_clean_text
from lurescope.operators.links import explode_links, with_host_parts
from lurescope.operators.relational import deduplicate_per_message
from lurescope.word_lists import WordLists

# Letters mapped to their lookalike digits.
CHAR_SUBSTITUTIONS = {"o": "0", "l": "1", "i": "1", "a": "4", "e": "3", "s": "5"}
MAX_SUBSTITUTIONS = 2
# Keywords combined with a brand name to make a domain look official.
WATCH_WORDS = ("secure", "verify", "account", "support", "login", "service", "alert")
FRENCH_WATCH_WORDS = ("securite", "verif", "compte", "alerte", "client")

_MAX_VARIANTS_PER_BRAND = comb(
    len(CHAR_SUBSTITUTIONS) + MAX_SUBSTITUTIONS, MAX_SUBSTITUTIONS
)


def brand_slug(name: Column) -> Column:
    """Normalize a brand's display name to a domain slug."""
    return F.translate(F.lower(name), "éèô .'", "eeo")


def _single_substitution_variants(spelling: Column) -> Column:
    """Return `spelling` and each variant that substitutes the first occurrence of one letter."""
    variants = [
        F.regexp_replace(
            spelling, rf"\A(?<head>[^{letter}]*+){letter}", f"${{head}}{digit}"
        )
        for letter, digit in CHAR_SUBSTITUTIONS.items()
    ]
    return F.array(spelling, *variants)


def _max_variants(word_lists: WordLists) -> int:
    return len(word_lists.distinct("target_name")) * _MAX_VARIANTS_PER_BRAND


def _generate_brand_variants(spark: SparkSession, word_lists: WordLists) -> DataFrame:
    """Return every `spelling` variant of each brand `slug` and its substitution count `n_swaps`."""
    brands = [{"name": name} for name in word_lists.distinct("target_name")]
    slugs = create_local_df(spark, brands, "name string").select(
        brand_slug(F.col("name")).alias("slug")
    )
    spellings = F.array("slug")
    for _ in range(MAX_SUBSTITUTIONS):
        spellings = F.array_distinct(
            F.flatten(F.transform(spellings, _single_substitution_variants))
        )

    def count_digits(col_name: str) -> Column:
        return F.regexp_count(col_name, F.lit(r"\d"))

    variants = slugs.where(F.col("slug") != "").withColumn(
        "spelling", F.explode(spellings)
    )
    return variants.withColumn(
        "n_swaps", count_digits("spelling") - count_digits("slug")
    )


def watched_labels(
    spark: SparkSession, word_lists: WordLists, keywords: Sequence[str] = WATCH_WORDS
) -> DataFrame:
    """Return distinct lookalike domain labels per brand slug, with `n_swaps` and `placement`."""
    affixes = [
        {"placement": "none", "prefix": "", "postfix": ""},
        *(
            {"placement": "before", "prefix": f"{word}-", "postfix": ""}
            for word in keywords
        ),
        *(
            {"placement": "after", "prefix": "", "postfix": f"-{word}"}
            for word in keywords
        ),
    ]
    fields = "placement:string,prefix:string,postfix:string"
    return (
        _generate_brand_variants(spark, word_lists)
        .select("*", F.inline(nested_literal(affixes, f"array<struct<{fields}>>")))
        .groupBy(
            F.concat("prefix", "spelling", "postfix").alias("domain_label"), "slug"
        )
        .agg(F.min("n_swaps").alias("n_swaps"), F.min("placement").alias("placement"))
    )


def materialize_watched_labels(
    spark: SparkSession, word_lists: WordLists, keywords: Sequence[str] = WATCH_WORDS
) -> DataFrame:
    """Materialize `watched_labels`, adding a broadcast hint if the word lists are small enough."""
    max_labels = _max_variants(word_lists) * (1 + 2 * len(keywords))
    return broadcast_if_small(
        materialize(watched_labels(spark, word_lists, keywords)), max_labels
    )


def watched_domains(
    spark: SparkSession, word_lists: WordLists, keywords: Sequence[str] = WATCH_WORDS
) -> DataFrame:
    """Build the full watchlist by combining every lookalike label with every risky TLD."""
    return (
        watched_labels(spark, word_lists, keywords)
        .withColumn(
            "tld", F.explode(string_array_literal(word_lists.distinct("risky_tld")))
        )
        .select(
            F.concat_ws(".", "domain_label", "tld").alias("domain"),
            "slug",
            "n_swaps",
            "placement",
        )
    )


def find_watchlist_hits(
    inbox: DataFrame, domain_labels: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Return one row per message, watched domain and slug, with the number of links to that domain.

    Links are counted within each row, filtered to risky TLDs and joined on the domain label. This
    avoids an aggregation and uses a much smaller lookup table, from `materialize_watched_labels`.
    """
    domains = F.transform(
        urls.find_urls("text"),
        lambda url: urls.registered_domain(urls.normalize_url(url), word_lists),
    )
    domain_counts = with_clean_text(inbox).select(
        "message_id",
        "receiver",
        "received_at",
        F.inline(array_value_counts(F.array_compact(domains))).alias(
            "domain", "n_urls"
        ),
    )
    label_and_suffix = F.split("domain", r"\.", 2)
    hits = (
        domain_counts.where(label_and_suffix[1].isin(word_lists.distinct("risky_tld")))
        .withColumn("domain_label", label_and_suffix[0])
        .join(domain_labels, "domain_label")
        .select("message_id", "domain", "slug", "receiver", "received_at", "n_urls")
    )
    return deduplicate_per_message(hits, "domain", "slug")


def summarize_hits_by_domain(hits: DataFrame) -> DataFrame:
    """Count URLs, messages and receivers per watched domain, with first and last seen times."""
    return hits.groupBy("domain", "slug").agg(
        F.sum("n_urls").alias("n_urls"),
        F.count("*").alias("n_messages"),
        F.count_distinct("receiver").alias("n_receivers"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def find_combosquatting_hosts(
    inbox: DataFrame, word_lists: WordLists, keywords: Sequence[str]
) -> DataFrame:
    """Return each host and slug where one host token is a brand variant and another a keyword."""
    spark, parts = inbox.sparkSession, F.col("parts")
    # Few hosts contain a keyword, so filter before aggregating.
    has_keyword = F.arrays_overlap(
        F.split("host", "[-_.]"), string_array_literal(keywords)
    )
    links_by_host = (
        explode_links(inbox, "message_id").where(has_keyword).groupBy("host")
    )
    hosts = with_host_parts(
        links_by_host.agg(F.count_distinct("message_id").alias("n_messages")),
        word_lists,
    )
    tokens = F.split(
        F.concat_ws(".", parts["subdomain"], parts["domain_label"]), "[-_.]"
    )
    has_risky_tld = parts["suffix"].isin(word_lists.distinct("risky_tld"))
    host_tokens = hosts.where(~urls.is_known_domain(parts, word_lists)).select(
        "host",
        "n_messages",
        F.when(has_risky_tld, parts["domain_label"]).alias("domain_label"),
        F.filter(tokens, lambda token: token.isin(list(keywords))).alias("found"),
        F.explode(tokens).alias("spelling"),
    )
    has_other_keyword = F.size("found") > F.col("spelling").isin(list(keywords)).cast(
        "int"
    )
    return (
        host_tokens.join(
            broadcast_if_small(
                _generate_brand_variants(spark, word_lists), _max_variants(word_lists)
            ),
            "spelling",
        )
        .where(has_other_keyword)
        .join(
            materialize_watched_labels(spark, word_lists).drop("n_swaps"),
            ["domain_label", "slug"],
            "left",
        )
        .groupBy("host", "slug")
        .agg(
            F.min("n_swaps").alias("n_swaps"),
            F.sort_array(F.array_distinct(F.first("found"))).alias("words"),
            F.first("n_messages").alias("n_messages"),
            (F.count("placement") > 0).alias("on_watchlist"),
        )
    )
