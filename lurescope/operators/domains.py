"""Linked-domain statistics and brand impersonation detection."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import broadcast_if_small, materialize, create_local_df
from lurescope.functions import urls
from lurescope.functions.expressions import string_array_literal
from lurescope.functions.labels import class_counts, phishing_rate
from lurescope.functions.similarity import (
    LOOKALIKE_PERCENT,
    closest_brand,
    lookalike_candidates,
    typosquat_score,
)
from lurescope.functions.sketches import approx_distinct
from lurescope.operators.links import (
    explode_links,
    links_to_domains,
    deduplicate_links,
    with_host_parts,
)
from lurescope.operators.relational import compute_once
from lurescope.word_lists import WordLists

FREQUENT_DOMAIN_ONE_IN = 200


def find_imitated_brands(domain_labels_df: DataFrame, lists: WordLists) -> DataFrame:
    """Return the typosquatting score and closest brand for each `domain_label`."""
    closest = F.col("closest")
    return domain_labels_df.withColumn(
        "closest", closest_brand(F.array("domain_label"), lists)
    ).select(
        "domain_label",
        typosquat_score(closest).alias("score"),
        closest["brand"].alias("best_brand"),
    )


def _brand_segments(brands: list[str]) -> list[dict]:
    """Build blocking keys: segments per brand and name length, one of which any match contains.

    An edit affects at most one segment, so each brand is split into `max_edits + 1` segments.
    """
    segments = set()
    for brand in brands:
        for length in range(1, len(brand) * 100 // LOOKALIKE_PERCENT + 1):
            max_edits = max(length, len(brand)) * (100 - LOOKALIKE_PERCENT) // 100
            if abs(length - len(brand)) <= max_edits:
                offsets = [
                    len(brand) * i // (max_edits + 1) for i in range(max_edits + 2)
                ]
                segments |= {
                    (brand, length, brand[start:end])
                    for start, end in pairwise(offsets)
                }
    return [dict(zip(("brand", "length", "segment"), row)) for row in sorted(segments)]


def fuzzy_match_brands(domain_labels_df: DataFrame, lists: WordLists) -> DataFrame:
    """Find all brands within a small edit distance of each `domain_label` or one of its tokens.

    Edit distance is computed only for names and brands that share a segment. This blocking step is
    an equi-join and has no false negatives.
    """
    segments = _brand_segments(lists.distinct("brand"))
    index_df = create_local_df(
        domain_labels_df.sparkSession,
        segments,
        "brand string, length int, segment string",
    )
    start_positions = F.sequence(F.lit(1), "length")

    def extract_ngrams(size: int) -> Column:
        return F.transform(
            start_positions, lambda start: F.substring("name", start, size)
        )

    segment_sizes = sorted({len(row["segment"]) for row in segments})
    ngrams = F.array_distinct(
        F.concat(string_array_literal([]), *map(extract_ngrams, segment_sizes))
    )
    candidate_pairs_df = (
        domain_labels_df.withColumn(
            "name", F.explode(lookalike_candidates(F.array("domain_label"), lists))
        )
        .withColumn("length", F.length("name"))
        .where(F.col("length").isin(list({row["length"] for row in segments})))
        .withColumn("segment", F.explode(ngrams))
        .join(broadcast_if_small(index_df, len(segments)), ["length", "segment"])
    )
    distance = F.col("distance")
    max_length = F.greatest("length", F.length("brand"))
    return (
        compute_once(candidate_pairs_df, distance=F.levenshtein("name", "brand"))
        .where(100 * (max_length - distance) >= LOOKALIKE_PERCENT * max_length)
        .groupBy("domain_label", "brand")
        .agg(
            F.min(distance).alias("distance"),
            F.max(1 - distance / max_length).alias("similarity"),
        )
    )


def impersonation_by_brand(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Count messages per brand that link to official, risky-TLD or lookalike domains."""
    parts = F.col("parts")
    domain_label = parts["domain_label"]
    is_exact_match = urls.has_brand_label(parts, lists)
    imitated_brand = closest_brand(F.array(domain_label), lists)["brand"]
    links_df = with_host_parts(explode_links(inbox_df, "message_id"), lists).select(
        "message_id",
        F.when(is_exact_match, domain_label).otherwise(imitated_brand).alias("brand"),
        urls.is_known_domain(parts, lists).alias("official"),
        (is_exact_match & urls.has_risky_tld(parts, lists)).alias("risky"),
        F.when(~is_exact_match, domain_label).alias("imitation"),
    )
    measures = {
        "n_official": F.when(F.col("official"), F.col("message_id")),
        "n_risky_tld": F.when(F.col("risky"), F.col("message_id")),
        "n_imitating": F.when(F.col("imitation").isNotNull(), F.col("message_id")),
        "n_imitating_labels": F.col("imitation"),
    }
    brand_rows = [{"brand": brand} for brand in lists.distinct("brand")]
    all_brands_df = create_local_df(inbox_df.sparkSession, brand_rows, "brand string")
    return (
        links_df.where(F.col("brand").isNotNull())
        .unionByName(all_brands_df, allowMissingColumns=True)
        .groupBy("brand")
        .agg(*(F.count_distinct(value).alias(name) for name, value in measures.items()))
    )


def phishing_rate_by_domain(emails_df: DataFrame, lists: WordLists) -> DataFrame:
    """Compute email counts by class, phishing rate and host count per registered domain."""
    links_df = materialize(
        links_to_domains(emails_df, lists, "email_id", "label").drop("url_no")
    )
    email_counts_df = (
        links_df.drop("host").distinct().groupBy("domain").agg(*class_counts())
    )
    host_counts_df = links_df.groupBy("domain").agg(
        F.count_distinct("host").alias("n_hosts")
    )
    parts = F.col("parts")
    return (
        email_counts_df.join(host_counts_df, "domain")
        .withColumn("parts", urls.split_host(F.col("domain"), lists))
        .select(
            "domain",
            "n_phish",
            "n_legit",
            phishing_rate(),
            "n_hosts",
            urls.has_risky_tld(parts, lists).alias("risky_tld"),
            urls.is_known_domain(parts, lists).alias("known_domain"),
        )
    )


def find_frequent_domains(inbox_df: DataFrame, lists: WordLists) -> DataFrame:
    """Find domains with at least 1 in 200 links and estimate their distinct receiver counts.

    Exact counts identify these domains first, so sketches are built for at most 200 of them.
    """
    links_df = deduplicate_links(
        links_to_domains(inbox_df, lists, "message_id", "receiver")
    )
    links_df = materialize(links_df.select("domain", "receiver"))
    counts_df = links_df.groupBy("domain").agg(F.count("*").alias("n_urls"))
    frequent_df = counts_df.where(
        F.col("n_urls") * FREQUENT_DOMAIN_ONE_IN >= links_df.count()
    )
    return (
        links_df.join(F.broadcast(frequent_df), "domain")
        .groupBy("domain", "n_urls")
        .agg(approx_distinct(F.col("receiver")).alias("n_receivers"))
    )
