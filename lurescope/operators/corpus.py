"""Normalisation and deduplication of labelled email datasets.

Texts are compared by digest. Duplicates are combined by map-side aggregation, so even a text that
makes up a third of the table does not cause skew.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.cluster import broadcast_if_small, materialize
from lurescope.functions.expressions import nested_literal, null_to_empty
from lurescope.functions.labels import (
    LEGITIMATE,
    PHISHING,
    class_counts,
    is_legitimate,
    is_phishing,
    map_label,
)
from lurescope.functions.text import clean_text, digest, has_text, strip_headers
from lurescope.operators.relational import compute_once, salt_column, top_per_group

log = logging.getLogger(__name__)

# Maximum number of emails that each supplement branch may add.
SUPPLEMENT_QUOTAS = {
    "legit_notices": 2800,
    "phish_links": 2500,
    "french_legit": 3000,
    "french_phish": 2000,
}


def count_label_variants(raw_df: DataFrame) -> DataFrame:
    """Count rows per source and raw label, alongside the label that each variant maps to."""
    counts_df = raw_df.groupBy("source", null_to_empty("label").alias("raw_label")).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.select(
        "source", "raw_label", map_label("raw_label").alias("label"), "n_rows"
    )


@dataclass(frozen=True)
class ReadingRules:
    """Options for normalising raw rows.

    If set, `max_length` truncates emails before cleaning so that a few very long bodies do not
    dominate training. `own_labels` holds exact-match label overrides per source, for sources that
    use a custom label encoding: {"helpdesk": {"1": 0, "2": 1}}.
    """

    max_length: int | None = None
    without_headers: bool = False
    own_labels: Mapping[str, Mapping[str, int]] = field(default_factory=dict)


DEFAULT_RULES = ReadingRules()


def _normalized_label(rules: ReadingRules) -> Column:
    overrides_by_source = nested_literal(
        rules.own_labels, "map<string,map<string,int>>"
    )
    label_override = F.try_element_at(
        F.try_element_at(overrides_by_source, "source"), "label"
    )
    return F.coalesce(label_override, map_label("label"))


def _with_content(raw_df: DataFrame, rules: ReadingRules) -> DataFrame:
    body = strip_headers("body") if rules.without_headers else "body"
    content_df = raw_df.withColumn(
        "content", F.concat_ws(" ", null_to_empty("subject"), null_to_empty(body))
    )
    content = F.col("content")
    truncated_content = (
        content
        if rules.max_length is None
        else F.substring(content, 1, rules.max_length)
    )
    is_truncated = F.octet_length(truncated_content) < F.octet_length(content)
    return content_df.withColumns(
        {"content": truncated_content, "truncated": is_truncated}
    )


def log_truncated_rows(raw_df: DataFrame, rules: ReadingRules) -> None:
    """Log the number of rows truncated to `rules.max_length`, if it is set."""
    if rules.max_length is not None:
        n_truncated = _with_content(raw_df, rules).where("truncated").count()
        level = logging.WARNING if n_truncated else logging.INFO
        log.log(
            level, "%d mail(s) are cut at %d characters.", n_truncated, rules.max_length
        )


def normalize(raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES) -> DataFrame:
    """Clean each raw row's text, normalise its label and add a validation `status`."""
    emails_df = _with_content(raw_df, rules)
    status = (
        F.when(F.col("label").isNull(), "bad_label")
        .when(F.col("text") == "", "empty_text")
        .otherwise("kept")
    )
    return compute_once(
        emails_df, text=clean_text("content"), label=_normalized_label(rules)
    ).select("raw_id", "source", "text", "label", "truncated", status.alias("status"))


def is_valid_row() -> Column:
    return F.col("status") == "kept"


def get_valid_rows(raw_df: DataFrame, rules: ReadingRules = DEFAULT_RULES) -> DataFrame:
    """Return the normalised rows that have non-empty text and a valid label."""
    return (
        normalize(raw_df, rules)
        .where(is_valid_row())
        .select("raw_id", "source", "text", "label")
    )


def usable_supplements(supplements_df: DataFrame) -> DataFrame:
    return supplements_df.where(
        F.col("label").isin(LEGITIMATE, PHISHING) & has_text("text")
    )


def deduplicate_by_text(
    df: DataFrame, *order_cols: str, tallies: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per `text` by `order_cols`, adding `digest` and the `tallies` aggregates."""
    sortable_row = F.struct(
        *order_cols, *(name for name in df.columns if name not in order_cols)
    )
    grouped_df = df.groupBy(digest("text").alias("digest")).agg(
        F.min(sortable_row).alias("first"), *tallies
    )
    return grouped_df.select("first.*", *grouped_df.drop("first").columns)


def mark_copies(corpus_df: DataFrame) -> DataFrame:
    """Flag duplicates and annotate each row with its text's first occurrence and total count.

    The join key is salted by row to spread the duplicates of a frequent text across tasks.
    """
    digests_df = materialize(
        corpus_df.select("email_id", "label", digest("text").alias("digest"))
    )
    digests_df = digests_df.withColumn("salt", salt_column("email_id"))
    digest_window = Window.partitionBy("digest")
    first_occurrences_df = (
        digests_df.groupBy("digest", "salt")
        .agg(
            F.min("email_id").alias("id"),
            F.min_by("label", "email_id").alias("label"),
            F.count("*").alias("n"),
        )
        .select(
            "digest",
            "salt",
            F.min("id").over(digest_window).alias("first_id"),
            F.min_by("label", "id").over(digest_window).alias("first_label"),
            F.sum("n").over(digest_window).alias("n_copies"),
        )
    )
    return digests_df.join(first_occurrences_df, ["digest", "salt"]).select(
        "email_id",
        "first_id",
        "first_label",
        "n_copies",
        (F.col("email_id") != F.col("first_id")).alias("is_duplicate"),
    )


def find_label_conflicts(valid_df: DataFrame) -> DataFrame:
    """Find texts with conflicting labels and flag those whose first row has the minority label."""
    n_phish = F.col("n_phish")
    n_legit = F.col("n_legit")
    is_minority_label = F.when(
        F.col("kept_label") == PHISHING, n_legit > n_phish
    ).otherwise(n_phish > n_legit)
    return (
        valid_df.groupBy(digest("text").alias("digest"))
        .agg(
            F.min("raw_id").alias("first_id"),
            F.min_by("label", "raw_id").alias("kept_label"),
            *class_counts(),
            F.sort_array(F.collect_set("source")).alias("sources"),
        )
        .where((n_phish > 0) & (n_legit > 0))
        .withColumn("outvoted", is_minority_label)
        .drop("digest")
    )


def row_counts_by_source(normalized_df: DataFrame) -> DataFrame:
    """Count input, rejected, valid (by class) and first-occurrence rows, per source and overall."""
    count_exprs = {
        "n_rows": F.count("*"),
        "n_bad_label": F.count_if(F.col("status") == "bad_label"),
        "n_empty_text": F.count_if(F.col("status") == "empty_text"),
        "n_phish": F.count_if(is_valid_row() & is_phishing()),
        "n_legit": F.count_if(is_valid_row() & is_legitimate()),
    }
    per_text_df = normalized_df.groupBy(digest("text").alias("digest"), "source").agg(
        F.min(F.when(is_valid_row(), F.col("raw_id"))).alias("first_id"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    # There is one row per text and source here, so duplicates cannot skew the window partitions.
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in (*count_exprs, "n_first")
    ]
    per_source_df = (
        per_text_df.withColumn("n_first", is_first.cast("int"))
        .groupBy("source")
        .agg(*sum_exprs)
    )
    total_df = per_source_df.agg(
        F.lit(True).alias("is_total"), F.lit("all").alias("source"), *sum_exprs
    )
    return per_source_df.select(F.lit(False).alias("is_total"), "*").unionByName(
        total_df
    )


def apply_quotas(
    supplements_df: DataFrame, quotas: Mapping[str, int] = SUPPLEMENT_QUOTAS
) -> DataFrame:
    """Return each branch's earliest distinct emails, up to its quota and numbered by `seq`.

    Ranking uses only digests and ids. The selected ids, bounded by the sum of the quotas, are then
    joined back to their texts.
    """
    active_quotas = {branch: quota for branch, quota in quotas.items() if quota > 0}
    candidates_df = supplements_df.where(F.col("branch").isin(list(active_quotas)))
    first_ids = usable_supplements(candidates_df).groupBy(
        "branch", digest("text").alias("digest")
    )
    first_ids = first_ids.agg(F.min("extra_id").alias("extra_id")).drop("digest")
    ranked_df = top_per_group(
        first_ids, ["branch"], ["extra_id"], max(quotas.values(), default=0), "seq"
    )
    quota = F.try_element_at(nested_literal(active_quotas, "map<string,int>"), "branch")
    selected_ids_df = broadcast_if_small(
        ranked_df.where(F.col("seq") <= quota), sum(active_quotas.values())
    )
    selected_df = candidates_df.join(selected_ids_df, ["extra_id", "branch"])
    return selected_df.select("extra_id", "branch", "seq", "text", "label")
