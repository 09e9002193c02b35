"""Corpus term statistics: counts, vocabulary, TF-IDF weights and label-correlated terms."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lurescope.cluster import broadcast_if_small, collect_bounded, materialize
from lurescope.functions.expressions import or_unknown, split_batch
from lurescope.functions.labels import LEGITIMATE, PHISHING, class_counts, is_phishing
from lurescope.functions.terms import count_batch_terms, normalize_words, term_counts
from lurescope.models.vocabulary import Vocabulary, term_coverage, tfidf_vector
from lurescope.operators.relational import top_per_group
from lurescope.word_lists import WordLists

MAX_TERMS = 50_000
MIN_DOCUMENT_FREQUENCY = 2
# Sentinel that never occurs in text. It is emitted once per email, so its `df` is the email count.
ALL_DOCUMENTS_TERM = ""


def count_terms(
    emails: DataFrame, word_lists: WordLists, *passthrough_cols: str
) -> DataFrame:
    """Return one row per email and distinct term in its `text`, with the term frequency `tf`."""
    counts = emails.withColumn("counts", term_counts("text", word_lists.stop_words))
    return counts.select(*passthrough_cols, F.inline("counts"))


def term_frequencies(
    emails: DataFrame, word_lists: WordLists, *group_cols: str
) -> DataFrame:
    """Compute each term's document frequency (`df`) and total count (`total_tf`).

    The result includes `ALL_DOCUMENTS_TERM`. A batch's decoded terms take several times the memory
    of its text, so they are returned to Spark in slices.
    """
    stop_words = word_lists.stop_words
    schema = emails.select(
        *group_cols, F.lit("").alias("term"), F.lit(1).cast("long").alias("tf")
    ).schema

    def emit_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *keys, texts in split_batch(*batch.columns):
                counts = count_batch_terms(texts, stop_words)
                term_arrays = counts.terms.take(counts.codes), counts.tf
                sentinel_arrays = pa.repeat(ALL_DOCUMENTS_TERM, len(texts)).cast(
                    texts.type
                ), pa.repeat(1, len(texts))
                yield pa.record_batch(
                    [*(k.take(counts.rows) for k in keys), *term_arrays], schema.names
                )
                yield pa.record_batch([*keys, *sentinel_arrays], schema.names)
            pa.default_memory_pool().release_unused()

    return (
        emails.select(*group_cols, normalize_words("text").alias("_words"))
        .mapInArrow(emit_term_counts, schema)
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("df"), F.sum("tf").alias("total_tf"))
    )


def sum_term_frequencies(frequencies: DataFrame) -> DataFrame:
    """Aggregate grouped `term_frequencies` output into totals per term."""
    return frequencies.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("df", "total_tf"))
    )


def _frequency_threshold(histogram: Sequence[Row], vocab_size: int) -> int:
    """Return the highest bucket's `total_tf` cutoff that keeps `vocab_size` terms, or 0 if none."""
    cumulative_terms = 0
    for bucket in sorted(histogram, reverse=True):
        cumulative_terms += bucket.n_terms
        if cumulative_terms >= vocab_size:
            return bucket.least_tf
    return 0


def select_vocabulary(frequencies: DataFrame, vocab_size: int = MAX_TERMS) -> DataFrame:
    """Select the `vocab_size` most frequent terms, with their rank and smoothed IDF.

    Terms must meet `MIN_DOCUMENT_FREQUENCY`. A plain top-k would send `vocab_size` terms from every
    partition to one task, so a log-scale histogram with 5% steps first prunes the terms that are
    too rare to qualify.
    """
    eligible_terms = materialize(
        frequencies.where(F.col("df") >= MIN_DOCUMENT_FREQUENCY)
    )
    is_term = F.col("term") != ALL_DOCUMENTS_TERM
    buckets = eligible_terms.groupBy(F.floor(F.log(1.05, "total_tf"))).agg(
        F.min("total_tf").alias("least_tf"),
        F.count_if(is_term).alias("n_terms"),
        F.max("df").alias("most_mails"),
    )
    histogram = buckets.collect()
    n_emails = max((bucket.most_mails for bucket in histogram), default=0)
    candidates = eligible_terms.where(
        is_term & (F.col("total_tf") >= _frequency_threshold(histogram, vocab_size))
    )
    order_by = [F.desc("total_tf"), F.asc("term")]
    top_terms = candidates.orderBy(*order_by).limit(vocab_size)
    return top_terms.select(
        "term",
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"),
        "df",
        "total_tf",
        (F.log((1 + n_emails) / (1 + F.col("df"))) + 1).alias("idf"),
    )


def learn_vocabulary(frequencies: DataFrame, word_lists: WordLists) -> Vocabulary:
    """Select a vocabulary and collect it to the driver for use in vectorizing text."""
    top_terms = select_vocabulary(frequencies).select("term", "idf")
    terms = collect_bounded(top_terms, MAX_TERMS, "terms").sort_by("term")
    return Vocabulary.from_table(terms, word_lists.stop_words)


def tfidf_table(
    emails: DataFrame, vocabulary: Vocabulary, *passthrough_cols: str
) -> DataFrame:
    """Return the text model's TF-IDF features as one row per email and in-vocabulary term."""
    term_lookup = emails.sparkSession.createDataFrame(vocabulary.index_table())
    vectors = emails.withColumn(
        "vector", F.unwrap_udt(tfidf_vector("text", vocabulary))
    )
    entries = F.inline(F.arrays_zip("vector.indices", "vector.values")).alias(
        "index", "weight"
    )
    return (
        vectors.select(*passthrough_cols, entries)
        .join(broadcast_if_small(term_lookup, vocabulary.width), "index")
        .select(*passthrough_cols, "term", "weight")
    )


def coverage_by_language(emails: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute vocabulary coverage and count emails with no known terms, by language and label."""
    return (
        emails.withColumn("seen", term_coverage("text", vocabulary))
        .groupBy(or_unknown("lang"), "label")
        .agg(
            F.count("*").alias("n_emails"),
            F.sum("seen.n_terms").alias("n_terms"),
            F.sum("seen.n_known").alias("n_known"),
            F.try_divide(F.sum("seen.n_known"), F.sum("seen.n_terms")).alias(
                "coverage"
            ),
            F.count_if(F.col("seen.n_known") == 0).alias("n_blind"),
        )
    )


def most_skewed_terms(
    emails: DataFrame, word_lists: WordLists, top_k: int = 100
) -> DataFrame:
    """Return each label's top terms by smoothed document frequency ratio to the other label."""
    counts = (
        count_terms(emails, word_lists, "label").groupBy("term").agg(*class_counts())
    )
    n_phish = F.col("n_phish")
    n_legit = F.col("n_legit")
    skew = F.when(is_phishing(), (n_phish + 1) / (n_legit + 1)).otherwise(
        (n_legit + 1) / (n_phish + 1)
    )
    candidates = (
        counts.where(n_phish + n_legit >= MIN_DOCUMENT_FREQUENCY)
        .withColumn("label", F.explode(F.lit([LEGITIMATE, PHISHING])))
        .withColumns({"skew": skew, "support": n_phish + n_legit})
    )
    order_by = [F.desc("skew"), F.desc("support"), F.asc("term")]
    top_terms = top_per_group(candidates, ["label"], order_by, top_k)
    return top_terms.select("label", "rank", "term", "n_phish", "n_legit", "skew")
