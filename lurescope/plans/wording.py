"""Jobs that analyse email content: visible text, cue phrases and terms."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators import features, terms
from lurescope.operators.relational import deduplicate_per_message
from lurescope.operators.signal_audits import phishing_rate_by_phrase
from lurescope.operators.splits import filter_usable_rows
from lurescope.sources.bundle import load_vocabulary
from lurescope.sources.tables import read_mail, read_word_lists
from lurescope.word_lists import WordLists


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each message as a single line."""
    cleaned = features.with_clean_text(read_mail(spark, data_dir, "inbox"))
    # Duplicates match on both columns. Deduplicating by id instead would sort all text twice.
    return cleaned.select("message_id", "text").distinct()


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cue phrases in each message by category, to explain its feature values."""
    return features.cue_evidence(
        read_mail(spark, data_dir, "inbox"), read_word_lists(spark, data_dir)
    )


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute urgency, request, financial, tone, length and markup features for each message."""
    features_df = features.with_context_features(
        read_mail(spark, data_dir, "inbox"), read_word_lists(spark, data_dir)
    )
    return deduplicate_per_message(features_df.select("message_id", "context.*"))


def train_serve_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure context feature skew between raw emails (serving) and cleaned emails (training)."""
    return features.cleaning_skew(
        read_mail(spark, data_dir, "inbox"), read_word_lists(spark, data_dir)
    )


def phrase_phishing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cue phrase's corpus phishing rate, to find shortcuts a model could learn."""
    emails = features.as_content(read_mail(spark, data_dir, "corpus"))
    return phishing_rate_by_phrase(emails, read_word_lists(spark, data_dir))


def read_corpus_and_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WordLists]:
    """Return the corpus rows with non-empty text, along with the word lists."""
    return filter_usable_rows(read_mail(spark, data_dir, "corpus")), read_word_lists(
        spark, data_dir
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each corpus email."""
    return terms.count_terms(*read_corpus_and_lists(spark, data_dir), "email_id")


def build_vocabulary(
    spark: SparkSession, data_dir: str, size: int = terms.MAX_TERMS
) -> DataFrame:
    """Select the most frequent corpus terms and compute their inverse document frequencies."""
    frequencies = terms.term_frequencies(*read_corpus_and_lists(spark, data_dir))
    return terms.select_vocabulary(frequencies, size)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on the corpus and compute each email's L2-normalised TF-IDF vector."""
    corpus, word_lists = read_corpus_and_lists(spark, data_dir)
    vocabulary = terms.learn_vocabulary(
        terms.term_frequencies(corpus, word_lists), word_lists
    )
    return terms.tfidf_table(corpus, vocabulary, "email_id")


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the saved text model's out-of-vocabulary rate by language and class."""
    corpus, word_lists = read_corpus_and_lists(spark, data_dir)
    return terms.coverage_by_language(
        corpus, load_vocabulary(spark, model_dir or data_dir, word_lists)
    )


def class_skewed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms almost exclusive to one class, as candidates to rebalance with extra data."""
    return terms.most_skewed_terms(*read_corpus_and_lists(spark, data_dir))
