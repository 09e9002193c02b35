"""Jobs that run data quality checks on the training corpus."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.corpus import mark_copies
from lurescope.operators.quality import grade_corpus, sketch_corpus
from lurescope.sources.tables import read_table


def analyze_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus out of 100 on size, class balance, duplicates, blank texts and length."""
    return grade_corpus(read_table(spark, data_dir, "corpus"))


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality by source and language to identify low-quality parts of the corpus."""
    return grade_corpus(read_table(spark, data_dir, "corpus"), "source", "lang").select(
        "source",
        "lang",
        "total",
        "n_phish",
        "avg_len",
        "n_dup",
        "n_empty",
        "solidity",
        "verdict",
    )


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct texts and text lengths per source in one scan, as a cheap routine check."""
    return sketch_corpus(read_table(spark, data_dir, "corpus"))


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate corpus rows and identify the earlier row that each one duplicates."""
    return mark_copies(read_table(spark, data_dir, "corpus"))
