"""Variants of the raw email jobs that truncate each email to 20,000 characters.

Truncation keeps a few huge bodies from dominating training. Each job logs how many emails it
truncated. The jobs of the same name in other modules read the full text.
"""

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.corpus import ReadingRules
from lurescope.plans import (
    corpora,
    experiments,
    ingest,
    links,
    retraining,
    rollout,
    streams,
)

RULES = ReadingRules(max_length=20_000)


def normalize_raw_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalize_raw_emails(spark, data_dir, rules=RULES)


def source_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.source_class_rollup(spark, data_dir, rules=RULES)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.label_conflicts(spark, data_dir, rules=RULES)


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpora.build_corpus(spark, data_dir, rules=RULES)


def merge_corpus_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpora.merge_corpus_increment(spark, data_dir, rules=RULES)


def url_signal_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.url_signal_prevalence(spark, data_dir, rules=RULES)


def augmentation_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.augmentation_ablation(spark, data_dir, rules=RULES)


def cross_source_generalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.cross_source_generalization(spark, data_dir, rules=RULES)


def retrain_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    return retraining.retrain_cascade(spark, data_dir, rules=RULES)


def release_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollout.release_cascade(spark, data_dir, rules=RULES)


def stream_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_corpus_ingest(spark, data_dir, rules=RULES)
