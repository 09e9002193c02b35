"""Jobs that fit throwaway models for exploratory data analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_local_df,
)
from lurescope.errors import UnusableDataError
from lurescope.functions.labels import LEGITIMATE, PHISHING, class_counts
from lurescope.models.meta import META_INPUTS, fit_regression
from lurescope.models.text import fit_uncalibrated_model
from lurescope.operators.cascade import with_meta_inputs
from lurescope.operators.corpus import DEFAULT_RULES, ReadingRules, deduplicate_by_text
from lurescope.operators.features import as_content, with_clean_text
from lurescope.operators.gate import is_probe
from lurescope.operators.merging import assemble_corpus
from lurescope.operators.metrics import SCREENING_THRESHOLD, brier, confusion_aggregates
from lurescope.operators.splits import (
    class_sizes,
    sizes_excluding_fold,
    filter_usable_rows,
)
from lurescope.operators.terms import sum_term_frequencies, term_frequencies
from lurescope.plans.ingest import read_valid_mail
from lurescope.plans.stages.reports import rank_features_by_weight
from lurescope.plans.supplements import read_supplements
from lurescope.plans.wording import read_corpus_and_lists
from lurescope.sources.bundle import load_cascade
from lurescope.sources.tables import read_mail, read_word_lists

MAX_SOURCES = 1000

_COEFFICIENT_SCHEMA = (
    "feature string, mean double, scale double, coefficient double, rank int"
)
_GENERALIZATION_SCHEMA = (
    "source string, n_train bigint, n_test bigint, brier double, "
    "tn bigint, fp bigint, fn bigint, tp bigint"
)


def fit_text_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the full corpus; rows it misclassifies may be mislabelled."""
    corpus_df, word_lists = read_corpus_and_lists(spark, data_dir)
    model = fit_uncalibrated_model(corpus_df, class_sizes(corpus_df), word_lists)
    return model.score(corpus_df).select("email_id", "label", "probability")


def meta_coefficients(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the meta model's standardised features by their weight in a plain regression."""
    cascade = load_cascade(spark, data_dir, model_dir)
    emails_df = as_content(filter_usable_rows(read_mail(spark, data_dir, "corpus")))
    train_df = with_meta_inputs(emails_df, cascade.text, cascade.forest, cascade.lists)
    train_df = materialize(train_df.select("label", "inputs"))
    model = fit_regression(train_df, class_sizes(train_df))
    ranking = rank_features_by_weight(dict(zip(META_INPUTS, model.weights)))
    records = [
        {
            "feature": name,
            "mean": model.means[index],
            "scale": model.scales[index],
            "coefficient": model.weights[index],
            "rank": ranking.index(name) + 1,
        }
        for index, name in enumerate(META_INPUTS)
    ]
    return create_local_df(spark, records, _COEFFICIENT_SCHEMA)


def augmentation_ablation(
    spark: SparkSession, data_dir: str, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Train with and without supplements, and compare scores on the regression test cases."""
    word_lists = read_word_lists(spark, data_dir)
    base_df = read_valid_mail(spark, data_dir, rules)
    supplements = read_supplements(spark, data_dir)
    if supplements.failed:
        raise UnusableDataError(
            f"Cannot compare: unreadable supplement branches {supplements.failed}."
        )
    corpus_df = materialize(assemble_corpus("raw", base_df, supplements.parts))
    cases_df = as_content(read_mail(spark, data_dir, "gate_cases").where(~is_probe()))
    cases_df = materialize(with_clean_text(cases_df).select("case_group", "text"))

    def evaluate_variant(variant: str) -> DataFrame:
        train_df = (
            corpus_df
            if variant == "augmented"
            else corpus_df.where(F.col("origin") == "raw")
        )
        train_sizes = class_sizes(train_df)
        scored_df = fit_uncalibrated_model(train_df, train_sizes, word_lists).score(
            cases_df.where(F.col("text") != "")
        )
        return scored_df.groupBy(F.lit(variant).alias("variant"), "case_group").agg(
            F.lit(sum(train_sizes.values())).cast("bigint").alias("n_train"),
            F.count("*").alias("n_cases"),
            F.avg("probability").alias("mean_probability"),
            F.count_if(F.col("probability") >= SCREENING_THRESHOLD).alias("n_flagged"),
        )

    base_metrics_df, augmented_metrics_df = run_concurrently(
        spark, evaluate_variant, ["base", "augmented"]
    )
    return base_metrics_df.unionByName(augmented_metrics_df)


def cross_source_generalization(
    spark: SparkSession, data_dir: str, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Run leave-one-source-out cross-validation to detect overfitting to the training sources."""
    word_lists = read_word_lists(spark, data_dir)
    deduped_df = deduplicate_by_text(read_valid_mail(spark, data_dir, rules), "raw_id")
    emails_df = materialize(deduped_df.select("source", "label", "text"))
    # Count terms once per source; each fold's vocabulary sums the counts of its training sources.
    term_freqs_df = materialize(term_frequencies(emails_df, word_lists, "source"))
    counts_df = emails_df.groupBy("source").agg(*class_counts())
    sources = collect_bounded(counts_df, MAX_SOURCES, "collections").to_pylist()
    source_sizes = [
        {LEGITIMATE: source["n_legit"], PHISHING: source["n_phish"]}
        for source in sources
    ]

    def evaluate_fold(index: int) -> dict:
        source_name = sources[index]["source"]
        train_sizes = sizes_excluding_fold(source_sizes, index)
        record = {
            "source": source_name,
            "n_train": sum(train_sizes.values()),
            "n_test": sum(source_sizes[index].values()),
        }
        if not all(train_sizes.values()):
            return record
        is_holdout = F.col("source") == source_name
        probability = F.col("probability")
        train_freqs_df = sum_term_frequencies(term_freqs_df.where(~is_holdout))
        model = fit_uncalibrated_model(
            emails_df.where(~is_holdout), train_sizes, word_lists, train_freqs_df
        )
        metrics_df = model.score(emails_df.where(is_holdout)).agg(
            brier(probability).alias("brier"),
            *confusion_aggregates(probability >= SCREENING_THRESHOLD),
        )
        return record | metrics_df.first().asDict()

    records = run_concurrently(spark, evaluate_fold, range(len(sources)))
    return create_local_df(spark, records, _GENERALIZATION_SCHEMA)
