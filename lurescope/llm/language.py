"""Language identification that combines a text model with source metadata.

    P(language | all) ~ P(text | language) P(declared | language) P(language | host)

The first factor is a multinomial over the byte trigrams of words. The others are estimated from
the corpus itself, by summing the text-only probabilities (votes) per declared language, top-level
domain (TLD), domain and host. Priors are smoothed hierarchically, from host to domain to TLD to
corpus, so the TLD carries less weight the more rows a host has. Each row is excluded from the sums
used to score it (leave-one-out). The text model dominates for long texts, while short texts depend
more on the metadata.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import collect_bounded
from lurescope.functions.expressions import (
    ColumnOrName,
    nested_literal,
    let,
    null_to_empty,
    string_array_literal,
)
from lurescope.llm import arrays
from lurescope.llm.arrays import (
    limit_arrow_batch_size,
    split_words,
    bounded_arrow_udf,
    sanitize_text,
)
from lurescope.llm.staging import (
    content_key,
    join_on_key,
    stage_lookup_table,
    materialize,
)

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
MAX_LANGUAGES = 256

# Maps each country-code TLD to the language that most of its sites use.
SUFFIX_LANGUAGES = {
    **{
        "uk": "en",
        "us": "en",
        "au": "en",
        "nz": "en",
        "ie": "en",
        "de": "de",
        "at": "de",
    },
    **{
        "fr": "fr",
        "es": "es",
        "mx": "es",
        "ar": "es",
        "cl": "es",
        "pt": "pt",
        "br": "pt",
    },
    **{
        "it": "it",
        "nl": "nl",
        "pl": "pl",
        "cz": "cs",
        "se": "sv",
        "dk": "da",
        "fi": "fi",
    },
    **{
        "gr": "el",
        "tr": "tr",
        "ru": "ru",
        "ua": "uk",
        "cn": "zh",
        "jp": "ja",
        "kr": "ko",
    },
}

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's trigrams assumed to be noise, such as names and quotations.
_NOISE = 0.2
# Prior strength as a pseudo-count of rows, and the assumed reliability of a metadata cue (TLD or
# declared language) before any row confirms it.
_PRIOR_ROWS = 10.0
_CUE_RELIABILITY = 0.8
_MIN_LANGUAGE_SHARE = 1e-4
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:co|com|org|net|ac|edu|gov)\.[a-z]{2}|[^.]++))$"
_HTML_LANGUAGE = r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*+=\s*+["']?+([\w-]++)"""


def language_code(tag: ColumnOrName) -> Column:
    """Extract the language code from a tag such as `en-GB`; empty if the tag is null or invalid."""
    return F.regexp_extract(
        F.lower(null_to_empty(tag)), r"^\s*+([a-z]{2,3})(?![a-z])", 1
    )


def declared_language(html: ColumnOrName) -> Column:
    """Extract the language tag of a page's `html` element, or an empty string if there is none."""
    return F.regexp_extract(null_to_empty(html), _HTML_LANGUAGE, 1)


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return byte-trigram hash buckets and per-word offsets. Words with digits have no trigrams."""
    digit_free = pc.if_else(pc.match_substring_regex(words, r"\pN"), "", words)
    data, offsets = arrays.byte_view(
        pc.binary_join_element_wise("", digit_free, "", " ")
    )
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    buckets = trigrams[data[1:-1] != ord(" ")] * np.uint32(0x9E3779B1) >> (
        32 - _BUCKET_BITS
    )
    return buckets, offsets - 2 * np.arange(len(offsets))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            buckets, offsets = _hash_trigrams(words.distinct)
            weights = np.repeat(np.bincount(words.codes), np.diff(offsets))
            totals[language] = totals.get(language, 0) + np.bincount(
                buckets, weights, _BUCKETS
            )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            counts[nonzero].astype(float),
        ]
        yield pa.record_batch(columns, ["language", "bucket", "n"])


class TextModel(NamedTuple):
    """Log-likelihood ratios per language and trigram bucket, relative to a uniform distribution.

    The last language is UNDETERMINED, which is uniform over all buckets. It scores highest for
    text that fits no known language, such as an unseen script or gibberish.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return per-language log-likelihoods with a maximum of 0; null for text with no words."""
        bc_log_ratios = spark.sparkContext.broadcast(self.log_ratios)

        @bounded_arrow_udf(spark, "array<float>")
        def score_texts(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            buckets, word_offsets = _hash_trigrams(words.distinct)
            word_scores = (
                arrays.segment_sums(ratios[buckets], word_offsets)
                for ratios in bc_log_ratios.value
            )
            sums = np.column_stack(
                [arrays.segment_sums(w[words.codes], words.bounds) for w in word_scores]
            )
            # Trigrams overlap, so each byte has been counted three times.
            scores = ((sums - sums.max(axis=1, keepdims=True)) / 3).astype(np.float32)
            null_mask = (
                arrays.segment_sums(np.diff(word_offsets)[words.codes], words.bounds)
                == 0
            )
            offsets = pa.array(np.arange(len(texts) + 1) * sums.shape[1], pa.int32())
            return pa.ListArray.from_arrays(
                offsets, scores.ravel(), mask=pa.array(null_mask)
            )

        return score_texts(sanitize_text(text))


def fit_text_model(
    df: DataFrame, text: ColumnOrName, language: ColumnOrName
) -> TextModel:
    """Fit a model from per-language trigram counts, skipping rows without a language code."""
    limit_arrow_batch_size(df.sparkSession)
    labelled = df.select(language_code(language), sanitize_text(text)).toDF(
        "language", "text"
    )
    labelled = labelled.where(~F.col("language").isin("", UNDETERMINED))
    counts = labelled.mapInArrow(
        _count_trigrams, "language string, bucket int, n double"
    )
    counts = counts.groupBy("language", "bucket").agg(
        F.sum("n").cast("float").alias("n")
    )
    profiles = counts.groupBy("language").agg(
        F.collect_list(F.struct("bucket", "n")).alias("seen")
    )
    profiles = collect_bounded(profiles, MAX_LANGUAGES, "languages").sort_by("language")

    log_ratios = np.zeros((len(profiles) + 1, _BUCKETS), np.float32)
    for ratios, sparse_counts in zip(log_ratios, profiles["seen"]):
        buckets, n = (column.to_numpy() for column in sparse_counts.values.flatten())
        dense_counts = np.bincount(buckets, n, _BUCKETS)
        ratios[:] = np.log(
            (1 - _NOISE) * _BUCKETS * dense_counts / dense_counts.sum() + _NOISE
        )
    return TextModel([*profiles["language"].to_pylist(), UNDETERMINED], log_ratios)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: F.transform(values, lambda value: value / total),
        )

    return let(weights, normalize)


def _smooth_votes(votes: ColumnOrName, excluded: ColumnOrName, prior: Column) -> Column:
    """Return the language distribution of `votes` minus `excluded`, smoothed towards `prior`."""
    remaining = F.zip_with(
        votes, excluded, lambda total, n: F.greatest(total - n, F.lit(0.0))
    )
    return _normalize_weights(
        F.zip_with(remaining, prior, lambda n, prob: n + _PRIOR_ROWS * prob)
    )


class _EvidenceFusion:
    """Aggregates votes by context and combines them with each row's own votes into a posterior."""

    CONTEXT = ("host", "domain", "suffix", "declared")

    def __init__(self, evidence: DataFrame, languages: Sequence[str]):
        self._languages = languages
        vote_sums = F.array(*(F.sum(F.col("votes")[i]) for i in range(len(languages))))
        by_context = evidence.where("votes is not null").groupBy(*self.CONTEXT)
        context_votes = materialize(by_context.agg(vote_sums.alias("votes")), "votes")
        totals = np.array(
            [(n or 0) + 1 for n in context_votes.agg(vote_sums).first()[0]]
        )
        self._overall = nested_literal(
            (totals / totals.sum()).tolist(), "array<double>"
        )

        contexts = context_votes.drop("votes")
        for level in self.CONTEXT:
            level_votes = context_votes.groupBy(level).agg(
                vote_sums.alias(f"{level}_votes")
            )
            contexts = contexts.join(stage_lookup_table(level_votes, level), level)
        self.contexts = stage_lookup_table(contexts, "contexts")

    def _expected(self, language: Column) -> Column:
        """Return the prior distribution given a cue for `language`, which may be unknown."""
        one_hot = F.transform(
            string_array_literal(self._languages), lambda x: x.eqNullSafe(language)
        )
        return _normalize_weights(
            F.zip_with(
                one_hot,
                self._overall,
                lambda a, b: _CUE_RELIABILITY * (a.cast("int") - b) + b,
            )
        )

    def _host_prior(self) -> Column:
        suffix_language = F.try_element_at(
            nested_literal(SUFFIX_LANGUAGES, "map<string,string>"), "suffix"
        )
        suffix_prior = _smooth_votes(
            "suffix_votes", "domain_votes", self._expected(suffix_language)
        )
        domain_prior = _smooth_votes("domain_votes", "host_votes", suffix_prior)
        return _smooth_votes("host_votes", "votes", domain_prior)

    def _declared_likelihood(self) -> Column:
        probs = _smooth_votes(
            "declared_votes", "votes", self._expected(F.col("declared"))
        )
        probs = F.when(F.col("declared") != "", probs).otherwise(self._overall)
        return F.zip_with(
            probs, self._overall, lambda prob, corpus_prob: prob / corpus_prob
        )

    def posterior(self) -> Column:
        weights = F.col("votes")
        for factor in (self._host_prior(), self._declared_likelihood()):
            weights = F.zip_with(
                weights, factor, lambda a, b: a * (b + _MIN_LANGUAGE_SHARE)
            )
        return _normalize_weights(weights)


def identify_languages(
    df: DataFrame,
    model: TextModel,
    key: ColumnOrName,
    text: ColumnOrName,
    declared: ColumnOrName,
    host: ColumnOrName,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's `key`, `language`, `confidence`, `accepted` and text-only `text_language`.

    A row is accepted if its language is known and its confidence is at least `min_confidence`.
    Text that is null or has no words is `und` with confidence 0. A null declared language is
    ignored, and null hosts are grouped as one host. Ties are broken alphabetically. Duplicate rows
    are preserved and each contributes a vote. Other columns are ignored, and empty input produces
    empty output.
    """
    hostname = F.regexp_extract(
        F.lower(null_to_empty(host)), r"^(?:[^@]*+@)?+([^:]*+)", 1
    )
    evidence = df.select(
        (F.col(key) if isinstance(key, str) else key).alias("key"),
        hostname.alias("host"),
        F.coalesce(
            F.nullif(F.regexp_extract(hostname, _DOMAIN, 1), F.lit("")), hostname
        ).alias("domain"),
        F.regexp_extract(hostname, r"\.([a-z]++)$", 1).alias("suffix"),
        language_code(declared).alias("declared"),
        model.log_likelihoods(df.sparkSession, text).alias("votes"),
    )
    votes = _normalize_weights(
        F.transform("votes", lambda log_likelihood: F.exp(log_likelihood))
    )
    evidence = materialize(evidence.withColumn("votes", votes), "evidence")
    fusion = _EvidenceFusion(evidence, model.languages)
    with_context = evidence.join(fusion.contexts, list(fusion.CONTEXT), "left")

    def predict_language(probs_col: str) -> Column:
        argmax = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.coalesce(
            F.try_element_at(string_array_literal(model.languages), argmax),
            F.lit(UNDETERMINED),
        )

    language = predict_language("posterior")
    confidence = F.zeroifnull(F.array_max("posterior"))
    return with_context.withColumn("posterior", fusion.posterior()).select(
        "key",
        language.alias("language"),
        confidence.alias("confidence"),
        ((language != UNDETERMINED) & (confidence >= min_confidence)).alias("accepted"),
        predict_language("votes").alias("text_language"),
    )


def filter_identified_docs(
    docs: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the documents that `identify_languages` accepts, with `lang` set to the prediction.

    Uses `lang` as the declared language and `source` as the host. Other columns are preserved.
    """
    text = docs["text"]
    declared = docs["lang"]
    source = docs["source"]
    join_key = content_key(text, declared, source)
    row_key = F.struct(join_key.alias("content"), declared.alias("lang"))
    scored = identify_languages(
        docs, model, row_key, text, declared, source, min_confidence
    )
    changed = scored.where(
        ~F.col("accepted") | ~F.col("language").eqNullSafe(F.col("key.lang"))
    )
    changed = changed.select(F.col("key.content").alias("key"), "language", "accepted")
    updates = stage_lookup_table(changed.dropDuplicates(["key"]), "changes")
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns["lang"] = F.coalesce(updates["language"], declared).alias("lang")
    joined = join_on_key(docs, join_key, updates, "left")
    return joined.where(F.coalesce(updates["accepted"], F.lit(True))).select(
        *columns.values()
    )
