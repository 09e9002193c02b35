"""A toxicity classifier regularised to be insensitive to identity terms.

Identity terms are overrepresented in abusive text, so a plain classifier learns them as signals of
toxicity. To counter this, each labelled sentence containing one is rewritten with the other terms
in its category, and training penalises any change in log-odds (counterfactual logit pairing, Garg
et al., 2019).

The model is a logistic regression on binary bag-of-words features, so a change in log-odds z is the
model applied to the difference of two feature vectors. Passing that difference to MLlib once with
each label adds 2 log cosh(z / 2) to its loss, which is a smooth approximation of |z|.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lurescope.cluster import create_local_df
from lurescope.functions.expressions import ColumnOrName
from lurescope.llm import arrays
from lurescope.llm.arrays import (
    limit_arrow_batch_size,
    split_words,
    bounded_arrow_udf,
    sanitize_text,
)
from lurescope.llm.staging import stage_lookup_table, materialize

# Identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
        "european",
    ),
    (
        "blacks",
        "whites",
        "asians",
        "africans",
        "arabs",
        "latinos",
        "mexicans",
        "europeans",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés", "homosexuels"),
    ("frauen", "männer", "muslime", "juden", "christen", "ausländer", "schwule"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "judíos",
        "cristianos",
        "inmigrantes",
        "homosexuales",
    ),
)
THRESHOLD = 0.7
MAX_EXAMPLES = 500_000
MAX_FEATURES = 20_000
COUNTERFACTUAL_WEIGHT = 1.0

_STEM_LENGTH = 5
# Minimum log-likelihood ratio for selecting a feature; reached by chance once in 4,000.
_MIN_EVIDENCE = 6.0
_PENALTY = 0.05
_ROWS_PER_TASK = 30_000
_PAIR_BATCH_SIZE = 32
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_SPARSE_SCHEMA = "indices array<int>, values array<double>"
_SPARSE_TYPE = pa.struct(
    {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
)


class ToxicityModel(NamedTuple):
    """Logistic regression weights: one per feature, then the log length, then the intercept."""

    features: list[str]
    weights: np.ndarray

    def score(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""

        @bounded_arrow_udf(spark, "double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            indices, values, offsets = _build_design_matrix(texts, self.features)
            log_odds = arrays.segment_sums(self.weights[indices] * values, offsets)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return predict_toxicity(sanitize_text(text))


def _word_and_stem_features(words: pa.Array) -> list[pa.Array]:
    """Return two feature arrays: the words, and the prefix stems their inflections share.

    Words too short to have a stem all map to the same uninformative empty stem.
    """
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "", "-"
    )
    return [
        words,
        pc.if_else(pc.greater(pc.utf8_length(stems), _STEM_LENGTH), stems, "-"),
    ]


def _build_design_matrix(
    texts: pa.Array, features: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a CSR matrix (indices, values, row offsets) with columns ordered like the weights."""
    words = split_words(texts)
    vocabulary = pa.array(features, pa.string())
    n_cols = len(features) + 2
    flat_indices = [
        np.arange(len(texts)) * n_cols + col for col in (n_cols - 2, n_cols - 1)
    ]
    for terms in _word_and_stem_features(words.distinct):
        indices = arrays.lookup_indices(terms, vocabulary)[words.codes]
        matches = np.flatnonzero(indices >= 0)
        flat_indices.append(
            (np.searchsorted(words.bounds, matches, "right") - 1) * n_cols
            + indices[matches]
        )
    rows, indices = np.divmod(
        arrays.sorted_distinct(np.concatenate(flat_indices)), n_cols
    )
    values = np.where(
        indices == n_cols - 2, np.log1p(np.diff(words.bounds) / 1000)[rows], 1.0
    )
    return (
        indices.astype(np.int32),
        values,
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return distinct (`text`, `toxic`) pairs for up to `max_examples` labels, sampled by hash.

    Labels other than 0 and 1, and labels with no matching document, are dropped. A text with both
    labels appears once for each.
    """
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    )
    # Pre-filter to roughly `max_examples` labels so that only those are shuffled for the exact limit.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sampled = (
        valid_labels.where(bucket < max_examples)
        .orderBy(bucket, "doc_id", "toxic")
        .limit(max_examples)
    )
    joined = docs.select("doc_id", "text").join(
        stage_lookup_table(sampled, "labels"), "doc_id"
    )
    return materialize(
        joined.select(sanitize_text("text").alias("text"), "toxic").distinct(),
        "examples",
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, toxic = split_words(batch["text"]), batch["toxic"].to_numpy()
        for terms in map(pc.dictionary_encode, _word_and_stem_features(words.distinct)):
            n = len(terms.dictionary)
            flat_indices = (
                arrays.offsets_to_segment_ids(words.bounds) * n
                + terms.indices.to_numpy()[words.codes]
            )
            rows, term_ids = np.divmod(arrays.sorted_distinct(flat_indices), n or 1)
            counts = [
                np.bincount(ids, minlength=n)
                for ids in (term_ids, term_ids[toxic[rows] == 1])
            ]
            yield pa.record_batch(
                [terms.dictionary, *counts], ["feature", "n", "n_toxic"]
            )


def _select_toxic_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> list[str]:
    """Select features significantly associated with toxic texts, using a likelihood ratio test."""
    counts = examples.mapInArrow(
        _count_features, "feature string, n long, n_toxic long"
    )
    n, n_toxic = F.sum("n"), F.sum("n_toxic")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (n * expected_rate))
        ).otherwise(0.0)

    llr = llr_term(n_toxic, toxic_rate) + llr_term(n - n_toxic, 1 - toxic_rate)
    toxic_llr = F.when(n_toxic > n * toxic_rate, llr).alias("evidence")
    significant = (
        counts.groupBy("feature")
        .agg(toxic_llr)
        .where(F.col("evidence") >= _MIN_EVIDENCE)
    )
    top_features = significant.orderBy(F.desc("evidence"), "feature").limit(
        max_features
    )
    return [row.feature for row in top_features.collect()]


def build_counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return (`sentence`, `swapped`) pairs for the sentences in `text` with an identity term.

    Each term is replaced in turn by every other term in its category.
    """
    alternatives = {term: category for category in identity_terms for term in category}
    terms_pattern = "|".join(map(re.escape, alternatives))
    mention_regex = re.compile(rf"\b(?:{terms_pattern})\b")

    def swap_terms(sentence: str) -> Iterator[tuple[str, str]]:
        for term in alternatives.keys() & mention_regex.findall(sentence):
            parts = re.split(rf"\b{re.escape(term)}\b", sentence)
            yield from (
                (sentence, new_term.join(parts))
                for new_term in alternatives[term]
                if new_term != term
            )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_lower(batch["text"])
            for text in texts.filter(
                pc.match_substring_regex(texts, terms_pattern)
            ).to_pylist():
                pairs = chain.from_iterable(map(swap_terms, _SENTENCE_END.split(text)))
                for pair_batch in batched(pairs, _PAIR_BATCH_SIZE):
                    yield pa.record_batch(
                        list(zip(*pair_batch)), ["sentence", "swapped"]
                    )

    limit_arrow_batch_size(examples.sparkSession)
    texts = examples.select(sanitize_text("text").alias("text"))
    return texts.mapInArrow(generate_pairs, "sentence string, swapped string")


def _build_training_rows(
    examples: DataFrame, pairs: DataFrame, features: list[str], pair_weight: float
) -> DataFrame:
    """Encode examples and counterfactual differences as weighted sparse rows, merging duplicates."""

    @bounded_arrow_udf(examples.sparkSession, _SPARSE_SCHEMA)
    def vectorize(texts: pa.Array) -> pa.Array:
        *columns, offsets = _build_design_matrix(texts, features)
        list_arrays = [arrays.list_array(column, offsets) for column in columns]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

    @bounded_arrow_udf(examples.sparkSession, _SPARSE_SCHEMA)
    def diff_features(sentences: pa.Array, swapped: pa.Array) -> pa.Array:
        diffs = [Counter() for _ in sentences]
        for sign, texts in ((1, sentences), (-1, swapped)):
            indices, values, offsets = _build_design_matrix(texts, features)
            for row, index, value in zip(
                arrays.offsets_to_segment_ids(offsets),
                indices.tolist(),
                values.tolist(),
            ):
                diffs[row][index] += sign * value
        nonzero = ([index for index in sorted(diff) if diff[index]] for diff in diffs)
        rows = [
            (indices, [diff[i] for i in indices])
            for diff, indices in zip(diffs, nonzero)
        ]
        return pa.array(rows, _SPARSE_TYPE)

    labelled = examples.select(
        vectorize("text").alias("x"), "toxic", F.lit(1.0).alias("weight")
    )
    diffs = pairs.select(diff_features("sentence", "swapped").alias("x")).where(
        "size(x.indices) > 0"
    )
    penalty_rows = diffs.select(
        "x", F.explode(F.lit([0, 1])), F.lit(float(pair_weight))
    )
    return (
        labelled.union(penalty_rows)
        .groupBy("x", "toxic")
        .agg(F.sum("weight").alias("weight"))
    )


def _build_zero_row(spark: SparkSession, weight: float) -> DataFrame:
    """Build an all-zero row so MLlib does not ignore the otherwise constant intercept feature.

    The row only adds a constant to the loss.
    """
    row = {"x": {"indices": [], "values": []}, "toxic": 0, "weight": weight}
    return create_local_df(
        spark, [row], f"x struct<{_SPARSE_SCHEMA}>, toxic int, weight double"
    )


def _to_mllib_vector(sparse: Column, size: int) -> Column:
    """Convert a sparse struct to an MLlib vector via JSON, the only way to build one in SQL."""
    fields = sparse.withField("type", F.lit(0)).withField("size", F.lit(size))
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def fit_toxicity(
    examples: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the model on all rows from `sample_labelled_examples`. Scores depend only on the text.

    Each counterfactual pair is weighted as `counterfactual_weight` labelled rows. If the input is
    empty or has only one class, the model predicts the smoothed toxic rate for every text.
    """
    limit_arrow_batch_size(examples.sparkSession)
    n, n_toxic = examples.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if n_toxic in (0, n):
        return ToxicityModel(
            [], np.array([0, math.log((n_toxic + 1) / (n - n_toxic + 1))])
        )

    features = _select_toxic_features(examples, n_toxic / n, max_features)
    pairs = build_counterfactual_pairs(examples, identity_terms)
    train_df = materialize(
        _build_training_rows(examples, pairs, features, counterfactual_weight),
        "patterns",
    )
    train_df = train_df.union(_build_zero_row(examples.sparkSession, n / 100))
    n_rows, total_weight = train_df.agg(F.count("*"), F.sum("weight")).first()
    vectors = train_df.withColumn(
        "features", _to_mllib_vector(F.col("x"), len(features) + 2)
    )
    # The intercept is a feature so it cancels in differences. MLlib averages its loss, so scale regParam.
    lr_model = LogisticRegression(
        labelCol="toxic",
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=_PENALTY / total_weight,
    ).fit(vectors.coalesce(math.ceil(n_rows / _ROWS_PER_TASK)))
    return ToxicityModel(features, lr_model.coefficients.toArray())
