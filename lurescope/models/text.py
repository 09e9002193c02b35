"""The first stage: logistic regressions on TF-IDF vectors, calibrated and averaged."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import run_concurrently, materialize
from lurescope.functions.expressions import (
    ColumnOrName,
    single_eval_arrow_udf,
    in_slices,
    sigmoid,
)
from lurescope.functions.labels import CLASS_NAMES
from lurescope.functions.terms import group_values_by_row, normalize_words
from lurescope.models.logistic import (
    ClassSizes,
    LinearFit,
    fit_logistic,
    require_both_classes,
)
from lurescope.models.sigmoid import fit_sigmoids
from lurescope.models.vocabulary import TfidfEntries, Vocabulary, tfidf_vector
from lurescope.operators.splits import N_FOLDS, sizes_excluding_fold, sum_class_sizes
from lurescope.operators.terms import learn_vocabulary, term_frequencies
from lurescope.word_lists import WordLists

LOSS_WEIGHT = 5.0


@dataclass(frozen=True)
class TextModel:
    """An ensemble with a shared vocabulary. `weights` has a row per member and a column per term."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercepts: Sequence[float]
    slopes: Sequence[float]
    shifts: Sequence[float]

    @classmethod
    def uncalibrated(
        cls, vocabulary: Vocabulary, fits: Sequence[LinearFit]
    ) -> "TextModel":
        weights = np.array([fit.coefficients[: len(vocabulary.terms)] for fit in fits])
        intercepts = [fit.intercept for fit in fits]
        return cls(
            vocabulary, weights, intercepts, [1.0] * len(fits), [0.0] * len(fits)
        )

    def _margins(self, entries: TfidfEntries, n_rows: int) -> pa.Array:
        products = (
            weights[entries.features] * entries.values for weights in self.weights
        )
        sums = np.column_stack(
            [np.bincount(entries.rows, product, n_rows) for product in products]
        )
        offsets = np.arange(n_rows + 1, dtype=np.int32) * len(self.weights)
        return pa.ListArray.from_arrays(offsets, (sums + self.intercepts).ravel())

    def margins_of(self, vector: ColumnOrName) -> Column:
        """Return each ensemble member's log-odds for a vector produced by `tfidf_vector`."""

        @single_eval_arrow_udf("array<double>")
        @in_slices
        def compute_vector_margins(indices: pa.Array, values: pa.Array) -> pa.Array:
            arrays = (
                pc.list_parent_indices(indices),
                indices.flatten(),
                values.flatten(),
            )
            return self._margins(
                TfidfEntries(*(array.to_numpy() for array in arrays)), len(indices)
            )

        fields = F.unwrap_udt(vector)
        return compute_vector_margins(fields["indices"], fields["values"])

    def _assess(self, text: ColumnOrName) -> Column:
        @single_eval_arrow_udf("struct<n_known:int,margins:array<double>>")
        @in_slices
        def compute_text_margins(texts: pa.Array) -> pa.Array:
            entries = self.vocabulary.weigh(texts)
            fields = {
                "n_known": np.bincount(entries.rows, minlength=len(texts)).astype(
                    np.int32
                ),
                "margins": self._margins(entries, len(texts)),
            }
            return pa.record_batch(fields).to_struct_array()

        return compute_text_margins(normalize_words(text))

    def evidence(self, text: ColumnOrName, n_terms: int) -> Column:
        """Return a text's top contributing terms for each class, using mean calibrated weights."""
        mean_weights = (np.array(self.slopes)[:, None] * self.weights).mean(axis=0)
        alphabetical_ranks = pc.rank(self.vocabulary.terms).to_numpy()
        fields = "direction:string,rank:int,term:string,tf:int,contribution:double,share:double"

        @single_eval_arrow_udf(f"array<struct<{fields}>>")
        @in_slices
        def get_top_terms(texts: pa.Array) -> pa.Array:
            entries = self.vocabulary.weigh(texts)
            contributions = entries.values * mean_weights[entries.features]
            group_ids = 2 * entries.rows + (contributions > 0)
            order = np.lexsort(
                (
                    alphabetical_ranks[entries.features],
                    -np.abs(contributions),
                    group_ids,
                )
            )
            ranks = (
                np.arange(len(order))
                - np.searchsorted(group_ids[order], group_ids[order])
                + 1
            )
            is_top = (ranks <= n_terms) & (contributions[order] != 0)
            top_idx = order[is_top]
            columns = {
                "direction": pa.array(CLASS_NAMES).take(group_ids[top_idx] % 2),
                "rank": ranks[is_top].astype(np.int32),
                "term": self.vocabulary.terms.take(entries.features[top_idx]),
                "tf": entries.tf[top_idx].astype(np.int32),
                "contribution": contributions[top_idx],
                "share": contributions[top_idx]
                / np.bincount(group_ids, contributions)[group_ids[top_idx]],
            }
            return group_values_by_row(
                entries.rows[top_idx],
                pa.record_batch(columns).to_struct_array(),
                len(texts),
            )

        return get_top_terms(normalize_words(text))

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the mean phishing probability of `text` as `output_col`.

        Also adds `n_known`, the number of distinct in-vocabulary terms in the text.
        """
        assessment = F.col("_assessment")
        probabilities = [
            sigmoid(assessment["margins"][i] * slope + shift)
            for i, (slope, shift) in enumerate(zip(self.slopes, self.shifts))
        ]
        mean_probability = sum(probabilities[1:], probabilities[0]) / len(probabilities)
        return (
            df.withColumn("_assessment", self._assess("text"))
            .withColumns(
                {"n_known": assessment["n_known"], output_col: mean_probability}
            )
            .drop("_assessment")
        )


def _vectorize(
    df: DataFrame, vocabulary: Vocabulary, *passthrough_cols: str
) -> DataFrame:
    return materialize(
        df.select(
            "label",
            tfidf_vector("text", vocabulary).alias("features"),
            *passthrough_cols,
        )
    )


def fit_uncalibrated_model(
    df: DataFrame,
    class_sizes: ClassSizes,
    word_lists: WordLists,
    frequencies_df: DataFrame | None = None,
) -> TextModel:
    """Fit a vocabulary and one uncalibrated regression on a DataFrame with `label` and `text`.

    Pass `frequencies_df` to reuse precomputed term frequencies for `df`.
    """
    require_both_classes(class_sizes, "the text model")
    if frequencies_df is None:
        frequencies_df = term_frequencies(df, word_lists)
    vocabulary = learn_vocabulary(frequencies_df, word_lists)
    fit = fit_logistic(
        _vectorize(df, vocabulary), class_sizes, LOSS_WEIGHT, vocabulary.width
    )
    return TextModel.uncalibrated(vocabulary, [fit])


def fit_calibrated_model(
    df: DataFrame, fold_sizes: Sequence[ClassSizes], word_lists: WordLists
) -> tuple[TextModel, TextModel]:
    """Fit the calibrated ensemble and an uncalibrated baseline from `label`, `text` and `fold`.

    Each member is trained on all folds but one and calibrated on the held-out fold. The baseline
    is trained on all rows and used to measure the benefit of calibration.
    """
    class_sizes = sum_class_sizes(fold_sizes)
    require_both_classes(class_sizes, "the text model", at_least=N_FOLDS)
    vocabulary = learn_vocabulary(term_frequencies(df, word_lists), word_lists)
    vectors_df = _vectorize(df, vocabulary, "fold")
    tasks = [
        (
            vectors_df.where(F.col("fold") != fold),
            sizes_excluding_fold(fold_sizes, fold),
        )
        for fold in range(N_FOLDS)
    ]
    # These models are evaluated on held-out data, where tighter convergence has no visible effect.
    baseline, *members = run_concurrently(
        df.sparkSession,
        lambda task: fit_logistic(*task, LOSS_WEIGHT, vocabulary.width, precise=False),
        [(vectors_df, class_sizes), *tasks],
    )
    ensemble = TextModel.uncalibrated(vocabulary, members)
    out_of_fold_df = vectors_df.withColumn(
        "margin", F.get(ensemble.margins_of("features"), "fold")
    )
    curves = sorted(fit_sigmoids(out_of_fold_df, "fold").collect())
    calibrated = replace(
        ensemble,
        slopes=[curve["slope"] for curve in curves],
        shifts=[curve["shift"] for curve in curves],
    )
    return calibrated, TextModel.uncalibrated(vocabulary, [baseline])
