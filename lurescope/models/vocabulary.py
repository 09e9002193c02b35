"""A fixed vocabulary that converts text to TF-IDF vectors without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column

from lurescope.functions.expressions import (
    ColumnOrName,
    single_eval_arrow_udf,
    in_slices,
)
from lurescope.functions.terms import (
    TermCounts,
    count_batch_terms,
    group_values_by_row,
    normalize_words,
)

_SPARSE_VECTOR = 0


class TfidfEntries(NamedTuple):
    """The non-zero entries of a batch's TF-IDF matrix, ordered by row and then by feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    tf: np.ndarray | None = None


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies; a term's position is its feature index."""

    terms: pa.Array
    idf: np.ndarray
    stop_words: Sequence[str]

    @classmethod
    def from_table(cls, table: pa.Table, stop_words: Sequence[str]) -> "Vocabulary":
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy(), stop_words)

    @property
    def width(self) -> int:
        """The feature vector size, with a minimum of 1 because MLlib needs at least one feature."""
        return max(len(self.terms), 1)

    def index_table(self) -> pa.Table:
        return pa.table(
            {"index": np.arange(len(self.terms), dtype=np.int32), "term": self.terms}
        )

    def features_of(self, counts: TermCounts) -> np.ndarray:
        """Return the feature index of each entry, or -1 for an out-of-vocabulary term."""
        return (
            pc.index_in(counts.terms, self.terms).fill_null(-1).to_numpy()[counts.codes]
        )

    def weigh(self, texts: pa.Array) -> TfidfEntries:
        """Compute sublinear TF-IDF for a batch of `normalize_words` output, L2-normalised per row."""
        counts = count_batch_terms(texts, self.stop_words)
        features = self.features_of(counts)
        known_idx = np.flatnonzero(features >= 0)
        # Sort each row by feature so its floating-point sums do not depend on which batch it is in.
        known_idx = known_idx[
            np.argsort(counts.rows[known_idx] * self.width + features[known_idx])
        ]
        rows = counts.rows[known_idx]
        features = features[known_idx]
        tf = counts.tf[known_idx]
        values = (1 + np.log(tf)) * self.idf[features]
        return TfidfEntries(
            rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows], tf
        )


def tfidf_vector(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Convert text to a sparse MLlib vector of TF-IDF weights."""

    @single_eval_arrow_udf(VectorUDT())
    @in_slices
    def vectorize(texts: pa.Array) -> pa.Array:
        entries = vocabulary.weigh(texts)
        n_rows = len(texts)
        fields = {
            "type": np.full(n_rows, _SPARSE_VECTOR, np.int8),
            "size": np.full(n_rows, vocabulary.width, np.int32),
            "indices": group_values_by_row(entries.rows, entries.features, n_rows),
            "values": group_values_by_row(entries.rows, entries.values, n_rows),
        }
        return pa.record_batch(fields).to_struct_array()

    return vectorize(normalize_words(text))


def term_coverage(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Count a text's total and in-vocabulary term occurrences as struct<n_terms, n_known>."""

    @single_eval_arrow_udf("struct<n_terms:bigint,n_known:bigint>")
    @in_slices
    def compute_coverage(texts: pa.Array) -> pa.Array:
        counts = count_batch_terms(texts, vocabulary.stop_words)
        is_known = vocabulary.features_of(counts) >= 0
        sums = {
            name: np.bincount(counts.rows, tf, len(texts)).astype(np.int64)
            for name, tf in (("n_terms", counts.tf), ("n_known", counts.tf * is_known))
        }
        return pa.record_batch(sums).to_struct_array()

    return compute_coverage(normalize_words(text))
