"""Unigram and bigram term counts for the text model.

Spark normalizes the words. They are then dictionary-encoded, paired and counted one Arrow batch at
a time. That takes half the time of array expressions, which build a string for every bigram, and a
quarter of the time of exploding the terms and grouping them by email.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import (
    ColumnOrName,
    single_eval_arrow_udf,
    in_slices,
    null_to_empty,
)

MIN_WORD_LENGTH = 2


class TermCounts(NamedTuple):
    """Sparse document-term matrix for a batch, sorted by row; `codes` are indices into `terms`."""

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    tf: np.ndarray


def normalize_words(text: ColumnOrName) -> Column:
    """Lowercase the text and reduce it to space-separated runs of letters, numbers and `_`."""
    return F.regexp_replace(F.lower(null_to_empty(text)), r"[^\p{L}\p{N}_ ]+", " ")


def count_batch_terms(texts: pa.Array, stop_words: Sequence[str]) -> TermCounts:
    """Count unigrams and bigrams in a batch of `normalize_words` output.

    Stop words and short words are removed before bigrams are formed.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    has_min_length = pc.greater_equal(pc.utf8_length(vocab), MIN_WORD_LENGTH)
    vocab_mask = pc.and_not(
        has_min_length, pc.is_in(vocab, pa.array(stop_words, vocab.type))
    )
    token_mask = vocab_mask.to_numpy(zero_copy_only=False)[codes]
    rows = pc.list_parent_indices(tokens).to_numpy()[token_mask]
    codes = codes[token_mask]

    same_row = rows[:-1] == rows[1:]
    encoded_bigrams = pa.array(
        (codes[:-1] * len(vocab) + codes[1:])[same_row]
    ).dictionary_encode()
    bigram_words = map(
        vocab.take, np.divmod(encoded_bigrams.dictionary.to_numpy(), len(vocab))
    )
    bigrams = pc.binary_join_element_wise(*bigram_words, pa.scalar(" ", vocab.type))
    terms = pa.concat_arrays([vocab, bigrams])
    rows = np.concatenate([rows, rows[1:][same_row]])
    codes = np.concatenate([codes, len(vocab) + encoded_bigrams.indices.to_numpy()])

    flat_indices, tf = np.unique(rows * len(terms) + codes, return_counts=True)
    return TermCounts(terms, *np.divmod(flat_indices, len(terms)), tf)


def group_values_by_row(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """Group the values of a row-sorted sparse matrix into one list per row."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def term_counts(text: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Return a text's term frequencies as array<struct<term, tf>>, sorted by term."""

    @single_eval_arrow_udf("array<struct<term:string,tf:int>>")
    @in_slices
    def count_terms(texts: pa.Array) -> pa.Array:
        counts = count_batch_terms(texts, stop_words)
        fields = {
            "term": counts.terms.take(counts.codes),
            "tf": counts.tf.astype(np.int32),
        }
        return group_values_by_row(
            counts.rows, pa.record_batch(fields).to_struct_array(), len(texts)
        )

    return F.sort_array(count_terms(normalize_words(text)))
