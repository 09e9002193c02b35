"""Helpers for processing Arrow text batches as flat NumPy arrays inside Spark tasks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.expressions import (
    ColumnOrName,
    single_eval_arrow_udf,
    null_to_empty,
)

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured; arrays use 20x the memory of the text."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def bounded_arrow_udf(spark: SparkSession, return_type: str) -> Callable:
    """Cap the session's Arrow batch size and return an Arrow UDF decorator."""
    limit_arrow_batch_size(spark)
    return single_eval_arrow_udf(return_type)


def sanitize_text(text: ColumnOrName) -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=sorted_values[:1] - 1) != 0]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array that has no nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts into case-folded runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ").cast(
        pa.string()
    )
    data, text_offsets = byte_view(pc.binary_join_element_wise(cleaned, "", " "))
    is_word_byte = (
        (data >= 0x80) | (data - ord("0") < 10) | ((data | 0x20) - ord("a") < 26)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    words_and_separators = binary_array(data, np.append(boundaries, len(data)))
    raw_words = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    lowercased = pc.utf8_lower(raw_words.dictionary.cast(pa.string()))
    casefolded = pc.replace_substring(lowercased, "ß", "ss").dictionary_encode()
    codes = casefolded.indices.take(raw_words.indices).to_numpy()
    return TokenizedBatch(
        casefolded.dictionary, codes, np.searchsorted(boundaries[::2], text_offsets)
    )
