"""Cached tokenization that encodes each distinct text chunk once.

The standard byte-level split pattern never joins a word to its trailing space, so text can be split
into roughly word-sized chunks whose concatenated tokens equal those of the full text. About 90% of
chunks are repeats.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from lurescope.llm.arrays import binary_array, byte_view, list_array, lookup_indices

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_LISTS = pa.list_(pa.int32())
MAX_CACHED_CHUNKS = 300_000

EncodeTexts = Callable[[list[str]], Iterable[list[int]]]


def _build_byte_mask(byte_values: Iterable[int]) -> bytes:
    members = set(byte_values)
    return bytes(byte in members for byte in range(256))


_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_ALPHANUMERIC = _build_byte_mask(_ALPHANUMERIC)
_IS_NON_WHITESPACE_LEAD = _build_byte_mask(
    byte for byte in range(0x21, 0x100) if byte not in _WHITESPACE_LEAD_BYTES
)


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find the byte offsets where text can be split without changing the pattern's matches."""
    raw = data.tobytes()
    is_alphanumeric = np.frombuffer(raw.translate(_IS_ALPHANUMERIC), bool)
    is_non_whitespace = np.frombuffer(raw.translate(_IS_NON_WHITESPACE_LEAD), bool)
    is_ascii = data < 0x80
    size = len(data)
    split_mask = np.zeros(size + 1, bool)
    # Split before a word's leading space, unless that word belongs to the next text.
    split_mask[: max(size - 1, 0)] = (data[:-1] == ord(" ")) & is_non_whitespace[1:]
    split_mask[text_offsets - 1] = False
    # Split after a word or number.
    split_mask[1:size] |= is_alphanumeric[:-1] & is_ascii[1:] & ~is_alphanumeric[1:]
    # Split after a newline with no adjacent whitespace.
    split_mask[2:size] |= (
        is_non_whitespace[:-2]
        & is_ascii[:-2]
        & (data[1:-1] == ord("\n"))
        & is_non_whitespace[2:]
    )
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)


class ChunkEncoder:
    """Encodes batches with a tokenizer that splits by SPLIT_PATTERN, caching recent chunks."""

    def __init__(self, encode: EncodeTexts, capacity: int = MAX_CACHED_CHUNKS):
        self._encode = encode
        self._capacity = capacity
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LISTS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = byte_view(texts)
        split_points = _find_split_points(data, text_offsets)
        chunks = binary_array(data, split_points).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        batch_indices = lookup_indices(self._chunks, distinct_chunks)
        is_hit = batch_indices >= 0
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[batch_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, encode_each(self._encode, distinct_chunks.take(misses))]
        )
        ids = ids.take(cache_indices)

        retained_indices = np.flatnonzero(~is_hit)[
            : max(self._capacity - len(distinct_chunks), 0)
        ]
        self._chunks = pa.concat_arrays(
            [distinct_chunks, self._chunks.take(retained_indices)]
        )
        self._ids = pa.concat_arrays([ids, self._ids.take(retained_indices)])
        return ids


def encode_each(encode: EncodeTexts, texts: pa.Array) -> pa.ListArray:
    """Encode each text without chunking, which is safe for any tokenizer."""
    return pa.array(encode(texts.cast(pa.large_string()).to_pylist()), ID_LISTS)
