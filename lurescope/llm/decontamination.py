"""Benchmark decontamination using size-partitioned MinHash containment search.

A document contains an item if it has at least a given fraction of the item's word shingles. Jaccard
similarity would miss a short item in a long document, so containment is estimated directly. Items
are partitioned by size, and each partition stores bottom-k MinHash sketches, with k derived from
its upper size bound. A document's sketch for a partition holds all its hashes up to the largest
hash in those sketches, so it grows with the document.

Each sketch has more hashes than the number of shingles a contained item may be missing. The
remainder must match, so there are no false negatives. Candidates are then verified, first against
all their hashes and then against their actual words.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import worker_singleton
from lurescope.functions.expressions import ColumnOrName
from lurescope.llm import arrays
from lurescope.llm.arrays import split_words, bounded_arrow_udf, sanitize_text
from lurescope.llm.staging import content_key, join_on_key, stage_lookup_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BLOCK_BYTES = 16 << 20

# Minimum number of sketch hashes a document must match, even for a partition's largest item.
_GUARANTEED_MATCHES = 3
_ITEM_OVERHEAD_BYTES = 64
_MATCH_BATCH_SIZE = 500_000
_EMPTY_HASHES = np.empty(0, np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = arrays.sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class _Shingles(NamedTuple):
    """The ordered shingles of a text batch: hashes, start word positions and per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    width: int

    @classmethod
    def of(cls, codes: np.ndarray, word_offsets: np.ndarray, width: int) -> "_Shingles":
        counts = np.maximum(np.diff(word_offsets) - width + 1, 0)
        starts = _expand_ranges(word_offsets[:-1], counts)
        offsets = arrays.sizes_to_offsets(counts)
        words = codes.astype(np.uint64)
        hashes = np.full(max(len(words) - width + 1, 0), _ODD_MULTIPLIER)
        for i in range(width):
            hashes += words[i : i + len(hashes)]
            hashes *= _ODD_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return cls(hashes[starts], starts, offsets, codes, width)

    def hashes_of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def words_of(
        self, text_index: int, selection: np.ndarray | slice = slice(None)
    ) -> set[tuple]:
        starts = self.starts[self.bounds[text_index] : self.bounds[text_index + 1]][
            selection
        ]
        return set(
            map(tuple, self.codes[starts[:, None] + np.arange(self.width)].tolist())
        )


class _Partition(NamedTuple):
    """An inverted index over the sketches of similarly sized items, with postings sorted by hash."""

    hashes: np.ndarray
    items: np.ndarray

    def matches(self, docs: _Shingles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document and item indices, one pair per distinct hash shared by their sketches.

        A prompt prefix shared by many items matches all of them, so documents are batched.
        """
        sketch_indices = np.flatnonzero(docs.hashes <= self.hashes[-1])
        positions = np.searchsorted(self.hashes, docs.hashes[sketch_indices])
        is_match = self.hashes[positions] == docs.hashes[sketch_indices]
        doc_indices = (
            np.searchsorted(docs.bounds, sketch_indices[is_match], "right") - 1
        )
        hits = arrays.sorted_distinct(
            doc_indices * len(self.hashes) + positions[is_match]
        )
        doc_indices, positions = np.divmod(hits, len(self.hashes))
        sizes = (
            np.searchsorted(self.hashes, self.hashes[positions], "right") - positions
        )
        batch_ids = (
            arrays.sizes_to_offsets(sizes)[np.searchsorted(doc_indices, doc_indices)]
            // _MATCH_BATCH_SIZE
        )
        for batch in np.split(
            np.arange(len(hits)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            yield np.repeat(doc_indices[batch], sizes[batch]), self.items[
                _expand_ranges(positions[batch], sizes[batch])
            ]


def _max_missing_shingles(n_shingles: int, min_containment: float) -> int:
    return math.floor(n_shingles * (1 - min_containment) + 1e-9)


class ContainmentIndex:
    """An index over one block of benchmark items, for containment search in text batches."""

    def __init__(
        self, item_ids: list, texts: list, shingle_words: int, min_containment: float
    ):
        self._item_ids = pa.array(item_ids, pa.int64())
        self._min_containment = min_containment
        self._vocabulary, codes, offsets = split_words(pa.array(texts, pa.string()))
        widths = np.minimum(np.diff(offsets), shingle_words).tolist()
        self._items = {
            width: _Shingles.of(codes, offsets, width) for width in set(widths) - {0}
        }
        distinct_hashes = [
            np.unique(self._items[width].hashes_of(item)) if width else _EMPTY_HASHES
            for item, width in enumerate(widths)
        ]
        self._hashes = np.concatenate([_EMPTY_HASHES, *distinct_hashes])
        self._bounds = arrays.sizes_to_offsets(
            [len(hashes) for hashes in distinct_hashes]
        )
        self._spare = np.array(
            [
                _max_missing_shingles(len(hashes), min_containment)
                for hashes in distinct_hashes
            ]
        )
        self._needed = np.zeros(len(texts), np.int64)

        sketches = defaultdict(dict)
        for item, (width, hashes) in enumerate(zip(widths, distinct_hashes)):
            if width:
                size_bound = 1 << (len(hashes) - 1).bit_length()
                sketch = hashes[
                    : _max_missing_shingles(size_bound, min_containment)
                    + _GUARANTEED_MATCHES
                ]
                self._needed[item] = len(sketch) - self._spare[item]
                sketches[width, size_bound][item] = sketch
        self._partitions = defaultdict(list)
        for (width, _), item_sketches in sketches.items():
            hashes = np.concatenate(list(item_sketches.values()))
            items = np.repeat(
                list(item_sketches), [len(sketch) for sketch in item_sketches.values()]
            )
            order = np.argsort(hashes)
            self._partitions[width].append(_Partition(hashes[order], items[order]))

    def _candidates(self, docs: _Shingles) -> Iterator[tuple[int, np.ndarray]]:
        """For each partition, yield document indices and the items with enough sketch matches."""
        n_items = len(self._needed)
        for partition in self._partitions[docs.width]:
            for doc_indices, items in partition.matches(docs):
                pairs, n_matches = np.unique(
                    doc_indices * n_items + items, return_counts=True
                )
                doc_indices, items = np.divmod(
                    pairs[n_matches >= self._needed[pairs % n_items]], n_items
                )
                doc_indices, group_starts = np.unique(doc_indices, return_index=True)
                yield from zip(doc_indices.tolist(), np.split(items, group_starts[1:]))

    def _verified(self, docs: _Shingles) -> Iterator[tuple[int, int, float]]:
        benchmark_shingles = self._items[docs.width]
        for doc_index, items in self._candidates(docs):
            doc_hashes = np.sort(docs.hashes_of(doc_index))
            starts = self._bounds[items]
            sizes = self._bounds[items + 1] - starts
            item_hashes = self._hashes[_expand_ranges(starts, sizes)]
            is_missing = (
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                != item_hashes
            )
            candidates = items[
                arrays.segment_sums(is_missing, arrays.sizes_to_offsets(sizes))
                <= self._spare[items]
            ]
            if not len(candidates):
                continue
            doc_shingles = docs.words_of(
                doc_index, np.isin(docs.hashes_of(doc_index), item_hashes)
            )
            for item in candidates.tolist():
                item_shingles = benchmark_shingles.words_of(item)
                containment = len(item_shingles & doc_shingles) / len(item_shingles)
                if containment >= self._min_containment:
                    yield doc_index, item, containment

    def search(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        codes = arrays.lookup_indices(words.distinct, self._vocabulary)[words.codes]
        shingled_docs = (
            _Shingles.of(codes, words.bounds, width) for width in self._items
        )
        hits = sorted(hit for docs in shingled_docs for hit in self._verified(docs))
        doc_indices, items, containments = np.array(hits).reshape(-1, 3).T
        columns = [self._item_ids.take(items.astype(np.int64)), pa.array(containments)]
        matches = pa.StructArray.from_arrays(columns, ["item_id", "containment"])
        return arrays.list_array(
            matches, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        )


def _iter_block_matches(
    benchmark: DataFrame, shingle_words: int, min_containment: float, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing its items contained in a document's `text`."""
    if not 0 < min_containment <= 1:
        raise ValueError("Containment is a share above 0 and up to 1.")
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(block: DataFrame, text: ColumnOrName) -> Column:
        block_columns = block.distinct().toArrow().to_pydict().values()
        index = worker_singleton(
            spark, ContainmentIndex, *block_columns, shingle_words, min_containment
        )

        @bounded_arrow_udf(spark, "array<struct<item_id: long, containment: double>>")
        def contained_items(texts: pa.Array) -> pa.Array:
            return index().search(texts)

        return contained_items(sanitize_text(text))

    for block_id in range(n_blocks):
        yield search_block(
            items.where(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_id), "text"
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id` and the exact `containment` for each item found in a document.

    Words are case-insensitive runs of letters and digits. An item shorter than one shingle must
    appear as a whole phrase, so filter out trivial items first. Null texts and texts without words
    never match, on either side. Duplicate items count once, while duplicate documents are each
    reported. Other columns are ignored.

    Documents are not shuffled. The benchmark is sent to the workers in blocks of about
    `block_bytes`, with one scan of the documents per block.
    """
    match_cols = _iter_block_matches(
        benchmark, shingle_words, min_containment, block_bytes
    )
    match_dfs = (
        docs.select("doc_id", match_col.alias("items")) for match_col in match_cols
    )
    return reduce(DataFrame.union, match_dfs).select("doc_id", F.inline("items"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would report, preserving all columns.

    A single block is applied as a filter. Chaining filters would load all blocks into every task,
    so multiple blocks each get a separate scan, and the matched texts are removed by an anti join.
    """
    match_cols = list(
        _iter_block_matches(benchmark, shingle_words, min_containment, block_bytes)
    )
    if len(match_cols) == 1:
        return docs.where(F.size(match_cols[0]) == 0)
    join_key = content_key(docs["text"])
    match_dfs = (
        docs.where(F.size(match_col) > 0).select(join_key.alias("key"))
        for match_col in match_cols
    )
    contaminated_keys = stage_lookup_table(
        reduce(DataFrame.union, match_dfs).distinct(), "leaks"
    )
    return join_on_key(docs, join_key, contaminated_keys, "anti")
