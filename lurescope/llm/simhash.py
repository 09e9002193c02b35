"""SimHash near-duplicate detection using an inverted index on byte position and value.

Fingerprints within Hamming distance k match in at least 8 - k of their eight bytes. Each posting
list holds the fingerprints with a given byte at a given position. Matching bytes are counted for
every pair in a list, and pairs that reach the lower bound get an exact distance check. Only
distinct fingerprints are shuffled, and each task emits its edges as a spanning forest.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.expressions import ColumnOrName
from lurescope.llm.arrays import bounded_arrow_udf, sanitize_text
from lurescope.llm.components import min_by_component, merge_roots
from lurescope.llm.staging import (
    content_key,
    join_on_key,
    stage_lookup_table,
    materialize,
)
from lurescope.llm.tiles import TILE_COLUMNS, split_tile, assign_tiles

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
ROWS_PER_SPLIT = 1024
POSTING_LIST_ROWS = 16_384

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 65_535


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def fingerprint(
    spark: SparkSession, text: ColumnOrName, shingle_words=SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Text with fewer than
    `shingle_words` words forms a single shingle. Null text and text with no words hash to zero.
    """

    @bounded_arrow_udf(spark, "long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64()
        )

    return simhash(sanitize_text(text).cast("binary"))


def _posting_list_masks(
    n_fingerprints: int, max_distance: int, list_rows: int
) -> list[int]:
    """Return bit masks that select the byte positions used as posting list keys.

    Single-byte posting lists grow with the corpus, so large indexes key on several bytes. The
    first d matching bytes of a near-duplicate pair lie within its first k + d, so no edge is lost.
    """
    key_bytes = 1
    while (
        n_fingerprints > list_rows * 256**key_bytes
        and max_distance + key_bytes < _FINGERPRINT_BYTES
    ):
        key_bytes += 1
    masks = (
        bytes(
            0xFF * (position in key_positions) for position in range(_FINGERPRINT_BYTES)
        )
        for key_positions in combinations(range(max_distance + key_bytes), key_bytes)
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = ROWS_PER_SPLIT,
    list_rows: int = POSTING_LIST_ROWS,
) -> DataFrame:
    """Return edges (`node`, `root`) between the distinct fingerprints in column `node`.

    The edges form the same connected components as the full set of near-duplicate pairs.
    `part_rows` and `list_rows` control task size and do not affect those components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("A shared byte is only certain for distances from 0 to 7.")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task emits the same spanning forest to the downstream shuffle.
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        left, right, is_diagonal = split_tile(tile)
        match_counts = np.zeros((len(left), len(right)), np.uint8)
        for byte_values in nodes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T:
            match_counts += np.equal.outer(byte_values[left], byte_values[right]).view(
                np.uint8
            )
        rows, columns = np.divmod(
            np.flatnonzero(match_counts >= _FINGERPRINT_BYTES - max_distance),
            len(right) or 1,
        )
        src, dst = left[rows], right[columns]
        is_match = (
            np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64)) <= max_distance
        )
        if is_diagonal:
            is_match &= src < dst
        roots = nodes[merge_roots(np.arange(len(nodes)), src[is_match], dst[is_match])]
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    masks = _posting_list_masks(fingerprints.count(), max_distance, list_rows)
    postings = fingerprints.select(
        "node",
        F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks))).alias(
            "positions"
        ),
    ).withColumn("bytes", F.col("node").bitwiseAND(F.col("positions")))
    bucket_cols = ["positions", "bytes"]
    tiles = assign_tiles(postings, bucket_cols, part_rows).groupBy(
        *bucket_cols, *TILE_COLUMNS
    )
    return tiles.applyInArrow(find_tile_edges, "node long, root long")


def _with_component_min(members: DataFrame, max_distance: int) -> DataFrame:
    """Add `least`, the minimum `value` in the connected component of each fingerprint (`node`)."""
    members = materialize(members, "fingerprints")
    nodes = materialize(
        members.groupBy("node").agg(F.min("value").alias("value")), "distinct"
    )
    minima = min_by_component(nodes, find_near_duplicate_edges(nodes, max_distance))
    min_value = F.coalesce("least", "value").alias("least")
    labelled = materialize(
        nodes.join(minima, "node", "left").select("node", min_value), "labelled"
    )
    return members.join(labelled, "node")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Near duplicates are grouped transitively, and `component_id` is the lowest id in the group.
    Null text and text with no words have fingerprint zero and are matched as usual. Duplicate rows
    and ids are preserved. `component_id` is null only if every id in the component is null. Other
    columns are ignored.
    """
    node = fingerprint(docs.sparkSession, "text", shingle_words).alias("node")
    grouped = _with_component_min(
        docs.select(node, F.col("doc_id").alias("value")), max_distance
    )
    return grouped.select("value", "node", "least").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `simhash_groups` group, preserving all columns.

    Keeps the row with the lowest id, ordering nulls last and breaking ties by text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    doc_id, text = docs["doc_id"], docs["text"]
    key = F.struct(
        doc_id.isNull().alias("no_id"), doc_id, content_key(text).alias("text")
    )
    node = fingerprint(docs.sparkSession, text, shingle_words).alias("node")
    members = _with_component_min(docs.select(node, key.alias("value")), max_distance)
    is_canonical = F.col("value") == F.col("least")
    key_counts = members.groupBy(
        F.col("value").alias("key"), is_canonical.alias("stays")
    ).count()
    duplicate_keys = stage_lookup_table(
        key_counts.where(~F.col("stays") | (F.col("count") > 1)), "surplus"
    )

    unique_docs = join_on_key(docs, key, duplicate_keys, "anti")
    tied_keys = duplicate_keys.where("stays")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_key(docs, key, tied_keys, "semi").dropDuplicates(["doc_id", "text"])
    )
