"""Tests for connected components, tiling and SimHash groups against an all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from lurescope.llm import simhash
from lurescope.llm.components import connected_components
from lurescope.llm.queries import simhash_near_copies
from lurescope.llm.tiles import TILE_COLUMNS, assign_tiles
from tests.helpers import assert_same_rows, make_df, collect_rows, settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    random_text,
    read_rows,
    with_dummy_columns,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def brute_force_groups(rows):
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    group_ids = find_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return list(zip(ids, fingerprints, group_ids))


def signed(number):
    return number - (number >> 63 << 64)


def test_connects_long_path_and_large_star_across_partitions(spark):
    path = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1600)),
        (7000, 7000),
    ]
    with settings(spark, NO_COALESCING):
        roots = dict(
            collect_rows(
                connected_components(make_df(spark, edges, "node long, root long"))
            )
        )
    expected = dict.fromkeys(path, min(path)) | dict.fromkeys(
        [*range(1001, 1600), 2000], 1000
    )
    del expected[min(path)]
    assert roots == expected


def test_hot_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(130).select(
        F.col("id").alias("node"), (F.col("id") < 125).alias("bucket")
    )
    tiles = assign_tiles(df, ["bucket"], 10).groupBy("bucket", *TILE_COLUMNS)
    pair_counts = Counter()
    for _, low, high, members in tiles.agg(
        F.collect_list(F.struct("node", "is_high"))
    ).collect():
        assert len(members) < 40
        pairs = combinations(sorted(members), 2)
        pair_counts.update(
            (a.node, b.node) for a, b in pairs if low == high or a.is_high != b.is_high
        )
    assert pair_counts == Counter(
        [*combinations(range(125), 2), *combinations(range(125, 130), 2)]
    )


@pytest.mark.parametrize("max_distance", range(8))
def test_near_duplicates_share_posting_list_at_any_corpus_size(max_distance):
    for n_fingerprints in (1, 10**7, 10**10, 10**12, 10**30):
        masks = simhash._posting_list_masks(
            n_fingerprints, max_distance, simhash.POSTING_LIST_ROWS
        )
        for differing_bytes in combinations(range(8), max_distance):
            difference = sum(1 << 8 * position for position in differing_bytes)
            assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize("sizes", [{"part_rows": 16}, {"list_rows": 1}])
def test_tiling_and_posting_list_intersection_preserve_components(spark, sizes):
    rng, fingerprints = random.Random(2), set()
    for _ in range(6):
        variants = [rng.getrandbits(64)]
        for _ in range(70):
            flipped_bits = rng.sample(range(64), rng.randint(3, 5))
            variants.append(
                rng.choice(variants) ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints.update(variants)
    fingerprints = sorted(fingerprints)
    nodes = list(map(signed, fingerprints))
    edges = set(
        collect_rows(
            simhash.find_near_duplicate_edges(
                make_df(spark, zip(nodes), "node long"), **sizes
            )
        )
    )
    assert all(root < node for node, root in edges)
    assert find_connected_components(
        nodes,
        lambda a, b: (nodes[a], nodes[b]) in edges or (nodes[b], nodes[a]) in edges,
    ) == find_connected_components(
        nodes, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )


@pytest.fixture(scope="module")
def odd_rows():
    long_text = random_text(70_000, 1)
    other_text = random_text(40, 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text + " tail"),
        (21, long_text.upper()),
        (22, "ONE"),
    ]
    rows += [
        (30, other_text),
        (30, other_text),
        (None, other_text),
        (30, "same id, other text"),
    ]
    return [*rows, (None, "no id at all"), (40, "Ä b c d"), (41, "ä b c d")]


def test_edge_case_groups_match_brute_force(spark, odd_rows):
    docs_df = with_dummy_columns(
        make_df(spark, odd_rows, "doc_id long, text string"), "node", "fingerprint"
    )
    expected = [
        (doc_id, signed(bits), group_id)
        for doc_id, bits, group_id in brute_force_groups(odd_rows)
    ]
    assert_same_rows(simhash.simhash_groups(docs_df), expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs_df = with_dummy_columns(
        make_df(spark, odd_rows, "doc_id long, text string"), "key", "count", "a.b"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        zip([0, 3, 4, 5, 6, 7, 8, 20, 30, 30, None, 40, 41]),
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.simhash_groups(make_df(spark, [], "doc_id long, text string")).count()
        == 0
    )


def test_query_matches_brute_force(spark, sample_dir):
    groups = brute_force_groups(
        [(d["doc_id"], d["text"]) for d in read_rows(sample_dir, "documents")]
    )
    expected = [(doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in groups]
    assert_same_rows(simhash_near_copies(spark, sample_dir), expected)
