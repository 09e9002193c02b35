"""Tests that containment search exactly matches a brute-force comparison of all shingle sets."""

import random
import re
import time
import tracemalloc

import pyarrow as pa
import pytest

from lurescope.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_contamination,
)
from lurescope.llm.queries import benchmark_contamination
from lurescope.llm.statements import CONTAINED_ITEMS_SQL
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    random_words,
    run_sql,
    make_documents_df,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(texts, items, threshold=0.8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    def get_shingles(text, width):
        return set(zip(*(tokenize(text)[i:] for i in range(width))))

    for item_id, item in set(items):
        if width := min(len(tokenize(item)), 5):
            item_shingles = get_shingles(item, width)
            for doc_id, text in enumerate(texts):
                if (
                    containment := len(item_shingles & get_shingles(text, width))
                    / len(item_shingles)
                ) >= threshold:
                    yield doc_id, item_id, containment


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_search_matches_brute_force_near_threshold(threshold):
    rng = random.Random(3)
    sizes = [1, 3, 5, 6, 9, 14, 14, 20, 21, 37, 60, 200]
    items = [(i, random_text(size, i)) for i, size in enumerate(sizes)]
    items += [(50, items[9][1] + " and more"), (51, "la la la la la la la la")]
    texts = []
    for seed in range(300):
        words = rng.choice(items)[1].split()
        words = words[rng.randrange(1 + len(words) // 3) :]
        words[rng.randrange(len(words))] += rng.choice(["", "", "x"])
        texts.append(" ".join([*random_words(30, 1000 + seed), *words, "end"]))

    results = ContainmentIndex(*map(list, zip(*items)), 5, threshold).search(
        pa.array(texts)
    )
    hits = [
        (i, *hit.values())
        for i, doc_hits in enumerate(results.to_pylist())
        for hit in doc_hits
    ]
    assert sorted(hits) == sorted(brute_force_contamination(texts, items, threshold))
    assert 50 < len({doc_id for doc_id, *_ in hits}) < 290


def test_search_with_shared_prompt_stays_within_memory_and_time_limits():
    prompt = random_text(16, 0)
    items = [f"{prompt} {random_text(20, seed)}" for seed in range(1, 2001)]
    index = ContainmentIndex(range(2000), items, 5, 0.8)
    texts = [prompt] * 2000
    texts[3], texts[1500] = items[7], items[9]
    start_time = time.process_time()
    tracemalloc.start()
    try:
        results = index.search(pa.array(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    hits = [
        (i, hit["item_id"])
        for i, doc_hits in enumerate(results.to_pylist())
        for hit in doc_hits
    ]
    assert hits == [(3, 7), (1500, 9)]
    assert peak_bytes < 64 << 20 and time.process_time() - start_time < 20


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, block_bytes):
    item = "Große " + random_text(19, 1)
    prefix, suffix = item[:60], item[60:]
    items = [(1, item), (1, item), (None, random_text(9, 2))]
    items += [(3, None), (4, "?!"), (5, "two spaces")]
    texts = [
        *EDGE_CASE_TEXTS,
        item,
        item,
        item.upper().replace(" ", "!! "),
        prefix,
        suffix,
    ]
    texts += [f"{random_text(60_000, 7)} {random_text(9, 2)} {random_text(500, 8)}"]
    docs_df = make_documents_df(spark, texts, "item_id", "items", "key")
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)

    expected = list(brute_force_contamination(texts, items))
    assert len(expected) == 5
    assert_same_rows(
        find_contamination(docs_df, benchmark_df, block_bytes=block_bytes), expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, *_ in expected}
    assert sorted(collect_rows(clean_df.select("doc_id"))) == [
        (i,) for i in sorted(clean_ids)
    ]


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, ["some text"])
    benchmark_df = make_df(spark, [(1, "some text")], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(CONTAINED_ITEMS_SQL, sample_dir)
    assert expected
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
