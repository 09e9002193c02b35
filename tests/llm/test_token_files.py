"""Tests for Simple-8b encoding and for token file round trips against the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lurescope.errors import JobError
from lurescope.llm import simple8b
from lurescope.llm.queries import TOKENIZER_FILE, token_file_round_trip
from lurescope.llm.tables import resolve_tokenizer_path
from lurescope.llm.token_files import (
    batch_tokenizer,
    read_token_files,
    write_token_files,
)
from tests import helpers
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_rows,
    make_documents_df,
    with_dummy_columns,
)

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


def get_reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(RUNS, st.data())
def test_pack_unpack_round_trips_any_range(runs, data):
    rng = np.random.default_rng(1)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, n) for bits, n in runs)]
    ).astype("u4")
    packed = simple8b.pack(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", [0, 1, *range(3, 15)])
def test_packs_ids_of_equal_bit_width_into_one_word(selector):
    slots = simple8b.SLOTS[selector]
    bits = simple8b.BITS[selector]
    packed = simple8b.pack(np.full(slots, max(2**bits - 2, 0), np.uint32))
    assert (packed.words >> np.uint64(60)).tolist() == [selector]


def test_escapes_large_outlier_id():
    ids = np.array([5] * 9 + [2**32 - 1] + [5] * 10, np.uint32)
    packed = simple8b.pack(ids)
    assert (len(packed.words), packed.escapes.tolist()) == (1, [2**32 - 1])
    assert simple8b.unpack(packed, 0, 20).tolist() == ids.tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference(name):
    all_letters = filter(str.isalpha, map(chr, range(0x110000)))
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "e the".join(all_letters)]
    with open(resolve_tokenizer_path(name), encoding="utf-8") as tokenizer_file:
        ids = batch_tokenizer(tokenizer_file.read())(pa.array(texts))
    assert ids.to_pylist() == get_reference_token_ids(texts, name)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    rows.append((99, "long text " * 100_000))
    docs_df = with_dummy_columns(
        make_df(spark, reversed(rows), "doc_id long, text string"), "ids", "start"
    )
    folder = str(tmp_path / "token files")
    with helpers.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        files_df = write_token_files(
            docs_df, resolve_tokenizer_path(TOKENIZER_FILE), folder, 7, file_bytes=400
        )
    assert files_df.count() > 2

    ids = [
        [*token_ids, 7]
        for token_ids in get_reference_token_ids(text for _, text in rows)
    ]
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    # Simulate a partial file left by a failed task.
    (tmp_path / "token files" / "part-0000000-000000-lost.s8b").write_bytes(
        b"half a fi"
    )
    assert collect_rows(read_token_files(spark, folder).orderBy("start")) == expected
    assert (
        collect_rows(read_token_files(spark, folder, (-5, 4)).orderBy("start"))
        == expected[1:8]
    )


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        resolve_tokenizer_path(TOKENIZER_FILE),
        str(tmp_path / "none"),
    )
    write_token_files(*args)
    assert read_token_files(spark, args[-1]).count() == 0
    with pytest.raises(JobError):
        write_token_files(*args)


def test_query_checksums_match_reference_tokenizer(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in get_reference_token_ids(doc["text"] for doc in docs)
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        (doc["doc_id"] for doc in docs), offsets, map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(token_file_round_trip(spark, sample_dir), expected)
