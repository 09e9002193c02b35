"""Tests for each pipeline stage's output, using synthetic documents that trigger each stage."""

import pytest

import corpus_pipeline
from lurescope.llm import staging
from lurescope.llm.queries import load_default_codec
from lurescope.llm.tables import SCHEMAS
from lurescope.sources.store import write_and_reload
from tests.helpers import make_df, collect_rows, settings
from tests.llm.support import (
    random_text,
    multisets_equal,
    with_dummy_columns,
    write_table,
)

BENCHMARK_ITEM = random_text(25, 100)
# A synthetic email address.
EMAIL = "some.one@mail.example.com"
CONFLICTING_COLUMNS = (
    "key",
    "language",
    "node",
    "value",
    "replacements",
    "row",
    "coded",
    "a.b",
)


def make_document(doc_id, text, lang="en", source="feed"):
    return doc_id, text, lang, source, text and len(text)


@pytest.fixture
def folder(tmp_path):
    return write_table(tmp_path, "benchmark", [(1, BENCHMARK_ITEM), (None, None)])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins (small decision tables) and shuffle joins (large ones)."""
    if request.param == "shuffled":
        monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.usefixtures("either_join")
def test_each_stage_drops_or_modifies_only_targeted_rows(spark, folder):
    long_text = random_text(50_000, 1)
    rows = [
        make_document(1, long_text),
        make_document(2, random_text(80, 2), None, None),
    ]
    rows += [make_document(3, random_text(80, 3))] * 2 + [
        make_document(None, random_text(80, 4))
    ]
    rows += [
        make_document(5, f"{random_text(40, 5)} {EMAIL}"),
        make_document(6, long_text + " more"),
    ]
    rows += [
        make_document(7, f"{random_text(900, 7)} {BENCHMARK_ITEM}"),
        make_document(8, None),
        make_document(9, "4 2"),
    ]
    expected_ids_by_stage = [
        [1, 2, 3, 3, None, 5, 6, 7],
        [1, 2, 3, None, 5, 7],
        *[[1, 2, 3, None, 5]] * 3,
    ]

    docs_df = input_df = with_dummy_columns(
        make_df(spark, rows, SCHEMAS["documents"]), *CONFLICTING_COLUMNS
    )
    for (name, stage), ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_df.dtypes
        assert {row[5:] for row in collect_rows(docs_df)} == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }
        docs_df = write_and_reload(stage(spark, docs_df, folder), f"{folder}/{name}")
        assert multisets_equal(collect_rows(docs_df.select("doc_id")), zip(ids))

    decoded = load_default_codec(spark).decode("token_ids")
    texts = dict(
        collect_rows(
            docs_df.where("round_trips AND lang = 'en'").select("doc_id", decoded)
        )
    )
    anonymized_text = texts.pop(5)
    assert EMAIL not in anonymized_text and "@" in anonymized_text
    assert texts == {
        doc_id: text for doc_id, text, *_ in rows if doc_id in (1, 2, 3, None)
    }


def test_pipeline_handles_empty_input(spark, folder):
    result_df = corpus_pipeline.run(spark, write_table(folder, "documents", []))
    assert result_df.count() == 0 and "token_ids" in result_df.columns
