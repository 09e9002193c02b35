"""Tests for language identification: held-out accuracy and context signals for ambiguous text."""

import re

import pytest
from pyspark.sql import functions as F

from lurescope.llm import language
from lurescope.llm.queries import text_languages
from lurescope.llm.tables import SCHEMAS, read_table
from tests.helpers import evaluate, make_df, collect_rows
from tests.llm.support import read_rows, with_dummy_columns

INPUT_SCHEMA = "key string, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    # Both synthetic languages contain the word "hotel", so it is equally likely under either.
    rows = [("whick thaws hotel", "en-GB"), ("zunfe pfugz hotel", "DE")]
    rows += [("other", None), (None, "de")]
    return language.fit_text_model(
        make_df(spark, rows, "text string, lang string"), "text", "lang"
    )


@pytest.fixture(scope="module")
def found(spark, model):
    english = "whick thaws " * 9
    german = "zunfe pfugz " * 9
    rows = [
        ("known", english, None, "shop.mixed.com"),
        ("known", german, None, "blog.mixed.com"),
    ]
    rows += [
        ("known", english, None, "www.one.co.org"),
        ("known", german, None, "www.eins.com"),
    ]
    rows *= 20
    rows += [
        ("host en", "hotel", None, "SHOP.mixed.com:8080"),
        ("host de", "hotel", None, "blog.mixed.com"),
        ("domain", "hotel", None, "new.eins.com"),
        ("suffix", "hotel", None, "alone.at"),
        ("declared", "hotel", "en-US", "alone.com"),
        ("tie", "hotel", None, None),
        ("outvoted", "whick thaws " * 100_000, "de", "www.eins.com"),
        ("foreign", "совсем другой язык " * 5, "en", "shop.mixed.com"),
        ("null", None, "en", "shop.mixed.com"),
        ("wordless", "12 34 ?!", None, "empty.com"),
    ]
    pages_df = with_dummy_columns(
        make_df(spark, rows, INPUT_SCHEMA), "votes", "language", "suffix"
    )
    result = language.identify_languages(
        pages_df, model, "key", "text", "declared", "host"
    ).collect()
    assert len(result) == len(rows)
    return {row.key: row for row in result}


@pytest.mark.parametrize(
    "key, expected",
    [
        ("host en", "en"),
        ("host de", "de"),
        ("domain", "de"),
        ("suffix", "de"),
        ("declared", "en"),
    ],
)
def test_context_resolves_ambiguous_text(found, key, expected):
    assert (found[key].language, found[key].accepted) == (expected, True)


def test_unambiguous_text_overrides_context(found):
    assert (found["outvoted"].language, found["outvoted"].confidence) == (
        "en",
        pytest.approx(1),
    )


def test_rejects_unidentifiable_text(found):
    assert found["tie"].confidence == pytest.approx(0.5, abs=0.05)
    assert [found[key].language for key in ("foreign", "null", "wordless")] == [
        "und"
    ] * 3
    assert not any(
        found[key].accepted for key in ("tie", "foreign", "null", "wordless")
    )


def test_reads_declared_language_from_html_element_only(spark):
    pages = [
        "<HTML class=a LANG='de-AT'>",
        "<html xml:lang=fr>",
        '<html><p lang="es">',
        None,
    ]
    assert evaluate(spark, language.declared_language, pages) == ["de-AT", "fr", "", ""]


def test_documents_are_relabelled_or_dropped(spark, model):
    rows = [
        (1, "whick thaws " * 9, "de", None, 0),
        (2, "zunfe pfugz", "de", "a", None),
    ] * 2
    rows += [
        (None, "zunfe pfugz", None, "a", 1),
        (2, None, "de", "a", 2),
        (4, "", None, None, 3),
    ]
    docs_df = with_dummy_columns(
        make_df(spark, rows, SCHEMAS["documents"]), "key", "language", "accepted"
    )
    filtered_df = language.filter_identified_docs(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        collect_rows(filtered_df.select(F.zeroifnull("doc_id"), "lang", "language"))
    ) == [(0, "de", "mine"), *[(1, "en", "mine")] * 2, *[(2, "de", "mine")] * 2]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    is_held_out = F.crc32(F.col("text").cast("binary")) % 3 == 1
    fitted_model = language.fit_text_model(docs_df.where(~is_held_out), "text", "lang")
    test_df = docs_df.where(is_held_out)
    null_col = F.lit(None).cast("string")
    result_df = language.identify_languages(
        test_df, fitted_model, "lang", "text", null_col, null_col
    )
    assert (
        result_df.agg(F.avg(F.expr("int(accepted AND key = language)"))).first()[0]
        > 0.98
    )


def test_sample_page_predictions_match_declared_language(spark, sample_dir):
    rows = collect_rows(text_languages(spark, sample_dir))
    pages = read_rows(sample_dir, "pages")
    assert len(rows) == len(pages) + len(read_rows(sample_dir, "documents"))
    predictions = {page_id: code for _, page_id, code, *_ in rows}
    matches = [
        predictions[p["page_id"]] == re.search('lang="(..)"', p["html"])[1]
        for p in pages
    ]
    assert sum(matches) > 0.97 * len(pages)
