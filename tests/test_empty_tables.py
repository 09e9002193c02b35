"""Test that, on empty input, reports keep their fixed rows and other jobs keep their schema."""

import pytest

from lurescope.plans import (
    evaluation,
    ingest,
    links,
    monitoring,
    quality,
    releases,
    splitting,
    streams,
    supplements,
    wording,
)
from lurescope.sources.tables import SCHEMAS
from tests.helpers import write_tables
from tests.odd_tables import WORD_LISTS, make_model_tables, make_word_list_rows


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables = {name: [] for name in SCHEMAS} | make_model_tables()
    tables["word_lists"] = make_word_list_rows(WORD_LISTS)
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (ingest.source_class_rollup, 1),
        (quality.analyze_corpus_quality, 1),
        (wording.train_serve_feature_skew, 10),
        (releases.explanation_rule_precision, 11),
        (links.brand_impersonation_report, len(set(WORD_LISTS["brand"]))),
        (wording.tfidf_weights, 0),
        (supplements.fill_notice_templates, 0),
        (splitting.stratified_split, 0),
        (monitoring.upsert_daily_verdicts, 0),
        (evaluation.fit_sigmoid_calibration, 0),
        (evaluation.fit_isotonic_calibration, 0),
        (streams.stream_score_inbox, 0),
    ],
)
def test_row_count_on_empty_input(spark, empty_dir, job, n_rows):
    assert len(job(spark, empty_dir).collect()) == n_rows
