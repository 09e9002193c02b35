"""Test that approximate jobs stay within their documented error bounds."""

import random

import pytest

from lurescope.operators.ranking import area_under_roc, bounded_area_under_roc
from lurescope.plans.evaluation import approx_roc_auc, roc_auc
from lurescope.plans.links import approx_frequent_domains
from lurescope.plans.quality import approx_corpus_profile
from tests.brute_force import fits
from tests.brute_force.jobs import expected_for, group_by
from tests.helpers import make_df, settings


def test_corpus_profile(spark, data_dir):
    rows_by_source = group_by(
        expected_for(data_dir).tables.corpus, lambda row: row.source or "unknown"
    )
    profiles = approx_corpus_profile(spark, data_dir).collect()
    assert {profile.source for profile in profiles} == rows_by_source.keys()
    for profile in profiles:
        texts = [row.text or "" for row in rows_by_source[profile.source]]
        lengths = list(map(len, texts))
        assert (profile.n_rows, profile.max_len) == (len(texts), max(lengths))
        assert (
            profile.n_rows
            >= profile.n_distinct
            == pytest.approx(len(set(texts)), rel=0.03)
        )
        for quantile, length in (
            (0.5, profile.len_p50),
            (0.9, profile.len_p90),
            (0.99, profile.len_p99),
        ):
            assert length in lengths
            assert sum(other <= length for other in lengths) >= (
                quantile - 0.005
            ) * len(texts)
            assert sum(other < length for other in lengths) <= (quantile + 0.005) * len(
                texts
            )


def test_frequent_domains(spark, data_dir):
    links = [
        (link.domain, email.receiver)
        for email, link in expected_for(data_dir).inbox_links()
        if link.domain
    ]
    expected = {
        domain: (
            len(group),
            pytest.approx(len({receiver for _, receiver in group} - {None}), rel=0.03),
        )
        for domain, group in group_by(links, lambda link: link[0]).items()
        if 200 * len(group) >= len(links)
    }
    assert {
        row[0]: row[1:] for row in approx_frequent_domains(spark, data_dir).collect()
    } == expected


def test_auc_bounds_contain_exact_value(spark, data_dir):
    exact_rows, approx_rows = (
        sorted(job(spark, data_dir).collect()) for job in (roc_auc, approx_roc_auc)
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for estimate, exact in zip(approx_rows, exact_rows):
        if exact.auc is None:
            assert estimate[3:] == (None, None, None)
        else:
            assert (
                estimate.auc_low
                <= exact.auc
                <= estimate.auc_high
                <= estimate.auc_low + 0.01
            )


def test_auc_is_accurate_for_tied_and_nearly_tied_scores(spark):
    rng = random.Random(8)
    labels = [rng.randrange(2) for _ in range(9000)]
    scores = [
        0.5 + rng.choice([0, 1e-9, 1e-9]) * rng.gauss(label, 1) for label in labels
    ]
    scores_df = make_df(
        spark,
        [("run", *row) for row in zip(labels, scores)],
        "run_name string, label int, score double",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        exact = area_under_roc(scores_df).first()
        estimate = bounded_area_under_roc(scores_df).first()
    assert exact.auc == pytest.approx(fits.auc(scores, labels), abs=1e-12)
    assert estimate.auc_low < exact.auc < estimate.auc_high < estimate.auc_low + 0.003
    assert estimate.auc_low < estimate.auc < estimate.auc_high
