"""Tests for cascade thresholds and scoring caller-supplied DataFrames. All emails are synthetic."""

from dataclasses import replace

import pytest

from lurescope.models.meta import EnsembleMember, MetaModel, Regression
from lurescope.operators.cascade import score_mail
from lurescope.sources.bundle import load_cascade
from tests.helpers import evaluate, make_df


@pytest.fixture(scope="module")
def cascade(spark, odd_dir):
    return load_cascade(spark, odd_dir)


def make_meta_model(xs, ys):
    """Build a meta-model whose margin equals its first input feature."""
    return MetaModel(
        [
            EnsembleMember(
                Regression([0.0] * 12, [1.0] * 12, [1.0] + [0.0] * 11, 0.0), xs, ys
            )
        ]
    )


@pytest.mark.parametrize(
    ("risk", "prediction"),
    [
        (0.3499, ("legitimate", 35.0, ["D2"])),
        (0.35, ("legitimate", 35.0, ["D3"])),
        (0.3501, ("suspect", 35.0, ["D3"])),
        (0.60, ("suspect", 60.0, ["D3"])),
        (0.8125, ("phishing", 81.2, ["D3"])),
    ],
)
def test_verdict_thresholds_use_unrounded_risk(spark, cascade, risk, prediction):
    fixed_risk_cascade = replace(
        cascade, meta=make_meta_model([0.0, 1.0], [risk, risk])
    )
    row = score_mail(
        make_df(spark, [("win a prize",)], "content string"), fixed_risk_cascade
    ).first()
    assert (row.verdict, row.risk_score, row.reasons) == prediction


def test_calibration_interpolates_between_knots_and_clamps_outside(spark):
    model = make_meta_model([-1.0, 0.0, 2.0], [0.1, 0.5, 0.9])
    inputs = [
        [margin] + [0.0] * 11 for margin in (-9.0, -1.0, -0.5, 0.0, 0.5, 2.0, 9.0)
    ]
    probabilities = evaluate(spark, model.probability, inputs, "array<double>")
    assert probabilities == pytest.approx([0.1, 0.1, 0.3, 0.5, 0.6, 0.9, 0.9])


def test_scoring_preserves_passthrough_columns(spark, cascade):
    emails = make_df(
        spark,
        [("mine", "team meeting today", 7)],
        "text string, content string, links int",
    )
    assert score_mail(emails, cascade).first()[:4] == (
        "mine",
        7,
        "shortcut",
        "legitimate",
    )
