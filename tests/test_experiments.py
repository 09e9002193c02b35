"""Compare experimental model fits with exact single-machine solutions from Newton's method."""

import numpy as np
import pytest

from lurescope.errors import UnusableDataError
from lurescope.plans import clipped, experiments
from tests.brute_force import fits
from tests.brute_force.jobs import CONTEXT_NAMES, expected_for, group_by, is_usable
from tests.brute_force.mail import clean
from tests.helpers import collect_rows, write_tables


def fit_reference_classifier(reference, texts_and_labels):
    texts, labels = zip(*texts_and_labels)
    classify = fits.fit_text_classifier(
        list(map(reference.analyst.terms, texts)), labels
    )
    return lambda eval_texts: classify(list(map(reference.analyst.terms, eval_texts)))


def test_text_logistic_regression_matches_reference(spark, data_dir):
    reference = expected_for(data_dir)
    rows = list(filter(is_usable, reference.tables.corpus))
    expected = fit_reference_classifier(
        reference, [(row.text, row.label) for row in rows]
    )([row.text for row in rows])
    fitted = sorted(collect_rows(experiments.fit_text_logistic(spark, data_dir)))
    assert [row[:2] for row in fitted] == [(row.email_id, row.label) for row in rows]
    assert [row[2] for row in fitted] == pytest.approx(expected, rel=0.005)


def test_predicts_half_probability_when_texts_share_no_terms(spark, tmp_path):
    corpus = [
        (1, None, None, "one", 0),
        (2, None, None, "two", 0),
        (3, None, None, "!", 1),
    ]
    fitted = experiments.fit_text_logistic(
        spark, write_tables(tmp_path, corpus=corpus, word_lists=[])
    )
    assert [row.probability for row in fitted.collect()] == pytest.approx([0.5] * 3)


def test_rejects_single_class_training_data(spark, tmp_path):
    corpus = [(1, None, None, "some text", 0), (2, None, None, " ", 1)]
    with pytest.raises(UnusableDataError, match="at least 1 phishing row"):
        experiments.fit_text_logistic(
            spark, write_tables(tmp_path, corpus=corpus, word_lists=[])
        )


def test_meta_coefficients_match_reference(spark, data_dir):
    reference = expected_for(data_dir)
    rows = list(filter(is_usable, reference.tables.corpus))
    inputs = np.array([reference.analyst.meta_inputs(row.text) for row in rows])
    means = inputs.mean(axis=0)
    scales = inputs.std(axis=0)
    expected, _ = fits.fit_balanced_logistic(
        (inputs - means) / scales, [row.label for row in rows], 1
    )
    fitted = {
        row.feature: row
        for row in experiments.meta_coefficients(spark, data_dir).collect()
    }
    for i, name in enumerate(["stage1_score", "url_score", *CONTEXT_NAMES]):
        assert (fitted[name].mean, fitted[name].scale) == pytest.approx(
            (means[i], scales[i])
        )
        assert fitted[name].coefficient == pytest.approx(expected[i], abs=0.002)
    by_magnitude = sorted(
        fitted.values(), key=lambda row: (-abs(row.coefficient), row.feature)
    )
    assert [row.rank for row in by_magnitude] == list(range(1, 13))


def test_ablation_trains_each_variant_on_its_own_rows(spark, data_dir):
    reference = expected_for(data_dir)
    cases = [
        c
        for c in reference.tables.gate_cases
        if clean(c.text) and not c.case_group.startswith("url_probe")
    ]
    expected = {}
    for variant, origins in (("base", ["raw"]), ("augmented", ["raw", "extra"])):
        rows = [row[3:] for row in reference.build_corpus() if row[0] in origins]
        classify = fit_reference_classifier(reference, rows)
        for group, group_cases in group_by(cases, lambda case: case.case_group).items():
            risks = classify([clean(case.text) for case in group_cases])
            expected[variant, group] = (
                len(rows),
                len(group_cases),
                pytest.approx(risks.mean(), rel=0.005),
                sum(risks >= 0.35),
            )
    assert {
        row[:2]: row[2:]
        for row in collect_rows(clipped.augmentation_ablation(spark, data_dir))
    } == expected


def test_leave_one_source_out_metrics_match_reference(spark, data_dir):
    reference = expected_for(data_dir)
    rows = [duplicates[0] for duplicates in reference.kept_copies()]
    expected = {}
    for source, held_out in group_by(rows, lambda row: row.source).items():
        classify = fit_reference_classifier(
            reference, [(row.text, row.label) for row in rows if row.source != source]
        )
        risks = classify([row.text for row in held_out])
        labels = np.array([row.label for row in held_out])
        brier = pytest.approx(np.mean((risks - labels) ** 2), rel=0.005)
        expected[source] = (
            len(rows) - len(held_out),
            len(held_out),
            brier,
            *np.bincount(2 * labels + (risks >= 0.35), minlength=4),
        )
    assert {
        row[0]: row[1:]
        for row in collect_rows(clipped.cross_source_generalization(spark, data_dir))
    } == expected


def test_source_metrics_are_null_when_training_sources_lack_a_class(spark, tmp_path):
    raw_emails = [
        (1, "lures", None, None, None, "prize", "1"),
        (2, "office", None, None, None, "agenda", "0"),
    ]
    result = experiments.cross_source_generalization(
        spark, write_tables(tmp_path, raw_emails=raw_emails, word_lists=[])
    )
    assert sorted(collect_rows(result)) == [
        (source, 1, 1, *[None] * 5) for source in ("lures", "office")
    ]
