"""Compare job output with equivalent SQL queries."""

import pytest

from lurescope.plans import (
    corpora,
    evaluation,
    ingest,
    quality,
    splitting,
    supplements,
    wording,
)
from tests.helpers import assert_same_rows, run_statement

JOBS = [
    ingest.map_labels,
    supplements.cap_supplements,
    corpora.corpus_csv_round_trip,
    quality.analyze_corpus_quality,
    quality.quality_by_source,
    quality.mark_duplicates,
    wording.lexicon_hits,
    wording.phrase_phishing_rates,
    wording.term_counts,
    wording.build_vocabulary,
    wording.tfidf_weights,
    wording.vocabulary_coverage,
    wording.class_skewed_terms,
    splitting.class_weights,
    evaluation.binary_metrics,
    evaluation.threshold_sweep,
    evaluation.classification_report,
    evaluation.calibration_comparison,
    evaluation.logit_metrics,
    evaluation.roc_auc,
    evaluation.recall_target_threshold,
    evaluation.leakage_audit,
    evaluation.worst_errors,
    evaluation.compare_runs,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_statement(job.__name__, data_dir)
    assert expected
    assert_same_rows(job(spark, data_dir), expected)
