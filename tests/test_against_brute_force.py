"""Compare job output with brute-force references that process one email at a time."""

import pytest

from lurescope.plans import (
    clipped,
    evaluation,
    ingest,
    links,
    monitoring,
    releases,
    scoring,
    streams,
    supplements,
    wording,
)
from tests.brute_force.jobs import expected_for
from tests.helpers import assert_same_rows

JOBS = [
    clipped.normalize_raw_emails,
    clipped.source_class_rollup,
    clipped.label_conflicts,
    ingest.load_dataset_files,
    ingest.import_json_texts,
    ingest.dataset_file_audit,
    clipped.build_corpus,
    clipped.merge_corpus_increment,
    wording.clean_text,
    wording.text_features,
    wording.train_serve_feature_skew,
    links.extract_urls,
    links.parse_urls,
    links.split_hosts,
    links.url_risk_flags,
    links.typosquat_scores,
    links.edit_distance_lookalikes,
    links.anchor_mismatches,
    links.hidden_link_risks,
    links.url_features,
    links.url_training_matrix,
    clipped.url_signal_prevalence,
    links.domain_phishing_rates,
    links.brand_impersonation_report,
    links.lookalike_watchlist,
    links.lookalike_watch_hits,
    links.decorated_brand_hosts,
    supplements.vet_supplements,
    scoring.text_score_evidence,
    scoring.stage1_scores,
    scoring.url_scores,
    scoring.meta_feature_matrix,
    scoring.meta_scores,
    scoring.explanation_rules,
    scoring.score_inbox,
    scoring.score_message_files,
    releases.cascade_regression_gate,
    releases.gate_failures,
    releases.url_model_probes,
    releases.explanation_rule_precision,
    releases.cascade_exit_audit,
    monitoring.verdict_distribution,
    monitoring.riskiest_per_receiver,
    monitoring.upsert_daily_verdicts,
    evaluation.error_rates_by_slice,
    evaluation.fit_isotonic_calibration,
    streams.stream_score_inbox,
    streams.stream_hourly_verdicts,
    streams.stream_lookalike_alerts,
    clipped.stream_corpus_ingest,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(spark, data_dir, job):
    expected = list(getattr(expected_for(data_dir), job.__name__)())
    assert expected
    assert_same_rows(job(spark, data_dir), expected)
