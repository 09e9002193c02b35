"""Registry of jobs that require only an input data directory, listed in workflow order."""

from lurescope.plans import (
    corpora,
    evaluation,
    experiments,
    ingest,
    links,
    monitoring,
    quality,
    releases,
    retraining,
    rollout,
    scoring,
    splitting,
    streams,
    supplements,
    training,
    wording,
)

JOBS = (
    ingest.map_labels,
    ingest.normalize_raw_emails,
    ingest.source_class_rollup,
    ingest.label_conflicts,
    ingest.load_dataset_files,
    ingest.import_json_texts,
    ingest.dataset_file_audit,
    supplements.cap_supplements,
    supplements.vet_supplements,
    supplements.fill_notice_templates,
    corpora.build_corpus,
    corpora.merge_corpus_increment,
    corpora.corpus_csv_round_trip,
    quality.analyze_corpus_quality,
    quality.quality_by_source,
    quality.approx_corpus_profile,
    quality.mark_duplicates,
    wording.clean_text,
    wording.lexicon_hits,
    wording.text_features,
    wording.train_serve_feature_skew,
    wording.phrase_phishing_rates,
    wording.term_counts,
    wording.build_vocabulary,
    wording.tfidf_weights,
    wording.vocabulary_coverage,
    wording.class_skewed_terms,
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
    links.url_signal_prevalence,
    links.domain_phishing_rates,
    links.brand_impersonation_report,
    links.approx_frequent_domains,
    links.lookalike_watchlist,
    links.lookalike_watch_hits,
    links.decorated_brand_hosts,
    splitting.stratified_split,
    splitting.nested_meta_split,
    splitting.stratified_folds,
    splitting.balanced_sample,
    splitting.class_weights,
    training.train_text_model,
    training.train_url_model,
    training.train_meta_model,
    training.calibrated_text_scores,
    training.url_feature_importances,
    experiments.fit_text_logistic,
    experiments.meta_coefficients,
    experiments.augmentation_ablation,
    experiments.cross_source_generalization,
    retraining.retrain_cascade,
    rollout.release_cascade,
    scoring.score_inbox,
    scoring.score_message_files,
    releases.cascade_regression_gate,
    releases.gate_failures,
    releases.url_model_probes,
    scoring.stage1_scores,
    scoring.text_score_evidence,
    scoring.url_scores,
    scoring.meta_feature_matrix,
    scoring.meta_scores,
    scoring.explanation_rules,
    releases.explanation_rule_precision,
    releases.cascade_exit_audit,
    monitoring.verdict_distribution,
    monitoring.riskiest_per_receiver,
    monitoring.upsert_daily_verdicts,
    evaluation.binary_metrics,
    evaluation.threshold_sweep,
    evaluation.classification_report,
    evaluation.calibration_comparison,
    evaluation.logit_metrics,
    evaluation.roc_auc,
    evaluation.approx_roc_auc,
    evaluation.recall_target_threshold,
    evaluation.fit_sigmoid_calibration,
    evaluation.fit_isotonic_calibration,
    evaluation.leakage_audit,
    evaluation.error_rates_by_slice,
    evaluation.worst_errors,
    evaluation.compare_runs,
    streams.stream_score_inbox,
    streams.stream_hourly_verdicts,
    streams.stream_lookalike_alerts,
    streams.stream_corpus_ingest,
)
