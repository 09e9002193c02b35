"""Tests for the output files written by the scoring and evaluation jobs."""

import json

from lurescope.functions.verdicts import FALLBACK_MESSAGES, RULE_MESSAGES
from lurescope.plans import evaluation, links, monitoring, scoring
from lurescope.sources import store
from tests.brute_force.jobs import expected_for
from tests.helpers import assert_same_rows, read_json_output, collect_rows, write_tables
from tests.odd_tables import START, make_edge_case_tables


def test_rerun_replaces_predictions_and_maps_reasons_to_explanations(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        scoring.score_inbox(spark, odd_dir, output=str(tmp_path))
    predictions = store.read_published(spark, str(tmp_path)).collect()
    assert len(predictions) == len(expected_for(odd_dir).tables.inbox)
    messages = RULE_MESSAGES | FALLBACK_MESSAGES
    assert all(
        row.explanations == [messages[code] for code in row.reasons]
        for row in predictions
    )


def test_writes_one_json_record_per_message_file(spark, odd_dir, tmp_path):
    scored = scoring.score_message_files(spark, odd_dir, output=str(tmp_path)).collect()
    records = read_json_output(tmp_path)
    assert sorted(record["file_id"] for record in records) == sorted(
        row.file_id for row in scored
    )
    assert all(
        {"verdict", "risk_score", "model", "stage1_score", "explanations"}
        <= record.keys()
        for record in records
    )
    assert any(
        "indéterminé" in part.read_text() for part in tmp_path.rglob("part-*.json")
    )


def test_daily_upsert_is_idempotent_and_rewrites_last_two_partitions(
    spark, odd_dir, tmp_path
):
    first_run = collect_rows(
        monitoring.upsert_daily_verdicts(spark, odd_dir, output=str(tmp_path))
    )
    assert_same_rows(
        monitoring.upsert_daily_verdicts(spark, odd_dir, output=str(tmp_path)),
        first_run,
    )
    assert sorted(
        partition.name for partition in tmp_path.glob("v00000003/date=*")
    ) == [
        "date=2026-03-03",
        "date=2026-03-04",
    ]


def test_daily_upsert_backfills_missed_days(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    output = str(tmp_path / "verdicts")
    first_day_rows = [row for row in tables["inbox"] if row[1].date() == START.date()]
    first_day_dir = write_tables(
        tmp_path / "earlier", **tables | {"inbox": first_day_rows}
    )
    monitoring.upsert_daily_verdicts(spark, first_day_dir, output=output)
    verdicts_df = monitoring.upsert_daily_verdicts(spark, odd_dir, output=output)
    assert_same_rows(
        verdicts_df.select("message_id"), {row[:1] for row in tables["inbox"]}
    )


def test_binary_metrics_writes_nested_report_per_run(spark, odd_dir, tmp_path):
    results = {
        row.run_name: row
        for row in evaluation.binary_metrics(spark, odd_dir, str(tmp_path)).collect()
    }
    reports = {report["run_name"]: report for report in read_json_output(tmp_path)}
    assert reports.keys() == results.keys()
    for name, row in results.items():
        assert reports[name]["confusion_matrix"]["matrix"] == [
            [row.tn, row.fp],
            [row.fn, row.tp],
        ]
        assert reports[name]["metrics"]["f1"] == round(row.f1, 4)


def test_url_matrix_report_reconciles_with_corpus_row_count(spark, odd_dir, tmp_path):
    labels = [
        row.label
        for row in links.url_training_matrix(spark, odd_dir, str(tmp_path)).collect()
    ]
    report = json.loads((tmp_path / "v00000001/report.json").read_text())
    n_skipped = len(expected_for(odd_dir).tables.corpus) - len(labels)
    assert (report["n_phish"], report["n_legit"], report["n_skipped"]) == (
        labels.count(1),
        labels.count(0),
        n_skipped,
    )
