"""Tests for streaming jobs with incremental input, redelivery and restarts, on synthetic emails."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lurescope.errors import MissingInput
from lurescope.plans import clipped, streams
from lurescope.streaming import sinks
from lurescope.streaming.sinks import CorpusSink, MessageSink, PartialTable
from tests.brute_force.jobs import expected_for
from tests.helpers import add_file, assert_same_rows, make_df, stop, write_tables
from tests.odd_tables import START, make_edge_case_tables


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_score_inbox,
        streams.stream_hourly_verdicts,
        streams.stream_lookalike_alerts,
    ],
)
def test_restarted_stream_handles_new_and_redelivered_emails(
    spark, odd_dir, tmp_path, job
):
    tables = make_edge_case_tables()
    inbox = tables.pop("inbox")
    output = str(tmp_path / "job")
    input_dir = write_tables(tmp_path / "feed", **tables)
    add_file(input_dir, "inbox", inbox[:40])
    job(spark, input_dir, output=output)
    add_file(input_dir, "inbox", inbox[20:])
    assert_same_rows(
        job(spark, input_dir, output=output),
        getattr(expected_for(odd_dir), job.__name__)(),
    )


def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    write_batch = CorpusSink.write_batch

    def write_then_crash(sink, batch_df, batch_id):
        write_batch(sink, batch_df, batch_id)
        if batch_id == 1:
            stop()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CorpusSink, "write_batch", write_then_crash)
        streams.stream_corpus_ingest(spark, odd_dir, str(tmp_path), rules=clipped.RULES)
    expected = expected_for(odd_dir)
    resumed_df = streams.stream_corpus_ingest(
        spark, odd_dir, str(tmp_path), rules=clipped.RULES
    )
    assert_same_rows(resumed_df, expected.stream_corpus_ingest())
    sink = CorpusSink(spark, str(tmp_path))
    assert sink.corpus.note()["batch_id"] == 2
    assert_same_rows(
        sink.quarantine.read(),
        [row for row in expected.normalize_raw_emails() if row[-1] != "kept"],
    )


def test_late_duplicate_with_lower_id_replaces_existing_row(spark, tmp_path):
    input_dir = str(tmp_path / "feed")
    output = str(tmp_path / "job")
    add_file(input_dir, "raw_emails", [(9, "late", None, None, "Same", "text", "1")])
    streams.stream_corpus_ingest(spark, input_dir, output)
    add_file(
        input_dir, "raw_emails", [(2, "early", None, None, None, "Same  text", "0")]
    )
    assert_same_rows(
        streams.stream_corpus_ingest(spark, input_dir, output),
        [(2, "early", "Same text", 0, 2)],
    )


def test_polling_stream_ingests_all_new_files_per_trigger(spark, tmp_path):
    input_dir = str(tmp_path / "feed")
    output = str(tmp_path / "job")
    add_file(input_dir, "raw_emails", [(1, "a", None, None, None, "first", "1")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_corpus_ingest, spark, input_dir, output, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                for raw_id in range(2, 12):
                    add_file(
                        input_dir,
                        "raw_emails",
                        [(raw_id, "a", None, None, None, "second", "0")],
                    )
                # The first call may return after a trigger whose listing predates the new files.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result().select("text"), [("first",), ("second",)])
    assert CorpusSink(spark, output).corpus.note()["batch_id"] <= 2


def test_missing_model_tables_raise_before_stream_starts(spark, odd_dir, tmp_path):
    model_dir = write_tables(
        tmp_path / "models", model_folds=make_edge_case_tables()["model_folds"]
    )
    with pytest.raises(MissingInput, match="model_terms, model_trees"):
        streams.stream_score_inbox(spark, odd_dir, model_dir, str(tmp_path / "job"))
    assert not (tmp_path / "job").exists()


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, odd_dir):
    original_conf = spark.conf.getAll
    streams.stream_lookalike_alerts(spark, odd_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def make_raw_email(raw_id, text):
    return raw_id, "feed", None, None, None, text, "1"


def test_rows_appended_to_single_file_are_ingested_on_resume(spark, tmp_path):
    for n_rows in (2, 4):
        input_dir = write_tables(
            tmp_path, raw_emails=[make_raw_email(i, str(i)) for i in range(n_rows)]
        )
        corpus_df = streams.stream_corpus_ingest(
            spark, input_dir, str(tmp_path / "job")
        )
        assert_same_rows(
            corpus_df.select("raw_id", "n_copies"), [(i, 1) for i in range(n_rows)]
        )


@pytest.fixture
def scanned(monkeypatch):
    """Record the data directories that sinks scan."""
    scanned_paths = []
    scan_folders = sinks.scan_folders

    def spy_scan_folders(spark, paths, schema):
        scanned_paths.extend(paths)
        return scan_folders(spark, paths, schema)

    monkeypatch.setattr(sinks, "scan_folders", spy_scan_folders)
    return scanned_paths


def test_micro_batches_do_not_scan_or_rewrite_existing_corpus(spark, tmp_path, scanned):
    input_dir = str(tmp_path / "feed")
    output = str(tmp_path / "job")
    for i in range(30):
        add_file(
            input_dir,
            "raw_emails",
            [make_raw_email(i, f"own {i}"), make_raw_email(100 - i, "shared")],
        )
    corpus_df = streams.stream_corpus_ingest(
        spark, input_dir, output, files_per_batch=1
    )
    versions = list(tmp_path.glob("job/corpus/v*"))
    assert [len(pq.read_table(version)) for version in versions] == [2] * 30
    assert len(scanned) == len(versions)

    expected = [*((i, 1) for i in range(30)), (71, 30)]
    assert_same_rows(corpus_df.select("raw_id", "n_copies"), expected)
    streams.compact_stream_output(spark, output)
    compacted_df = CorpusSink(spark, output).corpus.read()
    assert all("v00000031" in path for path in compacted_df.inputFiles())
    assert_same_rows(compacted_df.select("raw_id", "n_copies"), expected)


def test_message_sink_deduplicates_against_matching_date_partitions_only(
    spark, tmp_path, scanned
):
    schema = "message_id bigint, received_at timestamp"
    sink = MessageSink(spark, f"{tmp_path}/sink", schema)
    rows = [(day, START + timedelta(days=day)) for day in range(5)]
    sink.append(make_df(spark, rows, schema), 0)
    sink.append(make_df(spark, [rows[0], (9, START)], schema), 1)
    assert scanned == [f"{tmp_path}/sink/date=2026-03-01"]
    for batch_id in (2, 3):
        sink.append(make_df(spark, [(10, None)], schema), batch_id)
    assert_same_rows(sink.read(), [*rows, (9, START), (10, None)])


def test_hourly_aggregates_recover_from_crash_between_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartialTable, "append", stop)
        streams.stream_hourly_verdicts(spark, odd_dir, output=str(tmp_path))
    resumed_df = streams.stream_hourly_verdicts(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(resumed_df, expected_for(odd_dir).stream_hourly_verdicts())
