"""Streaming jobs that process an input table incrementally.

Each job stores its checkpoint and tables in `output` and resumes from there on restart.
It returns after processing all available data, unless `every` sets a polling interval.
"""

from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import new_scratch_path
from lurescope.operators.cascade import predict_messages
from lurescope.operators.corpus import (
    DEFAULT_RULES,
    ReadingRules,
    normalize,
    log_truncated_rows,
)
from lurescope.operators.watchlist import (
    materialize_watched_labels,
    find_watchlist_hits,
)
from lurescope.sources.bundle import load_cascade
from lurescope.sources.tables import read_word_lists
from lurescope.streaming.feeds import stream_table
from lurescope.streaming.sinks import CorpusSink, HourlyVerdictSink, MessageSink

PREDICTION_SCHEMA = (
    "message_id bigint, received_at timestamp, exit_stage string, verdict string, "
    "risk_score double, stage1_score double, reasons array<string>"
)
ALERT_SCHEMA = (
    "message_id bigint, domain string, slug string, receiver string, received_at timestamp, "
    "n_urls int"
)


def stream_score_inbox(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming email, writing one prediction per message even if it is redelivered."""
    cascade = load_cascade(spark, data_dir, model_dir)
    job_dir = output or new_scratch_path(spark, "stream")
    sink = MessageSink(spark, f"{job_dir}/predictions", PREDICTION_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(predict_messages(batch_df, cascade, "received_at"), batch_id)

    stream_table(
        spark, data_dir, "inbox", process_batch, job_dir, every, files_per_batch
    )
    return sink.read()


def stream_hourly_verdicts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly verdict counts by send time, updating past hours when email arrives late."""
    cascade = load_cascade(spark, data_dir, model_dir)
    job_dir = output or new_scratch_path(spark, "stream")
    sink = HourlyVerdictSink(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write_batch(
            predict_messages(batch_df, cascade, "sent_at", "received_at"), batch_id
        )

    stream_table(
        spark, data_dir, "inbox", process_batch, job_dir, every, files_per_batch
    )
    return sink.table.read()


def stream_lookalike_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    suffix_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per incoming message and watchlist domain that it links to."""
    word_lists = read_word_lists(spark, data_dir, suffix_dir)
    labels = materialize_watched_labels(spark, word_lists)
    job_dir = output or new_scratch_path(spark, "stream")
    sink = MessageSink(
        spark, f"{job_dir}/alerts", ALERT_SCHEMA, ["message_id", "domain", "slug"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(find_watchlist_hits(batch_df, labels, word_lists), batch_id)

    stream_table(
        spark, data_dir, "inbox", process_batch, job_dir, every, files_per_batch
    )
    return sink.read()


def stream_corpus_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    rules: ReadingRules = DEFAULT_RULES,
) -> DataFrame:
    """Stream labelled email into a deduplicated corpus and quarantine rejected rows."""
    job_dir = output or new_scratch_path(spark, "stream")
    sink = CorpusSink(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_truncated_rows(batch_df, rules)
        sink.write_batch(normalize(batch_df, rules), batch_id)

    stream_table(
        spark, data_dir, "raw_emails", process_batch, job_dir, every, files_per_batch
    )
    return sink.corpus.read()


def compact_stream_output(spark: SparkSession, output: str) -> None:
    """Compact a stopped stream's corpus or hourly counts, merging partial rows for faster reads."""
    for table in (
        CorpusSink(spark, output).corpus,
        HourlyVerdictSink(spark, output).table,
    ):
        if table.note()["n_live"] > 1:
            table.compact()
