"""Streaming file sources and query execution."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import spread
from lurescope.functions.expressions import SLICE_BYTES
from lurescope.sources import store
from lurescope.sources.tables import SCHEMAS, require_tables

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * SLICE_BYTES


def _stage_file_for_streaming(
    spark: SparkSession, path: str, schema: str, staging_dir: str
) -> str:
    """Stage a single-file table as multiple files and return a glob for the staged versions.

    The streaming file source never splits a file across micro-batches. If the file has changed
    since a previous run, only the rows that are not yet staged are appended.
    """
    fingerprint = store.fingerprint(spark, path)
    latest_version = store.find_latest_version(spark, staging_dir)
    if (
        latest_version is None
        or store.read_version_metadata(spark, latest_version).get("fingerprint")
        != fingerprint
    ):
        new_df = spark.read.schema(schema).parquet(path)
        if staged_paths := store.glob_paths(spark, f"{staging_dir}/v*"):
            new_df = new_df.exceptAll(spark.read.schema(schema).parquet(*staged_paths))
        with store.new_version(
            spark, staging_dir, fingerprint=fingerprint
        ) as version_dir:
            n_files = BACKLOG_BATCHES * spark.sparkContext.defaultParallelism
            new_df.repartition(n_files).write.parquet(version_dir)
    return f"{staging_dir}/v*"


def _prepare_batch(batch_df: DataFrame) -> DataFrame:
    """Distribute a micro-batch across all cores and cap the Arrow batch size if it is unset.

    Without the cap, each Python worker would buffer up to 64 MB of email data, and more while the
    next Arrow batch arrives. A streaming query runs in a cloned session, so the caller's
    configuration is unaffected.
    """
    conf = batch_df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spread(batch_df)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream a table's existing and new files, calling `process_batch` on each micro-batch.

    Returns once all available data is processed, unless `every` sets a trigger interval such as
    '1 minute'. Progress is checkpointed under `job_dir`, so later runs resume from there. Unless
    `files_per_batch` is given, a one-off run splits the backlog into three batches and an interval
    trigger reads all new files, both capped at MAX_FILES_PER_BATCH files per batch.
    """
    (path,), schema = require_tables(spark, data_dir, table_name), SCHEMAS[table_name]
    if store.is_file(spark, path):
        path = _stage_file_for_streaming(spark, path, schema, f"{job_dir}/feed")
    if not (files_per_batch or every):
        n_backlog_files = len(spark.read.schema(schema).parquet(path).inputFiles())
        files_per_batch = min(
            math.ceil(n_backlog_files / BACKLOG_BATCHES), MAX_FILES_PER_BATCH
        )
    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_BATCH)
        .parquet(path)
        .writeStream.foreachBatch(
            lambda df, batch_id: process_batch(_prepare_batch(df), batch_id)
        )
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**{"processingTime": every} if every else {"availableNow": True})
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
