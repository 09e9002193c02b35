"""Read files in place into DataFrames that match the input table schemas."""

import logging
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import new_scratch_path
from lurescope.errors import MissingInput
from lurescope.operators.relational import running_totals
from lurescope.sources import store, task_files
from lurescope.sources.datasets import LABEL_COLUMNS, TEXT_COLUMNS, choose_column

log = logging.getLogger(__name__)

_IDS_PER_COLLECTION = 1 << 48
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name`, `modified` and `length` of every file in a folder.

    Lists files inside a task, because Spark's listing skips empty files and names like `_a` and `.a`.
    """
    if not store.exists(spark, path) or store.is_file(spark, path):
        raise MissingInput(f"There is no folder {path}.")
    folder = store.qualify_path(spark, path)

    def list_file_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_infos in batched(task_files.list_files(folder), _FILES_PER_TASK):
            rows = [(info.base_name, info.mtime_ns, info.size) for info in file_infos]
            yield pa.record_batch(list(zip(*rows)), ["file_name", "modified", "length"])

    schema = "file_name string, modified long, length long"
    files = spark.range(1, numPartitions=1).mapInArrow(list_file_batches, schema)
    return store.write_and_reload(files, new_scratch_path(spark, "listing"))


def with_content(files: DataFrame, path: str) -> DataFrame:
    """Add a binary `content` column to the output of `list_folder`, null for unreadable files."""
    spark = files.sparkSession
    folder = store.qualify_path(spark, path)

    def read_bytes(name: str) -> bytes | None:
        try:
            with task_files.open_file(f"{folder}/{name}") as source:
                return source.read()
        except OSError:
            return None

    def append_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["length"]) // _BYTES_PER_BATCH
            for chunk in (
                batch.filter(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
            ):
                contents = pa.array(
                    map(read_bytes, chunk["file_name"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("content", contents)

    estimated_tasks = F.sum(1 / _FILES_PER_TASK + F.col("length") / _BYTES_PER_TASK)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(files.agg(estimated_tasks).first()[0] or 0),
    )
    return files.repartition(n_tasks).mapInArrow(
        append_content, f"{files.schema.toDDL()}, content binary"
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a folder as a landed_files table, numbered by modification time.

    An unreadable file fails the job with an error naming it, instead of being dropped.
    """
    order_by = ["modified", "file_name"]
    files = running_totals(
        list_folder(spark, path), [], order_by, {"file_id": F.lit(1)}
    )
    read_error = F.raise_error(F.concat(F.lit(f"Cannot read {path}/"), "file_name"))
    content = F.coalesce("content", read_error).alias("content")
    return with_content(files, path).select("file_id", "file_name", content)


def _read_collection(spark: SparkSession, path: str, first_id: int) -> DataFrame | None:
    try:
        df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    except AnalysisException as error:
        log.warning("Collection %s is skipped: %s", path, error)
        return None
    body_col = choose_column(df.columns, ("body", *TEXT_COLUMNS))
    label_col = choose_column(df.columns, LABEL_COLUMNS)
    if body_col is None or label_col is None:
        log.warning(
            "Collection %s is skipped: no text and label among %s.", path, df.columns
        )
        return None

    def get_column_or_null(name: str) -> Column:
        matched_col = choose_column(df.columns, [name])
        return (df[matched_col] if matched_col else F.lit(None).cast("string")).alias(
            name
        )

    # Multi-line CSV files are not splittable, so these IDs follow the record order within a file.
    return df.select(
        (F.monotonically_increasing_id() + first_id).alias("raw_id"),
        F.lit(PurePosixPath(path).stem).alias("source"),
        *map(get_column_or_null, ("sender", "receiver", "subject")),
        df[body_col].alias("body"),
        df[label_col].alias("label"),
    )


def read_collections(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV collections, each a file or a folder of same-schema files, as a raw_emails table.

    Each collection is named after its path, and earlier paths take precedence in deduplication.
    A collection that is missing or has no text or label column is skipped with a warning.
    """
    results = (
        _read_collection(spark, path, i * _IDS_PER_COLLECTION)
        for i, path in enumerate(paths)
    )
    collections = [df for df in results if df is not None]
    if not collections:
        raise MissingInput("None of the collections can be read.")
    return reduce(DataFrame.unionByName, collections)
