"""Versioned job output with atomic commits.

Each run writes a new numbered folder under its output location and writes a completion marker
last. Readers use the latest complete version, so an interrupted run leaves the previous result
in place. Nothing is overwritten or deleted, so earlier versions remain available for rollback.
Only one job may write to a location at a time.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lurescope.errors import MissingInput

_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_COMPLETION_MARKER = "_COMPLETE"


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder is rewritten."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()} {summary.getLength()} {status.getModificationTime()}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _iter_versions_newest_first(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield all versions, complete or not. Hadoop sorts the listing; paths are fetched lazily."""
    fs, hadoop_path = _resolve_filesystem(spark, f"{root}/{_VERSION_GLOB}")
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


@contextmanager
def new_version(spark: SparkSession, root: str, **note: object) -> Iterator[str]:
    """Yield a new version folder under `root` and commit it on success, with `note` as metadata."""
    next_version = (
        int(next(_iter_versions_newest_first(spark, root), "0")[-_VERSION_DIGITS:]) + 1
    )
    folder = f"{root}/v{next_version:0{_VERSION_DIGITS}d}"
    yield folder
    write_json(spark, f"{folder}/_note.json", note)
    write_json(spark, f"{folder}/{_COMPLETION_MARKER}", True)


def list_complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the complete version folders under `root`, oldest first."""
    markers = glob_paths(spark, f"{root}/{_VERSION_GLOB}/{_COMPLETION_MARKER}")
    return [marker.removesuffix(f"/{_COMPLETION_MARKER}") for marker in markers]


def find_latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the latest complete version folder under `root`, or None."""
    complete_versions = (
        path
        for path in _iter_versions_newest_first(spark, root)
        if exists(spark, f"{path}/{_COMPLETION_MARKER}")
    )
    return next(complete_versions, None)


def require_latest_version(spark: SparkSession, root: str) -> str:
    """Return the latest complete version folder under `root`, or raise MissingInput."""
    version = find_latest_version(spark, root)
    if version is None:
        raise MissingInput(f"Nothing has been published at {root}.")
    return version


def read_version_metadata(spark: SparkSession, version: str) -> dict:
    return read_json(spark, f"{version}/_note.json")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Publish a new version of the table at `root` and read it back."""
    with new_version(df.sparkSession, root) as folder:
        return write_and_reload(df, folder)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(require_latest_version(spark, root))
