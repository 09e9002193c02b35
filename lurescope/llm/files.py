"""Binary file I/O from Spark tasks that tolerates executor loss.

Each task attempt writes uniquely named files and returns their metadata. Spark commits the entries
from successful attempts as the directory's manifest. Readers open only the files in the manifest,
so orphaned files from failed or speculative attempts are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lurescope.errors import JobError
from lurescope.sources import store, task_files

FILE_BYTES = 256 << 20


def resolve_new_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified path of an output directory, which must not exist yet."""
    if store.exists(spark, output_dir):
        raise JobError(f"{output_dir} already exists.")
    return store.qualify_path(spark, output_dir)


def write_rolling_files[T](
    chunks: Iterable[tuple[bytes, T]], output_dir: str, suffix: str, file_bytes: int
) -> Iterator[tuple[str, int, list[T]]]:
    """Write a task's chunks to files of about `file_bytes`, named so they sort in write order.

    Each chunk is a (content, metadata) pair. Yields each file's path, size and chunk metadata.
    """
    chunks = iter(chunks)
    partition_id = TaskContext.get().partitionId()
    for index, first_chunk in enumerate(chunks):
        path = f"{output_dir}/part-{partition_id:07d}-{index:06d}-{uuid.uuid4().hex[:12]}{suffix}"
        task_files.create_folder(output_dir)
        size, chunk_metadata = 0, []
        with task_files.create_file(path) as sink:
            for content, metadata in chain([first_chunk], chunks):
                size += sink.write(content)
                chunk_metadata.append(metadata)
                if size >= file_bytes:
                    break
        yield path, size, chunk_metadata


def manifest_path(output_dir: str) -> str:
    return f"{output_dir}/manifest.parquet"


def commit_manifest(entries: DataFrame, output_dir: str) -> DataFrame:
    """Run the write tasks that produce `entries` and return the persisted manifest."""
    return store.write_and_reload(entries, manifest_path(output_dir))


def repartition_by_bytes(
    splits: DataFrame, total_bytes: int, partition_bytes: int
) -> DataFrame:
    """Repartition file splits, one per row, so each task handles about `partition_bytes`."""
    parallelism = splits.sparkSession.sparkContext.defaultParallelism
    return splits.repartition(max(parallelism, total_bytes // partition_bytes))
