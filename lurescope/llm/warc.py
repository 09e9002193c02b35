"""Write web pages to WARC archives and read archives in parallel splits.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore emits every candidate with its successor's offset, and only candidates on the chain
from the start of the file are kept. Pointer jumping resolves that chain in a logarithmic number of
steps: first within each split using arrays, then across splits using joins.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescope.functions.text import digest
from lurescope.llm import files
from lurescope.llm.arrays import BATCH_BYTES, limit_arrow_batch_size, sanitize_text
from lurescope.llm.staging import stage_lookup_table, materialize
from lurescope.llm.warc_records import (
    Capture,
    Split,
    format_record,
    gzip_member,
    parse_record,
)
from lurescope.sources import store, task_files

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
DAMAGED = "damaged"

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to_record string, "
    "url string, page_id long, refers_to long, declared_bytes long, declared_digest string, "
    "payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
    captured_at: datetime | None = None,
    file_bytes: int = files.FILE_BYTES,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id
    is written as a response and the others as revisits. Rows tied for that id are all responses, and
    null ids sort lowest. Null html becomes an empty payload, a null url becomes `about:blank`, and
    invalid URI characters are percent-encoded. Other columns are ignored. Empty input produces no
    files.
    """
    output_dir = files.resolve_new_output_dir(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, None]]:
        for batch in batches:
            for page, payload, original in zip(*batch.to_pydict().values()):
                original = original and Capture(**original)
                record = format_record(Capture(**page), payload, original, date)
                yield gzip_member(record) if compress else record, None

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extension = ".warc.gz" if compress else ".warc"
        for path, size, _ in files.write_rolling_files(
            serialize_records(batches), output_dir, extension, file_bytes
        ):
            yield pa.record_batch({"path": [path], "length": [size]})

    html = sanitize_text("html")
    captures = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        html.cast("binary").alias("payload"),
        digest(html).alias("content"),
    )
    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page.page_id"))
    joined = captures.join(
        stage_lookup_table(originals, "originals"), "content", "left"
    )
    output_df = joined.select(
        "page", "payload", F.when(is_revisit, F.col("original")).alias("of")
    )
    limit_arrow_batch_size(pages.sparkSession)
    return files.commit_manifest(
        output_df.mapInArrow(write_partition, "path string, length long"), output_dir
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the `path` and `length` of each archive in a directory, using its manifest if present."""
    if store.exists(spark, files.manifest_path(input_dir)):
        return spark.read.parquet(files.manifest_path(input_dir))
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(input_dir).select("path", "length")


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the offset at which each candidate's chain leaves the split or breaks."""
    pointers = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[pointers] == successors, pointers, np.arange(len(offsets))
    )
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return successors[pointers]


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, end in zip(*batch.to_pydict().values()):
            with task_files.open_file(path) as source:
                split, file_size = Split(source, start, end), source.size()
                edges = [
                    (offset, split.successor(offset))
                    for offset in split.magic_offsets()
                ]
            if edges := [edge for edge in edges if edge[1]]:
                offsets, successors = np.array(edges).T
                exits = _find_exit_offsets(offsets, successors)
                columns = [[path] * len(edges), offsets, successors]
                columns.append(pa.array(exits, mask=exits >= file_size))
                yield pa.record_batch(columns, ["path", "offset", "successor", "exit"])


def find_candidate_records(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the `path`, `offset` and `successor` of every candidate record.

    `exit` is the first offset on the candidate's chain that is not a candidate in the same split, or
    null if the chain reaches the end of the file.
    """
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.where("length > 0").select(
        "path", F.explode(starts).alias("start")
    )
    splits = splits.withColumn("end", F.col("start") + split_bytes)
    return files.repartition_by_bytes(
        splits, _total_bytes(archives), split_bytes
    ).mapInArrow(_scan_splits, "path string, offset long, successor long, exit long")


def _total_bytes(archives: DataFrame) -> int:
    return archives.agg(F.zeroifnull(F.sum("length"))).first()[0]


def _find_chain_entries(archives: DataFrame, split_bytes: int) -> DataFrame:
    """Return the offsets at which each file's chain of real records enters a split or breaks."""
    key_cols = ["path", "offset"]
    candidates = materialize(
        find_candidate_records(archives, split_bytes), "candidates"
    )
    starts = archives.where("length > 0").select(
        "path", F.lit(0).cast("long").alias("offset")
    )
    entry_offsets = starts.union(
        candidates.where("exit is not null").select("path", "exit")
    ).distinct()
    nodes = entry_offsets.join(candidates, key_cols, "left").select(
        *key_cols, F.col("exit").alias("jump"), (F.col("offset") == 0).alias("reached")
    )
    # After k iterations a jump spans 2^k splits, and all nodes closer to a file start are marked reached.
    while (
        not (nodes := materialize(nodes, "chain"))
        .where("offset = 0 and jump is not null")
        .isEmpty()
    ):
        jump_targets = (
            nodes.where("reached")
            .select("path", "jump", "reached")
            .toDF(*key_cols, "landed")
        )
        next_jumps = nodes.select(*key_cols, "jump").toDF("path", "jump", "further")
        nodes = nodes.join(jump_targets, key_cols, "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        nodes = nodes.select(
            *key_cols,
            F.col("further").alias("jump"),
            F.coalesce("landed", "reached").alias("reached"),
        )
    return nodes.where("reached").select(*key_cols)


def _read_chain_records(
    path: str, entry_offset: int, split_bytes: int
) -> Iterator[dict]:
    end = (entry_offset // split_bytes + 1) * split_bytes
    offset = entry_offset
    with task_files.open_file(path) as source:
        split = Split(source, entry_offset, end)
        while offset is not None and offset < end:
            record, successor = split.record(offset)
            if successor or offset == entry_offset:
                columns = (successor and parse_record(record)) or {
                    "record_type": DAMAGED
                }
                yield {"path": path, "offset": offset, **columns}
            offset = successor


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a directory of archives, plain or gzipped per record, as one RECORD_SCHEMA row per record.

    `payload` is the HTTP body, or null for a revisit. A truncated or corrupt file yields one row of
    type `damaged` at that offset. The rest of the file is unreachable from the chain and is skipped.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, entry_offset in zip(*batch.to_pydict().values()):
                for record in _read_chain_records(path, entry_offset, split_bytes):
                    buffer.append(record)
                    buffered_bytes += len(record.get("payload") or b"") + len(path)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    archives = list_archives(spark, input_dir)
    entries = _find_chain_entries(archives, split_bytes)
    return files.repartition_by_bytes(
        entries, _total_bytes(archives), split_bytes
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the record it refers to, or null if that record is missing."""
    revisits = records.where("record_type = 'revisit'").drop("payload")
    originals = records.select(F.col("record_id").alias("refers_to_record"), "payload")
    referenced = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    payloads = materialize(referenced.dropDuplicates(["refers_to_record"]), "payloads")
    non_revisits = records.where("record_type is distinct from 'revisit'")
    return non_revisits.unionByName(revisits.join(payloads, "refers_to_record", "left"))
