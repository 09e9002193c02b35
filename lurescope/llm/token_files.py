"""Read and write tokenized documents as Simple-8b files, sorted by ascending doc id.

A file is a sequence of frames, each holding a few megabytes of whole documents. A frame consists of
the magic bytes `S8BFRAME`, seven 64-bit array lengths, and the seven arrays, all little-endian:

    words, escapes, word offsets, escape offsets    see `simple8b`
    doc ids, their null mask, and each document's offsets into the frame's token ids
"""

import codecs
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lurescope.cluster import worker_singleton
from lurescope.errors import UnusableDataError
from lurescope.llm import files, simple8b
from lurescope.llm.arrays import (
    binary_array,
    limit_arrow_batch_size,
    list_array,
    list_view,
    sanitize_text,
)
from lurescope.llm.chunks import ChunkEncoder, encode_each
from lurescope.sources import task_files

_MAGIC = b"S8BFRAME"
_ARRAY_TYPES = tuple(map(np.dtype, ("<u8", "<u4", "<u4", "<u4", "<i8", "?", "<i8")))
_HEADER_BYTES = len(_MAGIC) + 8 * len(_ARRAY_TYPES)
_MANIFEST_SCHEMA = (
    "path string, n_bytes long, n_ids long, first_doc_id long, last_doc_id long"
)
# Byte-level vocabularies map printable bytes to Latin-1 and all others to U+0100 and up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def _uses_default_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is the default byte-level regex split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def batch_tokenizer(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not _uses_default_pretokenizer(json.loads(definition)):
        return partial(encode_each, partial(map, encode_text))
    tokenize_word = tokenizer.model.tokenize

    def encode_chunk(chunk: str) -> list[int]:
        """Encode a chunk. Single words skip pre-tokenization, two thirds of the library's time."""
        if not chunk.removeprefix(" ").isalpha():
            return encode_text(chunk)
        byte_level_word, _ = codecs.charmap_decode(
            chunk.encode(), "strict", _BYTE_LEVEL_ALPHABET
        )
        return [token.id for token in tokenize_word(byte_level_word)]

    return ChunkEncoder(partial(map, encode_chunk))


def _encode_frame(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    index = doc_ids.fill_null(0), doc_ids.is_null(), offsets
    arrays = [
        np.asarray(a).astype(t)
        for a, t in zip((*simple8b.pack(ids), *index), _ARRAY_TYPES)
    ]
    return b"".join(
        [_MAGIC, np.array([len(array) for array in arrays], "<u8"), *arrays]
    )


def _read_frames(
    path: str, n_bytes: int
) -> Iterator[tuple[simple8b.PackedIds, pa.Array, np.ndarray]]:
    with task_files.open_file(path) as source:
        if source.size() != n_bytes:
            raise UnusableDataError(
                f"{path} does not have the size that its manifest gives."
            )
        while header := source.read(_HEADER_BYTES):
            if not header.startswith(_MAGIC):
                raise UnusableDataError(f"{path} is no token file or is damaged.")
            lengths = np.frombuffer(header, "<u8", offset=len(_MAGIC)).tolist()
            *packed, doc_ids, is_null, offsets = (
                np.frombuffer(source.read(length * dtype.itemsize), dtype)
                for length, dtype in zip(lengths, _ARRAY_TYPES)
            )
            yield simple8b.PackedIds(*packed), pa.array(doc_ids, mask=is_null), offsets


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    eos_id: int = 0,
    file_bytes: int = files.FILE_BYTES,
) -> DataFrame:
    """Tokenize `text`, append `eos_id` to each document and write the result sorted by `doc_id`.

    `tokenizer_path` is a Hugging Face `tokenizers` JSON file. The tokenizer adds no special tokens
    and encodes any in the input as plain text. Returns the manifest, with one row per file.

    Null or empty text produces only `eos_id`. Null doc ids sort first, and rows with duplicate ids
    are all written in a deterministic order. Other columns are ignored. Empty input writes no files.
    """
    spark = docs.sparkSession
    output_dir = files.resolve_new_output_dir(spark, output_dir)
    get_tokenizer = worker_singleton(
        spark, batch_tokenizer, Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batch(batch: pa.RecordBatch) -> tuple[bytes, tuple]:
        ids, offsets = list_view(get_tokenizer()(batch["text"]))
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        doc_ids = batch["doc_id"]
        return _encode_frame(doc_ids, ids, offsets), (
            len(ids),
            doc_ids[0].as_py(),
            doc_ids[-1].as_py(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = map(encode_batch, batches)
        for path, size, frame_stats in files.write_rolling_files(
            frames, output_dir, ".s8b", file_bytes
        ):
            token_counts, first_doc_ids, last_doc_ids = zip(*frame_stats)
            file_stats = (
                pa.array([n], pa.int64())
                for n in (size, sum(token_counts), first_doc_ids[0], last_doc_ids[-1])
            )
            names = ["path", "n_bytes", "n_ids", "first_doc_id", "last_doc_id"]
            yield pa.record_batch([pa.array([path]), *file_stats], names)

    limit_arrow_batch_size(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # Tokenize after sorting: the sort's sampling pass would otherwise repeat the tokenization.
    sorted_texts = texts.orderBy("doc_id", F.xxhash64("text"))
    return files.commit_manifest(
        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA), output_dir
    )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    doc_id_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its global token offset) and token `ids`.

    `doc_id_range` is an inclusive (min, max) filter. Files outside it are not opened, and blocks
    outside it are not decoded. With `as_bytes`, `ids` is a binary value of little-endian uint32s.
    """
    preceding_files = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(files.manifest_path(input_dir))
    manifest = manifest.withColumn(
        "start", F.zeroifnull(F.sum("n_ids").over(preceding_files))
    )
    if doc_id_range:
        within_upper_bound = F.coalesce(
            F.col("first_doc_id") <= doc_id_range[1], F.lit(True)
        )
        manifest = manifest.where(
            within_upper_bound & (F.col("last_doc_id") >= doc_id_range[0])
        )

    def find_row_range(doc_ids: pa.Array) -> tuple[int, int]:
        if not doc_id_range:
            return 0, len(doc_ids)
        non_null_ids = doc_ids.drop_null().to_numpy()
        start_row = non_null_ids.searchsorted(doc_id_range[0])
        stop_row = non_null_ids.searchsorted(doc_id_range[1], "right")
        return doc_ids.null_count + start_row, doc_ids.null_count + stop_row

    def read_file(path: str, n_bytes: int, start: int) -> Iterator[pa.RecordBatch]:
        for packed, doc_ids, all_offsets in _read_frames(path, n_bytes):
            start_row, stop_row = find_row_range(doc_ids)
            if start_row < stop_row:
                offsets = all_offsets[start_row : stop_row + 1]
                ids = simple8b.unpack(packed, offsets[0], offsets[-1])
                relative_offsets = offsets - offsets[0]
                if as_bytes:
                    ids_column = binary_array(
                        ids.astype("<u4"), 4 * relative_offsets
                    ).cast(pa.binary())
                else:
                    ids_column = list_array(ids.view(np.int32), relative_offsets)
                columns = [
                    doc_ids[start_row:stop_row],
                    start + offsets[:-1],
                    ids_column,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])
            start += all_offsets[-1]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(**entry)

    total_bytes = manifest.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
    files_to_read = manifest.select("path", "n_bytes", "start")
    return files.repartition_by_bytes(
        files_to_read, total_bytes, files.FILE_BYTES
    ).mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )
