"""Parse labelled datasets from landed files, each with its own schema.

Spark's file readers take one schema per read and cannot reject an entire file, so files are
loaded as binary rows and parsed inside tasks. Each task extracts only the text and label columns,
in batches. Cleaning and label mapping use the same expressions as the rest of the pipeline.
"""

import codecs
import csv
import io
import json
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lurescope.functions.labels import is_phishing, map_label
from lurescope.functions.text import clean_text
from lurescope.operators.relational import compute_once

TABLE_EXTENSIONS = (".csv", ".parquet")
JSON_EXTENSIONS = (".json",)

# Candidate names for the text and label columns, in order of preference.
TEXT_COLUMNS = (
    "text",
    "body",
    "email",
    "content",
    "message",
    "email text",
    "email_text",
)
LABEL_COLUMNS = (
    "label",
    "labels",
    "class",
    "type",
    "email type",
    "target",
    "is_phishing",
)

_PARSE_ERRORS = (
    ValueError,
    OSError,
    OverflowError,
    RecursionError,
    csv.Error,
    pa.ArrowException,
)
_RECORDS_PER_BATCH = 2_000
_PARSED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "problem": pa.string(),
        "text_column": pa.string(),
        "label_column": pa.string(),
        "record_no": pa.int32(),
        "text": pa.string(),
        "label": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)
_JSON_PUNCTUATION = re.compile(r"[][, \t\r\n]*+")

_Columns = dict[str, Sequence]


class _CsvReader:
    def __init__(self, content: pa.Buffer):
        self._content = content
        self.columns = next(self._rows(), None)
        if self.columns is None:
            raise ValueError("the file is empty")

    def _rows(self) -> Iterator[list[str]]:
        csv.field_size_limit(sys.maxsize)
        stream = io.TextIOWrapper(
            pa.BufferReader(self._content), "utf-8-sig", newline=""
        )
        return filter(None, csv.reader(stream, strict=True))

    def check(self, names: Sequence[str]) -> None:
        if max(map(len, self._rows())) > len(self.columns):
            raise ValueError("a record has more fields than the header")

    def batches(self, text_col: str, label_col: str) -> Iterator[_Columns]:
        indices = {
            "text": self.columns.index(text_col),
            "label": self.columns.index(label_col),
        }
        for rows in batched(islice(self._rows(), 1, None), _RECORDS_PER_BATCH):
            yield {
                name: [row[index] if index < len(row) else None for row in rows]
                for name, index in indices.items()
            }


class _ParquetReader:
    def __init__(self, content: pa.Buffer):
        self._file = pq.ParquetFile(pa.BufferReader(content))
        self.columns = self._file.schema_arrow.names

    def _read(self, names: Sequence[str]) -> Iterator[pa.RecordBatch]:
        return self._file.iter_batches(
            _RECORDS_PER_BATCH, columns=names, use_threads=False
        )

    def check(self, names: Sequence[str]) -> None:
        for batch in self._read(names):
            batch.validate(full=True)

    def batches(self, text_col: str, label_col: str) -> Iterator[_Columns]:
        for batch in self._read([text_col, label_col]):
            texts, labels = (
                batch[batch.schema.names.index(name)] for name in (text_col, label_col)
            )
            if pa.types.is_floating(labels.type) or pa.types.is_decimal(labels.type):
                labels = pc.sign(labels.cast(pa.float64()))
            yield {"text": _as_strings(texts), "label": _as_strings(labels)}


class _JsonReader:
    """Reader for a JSON array of flat objects. Keeps a raw copy of each record in `fields`."""

    def __init__(self, content: pa.Buffer):
        self._text = codecs.decode(content, "utf-8")
        self.columns = list(
            dict.fromkeys(key for record in self._records() for key in record)
        )

    def _records(self) -> Iterator[dict]:
        def reject_constant(constant: str):
            raise ValueError(f"{constant} is not JSON")

        decoder = json.JSONDecoder(parse_constant=reject_constant)
        text = self._text
        offset = int(text.startswith("\ufeff"))
        expected_prefix = "["
        expected_end = "[]"
        while True:
            delimiter_match = _JSON_PUNCTUATION.match(text, offset)
            delimiters = "".join(delimiter_match[0].split())
            if delimiters == expected_end and delimiter_match.end() == len(text):
                return
            record, offset = decoder.raw_decode(text, delimiter_match.end())
            if delimiters != expected_prefix or not _is_flat_object(record):
                raise ValueError("the document is not an array of flat objects")
            expected_prefix, expected_end = ",", "]"
            yield record

    def check(self, names: Sequence[str]) -> None:
        """No-op: column discovery has already validated the whole document."""

    def batches(self, text_col: str, label_col: str) -> Iterator[_Columns]:
        for records in batched(self._records(), _RECORDS_PER_BATCH):
            yield {
                "text": [_format_value(record.get(text_col)) for record in records],
                "label": [_format_value(record.get(label_col)) for record in records],
                "fields": [
                    {_format_value(k): _format_value(v) for k, v in record.items()}
                    for record in records
                ],
            }


_READERS = {".csv": _CsvReader, ".parquet": _ParquetReader, ".json": _JsonReader}


def _is_flat_object(value: object) -> bool:
    return isinstance(value, dict) and not any(
        isinstance(v, dict | list) for v in value.values()
    )


def _as_strings(values: pa.Array) -> Sequence:
    """Cast to strings. Invalid UTF-8 gets replacement characters; uncastable types become null."""
    try:
        return values.cast(pa.string())
    except pa.ArrowException:
        is_bytes = pa.types.is_binary(values.type) or pa.types.is_large_binary(
            values.type
        )
        return (
            list(map(_format_value, values.to_pylist()))
            if is_bytes
            else [None] * len(values)
        )


def _format_value(value: object) -> str | None:
    """Format a value as a string, with numbers in the plain decimal form label mapping expects."""
    match value:
        case None:
            return None
        case float():
            clamped = max(-sys.float_info.max, min(value, sys.float_info.max))
            return f"{Decimal(str(clamped)):f}"
        case bytes():
            return value.decode(errors="replace")
        case _:
            return str(value).encode(errors="replace").decode()


def choose_column(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """Return the column matching the earliest candidate name, ignoring its case, or None."""
    return next(
        (
            name
            for candidate in candidates
            for name in columns
            if name.lower() == candidate
        ),
        None,
    )


def _build_record_batch(
    file: dict, n_rows: int = 1, **columns: Sequence
) -> pa.RecordBatch:
    """Build a batch from `columns`, filling the remaining columns from the metadata in `file`."""
    arrays = [
        pa.array(
            columns[name] if name in columns else [file.get(name)] * n_rows, data_type
        )
        for name, data_type in zip(_PARSED_SCHEMA.names, _PARSED_SCHEMA.types)
    ]
    return pa.record_batch(arrays, schema=_PARSED_SCHEMA)


def parse_file(
    file_id: int, file_name: str, content: pa.Buffer
) -> Iterator[pa.RecordBatch]:
    """Parse a file into record batches, validating the whole file before yielding any records."""
    file_metadata = {"file_id": file_id, "file_name": file_name}
    reader_cls = next(
        (cls for ext, cls in _READERS.items() if file_name.endswith(ext)), None
    )
    if reader_cls is None:
        yield _build_record_batch(file_metadata | {"status": "ignored"})
        return
    try:
        reader = reader_cls(content)
        text_col, label_col = (
            choose_column(reader.columns, names)
            for names in (TEXT_COLUMNS, LABEL_COLUMNS)
        )
        reader.check([name for name in (text_col, label_col) if name])
    except _PARSE_ERRORS as error:
        yield _build_record_batch(
            file_metadata | {"status": "unreadable", "problem": _format_value(error)}
        )
        return
    if not (text_col and label_col):
        problem = f"no text and label among {reader.columns}"
        yield _build_record_batch(
            file_metadata | {"status": "no_columns", "problem": problem}
        )
        return

    file_metadata = file_metadata | {
        "status": "ok",
        "text_column": text_col,
        "label_column": label_col,
    }
    n_records = 0
    for columns in reader.batches(text_col, label_col):
        n_rows = len(columns["text"])
        yield _build_record_batch(
            file_metadata,
            n_rows,
            record_no=np.arange(n_rows) + n_records + 1,
            **columns,
        )
        n_records += n_rows
    if not n_records:
        yield _build_record_batch(file_metadata)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files to reduce per-batch transfer overhead."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= _RECORDS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _coalesce_batches(
        records
        for batch in batches
        for file_id, name, content in zip(*batch.columns)
        for records in parse_file(file_id.as_py(), name.as_py(), content.as_buffer())
    )


def has_extension(*extensions: str) -> Column:
    return F.regexp_extract("file_name", r"\.[^.]*+\z", 0).isin(*extensions)


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per record with its raw `text` and `label`, or one row if a file has none.

    `status` is 'ok', 'ignored' (unsupported extension), 'unreadable' or 'no_columns'.
    """
    content = F.coalesce(
        F.when(has_extension(*_READERS), F.col("content")), F.lit(b"")
    ).alias("content")
    return files.select("file_id", "file_name", content).mapInArrow(
        _parse_batches, from_arrow_schema(_PARSED_SCHEMA)
    )


def _with_text_and_label(parsed: DataFrame) -> DataFrame:
    return compute_once(
        parsed.drop("fields"), text=clean_text("text"), label=map_label("label")
    )


def _is_usable() -> Column:
    return (F.col("text") != "") & F.col("label").isNotNull()


def get_labelled_texts(parsed: DataFrame) -> DataFrame:
    """Return the parsed records with non-empty cleaned text and a recognised label."""
    return (
        _with_text_and_label(parsed)
        .where(_is_usable())
        .select("file_id", "record_no", "text", "label")
    )


def get_skipped_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") != "ok").select(
        "file_id", "file_name", "status", "problem"
    )


def audit_files(parsed: DataFrame) -> DataFrame:
    """Report each file's status, selected columns, and total, usable and phishing record counts."""
    return (
        _with_text_and_label(parsed)
        .groupBy("file_id", "status", "text_column", "label_column")
        .agg(
            F.count("record_no").alias("n_records"),
            F.count_if(_is_usable()).alias("n_kept"),
            F.count_if(_is_usable() & is_phishing()).alias("n_phish"),
        )
    )
