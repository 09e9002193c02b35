"""Tests for corpus build, export and merge. All emails and corrupt files are synthetic."""

import csv
import json
import os
import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import functions as F

from lurescope.errors import MissingInput, UnusableDataError
from lurescope.operators.corpus import ReadingRules
from lurescope.operators.merging import assemble_corpus
from lurescope.plans import clipped, corpora, experiments, ingest, supplements
from lurescope.plans.retraining import RetrainingPipeline
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources import datasets, store
from lurescope.sources.folders import read_collections, read_folder
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_json_output,
    collect_rows,
    write_tables,
)

RAW_EMAILS = [
    (5, "a", None, None, "Hi", "there", "ham"),
    (6, "a", None, None, "No", "label", "?"),
]
FILES = [
    (1, "set.json", b'[{"text": "from json", "label": 1}]'),
    (2, "set.csv", b"text,label\nfrom csv,1\nfrom csv,0\n"),
]
SUPPLEMENT_ROWS = [
    (1, "one", "Hi there", 1),
    (2, "one", "first", 0),
    (3, "two", "second", 1),
]


def collect_texts(df):
    return sorted(row.text for row in df.collect())


@pytest.mark.parametrize(
    ("tables", "expected"),
    [
        (
            {"raw_emails": RAW_EMAILS, "landed_files": FILES},
            ("raw", 5, 1, "Hi there", 0),
        ),
        (
            {"raw_emails": RAW_EMAILS[1:], "landed_files": FILES},
            ("files", 2, 1, "from csv", 1),
        ),
        ({"landed_files": FILES[:1]}, ("json", 1, 1, "from json", 1)),
    ],
)
def test_base_corpus_uses_first_source_with_usable_rows(
    spark, tmp_path, tables, expected
):
    assert collect_rows(
        corpora.build_corpus(spark, write_tables(tmp_path, **tables))
    ) == [expected]


def test_build_corpus_raises_with_only_supplements(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_emails=RAW_EMAILS[1:],
        landed_files=[],
        extra_emails=SUPPLEMENT_ROWS,
    )
    with pytest.raises(MissingInput, match="usable row"):
        corpora.build_corpus(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rerun_replaces_corpus_and_excludes_disabled_branch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_emails=RAW_EMAILS, extra_emails=SUPPLEMENT_ROWS
    )
    output = tmp_path / "out"
    assert collect_texts(corpora.build_corpus(spark, data_dir, str(output))) == [
        "Hi there",
        "first",
        "second",
    ]
    corpora.build_corpus(spark, data_dir, str(output), switched_off=["one"])
    assert store.require_latest_version(spark, str(output)).endswith("v00000002")
    parts = (output / "v00000002/emails.csv").glob("*.csv")
    csv_rows = [
        record
        for part in parts
        for record in csv.DictReader(part.read_text().splitlines())
    ]
    assert sorted((row["text"], row["label"]) for row in csv_rows) == [
        ("Hi there", "0"),
        ("second", "1"),
    ]
    report = json.loads((output / "v00000002/report.json").read_text())
    assert (report["total"], report["n_phish"], report["n_legit"]) == (2, 1, 1)


def test_failing_branch_is_skipped_and_reported(spark, tmp_path, monkeypatch):
    def fail_branch_two(df):
        failing_text = F.when(
            df.branch == "two", F.raise_error("unreadable")
        ).otherwise(df.text)
        return df.withColumn("text", failing_text)

    monkeypatch.setattr(supplements, "usable_supplements", fail_branch_two)
    data_dir = write_tables(
        tmp_path, raw_emails=RAW_EMAILS, extra_emails=SUPPLEMENT_ROWS
    )
    assert collect_texts(
        corpora.build_corpus(spark, data_dir, str(tmp_path / "out"))
    ) == ["Hi there", "first"]
    assert json.loads((tmp_path / "out/v00000001/report.json").read_text())[
        "failed_branches"
    ] == ["two"]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (ReadingRules(max_length=10), ("é To: x <b", 1, True)),
        (ReadingRules(max_length=None, without_headers=True), ("é bold", 1, False)),
        (ReadingRules(own_labels={"a": {"1": 0, "2": 1}}), ("é To: x bold", 0, False)),
        (ReadingRules(own_labels={"b": {"1": 0, "2": 1}}), ("é To: x bold", 1, False)),
    ],
)
def test_normalization_applies_reading_rules(spark, tmp_path, rules, expected):
    data_dir = write_tables(
        tmp_path, raw_emails=[(1, "a", None, None, "é", "To: x\n<b>bold</b>", "1")]
    )
    assert ingest.normalize_raw_emails(spark, data_dir, rules).first()[2:5] == expected


def test_import_preserves_raw_records_and_reports_skipped_files(
    spark, odd_dir, tmp_path
):
    ingest.import_json_texts(spark, odd_dir, str(tmp_path))
    skipped = {
        record["file_name"]: record["status"]
        for record in read_json_output(tmp_path / "v00000001/skipped.json")
    }
    assert skipped == {"none.json": "no_columns"} | dict.fromkeys(
        ["cut.json", "nested.json", "object.json"], "unreadable"
    )
    raw = (
        spark.read.parquet(f"{tmp_path}/v00000001/records.parquet")
        .where("record_no = 4")
        .first()
    )
    assert raw.fields == {"text": "x", "label": "1e3"}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(9)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "🙂",
        "null",
        "a",
    ]
    rows = [
        (i, None, None, "".join(rng.choices(tokens, k=rng.randrange(7))), i % 2)
        for i in range(20_000)
    ]
    loaded_df = corpora.corpus_csv_round_trip(
        spark, write_tables(tmp_path, corpus=rows)
    )
    assert_same_rows(
        loaded_df, [(i, text, label) for i, _, _, text, label in rows if text.strip()]
    )


def test_supplement_quotas_are_configurable(spark, tmp_path):
    rows = [(i, ["big", "off"][i % 7 == 0], f"text {i // 2}", 1) for i in range(9000)]
    capped_df = supplements.cap_supplements(
        spark, write_tables(tmp_path, extra_emails=rows), {"big": 1500, "off": 0}
    )
    first_ids = {text: i for i, branch, text, _ in reversed(rows) if branch == "big"}
    assert_same_rows(
        capped_df.select("seq", "extra_id"),
        enumerate(sorted(first_ids.values())[:1500], 1),
    )


def test_incremental_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_rows(
        corpora.merge_corpus_increment(spark, odd_dir, str(tmp_path))
    )
    assert_same_rows(
        corpora.merge_corpus_increment(spark, odd_dir, str(tmp_path)), first_run
    )


def test_reads_collections_with_different_schemas(spark, tmp_path):
    files = {
        "office.csv": 'Subject,body,label\nHi,"two\nlines ""quoted""",0\nRe,second,ham\n',
        "unlabelled.csv": "body\nx\n",
        "lures.csv": ",Email Text,Email Type\n0,prize,Phishing Email\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    raw_df = read_collections(
        spark, [str(tmp_path / name) for name in ("missing.csv", *files)]
    )
    assert collect_rows(
        raw_df.orderBy("raw_id").select("source", "subject", "body", "label")
    ) == [
        ("office", "Hi", 'two\nlines "quoted"', "0"),
        ("office", "Re", "second", "ham"),
        ("lures", None, "prize", "Phishing Email"),
    ]


def test_file_ids_are_ordered_by_modification_time(spark, tmp_path):
    for mtime, name in enumerate(["b.txt", "é a%.csv", "c.txt"], 1):
        (tmp_path / name).write_bytes(b"\xff" * mtime)
        os.utime(tmp_path / name, (mtime, mtime))
    expected = [
        (1, "b.txt", b"\xff"),
        (2, "é a%.csv", b"\xff\xff"),
        (3, "c.txt", b"\xff\xff\xff"),
    ]
    assert_same_rows(read_folder(spark, str(tmp_path)), expected)


def test_read_folder_includes_hidden_and_empty_files(spark, tmp_path):
    files = {"a.txt": b"a", "empty.txt": b"", "_b.txt": b"b", ".c[1]*#?.txt": b"c"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(read_folder(spark, str(tmp_path)).drop("file_id"), files.items())


def test_truncation_is_opt_in_and_logged(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, raw_emails=[*RAW_EMAILS, (7, "a", *[None] * 3, "x" * 30_000, "1")]
    )
    assert collect_texts(corpora.build_corpus(spark, data_dir)) == [
        "Hi there",
        "x" * 30_000,
    ]
    assert "cut" not in caplog.text
    assert collect_texts(clipped.build_corpus(spark, data_dir)) == [
        "Hi there",
        "x" * 19_999,
    ]
    assert "1 mail(s) are cut at 20000 characters" in caplog.text


def test_corrupt_supplements_fail_ablation_and_are_retried_on_resume(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_emails=RAW_EMAILS, extra_emails=SUPPLEMENT_ROWS, word_lists=[]
    )
    os.truncate(tmp_path / "extra_emails.parquet", 100)
    with pytest.raises(UnusableDataError, match="supplement"):
        experiments.augmentation_ablation(spark, data_dir)
    for _ in range(2):
        RetrainingPipeline(Workspace(spark, f"{tmp_path}/work"), data_dir).resume(
            ["corpus"]
        )
    assert len(store.list_complete_versions(spark, f"{tmp_path}/work/corpus")) == 2


def test_read_supplements_propagates_cluster_failures(spark, tmp_path, monkeypatch):
    def raise_executor_lost(_):
        raise PySparkRuntimeError("ExecutorLostFailure")

    monkeypatch.setattr(supplements, "materialize", raise_executor_lost)
    with pytest.raises(PySparkRuntimeError):
        supplements.read_supplements(
            spark, write_tables(tmp_path, extra_emails=SUPPLEMENT_ROWS)
        )


def test_corpus_ids_are_unique_and_derived_from_source_keys(spark):
    keys = [
        (file_id, record_no)
        for file_id in (-1, 0, 1, 2**62)
        for record_no in (1, 2, 2**31 - 1)
    ]
    base_rows = [(*key, str(key), 1) for key in keys]
    extra_rows = [
        (extra_id, "b", str(extra_id), 1) for extra_id in (-1, 0, 1, 2**31, 2**63 - 1)
    ]
    corpus_df = assemble_corpus(
        "files",
        make_df(
            spark, base_rows, "file_id long, record_no int, text string, label int"
        ),
        [
            make_df(
                spark,
                extra_rows,
                "extra_id long, branch string, text string, label int",
            )
        ],
    )
    ids = dict(collect_rows(corpus_df.select("text", "email_id")))
    assert len(set(ids.values())) == len(base_rows) + len(extra_rows)
    assert (ids["(0, 2)"], ids["(1, 1)"], ids["1"]) == (2, 2**32, 3)


def to_parquet_bytes(**columns):
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, compression=None, use_dictionary=False)
    return sink.getvalue().to_pybytes()


def test_out_of_range_value_in_unused_column_is_ignored(spark, tmp_path):
    far_future = pa.array([2**62], pa.timestamp("us"))
    content = to_parquet_bytes(text=["sound"], label=[1e-300], seen=far_future)
    data_dir = write_tables(tmp_path, landed_files=[(1, "set.parquet", content)])
    assert collect_rows(ingest.load_dataset_files(spark, data_dir)) == [
        (1, 1, "sound", 1)
    ]


@pytest.mark.parametrize(
    ("document", "status"),
    [
        *((text, "ok") for text in ("[R]", "\ufeff [\nR ,R]\n")),
        (" [ ] ", "no_columns"),
        *(
            (text, "unreadable")
            for text in ("", "R", "[R,]", "[,R]", "[RR]", "[R]]", "[R]R", "[R")
        ),
    ],
)
def test_json_document_must_be_a_single_valid_array(document, status):
    content = document.replace("R", '{"text": "a", "label": 1}').encode()
    (batch,) = datasets.parse_file(1, "set.json", pa.py_buffer(content))
    assert batch["status"][0].as_py() == status


@pytest.mark.parametrize("ending", [".csv", ".parquet", ".json"])
def test_parser_peak_memory_is_bounded_relative_to_file_size(ending):
    texts = [f"made-up mail number {i} " * 6 for i in range(60_000)]
    content = {
        ".csv": lambda: "\n".join(
            ["text,label,more", *(f"{text},1,x" for text in texts)]
        ).encode(),
        ".parquet": lambda: to_parquet_bytes(text=texts, label=[1] * len(texts)),
        ".json": lambda: json.dumps(
            [{"text": text, "label": 1} for text in texts]
        ).encode(),
    }[ending]()
    baseline_bytes = pa.total_allocated_bytes()
    peak_arrow_bytes = 0
    n_records = 0
    tracemalloc.start()
    try:
        for batch in datasets.parse_file(1, f"set{ending}", pa.py_buffer(content)):
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
            n_records += len(batch)
        peak_python_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_records == len(texts)
    assert peak_python_bytes + peak_arrow_bytes < (
        2 if ending == ".json" else 0.7
    ) * len(content)
