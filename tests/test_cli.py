"""Tests for the command-line interface. All emails are synthetic."""

import csv
import json

import pytest

from lurescope.cli import main
from lurescope.sources import store
from tests.helpers import write_json_lines, write_tables
from tests.odd_tables import PHISHING_TEXTS, LEGITIMATE_TEXTS, make_edge_case_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("command", "missing"),
    [
        ("analyze-corpus-quality", "corpus"),
        ("train-url-model", "corpus"),
        ("build-corpus", "usable row"),
        ("score-inbox", "model_terms, model_folds, model_trees"),
    ],
)
def test_missing_input_prints_error_and_exits_with_status_1(
    tmp_path, capsys, command, missing
):
    assert main([command, "--data-dir", str(tmp_path)]) == 1
    assert missing in capsys.readouterr().err


@pytest.mark.parametrize(("max_risk", "status"), [(100.0, 0), (5.0, 1)])
def test_release_gate_fails_if_any_case_fails(tmp_path, capsys, max_risk, status):
    cases = [
        (1, "mail", "", 0.0, None, None),
        (2, "mail", PHISHING_TEXTS[0], max_risk, None, None),
    ]
    data_dir = write_tables(tmp_path, **make_edge_case_tables() | {"gate_cases": cases})
    assert main(["release-gate", "--data-dir", data_dir]) == status
    assert (PHISHING_TEXTS[0][:60] in capsys.readouterr().out) == bool(status)


def test_score_text_prints_json(odd_dir, capsys):
    assert main(["score-text", "--data-dir", odd_dir, "--text", "bonjour"]) == 0
    assert json.loads(capsys.readouterr().out)["verdict"] == "indéterminé"


def test_csv_import_to_corpus_quality_report(spark, tmp_path):
    (tmp_path / "mail.csv").write_text(
        "text,label\nLunch at noon,ham\nClaim a prize,spam\n"
    )
    data_dir, corpus_dir, report_dir = (
        str(tmp_path / name) for name in ("tables", "corpus", "grades")
    )
    assert (
        main(
            [
                "import-collections",
                "--data-dir",
                data_dir,
                "--paths",
                f"{tmp_path}/mail.csv",
            ]
        )
        == 0
    )
    assert main(["build-corpus", "--data-dir", data_dir, "--output", corpus_dir]) == 0
    assert (
        main(["analyze-corpus-quality", "--data-dir", corpus_dir, "--save", report_dir])
        == 0
    )
    assert store.read_published(spark, report_dir).first()[:3] == (2, 1, 1)


def test_corpus_includes_generated_notices(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name != "extra_emails"
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    output_dir = str(tmp_path / "rows")
    assert main(["init-supplements", "--data-dir", data_dir]) == 0
    assert (
        main(
            [
                "build-corpus",
                "--data-dir",
                data_dir,
                "--rules",
                '{"max_length": 5}',
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert (
        store.read_published(spark, output_dir).where("length(text) > 5").count() == 10
    )


def test_existing_input_table_is_not_overwritten(tmp_path):
    assert [
        main(["init-word-lists", "--data-dir", str(tmp_path)]) for _ in range(2)
    ] == [0, 1]


def test_csv_import_to_cascade_release_on_fresh_install(spark, tmp_path):
    data_dir, work_dir, model_dir = (
        str(tmp_path / name) for name in ("tables", "work", "work/service")
    )
    labelled = [(text, "spam") for text in PHISHING_TEXTS] + [
        (text, "ham") for text in LEGITIMATE_TEXTS
    ]
    with open(tmp_path / "mail.csv", "w", newline="") as file:
        rows = (
            (f"No. {i} {text}", label) for i, (text, label) in enumerate(labelled * 12)
        )
        csv.writer(file).writerows([("text", "label"), *rows])

    def run(command, *options):
        return main([command, "--data-dir", data_dir, *options])

    def import_cases(**texts):
        cases = enumerate(texts.items())
        records = [
            {"case_id": i, "case_group": name, "text": text}
            for i, (name, text) in cases
        ]
        return run(
            "import-gate-cases",
            "--source",
            write_json_lines(tmp_path / "cases.json", records),
        )

    assert run("import-collections", "--paths", f"{tmp_path}/mail.csv") == 0
    assert run("init-word-lists") == 0
    assert (
        import_cases(
            must_be_phishing=PHISHING_TEXTS[0], must_be_legitimate=LEGITIMATE_TEXTS[0]
        )
        == 0
    )
    assert run("release-cascade", "--output", work_dir) == 0
    assert run("release-gate", "--model-dir", model_dir) == 0

    assert import_cases(must_be_phishing=LEGITIMATE_TEXTS[0]) == 0
    assert run("release-cascade", "--output", work_dir) == 1
    assert len(store.list_complete_versions(spark, model_dir)) == 1
