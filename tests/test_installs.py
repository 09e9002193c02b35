"""Tests for case, template and suffix rule imports and folder sync. All files are synthetic."""

import json

import pytest

from lurescope.errors import UnusableDataError
from lurescope.plans import installs, links, scoring, supplements
from lurescope.sources import store
from lurescope.sources.tables import read_table, read_word_lists
from tests.helpers import assert_same_rows, collect_rows, write_json_lines, write_tables
from tests.odd_tables import (
    PHISHING_TEXTS,
    LEGITIMATE_TEXTS,
    START,
    make_edge_case_tables,
)


def read_report(data_dir, table, version=1):
    return json.loads(
        (data_dir / f"installed/{table}/v{version:08d}/report.json").read_text()
    )


def test_gate_case_import_applies_default_bounds_and_rejects_invalid_cases(
    spark, tmp_path
):
    def make_case(case_id, group, text="three whole words", **extra_fields):
        return {"case_id": case_id, "case_group": group, "text": text, **extra_fields}

    cases = [
        make_case(1, "must_be_phishing", forbidden=[]),
        make_case(2, "must_be_phishing", "too short"),
        make_case(3, "must_be_phishing", None, max_risk=0),
        make_case(4, "url_probe_phishing"),
        make_case(5, "url_probe_phishing", "http://a.qm"),
        make_case(6, "Must_be_phishing"),
        make_case(7, "own", min_risk=60, max_risk=50),
        make_case(8, "own", max_risk=101),
        make_case("nine", "own", max_risk=1),
        {"case_group": "no id"},
    ]
    source = write_json_lines(
        tmp_path / "cases.json", cases, "", '{"case_id": 10, "cut off'
    )
    validation_df = installs.import_gate_cases(spark, str(tmp_path / "new"), source)
    assert sorted(
        collect_rows(validation_df.select("case_id", "max_risk", "min_risk", "status"))
    ) == [
        (1, None, 70, "installed"),
        (2, None, 70, "unpassable"),
        (3, 0, None, "installed"),
        (4, None, 85, "unpassable"),
        (5, None, 85, "installed"),
        (6, None, None, "bad_bounds"),
        (7, 50, 60, "bad_bounds"),
        (8, 101, None, "bad_bounds"),
    ]
    stored_df = read_table(spark, str(tmp_path / "new"), "gate_cases")
    assert_same_rows(
        stored_df.select("case_id", "forbidden"), [(1, []), (3, None), (5, None)]
    )
    assert read_report(tmp_path / "new", "gate_cases")["n_unparsed_lines"] == 3

    installs.import_gate_cases(
        spark, str(tmp_path / "new"), write_json_lines(tmp_path / "2", cases[:1])
    )
    assert read_table(spark, str(tmp_path / "new"), "gate_cases").count() == 1


def test_imported_word_lists_overwrite_by_name_and_fill_templates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, word_lists=[(1, "shop", "Old"), (2, "day", "Monday")]
    )
    entries = [
        {"list_name": "shop", "entry": entry} for entry in ("Épi", "Orb", "Orb", "")
    ]
    templates = [
        {
            "template_id": 1,
            "family": "general",
            "subject": "{shop}",
            "body": "{day}\nat {shop}",
        },
        {
            "template_id": 2,
            "family": "bank",
            "subject": "{a",
            "body": "b} {nothing} {Shop}",
        },
    ]
    sources = write_json_lines(tmp_path / "t", templates, "?"), write_json_lines(
        tmp_path / "l", entries
    )
    validation_df = installs.import_notice_templates(spark, data_dir, *sources)
    assert [row[4:] for row in sorted(collect_rows(validation_df))] == [
        (["day", "shop"], [], 2, True),
        (["Shop", "nothing"], ["Shop", "nothing"], 0, False),
    ]
    assert read_word_lists(spark, data_dir).distinct("shop", "day") == [
        "Monday",
        "Orb",
        "Épi",
    ]
    notices_df = supplements.preview_notices(spark, data_dir).select("text")
    assert_same_rows(notices_df, [("Orb Monday at Orb",), ("Épi Monday at Épi",)])


def test_link_jobs_accept_imported_suffix_rules(spark, tmp_path):
    text = "http://www.gatosx.shop http://a.b.c.CK http://www.ck http://me.blog.test http://1.2.3.4"
    inbox = [(1, START, None, None, None, text)]
    data_dir = write_tables(tmp_path, **make_edge_case_tables() | {"inbox": inbox})
    lines = [
        "\ufeff// comment",
        "",
        " SHOP and a remark",
        "*.ck",
        "!www.ck",
        "test",
        "test",
        "4",
    ]
    source = write_json_lines(
        tmp_path / "list", [], *lines, installs.PRIVATE_SUFFIXES_MARKER, "*.test"
    )
    installs.import_suffix_rules(spark, data_dir, source)
    assert read_report(tmp_path, "suffix_rules") == {
        "n_plain": 3,
        "n_wildcard": 1,
        "n_exception": 1,
    }

    comparison_df = links.compare_suffix_rules(spark, data_dir, data_dir)
    assert_same_rows(
        comparison_df.select("rule", "domain", "changed"),
        [
            ("SHOP", "gatosx.shop", True),
            ("*.ck", "b.c.ck", True),
            ("!www.ck", "www.ck", True),
            ("test", "blog.test", False),
            (None, None, False),
        ],
    )
    features = (
        links.url_features(spark, data_dir, rules_dir).first()
        for rules_dir in (None, data_dir)
    )
    assert [row.domain_typosquatting_score for row in features] == [0, 0.833]
    with pytest.raises(UnusableDataError, match="no suffix rule"):
        installs.import_suffix_rules(
            spark, data_dir, write_json_lines(tmp_path / "none", [], "// only")
        )


def test_validated_supplements_replace_extra_emails_table(spark, tmp_path):
    rows = [
        (1, "legit_notices", LEGITIMATE_TEXTS[0], 0),
        (2, "legit_notices", PHISHING_TEXTS[0], 0),
    ]
    data_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"extra_emails": rows}
    )
    supplements.vet_supplements(spark, data_dir, data_dir)
    assert collect_rows(read_table(spark, data_dir, "extra_emails")) == rows[:1]
    (stats,) = read_report(tmp_path, "extra_emails")
    assert (
        stats["n_read"],
        stats["n_accepted"],
        stats["risky_link"],
        stats["blank"],
    ) == (2, 1, 1, 0)


def test_folder_sync_scores_only_new_or_changed_files(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "mail"
    output = str(tmp_path / "verdicts")
    input_dir.mkdir()

    def write_and_sync(**files):
        for name, text in files.items():
            (input_dir / name).write_text(text)
        verdicts_df = scoring.sync_folder_verdicts(
            spark, odd_dir, str(input_dir), output
        )
        metadata = store.read_version_metadata(
            spark, store.require_latest_version(spark, output)
        )
        rows = collect_rows(
            verdicts_df.select("file_name", "first_run", "last_run", "verdict")
        )
        return sorted(rows), (
            metadata["n_found"],
            metadata["n_scored"],
            metadata["n_unchanged"],
        )

    assert write_and_sync(same=LEGITIMATE_TEXTS[0], _growing="")[1] == (2, 2, 0)
    expected = [("_growing", 1, 2, "phishing"), ("new", 2, 2, "legitimate")]
    expected.append(("same", 1, 1, "legitimate"))
    assert write_and_sync(
        same=LEGITIMATE_TEXTS[0], _growing=PHISHING_TEXTS[0], new=""
    ) == (expected, (3, 2, 1))
    assert write_and_sync() == (expected, (3, 0, 3))
