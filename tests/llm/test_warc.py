"""WARC round-trip tests across different payloads and split sizes."""

import gzip
import hashlib

import pytest

from lurescope.llm import warc
from lurescope.llm.queries import warc_round_trip
from lurescope.llm.statements import PAGE_RECORDS_SQL
from lurescope.llm.warc_records import Capture, format_record, gzip_member
from tests.helpers import assert_same_rows, make_df
from tests.llm.support import run_sql, with_dummy_columns, write_table

DATE = "2026-01-01T00:00:00Z"
PAGES_SCHEMA = "page_id long, url string, html string"


def record(page_id, payload=b"inner"):
    return format_record(Capture(page_id, "http://a.example/"), payload, None, DATE)


def test_round_trip_matches_sql_on_edge_case_pages(spark, tmp_path):
    large, small = "é" * 500, "é" * 499 + "x"
    pages = [(i, f"http://a.example/{i}", large if i % 2 else small) for i in range(7)]
    pages += [
        (5, "http://b.example/", large),
        (None, None, large),
        (8, "a\r\n\r\nb ü", None),
    ]
    pages += [
        (9, "", ""),
        (9, "", ""),
        (10, "u", "long " * 500_000),
        (2**63 - 1, "u", "\r\n\r\n"),
    ]
    input_dir = write_table(tmp_path, "pages", pages)
    expected = run_sql(PAGE_RECORDS_SQL, input_dir)
    assert [row[4] for row in expected if row[3] == "revisit"] == [5, 5, 5]
    assert_same_rows(warc_round_trip(spark, input_dir), expected)


def test_round_trip_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        warc_round_trip(spark, sample_dir), run_sql(PAGE_RECORDS_SQL, sample_dir)
    )


def test_records_embedded_in_payload_are_candidates_but_not_returned(spark, tmp_path):
    # The last embedded record ends with its enclosing record, so a real record directly follows it.
    embedded = b"\r\n\r\n" + b"".join(record(1000 + i) for i in range(12)).removesuffix(
        b"\r\n\r\n"
    )
    pages = [(i, "http://a.example/", f"{i}{embedded.decode()}") for i in range(3)]
    pages_df = with_dummy_columns(
        make_df(spark, pages, PAGES_SCHEMA), "payload", "content", "page"
    ).coalesce(1)
    archives = warc.write_warc(pages_df, str(tmp_path / "plain"), compress=False)
    assert warc.find_candidate_records(archives, 1500).count() == 3 * 13
    records = warc.read_warc(spark, str(tmp_path / "plain"), split_bytes=1500)
    assert_same_rows(records.selectExpr("page_id", "url", "string(payload)"), pages)


def test_reads_external_archives_with_nested_gzip_members_and_corruption(
    spark, tmp_path
):
    nested = b"".join(gzip_member(record(1000 + i)) for i in range(9))
    members = [gzip.compress(record(i, nested), compresslevel=0) for i in range(3)]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(members))
    # Deliberately write one truncated file and one corrupt file.
    (tmp_path / "cut.warc").write_bytes(record(10) + record(11)[:-9])
    (tmp_path / "junk.warc").write_bytes(b"no archive\r\n\r\n" + record(12))
    records = warc.read_warc(spark, str(tmp_path), split_bytes=2500)
    expected = [(i, "response", sum(map(len, members[:i])), nested) for i in range(3)]
    expected += [
        (10, "response", 0, b"inner"),
        (None, "damaged", len(record(10)), None),
    ]
    expected += [(None, "damaged", 0, None)]
    assert_same_rows(
        records.select("page_id", "record_type", "offset", "payload"), expected
    )


def test_revisits_omit_payload_and_resolve_to_original_response(spark, tmp_path):
    html = "same " * 400
    pages_df = make_df(
        spark, [(i, f"http://a.example/{i}", html) for i in range(4)], PAGES_SCHEMA
    )
    assert warc.write_warc(pages_df, str(tmp_path / "out"), file_bytes=1).count() == 4
    stored = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.gz")
    )
    assert stored.count(html.encode()) == 1

    resolved = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path / "out")))
    digest = hashlib.sha1(html.encode()).hexdigest()
    expected = [(i, 3 if i < 3 else None, digest, html.encode()) for i in range(4)]
    assert_same_rows(
        resolved["page_id", "refers_to", "declared_digest", "payload"], expected
    )


@pytest.mark.parametrize("compress", [True, False])
def test_empty_input_returns_no_records(spark, tmp_path, compress):
    warc.write_warc(
        make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"), compress=compress
    )
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0
