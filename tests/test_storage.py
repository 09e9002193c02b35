"""Tests that output publishing and table upserts are atomic."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lurescope.errors import MissingInput
from lurescope.sources import store
from lurescope.sources.upserts import ChangeLogTable, DayPartitionedTable
from tests.helpers import SimulatedCrash, assert_same_rows, make_df, stop

SCHEMA = "key int, day date, value string"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture(params=[DayPartitionedTable, ChangeLogTable])
def table(request, spark, tmp_path):
    return request.param(spark, str(tmp_path), SCHEMA, ["key"])


def test_failed_write_preserves_published_table(spark, tmp_path):
    with pytest.raises(MissingInput):
        store.read_published(spark, str(tmp_path))
    store.publish(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        store.publish(
            spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()),
            str(tmp_path),
        )
    assert store.read_published(spark, str(tmp_path)).count() == 1
    store.publish(spark.range(3), str(tmp_path))
    assert store.read_published(spark, str(tmp_path)).count() == 3


def test_upsert_inserts_and_updates_rows(spark, table):
    assert_same_rows(table.read(), [])
    table.upsert(
        make_df(spark, [(1, MONDAY, "a"), (2, TUESDAY, "a"), (3, TUESDAY, "a")], SCHEMA)
    )
    table.upsert(make_df(spark, [(3, TUESDAY, "b"), (4, TUESDAY, "b")], SCHEMA))
    table.upsert(make_df(spark, [(4, TUESDAY, None)], SCHEMA))
    table.upsert(make_df(spark, [], SCHEMA))
    assert_same_rows(
        table.read(),
        [(1, MONDAY, "a"), (2, TUESDAY, "a"), (3, TUESDAY, "b"), (4, TUESDAY, None)],
    )


def test_upsert_that_crashes_before_commit_is_not_visible(spark, table, monkeypatch):
    old_rows = [(1, MONDAY, "old")]
    new_rows = [(1, MONDAY, "new"), (2, TUESDAY, "new")]
    table.upsert(make_df(spark, old_rows, SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store, "write_json", stop)
        table.upsert(make_df(spark, new_rows, SCHEMA))
    assert_same_rows(table.read(), old_rows)
    table.upsert(make_df(spark, new_rows, SCHEMA))
    assert_same_rows(table.read(), new_rows)


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, [(1, MONDAY, "a"), (2, TUESDAY, "a")], SCHEMA))
    original_files = table.read([MONDAY]).inputFiles()
    table.upsert(make_df(spark, [(2, TUESDAY, "b")], SCHEMA))
    assert table.read([MONDAY]).inputFiles() == original_files != []


def test_change_log_is_compacted_after_max_changes(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    for step in range(5):
        table.upsert(
            make_df(spark, [(0, MONDAY, str(step)), (step + 1, MONDAY, "x")], SCHEMA)
        )
    assert_same_rows(
        table.read(), [(0, MONDAY, "4"), *((key, MONDAY, "x") for key in range(1, 6))]
    )
    assert table.note()["builds_on"] == ["v00000004"]
