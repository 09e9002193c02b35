"""Tests for the corpus query CLI, using synthetic documents."""

from lurescope.llm.__main__ import main
from lurescope.sources import store
from tests.helpers import collect_rows
from tests.llm.support import write_table


def test_publishes_query_result_once_input_tables_exist(spark, tmp_path, capsys):
    output = str(tmp_path / "found")
    argv = ["benchmark-contamination", "--data-dir", str(tmp_path), "--output", output]
    write_table(tmp_path, "documents", [(7, "say: one two three", "en", "feed", 18)])
    assert main(argv) == 1
    assert "benchmark" in capsys.readouterr().err

    write_table(tmp_path, "benchmark", [(1, "One, two, three!")])
    assert main(argv) == 0
    assert collect_rows(store.read_published(spark, output)) == [(7, 1, 1.0)]
