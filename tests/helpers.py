"""Helpers for building small test tables and comparing results."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescope.plans.sql import load_statement
from lurescope.sources.tables import SCHEMAS, table_path


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder, **tables):
    """Write each list of tuples as a single-file Parquet input table named after its keyword."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_path(folder, name))
    return str(folder)


def write_json_lines(path, records, *extra_lines):
    """Write records as JSON Lines, followed by `extra_lines` verbatim."""
    path.write_text("\n".join([*map(json.dumps, records), *extra_lines]))
    return str(path)


def add_file(folder, name, rows):
    """Add a Parquet file to an input table's directory to simulate an incoming feed."""
    table_dir = Path(table_path(folder, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a single-column function to `values` and return the results in input order."""
    df = make_df(spark, enumerate(values), f"at int, value {data_type}").repartition(2)
    return [
        result
        for _, result in sorted(collect_rows(df.select("at", column_fn(df["value"]))))
    ]


def _is_close(a, b):
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(result, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        return [
            f"{value:.6f}" if isinstance(value, float) else str(value) for value in row
        ]

    actual_rows = sorted(collect_rows(result), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    differences = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b)
    ]
    assert not differences, f"{len(differences)} rows differ, first {differences[0]}"
    assert len(actual_rows) == len(expected_rows)


def run_statement(name, data_dir):
    """Run a job's SQL statement in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if Path(table_path(data_dir, table)).exists():
                conn.read_parquet(table_path(data_dir, table)).create_view(table)
        return conn.sql(load_statement(name)).fetchall()


def read_json_output(folder):
    """Read the records from all Spark JSON part files under `folder`, recursively."""
    parts = Path(folder).rglob("part-*.json")
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise SimulatedCrash
