"""Shared helpers for the corpus operator tests. All texts here are synthetic."""

import os
import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from lurescope.llm.tables import SCHEMAS
from lurescope.sources.tables import table_path
from tests.helpers import make_arrow_table, make_df

LETTERS = "abcdefghiklmnoprstu"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's  two   spaces \n\n and we'll see\u00a0a no-break space ",
    "Ünïcödé, 日本語のテキスト, emoji 👩‍👩‍👧 and e\u0301",
    "<|endoftext|> is only text here",
    "nul \x00 and \x1c separators \u2003 too",
    "x" * 20_000,
]


def random_words(n, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(LETTERS, k=rng.randint(3, 8))) for _ in range(n)]


def random_text(n_words, seed):
    return " ".join(random_words(n_words, seed))


def make_documents_df(spark, texts, *conflicting_columns):
    """Build documents with IDs starting at 0 and a dummy column for each conflicting name."""
    return with_dummy_columns(
        make_df(spark, enumerate(texts), "doc_id long, text string"),
        *conflicting_columns,
    )


def with_dummy_columns(df, *names):
    return df.repartition(2).selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def write_table(folder, name, rows):
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_path(folder, name))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def run_sql(statement, folder):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if os.path.exists(table_path(folder, name)):
                conn.read_parquet(table_path(folder, name)).create_view(name)
        return conn.sql(statement).fetchall()


def find_connected_components(ids, has_edge):
    """Return the minimum non-null ID in each node's component, using breadth-first search.

    `has_edge` takes two indices into `ids`.
    """
    min_ids, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for i in component:
            neighbors = {j for j in unvisited if has_edge(i, j)}
            unvisited -= neighbors
            component += neighbors
        non_null_ids = [ids[i] for i in component if ids[i] is not None]
        min_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_ids[i] for i in range(len(ids))]


def multisets_equal(actual, expected):
    return Counter(actual) == Counter(expected)
