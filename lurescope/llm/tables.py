"""Schemas and readers for the corpus input tables, and tokenizer path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import spread
from lurescope.errors import MissingInput
from lurescope.sources.tables import require_tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        *require_tables(spark, data_dir, name)
    )


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and partition it for text processing, which costs far more than the scan."""
    return spread(read_table(spark, data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInput(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)
