"""Merging rows from multiple origins into a corpus deduplicated by text."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.labels import class_counts, is_phishing
from lurescope.functions.text import digest
from lurescope.operators.corpus import deduplicate_by_text
from lurescope.operators.splits import filter_usable_rows

_ID_COLUMNS = {
    "raw": "raw_id",
    "files": "file_id",
    "json": "file_id",
    "extra": "extra_id",
}


def _candidates(origin: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(origin == "extra").alias("is_supplement"),
        F.lit(origin).alias("origin"),
        F.col(_ID_COLUMNS[origin]).alias("origin_id"),
        "record_no" if "record_no" in df.columns else F.lit(1).alias("record_no"),
        "source" if "source" in df.columns else F.lit(origin).alias("source"),
        "text",
        "label",
    )


def _email_id() -> Column:
    """Encode a row's position in its origin as a surrogate key that is unique within the corpus.

    Falls back to a hash only on overflow: beyond 2^62 for an email id or 2^31 for a file id.
    """
    is_from_file = F.col("origin").isin("files", "json")
    base_id = F.try_multiply("origin_id", F.when(is_from_file, 2**32).otherwise(2))
    offset = 2 * (F.col("record_no").cast("long") - 1) + F.col("is_supplement").cast(
        "int"
    )
    return F.coalesce(F.try_add(base_id, offset), F.xxhash64("origin_id", offset))


def assemble_corpus(
    origin: str, base_df: DataFrame, supplement_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union base and supplements and deduplicate by text, preferring base rows, then earlier rows.

    `email_id` is derived from the row's origin, so it is stable across rebuilds.
    """
    supplement_candidates = [
        _candidates("extra", df.withColumnRenamed("branch", "source"))
        for df in supplement_dfs
    ]
    candidates_df = reduce(
        DataFrame.unionByName, supplement_candidates, _candidates(origin, base_df)
    )
    return (
        deduplicate_by_text(candidates_df, "is_supplement", "origin_id", "record_no")
        .withColumn("email_id", _email_id())
        .drop("digest", "is_supplement")
    )


def build_initial_rows(corpus_df: DataFrame) -> DataFrame:
    """Return a corpus's distinct texts in the `compute_upserts` schema, for the initial load."""
    deduplicated_df = deduplicate_by_text(
        filter_usable_rows(corpus_df).select("email_id", "text", "label"), "email_id"
    )
    zero_count = F.lit(0).cast("bigint")
    return deduplicated_df.withColumnRenamed("email_id", "origin_id").withColumns(
        {"origin": F.lit("corpus"), "n_incoming": zero_count, "n_disagree": zero_count}
    )


def compute_upserts(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute the inserts and count updates that an incremental batch makes to a stored corpus.

    Existing texts keep their origin and label. The stored `text` column is never read.
    """
    incoming_df = deduplicate_by_text(batch_df, "raw_id", tallies=class_counts())
    existing_df = stored_df.select(
        "digest", F.struct("origin", "origin_id", "label").alias("known")
    )
    incoming_metadata = F.struct(
        F.lit("raw").alias("origin"), F.col("raw_id").alias("origin_id"), "label"
    )
    n_phish = F.col("n_phish")
    n_legit = F.col("n_legit")
    return (
        incoming_df.join(existing_df, "digest", "left")
        .withColumn("owner", F.coalesce("known", incoming_metadata))
        .select("digest", "owner.*", "text", n_phish, n_legit)
        .withColumn("n_incoming", n_phish + n_legit)
        .withColumn("n_disagree", F.when(is_phishing(), n_legit).otherwise(n_phish))
        .drop("n_phish", "n_legit")
    )


def fold_copies(partial: DataFrame) -> DataFrame:
    """Keep the lowest-`raw_id` row per text and sum `n_copies`. Results can be re-aggregated."""
    first_row = F.min(F.struct("raw_id", "source", "text", "label")).alias("first")
    aggregated_df = partial.groupBy(digest("text")).agg(
        first_row, F.sum("n_copies").alias("n_copies")
    )
    return aggregated_df.select("first.*", "n_copies")
