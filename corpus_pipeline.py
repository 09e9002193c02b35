"""Five-stage pipeline that turns raw documents into token ids for language-model training.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve their input columns. Nulls, duplicate rows and empty tables are handled by the
underlying operators; see each stage's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import new_scratch_path, spread
from lurescope.llm import language
from lurescope.llm.arrays import sanitize_text
from lurescope.llm.decontamination import drop_contaminated
from lurescope.llm.pii import pseudonymize
from lurescope.llm.queries import load_default_codec, get_surrogate_key
from lurescope.llm.simhash import drop_near_duplicates
from lurescope.llm.tables import read_table
from lurescope.sources.store import write_and_reload


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Correct `lang` and drop documents that cannot be confidently assigned a known language.

    Null texts and texts with no words are dropped. Known languages are the `lang` values in `docs`.
    """
    docs = spread(docs)
    return language.filter_identified_docs(
        docs, language.fit_text_model(docs, "text", "lang")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(spread(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(spread(docs), read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for changed texts. Keeps every row."""
    metadata = F.struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    df = pseudonymize(
        spread(docs.select("text", metadata.alias("row"))), get_surrogate_key(spark)
    )
    n_chars = F.when(F.size("replacements") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns |= {"text": F.col("text"), "n_chars": n_chars}
    return df.select(*(column.alias(name) for name, column in columns.items()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and check that it round-trips. Null texts get no token ids."""
    encoded = load_default_codec(spark).round_trip("text").alias("coded")
    return (
        spread(docs)
        .select("doc_id", "lang", "source", "text", encoded)
        .select(
            "doc_id",
            "lang",
            "source",
            F.col("coded.ids").alias("token_ids"),
            F.size("coded.ids").cast("long").alias("n_tokens"),
            (F.col("coded.decoded") == sanitize_text("text")).alias("round_trips"),
        )
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table, writing each stage's result under `output`."""
    output_dir = output or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}.parquet"
        )
    return docs
