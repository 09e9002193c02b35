"""Jobs that build, extend and export the training corpus."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import new_scratch_path
from lurescope.errors import MissingInput
from lurescope.functions.labels import class_counts
from lurescope.operators import merging
from lurescope.operators.corpus import DEFAULT_RULES, ReadingRules
from lurescope.plans.ingest import parse_landed_files, read_valid_mail
from lurescope.plans.supplements import read_supplements
from lurescope.sources import datasets, store
from lurescope.sources.corpus_csv import read_corpus_csv, write_corpus_csv
from lurescope.sources.tables import find_table, read_mail, table_path
from lurescope.sources.upserts import ChangeLogTable

log = logging.getLogger(__name__)

MERGED_CORPUS_SCHEMA = (
    "digest binary, origin string, origin_id bigint, text string, label int, "
    "n_incoming bigint, n_disagree bigint"
)

_FILE_ORIGINS = {"files": datasets.TABLE_EXTENSIONS, "json": datasets.JSON_EXTENSIONS}


def _read_base_rows(
    spark: SparkSession, data_dir: str, rules: ReadingRules
) -> tuple[str, DataFrame]:
    """Return the first non-empty origin and its rows: raw emails, landed tables or landed JSON."""
    if find_table(spark, data_dir, "raw_emails"):
        base_df = read_valid_mail(spark, data_dir, rules)
        if not base_df.isEmpty():
            return "raw", base_df
    log.warning("The collections yield no row; falling back to the landed files.")
    if find_table(spark, data_dir, "landed_files"):
        for origin, extensions in _FILE_ORIGINS.items():
            base_df = datasets.get_labelled_texts(
                parse_landed_files(spark, data_dir, extensions)
            )
            if not base_df.isEmpty():
                return origin, base_df
    raise MissingInput(
        f"Neither collections nor landed files in {data_dir} hold a usable row."
    )


def write_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    switched_off: Collection[str] = (),
    rules: ReadingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the corpus and write corpus.parquet, emails.csv and report.json to a new directory."""
    origin, base_df = _read_base_rows(spark, data_dir, rules)
    supplements = read_supplements(spark, data_dir, switched_off)
    corpus_df = merging.assemble_corpus(origin, base_df, supplements.parts)
    stored_df = store.write_and_reload(corpus_df, table_path(output_dir, "corpus"))
    write_corpus_csv(stored_df.select("text", "label"), f"{output_dir}/emails.csv")
    report = {
        **stored_df.agg(F.count("*").alias("total"), *class_counts()).first().asDict(),
        "base": origin,
        "switched_off_branches": sorted(switched_off),
        "failed_branches": supplements.failed,
    }
    store.write_json(spark, f"{output_dir}/report.json", report)
    log.info("Wrote a corpus to %s: %s", output_dir, report)
    return stored_df


def build_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    switched_off: Collection[str] = (),
    rules: ReadingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the training corpus from the preferred source and supplements, deduplicated by text."""
    with store.new_version(
        spark, output or new_scratch_path(spark, "corpus")
    ) as version_dir:
        stored_df = write_corpus(spark, data_dir, version_dir, switched_off, rules)
    return stored_df.select("origin", "origin_id", "record_no", "text", "label")


def merge_corpus_increment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ReadingRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert raw emails into the stored corpus, adding new texts and preserving existing labels.

    A new table at `output` is seeded from the corpus in `data_dir`. Each row's counts come from
    the latest increment that contained its text.
    """
    table_root = output or new_scratch_path(spark, "merged-corpus")
    target = ChangeLogTable(spark, table_root, MERGED_CORPUS_SCHEMA, ["digest"])
    if store.find_latest_version(spark, table_root) is None:
        target.upsert(merging.build_initial_rows(read_mail(spark, data_dir, "corpus")))
    increment_df = read_valid_mail(spark, data_dir, rules)
    target.upsert(merging.compute_upserts(target.read(), increment_df))
    return target.read().drop("digest")


def corpus_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the corpus to CSV and read it back as a training job would, with texts unchanged."""
    corpus_df = read_mail(spark, data_dir, "corpus").select("email_id", "text", "label")
    with store.new_version(
        spark, output or new_scratch_path(spark, "corpus-csv")
    ) as version_dir:
        write_corpus_csv(corpus_df, version_dir)
    return read_corpus_csv(
        spark, version_dir, "email_id bigint, text string, label int"
    )
