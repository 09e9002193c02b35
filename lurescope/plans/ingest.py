"""Jobs that ingest and audit labelled raw emails and landed files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import new_scratch_path
from lurescope.operators import corpus
from lurescope.operators.corpus import DEFAULT_RULES, ReadingRules
from lurescope.sources import datasets, store
from lurescope.sources.tables import read_mail, read_table

log = logging.getLogger(__name__)


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each source's raw label values map to normalized labels."""
    return corpus.count_label_variants(read_table(spark, data_dir, "raw_emails"))


def _read_raw(spark: SparkSession, data_dir: str, rules: ReadingRules) -> DataFrame:
    corpus.log_truncated_rows(read_table(spark, data_dir, "raw_emails"), rules)
    return read_mail(spark, data_dir, "raw_emails")


def read_valid_mail(
    spark: SparkSession, data_dir: str, rules: ReadingRules
) -> DataFrame:
    """Read the raw emails that have both text and a label."""
    return corpus.get_valid_rows(_read_raw(spark, data_dir, rules), rules)


def normalize_raw_emails(
    spark: SparkSession, data_dir: str, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Normalize each raw email to cleaned text and a binary label, or assign a rejection reason."""
    return corpus.normalize(_read_raw(spark, data_dir, rules), rules)


def source_class_rollup(
    spark: SparkSession, data_dir: str, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Count each source's rejected rows, valid rows by class, and rows left after deduplication."""
    return corpus.row_counts_by_source(normalize_raw_emails(spark, data_dir, rules))


def label_conflicts(
    spark: SparkSession, data_dir: str, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Find texts with conflicting source labels, where load order determines the final label."""
    return corpus.find_label_conflicts(read_valid_mail(spark, data_dir, rules))


def parse_landed_files(
    spark: SparkSession, data_dir: str, extensions: Sequence[str]
) -> DataFrame:
    """Parse records from the landed files that match one of the given extensions."""
    files_df = read_mail(spark, data_dir, "landed_files").where(
        datasets.has_extension(*extensions)
    )
    return datasets.parse_files(files_df)


def _import_records(parsed_df: DataFrame, output: str) -> DataFrame:
    with store.new_version(parsed_df.sparkSession, output) as version_dir:
        records_df = store.write_and_reload(parsed_df, f"{version_dir}/records.parquet")
        skipped_df = datasets.get_skipped_files(records_df)
        skipped_df.write.json(f"{version_dir}/skipped.json")
    if n_skipped := skipped_df.count():
        log.warning("Skipped %d file(s); see %s/skipped.json.", n_skipped, version_dir)
    return datasets.get_labelled_texts(records_df)


def load_dataset_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load texts and labels from all landed CSV and Parquet datasets, and report skipped files."""
    parsed_df = parse_landed_files(spark, data_dir, datasets.TABLE_EXTENSIONS)
    return _import_records(parsed_df, output or new_scratch_path(spark, "data-sets"))


def import_json_texts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load texts and labels from all landed JSON datasets, and save the raw records as Parquet."""
    parsed_df = parse_landed_files(spark, data_dir, datasets.JSON_EXTENSIONS)
    return _import_records(
        parsed_df, output or new_scratch_path(spark, "json-data-sets")
    )


def dataset_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file can be parsed and what data it contributes."""
    return datasets.audit_files(
        datasets.parse_files(read_mail(spark, data_dir, "landed_files"))
    )
