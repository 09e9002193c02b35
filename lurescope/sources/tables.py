"""Input tables, each stored as a Parquet file or folder `<name>.parquet` with a declared schema."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import collect_bounded, spread
from lurescope.errors import JobError, MissingInput
from lurescope.sources import store
from lurescope.word_lists import WordLists

MAX_WORD_LIST_ENTRIES = 200_000

SCHEMAS = {
    "inbox": (
        "message_id bigint, received_at timestamp, sent_at timestamp, sender string, "
        "receiver string, content string"
    ),
    "raw_emails": (
        "raw_id bigint, source string, sender string, receiver string, subject string, "
        "body string, label string"
    ),
    "landed_files": "file_id bigint, file_name string, content binary",
    "extra_emails": "extra_id bigint, branch string, text string, label int",
    "corpus": "email_id bigint, source string, lang string, text string, label int",
    "holdout_scores": (
        "email_id bigint, run_name string, scored_at timestamp, label int, margin double, "
        "score double, logits array<double>"
    ),
    "gate_cases": (
        "case_id bigint, case_group string, text string, max_risk double, min_risk double, "
        "forbidden array<string>"
    ),
    "word_lists": "entry_id bigint, list_name string, entry string",
    "suffix_rules": "entry string, rule string",
    "notice_templates": "template_id bigint, family string, subject string, body string",
    "model_terms": "term string, idf double, weights array<double>",
    "model_folds": (
        "fold_id bigint, text_intercept double, text_slope double, text_shift double, "
        "meta_means array<double>, meta_scales array<double>, meta_weights array<double>, "
        "meta_intercept double, meta_knots array<struct<x:double,y:double>>"
    ),
    "model_trees": (
        "node_id bigint, tree_id bigint, is_root boolean, feature string, threshold double, "
        "left_id bigint, right_id bigint, probability double"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Find a table in its latest installed version, then `folder`, then the latest job output."""
    if installed_version := store.find_latest_version(
        spark, f"{folder}/installed/{name}"
    ):
        return table_path(installed_version, name)
    if store.exists(spark, table_path(folder, name)):
        return table_path(folder, name)
    version = store.find_latest_version(spark, folder)
    return find_table(spark, version, name) if version else None


def require_tables(spark: SparkSession, folder: str, *names: str) -> list[str]:
    """Return the paths of the given tables, or raise an error listing all missing tables."""
    paths = [find_table(spark, folder, name) for name in names]
    missing = [name for name, path in zip(names, paths) if path is None]
    if missing:
        raise MissingInput(f"Missing in {folder}: {', '.join(missing)}.")
    return paths


def fingerprints(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, str | None]:
    """Map each table to its change-detection fingerprint, or to None if it is missing."""
    paths = {name: find_table(spark, folder, name) for name in names}
    return {
        name: path and store.fingerprint(spark, path) for name, path in paths.items()
    }


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        *require_tables(spark, folder, name)
    )


def create_table(rows: DataFrame, folder: str, name: str) -> None:
    """Write a new input table, or raise JobError if it already exists."""
    if find_table(rows.sparkSession, folder, name):
        raise JobError(f"{folder} already has a table {name}.")
    rows.write.parquet(table_path(folder, name))


@contextmanager
def replacing(rows: DataFrame, folder: str, name: str) -> Iterator[str]:
    """Install a new version of an input table and yield its folder for writing sidecar files."""
    with store.new_version(rows.sparkSession, f"{folder}/installed/{name}") as version:
        rows.write.parquet(table_path(version, name))
        yield version


def read_mail(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and distribute it across tasks, as text analysis costs far more than the scan."""
    return spread(read_table(spark, folder, name))


def read_word_lists(
    spark: SparkSession, folder: str, suffix_dir: str | None = None
) -> WordLists:
    """Read the word lists in `folder`. Suffix rules in `suffix_dir` override public_suffix."""
    df = read_table(spark, folder, "word_lists")
    entries = collect_bounded(df, MAX_WORD_LIST_ENTRIES, "word list entries")
    entries_by_list: dict[str, list[str]] = {}
    for row in entries.sort_by("entry_id").to_pylist():
        entries_by_list.setdefault(row["list_name"], []).append(row["entry"])
    if suffix_dir:
        rules = read_table(spark, suffix_dir, "suffix_rules")
        entries = collect_bounded(rules, MAX_WORD_LIST_ENTRIES, "suffix rules")
        entries_by_list["public_suffix"] = entries["entry"].to_pylist()
    return WordLists(entries_by_list)
