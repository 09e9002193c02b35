"""Jobs that import custom regression test cases, templates and suffix rules from files.

Each job writes to `data_dir`, which need not exist yet, and can be rerun to replace its previous
output. A quarantine table and a report.json are written alongside the imported table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import collect_bounded, materialize
from lurescope.errors import MissingInput, UnusableDataError
from lurescope.operators.gate import MAX_CASE_GROUPS, with_case_status
from lurescope.operators.notices import with_template_slots
from lurescope.operators.relational import running_totals
from lurescope.sources import store
from lurescope.sources.json_lines import read_json_lines
from lurescope.sources.tables import (
    SCHEMAS,
    find_table,
    read_table,
    read_word_lists,
    replacing,
)

log = logging.getLogger(__name__)

PRIVATE_SUFFIXES_MARKER = "// ===BEGIN PRIVATE DOMAINS==="


def _write_install_report(spark: SparkSession, output_dir: str, report: dict) -> None:
    store.write_json(spark, f"{output_dir}/report.json", report)
    log.info("Installed %s: %s", output_dir, report)


def _quarantine(
    output_dir: str, rejected_df: DataFrame, malformed_df: DataFrame
) -> int:
    """Quarantine rejected rows (with a `status`) and malformed lines; return the latter's count."""
    unparsed_df = malformed_df.withColumn("status", F.lit("unparsed"))
    quarantine_df = rejected_df.unionByName(unparsed_df, allowMissingColumns=True)
    quarantine_df.write.parquet(f"{output_dir}/quarantine.parquet")
    return malformed_df.count()


def import_gate_cases(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Import regression test cases from JSON Lines, quarantining those that no model could pass."""
    schema = SCHEMAS["gate_cases"]
    cases_df, malformed_df = read_json_lines(
        spark, source, schema, "case_id", "case_group"
    )
    cases_df = materialize(with_case_status(cases_df))
    is_installed = F.col("status") == "installed"
    counts_df = (
        cases_df.groupBy("case_group", "status").count().orderBy("case_group", "status")
    )
    with replacing(
        cases_df.where(is_installed).drop("status"), data_dir, "gate_cases"
    ) as output_dir:
        report = {
            "cases": collect_bounded(
                counts_df, MAX_CASE_GROUPS, "case groups"
            ).to_pylist(),
            "n_unparsed_lines": _quarantine(
                output_dir, cases_df.where(~is_installed), malformed_df
            ),
        }
        _write_install_report(spark, output_dir, report)
    return cases_df


def import_word_lists(spark: SparkSession, data_dir: str, source: str) -> None:
    """Import word lists from JSON Lines, replacing only the existing lists with matching names."""
    schema = SCHEMAS["word_lists"]
    entries_df, malformed_df = read_json_lines(
        spark, source, schema, "list_name", "entry"
    )
    rejected_df = entries_df.where("entry = ''").withColumn(
        "status", F.lit("empty_entry")
    )
    entries_df = entries_df.where("entry != ''")
    if find_table(spark, data_dir, "word_lists"):
        existing_df = read_table(spark, data_dir, "word_lists")
        entries_df = entries_df.unionByName(
            existing_df.join(entries_df, "list_name", "anti")
        )
    numbered_df = running_totals(
        entries_df, [], ["list_name", "entry_id", "entry"], {"place": F.lit(1)}
    )
    renumbered_df = numbered_df.select(
        F.col("place").alias("entry_id"), "list_name", "entry"
    )
    with replacing(renumbered_df, data_dir, "word_lists") as output_dir:
        _write_install_report(
            spark,
            output_dir,
            {"n_unparsed_lines": _quarantine(output_dir, rejected_df, malformed_df)},
        )


def import_notice_templates(
    spark: SparkSession, data_dir: str, source: str, lists_source: str | None = None
) -> DataFrame:
    """Import templates and slot lists from JSON Lines, quarantining templates missing a list."""
    schema = SCHEMAS["notice_templates"]
    templates_df, malformed_df = read_json_lines(
        spark, source, schema, "template_id", "family"
    )
    if lists_source:
        import_word_lists(spark, data_dir, lists_source)
    validated_df = materialize(
        with_template_slots(templates_df, read_word_lists(spark, data_dir))
    )
    accepted_df = validated_df.where("installed").select(templates_df.columns)
    rejected_df = validated_df.where("NOT installed").withColumn(
        "status", F.lit("missing_list")
    )
    with replacing(accepted_df, data_dir, "notice_templates") as output_dir:
        report = {
            "n_installed": accepted_df.count(),
            "n_missing_a_list": rejected_df.count(),
            "n_unparsed_lines": _quarantine(output_dir, rejected_df, malformed_df),
        }
        _write_install_report(spark, output_dir, report)
    return validated_df


def import_suffix_rules(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Import the ICANN section of a Public Suffix List, for link jobs to use via `suffix_dir`."""
    if not store.exists(spark, source):
        raise MissingInput(f"There is nothing at {source}.")
    icann_section = F.substring_index("value", PRIVATE_SUFFIXES_MARKER, 1)
    rule_tokens = F.regexp_extract_all(
        icann_section, F.lit(r"(?m)^\ufeff?+\h*+(?!//)(\S++)"), 1
    )
    raw_rules_df = spark.read.text(source, wholetext=True).select(
        F.explode(rule_tokens).alias("rule")
    )
    entry = F.rtrim(F.lower("rule"), F.lit(".")).alias("entry")
    rules_df = raw_rules_df.groupBy(entry).agg(F.min("rule").alias("rule"))
    rules_df = materialize(rules_df.where("entry != ''"))

    is_exception = F.col("entry").startswith("!")
    is_wildcard = F.col("entry").contains("*")
    counts = rules_df.agg(
        F.count_if(~is_exception & ~is_wildcard).alias("n_plain"),
        F.count_if(~is_exception & is_wildcard).alias("n_wildcard"),
        F.count_if(is_exception).alias("n_exception"),
    ).first()
    if not any(counts):
        raise UnusableDataError(f"{source} holds no suffix rule.")
    with replacing(rules_df, data_dir, "suffix_rules") as output_dir:
        _write_install_report(spark, output_dir, counts.asDict())
    return rules_df
