"""Train a candidate cascade from raw datasets and decide whether to release it."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import collect_bounded
from lurescope.operators.corpus import DEFAULT_RULES, ReadingRules
from lurescope.operators.gate import MAX_CASE_GROUPS, is_probe
from lurescope.plans.releases import cascade_regression_gate
from lurescope.plans.retraining import TRAINING_STAGES, RetrainingPipeline
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources import store
from lurescope.sources.bundle import publish_bundle
from lurescope.sources.tables import find_table, read_table


class RolloutResult(NamedTuple):
    released: bool
    cases: DataFrame
    report_path: str


def _get_case_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str, prefix: str
) -> DataFrame:
    """Return each gate case's risk score and pass flag; both are null if no bundle exists yet."""
    if find_table(spark, model_dir, "model_trees"):
        outcomes = cascade_regression_gate(spark, data_dir, model_dir)
    else:
        null_cols = {
            "risk_score": F.lit(None).cast("double"),
            "passed": F.lit(None).cast("boolean"),
        }
        outcomes = (
            read_table(spark, data_dir, "gate_cases")
            .where(~is_probe())
            .withColumns(null_cols)
        )
    renames = {"risk_score": f"{prefix}_risk", "passed": f"{prefix}_passed"}
    return outcomes.select("case_id", "case_group", *renames).withColumnsRenamed(
        renames
    )


def _failures_by_group(comparison: DataFrame) -> list[dict]:
    counts = comparison.groupBy("case_group").agg(
        F.count("*").alias("n_cases"),
        F.count_if(~F.col("stored_passed")).alias("stored_failures"),
        F.count_if(~F.col("new_passed")).alias("new_failures"),
    )
    return (
        collect_bounded(counts, MAX_CASE_GROUPS, "case groups")
        .sort_by("case_group")
        .to_pylist()
    )


def roll_out(
    workspace: Workspace, data_dir: str, rules: ReadingRules = DEFAULT_RULES
) -> RolloutResult:
    """Train a candidate and promote it to the `service` bundle if it passes every gate case.

    A workspace without a `service` bundle is initialized with the bundle in `data_dir`, if any.
    """
    spark = workspace.spark
    service_dir = f"{workspace.root}/service"
    if store.find_latest_version(spark, service_dir) is None and find_table(
        spark, data_dir, "model_trees"
    ):
        publish_bundle(spark, data_dir, service_dir)
    baseline_df = _get_case_outcomes(spark, data_dir, service_dir, "stored")
    RetrainingPipeline(workspace, data_dir, rules).resume(TRAINING_STAGES)
    candidate = workspace.require("meta_model")
    candidate_df = _get_case_outcomes(
        spark, data_dir, candidate["meta_model"], "new"
    ).drop("case_group")

    with workspace.publish("decision", candidate) as version_dir:
        comparison = store.write_and_reload(
            baseline_df.join(candidate_df, "case_id"), f"{version_dir}/cases.parquet"
        )
        groups = _failures_by_group(comparison)
        released = bool(groups) and not any(group["new_failures"] for group in groups)
        store.write_json(
            spark,
            f"{version_dir}/report.json",
            {"released": released, "groups": groups},
        )
    if released:
        publish_bundle(spark, candidate["meta_model"], service_dir)

    regressed = F.col("stored_passed") & ~F.col("new_passed")
    decision_df = comparison.withColumns(
        {"regressed": regressed, "released": F.lit(released)}
    )
    live_df = _get_case_outcomes(spark, data_dir, service_dir, "live").select(
        "case_id", "live_risk"
    )
    return RolloutResult(
        released, decision_df.join(live_df, "case_id"), f"{version_dir}/report.json"
    )


def release_cascade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ReadingRules = DEFAULT_RULES,
) -> DataFrame:
    """Retrain, compare with the current cascade per gate case, and release only if all pass."""
    return roll_out(Workspace.at(spark, output), data_dir, rules).cases
