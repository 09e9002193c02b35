"""Resumable end-to-end pipeline from raw email datasets to inbox predictions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.operators.cascade import (
    GUARD_STAGES,
    predict_messages,
    with_explanations,
)
from lurescope.operators.corpus import DEFAULT_RULES, ReadingRules
from lurescope.operators.quality import grade_corpus
from lurescope.plans.corpora import write_corpus
from lurescope.plans.stages import meta_stage, text_stage, url_stage
from lurescope.plans.stages.split_stage import TrainingSet, get_or_create_split
from lurescope.plans.stages.workspace import Inputs, Workspace
from lurescope.sources import store
from lurescope.sources.bundle import load_cascade
from lurescope.sources.tables import fingerprints, read_mail

log = logging.getLogger(__name__)

TRAINING_STAGES = ("corpus", "split", "text_model", "url_model", "meta_model")
STAGES = (*TRAINING_STAGES, "predictions")


@dataclass(frozen=True)
class RetrainingPipeline:
    """Pipeline over one data directory and workspace, with a method named after each stage."""

    workspace: Workspace
    data_dir: str
    rules: ReadingRules = DEFAULT_RULES

    def _tables(self, *names: str) -> Inputs:
        return fingerprints(self.workspace.spark, self.data_dir, *names)

    def _inputs(self, stage: str) -> Inputs:
        match stage:
            case "corpus":
                tables = self._tables(
                    "raw_emails", "landed_files", "extra_emails", "word_lists"
                )
                return {**tables, "rules": repr(self.rules)}
            case "text_model" | "url_model":
                return self.workspace.require("split")
            case "meta_model":
                return self.workspace.require("text_model", "url_model")
            case _:
                return {**self.workspace.require("meta_model"), **self._tables("inbox")}

    def _corpus_dir(self) -> str:
        return self.workspace.require("corpus")["corpus"]

    def _training_set(self) -> TrainingSet:
        return TrainingSet.load(self.workspace, self._corpus_dir(), self.data_dir)

    def corpus(self) -> None:
        spark = self.workspace.spark
        with self.workspace.publish("corpus", self._inputs("corpus")) as version_dir:
            corpus_df = write_corpus(
                spark, self.data_dir, version_dir, rules=self.rules
            )
            quality = grade_corpus(corpus_df).first()
            store.write_json(spark, f"{version_dir}/quality.json", quality.asDict())

    def split(self) -> None:
        get_or_create_split(self.workspace, self._corpus_dir())

    def text_model(self) -> None:
        text_stage.run(self._training_set())

    def url_model(self) -> None:
        url_stage.run(self._training_set())

    def meta_model(self) -> None:
        meta_stage.run(self._training_set())

    def predictions(self) -> None:
        spark = self.workspace.spark
        inputs = self._inputs("predictions")
        cascade = load_cascade(spark, self.data_dir, inputs["meta_model"])
        predictions = predict_messages(
            read_mail(spark, self.data_dir, "inbox"), cascade
        )
        with self.workspace.publish("predictions", inputs) as version_dir:
            with_explanations(predictions).write.parquet(version_dir)

    def run(self, stages: Sequence[str]) -> None:
        """Run the given stages, even if they have already completed."""
        for stage in stages:
            log.info("Running stage %s.", stage)
            getattr(self, stage)()

    def _is_done(self, stage: str) -> bool:
        # The split stage always runs because it does its own check for corpus changes.
        version_dir = stage != "split" and self.workspace.finished(
            stage, self._inputs(stage)
        )
        if version_dir and stage == "corpus":
            report = store.read_json(self.workspace.spark, f"{version_dir}/report.json")
            return not report["failed_branches"]
        return bool(version_dir)

    def resume(self, stages: Sequence[str] = STAGES) -> None:
        """Run the stages that have not fully completed for their current inputs."""
        for stage in stages:
            if not self._is_done(stage):
                self.run([stage])


def retrain_cascade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ReadingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the corpus, train all three models on a shared split, and score the inbox.

    If `output` is the workspace of an interrupted run, resume after the last completed stage.
    """
    workspace = Workspace.at(spark, output)
    RetrainingPipeline(workspace, data_dir, rules).resume()
    exit_stage = F.col("exit_stage")
    guard = F.when(exit_stage.isin(*GUARD_STAGES), exit_stage).otherwise("none")
    return spark.read.parquet(workspace.require("predictions")["predictions"]).select(
        "message_id",
        guard.alias("guard"),
        "verdict",
        "risk_score",
        "stage1_score",
        "reasons",
    )
