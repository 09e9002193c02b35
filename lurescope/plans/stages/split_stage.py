"""The train/test split shared by all models in a workspace, and the training set built from it."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import materialize
from lurescope.operators.splits import SEED, Split, plan_split, filter_usable_rows
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources import store
from lurescope.sources.tables import (
    fingerprints,
    read_mail,
    read_table,
    read_word_lists,
)
from lurescope.word_lists import WordLists

_ASSIGNMENT_SCHEMA = (
    "email_id bigint, label int, split string, fold int, role string, meta_fold int"
)


def get_or_create_split(
    workspace: Workspace, corpus_dir: str, seed: int = SEED
) -> Split:
    """Return the workspace's split for this corpus and seed, creating and saving it if needed."""
    spark = workspace.spark
    usable_df = filter_usable_rows(read_table(spark, corpus_dir, "corpus")).select(
        "email_id", "label"
    )
    inputs = {**fingerprints(spark, corpus_dir, "corpus"), "seed": str(seed)}
    if existing_dir := workspace.finished("split", inputs):
        return Split(**store.read_json(spark, f"{existing_dir}/split.json"))
    usable_df = materialize(usable_df)
    split = plan_split(usable_df, seed)
    with workspace.publish("split", inputs) as version_dir:
        split.assign(usable_df).write.parquet(f"{version_dir}/assignment.parquet")
        store.write_json(spark, f"{version_dir}/split.json", asdict(split))
    return split


def read_split_assignment(workspace: Workspace) -> DataFrame:
    """Read the workspace's current split assignment for every usable row."""
    split_dir = workspace.require("split")["split"]
    return workspace.spark.read.schema(_ASSIGNMENT_SCHEMA).parquet(
        f"{split_dir}/assignment.parquet"
    )


@dataclass(frozen=True)
class TrainingSet:
    """The usable corpus rows with their split assignments, plus the word lists."""

    workspace: Workspace
    rows: DataFrame
    split: Split
    lists: WordLists

    @classmethod
    def load(
        cls, workspace: Workspace, corpus_dir: str, word_lists_dir: str
    ) -> "TrainingSet":
        split = get_or_create_split(workspace, corpus_dir)
        corpus_df = read_mail(workspace.spark, corpus_dir, "corpus").select(
            "email_id", "text", "label"
        )
        word_lists = read_word_lists(workspace.spark, word_lists_dir)
        return cls(
            workspace, split.assign(filter_usable_rows(corpus_df)), split, word_lists
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")
