"""Jobs that split, sample and weight the corpus for training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.splits import (
    SEED,
    draw_balanced_sample,
    filter_usable_rows,
    with_class_weights,
)
from lurescope.plans.stages.split_stage import (
    get_or_create_split,
    read_split_assignment,
)
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources.tables import read_table


def _get_split_assignment(
    spark: SparkSession, data_dir: str, output: str | None, seed: int
) -> DataFrame:
    workspace = Workspace.at(spark, output)
    get_or_create_split(workspace, data_dir, seed)
    return read_split_assignment(workspace)


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Hold out 20% of each class for testing and save the split for all models to share."""
    return _get_split_assignment(spark, data_dir, output, seed).select(
        "email_id", "label", "split"
    )


def nested_meta_split(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the held-out rows 70/30 into training and test sets for the meta model."""
    return _get_split_assignment(spark, data_dir, output, seed).select(
        "email_id", "label", "role"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign the training rows to five equally sized, stratified folds for calibration."""
    return _get_split_assignment(spark, data_dir, output, seed).select(
        "email_id", "label", "fold"
    )


def balanced_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = SEED
) -> DataFrame:
    """Draw a shuffled, class-balanced sample for quick experiments."""
    usable_df = filter_usable_rows(read_table(spark, data_dir, "corpus"))
    return draw_balanced_sample(
        usable_df.select("email_id", "text", "label"), size, seed
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each usable row so that both classes have the same total weight."""
    usable_df = filter_usable_rows(read_table(spark, data_dir, "corpus"))
    return with_class_weights(usable_df.select("email_id", "label"))
