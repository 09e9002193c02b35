"""Load and save model bundles: the tables model_terms, model_folds and model_trees in one folder.

Model size does not scale with email volume. It is checked on load, and Spark then broadcasts
the models with the expressions that apply them.
"""

from posixpath import dirname

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import collect_bounded, run_concurrently, create_local_df
from lurescope.errors import MissingInput
from lurescope.models.forest import Forest
from lurescope.models.meta import EnsembleMember, MetaModel, Regression
from lurescope.models.text import TextModel
from lurescope.models.vocabulary import Vocabulary
from lurescope.operators.cascade import Cascade
from lurescope.sources import store
from lurescope.sources.tables import (
    SCHEMAS,
    read_table,
    read_word_lists,
    require_tables,
    table_path,
)
from lurescope.word_lists import WordLists

MAX_ROWS = {"model_terms": 2_000_000, "model_folds": 100, "model_trees": 10_000_000}


def _pin_version(spark: SparkSession, folder: str, *names: str) -> str:
    """Resolve one version to read all tables from, even if a newer one is published mid-read."""
    return dirname(require_tables(spark, folder, *names)[0])


def _collect_table(
    spark: SparkSession, folder: str, name: str, *columns: str
) -> pa.Table:
    df = read_table(spark, folder, name).select(*columns or ["*"])
    return collect_bounded(df, MAX_ROWS[name], f"rows in {name}")


def _load_folds(spark: SparkSession, folder: str) -> list[dict]:
    folds = _collect_table(spark, folder, "model_folds").sort_by("fold_id").to_pylist()
    if not folds:
        raise MissingInput(f"model_folds in {folder} has no members.")
    return folds


def _build_text_model(
    terms: pa.Table, folds: list[dict], word_lists: WordLists
) -> TextModel:
    weights = (
        terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(terms), len(folds))
    )
    return TextModel(
        Vocabulary.from_table(terms, word_lists.stop_words),
        np.ascontiguousarray(weights.T),
        intercepts=[fold["text_intercept"] for fold in folds],
        slopes=[fold["text_slope"] for fold in folds],
        shifts=[fold["text_shift"] for fold in folds],
    )


def _build_meta_model(folds: list[dict], folder: str) -> MetaModel:
    if any(fold["meta_weights"] is None for fold in folds):
        raise MissingInput(f"model_folds in {folder} lacks the final model.")
    members = [
        EnsembleMember(
            Regression(
                fold["meta_means"],
                fold["meta_scales"],
                fold["meta_weights"],
                fold["meta_intercept"],
            ),
            xs=[knot["x"] for knot in fold["meta_knots"]],
            ys=[knot["y"] for knot in fold["meta_knots"]],
        )
        for fold in folds
    ]
    return MetaModel(members)


def load_vocabulary(
    spark: SparkSession, folder: str, word_lists: WordLists
) -> Vocabulary:
    terms = _collect_table(spark, folder, "model_terms", "term", "idf")
    return Vocabulary.from_table(terms, word_lists.stop_words)


def load_text_model(
    spark: SparkSession, folder: str, word_lists: WordLists
) -> TextModel:
    folder = _pin_version(spark, folder, "model_terms", "model_folds")
    return _build_text_model(
        _collect_table(spark, folder, "model_terms"),
        _load_folds(spark, folder),
        word_lists,
    )


def load_forest(spark: SparkSession, folder: str) -> Forest:
    nodes = _collect_table(spark, folder, "model_trees")
    if not nodes.num_rows:
        raise MissingInput(f"model_trees in {folder} has no trees.")
    return Forest.from_table(nodes)


def load_cascade(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Cascade:
    """Load the word lists from `data_dir` and the bundle from `model_dir` (default: `data_dir`)."""
    folder = _pin_version(spark, model_dir or data_dir, *MAX_ROWS)
    loaders = [
        lambda: read_word_lists(spark, data_dir),
        lambda: _collect_table(spark, folder, "model_terms"),
        lambda: _load_folds(spark, folder),
        lambda: load_forest(spark, folder),
    ]
    word_lists, terms, folds, forest = run_concurrently(
        spark, lambda load: load(), loaders
    )
    return Cascade(
        word_lists,
        _build_text_model(terms, folds, word_lists),
        forest,
        _build_meta_model(folds, folder),
    )


def _get_meta_model_columns(member: EnsembleMember) -> dict:
    return {
        "meta_means": member.regression.means,
        "meta_scales": member.regression.scales,
        "meta_weights": member.regression.weights,
        "meta_intercept": member.regression.intercept,
        "meta_knots": [{"x": x, "y": y} for x, y in zip(member.xs, member.ys)],
    }


def save_ensembles(
    spark: SparkSession,
    folder: str,
    text_model: TextModel,
    meta_model: MetaModel | None = None,
) -> None:
    """Write model_terms and model_folds. The meta_* columns are null if no meta model is given."""
    n_members, n_terms = text_model.weights.shape
    offsets = np.arange(n_terms + 1, dtype=np.int32) * n_members
    terms = {
        "term": text_model.vocabulary.terms,
        "idf": text_model.vocabulary.idf,
        "weights": pa.ListArray.from_arrays(offsets, text_model.weights.T.ravel()),
    }
    folds = [
        {
            "fold_id": fold_id,
            "text_intercept": text_model.intercepts[fold_id],
            "text_slope": text_model.slopes[fold_id],
            "text_shift": text_model.shifts[fold_id],
            **(
                _get_meta_model_columns(meta_model.members[fold_id])
                if meta_model
                else {}
            ),
        }
        for fold_id in range(n_members)
    ]
    _save_table(spark.createDataFrame(pa.table(terms)), folder, "model_terms")
    _save_table(
        create_local_df(spark, folds, SCHEMAS["model_folds"]), folder, "model_folds"
    )


def save_trees(nodes: DataFrame, folder: str) -> None:
    _save_table(nodes, folder, "model_trees")


def publish_bundle(spark: SparkSession, source: str, root: str) -> None:
    """Atomically publish a bundle as a new version of `root`, so readers never mix versions."""
    source = _pin_version(spark, source, *MAX_ROWS)
    with store.new_version(spark, root, source=source) as folder:
        for name in MAX_ROWS:
            _save_table(read_table(spark, source, name), folder, name)


def _save_table(df: DataFrame, folder: str, name: str) -> None:
    df.coalesce(1).write.parquet(table_path(folder, name))
