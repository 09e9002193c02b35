"""The URL model: a random forest over structural features of an email's URLs."""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import materialize
from lurescope.errors import UnusableDataError
from lurescope.functions.expressions import single_eval_arrow_udf
from lurescope.models.logistic import balanced_weight, require_both_classes

log = logging.getLogger(__name__)

# Input features, in order. `has_url` is excluded because a URL alone does not indicate phishing.
URL_INPUTS = (
    "url_count",
    "max_tld_risk_score",
    "has_ip_url",
    "max_subdomain_depth",
    "has_redirect_keyword",
    "has_auth_keyword_in_path",
    "domain_typosquatting_score",
    "url_text_mismatch",
    "legitimate_domain_ratio",
)
N_TREES = 100
MAX_DEPTH = 30
# Enough bins to try every threshold of the ratios and scores, which have dozens of distinct values.
MAX_BINS = 128
ROWS_PER_TASK = 100_000

_NO_CHILD = -1
_TRAVERSAL_BATCH_SIZE = 65_536
_EXAMPLES_PER_BUCKET = 1024
_TOTAL_WEIGHT = 2.0**48


def url_inputs(url_features: Column) -> Column:
    """Convert a struct of URL features to an array of the nine numeric model inputs."""
    return F.array(*(url_features[name].cast("double") for name in URL_INPUTS))


def _max_tree_depth(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> int:
    """Return the maximum number of splits on any root-to-leaf path."""
    level = roots
    for depth in range(len(left) + 1):
        level = np.setdiff1d([left[level], right[level]], [_NO_CHILD])
        if not len(level):
            return depth
    raise UnusableDataError("The URL model has a tree that runs in a circle.")


def _count_invalid_nodes(nodes: pa.Table) -> int:
    """Count nodes that have an incomplete split or reference a missing child."""
    split_cols = ("feature", "threshold", "left_id", "right_id")
    n_non_null = sum(nodes[name].is_valid().to_numpy() for name in split_cols)
    is_invalid = (n_non_null > 0) & (n_non_null < len(split_cols))
    for child_ids in (nodes["left_id"], nodes["right_id"]):
        is_invalid |= pc.and_not(
            child_ids.is_valid(), pc.is_in(child_ids, nodes["node_id"])
        ).to_numpy()
    return is_invalid.sum()


@dataclass(frozen=True)
class Forest:
    """A random forest with its nodes stored in parallel arrays.

    Invalid nodes log a warning, but every tree is still used for scoring. If a threshold or the
    required child is missing, traversal stops and returns the current node's probability.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    probability: np.ndarray
    depth: int

    @classmethod
    def from_table(cls, table: pa.Table) -> "Forest":
        unknown = set(table["feature"].drop_null().unique().to_pylist()) - set(
            URL_INPUTS
        )
        if unknown:
            raise UnusableDataError(
                f"The URL model splits on unknown features: {sorted(unknown)}."
            )
        if table["probability"].null_count:
            raise UnusableDataError("The URL model has a node without a probability.")
        if n_invalid := _count_invalid_nodes(table):
            log.warning(
                "The URL model has %d damaged node(s); its scores may be off.",
                n_invalid,
            )
        nodes = table.sort_by("node_id")
        is_split = pc.and_(
            nodes["feature"].is_valid(), nodes["threshold"].is_valid()
        ).to_numpy()

        def get_child_indices(column: str) -> np.ndarray:
            indices = pc.index_in(nodes[column], nodes["node_id"]).fill_null(_NO_CHILD)
            return np.where(is_split, indices.to_numpy(), _NO_CHILD)

        roots = np.flatnonzero(nodes["is_root"].to_numpy())
        left = get_child_indices("left_id")
        right = get_child_indices("right_id")
        return cls(
            roots=roots,
            feature=pc.index_in(nodes["feature"], pa.array(URL_INPUTS))
            .fill_null(0)
            .to_numpy(),
            threshold=nodes["threshold"].fill_null(0.0).to_numpy(),
            left=left,
            right=right,
            probability=nodes["probability"].to_numpy(),
            depth=_max_tree_depth(roots, left, right),
        )

    def _votes(self, inputs: np.ndarray) -> np.ndarray:
        """Traverse all trees level by level and sum their probabilities for each input row."""
        nodes = np.tile(self.roots, (len(inputs), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(inputs, self.feature[nodes], axis=1)
            children = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
            nodes = np.where(children == _NO_CHILD, nodes, children)
        return self.probability[nodes].sum(axis=1)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the mean probability across trees for each input row.

        Feature vectors repeat often, so they are deduplicated before scoring. Traversal uses memory
        for every (vector, tree) pair, so the vectors are processed in batches.
        """
        unique_inputs, inverse_indices = np.unique(inputs, axis=0, return_inverse=True)
        n_trees = max(len(self.roots), 1)
        batch_size = math.ceil(_TRAVERSAL_BATCH_SIZE / n_trees)
        batches = np.split(
            unique_inputs, range(batch_size, len(unique_inputs), batch_size)
        )
        return (
            np.concatenate([self._votes(batch) for batch in batches])[inverse_indices]
            / n_trees
        )

    def score(self, url_features: Column) -> Column:
        """Return the phishing probability for a URL feature struct, or 0 if there are no URLs."""

        @single_eval_arrow_udf("double")
        def predict_forest(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.predict(batch.flatten().to_numpy().reshape(-1, len(URL_INPUTS)))
            )

        return F.when(
            url_features["has_url"], predict_forest(url_inputs(url_features))
        ).otherwise(0.0)


def build_weighted_examples(df: DataFrame, max_copies: int | None) -> DataFrame:
    """Build class-balanced training examples, partitioned and sorted deterministically by value."""
    counts_df = df.groupBy("label", url_inputs(F.col("links")).alias("inputs")).count()
    counts_df = materialize(
        counts_df.withColumn("copies", F.least("count", F.lit(max_copies)))
    )
    totals = counts_df.groupBy("label").agg(F.sum("count"), F.sum("copies")).collect()
    class_sizes = {label: n_rows for label, n_rows, _ in totals}
    require_both_classes(class_sizes, "the URL model")
    weight_fraction = (
        balanced_weight(class_sizes)
        * F.col("count")
        / F.col("copies")
        / sum(class_sizes.values())
    )
    n_partitions = math.ceil(sum(n_copies for *_, n_copies in totals) / ROWS_PER_TASK)
    # Split frequent feature vectors into buckets, and explode those into examples after the shuffle.
    bucket_offsets = F.sequence(
        F.lit(0), F.col("copies") - 1, F.lit(_EXAMPLES_PER_BUCKET)
    )
    bucket_size = F.least(
        F.col("copies") - F.col("lot"), F.lit(_EXAMPLES_PER_BUCKET)
    ).cast("int")
    return (
        counts_df.withColumn("lot", F.explode(bucket_offsets))
        .repartition(n_partitions, "inputs", "label", "lot")
        .sortWithinPartitions("inputs", "label", "lot")
        .select(
            "label",
            array_to_vector(F.col("inputs")).alias("features"),
            F.explode(
                F.array_repeat(F.rint(weight_fraction * _TOTAL_WEIGHT), bucket_size)
            ).alias("weight"),
        )
    )


def fit_forest(
    df: DataFrame, seed: int, max_copies: int | None = None
) -> RandomForestClassificationModel:
    """Fit a class-balanced random forest on a DataFrame with `label` and `links` columns.

    The features are flags and small counts, so even large datasets have few distinct vectors. To
    speed up training, `max_copies` caps the examples per label and vector while preserving their
    total weight. The trade-off is higher bootstrap variance in the weight of frequent vectors.

    MLlib draws bootstrap samples by row position. Examples are partitioned and sorted by value and
    have integer weights that sum exactly, so the trees are reproducible on any cluster.
    """
    forest = RandomForestClassifier(
        numTrees=N_TREES,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        weightCol="weight",
        seed=seed,
        cacheNodeIds=True,
    )
    return forest.fit(build_weighted_examples(df, max_copies))


def get_feature_importances(model: RandomForestClassificationModel) -> dict[str, float]:
    """Return each feature's normalised Gini importance, averaged over the trees."""
    return dict(zip(URL_INPUTS, model.featureImportances.toArray().tolist()))


def export_nodes(
    spark: SparkSession, model: RandomForestClassificationModel, path: str
) -> DataFrame:
    """Save a fitted forest to `path` in MLlib format and read it back as a node table."""
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    is_split = F.col("leftChild") >= 0
    class_weights = F.col("impurityStats")

    def to_global_id(local_id_col: str) -> Column:
        return F.shiftleft(F.col("treeID").cast("bigint"), 32) + F.col(local_id_col)

    return nodes_df.select(
        to_global_id("id").alias("node_id"),
        F.col("treeID").cast("bigint").alias("tree_id"),
        (F.col("id") == 0).alias("is_root"),
        F.get(F.lit(list(URL_INPUTS)), "split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.when(is_split, to_global_id("leftChild")).alias("left_id"),
        F.when(is_split, to_global_id("rightChild")).alias("right_id"),
        F.try_divide(class_weights[1], class_weights[0] + class_weights[1]).alias(
            "probability"
        ),
    ).fillna({"probability": 0.5})
