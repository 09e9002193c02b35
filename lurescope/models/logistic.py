"""Class-balanced, L2-regularised logistic regression using MLlib."""

import logging
import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.errors import UnusableDataError
from lurescope.functions.labels import CLASS_NAMES, LEGITIMATE, PHISHING, is_phishing

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# Convergence tolerances. Every fit must meet the mean loss tolerance. Precise fits must also meet
# the summed loss tolerance, because the mean masks the few rows that depend on a rare feature.
MEAN_LOSS_TOLERANCE = 1e-6
SUMMED_LOSS_TOLERANCE = 1e-3
# Every iteration is a Spark job, so each task needs enough rows to justify its scheduling overhead.
ROWS_PER_TASK = 30_000

# The mean of p(1-p) for a model whose predictions are mostly confident.
_TYPICAL_CURVATURE = 0.005
_VARIANCE_PADDING_VALUE = 1e15

ClassSizes = Mapping[int, int]


class LinearFit(NamedTuple):
    coefficients: np.ndarray
    intercept: float


def require_both_classes(
    class_sizes: ClassSizes, model_name: str, at_least: int = 1
) -> None:
    for label, name in enumerate(CLASS_NAMES):
        if class_sizes.get(label, 0) < at_least:
            raise UnusableDataError(
                f"Cannot fit {model_name}: it needs at least {at_least} {name} row(s) to learn from "
                f"and has {class_sizes.get(label, 0)}."
            )


def balanced_weight(class_sizes: ClassSizes) -> Column:
    """Return sample weights that give both classes equal total weight and sum to the row count."""
    weight_per_class = sum(class_sizes.values()) / 2
    return F.when(is_phishing(), weight_per_class / class_sizes[PHISHING]).otherwise(
        weight_per_class / class_sizes[LEGITIMATE]
    )


def _build_variance_padding_row(
    spark: SparkSession, n_features: int, loss_weight: float
) -> DataFrame:
    """Build a row that inflates each feature's variance, with too little weight to move the optimum.

    MLlib always optimises over features divided by their standard deviation. This scales up rare
    features until the penalty dominates their curvature, and L-BFGS converges slowly. Adding the
    penalty's contribution to each variance cuts the iteration count tenfold.
    """
    return spark.range(1, numPartitions=1).select(
        F.lit(LEGITIMATE).alias("label"),
        array_to_vector(
            F.array_repeat(F.col("id") + _VARIANCE_PADDING_VALUE, n_features)
        ).alias("features"),
        F.lit(
            1 / (loss_weight * _TYPICAL_CURVATURE * _VARIANCE_PADDING_VALUE**2)
        ).alias("weight"),
    )


def fit_logistic(
    df: DataFrame,
    class_sizes: ClassSizes,
    loss_weight: float,
    sparse_vector_size: int | None = None,
    precise: bool = True,
) -> LinearFit:
    """Minimise `loss_weight` times the balanced log loss plus half the squared coefficient norm.

    `df` must have `label` and a `features` vector; `class_sizes` holds its row count per label. If
    most features are rare, pass the vector length as `sparse_vector_size`.
    """
    require_both_classes(class_sizes, "a logistic regression")
    n_rows = sum(class_sizes.values())
    weighted_df = df.select(
        "label", "features", balanced_weight(class_sizes).alias("weight")
    )
    if sparse_vector_size:
        weighted_df = weighted_df.unionByName(
            _build_variance_padding_row(
                df.sparkSession, sparse_vector_size, loss_weight
            )
        )
    # MLlib averages the loss, so scale the regularisation down by the row count.
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (loss_weight * n_rows),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=min(MEAN_LOSS_TOLERANCE, SUMMED_LOSS_TOLERANCE / n_rows if precise else 1),
    ).fit(weighted_df.coalesce(math.ceil(n_rows / ROWS_PER_TASK)))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning("A regression had not settled after %d iterations.", MAX_ITERATIONS)
    return LinearFit(model.coefficients.toArray(), model.intercept)
