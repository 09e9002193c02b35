"""The final-stage meta-model: combines an email's text score, URL score and context features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import run_concurrently
from lurescope.functions.cues import CONTEXT_INPUTS, encode_context_features
from lurescope.functions.expressions import nested_literal, count_at_most, let
from lurescope.models.isotonic import fit_isotonic_curves
from lurescope.models.logistic import ClassSizes, fit_logistic, require_both_classes
from lurescope.operators.splits import N_FOLDS, sizes_excluding_fold, sum_class_sizes

# Input features, in order. The URL count affects the model only through `url_score`.
META_INPUTS = ("stage1_score", "url_score", *CONTEXT_INPUTS)
LOSS_WEIGHT = 1.0

_LINEAR_MODEL_FIELDS = "slopes:array<double>,offset:double"


def meta_inputs(stage1_score: Column, url_score: Column, context: Column) -> Column:
    """Assemble the twelve input features into an array. Shared by training and scoring."""
    return F.array(stage1_score, url_score, *encode_context_features(context).values())


@dataclass(frozen=True)
class Regression:
    """A logistic regression on standardised inputs."""

    means: Sequence[float]
    scales: Sequence[float]
    weights: Sequence[float]
    intercept: float

    def line(self) -> dict:
        """Return the `slopes` and `offset` that give the same margin on unstandardised inputs."""
        slopes = [weight / scale for weight, scale in zip(self.weights, self.scales)]
        return {
            "slopes": slopes,
            "offset": self.intercept - math.sumprod(slopes, self.means),
        }


@dataclass(frozen=True)
class EnsembleMember:
    """A regression and the knots of its margin-to-probability calibration curve."""

    regression: Regression
    xs: Sequence[float]
    ys: Sequence[float]


def _margin(linear_model: Column, inputs: Column) -> Column:
    products = F.zip_with(
        linear_model["slopes"], inputs, lambda slope, value: slope * value
    )
    return F.aggregate(products, linear_model["offset"], lambda acc, x: acc + x)


def _interpolate(x: Column, xs: Column, ys: Column, max_knots: int) -> Column:
    """Interpolate linearly between knots, clamping to the end values outside their range."""

    def interpolate_segment(upper_idx: Column) -> Column:
        x0 = F.get(xs, upper_idx - 1)
        x1 = F.get(xs, upper_idx)
        y0 = F.get(ys, upper_idx - 1)
        y1 = F.get(ys, upper_idx)
        return F.coalesce(y0 + (y1 - y0) * (x - x0) / (x1 - x0), y0, y1)

    return let(count_at_most(xs, x, max_knots), interpolate_segment)


@dataclass(frozen=True)
class MetaModel:
    members: Sequence[EnsembleMember]

    def probability(self, inputs: Column) -> Column:
        """Return the ensemble's mean calibrated probability for a `meta_inputs` array."""
        members = nested_literal(
            [
                {**member.regression.line(), "xs": member.xs, "ys": member.ys}
                for member in self.members
            ],
            f"array<struct<{_LINEAR_MODEL_FIELDS},xs:array<double>,ys:array<double>>>",
        )
        max_knots = max(len(member.xs) for member in self.members)

        def add_probability(acc: Column, member: Column) -> Column:
            xs, ys = member["xs"], member["ys"]
            calibrated = let(
                _margin(member, inputs), lambda x: _interpolate(x, xs, ys, max_knots)
            )
            return acc + calibrated

        return F.aggregate(members, F.lit(0.0), add_probability) / len(self.members)


def fit_regression(df: DataFrame, class_sizes: ClassSizes) -> Regression:
    """Standardise the `inputs` array and fit a class-balanced regression of `label` on it."""
    require_both_classes(class_sizes, "the final model")

    def compute_mean_and_scale(value: Column) -> Column:
        stats = F.array(F.avg(value), F.stddev_pop(value))
        constant_stats = F.array(F.min(value), F.lit(1.0))
        return F.when(F.min(value) < F.max(value), stats).otherwise(constant_stats)

    values = [F.get("inputs", i) for i in range(len(META_INPUTS))]
    means, scales = zip(*df.agg(*map(compute_mean_and_scale, values)).first())
    standardised = [
        (value - mean) / scale for value, mean, scale in zip(values, means, scales)
    ]
    train_df = df.select(
        "label", array_to_vector(F.array(*standardised)).alias("features")
    )
    fit = fit_logistic(train_df, class_sizes, LOSS_WEIGHT)
    return Regression(means, scales, fit.coefficients.tolist(), fit.intercept)


def fit_meta_model(
    df: DataFrame, fold_sizes: Sequence[ClassSizes]
) -> tuple[MetaModel, Regression]:
    """Fit the calibrated ensemble, plus an uncalibrated regression for inspection.

    `df` must have `label`, `inputs` and `fold`. Each member is trained on all folds but one, and
    its isotonic calibration curve is fitted on the held-out fold.
    """
    class_sizes = sum_class_sizes(fold_sizes)
    require_both_classes(class_sizes, "the final model", at_least=N_FOLDS)
    tasks = [
        (df.where(F.col("fold") != fold), sizes_excluding_fold(fold_sizes, fold))
        for fold in range(N_FOLDS)
    ]
    uncalibrated, *regressions = run_concurrently(
        df.sparkSession, lambda task: fit_regression(*task), [(df, class_sizes), *tasks]
    )
    linear_models = nested_literal(
        [fit.line() for fit in regressions], f"array<struct<{_LINEAR_MODEL_FIELDS}>>"
    )
    fold_model = F.get(linear_models, "fold")
    out_of_fold_df = df.select(
        "fold", "label", _margin(fold_model, F.col("inputs")).alias("margin")
    )
    curves = fit_isotonic_curves(out_of_fold_df, "fold")
    return (
        MetaModel(
            [
                _build_ensemble_member(fit, curves[fold])
                for fold, fit in enumerate(regressions)
            ]
        ),
        uncalibrated,
    )


def _build_ensemble_member(
    regression: Regression, curve: IsotonicRegressionModel
) -> EnsembleMember:
    knots = list(
        zip(curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist())
    )
    if len(knots) == 1:
        knots.append((knots[0][0] + 1, knots[0][1]))
    return EnsembleMember(regression, *zip(*knots))
