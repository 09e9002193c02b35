"""Platt scaling from margins to probabilities, for many groups at once."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import collect_bounded, materialize, create_local_df
from lurescope.errors import UnusableDataError
from lurescope.functions.expressions import sigmoid, softplus
from lurescope.functions.labels import class_counts

MAX_GROUPS = 100_000
MAX_ITERATIONS = 100
# Newton's method stops once a full step's predicted loss reduction per row falls below this value.
_MIN_IMPROVEMENT = 1e-11
_FIRST_TRIAL_LIMIT = 4.0


class _SigmoidSearch:
    """Damped Newton optimiser for one group's slope and offset on standardised margins.

    Starts near the uncalibrated margins and backtracks towards p = 0.5 if their loss is higher.
    """

    def __init__(self, totals: dict):
        self.totals = totals
        self.n_rows = totals["n_phish"] + totals["n_legit"]
        self.best, self.loss, self.brier = np.zeros(2), self.n_rows * np.log(2), 0.25
        self.trial = np.clip(
            [totals["scale"], totals["centre"]], -_FIRST_TRIAL_LIMIT, _FIRST_TRIAL_LIMIT
        )
        self.done = False

    def settings(self) -> dict:
        """Return the group statistics, next trial parameters and smoothed targets.

        Smoothing keeps the slope finite when the classes are separable.
        """
        n_phish = self.totals["n_phish"]
        n_legit = self.totals["n_legit"]
        return {
            **self.totals,
            "high": (n_phish + 1) / (n_phish + 2),
            "low": 1 / (n_legit + 2),
            "slope": self.trial[0],
            "offset": self.trial[1],
        }

    def advance(self, sums: dict) -> None:
        """Take a Newton step from the trial, or backtrack halfway if it increased the loss."""
        tolerance = _MIN_IMPROVEMENT * self.n_rows
        if sums["loss"] > self.loss + tolerance:
            self.trial = (self.trial + self.best) / 2
            return
        step = np.linalg.pinv(sums["hessian"]) @ sums["gradient"]
        self.best, self.loss, self.brier = (
            self.trial,
            sums["loss"],
            sums["squares"] / self.n_rows,
        )
        self.trial = self.best - step
        self.done = step @ sums["gradient"] < tolerance

    def result(self) -> dict:
        slope = self.best[0] / self.totals["scale"]
        shift = self.best[1] - slope * self.totals["centre"]
        return {**self.totals, "slope": slope, "shift": shift, "brier": self.brier}


def _newton_aggregates() -> list[Column]:
    """Build aggregates for the loss, gradient, Hessian and squared error at the trial parameters."""
    x = (F.col("margin") - F.col("centre")) / F.col("scale")
    n_phish = F.col("n_phish")
    n_legit = F.col("n_legit")
    log_odds = F.col("slope") * x + F.col("offset")
    n, p = n_phish + n_legit, sigmoid(log_odds)
    target = n_phish * F.col("high") + n_legit * F.col("low")
    residual = n * p - target
    curvature = n * p * (1 - p)
    off_diagonal = F.sum(curvature * x)
    hessian = F.array(
        F.array(F.sum(curvature * x * x), off_diagonal),
        F.array(off_diagonal, F.sum(curvature)),
    )
    return [
        F.sum(n * softplus(log_odds) - target * log_odds).alias("loss"),
        F.array(F.sum(residual * x), F.sum(residual)).alias("gradient"),
        hessian.alias("hessian"),
        F.sum(n_phish * (1 - p) ** 2 + n_legit * p**2).alias("squares"),
    ]


def fit_sigmoids(df: DataFrame, group_col: str) -> DataFrame:
    """Fit Platt scaling of `margin` against `label` per group, using Platt's smoothed targets.

    Returns the group key, n_phish, n_legit, has_spread (whether margins vary), slope, shift and
    brier. One aggregation computes a Newton step for all groups; MLlib would fit them separately.
    """
    spark = df.sparkSession
    key_type = df.schema[group_col].dataType.simpleString()
    points_df = materialize(
        df.groupBy(F.col(group_col).alias("key"), "margin").agg(*class_counts())
    )
    has_spread = F.min("margin") < F.max("margin")
    group_stats_df = points_df.groupBy("key").agg(
        F.sum("n_phish").alias("n_phish"),
        F.sum("n_legit").alias("n_legit"),
        F.avg("margin").alias("centre"),
        F.when(has_spread, F.stddev_pop("margin")).otherwise(1.0).alias("scale"),
        has_spread.alias("has_spread"),
    )
    solvers = {
        row["key"]: _SigmoidSearch(row)
        for row in collect_bounded(
            group_stats_df, MAX_GROUPS, "groups to calibrate"
        ).to_pylist()
    }
    schema = (
        f"key {key_type}, centre double, scale double, high double, low double, "
        "slope double, offset double"
    )
    agg_exprs = _newton_aggregates()
    for _ in range(MAX_ITERATIONS):
        trial_params = [
            solver.settings() for solver in solvers.values() if not solver.done
        ]
        if not trial_params:
            break
        trial_df = points_df.join(
            F.broadcast(create_local_df(spark, trial_params, schema)), "key"
        )
        for row in trial_df.groupBy("key").agg(*agg_exprs).collect():
            solvers[row["key"]].advance(row.asDict())
    else:
        raise UnusableDataError(
            f"The sigmoid calibration did not converge in {MAX_ITERATIONS} passes."
        )
    return create_local_df(
        spark,
        [solver.result() for solver in solvers.values()],
        f"key {key_type}, n_phish bigint, n_legit bigint, has_spread boolean, "
        "slope double, shift double, brier double",
    ).withColumnRenamed("key", group_col)
