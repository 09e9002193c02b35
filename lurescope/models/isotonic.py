"""Exact isotonic calibration of margins to probabilities, with one MLlib model per group."""

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import collect_bounded, run_concurrently, materialize
from lurescope.functions.labels import is_phishing

MAX_GROUPS = 1000


def fit_isotonic_curves(
    df: DataFrame, group_col: str
) -> dict[object, IsotonicRegressionModel]:
    """Fit an isotonic regression of `label` on `margin` for each group.

    Equal margins are pre-aggregated into one weighted point to avoid skew from frequent values.
    """
    phishing_rate = F.avg(is_phishing().cast("double"))
    weight = F.count("*")
    points_df = materialize(
        df.groupBy(group_col, "margin").agg(
            phishing_rate.alias("share"), weight.alias("n")
        )
    )
    group_keys = collect_bounded(
        points_df.select(group_col).distinct(), MAX_GROUPS, "curves"
    )[0].to_pylist()

    def fit_group(key: object) -> IsotonicRegressionModel:
        regression = IsotonicRegression(
            featuresCol="margin",
            labelCol="share",
            weightCol="n",
            predictionCol="calibrated",
        )
        return regression.fit(points_df.where(F.col(group_col).eqNullSafe(key)))

    return dict(
        zip(group_keys, run_concurrently(df.sparkSession, fit_group, group_keys))
    )


def with_isotonic_calibration(df: DataFrame, group_col: str) -> DataFrame:
    """Add a `calibrated` column by applying each group's isotonic curve to its margins."""
    df = materialize(df)
    calibrated_dfs = (
        curve.transform(df.where(F.col(group_col).eqNullSafe(key)))
        for key, curve in fit_isotonic_curves(df, group_col).items()
    )
    return reduce(
        DataFrame.union,
        calibrated_dfs,
        df.limit(0).withColumn("calibrated", F.lit(0.0)),
    )
