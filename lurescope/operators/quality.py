"""Score a corpus's quality as training data on a scale of 0 to 100."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.expressions import null_to_empty, or_unknown, ratio
from lurescope.functions.labels import class_counts
from lurescope.functions.sketches import approx_distinct
from lurescope.functions.text import digest, has_text

# Each mapping goes from a minimum value to its grade and must be in descending order.
SIZE_POINTS = {10_000: 30, 5_000: 25, 2_000: 18, 500: 10, 100: 4, 0: 0}
LENGTH_POINTS = {200: 10, 100: 7, 50: 4, 20: 2, 0: 0}
VERDICTS = {
    80: "solide pour un premier modèle",
    60: "correct, utilisable avec prudence",
    40: "fragile, à améliorer avant de conclure",
    0: "insuffisant, ne pas se fier aux résultats",
}
BALANCE_POINTS = 25
DUPLICATE_POINTS = 20
EMPTY_POINTS = 15

_LENGTH_QUANTILES = {"len_p50": 0.5, "len_p90": 0.9, "len_p99": 0.99}


def _grade(value: Column, grades: Mapping[int, object]) -> Column:
    return F.coalesce(
        *(F.when(value >= minimum, grade) for minimum, grade in grades.items())
    )


def _points_after_penalty(max_points: int, n_invalid: Column) -> Column:
    """Scale `max_points` by the fraction of valid rows. Dividing once keeps rounding ties exact."""
    total = F.col("total")
    return F.bround(
        F.coalesce(
            F.try_divide(max_points * (total - n_invalid), total), F.lit(max_points)
        ),
        1,
    )


def grade_corpus(corpus: DataFrame, *group_cols: str) -> DataFrame:
    """Compute counts, quality points, `solidity` and `verdict` for the corpus or for each group."""
    hashed_df = corpus.withColumn("digest", digest("text"))
    profile = hashed_df.groupBy(*map(or_unknown, group_cols)).agg(
        F.count("*").alias("total"),
        *class_counts(),
        F.zeroifnull(F.avg(F.length(null_to_empty("text")))).alias("avg_len"),
        (F.count("*") - F.count_distinct("digest")).alias("n_dup"),
        F.count_if(~has_text("text")).alias("n_empty"),
    )
    n_minority = F.least("n_phish", F.col("total") - F.col("n_phish"))
    points = {
        "size_points": _grade(F.col("total"), SIZE_POINTS).cast("double"),
        "balance_points": F.bround(ratio(2 * BALANCE_POINTS * n_minority, "total"), 1),
        "duplicate_points": _points_after_penalty(DUPLICATE_POINTS, F.col("n_dup")),
        "empty_points": _points_after_penalty(EMPTY_POINTS, F.col("n_empty")),
        "length_points": _grade(F.col("avg_len"), LENGTH_POINTS).cast("double"),
    }
    exact_sum = sum(F.col(name).cast("decimal(4,1)") for name in points)
    return (
        profile.withColumns(points)
        .withColumn("solidity", F.bround(exact_sum).cast("int"))
        .withColumn("verdict", _grade(F.col("solidity"), VERDICTS))
    )


def sketch_corpus(corpus: DataFrame) -> DataFrame:
    """Estimate distinct text counts and length quantiles per source, shuffling only sketches."""
    length = F.col("length")
    summary = (
        corpus.select(or_unknown("source"), null_to_empty("text").alias("text"))
        .withColumn("length", F.length("text"))
        .groupBy("source")
        .agg(
            F.count("*").alias("n_rows"),
            approx_distinct(F.col("text")).alias("n_distinct"),
            F.percentile_approx(length, list(_LENGTH_QUANTILES.values())).alias(
                "quantiles"
            ),
            F.max(length).alias("max_len"),
        )
    )
    quantiles = [
        F.get("quantiles", i).alias(name) for i, name in enumerate(_LENGTH_QUANTILES)
    ]
    return summary.select("source", "n_rows", "n_distinct", *quantiles, "max_len")
