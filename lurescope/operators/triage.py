"""Summaries and review queues for triaging scored emails."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.cluster import materialize
from lurescope.functions.expressions import utc_day
from lurescope.functions.verdicts import FLAGGED_VERDICTS, verdict_to_badge
from lurescope.operators.relational import top_per_group


def verdicts_by_day(predictions: DataFrame) -> DataFrame:
    """Compute the count, share and mean risk of each verdict per UTC day of `received_at`."""
    counts = predictions.groupBy(utc_day("received_at").alias("day"), "verdict").agg(
        F.count("*").alias("n_messages"), F.avg("risk_score").alias("mean_risk")
    )
    share = F.col("n_messages") / F.sum("n_messages").over(Window.partitionBy("day"))
    return counts.select(
        "day",
        "verdict",
        verdict_to_badge(F.col("verdict")).alias("badge"),
        "n_messages",
        share.alias("share"),
        "mean_risk",
    )


def review_queue_by_receiver(predictions: DataFrame, queue_size: int = 5) -> DataFrame:
    """Return each receiver's highest-risk flagged messages and total flagged count.

    Messages with equal risk scores are ranked newest first.
    """
    flagged_df = materialize(
        predictions.where(
            F.col("verdict").isin(*FLAGGED_VERDICTS) & F.col("receiver").isNotNull()
        )
    )
    order_by = [F.desc("risk_score"), F.desc("received_at"), F.asc("message_id")]
    counts = flagged_df.groupBy("receiver").agg(F.count("*").alias("n_flagged"))
    return (
        top_per_group(flagged_df, ["receiver"], order_by, queue_size)
        .join(counts, "receiver")
        .select(
            "receiver",
            "rank",
            "message_id",
            "verdict",
            "risk_score",
            "reasons",
            "n_flagged",
        )
    )
