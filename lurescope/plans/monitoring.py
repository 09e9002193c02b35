"""Jobs that build daily monitoring reports from the scored inbox."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import new_scratch_path
from lurescope.functions.expressions import utc_day
from lurescope.operators.cascade import Cascade, predict_messages
from lurescope.operators.triage import review_queue_by_receiver, verdicts_by_day
from lurescope.sources.bundle import load_cascade
from lurescope.sources.tables import read_mail, read_table
from lurescope.sources.upserts import DayPartitionedTable

VERDICT_TABLE_SCHEMA = (
    "message_id bigint, day date, load_no int, verdict string, risk_score double"
)
BACKFILL = 1
DAILY_LOAD = 2

_ONE_DAY = timedelta(days=1)


def verdict_distribution(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate messages by day and verdict for a dashboard."""
    cascade = load_cascade(spark, data_dir, model_dir)
    inbox_df = read_mail(spark, data_dir, "inbox")
    return verdicts_by_day(predict_messages(inbox_df, cascade, "received_at"))


def riskiest_per_receiver(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build a review queue of the five highest-risk flagged messages per recipient."""
    cascade = load_cascade(spark, data_dir, model_dir)
    inbox_df = read_mail(spark, data_dir, "inbox")
    return review_queue_by_receiver(
        predict_messages(inbox_df, cascade, "receiver", "received_at")
    )


def verdict_table(spark: SparkSession, table_root: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, table_root, VERDICT_TABLE_SCHEMA, ["message_id"])


def _received_before(day: date) -> Column:
    """Build a predicate on the raw timestamp so it can be pushed down to skip files."""
    return F.col("received_at") < F.lit(datetime.combine(day, time.min, UTC))


def _upsert_verdicts(
    table: DayPartitionedTable, emails_df: DataFrame, cascade: Cascade, load_no: int
) -> None:
    day_col = utc_day("received_at").alias("day")
    load_no_col = F.lit(load_no).alias("load_no")
    predictions_df = predict_messages(emails_df, cascade, "received_at")
    table.upsert(
        predictions_df.select(
            "message_id", day_col, load_no_col, "verdict", "risk_score"
        )
    )


def upsert_daily_verdicts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest two days into the day-partitioned verdict table, backfilling first if new.

    The daily load includes the previous day to pick up late-arriving data, and extends its
    lookback window if earlier loads were missed.
    """
    cascade = load_cascade(spark, data_dir, model_dir)
    inbox_df = read_mail(spark, data_dir, "inbox")
    table = verdict_table(spark, output or new_scratch_path(spark, "verdicts"))
    latest_day = (
        read_table(spark, data_dir, "inbox")
        .agg(utc_day(F.max("received_at")))
        .first()[0]
    )
    if latest_day is None:
        return table.read()
    start_day = latest_day - _ONE_DAY
    if stored_days := table.days():
        start_day = min(start_day, max(stored_days) + _ONE_DAY)
    else:
        _upsert_verdicts(
            table, inbox_df.where(_received_before(latest_day)), cascade, BACKFILL
        )
    _upsert_verdicts(
        table, inbox_df.where(~_received_before(start_day)), cascade, DAILY_LOAD
    )
    return table.read()
