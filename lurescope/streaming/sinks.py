"""Idempotent streaming sinks whose write cost scales with the size of the micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import collect_bounded, materialize
from lurescope.functions.expressions import utc_day, utc_hour
from lurescope.operators.corpus import is_valid_row
from lurescope.operators.merging import fold_copies
from lurescope.sources import store
from lurescope.sources.upserts import MAX_DAYS_PER_LOAD, scan_folders

HOURLY_SCHEMA = (
    "hour_start timestamp, verdict string, n_messages bigint, max_risk double"
)
COUNTED_SCHEMA = "message_id bigint, received_at timestamp, sent_at timestamp, verdict string, risk_score double"
CORPUS_SCHEMA = "raw_id bigint, source string, text string, label int, n_copies bigint"
QUARANTINE_SCHEMA = "raw_id bigint, source string, text string, label int, truncated boolean, status string"


@dataclass(frozen=True)
class MessageSink:
    """A table partitioned by received date and deduplicated by key, including late arrivals.

    Duplicates of a message share `received_at`, so each batch is anti-joined against only the
    date partitions it touches. The stream needs neither state nor a watermark.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ("message_id",)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        existing_paths = [path for path in paths if store.exists(self.spark, path)]
        return scan_folders(
            self.spark, existing_paths, f"{self.schema}, batch_id bigint"
        )

    def append(self, df: DataFrame, batch_id: int) -> list[str]:
        """Append rows with new keys and return the paths of the batch's date partitions.

        `df` must already be unique by key.
        """
        received_at = F.coalesce("received_at", F.timestamp_seconds(F.lit(0)))
        df = materialize(df.withColumn("date", utc_day(received_at)))
        days = collect_bounded(
            df.select("date").distinct(), MAX_DAYS_PER_LOAD, "days in a batch"
        )
        partition_paths = [
            f"{self.path}/date={day}" for day in days["date"].to_pylist()
        ]
        new_df = df.join(self._scan(partition_paths), list(self.keys), "anti")
        output_df = new_df.withColumn("batch_id", F.lit(batch_id).cast("long")).hint(
            "rebalance", "date"
        )
        output_df.write.partitionBy("date").parquet(self.path, "append")
        return partition_paths

    def added_by(self, batch_id: int, partition_paths: Sequence[str]) -> DataFrame:
        """Return the rows inserted by a batch, including by earlier attempts of that batch."""
        return self._scan(partition_paths).where(F.col("batch_id") == batch_id)

    def read(self) -> DataFrame:
        return self._scan([self.path]).drop("batch_id", "date")


@dataclass(frozen=True)
class PartialTable:
    """A merge-on-read table of per-batch partial aggregates, combined by `fold`.

    `compact` writes the merged rows as a new base version so that older versions can be expired.
    """

    spark: SparkSession
    root: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def note(self) -> dict:
        """Return the latest metadata: the last committed `batch_id` and the live version count."""
        latest_version = store.find_latest_version(self.spark, self.root)
        return (
            store.read_version_metadata(self.spark, latest_version)
            if latest_version
            else {"batch_id": None, "n_live": 0}
        )

    def _write(self, df: DataFrame, batch_id: int | None, n_live: int) -> None:
        with store.new_version(
            self.spark, self.root, batch_id=batch_id, n_live=n_live
        ) as version_dir:
            df.write.parquet(version_dir)

    def append(self, df: DataFrame, batch_id: int) -> None:
        if (metadata := self.note())["batch_id"] != batch_id:
            self._write(self.fold(df), batch_id, metadata["n_live"] + 1)

    def read(self) -> DataFrame:
        versions = store.list_complete_versions(self.spark, self.root)
        n_live = (
            store.read_version_metadata(self.spark, versions[-1])["n_live"]
            if versions
            else 0
        )
        return self.fold(scan_folders(self.spark, versions[-n_live:], self.schema))

    def compact(self) -> None:
        self._write(self.read(), self.note()["batch_id"], n_live=1)


def _merge_hourly_aggregates(partial: DataFrame) -> DataFrame:
    return partial.groupBy("hour_start", "verdict").agg(
        F.sum("n_messages").alias("n_messages"), F.max("max_risk").alias("max_risk")
    )


class HourlyVerdictSink:
    """Aggregates verdicts by hour sent, tracking counted messages to avoid double counting."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.counted = MessageSink(spark, f"{job_dir}/counted", COUNTED_SCHEMA)
        self.table = PartialTable(
            spark, f"{job_dir}/hours", HOURLY_SCHEMA, _merge_hourly_aggregates
        )

    def write_batch(self, predictions_df: DataFrame, batch_id: int) -> None:
        verdicts_df = predictions_df.select(
            "message_id", "received_at", "sent_at", "verdict", "risk_score"
        )
        new_df = self.counted.added_by(
            batch_id, self.counted.append(verdicts_df, batch_id)
        )
        increments_df = new_df.select(
            utc_hour(F.coalesce("sent_at", "received_at")).alias("hour_start"),
            "verdict",
            F.lit(1).alias("n_messages"),
            F.col("risk_score").alias("max_risk"),
        )
        self.table.append(increments_df, batch_id)


class CorpusSink:
    """Writes valid rows to a corpus deduplicated by text and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.corpus = PartialTable(
            spark, f"{job_dir}/corpus", CORPUS_SCHEMA, fold_copies
        )
        self.quarantine = PartialTable(
            spark, f"{job_dir}/quarantine", QUARANTINE_SCHEMA
        )

    def write_batch(self, normalized_df: DataFrame, batch_id: int) -> None:
        normalized_df = materialize(normalized_df)
        self.quarantine.append(normalized_df.where(~is_valid_row()), batch_id)
        self.corpus.append(
            normalized_df.where(is_valid_row()).withColumn("n_copies", F.lit(1)),
            batch_id,
        )
