"""Tests for the physical plan and shuffle properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lurescope import cluster
from lurescope.errors import JobError, UnusableDataError
from lurescope.operators.relational import (
    join_salted,
    running_totals,
    salt_column,
    top_per_group,
)
from lurescope.plans import (
    evaluation,
    ingest,
    links,
    monitoring,
    quality,
    releases,
    scoring,
    supplements,
    wording,
)
from lurescope.sources import tables
from tests.helpers import assert_same_rows, get_physical_plan, run_statement, settings


@pytest.fixture
def large_input(spark, monkeypatch):
    """Simulate a table that already has enough partitions and is too large to broadcast."""
    monkeypatch.setattr(tables, "spread", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def get_shuffled_columns(plan):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


@pytest.mark.usefixtures("large_input")
@pytest.mark.parametrize(
    ("job", "n_shuffles", "n_python_steps"),
    [
        (wording.term_counts, 0, 1),
        (wording.text_features, 1, 1),
        (wording.lexicon_hits, 1, 1),
        (wording.vocabulary_coverage, 1, 1),
        (links.url_risk_flags, 1, 0),
        (links.anchor_mismatches, 1, 0),
        (links.url_features, 1, 1),
        (links.typosquat_scores, 1, 1),
        (links.edit_distance_lookalikes, 1, 0),
        (ingest.normalize_raw_emails, 0, 0),
        (ingest.label_conflicts, 1, 0),
        (quality.quality_by_source, 2, 0),
        (releases.cascade_regression_gate, 0, 3),
        (releases.gate_failures, 0, 3),
        (scoring.meta_scores, 1, 3),
        (monitoring.verdict_distribution, 3, 3),
    ],
)
def test_email_text_is_scanned_and_cleaned_once_and_never_shuffled(
    spark, odd_dir, job, n_shuffles, n_python_steps
):
    plan = get_physical_plan(job(spark, odd_dir))
    shuffles = get_shuffled_columns(plan)
    assert len(shuffles) == n_shuffles
    assert not any(columns & {"content", "text", "body"} for columns in shuffles)
    assert plan.count(") ArrowEvalPython") == n_python_steps
    assert plan.count(") Scan parquet") == 1
    assert plan.count(", >))") <= 1
    assert "sender" not in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.usefixtures("large_input")
def test_supplement_ranking_does_not_shuffle_text(spark, odd_dir):
    shuffles = get_shuffled_columns(
        get_physical_plan(supplements.cap_supplements(spark, odd_dir))
    )
    assert shuffles and not any("text" in columns for columns in shuffles)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(evaluation.threshold_sweep(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(label), IsNotNull(score)]" in plan
    assert "logits" not in plan


def test_running_totals_are_exact_across_range_partitions(spark):
    df = spark.range(3000).withColumn("group", F.least(F.col("id") % 9, F.lit(2)))
    totals, expected = [0, 0, 0], []
    for i in reversed(range(3000)):
        totals[min(i % 9, 2)] += i
        expected.append((i, totals[min(i % 9, 2)]))
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 13}
    ):
        totals_df = running_totals(df, ["group"], [F.desc("id")], {"so_far": "id"})
        assert_same_rows(totals_df.select("id", "so_far"), expected)
        assert_same_rows(
            totals_df.select("group", "all_so_far").distinct(), enumerate(totals)
        )


@pytest.mark.parametrize(("k", "thinned_by"), [(5, "Partial"), (1500, "xxhash64")])
def test_skewed_group_is_pruned_before_ranking(spark, k, thinned_by):
    top_df = top_per_group(
        spark.range(9000).withColumn("hot", F.col("id") > 1), ["hot"], ["id"], k
    )
    assert thinned_by in get_physical_plan(top_df)
    assert_same_rows(
        top_df.where("hot").select("id", "rank"),
        [(rank + 1, rank) for rank in range(1, k + 1)],
    )


@pytest.mark.usefixtures("large_input")
@pytest.mark.parametrize("size", [2, cluster.MAX_BROADCAST_ROWS + 1])
def test_salted_join_distributes_skewed_key_across_partitions(spark, size):
    skewed_df = spark.range(4000, numPartitions=4).withColumn("hot", F.col("id") > 0)
    lookup_df = spark.range(2).select(
        (F.col("id") > 0).alias("hot"), F.col("id").alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_salted(
            skewed_df.withColumn("salt", salt_column("id")), lookup_df, "hot", size
        )
        assert_same_rows(
            joined_df.select("id", "value"), [(i, min(i, 1)) for i in range(4000)]
        )
        assert all(
            n < 2000
            for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )


@pytest.mark.parametrize("size", [1, 7, 40])
def test_capped_vocabulary_matches_top_terms_of_full_vocabulary(spark, odd_dir, size):
    full_vocab = run_statement("build_vocabulary", odd_dir)
    assert_same_rows(
        wording.build_vocabulary(spark, odd_dir, size),
        [row for row in full_vocab if row[1] <= size],
    )


def test_sizes_are_checked_before_collecting_or_broadcasting(spark):
    df = spark.range(5)
    assert len(cluster.collect_bounded(df, 5, "numbers")) == 5
    with pytest.raises(UnusableDataError, match="Too many numbers"):
        cluster.collect_bounded(df, 4, "numbers")
    assert cluster.broadcast_if_small(df, cluster.MAX_BROADCAST_ROWS + 1) is df


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
