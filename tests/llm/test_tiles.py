"""Tests that tiling a hot bucket covers each pair exactly once and balances work across tasks."""

from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lurescope.llm import staging
from lurescope.llm.tiles import TILE_COLUMNS, split_tile, assign_tiles
from tests.helpers import collect_rows, settings

N_ROWS, N_TASKS = 300, 8


@pytest.mark.parametrize("max_broadcast_bytes", [staging.MAX_BROADCAST_BYTES, -1])
def test_hot_bucket_pairs_are_balanced_across_tasks(
    spark, monkeypatch, max_broadcast_bytes
):
    def generate_pairs(tile: pa.Table) -> pa.Table:
        nodes, (left, right, same_part) = tile["node"].to_numpy(), split_tile(tile)
        pairs = (
            combinations(nodes[left], 2)
            if same_part
            else product(nodes[left], nodes[right])
        )
        pair_ids = pa.array(
            [min(pair) * N_ROWS + max(pair) for pair in pairs], pa.int64()
        )
        tasks = pa.repeat(TaskContext.get().partitionId(), len(pair_ids))
        return pa.table({"task": tasks, "pair": pair_ids})

    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": N_TASKS,
    }
    with settings(spark, large_table_conf):
        df = spark.range(N_ROWS).select(
            F.col("id").alias("node"), F.lit("hot").alias("bucket")
        )
        tiles = assign_tiles(staging.materialize(df, "rows"), ["bucket"], 20).groupBy(
            "bucket", *TILE_COLUMNS
        )
        tasks, pairs = zip(
            *collect_rows(tiles.applyInArrow(generate_pairs, "task long, pair long"))
        )
    assert sorted(pairs) == [
        low * N_ROWS + high for low, high in combinations(range(N_ROWS), 2)
    ]
    assert max(map(tasks.count, set(tasks))) < 2 * len(pairs) / N_TASKS
