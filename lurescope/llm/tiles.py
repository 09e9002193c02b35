"""Split self-join buckets into tiles of bounded size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.staging import stage_lookup_table

TILE_COLUMNS = ("low_part", "high_part")


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], part_rows: int
) -> DataFrame:
    """Add `TILE_COLUMNS` so that each pair of rows in a bucket is compared in exactly one tile.

    Oversized buckets are hashed on `node` into splits of about `part_rows` rows. Each pair of
    splits forms a tile, including a split with itself. No rows are dropped at any bucket size.
    """
    oversized_buckets = (
        df.groupBy(*bucket_cols).count().where(F.col("count") > part_rows)
    )
    split_counts = oversized_buckets.select(
        *bucket_cols, F.ceil(F.col("count") / part_rows).cast("int").alias("n_parts")
    )
    n_splits = F.coalesce("n_parts", F.lit(1))
    replicated = df.join(
        stage_lookup_table(split_counts, "crowded"), list(bucket_cols), "left"
    ).select(
        *df.columns,
        F.pmod(F.hash("node"), n_splits).alias("part"),
        F.explode(F.sequence(F.lit(0), n_splits - 1)).alias("partner"),
    )
    tiled = replicated.select(
        *df.columns,
        F.least("part", "partner").alias("low_part"),
        F.greatest("part", "partner").alias("high_part"),
        (F.col("part") > F.col("partner")).alias("is_high"),
    )
    # Without this, Spark would reuse a shuffle join's partitioning and run a bucket in one task.
    return tiled.repartition(*bucket_cols, *TILE_COLUMNS)


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two splits, and whether they are the same split."""
    is_high = tile["is_high"].to_numpy()
    low_indices = np.flatnonzero(~is_high)
    if tile["low_part"][0] == tile["high_part"][0]:
        return low_indices, low_indices, True
    return low_indices, np.flatnonzero(is_high), False
