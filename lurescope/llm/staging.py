"""Helpers for staging intermediate tables and joining narrow lookup tables to wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import new_scratch_path
from lurescope.functions.expressions import ColumnOrName
from lurescope.sources.store import write_and_reload

MAX_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 48


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back.

    Like a checkpoint, this survives executor loss. It also gives the planner the actual table size.
    """
    return write_and_reload(df, new_scratch_path(df.sparkSession, name))


def stage_lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize a lookup table (one row per key) and broadcast it if its measured size allows.

    Otherwise the join shuffles both sides. The staged table has no existing partitioning, so
    adaptive query execution can split skewed keys.
    """
    lookup_df = materialize(df, name)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    total_bytes = lookup_df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(lookup_df) if total_bytes <= MAX_BROADCAST_BYTES else lookup_df


def content_key(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash to shuffle in place of wide columns when only equality matters."""
    inputs = [*columns, *map(F.isnull, columns)]
    return F.struct(
        F.xxhash64(*inputs).alias("high"), F.xxhash64(F.lit(1), *inputs).alias("low")
    )


def join_on_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join on the `key` column of `lookup_df`, even if column names collide with those of `df`.

    `key` must be built from `df[name]`. Select result columns with `df[name]` or `lookup_df[name]`.
    """
    return df.join(lookup_df, key == lookup_df["key"], how)
