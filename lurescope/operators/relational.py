"""Relational operations that preserve parallelism when keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lurescope.cluster import MAX_BROADCAST_ROWS, broadcast_if_small, materialize
from lurescope.functions.expressions import ColumnOrName

SALTS = 1024
# Up to this rank Spark applies a window's limit on the map side, before the shuffle.
_MAP_SIDE_LIMIT = 1000


def salt_column(*columns: ColumnOrName, salts: int = SALTS) -> Column:
    """Return a deterministic salt for a hot key, hashed from columns that vary within the key."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts))


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, lookup_size: int
) -> DataFrame:
    """Join a DataFrame that has a `salt` column to a lookup table with one row per key.

    `lookup_size` is the number of values in the lookup table. If it is too large to broadcast, its
    rows are replicated for each salt that occurs with their key. Adaptive query execution does not
    help here, as it does not split a hot key when an aggregation on that key follows.
    """
    if lookup_size <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key)
    return df.join(
        df.select(join_key, "salt").distinct().join(lookup_df, join_key),
        [join_key, "salt"],
    )


def deduplicate_per_message(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop duplicate rows caused by message redelivery.

    Duplicates produce identical results, so deduplicating the results avoids shuffling email text.
    """
    return df.dropDuplicates(["message_id", *extra_keys])


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the expressions it references. It does
    not do so across a generator, so a single-row generator acts as a predicate pushdown barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top k rows per group, ranked from 1. A partial top-k runs first to limit skew."""

    def take_top_k(candidates: DataFrame, *keys: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)

    if k > _MAP_SIDE_LIMIT:
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = take_top_k(df, *group_cols, salt_column(*df.columns, salts=n_salts))
    return take_top_k(df, *group_cols)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sum_cols: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add cumulative sums per group. `order_by` must be unique within each group.

    Each entry of `sum_cols` adds a running total `<name>` and a group total `all_<name>`.

    Rows are range-partitioned evenly. Each partition computes local sums and adds the totals of
    the preceding partitions, so no single task has to process an entire group.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    keys = [*group_cols, "_range"]
    n_ranges = partitioned_df.rdd.getNumPartitions()

    def sum_over(values: Mapping[str, ColumnOrName], window: WindowSpec) -> Column:
        return F.struct(
            *(F.sum(value).over(window).alias(name) for name, value in values.items())
        )

    subtotal_cols = {name: name for name in sum_cols}
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only the first and last groups in a partition can span multiple partitions.
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .withColumns(
            {
                "_earlier": sum_over(subtotal_cols, preceding_window),
                "_whole": sum_over(subtotal_cols, group_window),
            }
        )
        .withColumn("_spans", F.count("*").over(group_window) > 1)
        .where("_spans")
        .select(*keys, "_earlier", "_whole")
    )

    local_window = Window.partitionBy(*keys)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Hash partitioning would put several ranges in one task and leave other tasks idle.
    repartitioned_df = partitioned_df.repartitionById(n_ranges + 1, "_range")
    local_sums = repartitioned_df.withColumns(
        {
            "_so_far": sum_over(sum_cols, running_window),
            "_own": sum_over(sum_cols, local_window),
        }
    )
    return local_sums.join(
        broadcast_if_small(offsets, 2 * n_ranges), keys, "left"
    ).select(
        *df.columns,
        *(
            (F.col("_so_far")[name] + F.zeroifnull(f"_earlier.{name}")).alias(name)
            for name in sum_cols
        ),
        *(
            F.coalesce(f"_whole.{name}", f"_own.{name}").alias(f"all_{name}")
            for name in sum_cols
        ),
    )
