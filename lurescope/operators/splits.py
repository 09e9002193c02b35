"""Exact, class-stratified splits, folds and samples that do not depend on row order.

A seeded hash of the ID orders each class pseudo-randomly, and each subset is a contiguous hash
range. Finding the range boundaries takes two passes over a narrow projection. After that, a row's
subset depends only on its ID and label, so jobs apply the split during the scan without joining
it to the texts.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.cluster import materialize, create_local_df
from lurescope.errors import UnusableDataError
from lurescope.functions.expressions import nested_literal
from lurescope.functions.labels import LEGITIMATE, PHISHING
from lurescope.functions.text import has_text

SEED = 42
N_FOLDS = 5
TEST_SHARE = Fraction(1, 5)
META_TEST_SHARE = Fraction(3, 10)

_LABELS = (LEGITIMATE, PHISHING)
_BUCKET_BITS = 12
# Subsets in hash order: training folds, meta-model folds, meta-model test set.
_META_TEST_PART = 2 * N_FOLDS


def filter_usable_rows(corpus: DataFrame) -> DataFrame:
    """Return the rows that have text to train on."""
    return corpus.where(has_text("text"))


def class_sizes(df: DataFrame) -> dict[int, int]:
    counts = df.agg(*(F.count_if(F.col("label") == label) for label in _LABELS)).first()
    return dict(zip(_LABELS, counts))


def sum_class_sizes(subsets: Sequence[Mapping[int, int]]) -> dict[int, int]:
    return {label: sum(subset[label] for subset in subsets) for label in _LABELS}


def sizes_excluding_fold(
    fold_sizes: Sequence[Mapping[int, int]], fold: int
) -> dict[int, int]:
    return sum_class_sizes([*fold_sizes[:fold], *fold_sizes[fold + 1 :]])


def _shuffle_key(seed: int, purpose: str) -> Column:
    """Return a seeded sort key. Hashing a single bigint is one-to-one, so IDs never collide."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), "email_id")


def _allocate_by_largest_remainder(
    sizes: Sequence[int], fraction: Fraction
) -> list[int]:
    """Allocate a fraction of all rows, rounded up, across classes by largest remainder."""
    target_total = math.ceil(sum(sizes) * fraction)
    quotas = [Fraction(target_total * size, sum(sizes) or 1) for size in sizes]
    allocations = [math.floor(quota) for quota in quotas]
    remainder_order = sorted(
        range(len(sizes)), key=lambda i: allocations[i] - quotas[i]
    )
    for i in remainder_order[: target_total - sum(allocations)]:
        allocations[i] += 1
    return allocations


def _allocate_fold_sizes(sizes: Sequence[int]) -> list[list[int]]:
    """Return fold sizes per class, assigning remainders in one round-robin across all classes."""
    offsets = accumulate(sizes, initial=0)
    return [
        [
            size // N_FOLDS + ((fold - offset) % N_FOLDS < size % N_FOLDS)
            for fold in range(N_FOLDS)
        ]
        for size, offset in zip(sizes, offsets)
    ]


def _part_sizes(sizes: Sequence[int]) -> list[list[int]]:
    test_sizes = _allocate_by_largest_remainder(sizes, TEST_SHARE)
    meta_test_sizes = _allocate_by_largest_remainder(test_sizes, META_TEST_SHARE)
    fold_sizes = _allocate_fold_sizes(
        [sizes[label] - test_sizes[label] for label in _LABELS]
    )
    meta_fold_sizes = _allocate_fold_sizes(
        [test_sizes[label] - meta_test_sizes[label] for label in _LABELS]
    )
    return [
        [*fold_sizes[label], *meta_fold_sizes[label], meta_test_sizes[label]]
        for label in _LABELS
    ]


@dataclass(frozen=True)
class Split:
    """The split shared by all models, stored as subset sizes and hash boundaries per label."""

    seed: int
    sizes: Sequence[Sequence[int]]
    cuts: Sequence[Sequence[int]]

    def _class_sizes(self, subsets: range) -> list[dict[int, int]]:
        return [
            {label: self.sizes[label][subset] for label in _LABELS}
            for subset in subsets
        ]

    @property
    def n_rows(self) -> int:
        return sum(map(sum, self.sizes))

    @property
    def fold_sizes(self) -> list[dict[int, int]]:
        return self._class_sizes(range(N_FOLDS))

    @property
    def meta_fold_sizes(self) -> list[dict[int, int]]:
        return self._class_sizes(range(N_FOLDS, _META_TEST_PART))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `split`, `fold` (train rows only), `role` and `meta_fold` (meta_train rows only)."""
        key = _shuffle_key(self.seed, "split")
        boundaries = F.get(nested_literal(self.cuts, "array<array<bigint>>"), "label")
        subset = F.col("_part")
        is_train = subset < N_FOLDS
        is_meta_test = subset == _META_TEST_PART
        role = (
            F.when(is_train, "base_train")
            .when(is_meta_test, "meta_test")
            .otherwise("meta_train")
        )
        columns = {
            "split": F.when(is_train, "train").otherwise("test"),
            "fold": F.when(is_train, subset),
            "role": role,
            "meta_fold": F.when(~is_train & ~is_meta_test, subset - N_FOLDS),
        }
        subset_index = F.size(F.filter(boundaries, lambda boundary: boundary <= key))
        return df.withColumn("_part", subset_index).withColumns(columns).drop("_part")


def _find_bucket_and_rank(
    histogram: Mapping[int, int], position: int
) -> tuple[int, int]:
    """Map a row's position within its class to a bucket and a 1-based rank in that bucket."""
    for bucket, size in sorted(histogram.items()):
        if position < size:
            return bucket, position + 1
        position -= size
    raise IndexError(position)


def plan_split(df: DataFrame, seed: int = SEED) -> Split:
    """Plan an 80/20 split, a further 70/30 split of the test set, and folds for both training sets.

    `df` must have `email_id` and `label`. A fixed-size histogram locates the hash bucket that
    contains each boundary, so only those few buckets are sorted.
    """
    key = _shuffle_key(seed, "split")
    bucket = F.shiftright(key, 64 - _BUCKET_BITS)
    hashed_df = df.select("label", key.alias("key"), bucket.alias("bucket"))
    histograms = [Counter(), Counter()]
    known_label = F.when(F.col("label").isin(*_LABELS), F.col("label"))
    for label, bucket_id, size in (
        hashed_df.groupBy(known_label, "bucket").count().collect()
    ):
        if label is None:
            raise UnusableDataError(
                "Cannot split the corpus: it has labels other than 0 and 1."
            )
        histograms[label][bucket_id] = size

    sizes = _part_sizes([histogram.total() for histogram in histograms])
    boundary_positions = [
        (label, *_find_bucket_and_rank(histograms[label], offset))
        for label in _LABELS
        for offset in accumulate(sizes[label])
        if offset < sum(sizes[label])
    ]
    join_keys = ["label", "bucket", "rank"]
    positions_df = create_local_df(
        df.sparkSession,
        [dict(zip(join_keys, position)) for position in boundary_positions],
        "label int, bucket bigint, rank int",
    )
    boundary_rows = (
        hashed_df.where(
            F.col("bucket").isin([bucket_id for _, bucket_id, _ in boundary_positions])
        )
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("label", "bucket").orderBy("key")),
        )
        .join(F.broadcast(positions_df), join_keys)
        .collect()
    )
    boundaries = [
        sorted(row["key"] for row in boundary_rows if row["label"] == label)
        for label in _LABELS
    ]
    return Split(seed, sizes, boundaries)


def _class_size_column(sizes: Mapping[int, int]) -> Column:
    return F.get(
        nested_literal([sizes[label] for label in _LABELS], "array<bigint>"), "label"
    )


def draw_balanced_sample(
    df: DataFrame, sample_size: int = 2000, seed: int = SEED
) -> DataFrame:
    """Sample up to `sample_size` rows, half per class, numbered by `position` in shuffled order.

    The rows with the lowest hashes are taken from each class. Only a hash range wide enough to
    contain them is sorted, and the range is widened in the unlikely case that it has too few rows.
    """
    sizes = class_sizes(df)
    n_per_class = min(sample_size, sum(sizes.values())) // 2
    key = _shuffle_key(seed, "draw")
    label_col = F.col("label")
    expected_rank = (key / 2.0**64 + 0.5) * _class_size_column(sizes)
    rank_limit = n_per_class
    while True:
        rank_limit *= 2
        candidates = materialize(df.where(expected_rank <= rank_limit))
        if all(
            n >= min(n_per_class, sizes[label])
            for label, n in class_sizes(candidates).items()
        ):
            break
    legitimate_df, phishing_df = (
        candidates.where(label_col == label).orderBy(key).limit(n_per_class)
        for label in _LABELS
    )
    position = F.row_number().over(Window.orderBy(_shuffle_key(seed, "mix")))
    return legitimate_df.unionByName(phishing_df).select(
        position.alias("position"), *df.columns
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add each row's class size, class share and balanced class weight."""
    sizes = class_sizes(df)
    n_rows = sum(sizes.values())
    n_classes = sum(size > 0 for size in sizes.values())
    class_size = _class_size_column(sizes)
    return df.withColumns(
        {
            "class_size": class_size,
            "class_share": F.try_divide(class_size, F.lit(n_rows)),
            "weight": F.try_divide(F.lit(n_rows), class_size * n_classes),
        }
    )
