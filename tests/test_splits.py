"""Tests that splits, folds and samples have exact sizes and do not depend on data layout."""

import math
from collections import Counter

import pytest

from lurescope.errors import UnusableDataError
from lurescope.operators.splits import draw_balanced_sample, plan_split
from lurescope.plans import splitting
from lurescope.sources import store
from tests.brute_force.jobs import expected_for, is_usable
from tests.helpers import make_df, collect_rows, write_tables


def make_labelled_df(spark, n_legit, n_phish):
    rows = [(i, int(i >= n_legit)) for i in range(n_legit + n_phish)]
    return make_df(spark, rows, "email_id bigint, label int")


def assert_proportional(sample, population, expected_size):
    assert len(sample) == expected_size
    for label, class_size in Counter(population).items():
        assert (
            abs(sample.count(label) - expected_size * class_size / len(population)) < 1
        )


def assert_even_folds(labels_and_folds):
    for labels in ([0], [1], [0, 1]):
        sizes = [
            sum(labels_and_folds.count((label, fold)) for label in labels)
            for fold in range(5)
        ]
        assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (0, 7), (3, 3), (2, 41), (9_001, 21_013)]
)
def test_splits_and_folds_have_exact_sizes(spark, sizes):
    df = make_labelled_df(spark, *sizes)
    split = plan_split(df)
    rows = split.assign(df).collect()
    test_labels = [row.label for row in rows if row.split == "test"]
    assert_proportional(
        test_labels, [row.label for row in rows], math.ceil(len(rows) / 5)
    )
    meta_test_labels = [row.label for row in rows if row.role == "meta_test"]
    assert_proportional(
        meta_test_labels, test_labels, math.ceil(3 * len(test_labels) / 10)
    )
    for column, planned_sizes in (
        ("fold", split.fold_sizes),
        ("meta_fold", split.meta_fold_sizes),
    ):
        assignments = [(row.label, row[column]) for row in rows]
        assert_even_folds(assignments)
        assert planned_sizes == [
            {label: assignments.count((label, fold)) for label in (0, 1)}
            for fold in range(5)
        ]


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    def get_test_ids(df, seed):
        return {
            row.email_id
            for row in plan_split(df, seed).assign(df).collect()
            if row.split == "test"
        }

    df = make_labelled_df(spark, 600, 400)
    test_ids = get_test_ids(df, 42)
    assert test_ids == get_test_ids(df.orderBy(df.email_id.desc()).repartition(7), 42)
    assert len(test_ids & get_test_ids(df, 43)) < len(test_ids) / 2
    assert len({email_id // 50 for email_id in test_ids}) == 20


def test_rejects_unknown_labels(spark):
    with pytest.raises(UnusableDataError, match="labels other than 0 and 1"):
        plan_split(make_df(spark, [(1, 0), (2, 7)], "email_id bigint, label int"))


def test_split_jobs_produce_consistent_assignments(spark, data_dir):
    split, roles, folds = (
        sorted(collect_rows(job(spark, data_dir)))
        for job in (
            splitting.stratified_split,
            splitting.nested_meta_split,
            splitting.stratified_folds,
        )
    )
    usable_rows = [
        (row.email_id, row.label)
        for row in expected_for(data_dir).tables.corpus
        if is_usable(row)
    ]
    assert (
        [row[:2] for row in split]
        == [row[:2] for row in roles]
        == [row[:2] for row in folds]
        == usable_rows
    )
    train_mask = [row[2] == "train" for row in split]
    assert (
        train_mask
        == [row[2] == "base_train" for row in roles]
        == [row[2] is not None for row in folds]
    )


def test_stored_split_is_reused_until_corpus_changes(spark, tmp_path):
    def split_and_count_versions():
        splitting.stratified_split(spark, str(tmp_path / "tables"), str(tmp_path))
        return len(store.list_complete_versions(spark, f"{tmp_path}/split"))

    corpus = [(i, None, None, "text", i % 2) for i in range(30)]
    write_tables(tmp_path / "tables", corpus=corpus[:20])
    assert [split_and_count_versions(), split_and_count_versions()] == [1, 1]
    write_tables(tmp_path / "tables", corpus=corpus)
    assert split_and_count_versions() == 2


@pytest.mark.parametrize(
    ("sizes", "size", "drawn"),
    [
        ((9000, 3000), 2000, [1000, 1000]),
        ((90, 11), 2000, [50, 11]),
        ((1, 0), 4, [0, 0]),
    ],
)
def test_balanced_sample_draws_half_per_class_capped_at_class_size(
    spark, sizes, size, drawn
):
    df = make_labelled_df(spark, *sizes)
    sample = sorted(collect_rows(draw_balanced_sample(df, size)))
    assert [sum(row[2] == label for row in sample) for label in (0, 1)] == drawn
    assert [row[0] for row in sample] == list(range(1, sum(drawn) + 1))
    assert sample == sorted(collect_rows(draw_balanced_sample(df.repartition(5), size)))


def test_small_sample_has_exact_size_across_seeds(spark):
    df = make_labelled_df(spark, 500, 500)
    assert [draw_balanced_sample(df, 2, seed).count() for seed in range(12)] == [2] * 12


def test_sample_job_returns_corpus_rows_in_shuffled_order(spark, data_dir):
    sample = sorted(collect_rows(splitting.balanced_sample(spark, data_dir)))
    corpus = {
        (row.email_id, row.text, row.label)
        for row in expected_for(data_dir).tables.corpus
        if is_usable(row)
    }
    assert len({row[1:] for row in sample} & corpus) == len(sample)
    assert {row[3] for row in sample[:20]} == {0, 1}
