"""Compare calibration curves with exact single-machine solutions."""

import random

import numpy as np
import pytest

from lurescope.models.isotonic import with_isotonic_calibration
from lurescope.models.sigmoid import fit_sigmoids
from lurescope.plans.evaluation import fit_sigmoid_calibration
from tests.brute_force import fits
from tests.brute_force.jobs import count_by_class, expected_for
from tests.helpers import assert_same_rows, make_df, settings

SCHEMA = "run string, margin double, label int"


def test_sigmoid_calibration_matches_reference_platt_scaling(spark, data_dir):
    fitted = {
        row.run_name: row for row in fit_sigmoid_calibration(spark, data_dir).collect()
    }
    runs = {
        name: rows
        for name, rows in expected_for(data_dir).margins_by_run().items()
        if all(count_by_class(rows)) and len({row.margin for row in rows}) > 1
    }
    assert fitted.keys() == runs.keys()
    for name, rows in runs.items():
        margins = np.array([row.margin for row in rows])
        labels = [row.label for row in rows]
        slope, intercept = fits.fit_platt(margins, labels)
        brier = np.mean((fits.sigmoid(slope * margins + intercept) - labels) ** 2)
        assert fitted[name][1:] == pytest.approx(
            (*count_by_class(rows), slope, intercept, brier), abs=1e-3
        )


@pytest.mark.parametrize(("scale", "offset"), [(-1, 0), (1e-9, 0), (1e9, 0), (1, 1e4)])
def test_sigmoid_calibration_is_invariant_to_margin_scale_and_offset(
    spark, scale, offset
):
    rng = random.Random(5)
    labels = [rng.randrange(2) for _ in range(200)]
    margins = [rng.gauss(2 * label - 1, 1) for label in labels]
    slope, intercept = fits.fit_platt(margins, labels)
    rows = [
        ("run", scale * margin + offset, label)
        for margin, label in zip(margins, labels)
    ]
    fit = fit_sigmoids(make_df(spark, rows, SCHEMA), "run").first()
    assert (fit.slope * scale, fit.shift + fit.slope * offset) == pytest.approx(
        (slope, intercept), abs=1e-3
    )


def test_isotonic_curves_are_exact_across_partitions_and_batches(spark):
    rng = random.Random(6)
    probability_fns = {
        "rising": lambda x: x,
        "falling": lambda x: 1 - x,
        "flat": lambda x: 0.5,
        "one": lambda x: 1,
    }
    rows, expected = [], []
    for run, probability_fn in probability_fns.items():
        margins = [round(rng.random(), 3) for _ in range(3000)]
        labels = [int(rng.random() < probability_fn(margin)) for margin in margins]
        curve = fits.fit_isotonic(margins, labels)
        rows += [(run, *point) for point in zip(margins, labels)]
        expected += [
            (run, margin, label, curve[margin])
            for margin, label in zip(margins, labels)
        ]
    spark_conf = {
        "spark.sql.shuffle.partitions": 11,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    with settings(spark, spark_conf):
        assert_same_rows(
            with_isotonic_calibration(make_df(spark, rows, SCHEMA), "run"), expected
        )
