"""Tests for training the three models on the sample corpus and evaluating them on held-out rows."""

import json
from pathlib import Path
from statistics import fmean
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from lurescope.errors import MissingInput, UnusableDataError
from lurescope.models.forest import (
    URL_INPUTS,
    Forest,
    export_nodes,
    fit_forest,
    url_inputs,
    build_weighted_examples,
)
from lurescope.models.meta import META_INPUTS, fit_regression
from lurescope.plans import splitting, training
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources import bundle
from lurescope.sources.tables import SCHEMAS, read_table
from tests.brute_force import fits
from tests.brute_force.jobs import expected_for, is_usable
from tests.brute_force.mail import urls_of
from tests.helpers import make_arrow_table, make_df, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("workspace"))
    return SimpleNamespace(
        root=root,
        text=training.train_text_model(spark, sample_dir, root).first(),
        url=training.train_url_model(spark, sample_dir, root).first(),
        meta=sorted(training.train_meta_model(spark, sample_dir, root).collect()),
    )


@pytest.fixture(scope="module")
def text_scores(spark, sample_dir):
    return sorted(training.calibrated_text_scores(spark, sample_dir).collect())


def read_report(trained, stage):
    return json.loads(Path(trained.root, stage, "v00000001", "report.json").read_text())


def count_predictions(metrics):
    return metrics.tn + metrics.fp + metrics.fn + metrics.tp


def test_text_model_is_accurate_and_calibration_improves_brier_score(
    trained, text_scores
):
    metrics = trained.text
    test_rows = [row for row in text_scores if row.split == "test"]
    assert (metrics.n_train, metrics.n_test, count_predictions(metrics)) == (
        len(text_scores) - len(test_rows),
        len(test_rows),
        len(test_rows),
    )
    assert metrics.accuracy >= 0.88 and metrics.recall >= 0.9
    assert metrics.brier < metrics.brier_before <= 0.08
    assert metrics.brier == pytest.approx(
        fmean((row.probability - row.label) ** 2 for row in test_rows), abs=1e-4
    )
    assert metrics.meets_target == (metrics.recall >= 0.95)
    matrix = read_report(trained, "text_model")["confusion_matrix"]["matrix"]
    assert matrix == [[metrics.tn, metrics.fp], [metrics.fn, metrics.tp]]


def test_held_out_scores_have_high_auc_and_match_phishing_rate(text_scores):
    _, labels, _, raw, calibrated = zip(
        *(row for row in text_scores if row.split == "test")
    )
    assert min(fits.auc(raw, labels), fits.auc(calibrated, labels)) >= 0.93
    assert fmean(calibrated) == pytest.approx(fmean(labels), abs=0.06)


def test_saved_bundle_scores_match_fitted_model(
    spark, sample_dir, trained, text_scores
):
    cascade = bundle.load_cascade(spark, sample_dir, f"{trained.root}/meta_model")
    reloaded_scores = dict(
        cascade.text.score(read_table(spark, sample_dir, "corpus"))
        .select("email_id", "probability")
        .collect()
    )
    assert [reloaded_scores[row.email_id] for row in text_scores] == pytest.approx(
        [row.probability for row in text_scores], abs=1e-3
    )


def test_held_out_texts_do_not_leak_into_training(spark, odd_dir, tmp_path):
    scores = sorted(training.calibrated_text_scores(spark, odd_dir).collect())
    test_ids = {row.email_id for row in scores if row.split == "test"}
    tables = make_edge_case_tables()
    corpus = [
        (*row[:3], "prize meeting", row[4]) if row[0] in test_ids else row
        for row in tables["corpus"]
    ]
    modified_dir = write_tables(
        tmp_path, corpus=corpus, word_lists=tables["word_lists"]
    )
    for old, new in zip(
        scores,
        sorted(training.calibrated_text_scores(spark, modified_dir).collect()),
        strict=True,
    ):
        assert new[:3] == old[:3]
        assert old.split == "test" or new[3:] == pytest.approx(old[3:], abs=1e-4)


def test_url_model_trains_only_on_rows_with_urls(trained, sample_dir):
    metrics = trained.url
    tables = expected_for(sample_dir).tables
    has_url = [bool(urls_of(row.text)) for row in tables.corpus if is_usable(row)]
    assert (metrics.n_with_url, metrics.n_skipped) == (
        has_url.count(True),
        has_url.count(False),
    )
    assert (
        metrics.n_with_url - metrics.n_train
        == metrics.n_test
        == count_predictions(metrics)
    )
    assert metrics.auc >= 0.78
    report = read_report(trained, "url_model")
    assert report["feature_order"] == list(URL_INPUTS)
    assert report["probes"]["n_probes"] == sum(
        case.case_group.startswith("url_probe") for case in tables.gate_cases
    )


def test_feature_importances_are_reproducible(spark, sample_dir, trained):
    rows = training.url_feature_importances(spark, sample_dir).orderBy("rank").collect()
    assert [row.rank for row in rows] == list(range(1, 10))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert "max_tld_risk_score" in [row.feature for row in rows[:3]]
    reported = read_report(trained, "url_model")["feature_importances"]
    assert [(row.feature, round(row.importance, 4)) for row in rows] == list(
        reported.items()
    )


def test_exported_forest_scores_match_mllib(spark, tmp_path):
    links = F.struct(
        F.lit(True).alias("has_url"),
        *(F.pmod(F.hash("id", F.lit(name)), 4).alias(name) for name in URL_INPUTS),
    )
    label = (F.col("links.url_count") + F.pmod(F.hash("email_id"), 3) > 3).cast("int")
    df = (
        spark.range(200)
        .select(F.col("id").alias("email_id"), links.alias("links"))
        .withColumn("label", label)
    )
    model = fit_forest(df, seed=1)
    forest = Forest.from_table(
        export_nodes(spark, model, str(tmp_path / "model")).toArrow()
    )
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(url_inputs(df.links)))
    )
    actual, expected = zip(
        *scored_df.select(
            forest.score(df.links), vector_to_array("probability")[1]
        ).collect()
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("node", "complaint"),
    [
        ((1, 1, True, "url_count", 0.5, 1, 1, 0.5), "circle"),
        ((1, 1, True, "colour", 0.5, 2, 3, 0.5), "colour"),
    ],
)
def test_forest_rejects_cycles_and_unknown_features(spark, node, complaint):
    with pytest.raises(UnusableDataError, match=complaint):
        Forest.from_table(make_arrow_table([node], SCHEMAS["model_trees"]))


def test_malformed_nodes_are_logged(spark, caplog):
    valid = [
        (1, 1, True, "url_count", 0.5, 2, 2, 0.5),
        (2, 1, False, None, None, None, None, 0.5),
    ]
    malformed = [
        (3, 2, True, "url_count", None, 2, 2, 0.5),
        (4, 3, True, "url_count", 1.0, 2, 9, 0.5),
    ]
    Forest.from_table(make_arrow_table(valid, SCHEMAS["model_trees"]))
    assert "damaged" not in caplog.text
    Forest.from_table(make_arrow_table(valid + malformed, SCHEMAS["model_trees"]))
    assert "2 damaged node(s)" in caplog.text
    leaf_with_child = (5, 4, True, None, None, 2, None, 0.5)
    Forest.from_table(
        make_arrow_table([*valid, *malformed, leaf_with_child], SCHEMAS["model_trees"])
    )
    assert "3 damaged node(s)" in caplog.text


def test_malformed_tree_predicts_from_last_reachable_node(spark):
    nodes = [
        (1, 1, True, "url_count", 1.0, 2, 99, 0.4),
        (2, 1, False, None, None, None, None, 0.1),
        (3, 2, True, "url_count", None, 4, 4, 0.8),
        (4, 2, False, None, None, None, None, 0.0),
    ]
    forest = Forest.from_table(make_arrow_table(nodes, SCHEMAS["model_trees"]))
    features = [[n_links] + [0] * (len(URL_INPUTS) - 1) for n_links in (1, 2)]
    assert forest.predict(features) == pytest.approx([(0.1 + 0.8) / 2, (0.4 + 0.8) / 2])


def test_weighted_examples_are_downsampled_only_when_capped(spark):
    links = F.struct(*((F.col("id") < 10).alias(name) for name in URL_INPUTS))
    df = (
        spark.range(5000)
        .select((F.col("id") < 10).cast("int"), links)
        .toDF("label", "links")
    )
    full_totals, capped_totals = (
        build_weighted_examples(df, cap).agg(F.count("*"), F.sum("weight")).first()
        for cap in (None, 64)
    )
    assert (full_totals[0], capped_totals[0]) == (5000, 74)
    assert full_totals[1] == pytest.approx(capped_totals[1])


def test_downsampled_forest_auc_is_close_to_full_forest(spark, sample_dir, trained):
    capped_metrics = training.train_url_model(
        spark, sample_dir, max_per_pattern=8
    ).first()
    assert capped_metrics.auc != trained.url.auc
    assert capped_metrics.auc == pytest.approx(trained.url.auc, abs=0.02)


def test_meta_model_uses_exactly_the_held_out_rows(trained):
    assert [row.threshold_pct for row in trained.meta] == [50, 60]
    for row in trained.meta:
        assert (
            trained.text.n_test - row.n_meta_train
            == row.n_meta_test
            == count_predictions(row)
        )
        assert row.auc == trained.meta[0].auc >= 0.88
    report = read_report(trained, "meta_model")
    assert report["feature_order"] == list(META_INPUTS)
    assert next(iter(report["coefficients"])) == "stage1_score"


def test_constant_features_have_zero_weight(spark):
    rows = [(i % 2, [i % 2 + i / 7, *[0.1] * 11]) for i in range(20)]
    fit = fit_regression(
        make_df(spark, rows, "label int, inputs array<double>"), {0: 10, 1: 10}
    )
    assert fit.weights[0] > 0
    assert (set(fit.means[1:]), set(fit.scales[1:]), set(fit.weights[1:])) == (
        {0.1},
        {1.0},
        {0.0},
    )


def test_meta_model_error_lists_missing_base_models(spark, odd_dir, tmp_path):
    with pytest.raises(MissingInput, match="text_model, url_model"):
        training.train_meta_model(spark, odd_dir, str(tmp_path))


def test_meta_model_rejects_base_models_from_different_split(spark, odd_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    splitting.stratified_split(spark, odd_dir, workspace.root, seed=1)
    for stage in ("text_model", "url_model"):
        with workspace.publish(stage, workspace.require("split")):
            pass
    with pytest.raises(UnusableDataError, match="the split has changed"):
        training.train_meta_model(spark, odd_dir, workspace.root)


def test_training_raises_on_missing_corpus_or_class(spark, tmp_path):
    with pytest.raises(MissingInput, match="corpus"):
        training.train_text_model(spark, str(tmp_path))
    write_tables(
        tmp_path,
        corpus=[(i, None, None, "a text", 1) for i in range(20)],
        word_lists=[],
    )
    with pytest.raises(UnusableDataError, match="legitimate"):
        training.train_text_model(spark, str(tmp_path))
