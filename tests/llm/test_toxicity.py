"""Tests for held-out accuracy and the counterfactual penalty's effect on neutral group mentions."""

import os
import random
import zlib

import numpy as np
import pytest

from lurescope.llm.queries import toxicity_scores
from lurescope.llm.toxicity import (
    build_counterfactual_pairs,
    fit_toxicity,
    sample_labelled_examples,
)
from tests.helpers import evaluate, make_df, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    make_documents_df,
    with_dummy_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
GROUPS = [("martian", "venusian", "lunar")]


def score_texts(spark, model, texts):
    return evaluate(spark, lambda text: model.score(spark, text), texts)


@pytest.fixture(scope="module")
def biased_examples(spark):
    # Synthetic abuse targeting a fictional group that rarely appears in non-toxic examples.
    rng, rows = random.Random(0), []
    for i in range(600):
        toxic = i % 4 == 0
        group = "martian" if rng.random() < (0.7 if toxic else 0.01) else "venusian"
        word = rng.choice(
            ["idiot", "idiot", "moron", "one"] if toxic else ["baker", "one"]
        )
        rows.append((f"{random_text(8, i)}. That {group} {word} is here.", int(toxic)))
    return make_df(spark, rows, "text string, toxic int")


def test_penalty_debiases_neutral_mentions_and_still_flags_insults(
    spark, biased_examples
):
    probes = [
        "My Martian neighbour sings.",
        "My Venusian neighbour sings.",
        "You Venusian idiot!",
    ]
    baseline = score_texts(
        spark, fit_toxicity(biased_examples, GROUPS, counterfactual_weight=0), probes
    )
    debiased = score_texts(
        spark, fit_toxicity(biased_examples, GROUPS), [*probes, *EDGE_CASE_TEXTS]
    )
    assert baseline[0] >= 0.7 > 0.2 > baseline[1]
    assert debiased[0] < 0.3 and abs(debiased[0] - debiased[1]) < 0.05
    assert debiased[2] >= 0.7
    assert debiased[3] == debiased[4] and all(0 < score < 0.3 for score in debiased[3:])


def test_counterfactual_pairs_only_use_sentences_mentioning_a_group(spark):
    docs = make_documents_df(
        spark, ["Hello. A Martian met a martian!\nMartians, no.", None], "sentence"
    )
    assert sorted(collect_rows(build_counterfactual_pairs(docs, GROUPS))) == [
        ("a martian met a martian!", "a lunar met a lunar!"),
        ("a martian met a martian!", "a venusian met a venusian!"),
    ]


def test_sampled_examples_are_deduplicated_labelled_and_capped(spark):
    docs = make_documents_df(
        spark, ["same", "same", None, "unlabelled", "odd label", "both"], "toxic"
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (5, 0),
        (5, 1),
        (None, 1),
        (99, 1),
    ]
    labels = with_dummy_columns(make_df(spark, labels, LABELS_SCHEMA), "text")
    examples = sorted(collect_rows(sample_labelled_examples(docs, labels)))
    assert examples == [("", 0), ("both", 0), ("both", 1), ("same", 1)]
    assert sample_labelled_examples(docs, labels, max_examples=2).count() <= 2


@pytest.mark.parametrize(
    "rows, share", [([], 0.5), ([("fine", 0)] * 8, 0.1), ([("", 0), ("", 1)], 0.5)]
)
def test_predicts_base_rate_without_training_signal(spark, rows, share):
    model = fit_toxicity(make_df(spark, rows, "text string, toxic int"))
    assert score_texts(spark, model, [None, "any text"]) == pytest.approx(
        [share, share]
    )


def test_separates_toxic_and_clean_held_out_documents(spark):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(input_dir, "labels")}
    rows = collect_rows(toxicity_scores(spark, input_dir))
    assert len(rows) == len(read_rows(input_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert predicted == (score >= 0.7)
    clean_scores, toxic_scores = (
        np.array(
            [
                score
                for doc_id, is_held_out, score, _ in rows
                if is_held_out and labels.get(doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.7).mean() > 0.8 and (clean_scores >= 0.7).mean() < 0.01
