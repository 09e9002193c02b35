"""What a Python worker needs does not follow the size of its batches. The mail is made up."""

import tracemalloc
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lurescope.functions import expressions, similarity
from lurescope.functions.terms import term_counts
from lurescope.models.forest import URL_INPUTS, Forest
from lurescope.models.text import TextModel
from lurescope.models.vocabulary import Vocabulary, term_coverage, tfidf_vector
from lurescope.operators.cascade import predict_messages
from lurescope.operators.terms import ALL_DOCUMENTS_TERM, term_frequencies
from lurescope.plans import streams
from lurescope.sources.bundle import load_cascade
from lurescope.sources.tables import SCHEMAS, read_table
from lurescope.streaming.feeds import stream_table
from tests.brute_force.jobs import expected_for
from tests.helpers import (
    add_file,
    make_arrow_table,
    assert_same_rows,
    evaluate,
    make_df,
    get_physical_plan,
    write_tables,
)
from tests.odd_tables import (
    PHISHING_TEXTS,
    LEGITIMATE_TEXTS,
    START,
    make_edge_case_tables,
)

ALLOWED_BYTES = 16 << 20
COPIES = 120
FILLER = " claim prize team meeting agenda" * 1000
LONG_MAILS = [
    PHISHING_TEXTS[0] + FILLER,
    FILLER + " " + PHISHING_TEXTS[2],
    LEGITIMATE_TEXTS[0] * 600,
    None,
    "",
]

VOCABULARY = Vocabulary(
    pa.array(["claim prize", "hurry", "team"]), np.array([1.5, 2, 1]), ["the"]
)
MODEL = TextModel(VOCABULARY, np.array([[2.0, 1.0, -3.0]]), [0.5], [1.0], [0.0])
TERM_STEPS = {
    "counts": lambda text: term_counts(text, VOCABULARY.stop_words),
    "margins": lambda text: MODEL.margins_of(tfidf_vector(text, VOCABULARY)),
    "coverage": lambda text: term_coverage(text, VOCABULARY),
    "evidence": lambda text: MODEL.evidence(text, 2),
}


@pytest.fixture
def little_memory(spark, monkeypatch):
    """Fail a task in which a function of Arrow arrays allocates over ALLOWED_BYTES at a time."""
    arrow_udf = F.arrow_udf
    n_batches = spark.sparkContext.accumulator(0)

    def watched_udf(function, return_type):
        @wraps(function)
        def watched(*columns):
            # Arrow imports pandas for its first array, which is no part of the work on a batch.
            pa.array([0])
            tracemalloc.start()
            try:
                result = function(*columns)
                peak = tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()
            if peak > ALLOWED_BYTES:
                raise MemoryError(f"{function.__name__} took {peak >> 20} MB")
            n_batches.add(1)
            return result

        return arrow_udf(watched, return_type)

    monkeypatch.setattr(F, "arrow_udf", watched_udf)
    yield
    assert n_batches.value


@pytest.fixture
def small_results(spark, monkeypatch):
    """Fail a task in which Python hands Spark over ALLOWED_BYTES of Arrow data at a time."""
    frames = type(spark.range(0))
    n_results = spark.sparkContext.accumulator(0)
    arrow_udf = F.arrow_udf
    map_in_arrow = frames.mapInArrow

    def checked(result):
        if result.nbytes > ALLOWED_BYTES:
            raise MemoryError(f"A result took {result.nbytes >> 20} MB")
        n_results.add(1)
        return result

    def watched_udf(function, return_type):
        return arrow_udf(
            wraps(function)(lambda *columns: checked(function(*columns))), return_type
        )

    def watched_map(rows, function, schema):
        return map_in_arrow(
            rows, lambda batches: map(checked, function(batches)), schema
        )

    monkeypatch.setattr(F, "arrow_udf", watched_udf)
    monkeypatch.setattr(frames, "mapInArrow", watched_map)
    yield
    assert n_results.value


@pytest.fixture
def long_mail(tmp_path):
    """A feed with COPIES messages for each long mail, and what is expected for one of each."""
    inbox = [
        (at, START, None, None, None, text)
        for at, text in enumerate(LONG_MAILS * COPIES)
    ]
    tables = {
        name: rows for name, rows in make_edge_case_tables().items() if name != "inbox"
    }
    feed = write_tables(tmp_path / "feed", **tables)
    add_file(feed, "inbox", inbox)
    once = write_tables(tmp_path / "once", inbox=inbox[: len(LONG_MAILS)], **tables)
    return feed, expected_for(once)


@pytest.mark.parametrize(
    "lengths", [[], [0, 3], [9000] * 200, [5, 2_000_000, 0, 700_000, 5]]
)
def test_slices_are_small_and_keep_every_row_whole_and_in_order(lengths):
    texts = pa.array(["x" * length for length in lengths], pa.string())
    numbers = pa.array(range(len(lengths)), pa.int64())

    @expressions.in_slices
    def paired(*columns):
        size = sum(column.nbytes for column in columns)
        assert size <= expressions.SLICE_BYTES or len(columns[0]) == 1
        return pa.StructArray.from_arrays(columns, ["number", "text"])

    assert paired(numbers, texts).flatten() == [numbers, texts]


@pytest.mark.usefixtures("little_memory")
def test_a_large_batch_is_counted_by_hour_in_little_memory(spark, long_mail):
    feed, once = long_mail
    assert_same_rows(
        streams.stream_hourly_verdicts(spark, feed),
        [(*key, n * COPIES, risk) for *key, n, risk in once.stream_hourly_verdicts()],
    )


@pytest.mark.usefixtures("little_memory")
def test_a_large_batch_is_scored_in_little_memory(spark, long_mail):
    feed, once = long_mail
    n_mails = len(LONG_MAILS)
    predictions = once.stream_score_inbox()
    assert_same_rows(
        streams.stream_score_inbox(spark, feed),
        [
            (at + copy * n_mails, *rest)
            for at, *rest in predictions
            for copy in range(COPIES)
        ],
    )


@pytest.mark.parametrize(
    ("chosen", "most_bytes"), [(None, 2 << 20), ("100k", 200 << 10)]
)
def test_a_stream_sends_python_all_mail_in_small_portions(
    spark, tmp_path, chosen, most_bytes
):
    session = spark.newSession()
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(setting, chosen)
    feed = str(tmp_path / "feed")
    n_mails = 1000
    sizes = []
    add_file(
        feed, "inbox", [(at, START, None, None, None, FILLER) for at in range(n_mails)]
    )

    @expressions.single_eval_arrow_udf("bigint")
    def portion_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def measure(mail, _):
        sizes.extend(size for (size,) in mail.select(portion_size("content")).collect())

    stream_table(session, feed, "inbox", measure, str(tmp_path / "job"))
    assert len(sizes) == n_mails
    assert max(sizes) < most_bytes
    assert session.conf.get(setting, None) == chosen


def test_predicting_takes_two_python_workers_per_core(spark, odd_dir):
    inbox = read_table(spark, odd_dir, "inbox")
    cascade = load_cascade(spark, odd_dir)
    tree = get_physical_plan(predict_messages(inbox, cascade)).split("\n\n")[0]
    assert [stage.count("ArrowEvalPython") for stage in tree.split("Exchange")] == [
        1,
        2,
    ]


@pytest.mark.usefixtures("spark")
def test_many_link_patterns_walk_the_forest_in_little_memory():
    n_trees, nodes = 200, []
    for tree in range(n_trees):
        root, left, right = range(3 * tree, 3 * tree + 3)
        nodes += [
            (root, tree, True, "url_count", float(tree), left, right, 0.5),
            (left, tree, False, None, None, None, None, 0.0),
            (right, tree, False, None, None, None, None, 1.0),
        ]
    forest = Forest.from_table(make_arrow_table(nodes, SCHEMAS["model_trees"]))
    inputs = (
        np.random.default_rng(0)
        .integers(0, n_trees, (10_000, len(URL_INPUTS)))
        .astype(float)
    )
    tracemalloc.start()
    try:
        scores = forest.predict(inputs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < ALLOWED_BYTES
    assert np.array_equal(scores, inputs[:, URL_INPUTS.index("url_count")] / n_trees)
    assert forest.predict(inputs[:0]).tolist() == []


def test_long_link_names_do_not_pile_up_in_a_worker():
    matcher = similarity._BrandMatcher(["qzv", "gatoshpay"])
    tracemalloc.start()
    try:
        assert not any(matcher.matches(f"gatoshpay{at}" * 1000) for at in range(1000))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 1 << 20
    assert matcher.matches("gatoshpay" + "x" * 7) == [(0.72, "gatoshpay")]
    assert matcher.matches("gatoshpay" + "x" * 8) == []


def test_link_names_unlike_any_brand_do_not_pile_up_in_a_worker():
    matcher = similarity._BrandMatcher(["qzv", "gatoshpay"])
    tracemalloc.start()
    try:
        assert not any(matcher.matches(f"mill{at}") for at in range(20_000))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 1 << 20


def test_lookalikes_are_still_found_once_a_worker_has_forgotten_them(monkeypatch):
    monkeypatch.setattr(similarity, "REMEMBERED_LABELS", 3)
    matcher = similarity._BrandMatcher(["qzv", "gatoshpay"])
    for digit in "0011234501":
        assert matcher.matches(f"gatoshpay{digit}") == [(18 / 19, "gatoshpay")]


@pytest.mark.usefixtures("little_memory")
@pytest.mark.parametrize("step", TERM_STEPS.values(), ids=TERM_STEPS)
def test_terms_of_a_large_batch_take_little_memory(spark, step):
    once = evaluate(spark, step, LONG_MAILS)
    assert evaluate(spark, step, LONG_MAILS * COPIES) == once * COPIES


@pytest.mark.parametrize("step", TERM_STEPS.values(), ids=TERM_STEPS)
def test_terms_do_not_depend_on_where_a_batch_is_cut(spark, monkeypatch, step):
    texts = [*PHISHING_TEXTS, None, "", "the", "unknown", *LEGITIMATE_TEXTS]
    whole = evaluate(spark, step, texts)
    monkeypatch.setattr(expressions, "SLICE_BYTES", 1)
    assert evaluate(spark, step, texts) == whole


@pytest.mark.usefixtures("small_results")
def test_term_frequencies_never_hold_all_terms_of_a_large_batch(spark, lists):
    words = [f"word{at}" for at in range(5000)]
    mails = [
        ("long", " ".join(words)),
        (None, "Prize, prize"),
        (None, None),
        ("blank", ""),
    ]
    rows = make_df(spark, mails * COPIES, "source string, text string").coalesce(1)
    terms = [ALL_DOCUMENTS_TERM, *words, *map(" ".join, pairwise(words))]
    assert_same_rows(
        term_frequencies(rows, lists, "source"),
        [
            *(("long", term, COPIES, COPIES) for term in terms),
            (None, "prize", COPIES, 2 * COPIES),
            (None, "prize prize", COPIES, COPIES),
            (None, ALL_DOCUMENTS_TERM, 2 * COPIES, 2 * COPIES),
            ("blank", ALL_DOCUMENTS_TERM, COPIES, COPIES),
        ],
    )
