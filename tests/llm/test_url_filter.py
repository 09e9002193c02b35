"""Test URL rules and Viterbi against reference results, and the classifier on unseen hosts."""

import math
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from lurescope.llm import url_filter
from lurescope.llm.queries import URL_RULES, url_verdicts
from tests.helpers import make_df, collect_rows
from tests.llm.support import (
    read_rows,
    multisets_equal,
    with_dummy_columns,
    write_table,
)

RULES_SCHEMA = "host string, path string, verdict string"


def match_url_rules(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]) if parts else ""
    path = parts[2] if parts else ""
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(9)]
    costs = {word: rng.uniform(1, 9) for word in vocabulary}

    def total_cost(words):
        return sum(costs.get(word, 6 + len(word) * math.log(10)) for word in words)

    for _ in range(60):
        name = "".join(rng.choices("abc", [5, 5, 1], k=rng.randint(1, 9)))
        split_points = product(*(((), (i,)) for i in range(1, len(name))))
        segmentations = (
            [name[a:b] for a, b in pairwise((0, *sum(p, ()), len(name)))]
            for p in split_points
        )
        words = url_filter.viterbi(name, costs, 6)
        assert "".join(words) == name
        assert total_cost(words) == pytest.approx(min(map(total_cost, segmentations)))


def test_edge_case_url_verdicts_match_reference(spark, tmp_path):
    urls = [
        None,
        "",
        "example.net/en/",
        "http://net",
        "http://net/",
        "x://A.EXAMPLE.net/en/Ab?q#f",
    ]
    urls += [
        "http://notexample.net/en/",
        "http://example.com/de",
        "http://example.com/DE/",
    ]
    urls += [
        "http://a.example.com/de/x",
        "http://example.net:80/",
        "http://Ü.org/fr/",
        "://",
    ]
    urls += ["http://a.org?/fr/", "a?b=http://x.net/\ny://z", "http://example.net./"]
    urls += ["http://" + "long" * 3000 + ".net/" + "path/" * 100_000]
    urls += ["http://.net/", "http://net/", "http://10.0.0.1/"]
    pages = [(i % 18 or None, url, None) for i, url in enumerate(urls)]
    verdicts = url_verdicts(spark, write_table(tmp_path, "pages", pages)).drop(
        "log_odds"
    )
    expected = [(page_id, *match_url_rules(url)) for page_id, url, _ in pages]
    assert multisets_equal(
        collect_rows(verdicts), [(*row[:4], row[4] or "allow") for row in expected]
    )


def test_classifies_unseen_concatenated_hostnames_by_tokens(spark):
    bad = ["lucky", "casino", "bonus", "spins"]
    good = ["garden", "river", "library", "music"]
    hosts = [
        (a + b, words is bad)
        for words in (bad, good)
        for a, b in product(words, repeat=2)
    ]
    unseen = [
        ("bonusspinslucky", True),
        ("riverlibrarygarden", False),
        ("qzxmusicqzx", False),
    ]
    rows = [
        (i, f"http://{name}.example/") for i, (name, _) in enumerate(hosts + unseen)
    ]
    pages = with_dummy_columns(
        make_df(spark, rows, "page_id long, url string"), "host", "verdict", "name"
    )
    labels = [(f"http://{name}.example/", blocked) for name, blocked in hosts] + [
        ("x", None)
    ]

    corpus = make_df(spark, [(" ".join(bad + good),), (None,)] * 30, "text string")
    tokens = url_filter.tokenize_addresses(
        pages, url_filter.fit_word_model(corpus, "text", ())
    )
    is_target = tokens.address == url_filter.address_key(
        F.lit("http://bonusspinslucky.example/")
    )
    words = collect_rows(tokens.where(is_target).select("token"))
    assert multisets_equal(words, zip(["bonus", "spins", "lucky", "example"]))
    labels = make_df(spark, labels, "url string, blocked boolean")
    labels = labels.select(url_filter.address_key("url"), "blocked")
    tied_rules = [
        (f"{hosts[-1][0]}.example", "/", verdict) for verdict in ("allow", "block")
    ]
    model = url_filter.fit_url_model(tokens, labels)
    rules = make_df(spark, tied_rules, RULES_SCHEMA)
    verdicts = url_filter.classify_urls(pages, rules, model, tokens).select(
        "host", "verdict"
    )
    assert dict(collect_rows(verdicts)) == {
        f"{name}.example": "block" if blocked or name == hosts[-1][0] else "allow"
        for name, blocked in hosts + unseen
    }


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert url_verdicts(spark, write_table(tmp_path, "pages", [])).count() == 0


def test_sample_verdicts_apply_rules_before_classifier(spark, sample_dir):
    urls = {page["page_id"]: page["url"] for page in read_rows(sample_dir, "pages")}
    rows = collect_rows(url_verdicts(spark, sample_dir))
    assert len(rows) == len(urls)
    for page_id, host, path, rule, verdict, _ in rows:
        *parts, rule_verdict = match_url_rules(urls[page_id])
        blocked_words = set(re.findall("[a-z]+", host)) & set(url_filter.BLOCKED_WORDS)
        assert [host, path, rule, verdict] == [
            *parts,
            rule_verdict or ("block" if blocked_words else "allow"),
        ]
