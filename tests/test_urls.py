"""Tests for URL and anchor parsing and brand matching. All addresses are synthetic."""

import random
import time
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lurescope.functions import urls
from lurescope.functions.similarity import closest_brand
from lurescope.operators.domains import fuzzy_match_brands
from lurescope.operators.links import inspect_anchors, linked_hosts, parse_links
from lurescope.plans import links, scoring
from lurescope.word_lists import WordLists
from tests.brute_force.jobs import ReferenceJobs
from tests.brute_force.mail import edit_distance
from tests.helpers import (
    assert_same_rows,
    evaluate,
    make_df,
    collect_rows,
    write_tables,
)
from tests.odd_tables import START, make_edge_case_tables

URL_PIECES = "http:// www. HTTPS:// [ ] [::1] @ : :80 / ? # ; . .. 1 255 256 007 a B é co xa qm , )"


def random_url_rows(fragments, prefix):
    rng = random.Random(3)
    return [
        (i, prefix + "".join(rng.choices(fragments, k=rng.randrange(12))))
        for i in range(20_000)
    ]


@pytest.fixture
def brute_force(odd_dir):
    """Return a factory that builds brute-force reference jobs from (id, content) inbox rows."""

    def make_reference_jobs(inbox):
        reference = ReferenceJobs(odd_dir)
        reference.tables.inbox = [
            SimpleNamespace(message_id=i, content=text) for i, text in inbox
        ]
        return reference

    return make_reference_jobs


def test_url_parsing_and_host_splitting_match_reference(spark, lists, brute_force):
    rows = random_url_rows(URL_PIECES.split(), "http://")
    inbox_df = make_df(spark, rows, "message_id bigint, content string").repartition(4)
    reference = brute_force(rows)
    assert_same_rows(parse_links(inbox_df), reference.parse_urls())
    assert_same_rows(linked_hosts(inbox_df, lists), reference.split_hosts())


def test_anchor_parsing_matches_reference_html_parser(spark, lists, brute_force):
    rng = random.Random(4)
    values = [
        "http://a.xa",
        "'www.b.qm/?x=1&amp;y'",
        '"c.co.xa/>"',
        '""',
        "mailto:e@f.xa",
    ]
    tags = [
        f"<{rng.choice(['a', 'A', 'abbr'])}"
        + "".join(
            f"{rng.choice([' ', chr(10)])}{name}{rng.choice(['=', ' = '])}{rng.choice(values)}"
            for name in rng.choices(
                ["href", "HREF", "title", "data-href"], k=rng.randrange(4)
            )
        )
        + rng.choice([">", " >"])
        for _ in range(40)
    ]
    fragments = "</a>|</A >|<!--|-->|<script>|</script>|<b>| |/|a.xa|WWW.b.qm|d.none|c&period;co.xa"
    rows = random_url_rows(tags + fragments.split("|") * 4, "")
    inbox_df = make_df(spark, rows, "message_id bigint, content string").repartition(4)
    assert_same_rows(
        inspect_anchors(inbox_df, lists), brute_force(rows).anchor_mismatches()
    )


def test_many_unclosed_anchors_are_processed_within_time_limit(spark, tmp_path):
    contents = [
        "<a href=x>" * 100_000 + "verify your password at www.b.qm",
        "".join(f"<a href=www.h{i}.xa>h0.xa " for i in range(35_000)) + "b.qm",
        '<a x=b=" y=">' * 80_000,
    ]
    inbox = [
        (i, START, None, None, None, content) for i, content in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path, **make_edge_case_tables() | {"inbox": inbox})
    start_time = time.monotonic()
    counts_df = (
        links.anchor_mismatches(spark, data_dir)
        .groupBy("message_id", "shown_domain")
        .count()
    )
    assert_same_rows(
        counts_df, [(0, None, 100_000), (1, "b.qm", 1), (1, "h0.xa", 34_999)]
    )
    assert len(collect_rows(links.hidden_link_risks(spark, data_dir))) == 35_000
    assert len(collect_rows(scoring.score_inbox(spark, data_dir))) == 3
    assert time.monotonic() - start_time < 120


def test_wildcard_and_exception_rules(spark):
    rules = ["ck", "*.ck", "!www.ck", "co.ck", "a.*.jp", "jp"]
    lists = WordLists({"public_suffix": rules})
    cases = {
        "x.shop.any.ck": ["shop.any.ck", "*.ck"],
        "x.www.ck.": ["www.ck", "!www.ck"],
        "shop.co.ck": ["shop.co.ck", "co.ck"],
        "ck": [None, "ck"],
        "x.a.b.jp": ["x.a.b.jp", "a.*.jp"],
        "x.c.b.jp": ["b.jp", "jp"],
        "x.none": [None, None],
    }

    def get_domain_and_rule(host):
        return F.array(
            urls.registered_domain(host, lists), urls.suffix_rule(host, lists)
        )

    assert evaluate(spark, get_domain_and_rule, cases) == list(cases.values())


def test_fuzzy_brand_join_finds_all_matches_within_threshold(spark):
    rng = random.Random(5)
    names = sorted(
        {"".join(rng.choices("ab🙂", k=rng.randrange(1, 16))) for _ in range(900)}
    )
    brands = names[::20]
    labels = set(names) - set(names[::20])
    expected = [
        (label, brand, distance)
        for label, brand in product(labels, brands)
        if 100 * (distance := edit_distance(label, brand))
        <= 28 * max(len(label), len(brand))
    ]
    matches_df = fuzzy_match_brands(
        make_df(spark, zip(labels), "domain_label string"), WordLists({"brand": brands})
    )
    assert_same_rows(matches_df.drop("similarity"), expected)


def test_extracts_url_host_path_and_query(spark):
    def extract_components(url):
        return F.array(
            urls.host_of(url), urls.extract_path(url), urls.extract_query(url)
        )

    cases = {
        "http://Bank.test@Evil_Host.qm:8080/a;b/c;d?Next=1#top": [
            "evil_host.qm",
            "/a;b/c",
            "Next=1",
        ],
        "http://[2001:DB8::1]:80": ["2001:db8::1", "", ""],
        "http://пример.test./#?no": ["пример.test.", "/", ""],
    }
    assert evaluate(spark, extract_components, cases) == list(cases.values())


def test_registered_domain_uses_longest_matching_suffix(spark, lists):
    hosts = [
        "a.b.co.xa",
        "b.xa.",
        "co.xa",
        "x.prov.xd",
        "x.town.prov.xd",
        "b.none",
        "1.2.3.4",
    ]
    domains = evaluate(spark, lambda host: urls.registered_domain(host, lists), hosts)
    assert domains == ["b.co.xa", "b.xa", None, "prov.xd", "x.town.prov.xd", None, None]


def test_closest_brand(spark, lists):
    labels = [
        ["gatosh"],
        ["gatosx"],
        ["my-hatu1", "gatosyy"],
        ["hatul-unrelated"],
        [""],
        [],
    ]
    matches = evaluate(
        spark, lambda col: closest_brand(col, lists), labels, "array<string>"
    )
    assert [(match["similarity"], match["brand"]) for match in matches] == [
        (0.0, None),
        (10 / 12, "gatosh"),
        (12 / 13, "gatosy"),
        (0.0, None),
        (0.0, None),
        (0.0, None),
    ]


def test_similarity_threshold_is_inclusive(spark):
    lists = WordLists({"brand": ["abcdefghi"]})
    labels = [["abcdefghi" + "z" * 7], ["abcdefghi" + "z" * 8]]
    matches = evaluate(
        spark, lambda col: closest_brand(col, lists), labels, "array<string>"
    )
    assert [match["similarity"] for match in matches] == [0.72, 0.0]
