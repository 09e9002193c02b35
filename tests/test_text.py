"""Tests for text cleaning, decoding and label mapping, using synthetic markup and invalid bytes."""

import io
import random
import re
import time

import pytest

from lurescope.functions.cues import markup_share
from lurescope.functions.labels import map_label
from lurescope.functions.terms import term_counts
from lurescope.functions.text import clean_text, decode_message, has_text, strip_headers
from tests.brute_force import mail
from tests.helpers import evaluate


def check(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_clean_text_extracts_visible_text(spark):
    cases = {
        None: "",
        " Pay\t42 €\r\nat  http://a.test/X ": "Pay 42 € at http://a.test/X",
        "a<BR/>b<!-- c > d -->e<SCRIPT>if(a<b){'</p>'}</script >f": "a b e f",
        '<a title="go > on">link</a>': "link",
        "<p>it's <l'ami@x.test> here's</p>": "it's here's",
        "1 < 2 > 0 <b never closed": "1 < 2 > 0 <b never closed",
        "no\xa0break\x1cand zero\u200bwidth": "no break and zero\u200bwidth",
    }
    check(spark, clean_text, cases)


def test_entities_are_decoded_once_and_only_in_html(spark):
    cases = {
        "R&amp;D": "R&amp;D",
        "<p>&amp;lt;b&amp;gt; &lt;i&gt;": "&lt;b&gt; <i>",
        "<p>&eacute;&#233;&#xE9;&#x1F642;&#0000065;": "ééé🙂A",
        "<p>http&colon;&sol;&sol;x&period;test": "http://x.test",
        "<p>&#128; &#0; &#xD800; &#xFEFF;": "€ \ufffd \ufffd \ufeff",
        "<p>&nosuch; &amp &#; &#x;": "&nosuch; &amp &#; &#x;",
    }
    check(spark, clean_text, cases)


def random_markup():
    fragments = (
        "< > <a <p> </a> <!-- --> <script> </script> <STYLE x> </style > = \" ' & ; &amp; &#65; "
        "&nbsp; &lt; # x / ! ? é 🙂"
    ).split() + [" ", "\n", "\u2003"]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)]


def test_clean_text_matches_reference_on_malformed_html(spark):
    assert evaluate(spark, clean_text, random_markup()) == list(
        map(mail.clean, random_markup())
    )


def test_markup_share_counts_bracketed_spans_and_rounds_half_to_even(spark):
    tie_cases = [
        "<b>".ljust(6000),
        "<b>".ljust(2000),
        "<abc>".ljust(2000),
        "<b>".ljust(48),
    ]
    assert evaluate(spark, markup_share, tie_cases) == [0.0, 0.002, 0.002, 0.062]
    texts = random_markup()
    expected = [
        mail.rounded_ratio(len("".join(re.findall("<[^>]+>", text))), len(text))
        for text in texts
    ]
    assert evaluate(spark, markup_share, texts) == expected


def test_clean_text_does_not_truncate_large_input(spark):
    (text,) = evaluate(
        spark, clean_text, ["<p class='x'>word&nbsp;</p>" * 40_000 + "end"]
    )
    assert text == "word " * 40_000 + "end"


def test_clean_text_handles_large_input_with_unclosed_tags(spark):
    assert evaluate(spark, clean_text, ["<p>" + "<a" * 500_000]) == ["<a" * 500_000]


@pytest.mark.parametrize(
    ("unit", "ending", "seen"),
    [
        ("<!-- >", "", ""),
        ("<script>", "", ""),
        ("<STYLE>x", "", "x "),
        ("<a ", 'x=">', "<a "),
        ("<a ", "x='>'", "<a "),
        ('<a b=">" ', "", '<a b=">" '),
        ("<a b=\"<a c='>' \" ", "", "<a b=\"<a c='>' \" "),
    ],
)
def test_large_unclosed_markup_is_cleaned_within_time_limit(spark, unit, ending, seen):
    repeats = 1_000_000 // len(unit)
    start_time = time.monotonic()
    (text,) = evaluate(spark, clean_text, [unit * repeats + ending])
    assert time.monotonic() - start_time < 30
    assert text == (seen * repeats + ending).strip()
    assert mail.clean(unit * 9 + ending) == (seen * 9 + ending).strip()


def test_clean_text_matches_reference_on_unbalanced_quotes(spark):
    fragments = [
        "<a ",
        "<!--",
        "<sCript ",
        '="',
        "= '",
        '"',
        "'",
        "-->",
        "</script>",
        ">",
    ]
    rng = random.Random(7)
    sizes = [rng.randrange(30) for _ in range(10_000)] + [4000] * 20
    texts = [
        "".join(rng.choices(fragments, [9, 2, 2, 9, 9, 3, 3, 1, 1, 2], k=k))
        for k in sizes
    ]
    assert evaluate(spark, clean_text, texts) == list(map(mail.clean, texts))


def test_decode_message_drops_exactly_the_invalid_bytes(spark):
    fragments = [
        bytes([byte])
        for byte in b"\x00\x01ab\r\n\x80\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xff"
    ]
    fragments += ["\ufffd".encode(), "\ufeff".encode(), "🙂".encode()]
    rng = random.Random(2)
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
    ]
    expected = [
        io.TextIOWrapper(io.BytesIO(raw), "utf-8", "ignore").read() for raw in payloads
    ]
    assert evaluate(spark, decode_message, payloads, "binary") == expected


def test_has_text(spark):
    check(
        spark,
        has_text,
        {None: False, "": False, " \xa0\u2028": False, "NA": True, "\u200b": True},
    )


def test_strip_headers_preserves_body(spark):
    cases = {
        "From: a@x.test\nReceived: by x\n\tfor y\nMIME-Version: 1.0\n\nHi\nTo: do": (
            "\n\nHi\nTo: do"
        ),
        "Hi\nDate: tomorrow": "Hi\nDate: tomorrow",
    }
    check(spark, strip_headers, cases)


def test_map_label(spark):
    cases = {
        **dict.fromkeys(
            ["1", "2", "+0.001", " SPAM\xa0", "Phishing Email", "0." + "0" * 400 + "1"],
            1,
        ),
        **dict.fromkeys(["0", "-1", "00.0", "-0.5", "Safe Email", "no"], 0),
        **dict.fromkeys([None, "", "NaN", "1e3", ".5", "1.", "1 0", "١", "unsure"]),
    }
    check(spark, map_label, cases)


def test_bigrams_span_stop_words_but_not_documents(spark):
    texts = ["Go to the BANK, go: bank!", "bank", None, "a the"]
    counts = evaluate(spark, lambda text: term_counts(text, ["to", "the"]), texts)
    assert [
        {entry["term"]: entry["tf"] for entry in entries} for entries in counts
    ] == [
        {"go": 2, "bank": 2, "go bank": 2, "bank go": 1},
        {"bank": 1},
        {},
        {},
    ]
