"""Small input tables covering edge cases. All emails, brands and corrupt files are synthetic."""

import io
import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2026, 3, 1, tzinfo=UTC)

WORD_LISTS = {
    "urgency": ["hurry", "lapse", "lapses", "lapse", "dès ce soir"],
    "credential": ["your passphrase", "otp"],
    "bank_alert": ["card frozen", "carte gelée"],
    "payment_request": ["surcharge (unpaid)", "remit today"],
    "invoice": ["bill no.", "note d'honoraires"],
    "greeting": ["dear subscriber", "hurry"],
    "threat": ["will be wiped"],
    "delivery": ["courier", "depot"],
    "stop_word": ["the", "to", "and", "is", "your"],
    "brand": ["gatosh", "gatosy", "hatul", "vaseshbank", "qzv", "gatosh"],
    "public_suffix": [
        "example",
        "test",
        "xa",
        "co.xa",
        "town.prov.xd",
        "xd",
        "qm",
        "net.qm",
        "qn",
    ],
    "risky_tld": ["qm", "qn", "qm"],
    "common_tld": ["example", "xa"],
    "target_name": [
        "Gatosh",
        "Vasesh Bank",
        "L'Hôtel Élis.go",
        "GATOSH",
        " .'",
        "Li",
        "Il",
    ],
    "first_name": ["Biwith", "Nagor", "Ceplem"],
    "amount": ["3.20 €", "$1", "{first_name}"],
}

PHISHING_TEXTS = [
    "Dear subscriber, card frozen. Hurry, send your passphrase at http://gat0sh.qm/login?next=1",
    "Card frozen: the offer lapses, see http://support.www.eu.unknown.test/help.",
    "At the depot, remit today via http://user:pw@010.0.0.255:80/a;b/c;d?URL=x#verify",
    "<a title=\"go >\" HREF='http://secure-g4t0sh.qn/?a=1&amp;b=2'>www.gatosh.example</A> hurry",
    "<a href=http://203.0.113.9/x >Open</a><a href='www.hatu1.xa'>now</a> otp prize hurry claim",
    "CARTE GELÉE dès ce soir, prize will be wiped: HTTP://WWW.GAT0SH.QM/Update http://gat0sh.qm.",
    "Claim the prize http://gatosh.net.qm http://11.qm/ (https://gatos_x-vaseshbnk.co.xa),",
    "Claim your prize today and win the jackpot",
]
LEGITIMATE_TEXTS = [
    "Minutes of the team meeting and the agenda are attached",
    "Bill no. 12 is filed at https://www.gatosh.example/papers and http://hatul.xa, meeting agenda",
    "<html><style>td>p{margin:0}</style><p>Team&nbsp;lunch, caf&eacute; &#233; &#xE9;</p></html>",
    "Note d'honoraires du team, voir www.hatul.town.prov.xd/x",
    'He said "see C:\\temp\\", then left,\r\nmeeting agenda\rover\n ',
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \r\n\t\xa0",
    "<br>",
    "NA",
    "null",
    "two words",
    "http://x",
    "www.. http://. prize",
    "1 < 2 &amp; no tag closes <a href=x",
    "3 > 2 <b &amp;lt;i&amp;gt; &colon;&period; &bogus; &amp &#0; &#128; &#x110000; &#99999999999;",
    '<!-- <a href="http://c.qm">c</a> --><script>h="<a href=http://s.qm>"</script ><!-- open > end',
    '<script>never closed <a data-href="http://d.qm">d</a> <a href>empty</a> <p title="open>',
    '<a href="mailto:x@y.test">z.test/y.test <a href="//r.test">inner.xa</a> '
    '<a href="http://o.qm">rest.xa',
    "prize http://[2001:DB8::1]:8080/login http://[broken/login http://a]b.test http://[::1]",
    "prize xhttp://пример.test/é?q=1?2 http://1.2.3.256 http://1.2.3.4.",
    "prize http://co.xa http://a..b.test",
    "İstanbul ΟΔΟΣ straße e\u0301tude x² 会議 🙂🙂 a_b zero\u200bwidth unit\x1csep line\u2028sep",
    "prize " + "long body with many words " * 1000 + "http://gatosh-alert.qn/end",
    "<p " + 'a="b" ' * 5000 + ">prize after a very long tag</p>",
]
TEXTS = PHISHING_TEXTS + LEGITIMATE_TEXTS + EDGE_CASE_TEXTS


def _to_parquet_bytes(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


FILES = {
    "plain.csv": (
        b'\xef\xbb\xbfBody,TEXT,Class\r\nx,"two\nlines, ""quoted""",spam\r\n\r\ny,NA,0\r\nshort\r\n'
    ),
    "header_only.csv": b"text,label\n",
    "empty.csv": b"",
    "open_quote.csv": b'text,label\nfine,1\n"cut off',
    "surplus.csv": b"text,label\nfine,1\ntoo,many,1\n",
    "latin1.csv": b"text,label\ncaf\xe9,0\n",
    "unrelated.csv": b"headline,remark\na,b\n",
    "upper.CSV": b"text,label\nignored,1\n",
    "typed.parquet": _to_parquet_bytes(
        message=["a", "b", "c", None, "e"],
        target=[1e-9, -1.0, float("nan"), 1.0, float("inf")],
    ),
    "flags.parquet": _to_parquet_bytes(
        Email=["<b>bold</b>", "<br>"], is_phishing=[False, True]
    ),
    "cut.parquet": _to_parquet_bytes(text=["a"], label=[1])[:-9],
    "mixed.json": json.dumps(
        [
            {"text": "one", "label": True},
            {"label": 1},
            {"text": "big", "label": 1e30},
            {"text": "x", "label": "1e3"},
        ]
    ).encode(),
    "none.json": b"[]",
    "cut.json": b'[{"text": "fine", "label": 1}, {"text": "cu',
    "nested.json": b'[{"text": "a", "label": 1, "more": {"b": 2}}]',
    "object.json": b'{"text": "a", "label": 1}',
    "notes.md": b"# clutter",
    "empty.txt": b"",
    "short.txt": b"bonjour",
    "bytes.txt": (
        b"\xef\xbb\xbfclaim \xe2\x82the\xff prize \xef\xbf\xbd\x01b "
        b"\xed\xa0\x80\r\nnow\rtoday\xf0\x9f"
    ),
    "lure.txt": PHISHING_TEXTS[0].encode(),
    "same_lure.txt": PHISHING_TEXTS[0].encode(),
}


def make_word_list_rows(word_lists):
    entries = [(name, entry) for name, words in word_lists.items() for entry in words]
    return [(row_id, *entry) for row_id, entry in enumerate(entries)]


def make_model_tables():
    """Build a bundle with two ensemble members and four trees: one valid, one leaf-only, two malformed."""
    term_weights = {
        "prize": 3.0,
        "hurry": 2.0,
        "card frozen": 2.5,
        "depot": 1.0,
        "meeting": -3.0,
        "team": -2.0,
    }
    knots = [
        {"x": -1.0, "y": 0.05},
        {"x": 0.0, "y": 0.3},
        {"x": 0.5, "y": 0.3},
        {"x": 2.0, "y": 0.97},
    ]
    means = [0.5, 0.2, *[0.1] * 8, 300.0, 0.0]
    scales = [0.4, 0.3, *[0.3] * 8, 9e4, 0.5]
    return {
        "model_terms": [
            (term, 1.0 + len(term) / 7, [weight, weight * 1.3])
            for term, weight in term_weights.items()
        ],
        "model_folds": [
            (9, -0.3, 1.1, 0.1, means, scales, [1.1, 0.4, *[0.12] * 10], -0.2, knots),
            (
                4,
                -0.1,
                0.9,
                -0.1,
                means,
                scales,
                [0.9, 0.3, *[0.07] * 10],
                0.1,
                knots[::3],
            ),
        ],
        "model_trees": [
            (70, 1, True, "max_tld_risk_score", 0.5, 30, 50, 0.5),
            (30, 1, False, "url_count", 1.0, 10, 90, 0.4),
            (10, 1, False, None, None, None, None, 0.1),
            (90, 1, False, None, None, None, None, 0.3),
            (50, 1, False, None, None, None, None, 0.9),
            (20, 2, True, None, None, None, None, 0.5),
            (31, 3, True, "has_ip_url", 0.5, 32, None, 0.5),
            (32, 3, False, "url_count", None, 33, 34, 0.4),
            (33, 3, False, None, None, None, None, 0.0),
            (34, 3, False, None, None, None, None, 0.6),
            (41, 4, True, None, 0.5, 42, 42, 0.7),
            (42, 4, False, None, None, None, None, 0.0),
        ],
    }


def _make_holdout_rows(rng, n_emails):
    rows = []
    for email_id in range(n_emails // 2, n_emails + 3):
        label = rng.choice([0, 0, 0, 1, 1, 1, None])
        margin = rng.choice(
            [None, 0.0, *(round(rng.gauss(label or 0, 1), 1) for _ in range(6))]
        )
        logits = rng.choice(
            [
                [],
                [None, 1.0],
                [2.0, 2.0],
                [900.0, -900.0],
                [0.1, 0.4],
                [0.0, 1.0, 2.0],
                None,
            ]
        )
        rows += [
            (
                email_id,
                "tied",
                START,
                label,
                margin,
                rng.choice([0.0, 0.2, 0.35, 0.5, 0.6, 1.0, None]),
                None,
            ),
            (email_id, "Smooth", START, label, margin, rng.random(), None),
            (email_id, "neural", START, label, None, None, logits),
        ]
    rows += [
        (n_emails - 1, "one class", START, 0, 1.0, 0.9, None),
        (n_emails - 2, "one class", START, 0, 2.0, 0.1, None),
    ]
    rows += [
        (n_emails - label, "one margin", START, label, 0.5, 0.5, None)
        for label in (0, 1)
    ]
    rows += [
        (
            n_emails - label,
            "separable/é",
            START,
            label,
            80.0 * label - 40,
            float(label),
            None,
        )
        for label in (0, 1)
    ]
    return rows + rows[:1] * 60


def make_edge_case_tables():
    """Build all input tables, each skewed so one key or text covers about a third of its rows."""
    rng = random.Random(7)
    inbox = [
        (
            row_id,
            received := START + timedelta(hours=rng.randrange(96)),
            rng.choice(
                [
                    None,
                    received - timedelta(days=9, minutes=1),
                    received + timedelta(hours=3),
                ]
            ),
            rng.choice([None, "Ann <ANN@gatosh.example> ", "no address"]),
            rng.choice([None, "", "desk@x.test", "desk@x.test", "Desk@x.test"]),
            text,
        )
        for row_id, text in enumerate(TEXTS + PHISHING_TEXTS[:1] * 20)
    ]
    raw_labels = [
        "1",
        " SPAM ",
        "+0.5",
        "Phishing Email\xa0",
        "0.0",
        "-1",
        "ham",
        "00",
        "NaN",
        "1.",
        "",
        None,
    ]
    labelled = [(text, 1) for text in PHISHING_TEXTS * 4] + [
        (text, 0) for text in LEGITIMATE_TEXTS * 6 + EDGE_CASE_TEXTS
    ]
    labelled += [(PHISHING_TEXTS[-1], rng.choice([0, 1, 1])) for _ in range(40)]
    rng.shuffle(labelled)
    tables = {
        "inbox": inbox + inbox[:1] * 25 + inbox[5:9],
        "raw_emails": [
            (
                row_id,
                rng.choice(["all", "all", "b", "B"]),
                None,
                None,
                rng.choice([None, None, "Re:"]),
                text,
                rng.choice(raw_labels),
            )
            for row_id, (text, _) in enumerate(labelled, -5)
        ],
        "landed_files": [
            (row_id, name, content)
            for row_id, (name, content) in enumerate(FILES.items())
        ],
        "extra_emails": [
            (
                row_id,
                rng.choice(["legit_notices", "french_phish", "other"]),
                text,
                rng.choice([label, label, None, 2]),
            )
            for row_id, (text, label) in enumerate(labelled)
        ],
        "corpus": [
            (
                row_id,
                rng.choice([None, "unknown", "feed"]),
                rng.choice([None, "en", "fr"]),
                text,
                label,
            )
            for row_id, (text, label) in enumerate(labelled)
        ],
        "holdout_scores": _make_holdout_rows(rng, len(labelled)),
        "gate_cases": [
            (
                row_id,
                ["url_probe_x", "whole mail"][row_id >= len(TEXTS)],
                text,
                rng.choice([None, 0.0, 45.0]),
                rng.choice([None, 0.0, 65.0]),
                rng.choice(
                    [None, [], [None], [" e1 ", None], ["empty", "D4", "bare_link"]]
                ),
            )
            for row_id, text in enumerate(TEXTS * 2)
        ],
        "word_lists": make_word_list_rows(WORD_LISTS),
        "notice_templates": [
            (1, "general", "Hi {first_name}", "<p>{first_name} paid {amount}</p>"),
            (2, "general", None, "Needs {no_such_list}"),
            (3, "bank", "Fixed\r\nnotice", None),
            (4, "french", None, None),
        ],
        **make_model_tables(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
