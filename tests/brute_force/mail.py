"""Brute-force reference implementation of email parsing, feature extraction and scoring."""

import html
import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from html.entities import html5
from html.parser import HTMLParser
from itertools import groupby, pairwise
from types import SimpleNamespace

import numpy as np

CUE_LISTS = "urgency credential bank_alert payment_request invoice greeting threat delivery".split()
REDIRECT_WORDS = "redirect url= link= goto= return= next=".split()
AUTH_WORDS = "login log-in signin sign-in verify secure account password credential confirm update".split()
LABELS = {
    **dict.fromkeys(
        "phishing,phish,spam,fraud,malicious,phishing email,true,yes".split(","), 1
    ),
    **dict.fromkeys(
        "legitimate,legit,ham,safe,normal,benign,safe email,false,no".split(","), 0
    ),
}


def rounded_ratio(numerator, denominator):
    return float(round(Fraction(numerator, denominator), 3)) if denominator else 0.0


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def parse_label(value):
    if isinstance(value, str):
        normalized = value.strip().lower()
        is_number = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", normalized)
        return int(Fraction(normalized) > 0) if is_number else LABELS.get(normalized)
    return None if value is None or math.isnan(value) else int(value > 0)


def _find_tag_end(text, pos):
    """Return the position after the tag that opens at `pos`, or None if it is unclosed."""
    after_equals = False
    while pos < len(text):
        char = text[pos]
        if char == ">":
            return pos + 1
        if after_equals and char in "\"'":
            pos = text.find(char, pos + 1)
            if pos < 0:
                return None
        after_equals = char == "=" or (after_equals and char in " \t\n\r\f\v")
        pos += 1
    return None


def _find_markup_end(text, pos):
    if text.startswith("<!--", pos) and (comment_end := text.find("-->", pos + 4)) >= 0:
        return comment_end + 3
    if not re.match("[A-Za-z/!?]", text[pos + 1 : pos + 2]):
        return None
    end = _find_tag_end(text, pos)
    if end and (
        element := re.match(r"(?ai)<(script|style)[\s/>]", text[pos : pos + 8])
    ):
        closing_tag = re.compile(rf"(?ai)</{element[1]}\s*>").search(text, end)
        return closing_tag.end() if closing_tag else end
    return end


def find_markup_spans(text):
    pos = text.find("<")
    while pos >= 0:
        end = _find_markup_end(text, pos)
        if end:
            yield pos, end
        pos = text.find("<", end or pos + 1)


def decode(text):
    def decode_entity(entity):
        return (
            html.unescape(entity[0])
            if "#" in entity[0]
            else html5.get(entity[1], entity[0])
        )

    return re.sub(
        r"&((?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);)", decode_entity, text
    )


@cache
def clean(content):
    text = content or ""
    if "<" in text and ">" in text:
        bounds = [
            0,
            *(bound for span in find_markup_spans(text) for bound in span),
            len(text),
        ]
        text = decode(
            " ".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return " ".join(text.split())


def with_scheme(url):
    return url if re.match("[A-Za-z]+://", url) else "http://" + url


def urls_of(content):
    raw_urls = re.findall(r"(?ai)(?:https?://|www\.)[^ ]+", clean(content))
    return [(raw, with_scheme(raw.rstrip(".,);]>\"'"))) for raw in raw_urls]


def parse_url(url):
    """Return (host, path, query), or (None, None, None) for a malformed URL."""
    location, _, query = url.partition("://")[2].partition("#")[0].partition("?")
    authority, slash, path = location.partition("/")
    host = authority.rpartition("@")[2]
    if "[" in authority or "]" in authority:
        ipv6_match = re.fullmatch(r"\[([0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*)\](:.*)?", host)
        if not ipv6_match or authority.count("[") + authority.count("]") != 2:
            return None, None, None
        host = ipv6_match[1]
    else:
        host = host.partition(":")[0]
    *parent_segments, last_segment = (slash + path).split("/")
    return (
        host.lower(),
        "/".join([*parent_segments, last_segment.partition(";")[0]]),
        query,
    )


def is_ip(host):
    octets = (host or "").split(".")
    return len(octets) == 4 and all(
        o.isascii() and o.isdigit() and int(o) < 256 for o in octets
    )


def count_matching_chars(a, b):
    """Count matching characters using the Ratcliff-Obershelp definition.

    Finds the longest common substring, then recurses on both sides of it.
    """
    for size in range(min(len(a), len(b)), 0, -1):
        for i in range(len(a) - size + 1):
            if (j := b.find(a[i : i + size])) >= 0:
                left = count_matching_chars(a[:i], b[:j])
                return left + size + count_matching_chars(a[i + size :], b[j + size :])
    return 0


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


class _StartTagParser(HTMLParser):
    def __init__(self, source):
        super().__init__()
        self.name, self.attributes = None, {}
        self.feed(source.replace("&", "&amp;"))

    def handle_starttag(self, tag, attrs):
        self.name, self.attributes = tag, dict(reversed(attrs))


class ReferenceScorer:
    """Computes per-email features and scores from a set of word lists and a model bundle."""

    def __init__(self, tables):
        self.lists = defaultdict(list)
        for row in sorted(tables.word_lists, key=lambda row: row.entry_id):
            self.lists[row.list_name].append(row.entry)
        self.model_terms = {row.term: row for row in tables.model_terms}
        self.folds = sorted(tables.model_folds, key=lambda row: row.fold_id)
        self.nodes = {row.node_id: row for row in tables.model_trees}
        self.roots = [row for row in tables.model_trees if row.is_root]
        for name in (
            "split",
            "imitation",
            "links",
            "url_features",
            "terms",
            "meta_inputs",
        ):
            setattr(self, name, cache(getattr(self, name)))

    def split(self, host):
        parts = [host] if is_ip(host) else (host or "").rstrip(".").split(".")
        suffixes = [] if is_ip(host) else self.lists["public_suffix"]
        suffix_start = next(
            (i for i in range(len(parts)) if ".".join(parts[i:]) in suffixes),
            len(parts),
        )
        *subdomain_parts, label = parts[:suffix_start] or [""]
        suffix = ".".join(parts[suffix_start:])
        tld = suffix.split(".")[-1]
        return SimpleNamespace(
            subdomain=".".join(subdomain_parts),
            label=label,
            suffix=suffix,
            tld=tld,
            domain=f"{label}.{suffix}" if label and suffix else None,
            depth=sum(part not in ("", "www") for part in subdomain_parts),
            risky=tld in self.lists["risky_tld"],
            brand=label in self.lists["brand"],
            known=label in self.lists["brand"] and tld in self.lists["common_tld"],
        )

    def candidates(self, label):
        if label in self.lists["brand"]:
            return set()
        return {label, *re.split("[-_.]", label)} - {"", *self.lists["brand"]}

    def imitation(self, label):
        scored_brands = [
            (
                -Fraction(
                    2 * count_matching_chars(name, brand), len(name) + len(brand)
                ),
                brand,
            )
            for name in self.candidates(label)
            for brand in self.lists["brand"]
        ]
        neg_score, brand = min(scored_brands, default=(0, None))
        return (
            (float(round(-neg_score, 3)), brand)
            if -neg_score >= Fraction(72, 100)
            else (0.0, None)
        )

    def links(self, content):
        parsed_links = []
        for _, url in urls_of(content):
            host, path, query = parse_url(url)
            path_and_query = "" if host is None else f"{path}?{query}".lower()
            redirect, auth = (
                any(w in path_and_query for w in words)
                for words in (REDIRECT_WORDS, AUTH_WORDS)
            )
            parsed_links.append(
                SimpleNamespace(
                    host=host, redirect=redirect, auth=auth, **vars(self.split(host))
                )
            )
        return parsed_links

    def anchors(self, content):
        """Yield (href, href domain, first mismatched link-text domain or None) for each anchor."""

        def get_domain(url):
            return self.split(parse_url(with_scheme(url))[0]).domain

        text = content or ""
        spans = list(find_markup_spans(text))
        close_positions = [
            start
            for start, end in spans
            if re.match(r"(?ai)</a[\s/>]", text[start:end])
        ]
        for start, end in spans:
            if text[start + 1] not in "aA":
                continue
            tag = _StartTagParser(text[start:end])
            if tag.name == "a" and "href" in tag.attributes:
                href = decode(tag.attributes["href"] or "")
                stop = next((pos for pos in close_positions if pos >= end), len(text))
                text_domains = [
                    get_domain(p)
                    for p in re.split("[ /]", clean(text[start:stop]))
                    if "." in p
                ]
                mismatches = [
                    name
                    for name in text_domains
                    if name and get_domain(href) not in (None, name)
                ]
                yield href, get_domain(href), mismatches[0] if mismatches else None

    def url_features(self, content):
        links = self.links(content)
        return SimpleNamespace(
            has_url=bool(links),
            url_count=len(links),
            max_tld_risk_score=float(any(link.risky for link in links)),
            has_ip_url=any(is_ip(link.host) for link in links),
            max_subdomain_depth=max((link.depth for link in links), default=0),
            has_redirect_keyword=any(link.redirect for link in links),
            has_auth_keyword_in_path=any(link.auth for link in links),
            domain_typosquatting_score=max(
                (self.imitation(link.label)[0] for link in links), default=0.0
            ),
            url_text_mismatch=bool(links)
            and any(mismatch for *_, mismatch in self.anchors(content)),
            legitimate_domain_ratio=rounded_ratio(
                sum(link.known for link in links), len(links)
            ),
        )

    def hits(self, content):
        lowered = (content or "").lower()
        return {
            name: [entry for entry in self.lists[name] if entry in lowered]
            for name in CUE_LISTS
        }

    def text_features(self, content):
        text, hits = content or "", self.hits(content)
        financial_cues = [
            name for name in ("bank_alert", "payment_request", "invoice") if hits[name]
        ]
        return SimpleNamespace(
            urgency=rounded_ratio(min(len(hits["urgency"]), 3), 3),
            credential=bool(hits["credential"]),
            money=financial_cues[0] if financial_cues else "none",
            greeting=bool(hits["greeting"]),
            threat=bool(hits["threat"]),
            delivery=bool(hits["delivery"]),
            length=len(text),
            markup=rounded_ratio(len("".join(re.findall("<[^>]+>", text))), len(text)),
        )

    def context_numbers(self, content):
        urgency, credential, financial_cue, *rest = vars(
            self.text_features(content)
        ).values()
        one_hot = [
            financial_cue == cue for cue in ("bank_alert", "payment_request", "invoice")
        ]
        return [float(value) for value in (urgency, credential, *one_hot, *rest)]

    def terms(self, text):
        def is_word_char(char):
            return char == "_" or unicodedata.category(char)[0] in "LN"

        tokens = [
            "".join(run)
            for is_word, run in groupby((text or "").lower(), is_word_char)
            if is_word
        ]
        stop_words = set(self.lists["stop_word"])
        words = [word for word in tokens if len(word) > 1 and word not in stop_words]
        return Counter([*words, *map(" ".join, pairwise(words))])

    def stage1(self, content):
        """Return the number of in-vocabulary terms and the text model's probability."""
        term_counts = self.terms(clean(content))
        in_vocab = [
            (self.model_terms[term], tf)
            for term, tf in term_counts.items()
            if term in self.model_terms
        ]
        tfidf = [(1 + math.log(tf)) * row.idf for row, tf in in_vocab]
        norm, fold_scores = math.hypot(*tfidf), []
        for i, fold in enumerate(self.folds):
            margin = sum(
                value / norm * row.weights[i]
                for value, (row, _) in zip(tfidf, in_vocab)
            )
            fold_scores.append(
                sigmoid(
                    fold.text_slope * (margin + fold.text_intercept) + fold.text_shift
                )
            )
        return len(in_vocab), sum(fold_scores) / len(fold_scores)

    def url_score(self, content):
        features = vars(self.url_features(content))
        tree_scores = []
        if not features["has_url"]:
            return 0.0
        for node in self.roots:
            while node.feature and node.threshold is not None:
                child = (
                    node.left_id
                    if features[node.feature] <= node.threshold
                    else node.right_id
                )
                if child not in self.nodes:
                    break
                node = self.nodes[child]
            tree_scores.append(node.probability)
        return sum(tree_scores) / len(tree_scores)

    def meta_inputs(self, content):
        return [
            self.stage1(content)[1],
            self.url_score(content),
            *self.context_numbers(content),
        ]

    def meta_score(self, content):
        inputs = np.array(self.meta_inputs(content))
        fold_scores = []
        for fold in self.folds:
            margin = (
                fold.meta_intercept
                + (inputs - fold.meta_means) / fold.meta_scales @ fold.meta_weights
            )
            xs, ys = zip(*((knot["x"], knot["y"]) for knot in fold.meta_knots))
            fold_scores.append(float(np.interp(margin, xs, ys)))
        return sum(fold_scores) / len(fold_scores)

    def codes(self, content):
        url = self.url_features(content)
        text = self.text_features(content)
        typosquat = url.domain_typosquatting_score >= 0.72
        risky_tld = url.max_tld_risk_score > 0
        auth_keyword = url.has_auth_keyword_in_path
        bank_alert = text.money == "bank_alert"
        unofficial = url.has_url and url.legitimate_domain_ratio < 0.5
        rule_matches = [
            typosquat,
            risky_tld and auth_keyword,
            risky_tld and not auth_keyword,
            url.has_ip_url,
            url.has_redirect_keyword and auth_keyword,
            url.url_text_mismatch,
            text.credential and (text.urgency > 0 or text.threat),
            bank_alert and text.credential,
            bank_alert and unofficial and not text.credential,
            text.delivery
            and text.money == "payment_request"
            and any([risky_tld, url.has_ip_url, typosquat, unofficial]),
            text.greeting and (text.credential or text.threat),
        ]
        return [
            f"E{number}" for number, matched in enumerate(rule_matches, 1) if matched
        ]

    def predict(self, content):
        """Return (exit stage, verdict, risk score, stage 1 score, reason codes)."""
        if not clean(content):
            return "empty", "legitimate", 0.0, 0.0, ["EMPTY"]
        if len(clean(content).split(" ")) < 3 and not urls_of(content):
            return "too_short", "indéterminé", 0.0, 0.0, ["TOO_SHORT"]
        text_score = self.meta_inputs(content)[0]
        if text_score < 0.2:
            return (
                "shortcut",
                "legitimate",
                round(100 * text_score, 1),
                round(100 * text_score, 1),
                ["D4"],
            )
        risk = self.meta_score(content)
        verdict = ["legitimate", "suspect", "phishing"][(risk > 0.35) + (risk > 0.6)]
        official = self.url_features(content).legitimate_domain_ratio >= 0.5
        reasons = self.codes(content) or [
            "D3" if risk >= 0.35 else "D1" if official else "D2"
        ]
        return (
            "full",
            verdict,
            round(100 * risk, 1),
            round(100 * text_score, 1),
            reasons,
        )
