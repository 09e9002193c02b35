"""Expected job outputs for a directory of input tables. Methods are named after their jobs."""

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import product
from statistics import fmean
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import fits
from tests.brute_force.mail import (
    ReferenceScorer,
    clean,
    edit_distance,
    is_ip,
    parse_label,
    parse_url,
    urls_of,
    with_scheme,
)

TEXT_COLUMNS = [
    "text",
    "body",
    "email",
    "content",
    "message",
    "email text",
    "email_text",
]
LABEL_COLUMNS = [
    "label",
    "labels",
    "class",
    "type",
    "email type",
    "target",
    "is_phishing",
]
CONTEXT_NAMES = (
    "urgency_score credential_request fin_bank_alert fin_payment_request fin_invoice "
    "generic_greeting threatening_language package_delivery_context text_length html_ratio"
).split()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def is_usable(row):
    return bool((row.text or "").strip())


def count_by_class(rows):
    """Return the phishing and legitimate row counts, in that order."""
    return sum(row.label == 1 for row in rows), sum(row.label == 0 for row in rows)


class Tables:
    """Lazily loads each table as a list of deduplicated rows, sorted by the first column."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        distinct_rows = sorted(
            {repr(row): row for row in rows}.values(),
            key=lambda row: next(iter(row.values())),
        )
        setattr(self, name, [SimpleNamespace(**row) for row in distinct_rows])
        return getattr(self, name)


def _read_records(file):
    if file.file_name.endswith(".parquet"):
        table = pq.read_table(io.BytesIO(file.content))
        return table.column_names, table.to_pylist()
    text = file.content.decode("utf-8-sig")
    if file.file_name.endswith(".csv"):
        reader = csv.DictReader(
            io.StringIO(text.lstrip("\r\n"), newline=""), strict=True
        )
        records = list(reader)
        if not reader.fieldnames or any(None in record for record in records):
            raise ValueError
        return reader.fieldnames, records
    records = json.loads(text)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError
    if any(
        isinstance(value, dict | list)
        for record in records
        for value in record.values()
    ):
        raise ValueError
    return [key for record in records for key in record], records


def read_data_set(file):
    """Parse a dataset file into (status, text column, label column, record count, valid rows)."""
    if not file.file_name.endswith((".csv", ".parquet", ".json")):
        return "ignored", None, None, 0, []
    try:
        columns, records = _read_records(file)
    except (ValueError, csv.Error, pa.ArrowException):
        return "unreadable", None, None, 0, []
    text_cols, label_cols = (
        sorted(
            (name for name in columns if name.lower() in candidates),
            key=lambda name: candidates.index(name.lower()),
        )
        for candidates in (TEXT_COLUMNS, LABEL_COLUMNS)
    )
    if not text_cols or not label_cols:
        return "no_columns", None, None, 0, []
    rows = [
        (
            file.file_id,
            row_number,
            clean(record.get(text_cols[0])),
            parse_label(record.get(label_cols[0])),
        )
        for row_number, record in enumerate(records, 1)
    ]
    return (
        "ok",
        text_cols[0],
        label_cols[0],
        len(rows),
        [row for row in rows if row[2] and row[3] is not None],
    )


class _CorpusJobs:
    tables: Tables

    def normalized(self):
        for row in self.tables.raw_emails:
            raw_text = f"{row.subject or ''} {row.body or ''}"
            text = clean(raw_text[:20_000])
            label = parse_label(row.label)
            status = "bad_label" if label is None else "kept" if text else "empty_text"
            yield SimpleNamespace(
                raw_id=row.raw_id,
                source=row.source,
                text=text,
                label=label,
                truncated=len(raw_text) > 20_000,
                status=status,
            )

    def kept(self):
        return [row for row in self.normalized() if row.status == "kept"]

    def kept_copies(self):
        return list(group_by(self.kept(), lambda row: row.text).values())

    def normalize_raw_emails(self):
        return [tuple(vars(row).values()) for row in self.normalized()]

    def source_class_rollup(self):
        canonical_ids = {duplicates[0].raw_id for duplicates in self.kept_copies()}

        def compute_counts(rows):
            by_status = group_by(rows, lambda row: row.status)
            rejected_counts = len(by_status["bad_label"]), len(by_status["empty_text"])
            return (
                len(rows),
                *rejected_counts,
                *count_by_class(by_status["kept"]),
                sum(row.raw_id in canonical_ids for row in rows),
            )

        rows = list(self.normalized())
        by_source = group_by(rows, lambda row: row.source)
        return [
            (True, "all", *compute_counts(rows)),
            *(
                (False, name, *compute_counts(group))
                for name, group in by_source.items()
            ),
        ]

    def label_conflicts(self):
        for duplicates in self.kept_copies():
            canonical = duplicates[0]
            label_counts = Counter(row.label for row in duplicates)
            if len(label_counts) == 2:
                sources = sorted({row.source for row in duplicates})
                yield (
                    canonical.raw_id,
                    canonical.label,
                    *count_by_class(duplicates),
                    sources,
                    label_counts[canonical.label] < len(duplicates) / 2,
                )

    def _data_set_rows(self, *extensions):
        files = [
            file
            for file in self.tables.landed_files
            if file.file_name.endswith(extensions)
        ]
        return [row for file in files for row in read_data_set(file)[-1]]

    def load_dataset_files(self):
        return self._data_set_rows(".csv", ".parquet")

    def import_json_texts(self):
        return self._data_set_rows(".json")

    def dataset_file_audit(self):
        for file in self.tables.landed_files:
            *metadata, rows = read_data_set(file)
            yield file.file_id, *metadata, len(rows), sum(row[3] for row in rows)

    def build_corpus(self):
        base = (
            [("raw", row.raw_id, 1, row.text, row.label) for row in self.kept()]
            or [("files", *row) for row in self.load_dataset_files()]
            or [("json", *row) for row in self.import_json_texts()]
        )
        extra = [
            ("extra", row.extra_id, 1, row.text, row.label)
            for row in self.tables.extra_emails
            if row.label in (0, 1) and is_usable(row)
        ]
        return [
            duplicates[0]
            for duplicates in group_by(base + extra, lambda row: row[3]).values()
        ]

    def merge_corpus_increment(self):
        existing = [
            ("corpus", row.email_id, row.text, row.label)
            for row in self.tables.corpus
            if is_usable(row)
        ]
        incoming = [("raw", row.raw_id, row.text, row.label) for row in self.kept()]
        for duplicates in group_by(existing + incoming, lambda row: row[2]).values():
            labels = [row[3] for row in duplicates if row[0] == "raw"]
            yield *duplicates[0], len(labels), len(labels) - labels.count(
                duplicates[0][3]
            )

    def stream_corpus_ingest(self):
        for canonical, *duplicates in self.kept_copies():
            yield canonical.raw_id, canonical.source, canonical.text, canonical.label, 1 + len(
                duplicates
            )


class _LinkJobs:
    tables: Tables
    analyst: ReferenceScorer

    def _numbered(self, extract_items):
        for message in self.tables.inbox:
            for position, item in enumerate(extract_items(message.content), 1):
                yield (message.message_id, position), item

    def inbox_links(self):
        return [
            (message, link)
            for message in self.tables.inbox
            for link in self.analyst.links(message.content)
        ]

    def _labels(self):
        return {link.label for _, link in self.inbox_links()} - {""}

    def extract_urls(self):
        return [(*key, *url_match) for key, url_match in self._numbered(urls_of)]

    def parse_urls(self):
        for key, (_, url) in self._numbered(urls_of):
            host, path, query = parse_url(url)
            yield *key, host, path, query, is_ip(host), host is None

    def split_hosts(self):
        for host, n_links in Counter(
            link.host for _, link in self.inbox_links()
        ).items():
            if host is not None:
                parts = self.analyst.split(host)
                yield (
                    host,
                    parts.subdomain,
                    parts.label,
                    parts.suffix,
                    parts.tld,
                    parts.domain,
                    parts.depth,
                    n_links,
                )

    def url_risk_flags(self):
        for key, link in self._numbered(self.analyst.links):
            yield *key, link.risky, link.brand, link.known, link.redirect, link.auth

    def typosquat_scores(self):
        return [(label, *self.analyst.imitation(label)) for label in self._labels()]

    def edit_distance_lookalikes(self):
        for label, brand in product(self._labels(), set(self.analyst.lists["brand"])):
            distances = [
                (edit_distance(name, brand), max(len(name), len(brand)))
                for name in self.analyst.candidates(label)
            ]
            if matches := [
                (d, max_len) for d, max_len in distances if 100 * d <= 28 * max_len
            ]:
                yield label, brand, min(d for d, _ in matches), max(
                    1 - d / max_len for d, max_len in matches
                )

    def anchor_mismatches(self):
        return [
            (*key, *anchor, anchor[2] is not None)
            for key, anchor in self._numbered(self.analyst.anchors)
        ]

    def hidden_link_risks(self):
        for message in self.tables.inbox:
            hrefs = [href for href, *_ in self.analyst.anchors(message.content)]
            hosts = [
                parse_url(with_scheme(href))[0]
                for href in hrefs
                if href.lower().startswith(("http://", "https://", "www."))
            ]
            visible_hosts = {link.host for link in self.analyst.links(message.content)}
            for host, n_links in Counter(
                host for host in hosts if host and host not in visible_hosts
            ).items():
                parts = self.analyst.split(host)
                risks = is_ip(host), parts.risky, self.analyst.imitation(parts.label)[0]
                yield message.message_id, host, n_links, *risks, any(risks)

    def url_features(self):
        return [
            (m.message_id, *vars(self.analyst.url_features(m.content)).values())
            for m in self.tables.inbox
        ]

    def url_training_matrix(self):
        for row in self.tables.corpus:
            has_url, *features = vars(self.analyst.url_features(row.text)).values()
            if has_url:
                yield row.email_id, row.label, list(map(float, features))

    def url_signal_prevalence(self):
        signals = (
            "max_tld_risk_score has_ip_url domain_typosquatting_score has_redirect_keyword "
            "has_auth_keyword_in_path"
        ).split()
        for key, rows in group_by(
            self.kept(), lambda row: (row.source, row.label)
        ).items():
            url_features = [
                f
                for row in rows
                if (f := vars(self.analyst.url_features(row.text)))["has_url"]
            ]
            columns = [[f[signal] > 0 for f in url_features] for signal in signals] + [
                [f["url_count"] for f in url_features]
            ]
            yield (
                *key,
                len(rows),
                len(url_features),
                *(fmean(column) if url_features else None for column in columns),
            )

    def domain_phishing_rates(self):
        links = [
            (row, link)
            for row in self.tables.corpus
            for link in self.analyst.links(row.text)
            if link.domain
        ]
        for domain, pairs in group_by(links, lambda pair: pair[1].domain).items():
            n_phish, n_legit = count_by_class(
                {row.email_id: row for row, _ in pairs}.values()
            )
            n_hosts, link = len({link.host for _, link in pairs}), pairs[0][1]
            yield (
                domain,
                n_phish,
                n_legit,
                n_phish / (n_phish + n_legit),
                n_hosts,
                link.risky,
                link.known,
            )

    def brand_impersonation_report(self):
        links = self.inbox_links()
        for brand in set(self.analyst.lists["brand"]):
            official_ids = {
                message.message_id
                for message, link in links
                if link.label == brand and link.known
            }
            risky_ids = {
                message.message_id
                for message, link in links
                if link.label == brand and link.risky
            }
            typosquats = [
                (message.message_id, link.label)
                for message, link in links
                if self.analyst.imitation(link.label)[1] == brand
            ]
            yield (
                brand,
                len(official_ids),
                len(risky_ids),
                len(dict(typosquats)),
                len({label for _, label in typosquats}),
            )

    def lookalike_watchlist(self):
        keywords = "secure verify account support login service alert".split()
        rows = set()
        for name in self.analyst.lists["target_name"]:
            slug = name.lower().translate(str.maketrans("éèô", "eeo", " .'"))
            for first_swap, second_swap in product(
                ["  ", "o0", "l1", "i1", "a4", "e3", "s5"], repeat=2
            ):
                variant = slug.replace(*first_swap, 1).replace(*second_swap, 1)
                n_swaps = sum(a != b for a, b in zip(slug, variant))
                labels = {variant: "none"}
                labels |= {f"{keyword}-{variant}": "before" for keyword in keywords}
                labels |= {f"{variant}-{keyword}": "after" for keyword in keywords}
                for label, tld in product(
                    labels if slug else (), self.analyst.lists["risky_tld"]
                ):
                    rows.add((f"{label}.{tld}", slug, n_swaps, labels[label]))
        return rows

    def decorated_brand_hosts(self):
        keywords = "secure verify account support login service alert".split()
        keywords += "securite verif compte alerte client".split()
        watchlist = self.lookalike_watchlist()
        variants = {
            (row[0].split(".")[0], *row[1:3]) for row in watchlist if row[3] == "none"
        }
        watchlist_keys = {row[:2] for row in watchlist}
        for host, hits in group_by(self.inbox_links(), lambda hit: hit[1].host).items():
            link = hits[0][1]
            swaps_by_slug = defaultdict(list)
            tokens = re.split("[-_.]", f"{link.subdomain}.{link.label}")
            for variant, slug, n_swaps in () if link.known else variants:
                if variant in tokens and set(
                    Counter(tokens) - Counter([variant])
                ) & set(keywords):
                    swaps_by_slug[slug].append(n_swaps)
            matched_keywords = sorted({*tokens} & {*keywords})
            n_messages = len({m.message_id for m, _ in hits})
            for slug, swap_counts in swaps_by_slug.items():
                yield host, slug, min(swap_counts), matched_keywords, n_messages, (
                    link.domain,
                    slug,
                ) in watchlist_keys

    def vet_supplements(self):
        allowed_labels = {
            "legit_notices": [0],
            "french_legit": [0],
            "phish_links": [1],
            "french_phish": [1],
        }
        for row in self.tables.extra_emails:
            url, text = self.analyst.url_features(row.text), self.analyst.text_features(
                row.text
            )
            is_risky = (
                url.has_ip_url
                or url.max_tld_risk_score
                or url.domain_typosquatting_score
            )
            checks = {"blank": not is_usable(row)}
            checks["bad_label"] = row.label not in allowed_labels.get(
                row.branch, [0, 1]
            )
            if not any(checks.values()) and row.label == 0:
                checks = {
                    name: getattr(text, name)
                    for name in ("urgency", "threat", "credential")
                }
                checks["risky_link"] = is_risky
            elif not any(checks.values()):
                is_suspicious = (
                    is_risky or url.has_auth_keyword_in_path or url.has_redirect_keyword
                )
                checks = {
                    "no_link": not url.has_url,
                    "plain_link": url.has_url and not is_suspicious,
                }
            violations = [name for name, failed in checks.items() if failed]
            yield row.extra_id, row.branch, violations, not violations

    def _watch_hits(self):
        watchlist_by_domain = group_by(self.lookalike_watchlist(), lambda row: row[0])
        return [
            (message, row[:2])
            for message, link in self.inbox_links()
            for row in watchlist_by_domain[link.domain]
        ]

    def lookalike_watch_hits(self):
        for key, hits in group_by(self._watch_hits(), lambda hit: hit[1]).items():
            messages = {message.message_id: message for message, _ in hits}.values()
            timestamps = [m.received_at for m in messages]
            receivers = {m.receiver for m in messages} - {None}
            yield *key, len(hits), len(messages), len(receivers), min(timestamps), max(
                timestamps
            )

    def stream_lookalike_alerts(self):
        for key, hits in group_by(
            self._watch_hits(), lambda hit: (hit[0].message_id, *hit[1])
        ).items():
            message = hits[0][0]
            yield *key, message.receiver, message.received_at, len(hits)


class _ScoringJobs:
    tables: Tables
    analyst: ReferenceScorer

    def _per_message(self, compute_values):
        return [
            (message.message_id, *compute_values(message.content))
            for message in self.tables.inbox
        ]

    def predictions(self):
        fields = ("stage", "verdict", "risk", "first", "reasons")
        return [
            SimpleNamespace(
                **vars(message),
                **dict(zip(fields, self.analyst.predict(message.content))),
            )
            for message in self.tables.inbox
        ]

    def clean_text(self):
        return self._per_message(lambda content: [clean(content)])

    def text_features(self):
        return self._per_message(
            lambda content: vars(self.analyst.text_features(content)).values()
        )

    def train_serve_feature_skew(self):
        raw = [
            self.analyst.context_numbers(message.content)
            for message in self.tables.inbox
        ]
        cleaned = [
            self.analyst.context_numbers(clean(message.content))
            for message in self.tables.inbox
        ]
        for name, before, after in zip(CONTEXT_NAMES, zip(*raw), zip(*cleaned)):
            yield name, fmean(before), fmean(after), sum(
                a != b for a, b in zip(before, after)
            )

    def stage1_scores(self):
        return self._per_message(self.analyst.stage1)

    def text_score_evidence(self):
        vocabulary = self.analyst.model_terms
        folds = self.analyst.folds
        for message in self.tables.inbox:
            counts = self.analyst.terms(clean(message.content))
            tfidf = {
                t: (1 + math.log(n)) * vocabulary[t].idf
                for t, n in counts.items()
                if t in vocabulary
            }
            norm, contributions = math.hypot(*tfidf.values()), {}
            for term, value in tfidf.items():
                mean_weight = fmean(
                    fold.text_slope * w
                    for fold, w in zip(folds, vocabulary[term].weights)
                )
                contributions[term] = value / norm * mean_weight
            for direction, sign in (("phishing", 1), ("legitimate", -1)):
                ranked_terms = sorted(
                    (-sign * c, t) for t, c in contributions.items() if sign * c > 0
                )
                total = sum(contributions[term] for _, term in ranked_terms)
                for rank, (_, term) in enumerate(ranked_terms[:5], 1):
                    contribution = contributions[term]
                    yield message.message_id, direction, rank, term, counts[
                        term
                    ], contribution, contribution / total

    def url_scores(self):
        return self._per_message(
            lambda content: (bool(urls_of(content)), self.analyst.url_score(content))
        )

    def meta_feature_matrix(self):
        return self._per_message(self.analyst.meta_inputs)

    def meta_scores(self):
        return self._per_message(lambda content: [self.analyst.meta_score(content)])

    def explanation_rules(self):
        return self._per_message(lambda content: [self.analyst.codes(content)])

    def score_inbox(self):
        return self._per_message(
            lambda content: (*self.analyst.predict(content), "cascade_v2")
        )

    def stream_score_inbox(self):
        return [
            (m.message_id, m.received_at, *self.analyst.predict(m.content))
            for m in self.tables.inbox
        ]

    def score_message_files(self):
        for file in self.tables.landed_files:
            if file.file_name.endswith(".txt"):
                text = io.TextIOWrapper(
                    io.BytesIO(file.content), "utf-8", "ignore"
                ).read()
                yield file.file_id, file.file_name, len(text), *self.analyst.predict(
                    text
                )[1:]

    def _cases(self, probes):
        return [
            case
            for case in self.tables.gate_cases
            if case.case_group.startswith("url_probe") == probes
        ]

    @staticmethod
    def _breaches(case, risk):
        return (
            case.max_risk is not None and risk > case.max_risk,
            case.min_risk is not None and risk < case.min_risk,
        )

    def cascade_regression_gate(self):
        for case in self._cases(probes=False):
            _, verdict, risk, _, reasons = self.analyst.predict(case.text)
            forbidden = {
                code.strip(" ").lower() for code in case.forbidden or () if code
            }
            violations = *self._breaches(case, risk), any(
                code.lower() in forbidden for code in reasons
            )
            yield case.case_id, case.case_group, verdict, risk, reasons, *violations, not any(
                violations
            )

    def gate_failures(self):
        for case, (*key, verdict, risk, reasons, _, _, _, passed) in zip(
            self._cases(probes=False), self.cascade_regression_gate()
        ):
            if not passed:
                yield (
                    *key,
                    risk,
                    case.min_risk,
                    case.max_risk,
                    verdict,
                    reasons,
                    case.text and case.text[:60],
                )

    def url_model_probes(self):
        for case in self._cases(probes=True):
            score = self.analyst.url_score(case.text)
            yield (
                case.case_id,
                case.case_group,
                bool(urls_of(case.text)),
                score,
                not any(self._breaches(case, 100 * score)),
            )

    def explanation_rule_precision(self):
        rule_matches = [
            (row, self.analyst.codes(row.text)) for row in self.tables.corpus
        ]
        for code in (f"E{number}" for number in range(1, 12)):
            n_phish, n_legit = count_by_class(
                [row for row, codes in rule_matches if code in codes]
            )
            n_sole_matches = sum(codes == [code] for _, codes in rule_matches)
            total_phish = count_by_class(self.tables.corpus)[0]
            yield (
                code,
                n_phish,
                n_legit,
                n_sole_matches,
                n_phish / (n_phish + n_legit or 1),
                n_phish / (total_phish or 1),
            )

    def cascade_exit_audit(self):
        for key, rows in group_by(
            self.tables.corpus, lambda row: self.analyst.predict(row.text)[:2]
        ).items():
            n_flagged = sum(self.analyst.meta_score(row.text) > 0.6 for row in rows)
            yield *key, *count_by_class(rows), len(rows) / len(
                self.tables.corpus
            ), n_flagged

    def verdict_distribution(self):
        for day, messages in group_by(
            self.predictions(), lambda message: message.received_at.date()
        ).items():
            for verdict, verdict_messages in group_by(
                messages, lambda message: message.verdict
            ).items():
                badge = "LÉGITIME" if verdict == "legitimate" else verdict.upper()
                yield (
                    day,
                    verdict,
                    badge,
                    len(verdict_messages),
                    len(verdict_messages) / len(messages),
                    fmean(message.risk for message in verdict_messages),
                )

    def riskiest_per_receiver(self):
        flagged = [
            m
            for m in self.predictions()
            if m.verdict in ("phishing", "suspect") and m.receiver is not None
        ]
        for receiver, messages in group_by(
            flagged, lambda message: message.receiver
        ).items():
            messages.sort(
                key=lambda message: (
                    message.risk,
                    message.received_at,
                    -message.message_id,
                ),
                reverse=True,
            )
            for rank, message in enumerate(messages[:5], 1):
                yield (
                    receiver,
                    rank,
                    message.message_id,
                    message.verdict,
                    message.risk,
                    message.reasons,
                    len(messages),
                )

    def upsert_daily_verdicts(self):
        cutoff_date = max(
            message.received_at for message in self.tables.inbox
        ).date() - timedelta(days=1)
        for message in self.predictions():
            day = message.received_at.date()
            yield message.message_id, day, (
                1 if day < cutoff_date else 2
            ), message.verdict, message.risk

    def stream_hourly_verdicts(self):
        def get_group_key(message):
            return (
                (message.sent_at or message.received_at).replace(
                    minute=0, second=0, microsecond=0
                ),
                message.verdict,
            )

        for key, messages in group_by(self.predictions(), get_group_key).items():
            yield *key, len(messages), max(message.risk for message in messages)

    def error_rates_by_slice(self):
        corpus_by_id = {row.email_id: row for row in self.tables.corpus}

        def get_slice_key(row):
            email = corpus_by_id[row.email_id]
            is_financial = self.analyst.text_features(email.text).money
            return (
                row.run_name,
                email.lang or "unknown",
                is_financial,
                bool(urls_of(email.text)),
            )

        scored = [
            r
            for r in self.tables.holdout_scores
            if None not in (r.label, r.score) and r.email_id in corpus_by_id
        ]
        for key, rows in group_by(scored, get_slice_key).items():
            n_phish, n_legit = count_by_class(rows)
            fn, fp = count_by_class(
                [row for row in rows if (row.score >= 0.35) != row.label]
            )
            yield (
                *key,
                n_legit,
                n_phish,
                fp,
                fn,
                fp / n_legit if n_legit else None,
                fn / n_phish if n_phish else None,
            )

    def margins_by_run(self):
        rows = [
            row
            for row in self.tables.holdout_scores
            if None not in (row.label, row.margin)
        ]
        return group_by(rows, lambda row: row.run_name)

    def fit_isotonic_calibration(self):
        for run, rows in self.margins_by_run().items():
            curve = fits.fit_isotonic(
                [row.margin for row in rows], [row.label for row in rows]
            )
            yield from (
                (run, row.email_id, row.margin, curve[row.margin]) for row in rows
            )


class ReferenceJobs(_CorpusJobs, _LinkJobs, _ScoringJobs):
    def __init__(self, folder):
        self.tables = Tables(folder)
        self.analyst = ReferenceScorer(self.tables)


@cache
def expected_for(folder):
    return ReferenceJobs(folder)
