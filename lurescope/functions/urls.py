"""Column functions for URL extraction, parsing and risk signals.

Spark's `parse_url` is not used because it rejects hosts with underscores or non-ASCII letters,
both of which are common in lookalike domains.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import (
    ColumnOrName,
    count_at_most,
    let,
    null_to_empty,
)
from lurescope.functions.markup import (
    anchor_href,
    extract_anchor_segments,
    anchor_text,
    is_anchor_end_tag,
)
from lurescope.functions.text import normalize_whitespace
from lurescope.word_lists import WordLists

# Path and query substrings that indicate a redirect or a login page.
REDIRECT_KEYWORDS = ("redirect", "url=", "link=", "goto=", "return=", "next=")
AUTH_KEYWORDS = (
    "login",
    "log-in",
    "signin",
    "sign-in",
    "verify",
    "secure",
    "account",
    "password",
    "credential",
    "confirm",
    "update",
)
# Trailing punctuation that belongs to the surrounding sentence, not the URL.
TRAILING_PUNCTUATION = ".,);]>\"'"

# 'http://', 'https://' or 'www.' up to a space. Matching the first letter separately halves the cost.
_URL = r"[hHwW](?i:(?<=h)ttps?://|(?<=w)ww\.)[^ ]++"
_SCHEME = r"\A[A-Za-z]++://"
_IPV6 = r"\[\p{XDigit}*+:[\p{XDigit}:.]*+(?:%[\w.~-]++)?\]"
_AUTHORITY = (
    rf"{_SCHEME}(?:[^/?#\[\]]*@)?({_IPV6}|[^/?#\[\]@:]*+)(?::[^/?#\[\]@]*+)?(?![^/?#])"
)
_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Upper bound on the number of words in a 2 GB row.
_MAX_ARRAY_SIZE = 2**28


def find_urls(text: ColumnOrName) -> Column:
    """Extract all raw URLs from cleaned text, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(_URL), 0)


def has_url(text: Column) -> Column:
    return text.rlike(_URL)


def is_web_url(href: Column) -> Column:
    """Check whether an href is a web URL rather than a mailto link or a relative path."""
    return href.rlike(r"(?i)\A(?:https?://|www\.)")


def ensure_scheme(url: ColumnOrName) -> Column:
    return F.regexp_replace(url, rf"\A(?!{_SCHEME})", "http://")


def _strip_trailing(text: ColumnOrName, chars: str) -> Column:
    char_class = f"[{re.escape(chars)}]"
    return F.regexp_replace(
        text, rf"{char_class}(?<!{char_class}.){char_class}*+\z", ""
    )


def normalize_url(raw_url: ColumnOrName) -> Column:
    """Strip trailing punctuation from an extracted URL and add a scheme if it is missing."""
    return ensure_scheme(_strip_trailing(raw_url, TRAILING_PUNCTUATION))


def host_of(url: Column) -> Column:
    """Extract the lowercase host without userinfo or port; null if its brackets are malformed."""
    host = F.btrim(F.regexp_extract(url, _AUTHORITY, 1), F.lit("[]"))
    return F.when(url.rlike(_AUTHORITY), F.lower(host))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the ';' parameters of its last segment."""
    return F.regexp_extract(url, rf"{_SCHEME}[^/?#]*+((?:[^?#]*/)?[^;?#]*+)", 1)


def extract_query(url: ColumnOrName) -> Column:
    return F.regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)


def is_ip(host: Column) -> Column:
    """Check whether a host is a dotted IPv4 address; false for null."""
    return null_to_empty(host).rlike(rf"\A(?:{_OCTET}\.){{3}}{_OCTET}\z")


def _last_labels(hostname: Column, count: int = 1) -> Column:
    return F.substring_index(hostname, ".", -count)


def _strip_suffix(hostname: Column, suffix: Column) -> Column:
    """Remove a suffix and its preceding dot from a hostname."""
    return F.left(hostname, F.length(hostname) - F.length(suffix) - 1)


def _match_suffix_rule(
    hostname: Column, word_lists: WordLists, as_rule: bool
) -> Column:
    """Return a hostname's public suffix, or the matching rule if `as_rule`; null if none matches.

    Rules use Public Suffix List syntax: `*` matches any single label, and `!` marks an exception
    whose first label is excluded from the suffix. Exceptions take precedence, then longer rules,
    then those with fewer wildcards. Rules with the same shape share a single set lookup.
    """
    rules_by_shape: dict[tuple, list[str]] = {}
    for rule in word_lists.distinct("public_suffix"):
        wildcards = tuple(label == "*" for label in rule.removeprefix("!").split("."))
        rules_by_shape.setdefault(
            (rule.startswith("!"), len(wildcards), -sum(wildcards), wildcards), []
        ).append(rule)

    def match_shape(
        is_exception: bool, wildcards: tuple[bool, ...], rules: list[str]
    ) -> Column:
        candidate = _last_labels(hostname, len(wildcards))
        if is_exception or any(wildcards):
            pattern = r"\.".join(["([^.]*+)"] * len(wildcards))
            template = ".".join(
                "*" if is_wildcard else f"${i}"
                for i, is_wildcard in enumerate(wildcards, 1)
            )
            candidate = F.regexp_replace(
                candidate, rf"\A{pattern}\z", "!" * is_exception + template
            )
        result = (
            candidate
            if as_rule
            else _last_labels(hostname, len(wildcards) - is_exception)
        )
        return F.when(candidate.isin(rules), result)

    by_precedence = sorted(rules_by_shape.items(), reverse=True)
    matches = (
        match_shape(shape[0], shape[-1], rules) for shape, rules in by_precedence
    )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _public_suffix(hostname: Column, word_lists: WordLists) -> Column:
    return null_to_empty(_match_suffix_rule(hostname, word_lists, as_rule=False))


def suffix_rule(host: Column, word_lists: WordLists) -> Column:
    """Return the public_suffix rule that applies to a host; null for no match or an IPv4 address."""
    rule = let(
        _strip_trailing(host, "."),
        lambda hostname: _match_suffix_rule(hostname, word_lists, True),
    )
    return F.when(~is_ip(host), rule)


def split_host(host: Column, word_lists: WordLists) -> Column:
    """Split a host into struct<subdomain, domain_label, suffix> by its longest known public suffix.

    An IPv4 address is returned whole as `domain_label`. Missing parts are empty strings.
    """

    def build_parts(subdomain: Column, label: Column, suffix: Column) -> Column:
        return F.struct(
            subdomain.alias("subdomain"),
            label.alias("domain_label"),
            suffix.alias("suffix"),
        )

    def split_at_suffix(hostname: Column, suffix: Column) -> Column:
        prefix = F.when(suffix == "", hostname).otherwise(
            _strip_suffix(hostname, suffix)
        )
        label = _last_labels(prefix)
        return build_parts(_strip_suffix(prefix, label), label, suffix)

    hostname_parts = let(
        _strip_trailing(null_to_empty(host), "."),
        lambda hostname: let(
            _public_suffix(hostname, word_lists),
            lambda suffix: split_at_suffix(hostname, suffix),
        ),
    )
    return F.when(is_ip(host), build_parts(F.lit(""), host, F.lit(""))).otherwise(
        hostname_parts
    )


def extract_tld(parts: Column) -> Column:
    return _last_labels(parts["suffix"])


def domain_of(parts: Column) -> Column:
    """Return the registered domain of a split host; null if the label or suffix is missing."""
    label = parts["domain_label"]
    suffix = parts["suffix"]
    return F.when((label != "") & (suffix != ""), F.concat_ws(".", label, suffix))


def get_subdomain_depth(parts: Column) -> Column:
    """Count the subdomain labels, excluding 'www'."""
    return F.size(
        F.array_remove(F.array_remove(F.split(parts["subdomain"], r"\."), ""), "www")
    )


def has_risky_tld(parts: Column, word_lists: WordLists) -> Column:
    return extract_tld(parts).isin(word_lists.distinct("risky_tld"))


def has_brand_label(parts: Column, word_lists: WordLists) -> Column:
    return parts["domain_label"].isin(word_lists.distinct("brand"))


def is_known_domain(parts: Column, word_lists: WordLists) -> Column:
    """Check whether the domain is an exact brand name under a common TLD."""
    return has_brand_label(parts, word_lists) & extract_tld(parts).isin(
        word_lists.distinct("common_tld")
    )


def extract_link_signals(url: Column, word_lists: WordLists) -> Column:
    """Return a struct of risk signals for a normalized URL. A malformed URL sets no signals."""

    def build_signals(host: Column, parts: Column, path_query: Column) -> Column:
        return F.struct(
            parts["domain_label"].alias("domain_label"),
            is_ip(host).alias("is_ip"),
            get_subdomain_depth(parts).alias("depth"),
            has_risky_tld(parts, word_lists).alias("risky_tld"),
            has_brand_label(parts, word_lists).alias("brand_label"),
            is_known_domain(parts, word_lists).alias("known_domain"),
            path_query.rlike("|".join(REDIRECT_KEYWORDS)).alias("has_redirect"),
            path_query.rlike("|".join(AUTH_KEYWORDS)).alias("has_auth"),
        )

    def extract_for_host(host: Column) -> Column:
        path_query = F.when(
            host.isNotNull(),
            F.lower(F.concat_ws("?", extract_path(url), extract_query(url))),
        )
        parsed_url = F.struct(
            split_host(host, word_lists).alias("parts"),
            null_to_empty(path_query).alias("page"),
        )
        return let(
            parsed_url, lambda link: build_signals(host, link["parts"], link["page"])
        )

    return let(host_of(url), extract_for_host)


def registered_domain(url: Column, word_lists: WordLists) -> Column:
    """Return the registered domain of a URL with or without a scheme; null if it has none."""
    host = let(ensure_scheme(url), host_of)
    return let(let(host, lambda hostname: split_host(hostname, word_lists)), domain_of)


def _parse_anchor_segment(
    segment: Column, index: Column, word_lists: WordLists
) -> Column:
    """Parse an element of `extract_anchor_segments` into struct<at, href, domains>.

    `domains` holds the href's domain followed by those in the anchor text. A closing tag has a
    null href and an empty displayed domain, a sentinel that ends the search for displayed domains.
    """

    def build_struct(urls: Column) -> Column:
        domains = F.transform(urls, lambda url: registered_domain(url, word_lists))
        return F.struct(
            index.alias("at"), urls[0].alias("href"), domains.alias("domains")
        )

    words = F.split(normalize_whitespace(anchor_text(segment)), "[ /]")
    domain_candidates = F.filter(words, lambda word: word.contains("."))
    sentinel = F.lit([None, ""])
    end_tag = F.struct(
        index.alias("at"), F.lit(None).alias("href"), sentinel.alias("domains")
    )
    start_tag = let(
        F.concat(F.array(anchor_href(segment)), domain_candidates), build_struct
    )
    return F.when(is_anchor_end_tag(segment), end_tag).otherwise(start_tag)


def _find_domain_changes(segments: Column) -> Column:
    """List displayed domains as struct<at, domain>, keeping the last of consecutive duplicates."""

    def get_shown_domains(segment: Column) -> Column:
        domains = F.filter(
            segment["domains"], lambda domain, i: (i > 0) & domain.isNotNull()
        )
        index = segment["at"].alias("at")
        return F.transform(
            domains, lambda domain: F.struct(index, domain.alias("domain"))
        )

    def deduplicate_consecutive(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["domain"].eqNullSafe(
                F.get(entries, i + 1)["domain"]
            ),
        )

    return let(
        F.flatten(F.transform(segments, get_shown_domains)), deduplicate_consecutive
    )


def inspect_anchors(html: ColumnOrName, word_lists: WordLists) -> Column:
    """Return struct<href, href_domain, shown_domain> for each anchor.

    `shown_domain` is a domain in the anchor text that differs from `href_domain`, if any.

    Unclosed anchors share the text up to the next closing tag. That text is parsed once, and each
    anchor checks only the first two distinct domains after its start, as at most one can match
    its href.
    """

    def resolve_anchors(segments: Column, changes: Column) -> Column:
        def inspect_anchor(anchor: Column) -> Column:
            href_domain = F.get(anchor["domains"], 0)
            start = count_at_most(changes["at"], anchor["at"] - 1, _MAX_ARRAY_SIZE) + 1
            mismatches = F.filter(
                F.slice(changes["domain"], start, 2),
                lambda domain: domain != href_domain,
            )
            shown_domain = F.get(F.array_remove(F.slice(mismatches, 1, 1), ""), 0)
            href = anchor["href"].alias("href")
            return F.struct(
                href,
                href_domain.alias("href_domain"),
                shown_domain.alias("shown_domain"),
            )

        return F.transform(
            F.filter(segments, lambda segment: segment["href"].isNotNull()),
            inspect_anchor,
        )

    def to_struct_of_arrays(changes: Column) -> Column:
        return F.struct(changes["at"].alias("at"), changes["domain"].alias("domain"))

    def inspect_segments(segments: Column) -> Column:
        changes = let(_find_domain_changes(segments), to_struct_of_arrays)
        return let(
            changes, lambda bound_changes: resolve_anchors(segments, bound_changes)
        )

    parsed = F.transform(
        extract_anchor_segments(html),
        lambda segment, i: _parse_anchor_segment(segment, i, word_lists),
    )
    return let(parsed, inspect_segments)
