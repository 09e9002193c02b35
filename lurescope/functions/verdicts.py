"""Column functions that map probabilities to verdicts and derive their reason codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import ColumnOrName, nested_literal
from lurescope.functions.similarity import LOOKALIKE_SIMILARITY

MODEL_NAME = "cascade_v2"
MIN_WORDS = 3
EARLY_EXIT_THRESHOLD = 0.20
SUSPECT_THRESHOLD = 0.35
PHISHING_THRESHOLD = 0.60
MIN_LEGITIMATE_LINK_RATIO = 0.5

UNDECIDED = "indéterminé"
FLAGGED_VERDICTS = ("phishing", "suspect")
# Dashboard display label for each verdict.
BADGES = {
    "phishing": "PHISHING",
    "suspect": "SUSPECT",
    UNDECIDED: "INDÉTERMINÉ",
    "legitimate": "LÉGITIME",
}

RULE_MESSAGES = {
    "E1": "A linked domain is spelled almost like a known brand.",
    "E2": "A link uses a much-abused top-level domain, and the mail leads to a login page.",
    "E3": "A link uses a much-abused top-level domain.",
    "E4": "A link goes to a bare IP address.",
    "E5": "The links combine a redirect with a login page.",
    "E6": "A link shows one domain but opens another.",
    "E7": "The mail presses or threatens the reader into giving credentials.",
    "E8": "The mail reports trouble with an account and asks for credentials.",
    "E9": "The mail reports trouble with an account but links mostly to unknown domains.",
    "E10": "The mail demands money for a delivery through a doubtful link.",
    "E11": "The mail threatens or asks for credentials without knowing the reader's name.",
}
FALLBACK_MESSAGES = {
    "D1": "The links go mostly to known domains, and no warning sign was found.",
    "D2": "No warning sign was found.",
    "D3": "The wording raises the risk, although no rule applies.",
    "D4": "The wording is harmless enough to skip the further checks.",
    "EMPTY": "The mail has no visible text.",
    "TOO_SHORT": "The mail is too short to judge; supply its whole subject and body.",
}


def to_percent(probability: Column) -> Column:
    return F.bround(probability * 100, 1)


def risk_to_verdict(risk: Column) -> Column:
    return (
        F.when(risk > PHISHING_THRESHOLD, "phishing")
        .when(risk > SUSPECT_THRESHOLD, "suspect")
        .otherwise("legitimate")
    )


def verdict_to_badge(verdict: Column) -> Column:
    return F.try_element_at(nested_literal(BADGES, "map<string,string>"), verdict)


def _has_mostly_legitimate_links(url_features: Column) -> Column:
    return url_features["legitimate_domain_ratio"] >= MIN_LEGITIMATE_LINK_RATIO


def rule_codes(url_features: Column, context_features: Column) -> Column:
    """Return the codes of the rules triggered by an email's URL and context features.

    A link or a mention of money never triggers a rule by itself; rules combine signals.
    """
    is_lookalike = url_features["domain_typosquatting_score"] >= LOOKALIKE_SIMILARITY
    uses_risky_tld = url_features["max_tld_risk_score"] > 0
    has_ip_host = url_features["has_ip_url"]
    has_login_page = url_features["has_auth_keyword_in_path"]
    has_mostly_unknown_links = url_features["has_url"] & ~_has_mostly_legitimate_links(
        url_features
    )
    requests_credentials = context_features["credential_request"]
    has_threat = context_features["threatening_language"]
    is_bank_alert = context_features["financial_context"] == "bank_alert"
    requests_payment = context_features["financial_context"] == "payment_request"
    has_suspicious_link = (
        uses_risky_tld | has_ip_host | is_lookalike | has_mostly_unknown_links
    )
    rules = {
        "E1": is_lookalike,
        "E2": uses_risky_tld & has_login_page,
        "E3": uses_risky_tld & ~has_login_page,
        "E4": has_ip_host,
        "E5": url_features["has_redirect_keyword"] & has_login_page,
        "E6": url_features["url_text_mismatch"],
        "E7": requests_credentials
        & ((context_features["urgency_score"] > 0) | has_threat),
        "E8": is_bank_alert & requests_credentials,
        "E9": is_bank_alert & has_mostly_unknown_links & ~requests_credentials,
        "E10": context_features["package_delivery_context"]
        & requests_payment
        & has_suspicious_link,
        "E11": context_features["generic_greeting"]
        & (requests_credentials | has_threat),
    }
    return F.array_compact(
        F.array(*(F.when(condition, code) for code, condition in rules.items()))
    )


def fallback_code(url_features: Column, risk: Column) -> Column:
    """Return the reason code for a fully scored email that triggers no rule."""
    return (
        F.when(risk >= SUSPECT_THRESHOLD, "D3")
        .when(_has_mostly_legitimate_links(url_features), "D1")
        .otherwise("D2")
    )


def get_reason_messages(codes: ColumnOrName) -> Column:
    """Map each reason code to a human-readable message."""
    messages = nested_literal(RULE_MESSAGES | FALLBACK_MESSAGES, "map<string,string>")
    return F.transform(codes, lambda code: F.try_element_at(messages, code))
