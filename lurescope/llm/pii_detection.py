"""Detect PII and secrets in text, and describe each match's format without exposing its value."""

import ipaddress
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import regex

from lurescope.llm.surrogates import (
    ALPHANUMERIC_WILDCARD,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    Form,
    iban_remainder,
    name_form,
)

# Maps each honorific to the gender it implies, if any.
TITLES = {
    **dict.fromkeys(
        ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora"), FEMALE
    ),
    **dict.fromkeys(("Mr", "Herr", "Herrn", "Monsieur", "Señor"), MALE),
    **dict.fromkeys(("Dr", "Prof")),
}
# Maps each IBAN length to the country codes that use it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

_GENDERS = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_NUMBER_START = r"(?<!\w|\d\.)"
_NUMBER_END = r"(?!\w|\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SECRET_NAME = (
    r"(?i:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|token|passw(?:or)?d|pwd)"
)
_ASSIGNMENT = rf"""{_SECRET_NAME}["']? ?[=:] ?["']?"""
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-|sk_live_)"
_SECRET_CHARACTER = r"[A-Za-z0-9_+/~-]"
_NAME_PREFIX = "|".join([*TITLES, *_GENDERS])
_NAME_PART = r"\p{Lu}\p{Ll}++"
# Line separator in a PEM block, including escaped newlines inside JSON strings.
_KEY_LINE_BREAK = r"(?:\s|\\[rn])"
_KEY_CHARACTER = r"[A-Za-z0-9+/]"
_TOKEN_CHARACTER = r"[A-Za-z0-9_-]"
_TOKEN_PREFIX = r"(?:github_pat_|sk-proj-)"
# Only the country-specific length separates an IBAN from a trailing amount. The last alternative
# is a fallback for other countries.
_IBAN = "|".join(
    [
        rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ]
    + [r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"]
)
_NO_YEAR_BEFORE_CARD = r"(?!(?:19|20)[0-9]{2}(?: [0-9]{4}){4})"
# Treat a colon next to an address as punctuation, unless it connects to another hex group.
_HEX_GROUPS_START = r"(?<!\w|::|\b[0-9a-f]{1,4}:)"
_HEX_GROUPS_END = r"(?!\w|:[0-9a-f:])"

# Street types in English, German, French and Spanish. Each orders address components differently.
_STREET_EN = r"(?:Street|Avenue|Road|Lane|Boulevard|Ave|Rd|Blvd)"
_STREET_DE = r"(?:straße|strasse|str\.|allee|gasse)"
_STREET_FR = r"(?:rue|avenue|boulevard)"
_STREET_ES = r"(?:Calle|Avenida)"
_HOUSE_NUMBER = r"[1-9][0-9]{0,4}+[A-Za-z]?"
_PARTICLE = r"(?:de la |de l'|del |des |du |de )?"
_STREET_NAME = rf"(?P<name>{_NAME_PART}(?:[ -]{_NAME_PART}){{0,2}})"
_STREET = regex.compile(
    rf"{_NUMBER_START}(?:{_HOUSE_NUMBER} {_STREET_NAME} {_STREET_EN}"
    rf"|(?P<name>\p{{Lu}}\p{{Ll}}{{2,30}}){_STREET_DE} {_HOUSE_NUMBER}"
    rf"|{_HOUSE_NUMBER},? {_STREET_FR} {_PARTICLE}{_STREET_NAME}"
    rf"|{_STREET_ES} {_PARTICLE}{_STREET_NAME},? {_HOUSE_NUMBER}){_NUMBER_END}"
)


class Mention(NamedTuple):
    """A detected span. Mentions of an entity share a `canonical` value regardless of formatting."""

    start: int
    end: int
    canonical: str
    form: Form


class Detector(NamedTuple):
    """A detection rule.

    `hint` is a cheap RE2 prefilter run on whole texts. `describe` returns None to reject a match.
    """

    hint: str
    pattern: str
    describe: Callable[[str], tuple[str, Form] | None]


def _strip_non_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _parse_secret(value: str) -> tuple[str, Form]:
    return value, Form.of(
        "secret", value, hexadecimal=set(value) <= set(string.hexdigits)
    )


def _parse_key_material(value: str) -> tuple[str, Form]:
    """Preserve only the length, as case and digit positions leak a quarter of a key's bits."""
    return value, Form(
        "secret", regex.sub(r"[^.]", ALPHANUMERIC_WILDCARD, value), "", ""
    )


def _parse_email(value: str) -> tuple[str, Form]:
    body, dot, tld = value.lower().rpartition(".")
    return value.lower(), Form.of("email", body, tail=dot + tld)


def _parse_iban(value: str) -> tuple[str, Form] | None:
    value = _strip_non_alphanumeric(value)
    return (
        (value, Form.of("iban", value[2:], value[:2]))
        if iban_remainder(value) == 1
        else None
    )


def _parse_card(value: str) -> tuple[str, Form]:
    value = _strip_non_alphanumeric(value)
    return value, Form.of("card", value[1:], head=value[0])


def _parse_ssn(value: str) -> tuple[str, Form]:
    return _strip_non_alphanumeric(value), Form.of(
        "ssn", _strip_non_alphanumeric(value)
    )


def _parse_ipv4(value: str) -> tuple[str, Form]:
    return value, Form.of("ipv4", value)


def _parse_ipv6(value: str) -> tuple[str, Form] | None:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return value.lower(), Form.of("ipv6", value.lower(), hexadecimal=True)


def _parse_mac(value: str) -> tuple[str, Form] | None:
    """Parse a MAC address, rejecting all-digit matches, which are more often timestamps."""
    value = _strip_non_alphanumeric(value).lower()
    return None if value.isdigit() else (value, Form.of("mac", value, hexadecimal=True))


def _parse_street(value: str) -> tuple[str, Form]:
    start, end = _STREET.fullmatch(value).span("name")
    template = regex.sub("[0-9]", "0", value[:start] + "{}" + value[end:])
    return value, Form("street", template, "", "")


def _parse_phone(value: str) -> tuple[str, Form] | None:
    value = _strip_non_alphanumeric(value)
    return (value, Form.of("phone", value)) if len(value) >= 7 else None


# In order of precedence. Text before \K, such as a country code, is context and is not replaced.
DETECTORS = (
    Detector(
        "PRIVATE KEY-----",
        rf"(?:-----BEGIN (?:[A-Z]++ )?PRIVATE KEY-----|\G(?!\A)){_KEY_LINE_BREAK}++\K"
        rf"(?:{_KEY_CHARACTER}{{40,}}+|{_KEY_CHARACTER}++(?==*+{_KEY_LINE_BREAK}*+-----END))",
        _parse_key_material,
    ),
    Detector(
        r"\.eyJ",
        rf"(?<![\w-])eyJ{_TOKEN_CHARACTER}++\.eyJ\K{_TOKEN_CHARACTER}++\.{_TOKEN_CHARACTER}++",
        _parse_key_material,
    ),
    Detector(
        "Bearer ",
        rf"\bBearer \K(?=[A-Za-z_-]*+[0-9]){_SECRET_CHARACTER}{{16,}}+(?!\.eyJ)",
        _parse_secret,
    ),
    Detector(r"://[^\s/]+@", r"://[^\s/:@]*+:\K[^\s/@\0]++(?=@)", _parse_secret),
    Detector(
        "@",
        r"(?<![\w.+-])[.+-]*+\K\w[\w.+-]*+@(?:[\w-]++\.)+\p{L}{2,24}(?!\w)",
        _parse_email,
    ),
    Detector(
        _ASSIGNMENT,
        rf"""{_ASSIGNMENT}\K(?:(?<=[="'])|(?=[A-Za-z_]*+[0-9]))"""
        rf"{_SECRET_CHARACTER}{{6,}}+(?:[.!@#$%*]++{_SECRET_CHARACTER}++)*+",
        _parse_secret,
    ),
    Detector(
        _KEY_PREFIX,
        rf"\b{_KEY_PREFIX}\K(?:[0-9]++-){{0,3}}[A-Za-z0-9]{{16,}}+",
        _parse_secret,
    ),
    Detector(
        _TOKEN_PREFIX, rf"\b{_TOKEN_PREFIX}\K{_TOKEN_CHARACTER}{{16,}}+", _parse_secret
    ),
    Detector(r"[A-Z]{2}\d\d", rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN})\b", _parse_iban),
    Detector(
        r"\d\.\d+\.\d",
        rf"{_NUMBER_START}(?:{_OCTET}\.){{3}}{_OCTET}{_NUMBER_END}",
        _parse_ipv4,
    ),
    Detector(
        r"[[:xdigit:]]:[[:xdigit:]]*:",
        rf"(?i){_HEX_GROUPS_START}[0-9a-f]{{4}}(?:::?[0-9a-f]{{1,4}}){{1,7}}{_HEX_GROUPS_END}",
        _parse_ipv6,
    ),
    Detector(
        r"(?:[[:xdigit:]]{2}[:-]){3}",
        rf"(?i)(?<!-){_HEX_GROUPS_START}[0-9a-f]{{2}}([:-])(?:[0-9a-f]{{2}}\1){{4}}[0-9a-f]{{2}}"
        rf"(?!-){_HEX_GROUPS_END}",
        _parse_mac,
    ),
    Detector(
        r"\d{4}[ -]?\d{4}",
        rf"{_NUMBER_START}{_NO_YEAR_BEFORE_CARD}"
        rf"(?:[0-9]{{4}}([ -]?)(?:[0-9]{{4}}\1){{2}}[0-9]{{4}}"
        rf"|3[47][0-9]{{2}}([ -]?)[0-9]{{6}}\2[0-9]{{5}}){_NUMBER_END}",
        _parse_card,
    ),
    Detector(
        r"\d-\d\d-\d", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _parse_ssn
    ),
    Detector(
        r"\d{3}[ .-]\d{4}",
        rf"(?:\([0-9]{{3}}\) ?|{_NUMBER_START}[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}}(?!\w)",
        _parse_phone,
    ),
    Detector(
        r"\+\d",
        r"(?<!\w)\+(?:[17]|[0-9]{2})\K(?:[ .()-]{0,2}[0-9]){7,12}(?!\w)",
        _parse_phone,
    ),
    Detector(
        rf" {_STREET_EN}|{_STREET_DE} \d|\d\w?,? {_STREET_FR} |{_STREET_ES} ",
        _STREET.pattern,
        _parse_street,
    ),
)
PREFILTER_PATTERNS = (
    *(detector.hint for detector in DETECTORS),
    rf"(?:{_NAME_PREFIX})\.? \p{{Lu}}",
)

_PATTERNS = [regex.compile(detector.pattern) for detector in DETECTORS]
_FULL_NAME = regex.compile(
    rf"\b(?:(?:(?P<title>\L<titles>)\.? ){{1,3}}+(?:(?P<given>{_NAME_PART}) )?"
    rf"|(?P<given>\L<given>) )(?:(?P<given>\L<given>) ){{0,2}}(?:\p{{Lu}}\. )?(?:\p{{Lu}}['’])?"
    rf"(?P<family>{_NAME_PART}(?:{_NAME_PART})?+)(?:-(?P<family>{_NAME_PART}))?\b",
    titles=list(TITLES),
    given=list(_GENDERS),
)
_CAPITALISED = regex.compile(r"\b\p{Lu}\p{L}++")


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield a mention for each part of a full name, and for its other occurrences in the text."""
    forms = {}
    for match in _FULL_NAME.finditer(text):
        title_gender = next(
            filter(None, map(TITLES.get, match.captures("title"))), None
        )
        if match["given"] != match["family"]:
            for group in ("given", "family"):
                for part in match.captures(group):
                    gender = _GENDERS.get(
                        part, title_gender if group == "given" else None
                    )
                    forms.setdefault(part.lower(), name_form(part, gender))
    for word in _CAPITALISED.finditer(text) if forms else ():
        if (canonical := word[0].lower()) in forms:
            yield Mention(*word.span(), canonical, forms[canonical])


def find_mentions(text: str, prefilter_hits: list[bool]) -> list[Mention]:
    """Return all non-overlapping mentions, sorted by position.

    `prefilter_hits` indicates which of PREFILTER_PATTERNS the text matches.
    """
    mentions = []

    def record_and_mask(parse: Callable, match: regex.Match) -> str:
        if not (parsed := parse(match[0])):
            return match[0]
        mentions.append(Mention(*match.span(), *parsed))
        return "\0" * len(match[0])

    for detector, pattern, passed_prefilter in zip(
        DETECTORS, _PATTERNS, prefilter_hits
    ):
        if passed_prefilter:
            text = pattern.sub(partial(record_and_mask, detector.describe), text)
    return sorted(
        [*mentions, *(_find_name_mentions(text) if prefilter_hits[-1] else ())]
    )
