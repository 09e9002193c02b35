"""Generate format-preserving surrogate values and format them to match the original mention."""

import string
import unicodedata
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

FEMALE, MALE = "female", "male"

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Chloé Claudia Elena Elizabeth Emily "
        "Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía "
        "Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie "
        "Susan Ursula"
    ).split(),
    ("LATIN", MALE): (
        "Ahmed Andreas Andrew Antonio Brian Carlos Charles Christopher Daniel David Diego François "
        "Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Lukas Matthew "
        "Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Steven Thomas "
        "William Wolfgang"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος".split(),
}


class _Spelling(NamedTuple):
    """Letters and suffixes used to generate names in a script. Surnames keep gendered suffixes."""

    consonants: str
    vowels: str
    endings: dict[str, Sequence[str]]
    kept_endings: Sequence[str] = ()


_SPELLINGS = {
    "LATIN": _Spelling(
        "bdfghklmnprstv",
        "aeiou",
        {
            FEMALE: ("na", "lia", "ra"),
            MALE: ("n", "rd", "s"),
            "": ("son", "ley", "rt", "mann"),
        },
        ("ska", "ski", "ova"),
    ),
    "CYRILLIC": _Spelling(
        "бвгдзклмнпрст",
        "аеиоу",
        {FEMALE: ("на", "ра"), MALE: ("н", "р", "слав"), "": ("нко", "вич")},
        ("ова", "ева", "ина", "ская", "ов", "ев", "ин", "ский"),
    ),
    "GREEK": _Spelling(
        "βγδκλμνπρστ",
        "αειο",
        {FEMALE: ("νία", "ρή"), MALE: ("νός", "λής"), "": ("ρίδη",)},
        ("ος", "ης", "ας", "ου"),
    ),
}
ALPHANUMERIC_WILDCARD = "z"
# Character sets for mask wildcards. Any other letter or digit expands to its own alphabet.
_WILDCARDS = {
    "f": "0123456789abcdef",
    "F": "0123456789ABCDEF",
    ALPHANUMERIC_WILDCARD: string.ascii_letters + string.digits,
}
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
_GROUPED_KINDS = ("phone", "card", "ssn", "iban", "mac")
_alphabet_cache: dict[str, str] = {}


def _get_alphabet(char: str) -> str:
    """Return all characters in the same Unicode category and 128-code-point range as `char`.

    Sampling from these preserves script and case.
    """
    if char not in _alphabet_cache:
        range_start = ord(char) & ~0x7F
        category = unicodedata.category(char)
        candidates = map(chr, range(range_start, range_start + 0x80))
        _alphabet_cache[char] = "".join(
            c for c in candidates if unicodedata.category(c) == category
        )
    return _alphabet_cache[char]


class Form(NamedTuple):
    """The entity format a surrogate preserves. `head` and `tail` are a literal prefix and suffix.

    For names, the mask holds the script and gender. For street addresses, it has zeros for the
    house number and braces for the street name. All other masks have one symbol per character.
    """

    kind: str
    mask: str
    head: str
    tail: str

    @classmethod
    def of(cls, kind: str, body: str, head="", tail="", hexadecimal=False) -> "Form":
        hex_wildcard = "f" if body == body.lower() else "F"
        symbols = (
            (hex_wildcard if hexadecimal else _get_alphabet(c)[0]) if c.isalnum() else c
            for c in body
        )
        return cls(kind, "".join(symbols), head, tail)


def name_form(name: str, gender: str | None) -> Form:
    """Return the `Form` of a given name, or of a surname if no gender is provided."""
    script = unicodedata.name(name[0], "").partition(" ")[0]
    if script not in _SPELLINGS:
        return Form.of("name", name.lower())
    suffixes = (
        s for s in _SPELLINGS[script].kept_endings if name.endswith(s) and not gender
    )
    return Form("name", f"{script} {gender or ''}", "", next(suffixes, ""))


def luhn_remainder(number: str) -> int:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _generate_name(form: Form, rng: Random, crowding: int) -> str:
    script, gender = form.mask.split(" ")
    if gender and not crowding:
        return rng.choice(GIVEN_NAMES[script, gender]).lower()
    consonants, vowels, suffixes, _ = _SPELLINGS[script]
    stem = "".join(
        map(rng.choice, [consonants, vowels] * (1 + (not gender) + crowding))
    )
    return stem + rng.choice(consonants if form.tail else suffixes[gender]) + form.tail


def generate_surrogate(form: Form, rng: Random, crowding: int = 0) -> str:
    """Generate a canonical value that matches `form`, with valid check digits.

    If a form's value space is exhausted, set `crowding` above zero to relax or lengthen the format.
    """
    if form.kind == "name" and " " in form.mask:
        return _generate_name(form, rng, crowding)
    if form.kind == "street":
        name = _generate_name(
            Form("name", "LATIN ", "", ""), rng, crowding
        ).capitalize()
        template_chars = (
            rng.choice(string.digits[1:]) if s == "0" else s for s in form.mask
        )
        return "".join(template_chars).format(name)
    if form.kind == "ipv4":
        ranges = (
            range(256) if crowding else _OCTETS[len(octet)]
            for octet in form.mask.split(".")
        )
        return ".".join(str(rng.choice(octet_range)) for octet_range in ranges)

    mask = form.mask + "0" * crowding
    alphabets = (
        _WILDCARDS.get(s) or (_get_alphabet(s) if s.isalnum() else s) for s in mask
    )
    value = form.head + "".join(map(rng.choice, alphabets)) + form.tail
    match form.kind:
        case "card":
            return value[:-1] + str(-luhn_remainder(value[:-1] + "0") % 10)
        case "iban":
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
        case "phone" | "ssn":
            return rng.choice(string.digits[2:9]) + value[1:]
    return value


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the separators or capitalization of `mention` to a canonical surrogate."""
    if kind in _GROUPED_KINDS:
        chars = iter(surrogate)
        formatted = "".join(
            next(chars) if c.isalnum() else c for c in mention
        ) + "".join(chars)
        return formatted.upper() if mention.isupper() else formatted
    if kind in ("secret", "street"):
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind == "name":
        return surrogate.capitalize()
    pairs = zip(surrogate, mention.ljust(len(surrogate)))
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)
