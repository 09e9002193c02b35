"""Column expressions for cleaning, comparing and decoding email text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import ColumnOrName, null_to_empty
from lurescope.functions.markup import decode_entities, strip_markup

PREVIEW_LENGTH = 60

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Matches any whitespace run except a single space. Printable ASCII is rejected first for speed.
_IRREGULAR_WHITESPACE = rf"[^!-~](?<={_SPACE})(?:{_SPACE}++|(?<! ))"
_HEADER_LINE = (
    r"(?:from|to|cc|date|reply-to|return-path|received|message-id|mime-version"
)
_HEADER_LINE += r"|content-[a-z-]++|x-[a-z0-9-]++):[^\n]*+(?:\n[ \t][^\n]*+)*+"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each whitespace run to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def visible_text(html: ColumnOrName) -> Column:
    """Extract the visible text from HTML by stripping markup and decoding entities."""
    return decode_entities(strip_markup(html))


def clean_text(content: ColumnOrName) -> Column:
    """Return the visible text of an email as a single line, never null.

    Links, digits, case and punctuation are preserved because they carry signal.
    """
    raw = null_to_empty(content)
    is_html = raw.contains("<") & raw.contains(">")
    return normalize_whitespace(F.when(is_html, visible_text(raw)).otherwise(raw))


def strip_headers(body: ColumnOrName) -> Column:
    """Remove transport header lines, such as From and MIME-Version, from the top of a body."""
    return F.regexp_replace(body, rf"(?i)\A(?:\s*+{_HEADER_LINE})++", "")


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return null_to_empty(text).rlike(r"\P{IsWhite_Space}")


def digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the text, so equality comparisons need not shuffle full texts."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def preview(text: ColumnOrName) -> Column:
    """Return the first PREVIEW_LENGTH characters, for display alongside a finding."""
    return F.substring(text, 1, PREVIEW_LENGTH)


def decode_message(content: Column) -> Column:
    """Decode file bytes as UTF-8, dropping invalid bytes and normalizing line endings to LF.

    Spark replaces invalid bytes with U+FFFD, so any U+FFFD already in the file is escaped while
    those replacement characters are removed.
    """

    def replace(text: Column, old: str, new: str) -> Column:
        return F.replace(text, F.lit(old), F.lit(new))

    escaped = replace(
        replace(content.cast("string"), "\x01", "\x01a"), "\ufffd", "\x01b"
    )
    valid_utf8 = replace(F.make_valid_utf8(escaped), "\ufffd", "")
    unescaped = replace(replace(valid_utf8, "\x01b", "\ufffd"), "\x01a", "\x01")
    return F.regexp_replace(unescaped, r"\r\n?", "\n")
