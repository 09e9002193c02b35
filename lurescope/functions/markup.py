"""Email HTML parsing: stripping markup, decoding entities and extracting anchors.

Repeated groups are possessive, so that a tag of any length matches without recursion. Each unclosed
tag or block would make a pattern scan to the end of the email, so these are detected first in a
backward pass and escaped with entities. They then decode to the same text but no longer open a tag
or block.
"""

from html.entities import html5, name2codepoint
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import ColumnOrName, nested_literal, let

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_TAG_END = rf"""(?:[^>=]++|=\s*+(?:{_QUOTED}|(?!["'])))*+>"""
_TAG = rf"[a-z/!?]{_TAG_END}"
_COMMENT = r"!--(?:[^-]++|-(?!->))*+-->"
_SCRIPT, _STYLE = (
    rf"{name}(?=[\s/>]){_TAG_END}(?:[^<]++|<(?!/{name}\s*+>))*+</{name}\s*+>"
    for name in ("script", "style")
)
_MARKUP = rf"<(?:{_COMMENT}|{_SCRIPT}|{_STYLE}|{_TAG})"
_PLAIN_TAG = rf"(?!!--|(?:script|style)[\s/>]){_TAG}"
_ALL_MARKUP_CLOSED = (
    rf"\A(?:[^<]++|<(?:{_PLAIN_TAG}|{_COMMENT}|{_SCRIPT}|{_STYLE}|(?![a-z/!?])))*+\z"
)

_HREF = r"href(?=[\s/>=])"
_VALUE = rf"{_QUOTED}|(?:[^\s>=]++|=(?:\s*+(?:{_QUOTED}))?+)*+"
_OTHER_ATTRIBUTE = rf"(?!{_HREF})[^\s/>=]++(?:\s*+=\s*+(?:{_VALUE}))?+"
_UP_TO_HREF = rf"<a(?=[\s/])(?:[\s/]++|{_OTHER_ATTRIBUTE})*+{_HREF}"
_ANCHOR_END = r"</a(?=[\s/>])"
_ANCHOR = rf"{_UP_TO_HREF}{_TAG_END}(?:[^<]++|(?!{_ANCHOR_END}|{_UP_TO_HREF})(?:{_MARKUP}|<))*+"
_HREF_VALUE = rf"""^{_UP_TO_HREF}\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""

# Maps the closing delimiter of a comment, script or style to the third character of its opener.
_CLOSING_DELIMITERS = {"-->": "-", r"</script\s*+>": "cC", r"</style\s*+>": "tT"}
_DELIMITERS_PER_BLOCK = 1024

# Map literal lookup is a linear scan, so the common HTML 4 entities come first.
_NAMED_ENTITIES = {
    name: html5[f"{name};"]
    for name in (*name2codepoint, *(key[:-1] for key in html5 if key.endswith(";")))
}
# HTML interprets numeric character references 128 to 159 as Windows-1252.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252 = "".join(
    c.encode("latin-1").decode("cp1252", "ignore") or c for c in _C1_CONTROLS
)


def _build_tag_state_transitions() -> dict[str, str]:
    """Build the state transition table for a right-to-left scan over `>` and quote characters.

    A state is a digit whose three bits indicate whether a tag will close from this position when
    outside quotes, inside double quotes and inside single quotes. Only a quote after `=` opens a
    quoted value.
    """
    table = {}
    for state, (unquoted, in_double, in_single) in enumerate(product((0, 1), repeat=3)):
        next_bits = {
            ">": (1, in_double, in_single),
            '"': (unquoted, unquoted, in_single),
            "'": (unquoted, in_double, unquoted),
            '"=': (in_double, unquoted, in_single),
            "'=": (in_single, in_double, unquoted),
        }
        table |= {
            f"{state}{tok}": str(4 * a + 2 * b + c)
            for tok, (a, b, c) in next_bits.items()
        }
    return table


def _compute_tag_states(html: Column) -> Column:
    """Compute the tag state before each `>` or quote, and after the last one."""
    transitions = nested_literal(_build_tag_state_transitions(), "map<string,string>")

    def step_token(acc: Column, token: Column) -> Column:
        return F.concat(
            F.element_at(transitions, F.concat(acc.substr(1, 1), token)), acc
        )

    def scan(block: Column, end_state: Column) -> Column:
        return F.aggregate(
            F.regexp_extract_all(block, F.lit(".=?"), 0), end_state, step_token
        )

    # A fold copies its accumulator at every step, so the outer fold keeps one state per block.
    def step_block(acc: Column, block: Column) -> Column:
        return F.concat(scan(block, acc.substr(1, 1)).substr(1, 1), acc)

    reversed_tokens = F.reverse(
        F.regexp_replace(html, r"""(=)\s*+(?=["'])|=|[^>"'=]++""", "$1")
    )
    blocks = F.regexp_extract_all(
        reversed_tokens, F.lit(f"(?:.=?+){{1,{_DELIMITERS_PER_BLOCK}}}+"), 0
    )
    end_states = F.split(F.reverse(F.aggregate(blocks, F.lit("0"), step_block)), "")
    states = F.zip_with(
        blocks, end_states, lambda b, s: F.substr(F.reverse(scan(b, s)), F.lit(2))
    )
    return F.split(F.concat(F.reverse(F.array_join(states, "")), F.lit("0")), "")


def _escape_unclosed_tags(html: Column) -> Column:
    def escape(segment: Column, state: Column) -> Column:
        escaped = F.regexp_replace(segment, "<(?!!--)", "&lt;")
        return F.when(state < "4", escaped).otherwise(segment)

    return F.array_join(
        F.zip_with(F.split(html, """(?<=[>"'])"""), _compute_tag_states(html), escape),
        "",
    )


def _escape_unclosed_blocks(html: Column, delimiter: str) -> Column:
    """Turn comment, script or style openers after the last closing `delimiter` into plain tags."""

    def escape(text: Column) -> Column:
        prefix_pattern = rf"(?is)\A.*{delimiter}"
        tail = F.regexp_replace(text, prefix_pattern, "")
        for character in _CLOSING_DELIMITERS[delimiter]:
            tail = F.regexp_replace(
                tail, f"(<[!sS]){character}", f"$1&#{ord(character)};"
            )
        return F.concat(F.regexp_extract(text, prefix_pattern, 0), tail)

    return let(html, escape)


def _escape_unclosed_markup(html: ColumnOrName) -> Column:
    """Escape all unclosed markup. The text is unchanged once entities are decoded."""
    html = escaped = F.col(html) if isinstance(html, str) else html
    for delimiter in _CLOSING_DELIMITERS:
        escaped = _escape_unclosed_blocks(escaped, delimiter)
    all_closed = html.rlike(f"(?is){_ALL_MARKUP_CLOSED}")
    return F.when(all_closed, html).otherwise(let(escaped, _escape_unclosed_tags))


def strip_markup(html: ColumnOrName) -> Column:
    """Replace each closed comment, script, style element and tag with a space. Keeps entities."""
    return F.regexp_replace(_escape_unclosed_markup(html), f"(?is){_MARKUP}", " ")


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    decoded = F.decode(F.unhex(F.format_string("0000FEFF%08X", code)), "UTF-32")
    return F.when(
        is_valid, F.translate(decoded, _C1_CONTROLS, _WINDOWS_1252)
    ).otherwise("\ufffd")


def _decode_entity(name: Column) -> Column:
    """Decode `&name;`, returning null if HTML has no such entity."""
    decimal = F.regexp_extract(name, r"^#0*(\d{1,7})$", 1)
    hexadecimal = F.conv(F.regexp_extract(name, r"^#[xX]0*(\w{1,6})$", 1), 16, 10)
    code = F.coalesce(hexadecimal, decimal).try_cast("int")
    named = F.try_element_at(
        nested_literal(_NAMED_ENTITIES, "map<string,string>"), name
    )
    return F.when(name.startswith("#"), let(code, _decode_code_point)).when(
        name != "", named
    )


def decode_entities(text: ColumnOrName) -> Column:
    """Decode named, decimal and hexadecimal entities that end in ';', exactly once."""

    def decode_leading_entity(piece: Column) -> Column:
        name = F.regexp_extract(piece, r"^(#\d++|#[xX]\p{XDigit}++|\p{Alnum}++);", 1)
        tail = F.substr(piece, F.instr(piece, ";") + 1)
        return F.coalesce(
            F.concat(let(name, _decode_entity), tail), F.concat(F.lit("&"), piece)
        )

    decoded_pieces = F.transform(
        F.split(text, "&"),
        lambda piece, index: F.when(index > 0, decode_leading_entity(piece)).otherwise(
            piece
        ),
    )
    return F.array_join(decoded_pieces, "")


def extract_anchor_segments(html: ColumnOrName) -> Column:
    """Extract an email's anchors as non-overlapping segments, in document order.

    A segment is either a closing-tag marker or the HTML from an `a` tag with an href up to the
    next segment. The pattern consumes all markup, so anchors in comments and scripts are skipped.
    """
    pattern = F.lit(f"(?is)(?=<)(?=({_ANCHOR}|{_ANCHOR_END})?){_MARKUP}")
    segments = F.array_remove(
        F.regexp_extract_all(_escape_unclosed_markup(html), pattern, 1), ""
    )
    return F.when(F.contains(html, F.lit("<")), segments).otherwise(F.array())


def is_anchor_end_tag(piece: Column) -> Column:
    """Check whether an anchor segment is a closing tag, which ends all open anchors."""
    return piece.startswith("</")


def anchor_href(piece: ColumnOrName) -> Column:
    """Return the decoded href of an anchor segment, or an empty string for a closing tag."""
    return decode_entities(F.regexp_extract(piece, f"(?is){_HREF_VALUE}", 1))


def anchor_text(piece: ColumnOrName) -> Column:
    """Return the visible text of an anchor segment."""
    return decode_entities(F.regexp_replace(piece, f"(?is){_MARKUP}", " "))
