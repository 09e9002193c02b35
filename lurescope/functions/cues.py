"""Cue phrase matching and the context features derived from it."""

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import (
    ColumnOrName,
    single_eval_arrow_udf,
    in_slices,
    null_to_empty,
    ratio,
    string_array_literal,
)
from lurescope.word_lists import CUE_LISTS, WordLists

# Ordered from most to least severe; an email is assigned the first context that matches.
FINANCIAL_CONTEXTS = ("bank_alert", "payment_request", "invoice")
URGENCY_SATURATION = 3


def find_cues(content: ColumnOrName, lists: WordLists) -> Column:
    """Return the distinct cue phrases that occur anywhere in the text, ignoring case.

    Spark has no multi-pattern search, and `contains` scans the text once per phrase.
    An Aho-Corasick automaton matches all phrases in a single pass.
    """
    phrases = lists.distinct(*CUE_LISTS)
    if not phrases:
        return string_array_literal([])
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()

    @single_eval_arrow_udf("array<string>")
    @in_slices
    def match_cues(texts: pa.Array) -> pa.Array:
        lowercased = map(str.lower, texts.to_pylist())
        matches = [
            sorted({phrase for _, phrase in automaton.iter(text)})
            for text in lowercased
        ]
        return pa.array(matches, pa.list_(pa.string()))

    return match_cues(null_to_empty(content))


def filter_matched_cues(cues: Column, entries: Column) -> Column:
    """Return the entries that appear in `cues`, preserving order and duplicates."""
    return F.filter(entries, lambda entry: F.array_contains(cues, entry))


def markup_share(content: Column) -> Column:
    """Return the fraction of the text in angle brackets, rounded to three decimals."""
    # The second alternative keeps an unclosed tail in one match instead of retrying at each '<'.
    stripped = F.regexp_replace(content, r"<(?:[^>]++>|(?!>)(?<=(<))([^>]*+))", "$1$2")
    return F.bround(ratio(F.length(content) - F.length(stripped), F.length(content)), 3)


def context_features(content: ColumnOrName, cues: Column, lists: WordLists) -> Column:
    """Build a struct of the eight context features from a text and its matched cues."""
    text = null_to_empty(content)

    def has_cue(list_name: str) -> Column:
        return F.arrays_overlap(cues, string_array_literal(lists.distinct(list_name)))

    urgency = (
        F.size(
            filter_matched_cues(cues, string_array_literal(lists.entries("urgency")))
        )
        / URGENCY_SATURATION
    )
    financial_matches = [F.when(has_cue(name), name) for name in FINANCIAL_CONTEXTS]
    return F.struct(
        F.bround(F.least(urgency, F.lit(1.0)), 3).alias("urgency_score"),
        has_cue("credential").alias("credential_request"),
        F.coalesce(*financial_matches, F.lit("none")).alias("financial_context"),
        has_cue("greeting").alias("generic_greeting"),
        has_cue("threat").alias("threatening_language"),
        has_cue("delivery").alias("package_delivery_context"),
        F.length(text).alias("text_length"),
        markup_share(text).alias("html_ratio"),
    )


CONTEXT_INPUTS = (
    "urgency_score",
    "credential_request",
    "fin_bank_alert",
    "fin_payment_request",
    "fin_invoice",
    "generic_greeting",
    "threatening_language",
    "package_delivery_context",
    "text_length",
    "html_ratio",
)


def encode_context_features(context: Column) -> dict[str, Column]:
    """Encode the context features as ten doubles, one-hot encoding the financial context."""
    one_hot = {
        f"fin_{name}": context["financial_context"] == name
        for name in FINANCIAL_CONTEXTS
    }
    return {
        name: (one_hot[name] if name in one_hot else context[name]).cast("double")
        for name in CONTEXT_INPUTS
    }
