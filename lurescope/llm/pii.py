"""Pseudonymization of PII and secrets with realistic surrogate values.

Across a corpus, all mentions of an entity get the same surrogate, distinct entities get distinct
surrogates, and no surrogate collides with a real entity in the corpus. Surrogates are derived from
a secret key. Entities are joined on keyed hashes, so intermediate tables hold no original values.
"""

import hmac
from collections.abc import Iterator
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lurescope.errors import UnusableDataError
from lurescope.llm.arrays import bounded_arrow_udf, sanitize_text
from lurescope.llm.pii_detection import PREFILTER_PATTERNS, find_mentions
from lurescope.llm.staging import (
    content_key,
    join_on_key,
    stage_lookup_table,
    materialize,
)
from lurescope.llm.surrogates import Form, generate_surrogate, match_mention_format

_MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, entity: binary, "
    "form: struct<kind: string, mask: string, head: string, tail: string>>>"
)
_CANDIDATES_SCHEMA = "array<struct<attempt: int, surrogate: string, offer: binary>>"
_REWRITTEN_SCHEMA = (
    "text string, replacements array<struct<kind: string, start: int, end: int>>"
)
_CANDIDATES_AFTER_COLLISION = 16
_MAX_ROUNDS = 32


def _arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _entity_id(secret_key: bytes, kind: str, canonical: str) -> bytes:
    return hmac.digest(secret_key, f"{kind} {canonical}".encode(), "sha256")[:16]


def detect_entities(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Return mentions per distinct `text`: its content `key`, `start`, `end`, `entity`, `form`."""
    result_type = _arrow_type(_MENTIONS_SCHEMA)

    @bounded_arrow_udf(docs.sparkSession, _MENTIONS_SCHEMA)
    def extract_mentions(texts: pa.Array) -> pa.Array:
        mentions = [[]] * len(texts)
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, "|".join(PREFILTER_PATTERNS))
        )
        candidates = texts.take(rows)
        hits_by_row = zip(
            *(
                pc.match_substring_regex(candidates, pattern).to_pylist()
                for pattern in PREFILTER_PATTERNS
            )
        )
        for row, text, prefilter_hits in zip(rows, candidates.to_pylist(), hits_by_row):
            mentions[row] = [
                (start, end, _entity_id(secret_key, form.kind, canonical), tuple(form))
                for start, end, canonical, form in find_mentions(text, prefilter_hits)
            ]
        return pa.array(mentions, result_type)

    doc_mentions = docs.select(
        content_key("text").alias("key"),
        extract_mentions(sanitize_text("text")).alias("all"),
    )
    return doc_mentions.select("key", F.inline("all")).distinct()


def _generate_candidates(
    entities: DataFrame, secret_key: bytes, round_index: int
) -> DataFrame:
    """Generate candidate surrogates, preserving the format for two rounds and then relaxing it."""
    result_type = _arrow_type(_CANDIDATES_SCHEMA)

    def generate_for_entity(entity: bytes, form: Form) -> Iterator[tuple]:
        rng = Random(hmac.digest(secret_key, entity + bytes([round_index]), "sha256"))
        for attempt in range(_CANDIDATES_AFTER_COLLISION if round_index else 1):
            surrogate = generate_surrogate(form, rng, crowding=max(round_index - 1, 0))
            yield attempt, surrogate, _entity_id(secret_key, form.kind, surrogate)

    @bounded_arrow_udf(entities.sparkSession, _CANDIDATES_SCHEMA)
    def generate_for_batch(ids: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), forms.to_pylist())
        return pa.array(
            [list(generate_for_entity(id_, Form(**form))) for id_, form in rows],
            result_type,
        )

    candidates = entities.select(
        "entity", generate_for_batch("entity", "form").alias("all")
    )
    return candidates.select("entity", F.inline("all"))


def assign_surrogates(mentions: DataFrame, secret_key: bytes) -> DataFrame:
    """Assign a collision-free `surrogate` to each `entity`.

    Candidates that match a real entity or an assigned surrogate are rejected. A candidate shared
    by several entities goes to one of them. Only unassigned entities are retried, so each round is
    much smaller than the last.
    """
    pending = materialize(
        mentions.groupBy("entity").agg(F.max("form").alias("form")), "entities"
    )
    reserved_ids = pending.select(F.col("entity").alias("offer"))
    assignments = []
    for round_index in range(_MAX_ROUNDS):
        candidates = _generate_candidates(pending, secret_key, round_index).join(
            reserved_ids, "offer", "anti"
        )
        candidates = candidates.select(
            F.struct("attempt", "entity", "offer", "surrogate").alias("claim")
        )
        for dedup_key in ("claim.offer", "claim.entity"):
            candidates = candidates.groupBy(dedup_key).agg(
                F.min("claim").alias("claim")
            )
        assigned = materialize(candidates.select("claim.*"), "surrogates")
        assignments.append(assigned.select("entity", "surrogate"))
        reserved_ids = reserved_ids.union(assigned.select("offer"))
        pending = materialize(pending.join(assigned, "entity", "anti"), "entities")
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
    raise UnusableDataError(
        "The corpus holds nearly all values of some form, so none is left to use."
    )


def _apply_replacements(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    segments = []
    replacements = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, surrogate in map(dict.values, edits):
        value = match_mention_format(text[start:end], kind, surrogate)
        segments += [text[input_offset:start], value]
        output_offset += start - input_offset + len(value)
        replacements.append((kind, output_offset - len(value), output_offset))
        input_offset = end
    return "".join([*segments, text[input_offset:]]), replacements


def pseudonymize(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates, recording each one's kind and span in `replacements`.

    Detects names (after a title or a common given name, plus other occurrences of their parts in
    the same text); street, email, IP and MAC addresses; phone, card, bank account and social
    security numbers; passwords (including in URLs); access tokens; and private key lines. Spans
    are zero-based code point offsets into the rewritten text.

    All rows are returned. Text with no detections, including null or empty text, is unchanged and
    has no replacements. Identical texts produce identical output. Other columns are preserved,
    except that an existing `replacements` column is overwritten.
    """
    if not secret_key:
        raise ValueError("Surrogates need a secret key.")
    mentions = materialize(detect_entities(docs, secret_key), "mentions")
    edit = F.struct("start", "end", "form.kind", "surrogate")
    edits = mentions.join(assign_surrogates(mentions, secret_key), "entity").groupBy(
        "key"
    )
    edits = stage_lookup_table(
        edits.agg(F.sort_array(F.collect_list(edit)).alias("edits")), "edits"
    )
    result_type = _arrow_type(_REWRITTEN_SCHEMA)

    @bounded_arrow_udf(docs.sparkSession, _REWRITTEN_SCHEMA)
    def rewrite(texts: pa.Array, edits_by_row: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), edits_by_row.to_pylist())
        return pa.array(
            [_apply_replacements(*row) if row[1] else (None, []) for row in rows],
            result_type,
        )

    text = docs["text"]
    input_columns = [name for name in docs.columns if name != "replacements"]
    text_to_edit = F.when(edits["edits"].isNotNull(), sanitize_text(text))
    rewritten = join_on_key(docs, content_key(text), edits, "left").select(
        F.struct(*(docs[f"`{name}`"] for name in input_columns)).alias("old"),
        rewrite(text_to_edit, edits["edits"]).alias("new"),
    )
    columns = {name: F.col("old")[name] for name in input_columns}
    columns["text"] = F.coalesce("new.text", "old.text")
    columns["replacements"] = F.col("new.replacements")
    return rewritten.select(*(column.alias(name) for name, column in columns.items()))
