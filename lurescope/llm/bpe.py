"""Column functions for byte-level BPE encoding and decoding. No shuffle is required."""

import base64
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import worker_singleton
from lurescope.errors import UnusableDataError
from lurescope.functions.expressions import ColumnOrName
from lurescope.llm.arrays import (
    binary_array,
    byte_view,
    list_view,
    bounded_arrow_udf,
    sanitize_text,
)
from lurescope.llm.chunks import SPLIT_PATTERN, ChunkEncoder, encode_each
from lurescope.llm.transducer import REPLACEMENT, MergeTransducer, StreamDecoder

MAX_VOCABULARY = 1 << 21


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64 token and its id, which is its merge priority."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def batch_encoder(
    ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.ListArray]:
    transducer = MergeTransducer(ranks)
    splitter = regex.compile(pattern)

    def encode(text: str) -> list[int]:
        ids = []
        for match in splitter.finditer(text):
            if match[0]:
                ids += transducer.encode(match[0].encode())
        return ids

    encode_all = partial(map, encode)
    if pattern == SPLIT_PATTERN:
        return ChunkEncoder(encode_all)
    return partial(encode_each, encode_all)


class BatchDecoder:
    """Decodes a batch of token id lists with the stream decoder.

    Most tokens decode to their own bytes and leave the decoder in its initial state. These
    passthrough tokens are precomputed, so only the rest are fed to the decoder one at a time.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        tokens = [REPLACEMENT] * (self._unknown + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._machine = decoder = StreamDecoder(tokens)
        outputs = (
            (decoder.feed(rank), decoder.finish()) for rank in range(len(tokens))
        )
        self._passes = np.array(
            [t != b"" and out == (t, b"") for t, out in zip(tokens, outputs)]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        non_null_ids = id_lists.values.fill_null(self._unknown)
        ids, offsets = list_view(
            pa.ListArray.from_arrays(id_lists.offsets, non_null_ids)
        )
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)

        slow_path_indices = np.flatnonzero(~self._passes[ids])
        is_run_end = (np.diff(slow_path_indices, append=-1) != 1) | np.isin(
            slow_path_indices + 1, offsets
        )
        decoder = self._machine
        outputs = [
            decoder.feed(token_id) + (decoder.finish() if is_last else b"")
            for token_id, is_last in zip(
                ids[slow_path_indices].tolist(), is_run_end.tolist()
            )
        ]
        ids[slow_path_indices] = len(self._tokens) + np.arange(len(slow_path_indices))
        decoded_tokens = pa.concat_arrays(
            [self._tokens, pa.array(outputs, pa.large_binary())]
        ).take(ids)
        data, token_offsets = byte_view(decoded_tokens)
        return binary_array(data, token_offsets[offsets]).cast(pa.string())


class BytePairCodec:
    """Encodes and decodes columns using a BPE rank table, producing the same ids as tiktoken.

    Each match of `pattern` is encoded separately, and there are no special tokens. Rows are
    processed independently, so duplicate rows, extra columns and empty tables need no special
    handling. Runtime is linear in text length, even for a single long word.
    """

    def __init__(
        self, spark: SparkSession, ranks: Mapping[bytes, int], pattern=SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise UnusableDataError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if max(len(ranks), *ranks.values()) > MAX_VOCABULARY:
            raise UnusableDataError(
                f"A vocabulary may have at most {MAX_VOCABULARY:,} ids."
            )
        self._spark = spark
        self._encoder = worker_singleton(spark, batch_encoder, dict(ranks), pattern)
        self._decoder = worker_singleton(spark, BatchDecoder, dict(ranks))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        encoder = self._encoder

        @bounded_arrow_udf(self._spark, "array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return encoder()(texts)

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text; empty for null. Unknown ids and invalid UTF-8 become U+FFFD."""
        decoder = self._decoder

        @bounded_arrow_udf(self._spark, "string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return decoder()(id_lists)

        return bpe_decode(F.coalesce(ids, F.array()))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and then decode text in a single UDF call, returning struct<ids, decoded>."""
        encoder, decoder = self._encoder, self._decoder

        @bounded_arrow_udf(self._spark, "ids array<int>, decoded string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder()(texts)
            return pa.StructArray.from_arrays([ids, decoder()(ids)], ["ids", "decoded"])

        return bpe_round_trip(sanitize_text(text))
