"""State machines for byte-level BPE: encoding bytes to tokens and decoding tokens to valid UTF-8."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

MAX_TRANSITIONS = 600_000
REPLACEMENT = "\ufffd".encode()


class _MergeStep(NamedTuple):
    """A step in a token's merge sequence: the next merge's rank and the first and last parts."""

    rank: float
    first: bytes
    last: bytes


class _Transition(NamedTuple):
    """A window's token boundaries if the input ended here, and its final and pending token spans."""

    bounds: tuple[int, ...]
    settled: tuple[tuple[int, int], ...]
    held: tuple[tuple[int, int], ...]


class MergeTransducer:
    """A subsequential transducer that reads bytes from left to right and emits BPE tokens.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
    compatible. This defines a nondeterministic automaton that walks the token trie and guesses
    token boundaries. The deterministic version tracks all candidate tokenizations and emits their
    common prefix. The buffered bytes determine the remaining candidates, so they serve as the
    state, and their length is bounded by the vocabulary.

    The full transition table would be far too large, so transitions are built lazily and the cache
    is cleared when it is full.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._unfinished = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._stages: dict[bytes, list[_MergeStep]] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        # Keyed by window (state plus next byte). Few transitions are distinct, so they are interned.
        self._table: dict[bytes, _Transition] = {}
        self._shared: dict[tuple, _Transition] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Encode one non-empty match of the split pattern as token ids."""
        ranks = self._ranks
        get_cached = self._table.get
        ids = []
        start = 0
        for end in range(1, len(piece) + 1):
            window = piece[start:end]
            _, final_spans, pending_spans = get_cached(window) or self._determinise(
                window
            )
            for span_start, span_end in final_spans:
                ids.append(ranks[window[span_start:span_end]])
                start += span_end - span_start
        ids += [
            ranks[window[span_start:span_end]] for span_start, span_end in pending_spans
        ]
        # A rank file may contain tokens unreachable by merges. These only match whole pieces.
        return [ranks[piece]] if len(ids) > 1 and piece in ranks else ids

    @property
    def n_transitions(self) -> int:
        return len(self._table)

    @property
    def lookahead(self) -> int:
        """The length in bytes of the longest window among the cached transitions."""
        return max(map(len, self._table), default=0)

    def _determinise(self, window: bytes) -> _Transition:
        candidates, bounds = [], None
        for pos in range(len(window)):
            suffix = window[pos:]
            can_extend = suffix in self._unfinished
            can_end = not bounds and suffix in self._ranks
            if not (can_extend or can_end):
                continue
            prefix = window[:pos]
            prefix_bounds = (
                (self._table.get(prefix) or self._determinise(prefix)).bounds
                if pos
                else (0,)
            )
            if can_extend:
                candidates.append(prefix_bounds)
            if can_end and self._may_follow(
                prefix[prefix_bounds[-2] :] if pos else None, suffix
            ):
                bounds = (*prefix_bounds, len(window))
        n_final = len(commonprefix([bounds, *candidates])) - 1

        if len(self._table) + 2 * len(self._follows) >= self._max_transitions:
            for cache in (self._table, self._follows, self._shared):
                cache.clear()
        transition = self._shared.get((bounds, n_final))
        if transition is None:
            spans = tuple(pairwise(bounds))
            transition = _Transition(bounds, spans[:n_final], spans[n_final:])
            self._shared[bounds, n_final] = transition
        self._table[window] = transition
        return transition

    def _may_follow(self, left: bytes | None, right: bytes) -> bool:
        if left is None:
            return self._stages_of(right)[-1].first == right
        pair = self._ranks[left], self._ranks[right]
        if pair not in self._follows:
            self._follows[pair] = self._may_follow(None, right) and self._stay_apart(
                left, right
            )
        return self._follows[pair]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left_steps = iter(self._stages_of(left))
        right_steps = iter(self._stages_of(right))
        left_step = next(left_steps)
        right_step = next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_step.last + right_step.first, math.inf)
            if boundary_rank < left_step.rank and boundary_rank <= right_step.rank:
                return False
            if left_step.rank == right_step.rank == math.inf:
                return True
            if left_step.rank <= right_step.rank:
                left_step = next(left_steps)
            else:
                right_step = next(right_steps)

    def _stages_of(self, token: bytes) -> list[_MergeStep]:
        """Return the merge steps for a token's bytes: lowest rank first, leftmost on ties."""
        if token not in self._stages:
            parts = [token[pos : pos + 1] for pos in range(len(token))]
            steps = []
            while not steps or steps[-1].rank < math.inf:
                ranks = [self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
                steps.append(
                    _MergeStep(min(ranks, default=math.inf), parts[0], parts[-1])
                )
                if steps[-1].rank < math.inf:
                    pos = ranks.index(steps[-1].rank)
                    parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._stages[token] = steps
        return self._stages[token]


# Valid second bytes for the four UTF-8 lead bytes that do not accept the full 80 to BF range.
_NARROW_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
_CONTINUATION_BYTES = range(0x80, 0xC0)
_LEAD_BYTES = range(0xC2, 0xF5)


class StreamDecoder:
    """Incrementally decodes tokens to valid UTF-8, handling characters that span tokens.

    The state is the partial character, its number of missing bytes and the valid range for the next
    byte. Invalid sequences are replaced with U+FFFD, as with Python's `errors="replace"`.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = tokens
        self._begun = bytearray()
        self._missing = 0
        self._allowed = _CONTINUATION_BYTES

    def feed(self, token_id: int) -> bytes:
        """Consume a token and return the characters it completes."""
        output = bytearray()
        for byte in self._tokens[token_id]:
            if self._missing and byte not in self._allowed:
                output += self.finish()
            if self._missing:
                self._missing, self._allowed = self._missing - 1, _CONTINUATION_BYTES
            elif byte in _LEAD_BYTES:
                self._missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                self._allowed = _NARROW_SECOND_BYTES.get(byte, _CONTINUATION_BYTES)
            elif byte >= 0x80:
                output += REPLACEMENT
                continue
            self._begun.append(byte)
            if not self._missing:
                output += self._begun
                self._begun.clear()
        return bytes(output)

    def finish(self) -> bytes:
        """End the stream and reset the decoder, returning U+FFFD if a character is incomplete."""
        output = REPLACEMENT if self._missing else b""
        self._begun.clear()
        self._missing = 0
        return output
