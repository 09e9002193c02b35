"""Vectorized Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how many equal-width slots the other 60 bits hold. Each
slot stores id + 1. Zero marks an escape: the id is the next entry in a separate array, so one
large id does not widen the slots around it. Words never span blocks, and each block's word and
escape offsets are stored, so blocks can be encoded in parallel and decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 512

# Slots per word and bits per slot, indexed by selector. Zero-width slots encode id 0.
SLOTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SELECTOR_SHIFT = np.uint64(60)
_UNPACKABLE_WIDTH = 255
_NEIGHBOURS = 2


class PackedIds(NamedTuple):
    """Encoded ids. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def _find_outliers(widths: np.ndarray) -> np.ndarray:
    """Locate ids with over twice their neighbours' bit width, which are cheaper to escape."""
    neighbour_max = np.full(len(widths), 4, np.uint8)
    for distance in range(1, _NEIGHBOURS + 1):
        np.maximum(
            neighbour_max[distance:], widths[:-distance], out=neighbour_max[distance:]
        )
        np.maximum(
            neighbour_max[:-distance], widths[distance:], out=neighbour_max[:-distance]
        )
    return np.flatnonzero(widths > 2 * neighbour_max)


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the first selector that fits the ids starting at each position, or 16 if none fits."""
    selectors = np.full(len(widths), len(SLOTS), np.uint8)
    window_max, window_size = widths, 1
    for slots, width in zip(reversed(SLOTS), reversed(BITS)):
        if slots > window_size:
            shift = slots - window_size
            window_max = np.maximum(window_max[:-shift], window_max[shift:])
            window_size = slots
        selectors[: len(window_max)] -= window_max <= width
    return selectors


def _choose_words(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily split all blocks into words at once. Return each word's start index and selector."""
    block_ends = np.append(np.arange(BLOCK_IDS, len(widths), BLOCK_IDS), len(widths))
    selectors = _densest_selectors(np.insert(widths, block_ends, _UNPACKABLE_WIDTH))
    strides = np.array([*SLOTS, 0])
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(len(block_ends)) * (BLOCK_IDS + 1)
    while len(cursors := cursors[selectors[cursors] < len(SLOTS)]):
        is_word_start[cursors] = True
        cursors += strides[selectors[cursors]]
    starts = np.flatnonzero(is_word_start)
    return starts - starts // (BLOCK_IDS + 1), selectors[starts]


def pack(ids: np.ndarray) -> PackedIds:
    values = ids.astype(np.uint64) + np.uint64(1)
    widths = np.frexp(ids + 1.0)[1].astype(np.uint8) - (ids == 0)
    escape_indices = _find_outliers(widths)
    values[escape_indices], widths[escape_indices] = 0, 1

    starts, selectors = _choose_words(widths)
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        width = BITS[selector]
        group_starts = starts[indices]
        group_words = words[indices]
        for slot in range(SLOTS[selector] if width else 0):
            group_words |= values[slot:][group_starts] << np.uint64(slot * width)
        words[indices] = group_words

    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    offsets = (
        np.searchsorted(positions, block_bounds)
        for positions in (starts, escape_indices)
    )
    return PackedIds(words, ids[escape_indices].astype(np.uint32), *offsets)


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions [`start`, `stop`), decoding only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    slot_counts = np.array(SLOTS)[selectors]
    starts = np.cumsum(slot_counts) - slot_counts

    values = np.ones(slot_counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        width = BITS[selector]
        group_starts = starts[indices]
        group_words = words[indices]
        mask = np.uint64((1 << width) - 1)
        for slot in range(SLOTS[selector] if width else 0):
            values[slot:][group_starts] = (
                group_words >> np.uint64(slot * width)
            ) & mask

    ids = values.astype(np.uint32) - np.uint32(1)
    ids[values == 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]
