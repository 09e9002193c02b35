"""Fuzzy matching of domain labels against brand names to detect typosquatting."""

from difflib import SequenceMatcher
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import worker_singleton
from lurescope.functions.expressions import (
    ColumnOrName,
    single_eval_arrow_udf,
    in_slices,
)
from lurescope.word_lists import WordLists

# Minimum similarity, in percent; weaker matches are treated as coincidental.
LOOKALIKE_PERCENT = 72
LOOKALIKE_SIMILARITY = LOOKALIKE_PERCENT / 100
REMEMBERED_LABELS = 100_000


def lookalike_candidates(labels: ColumnOrName, lists: WordLists) -> Column:
    """Return the distinct domain labels and their tokens, excluding exact brand matches."""
    excluded = ["", *lists.distinct("brand")]

    def filter_candidates(names: ColumnOrName) -> Column:
        return F.filter(F.array_distinct(names), lambda name: ~name.isin(excluded))

    tokens = F.transform(
        filter_candidates(labels),
        lambda name: F.array_append(F.split(name, "[-_.]"), name),
    )
    return filter_candidates(F.flatten(tokens))


class _BrandMatcher:
    """Matches brands by Ratcliff-Obershelp similarity (not in Spark) with a lossless prefilter."""

    def __init__(self, brands: list[str]):
        self.brands = brands
        self.alphabet = sorted(set("".join(brands)))
        self.lengths = np.array([len(brand) for brand in brands])
        self.letters = np.array([self._letters(brand) for brand in brands], ndmin=2)
        self.longest = max(map(len, brands), default=0)
        self._remembered: dict[str, list[tuple[float, str]]] = {}

    def matches(self, candidate: str) -> list[tuple[float, str]]:
        """Return (similarity, brand) for each brand that meets the similarity threshold.

        Distinct candidates grow with email volume, so only those passing the prefilter are cached.
        """
        if candidate in self._remembered:
            return self._remembered[candidate]
        if not (brands := self._within_reach(candidate)):
            return []
        scored = [
            (SequenceMatcher(None, candidate, b, autojunk=False).ratio(), b)
            for b in brands
        ]
        brand_matches = [match for match in scored if match[0] >= LOOKALIKE_SIMILARITY]
        if len(self._remembered) >= REMEMBERED_LABELS:
            self._remembered.clear()
        self._remembered[candidate] = brand_matches
        return brand_matches

    def _letters(self, name: str) -> list[int]:
        return [name.count(letter) for letter in self.alphabet]

    def _within_reach(self, candidate: str) -> list[str]:
        """Prefilter brands by length and character counts, keeping those that could match."""
        if 200 * self.longest < LOOKALIKE_PERCENT * (self.longest + len(candidate)):
            return []
        # Character overlap gives an upper bound on similarity, which prunes most brands.
        overlap = np.minimum(self.letters, self._letters(candidate)).sum(axis=1)
        can_match = (
            2 * overlap / (self.lengths + len(candidate)) >= LOOKALIKE_SIMILARITY
        )
        return [self.brands[index] for index in can_match.nonzero()[0]]


def closest_brand(labels: ColumnOrName, lists: WordLists) -> Column:
    """Return struct<similarity, brand> for the best lookalike match in an array of domain labels.

    Ties are broken by ascending brand name. Returns (0, null) if there is no match.
    """
    get_matcher = worker_singleton(
        SparkSession.active(), _BrandMatcher, lists.distinct("brand")
    )

    @single_eval_arrow_udf("struct<similarity:double,brand:string>")
    @in_slices
    def find_best_match(candidates: pa.Array) -> pa.Array:
        get_matches = cache(get_matcher().matches)
        best = [
            min(
                (match for name in names for match in get_matches(name)),
                key=lambda match: (-match[0], match[1]),
                default=(0.0, None),
            )
            for names in candidates.to_pylist()
        ]
        return pa.array(
            best, pa.struct([("similarity", pa.float64()), ("brand", pa.string())])
        )

    return find_best_match(lookalike_candidates(labels, lists))


def typosquat_score(brand_match: Column) -> Column:
    """Return the similarity of a `closest_brand` result, rounded to three decimals."""
    return F.bround(brand_match["similarity"], 3)
