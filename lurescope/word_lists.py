"""Named word lists used in feature extraction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Names of the phrase lists that signal an email's intent.
CUE_LISTS = (
    "urgency",
    "credential",
    "bank_alert",
    "payment_request",
    "invoice",
    "greeting",
    "threat",
    "delivery",
)


@dataclass(frozen=True)
class WordLists:
    """Word list entries keyed by list name, in stored order. Missing lists are treated as empty."""

    lists: Mapping[str, Sequence[str]]

    def __hash__(self) -> int:
        return hash(frozenset((name, *entries) for name, entries in self.lists.items()))

    def entries(self, name: str) -> list[str]:
        """Return a list's entries as stored. Duplicates are kept because each occurrence counts."""
        return list(self.lists.get(name, ()))

    def distinct(self, *names: str) -> list[str]:
        """Return the distinct entries of one or more lists, sorted by code point."""
        return sorted({entry for name in names for entry in self.entries(name)})

    @property
    def stop_words(self) -> list[str]:
        return self.distinct("stop_word")
