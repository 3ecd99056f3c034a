"""Finding the keywords of whole catalogs in texts.

All keywords go into one automaton, which reads a text once and reports every keyword in it. What a
record costs then depends on its length and on what is found, and hardly on the size of the catalog.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable

import ahocorasick


class KeywordIndex:
    """Items filed under keywords, to be looked up by text.

    ``whole`` items count only where the keyword is not part of a longer run of ASCII letters and digits.
    """

    def __init__(self, entries: Iterable[tuple[str, Hashable, bool]]):
        filed = defaultdict(lambda: (set(), set()))
        for keyword, item, whole in entries:
            filed[keyword][whole].add(item)
        self._automaton = ahocorasick.Automaton()
        for keyword, (anywhere, whole) in filed.items():
            self._automaton.add_word(keyword, (len(keyword), anywhere, whole))
        if filed:
            self._automaton.make_automaton()
        self._empty = not filed

    def find(self, text: str) -> set:
        """The items of all keywords in ``text``."""
        found: set = set()
        if self._empty:
            return found
        for last, (length, anywhere, whole) in self._automaton.iter(text):
            found |= anywhere
            if whole and not (_joins(text, last - length) or _joins(text, last + 1)):
                found |= whole
        return found


def _joins(text: str, at: int) -> bool:
    return 0 <= at < len(text) and text[at].isascii() and text[at].isalnum()
