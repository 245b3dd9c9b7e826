"""Word-by-word use of subword vocabularies.

In most SentencePiece vocabularies no piece goes on past a space, so a text is encoded exactly by
encoding its parts between spaces.  Parts recur, and each worker remembers those it has met.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

MARK = "▁"
_CUT = re.compile("(?<=[^ ▁]) ")
REMEMBERED = 250_000  # parts that a worker takes up before it forgets those not met since


def splits_at_spaces(pieces: list[str]) -> bool:
    """Whether no piece has a space mark after another character."""
    return not any(MARK in p.lstrip(MARK) for p in pieces)


def parts(text: str) -> list[str]:
    """The parts of a text between a character and the space after it; that one space is left out.

    The encoder puts one space mark before each part, as it does before a text.  Only the last part of
    a text can be empty, or the single part of an empty text.
    """
    return _CUT.split(text) if "  " in text or text[:1] in (" ", MARK) or MARK in text else text.split(" ")


class Memory:
    """Results of a function of lists of parts, kept for the parts met lately."""

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self.compute, self.older, self.known = compute, {}, {}

    def learn(self, words: Iterable[str]) -> dict:
        """A dictionary that holds the result of each of `words`."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        missing = [w for w in dict.fromkeys(words) if w not in known]
        known.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in older]
        if new:
            known.update(zip(new, self.compute(new)))
        return known
