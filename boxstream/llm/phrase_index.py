"""An FM-index over word numbers that reads phrases with their counts.

The positions of a text are sorted by the words that follow them and, a second
time, by the words that precede them. All places of a phrase then lie together
in either order, as an interval. The words next to the places of one interval
give the longer phrases, with their counts and their intervals in both orders,
so phrases grow to the left and to the right without a look at the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of equally many words: their counts, one place of each and their intervals' first entries."""

    words: int
    counts: np.ndarray
    at: np.ndarray
    ahead: np.ndarray
    back: np.ndarray

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.words, self.counts[keep], self.at[keep], self.ahead[keep], self.back[keep])


def _sorted_positions(text: np.ndarray, depth: int, step: int) -> np.ndarray:
    """Positions sorted by the `depth` numbers that start there and go on in the direction of `step`."""
    key = text.astype(np.int64)
    for d in range(1, depth):
        if d > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key << 32 | np.roll(text, -step * d)
    return np.argsort(key)


class PhraseIndex:
    """Phrases of up to `longest` words in a sequence of word numbers.

    A 0 is a gap that no phrase spans; the sequence begins and ends with one.
    Phrases grow to the left to an even number of words and to the right to an
    odd one, so each order is only as deep as its last use needs.
    """

    def __init__(self, text: np.ndarray, longest: int) -> None:
        self.text = text
        self.ahead = _sorted_positions(text, longest // 2 * 2 - 1, 1)
        self.back = _sorted_positions(text, (longest - 1) // 2 * 2, -1) if longest > 2 else self.ahead
        self.longest = longest

    def single_words(self) -> Phrases:
        counts = np.bincount(self.text)
        first = np.cumsum(counts) - counts
        there = np.flatnonzero(counts[1:]) + 1
        return Phrases(1, counts[there], self.ahead[first[there]], first[there], first[there])

    def extend(self, phrases: Phrases) -> Phrases:
        """All phrases with one word more, on the side whose turn it is."""
        left = phrases.words % 2 == 1
        order, step = (self.ahead, -1) if left else (self.back, 1)
        first, other = (phrases.ahead, phrases.back) if left else (phrases.back, phrases.ahead)
        parent = np.repeat(np.arange(len(first)), phrases.counts)
        begins = np.cumsum(phrases.counts) - phrases.counts
        places = order[np.arange(len(parent)) - np.repeat(begins - first, phrases.counts)] + step
        by_word = parent << 32 | self.text[places]
        sorting = np.argsort(by_word)
        by_word, places = by_word[sorting], places[sorting]
        starts = np.flatnonzero(np.concatenate([[True], by_word[1:] != by_word[:-1]])) if len(by_word) else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, len(by_word)))
        parent = by_word[starts] >> 32
        # Seen from the other side, places are sorted by the new word within the old interval.
        moved = other[parent] + starts - begins[parent]
        same = moved
        if phrases.words + 2 < self.longest and len(starts):
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            same = np.minimum.reduceat(rank[places], starts)
        at = places[starts] if left else places[starts] - phrases.words
        longer = Phrases(phrases.words + 1, counts, at, *((same, moved) if left else (moved, same)))
        return longer.where(self.text[places[starts]] != 0)
