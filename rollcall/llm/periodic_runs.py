"""Periodic runs: stretches of words that repeat the same few words over and over.

A run is a stretch in which words ``period`` apart are identical, with the smallest
such period, that no neighbouring word extends.  Kept are runs of at least
``min_length`` words that hold their period ``min_exponent`` times or more.

Runs are read off the suffixes of a text.  Two places that share the next ``n`` words,
but not the word before them nor the word after those ``n``, are a maximal pair; if they
lie ``p`` words apart and ``n`` is large enough against ``p``, the words from the first
place to the end of the second copy are a run already, with nothing left to extend.
Maximal pairs come from the tree of LCP intervals (suffixes that share their first words),
built bottom-up from the suffix array.  Every interval lists its places by the word to
their left, and lists meet smaller into larger, so that only pairs with different words on
the left are looked at, and only within the distance that the shared length allows.

Words are runs of characters other than space, tab and line breaks, told apart by case.
Null texts count as empty.  Rows that repeat stay repeated, and other columns are left out.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_rows

MIN_LENGTH, MIN_EXPONENT = 6, 4


def _suffix_ranks(ids: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; equal beginnings share a rank.

    The last word of each text must occur only once in ``ids``.
    """
    order = np.argsort(ids, kind="stable")
    first = np.concatenate(([True], np.diff(ids[order]) != 0))
    places = np.arange(len(ids))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    levels, width, open_ = [rank], 1, order[~(first & np.append(first[1:], True))]
    while len(open_):
        key = rank[open_] * len(ids) + rank[open_ + width]
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        old, places = rank[open_], np.arange(len(open_))
        first = np.concatenate(([True], np.diff(key) != 0))
        start = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(old) != 0)), places, 0))
        rank = rank.copy()
        rank[open_] = old + np.maximum.accumulate(np.where(first, places, 0)) - start
        levels.append(rank)
        open_ = open_[~(first & np.append(first[1:], True))]
        width *= 2
    return levels


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of words that the suffixes at ``a`` and ``b`` have in common."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        total += (levels[level][a + total] == levels[level][b + total]).astype(np.int64) << level
    return total


class _Interval:
    """The places of suffixes that share their first words: all of them, and by the word to their left."""

    __slots__ = ("places", "by_left")

    def __init__(self, place: int, left: int):
        self.places = [place]
        self.by_left = {left: [place]}

    def pairs(self, place: int, left: int, reach: int) -> Iterator[int]:
        """Places within ``reach`` that have another word to their left."""
        near = bisect_left(self.places, place - reach)
        if near == len(self.places) or self.places[near] > place + reach:
            return
        for other, places in self.by_left.items():
            if other != left:
                yield from places[bisect_left(places, place - reach) : bisect_right(places, place + reach)]

    def add(self, other: _Interval) -> None:
        few = len(other.places) < 8
        for mine, more in [(self.places, other.places)] + [(self.by_left.setdefault(k, []), v) for k, v in other.by_left.items()]:
            if few:
                for place in more:
                    insort(mine, place)
            else:
                mine += more
                mine.sort()


def _maximal_pairs(places: list[int], shared: list[int], left: list[int], exponent: int) -> Iterator[tuple[int, int, int]]:
    """``(place, distance, shared words)`` of maximal pairs that are close enough, from sorted suffixes.

    ``shared[i]`` tells how many words the suffix at ``places[i]`` shares with the next one; the last shares none.
    """
    stack: list[tuple[int, _Interval]] = []
    for place, before, words in zip(places, left, shared, strict=True):
        node = _Interval(place, before)
        while stack and stack[-1][0] >= words:
            depth, other = stack.pop()
            small, large = sorted((node, other), key=lambda n: len(n.places))
            reach = depth // (exponent - 1)
            if reach:
                for word, own in small.by_left.items():
                    for x in own:
                        for y in large.pairs(x, word, reach):
                            yield min(x, y), abs(x - y), depth
            large.add(small)
            node = large
        stack.append((words, node))


def _hopeful(places: np.ndarray, shared: np.ndarray, least: int, exponent: int) -> np.ndarray:
    """Marks suffixes that share ``least`` words with others of which two may be close enough for a run."""
    group = np.concatenate(([0], np.cumsum(shared < least)))
    deepest = np.zeros(group[-1] + 1, np.int64)
    np.maximum.at(deepest, group[1:], np.where(shared < least, 0, shared))
    order = np.lexsort((places, group))
    same = np.diff(group[order]) == 0
    nearest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(nearest, group[order][1:][same], np.diff(places[order])[same])
    return (nearest <= deepest // (exponent - 1))[group]


def find_runs(
    texts: Sequence[Sequence[str]], min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text, given as its words, by start and period."""
    if min_exponent < 2:
        raise ValueError("a run holds its period at least twice")
    ids, begins, size = [], [], 0
    for words in texts:
        begins.append(size)
        # A word's id is the place where it first occurs, so texts share no id.
        known: dict = {}
        ids.append(np.fromiter(map(known.setdefault, words, count(size)), np.int64, len(words)))
        ids.append(np.array([size + len(words)]))
        size += len(words) + 1
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    if not size:
        return [[] for _ in texts]
    all_ids = np.concatenate(ids)
    # The fewest words that the two places of a run's pair share.
    least = min(max(min_length - p, (min_exponent - 1) * p) for p in range(1, min_length + 1))
    levels = _suffix_ranks(all_ids)
    # Whoever shares no 2**k words with another suffix shares no more than that either.
    wide = levels[min(max(least, 1).bit_length() - 1, len(levels) - 1)]
    often = np.flatnonzero(np.bincount(wide, minlength=size)[wide] > 1)
    places = often[np.argsort(levels[-1][often])]
    shared = _shared(levels, places[:-1], places[1:])
    if len(places):
        keep = _hopeful(places, shared, least, min_exponent)
        # Where a group ends, the next suffix counts as sharing nothing.
        shared = np.append(np.where(shared < least, 0, shared), 0)[keep]
        places = places[keep]
        left = np.where(places > 0, all_ids[places - 1], -1)
        starts = np.array(begins)
        for start, period, words in _maximal_pairs(places.tolist(), shared.tolist(), left.tolist(), min_exponent):
            length = period + words
            if length >= max(min_length, min_exponent * period):
                text = int(np.searchsorted(starts, start, "right")) - 1
                key = (start - begins[text], length)
                # Multiples of the smallest period give the same stretch.
                found[text][key] = min(period, found[text].get(key, period))
    return [sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that a run repeats after its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def scan_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of each row of ``docs`` (``doc_id, text``).

    ``runs`` is an array of ``start, length, period`` in words, by start and period;
    ``collapsed`` is the text with every run cut down to its first period.
    """

    def rows(columns: dict[str, list]) -> dict[str, list]:
        # Bytes split at exactly the six white-space characters of ASCII.
        texts = [(text or b"").split() for text in columns["text"]]
        runs = find_runs(texts, min_length, min_exponent)
        return {
            "doc_id": columns["doc_id"],
            "n_words": [len(words) for words in texts],
            "runs": [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs],
            "collapsed": [collapse(words, own).decode("utf-8") for words, own in zip(texts, runs, strict=True)],
        }

    schema = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_rows(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")), rows, schema)
