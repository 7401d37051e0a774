"""Stretches of text that repeat a few words over and over, found by a dictionary of basic factors.

A basic factor is a stretch of 1, 2, 4, 8, ... words.  Equal factors of a text get one name; the
name of a factor follows from the names of its halves, so each length costs one sort.  For every
factor the next occurrence is looked up.  Where a text repeats with period q, factors of at least q
words recur exactly q words later, one after the other: an arithmetic progression of occurrences.
Read at the first power of two from q on (less than twice q), such a progression cannot be
continued on either side, so its ends are those of the whole run, and q is its smallest period.
Each run is read at one length only and therefore found once.

Factors that do not recur in their text leave the search, so ordinary prose is done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from fleetlens.llm.rows import map_texts

#: Texts are searched together until they have this many words, which bounds memory for all but longer texts.
_GROUP_WORDS = 1 << 18


def _next_occurrences(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (ascending) whose name occurs more than once, their new dense names, and the distance to the next one (0: last)."""
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    first = np.ones(len(names), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    same = ~first[1:]
    shared = ~first
    shared[:-1] |= same
    dense, distance = np.empty(len(names), np.int64), np.zeros(len(names), np.int64)
    dense[order] = np.cumsum(first)
    distance[order[:-1][same]] = places[order[1:][same]] - places[order[:-1][same]]
    kept = np.empty(len(names), bool)
    kept[order] = shared
    return places[kept], dense[kept], distance[kept]


def _progressions(places: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """Rows (start, length, period) of the runs shown by factors of ``size`` words; periods from size/2 (exclusive) to size."""
    chosen = (distance <= size) & (2 * distance > size)
    places, period = places[chosen], distance[chosen]
    if not len(places):
        return np.empty((0, 3), np.int64)
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(period) != 0)) + 1
    first, last = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(places)])) - 1
    return np.stack([places[first], places[last] - places[first] + size + period[first], period[first]], axis=1)


def periodic_runs(words: np.ndarray, text: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Runs (start, length, period) in a sequence of word numbers, ordered by start and period.

    ``text`` numbers the text of each word, ascending; no run crosses from one text to the next.
    """
    found = [np.empty((0, 3), np.int64)]
    names = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    places, names, distance = _next_occurrences(names, np.arange(len(words)))
    longest, size = int(np.bincount(text).max(initial=0)), 1
    whole = np.zeros(len(words), np.int64)
    while len(places):
        runs = _progressions(places, distance, size)
        found.append(runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])])
        if min_repeats * (size + 1) > longest:
            break
        whole[:] = 0
        whole[places] = names
        places, names = places[places + size < len(words)], names[places + size < len(words)]
        second = whole[places + size]
        pairs = names[second > 0] * (int(names.max(initial=0)) + len(words) + 1) + second[second > 0]
        places, names, distance = _next_occurrences(pairs, places[second > 0])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[tuple]:
    """``(n_words, runs, strongest, collapsed)`` of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, int(sizes.sum()))
    runs = periodic_runs(words, np.repeat(np.arange(len(texts)), sizes), min_words, min_repeats)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(cover) == 0
    starts = np.concatenate(([0], np.cumsum(sizes)))
    edges = np.searchsorted(runs[:, 0], starts)
    for text, start, a, b in zip(texts, starts.tolist(), edges, edges[1:]):
        own = [tuple(r) for r in (runs[a:b] - (start, 0, 0)).tolist()]
        strongest = max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if own else None
        rest = compress(text, kept[start:].tolist()) if own else text
        yield len(text), own, strongest, b" ".join(rest).decode()


def find_word_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4, carry: Sequence[str] | None = ("doc_id",)) -> DataFrame:
    """Repetitive stretches of every row's ``text``: struct ``doc`` with the columns ``carry``, and four more.

    ``n_words``: words of the text, split at ASCII white space.  ``runs``: every stretch of at
    least ``min_words`` words that repeats its first ``period`` words at least ``min_repeats`` times
    (three or more) and cannot be made longer, as (start, length, period) by start and period, counted in words;
    the period is the smallest one.  ``strongest``: the run with the most repeats (ties: the first,
    then the shorter period), null without runs.  ``collapsed``: the text's words joined by blanks, each run
    cut down to its first ``period`` words.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.  Texts are searched
    whole; a very long one needs about 100 bytes a word.  Repeated rows are each answered.
    """
    if min_repeats < 3:
        raise ValueError("fewer than three repeats cannot be told from words that merely occur twice")
    run = "struct<start:bigint,length:bigint,period:bigint>"

    def compute() -> Callable[[list], Sequence[Sequence]]:
        def search(texts: list) -> Sequence[Sequence]:
            out, group, size = [], [], 0
            for text in texts:
                group.append((text or "").encode().split())
                size += len(group[-1])
                if size >= _GROUP_WORDS:
                    out += _search(group, min_words, min_repeats)
                    group, size = [], 0
            out += _search(group, min_words, min_repeats)
            return list(zip(*out)) or [[]] * 4

        return search

    return map_texts(docs, compute, f"n_words bigint, runs array<{run}>, strongest {run}, collapsed string", carry)
