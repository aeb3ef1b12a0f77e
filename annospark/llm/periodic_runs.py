"""Stretches of words that repeat themselves, such as looping text of a broken generator or scraper.

A run has a period: every word in it equals the word that many places before.
Two equal stretches of a text that start one period apart, and can't be
extended together to either side, are a maximal pair; a pair that is long for
its distance is a run, with nothing left to extend.

The suffixes of all texts of a batch are sorted together.  The intervals of
suffixes with a common beginning form a tree, which is walked bottom-up.  Each
interval lists its suffixes by the word to their left, and when two intervals
join, only suffixes with different left words, and near enough, are paired.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from annospark.llm.common import id_and_text

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

# An interval of sorted suffixes: first and last place in the order, and its suffixes by the word to their left.
Interval = tuple[int, int, dict[int, list[int]]]


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of ``codes`` in order, the place of each in it, and the words that neighbours there have in common.

    Places are refined by doubling the words compared; suffixes that differ from all others drop out.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    first = np.flatnonzero(np.diff(codes[order], prepend=-1))
    place = np.empty(size + 1, np.int64)
    place[order] = np.repeat(first, np.diff(first, append=size))
    place[size] = -1
    levels, words, tied = [place[:size].astype(np.int32)], 1, order[np.repeat(np.diff(first, append=size), np.diff(first, append=size)) > 1]
    while len(tied):
        here, after = place[tied], place[np.minimum(tied + words, size)]
        by = np.lexsort((after, here))
        tied, here, after = tied[by], here[by], after[by]
        at = np.arange(len(tied))
        group = np.diff(here, prepend=-1) != 0
        part = group | (np.diff(after, prepend=-2) != 0)
        starts = np.maximum.accumulate(np.where(part, at, 0))
        place[tied] = here + starts - np.maximum.accumulate(np.where(group, at, 0))
        alone = part & np.append(part[1:], True)
        tied = tied[~alone]
        levels.append(place[:size].astype(np.int32))
        words *= 2
    order[place[:size]] = np.arange(size)
    common = np.zeros(size, np.int64)  # with the next suffix in the order
    near = np.arange(size - 1)
    for k in reversed(range(len(levels))):
        a, b = order[near] + common[near], order[near + 1] + common[near]
        level = np.append(levels[k], [-1, -2])
        common[near] += (level[np.minimum(a, size)] == level[np.minimum(b, size + 1)]) * (1 << k)
    return order, place[:size], common


class _PairFinder:
    """Runs from the maximal pairs of one batch of texts."""

    def __init__(self, codes: list[int], place: list[int], times: int, least: int):
        self.codes, self.place, self.times, self.least = codes, place, times, least
        self.runs: dict[tuple[int, int], int] = {}  # smallest period by start and length

    def _pair(self, a: int, b: int, common: int) -> None:
        period = abs(a - b)
        length = common + period
        if length >= self.least and period * self.times <= length:
            key = min(a, b), length
            self.runs[key] = min(period, self.runs.get(key, period))

    def _join(self, common: int, one: Interval, two: Interval) -> Interval:
        """Pair the suffixes of two intervals that have ``common`` words in common; the smaller one goes into the other."""
        small, big = sorted((one, two), key=lambda i: i[1] - i[0])
        reach = common // (self.times - 1)
        for left, suffixes in small[2].items():
            for x in suffixes if reach else ():
                if len(big[2]) <= 2 * reach:
                    for other, listed in big[2].items():
                        if other != left:
                            k = bisect_left(listed, x - reach)
                            while k < len(listed) and listed[k] <= x + reach:
                                self._pair(x, listed[k], common)
                                k += 1
                else:  # fewer neighbours than left words
                    for y in range(max(1, x - reach), min(len(self.place), x + reach + 1)):
                        if big[0] <= self.place[y] <= big[1] and self.codes[y - 1] != left:
                            self._pair(x, y, common)
        for left, suffixes in small[2].items():
            listed = big[2].setdefault(left, [])
            if not listed or suffixes[0] > listed[-1]:
                listed += suffixes
            elif 8 * len(suffixes) > len(listed):
                listed += suffixes
                listed.sort()
            else:
                for x in suffixes:
                    insort(listed, x)
        return min(one[0], two[0]), max(one[1], two[1]), big[2]

    def walk(self, first: int, order: list[int], common: list[int]) -> None:
        """Go bottom-up through the intervals of the suffixes ``order``, which start at place ``first``."""
        open_: list[tuple[int, Interval]] = []
        for k, (x, shared) in enumerate(zip(order, [*common, 0]), first):
            done: Interval = k, k, {self.codes[x - 1]: [x]}
            while open_ and open_[-1][0] > shared:
                length, interval = open_.pop()
                done = self._join(length, interval, done)
            if open_ and open_[-1][0] == shared:
                open_[-1] = shared, self._join(shared, open_[-1][1], done)
            elif shared:
                open_.append((shared, done))


def find_word_runs(texts: list[list[bytes]], times: int = 4, least: int = 6) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs as (start, length, smallest period), in order.

    A run has at least ``least`` words and ``times`` periods, and no neighbouring word extends it.
    """
    numbers: dict[bytes, int] = {}
    ends = list(accumulate((len(t) + 1 for t in texts), initial=1))
    codes = np.empty(ends[-1], np.int64)
    for start, words in zip(ends, texts):
        codes[start:start + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
    # A mark of its own stands before and behind each text, so nothing reaches across.
    codes[np.array(ends) - 1] = len(numbers) + np.arange(len(ends))
    order, place, common = sorted_suffixes(codes)

    # A pair that is long enough for its distance has at least this many words in common.
    shortest = max(least - least // times, times - 1)
    inside = common >= shortest
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    stops = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    if not len(starts):
        return [[] for _ in texts]
    sizes = stops - starts + 1
    group = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[group]
    by = np.lexsort((order[at], group))
    gap = np.diff(order[at][by], prepend=0)
    first = np.cumsum(sizes) - sizes
    gap[first] = len(codes)
    close = np.minimum.reduceat(gap, first) * (times - 1) <= np.maximum.reduceat(np.where(at < stops[group], common[at], 0), first)
    finder = _PairFinder(codes.tolist(), place.tolist(), times, least) if close.any() else None
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if finder:
        for a, b in zip(starts[close].tolist(), stops[close].tolist()):
            finder.walk(a, order[a:b + 1].tolist(), common[a:b].tolist())
        for start, period, length in sorted((a, p, n) for (a, n), p in finder.runs.items()):
            text = bisect_left(ends, start + 1) - 1
            found[text].append((start - ends[text], length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that stand in a run behind its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k] if runs else words


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6, window: int = 400_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, its ``runs``, and the text ``collapsed``.

    Words are separated by ASCII white space and compared exactly.  A run is a
    stretch of consecutive words with a smallest period, at least ``least``
    words and ``times`` periods long, that no neighbouring word extends; runs
    are in order of start, then period.  The collapsed text keeps one period of
    each run, its words joined by one space.  A null or empty text has no word
    and no run.  Repeated rows stay, and so does a null id.

    Texts are handled about ``window`` words at a time; nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[list[bytes]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                ids.append(doc_id)
                texts.append(text.as_py().split())
                held += len(texts[-1]) + 1
                if held >= window:
                    yield rows(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield rows(ids, texts)

    def rows(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        found = find_word_runs(texts, times, least)
        short = [b" ".join(collapsed(w, r)) for w, r in zip(texts, found)]
        named = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(w) for w in texts], pa.int64()), pa.array(named, _RUN_TYPE),
             pa.array(short, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, RUNS)
