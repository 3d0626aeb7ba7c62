"""Find stretches of a text that repeat with a period, and keep their first turn.

A run is a stretch of words with a smallest period that no neighbouring word
extends.  Every run holds a Lyndon word as long as its period, under one order
of the words or its reverse.  The first phase of Baier's suffix sorter groups
positions by exactly these words.  So grouping a text under both orders gives
one candidate per position and order, and comparing what follows (and what
precedes) a candidate and its next turn extends it to the whole run.

Most words lie in no run.  Short word groups that occur once in a text cannot,
so only the stretches between them are searched.
"""

from __future__ import annotations

from itertools import count
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.llm.text import utf8

RUNS = "array<struct<start:long,length:long,period:long>>"
#: Words of the groups that must recur inside a run.
GROUP_WORDS = 4
_FACTORS = np.random.default_rng(3).integers(1, 2**62, GROUP_WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position, the end counting as the smallest letter.

    Positions are grouped by the word that starts there, at first its first
    letter.  From the highest group down, each member is appended to the word
    of the nearest position before it that is still open, which moves to a
    group just above its old one.  A group is final when it is reached.
    """
    n = len(letters)
    order = sorted(set(letters))
    number = {letter: g for g, letter in enumerate(order)}
    group = [number[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in order]
    for i, g in enumerate(group):
        members[g].append(i)
    size, lower, upper = [1] * len(order), list(range(-1, len(order) - 1)), list(range(1, len(order) + 1))
    before, after, length = list(range(-1, n - 1)), list(range(1, n + 1)), [0] * n
    g = len(order) - 1
    while g >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        for i in members[g]:
            if group[i] != g:
                continue
            length[i] = size[g]
            back = before[i]
            if back >= 0 and group[back] == g:
                continue
            times, ahead = 1, after[i]
            while ahead < n and group[ahead] == g:
                times, ahead = times + 1, after[ahead]
            if ahead < n:
                before[ahead] = back
            if back >= 0:
                after[back] = ahead
                grown.setdefault((group[back], -times), []).append(back)
        for (old, times), moved in sorted(grown.items()):
            new = len(size)
            size.append(size[old] - times * size[g])
            lower.append(old)
            upper.append(upper[old])
            lower[upper[old]] = new
            upper[old] = new
            members.append(moved)
            for i in moved:
                group[i] = new
        g = lower[g]
    return length


class _Extension:
    """How far two positions agree, from names for all blocks whose length is a power of two."""

    def __init__(self, letters: np.ndarray):
        self.n, self.names = len(letters), [letters]
        while 2 << (len(self.names) - 1) <= self.n:
            half, last = 1 << (len(self.names) - 1), self.names[-1].astype(np.int64)
            self.names.append(np.unique(last[:-half] * self.n + last[half:], return_inverse=True)[1])

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters from ``a`` and from the later ``b`` on."""
        done = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            fits = b + done < len(names)
            at = done[fits]
            done[fits] += (names[a[fits] + at] == names[b[fits] + at]) << level
        return done

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters before ``a`` and before the later ``b``."""
        done = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            fits = a - done >= 1 << level
            at = done[fits] + (1 << level)
            done[fits] += (names[a[fits] - at] == names[b[fits] - at]) << level
        return done


def runs_of(letters: np.ndarray, least_length: int = 2, turns: int = 2) -> np.ndarray:
    """Rows ``start, length, period`` of all runs with ``least_length`` letters and ``turns`` periods, at least."""
    ranks = np.unique(letters, return_inverse=True)[1]
    forth, back = (lyndon_lengths(order.tolist()) for order in (ranks, ranks.max(initial=0) - ranks))
    at, period = np.tile(np.arange(len(ranks)), 2), np.array(forth + back, np.int64)
    fits = at + period < len(ranks)
    at, period = at[fits], period[fits]
    same = ranks[at] == ranks[at + period]
    at, period = at[same], period[same]
    reach = _Extension(ranks)
    start = at - reach.behind(at, at + period)
    length = at + period + reach.ahead(at, at + period) - start
    long = (length >= least_length) & (length >= turns * period)
    return np.unique(np.stack([start, length, period], axis=1)[long], axis=0)


def _text_runs(letters: np.ndarray, least_length: int, turns: int) -> np.ndarray:
    """:func:`runs_of`, searched only where all groups of words recur."""
    starts = len(letters) - GROUP_WORDS + 1
    if starts <= least_length - GROUP_WORDS:
        return np.empty((0, 3), np.int64)
    groups = sum(letters[k:k + starts].astype(np.uint64) * _FACTORS[k] for k in range(GROUP_WORDS))
    ordered = np.sort(groups)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.empty((0, 3), np.int64)
    recurs = np.concatenate(([False], np.isin(groups, again), [False]))
    edges = np.flatnonzero(recurs[1:] != recurs[:-1])
    found = [np.empty((0, 3), np.int64)]
    for a, b in zip(edges[::2], edges[1::2]):
        if b - a > least_length - GROUP_WORDS:
            found.append(runs_of(letters[a:b + GROUP_WORDS - 1], least_length, turns) + [a, 0, 0])
    return np.concatenate(found)


def _collapse(least_length: int, turns: int):
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            runs, kept = [], []
            for text in part:
                words = utf8(text).split()
                first: dict[bytes, int] = {}
                letters = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
                found = _text_runs(letters, least_length, turns)
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.add.at(gone, found[:, 0] + found[:, 1], -1)
                if len(found):
                    words = [word for word, cover in zip(words, np.cumsum(gone).tolist()) if not cover]
                runs.append([dict(zip(("start", "length", "period"), row)) for row in found.tolist()])
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"runs": runs, "text": kept})
    return run


def collapse_runs(documents: DataFrame, least_length: int = 24, turns: int = 3) -> DataFrame:
    """The periodic stretches of every document, and its words without all but their first turn.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``runs`` (``start`` and
    ``length`` in words, and ``period``; sorted by start and period) and
    ``text``, the kept words joined by one space.  A run has at least
    ``least_length`` words (12 or more) and ``turns`` periods (3 or more).  A word goes if any
    run covers it after that run's first period.

    Missing, empty and blank texts have no words and no runs.  Each row is
    judged by itself, so repeated rows stay.  Other columns are ignored.
    """
    if least_length < 3 * GROUP_WORDS or turns < 3:
        raise ValueError(f"runs need {3 * GROUP_WORDS} words and 3 turns, at least")
    collapse = F.pandas_udf(_collapse(least_length, turns), f"runs {RUNS}, text string")
    return documents.select("doc_id", collapse("text").alias("found")).select("doc_id", "found.runs", "found.text")
