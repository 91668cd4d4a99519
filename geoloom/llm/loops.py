"""Passages that repeat themselves over and over, found word by word.

Generated and scraped texts often get caught in a loop.  Such a loop is a
*run*: a stretch of words with a period ``q``, so that words ``q`` apart are
the same, which no neighbouring word continues.

The words are fed one after the other to a suffix automaton.  Its suffix links
form a tree in which the endings of the text so far are the path from one
state to the root.  A link-cut tree keeps these paths: every preferred path
holds the endings that last occurred at the same place.  Appending a word
recolours the path of the new endings, which shows where each of them occurred
before.  If an ending of ``n`` words occurred ``q <= n`` words earlier, the
text ends in a square, and ``n + q`` words have the period ``q``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("text", pa.string())])


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix link and the longest string's length of every state, and the
    state of each prefix.  The root is state 0."""
    step: list[dict[int, int]] = [{}]
    link, length, prefix = [-1], [0], []
    last = 0
    for word in words:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            to = step[at][word]
            if length[to] > length[at] + 1:
                copy = len(step)
                step.append(step[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and step[at].get(word) == to:
                    step[at][word] = copy
                    at = link[at]
                link[to] = to = copy
            link[new] = to
        prefix.append(new)
        last = new
    return link, length, prefix


class LastSeen:
    """A link-cut tree over suffix links that knows where each string of the
    text last ended.

    Every preferred path is a splay tree in order of depth.  All its strings
    last ended at the same word, whose number is the ``end`` of its root.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.up, self.length = [max(x, 0) for x in link], length
        self.left, self.right = [0] * len(link), [0] * len(link)
        self.end = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        if left[p] == x:
            left[p] = child = right[x]
            right[x] = p
        else:
            right[p] = child = left[x]
            left[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        root = x
        while left[p := up[x]] == x or right[p] == x:
            root, g = p, up[p]
            if left[g] == p or right[g] == p:
                root = g
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)
        self.end[x] = self.end[root]

    def append(self, state: int, at: int) -> list[tuple[int, int]]:
        """Let all endings of the prefix ``state`` end at word ``at``.

        Returns where they ended before: pairs of a word number and the length
        of the longest ending that last occurred there.
        """
        before, below, x = [], 0, state
        while x:
            self._splay(x)
            end, deeper = self.end[x], self.right[x]
            if deeper:
                self.end[deeper] = end
            if end >= 0:
                before.append((end, self.length[x]))
            self.right[x] = below
            below, x = x, self.up[x]
        self.end[below] = at
        return before


def runs(words: Sequence[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words``
    words and ``min_repeats`` (2 or more) periods, by start and period.

    At the last word of a run, the longest ending that occurred one period
    earlier reaches back to where the run begins.  An ending that repeats
    within a run never has a multiple of the period as its last distance, so
    each run is found once, with its smallest period.
    """
    link, length, prefix = suffix_automaton(words)
    seen, found, n = LastSeen(link, length), [], len(words)
    for i, state in enumerate(prefix):
        for end, longest in seen.append(state, i):
            period = i - end
            size = longest + period
            if size >= min_words and size >= min_repeats * period and (i + 1 == n or words[i + 1] != words[i + 1 - period]):
                found.append((i + 1 - size, size, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_parts(hashes: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Bounds of the parts of a text, given by its words' hashes, outside of
    which no run can lie.

    In a run every window of ``k`` words occurs again one period further on or
    back, so only long stretches of repeated windows need the automaton.
    """
    k = max(1, min_words - 2 * min_words // min_repeats)
    n = len(hashes) - k + 1
    if len(hashes) < min_words:
        return []
    windows = np.zeros(n, np.uint64)
    for j in range(k):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[j:n + j]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(n + 2, bool)
    twice[order[1:][same] + 1] = True
    twice[order[:-1][same] + 1] = True
    edges = np.flatnonzero(twice[1:] != twice[:-1]).reshape(-1, 2)
    return [(a, b + k - 1) for a, b in edges.tolist() if b - a > min_words - k]


def _without_loops(text: str | None, min_words: int, min_repeats: int) -> dict:
    # bytes.split() parts words at ASCII white space only.
    words = (text or "").encode().split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found, keep = [], None
    for first, last in repeating_parts(hashes, min_words, min_repeats):
        number: dict[bytes, int] = {}
        part = [number.setdefault(w, len(number)) for w in words[first:last]]
        found += [(first + start, length, period) for start, length, period in runs(part, min_words, min_repeats)]
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return {"runs": [{"start": s, "length": n, "period": q} for s, n, q in found], "text": b" ".join(words).decode()}


def without_loops(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """A struct of the ``runs`` of a text (``start``, ``length`` and ``period``
    in words, by start and period) and its ``text`` without their repeats: the
    words that are left, joined by single spaces.

    Words are parted by ASCII white space and compared exactly.  A run has
    ``min_words`` words and ``min_repeats`` periods (2 or more) at least, and
    only its first period stays.  A null, empty or blank text has no runs and
    gives an empty text.  Memory is bounded by the longest text.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats at least twice")

    def each(texts: pa.Array) -> pa.Array:
        return pa.array([_without_loops(t, min_words, min_repeats) for t in texts.to_pylist()], _FOUND)

    each.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(each, "runs array<struct<start: long, length: long, period: long>>, text string")(text)
