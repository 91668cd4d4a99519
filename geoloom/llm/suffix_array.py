"""Suffix arrays by induced sorting, and the common prefixes of neighbours.

The suffixes of a text are of two types: a suffix is small if it sorts before
the one that starts right behind it, else large.  Small suffixes behind a
large one are the leftmost small ones.  Only the pieces of text between them
are sorted recursively; the order of all other suffixes follows from theirs in
two scans.  A scan here takes as many buckets (suffixes with the same first
symbol) at a time as are complete, so that its steps are array operations.
"""

from __future__ import annotations

import numpy as np


def _ramp(lengths: np.ndarray) -> np.ndarray:
    """``0 .. n - 1`` for each ``n`` of ``lengths``, end to end."""
    starts = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(starts, lengths)


def _induced(symbols: np.ndarray, n_symbols: int, ends: np.ndarray, before: np.ndarray,
             seeds: np.ndarray, from_end: bool) -> np.ndarray:
    """Positions of one type in order, induced from ``seeds``, the positions
    of the other type in order.

    ``ends`` marks the wanted positions that end a run of equal symbols and
    ``before`` counts the equal symbols in front of a position.  The rest of a
    run follows from its end, so only ends are put into slots.
    """
    need = np.bincount(symbols[ends], minlength=n_symbols)
    first_slot = np.cumsum(need) - need
    slots = np.empty(need.sum(), np.int64)
    filled = np.zeros(n_symbols, np.int64)
    seed_symbols = symbols[seeds]
    first_seed = np.searchsorted(seed_symbols, np.arange(n_symbols + 1))

    def put(sources: np.ndarray) -> None:
        at = sources[sources > 0] - 1
        at = at[ends[at]]
        if not len(at):
            return
        s = symbols[at]
        order = np.argsort(s, kind="stable")
        at, s = at[order], s[order]
        new = np.append(0, np.flatnonzero(s[1:] != s[:-1]) + 1)
        counts, found = np.diff(new, append=len(s)), s[new]
        slots[np.arange(len(at)) + np.repeat(first_slot[found] + filled[found] - new, counts)] = at
        filled[found] += counts

    if from_end:
        put(np.array([len(symbols)]))
    out, low = [], 0
    while low < n_symbols:
        high, step = low, 64
        while high < n_symbols:
            open_ = filled[high:high + step] < need[high:high + step]
            if open_.any():
                high += int(open_.argmax())
                break
            high, step = min(high + step, n_symbols), step * 4
        found = slots[first_slot[low]:first_slot[high] if high < n_symbols else len(slots)]
        runs = before[found]
        longest = runs.max(initial=0)
        if high == low + 1 and longest < 50:
            found = np.concatenate([found, *(found[runs >= back] - back for back in range(1, longest + 1))])
        elif longest:
            back = _ramp(runs + 1)
            found = np.repeat(found, runs + 1) - back
            found = found[np.lexsort((back, symbols[found]))]
        out.append(found)
        sources = np.concatenate([found, seeds[first_seed[low]:first_seed[high]]])
        if high > low + 1:
            sources = sources[np.argsort(symbols[sources], kind="stable")]
        put(sources)
        low = high
    return np.concatenate(out)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of ``text`` in sorted order.

    ``text`` holds unsigned integers, which should be dense: memory grows with
    the largest of them.  A suffix that begins another sorts before it.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    run_end = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run_start = np.append(0, run_end[:-1] + 1)
    small_run = np.append(text[run_end[:-1]] < text[run_end[:-1] + 1], False)
    lengths = run_end - run_start + 1
    small, before = np.repeat(small_run, lengths), _ramp(lengths)
    is_end = np.zeros(n, bool)
    is_end[run_end] = True
    leftmost = run_start[small_run & np.append(False, ~small_run[:-1])]
    top = int(text.max())
    turned = (top - text).astype(text.dtype)

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        large = _induced(text, top + 1, is_end & ~small, before, seeds, True)
        return large, _induced(turned, top + 1, is_end & small, before, large[::-1], False)[::-1]

    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    large, smalls = induce(by_symbol)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        pieces = smalls[is_leftmost[smalls]]
        names = _names(text, leftmost, pieces)
        order = pieces
        if names.max() + 1 < len(names):
            order = leftmost[suffix_array(names)]
        large, smalls = induce(order)
    out = np.empty(n, np.int64)
    n_small = np.bincount(text[small], minlength=top + 2)
    n_large = np.bincount(text[~small], minlength=top + 2)
    out[np.arange(len(large)) + (np.cumsum(n_small) - n_small)[text[large]]] = large
    out[np.arange(len(smalls)) + np.cumsum(n_large)[text[smalls]]] = smalls
    return out


def _names(text: np.ndarray, leftmost: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For each of ``leftmost`` the rank of its piece of text, which reaches to
    the next one; ``pieces`` has them in sorted order.  Equal pieces share a
    rank."""
    size = np.zeros(len(text), np.int64)
    size[leftmost[:-1]] = np.diff(leftmost) + 1
    a, b = pieces[:-1], pieces[1:]
    alike = np.flatnonzero((size[a] == size[b]) & (size[a] > 0))
    new = np.ones(len(pieces), bool)
    if len(alike):
        n = size[a[alike]]
        inside = _ramp(n)
        equal = text[np.repeat(a[alike], n) + inside] == text[np.repeat(b[alike], n) + inside]
        new[alike + 1] = ~np.logical_and.reduceat(equal, np.cumsum(n) - n)
    rank = np.empty(len(text), np.uint32)
    rank[pieces] = np.cumsum(new) - 1
    return rank[leftmost]


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of the bytes ``text`` how many bytes its suffix shares
    with the one before it in the suffix array ``order``.

    Where the bytes in front of two neighbours are equal too, the value is one
    less than that of the position before.  All others are compared, eight
    bytes at a time.
    """
    n = len(text)
    other = np.empty(n, np.int64)
    other[order[1:]] = order[:-1]
    other[order[0]] = -1
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray((n + 1,), "<u8", padded.data, strides=(1,))
    at = np.arange(n)
    follows = (at > 0) & (other > 0)
    follows[follows] = text[at[follows] - 1] == text[other[follows] - 1]
    a = np.flatnonzero(~follows & (other >= 0))
    b = other[a]
    shared = np.zeros(n, np.int64)
    here, k = np.arange(len(a)), 0
    length = np.zeros(len(a), np.int64)
    while len(here):
        inside = np.maximum(a[here], b[here]) + k < n
        here = here[inside]
        x = words[a[here] + k] ^ words[b[here] + k]
        equal = sum(((x & np.uint64((1 << 8 * i) - 1)) == 0).astype(np.int64) for i in range(1, 8)) + (x == 0)
        length[here] += equal
        here, k = here[equal == 8], k + 8
    shared[a] = np.minimum(length, n - np.maximum(a, b))
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return np.where(follows, shared[last] - (at - last), shared)
