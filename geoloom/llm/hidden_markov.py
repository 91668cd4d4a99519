"""Hidden Markov models of symbol sequences.

A sequence moves through hidden states and each state emits a symbol.  Many
sequences are taken through the recursions at once, longest first, so that
each step is one array operation over those that still run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of the first state, of state changes and, per symbol, of
    its emission by each state."""

    start: np.ndarray
    change: np.ndarray
    emit: np.ndarray  # symbol x state

    @staticmethod
    def initial(frequency: np.ndarray, n_states: int, seed: int = 1) -> HiddenMarkovModel:
        """States that emit symbols about as often as they occur, each with
        preferences of its own, and seldom change."""
        bias = np.random.default_rng(seed).gamma(1.0, size=(len(frequency), n_states)) + 0.1
        emit = (frequency[:, None] + 1e-9) * bias
        stay = 0.9
        change = np.full((n_states, n_states), (1 - stay) / max(1, n_states - 1)) + (stay - (1 - stay) / max(1, n_states - 1)) * np.eye(n_states)
        return HiddenMarkovModel(np.full(n_states, 1 / n_states), change / change.sum(1, keepdims=True), emit / emit.sum(0))

    @staticmethod
    def from_counts(counts: np.ndarray, n_states: int) -> HiddenMarkovModel:
        """The model that fits expected ``counts`` best, as laid out by
        :meth:`expected`.  A little is added so that nothing is impossible."""
        k = n_states
        start, change, emit = counts[:k], counts[k:k + k * k].reshape(k, k), counts[k + k * k:].reshape(-1, k)
        smooth = lambda x, axis: (x + 0.01) / (x + 0.01).sum(axis, keepdims=True)
        return HiddenMarkovModel(smooth(start, 0), smooth(change, 1), smooth(emit, 0))

    def _forward(self, steps: _Steps) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol the probabilities of the states given all symbols
        so far, and that of the symbol given those before it."""
        states, scale = np.take(self.emit.T, steps.symbols, 1), np.empty(len(steps.symbols), self.emit.dtype)
        before = None
        for low, high in steps.bounds:
            now = states[:, low:high]
            now *= self.start[:, None] if before is None else self.change.T @ before[:, :high - low]
            now.sum(0, out=scale[low:high])
            now /= scale[low:high]
            before = now
        return states, scale

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The exact log probability of each of the sequences, which lie in
        ``symbols`` end to end."""
        steps = _Steps(symbols, lengths)
        _, scale = self._forward(steps)
        out = np.empty(len(lengths))
        out[steps.order] = np.bincount(steps.sequence(), np.log10(scale), len(lengths))
        return out

    def expected(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts of first states, state changes and emissions given
        the sequences, as one flat array.  Single precision is enough here."""
        single = HiddenMarkovModel(*(x.astype(np.float32) for x in (self.start, self.change, self.emit)))
        return single._expected(_Steps(symbols, lengths))

    def _expected(self, steps: _Steps) -> np.ndarray:
        states, scale = self._forward(steps)
        coming = np.take(self.emit.T, steps.symbols, 1)
        coming /= scale
        after = np.ones_like(coming)
        for (low, _), (next_low, next_high) in zip(steps.bounds[-2::-1], steps.bounds[:0:-1]):
            # Sequences that end here have no next symbol and keep their ones.
            coming[:, next_low:next_high] *= after[:, next_low:next_high]
            after[:, low:low + next_high - next_low] = self.change @ coming[:, next_low:next_high]
        n_first = steps.running[:1].sum()
        previous = np.arange(n_first, len(scale)) - np.repeat(steps.running[:-1], steps.running[1:])
        change = self.change * (np.take(states, previous, 1) @ coming[:, n_first:].T)
        states *= after
        emit = np.stack([np.bincount(steps.symbols, x, len(self.emit)) for x in states], 1)
        return np.concatenate([states[:, :n_first].sum(1), change.ravel(), emit.ravel()])


class _Steps:
    """Sequences laid out by step: all first symbols, then all second ones and
    so on, each time in the same ``order`` from the longest sequence down."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        sizes = lengths[self.order]
        self.running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes.max(initial=0)), "right")
        ends = np.cumsum(self.running)
        self.bounds = list(zip((ends - self.running).tolist(), ends.tolist()))
        step = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = (ends - self.running)[step] + np.repeat(np.arange(len(sizes)), sizes)
        self.symbols = np.empty_like(symbols)
        self.symbols[place] = symbols[np.repeat((np.cumsum(lengths) - lengths)[self.order], sizes) + step]

    def sequence(self) -> np.ndarray:
        """For each symbol the place of its sequence in ``order``."""
        return np.arange(len(self.symbols)) - np.repeat(np.cumsum(self.running) - self.running, self.running)
