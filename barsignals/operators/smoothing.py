"""Exponentially smoothed gains and losses of many price series at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Smoother:
    """Follows series that arrive one after the other, each in time order.

    With ``a = 1/period`` an average becomes ``(1 - a) * previous + a * change``
    at each step, starting from 0 (or from a given state) at a series' first
    value.  All series of a batch step together, and the last one is carried
    over to the next batch.
    """

    def __init__(self, periods: Sequence[int]):
        self.weight = 1.0 / np.asarray(periods, dtype=float)
        self.keep = 1.0 - self.weight
        self.name, self.value, self.state = None, 0.0, np.zeros((2, len(periods)))

    def step(self, names: np.ndarray, values: np.ndarray,
             known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row: the change, its gain and loss (rows x 2), and the averages (rows x 2 x periods).

        ``known`` may hold the averages of a series' first row, NaN elsewhere.
        """
        n = len(values)
        first = np.append(names[0] != self.name, names[1:] != names[:-1])
        delta = np.where(first, np.nan, values - np.append(self.value, values[:-1]))
        change = np.stack([np.where(delta > 0, delta, 0.0), np.where(delta < 0, -delta, 0.0)], axis=1)
        moved = self.weight * change[:, :, None]
        averages = np.zeros((n, 2, len(self.weight)))
        if known is not None:
            given = ~np.isnan(known[:, 0])
            averages[given] = known[given][:, :, None]
        if not first[0]:
            averages[0] = self.keep * self.state + moved[0]
            first[0] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(np.append(starts, n))
        longest = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest], lengths[longest]
        for k in range(1, lengths[0]):
            at = starts[:np.searchsorted(-lengths, -k)] + k
            averages[at] = self.keep * averages[at - 1] + moved[at]
        self.name, self.value, self.state = names[-1], values[-1], averages[-1]
        return delta, change, averages
