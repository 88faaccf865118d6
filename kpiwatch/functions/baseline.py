"""Fluctuations of a series and their daily baseline, computed for many rows at once.

The formulas are those of ``kpiwatch.operators.features``. Spark partitions the rows by series and
sorts them; the functions here take one stretch of a series after another and keep only
what the next one looks back on. Missing values are NaN.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def floats(column: pa.Array) -> np.ndarray:
    """A writable copy as doubles, NaN for NULL."""
    return np.array(column.to_numpy(zero_copy_only=False), dtype=float)


def stretches(keys: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and end of each run of equal keys."""
    codes = keys.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
    return zip(cuts[:-1], cuts[1:])


def fluctuations(values: np.ndarray, s: int, weights: list[float]) -> np.ndarray:
    """F of all but the first ``2 s`` values, which the others look back on."""
    residuals, rows = len(values) - s, len(values) - 2 * s
    prediction = values[:residuals] * weights[-1]
    for k in range(s - 1, 0, -1):
        prediction = prediction + values[s - k:s - k + residuals] * weights[k - 1]
    residual = values[s:] - prediction
    count, mean, squares = np.zeros(rows), np.zeros(rows), np.zeros(rows)
    with np.errstate(invalid="ignore", divide="ignore"):
        # The deviation with the newest residual continues the one without it.
        for k in range(s + 1):
            before = np.sqrt(squares / count)
            newest = residual[k:k + rows]
            known = ~np.isnan(newest)
            count += known
            delta = np.where(known, newest - mean, 0.0)
            step = delta / np.maximum(count, 1)
            mean += step
            squares += delta * (delta - step)
        return np.maximum(np.sqrt(squares / count) - before, 0.0)


class DailyBaseline:
    """Drift maxima M of the last ``p - 1`` periods of a series, from row ``pos`` on.

    A score needs no M of the last ``period - h`` rows. So that many rows are scored at once, and
    alarms among them can still be erased from F before it is added."""

    def __init__(self, s: int, h: int, p: int, period: int, pos: int) -> None:
        self.h, self.p, self.period, self.pos = h, p, period, pos
        self.first_scored = 2 * s + h + period * (p - 1)
        self.size = period - h
        self.recent = np.full(2 * h, np.nan)
        self.maxima = np.full((p - 1) * period, np.nan)

    def scores(self, f: np.ndarray) -> np.ndarray:
        """S of the next rows, ``size`` at most."""
        ends = [len(self.maxima) - k * self.period for k in range(1, self.p)]
        score = np.maximum(f - np.fmax.reduce([self.maxima[at:at + len(f)] for at in ends]), 0.0)
        score[:max(self.first_scored - self.pos, 0)] = np.nan
        return score

    def add(self, f: np.ndarray) -> None:
        """Takes the next rows in. A maximum starts from its first element, and is missing with it."""
        known = np.concatenate([self.recent, f])
        largest = known[:len(f)]
        for k in range(1, 2 * self.h + 1):
            later = known[k:k + len(f)]
            largest = np.where(later > largest, later, largest)
        kept = self.maxima[:len(self.maxima) - self.h]
        self.maxima = np.concatenate([kept, largest, np.full(self.h, np.nan)])[-len(self.maxima):]
        self.recent = known[len(f):]
        self.pos += len(f)
