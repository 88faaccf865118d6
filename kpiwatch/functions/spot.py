"""Streaming peaks-over-threshold (SPOT) state and generalised Pareto fits.

This is the one piece of per-row sequential logic in the library. Spark partitions the
work by series and sorts each partition; the functions here only walk one series'
rows in order with O(1) state (moments) or O(peaks) state (maximum likelihood).

Model: ``t`` is a fixed initial threshold, ``n`` the number of scores seen, ``Y`` the
excesses over ``t`` (the peaks). With gamma, sigma fitted to Y and risk ``q``::

    r = q n / Nt
    z = t + (sigma / gamma) (r^-gamma - 1)      or  t - sigma ln r  when gamma = 0

For each new score x: x > z alarms and changes nothing; otherwise x > t adds a peak,
refits and recomputes z; otherwise only n grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

LEVEL = 0.98
RISK = 0.003


def mom_fit(count: int, mean: float | None, m2: float | None) -> tuple[float | None, float | None]:
    """Method-of-moments GPD fit from the count, mean and sum of squared deviations."""
    if count is None or count < 2 or mean is None or m2 is None:
        return None, None
    var = m2 / (count - 1)
    if not var > 0:
        return None, None
    ratio = mean * mean / var
    return 0.5 * (1.0 - ratio), 0.5 * mean * (1.0 + ratio)


def tail_quantile(t: float, n: int, nt: int, gamma: float | None, sigma: float | None,
                  q: float = RISK) -> float | None:
    if gamma is None or sigma is None or nt is None or nt <= 0:
        return None
    r = q * n / nt
    if gamma != 0:
        return t + (sigma / gamma) * (r ** (-gamma) - 1.0)
    return t - sigma * math.log(r)


def gpd_loglik(y: np.ndarray, gamma: float, sigma: float) -> float:
    """Log-likelihood of excesses y under GPD(gamma, sigma)."""
    n = y.size
    if sigma <= 0:
        return -math.inf
    if gamma == 0:
        return -n * math.log(sigma) - float(np.sum(y)) / sigma
    z = 1.0 + gamma * y / sigma
    if np.any(z <= 0):
        return -math.inf
    return -n * math.log(sigma) - (1.0 + 1.0 / gamma) * float(np.sum(np.log(z)))


def _profile(y: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Profile log-likelihood in theta = gamma / sigma (gamma(theta) = mean ln(1 + theta y))."""
    with np.errstate(invalid="ignore", divide="ignore"):
        g = np.log1p(np.outer(theta, y)).mean(axis=1)
        ll = -y.size * (np.log(g / theta) + g + 1.0)
    ll[~np.isfinite(ll)] = -np.inf
    return ll


def _golden_max(f, a: float, b: float, iters: int = 200) -> float:
    invphi = (math.sqrt(5.0) - 1.0) / 2.0
    c, d = b - invphi * (b - a), a + invphi * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iters):
        if abs(b - a) <= 1e-15 * max(1.0, abs(a) + abs(b)):
            break
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - invphi * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + invphi * (b - a)
            fd = f(d)
    return (a + b) / 2.0


def _theta_grid(y: np.ndarray, n_grid: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-spaced trial values of theta = gamma / sigma over the whole feasible range:
    (-1/Ymax, 0) approached from both ends, and (0, inf) from 1e-12/mean to 1e12/Ymin."""
    ymax, ymin, mean = float(y.max()), float(y[y > 0].min()) if np.any(y > 0) else float(y.max()), float(y.mean())
    e = np.logspace(-12, -1e-9, n_grid)
    neg = -np.concatenate([(1.0 - e) / ymax, e / ymax])
    pos = np.logspace(np.log10(1e-12 / mean), np.log10(1e12 / ymin), 2 * n_grid)
    return np.sort(neg), pos


def mle_fit(peaks, n_grid: int = 400) -> tuple[float | None, float | None, float | None]:
    """Maximum-likelihood GPD fit (gamma, sigma, loglik), compared with the exponential case.

    The likelihood is profiled in theta = gamma / sigma (gamma(theta) = mean ln(1 + theta
    y), sigma = gamma / theta), so the fit is a one-dimensional search: log-spaced grids
    cover every feasible theta on both sides of 0, and a golden-section search refines
    the best cell on each side. The exponential case (gamma = 0, sigma = mean) wins when
    no theta beats it. None when fewer than two peaks or all peaks are equal.
    """
    y = np.asarray(peaks, dtype=float)
    y = y[np.isfinite(y)]
    if y.size < 2 or np.all(y == y[0]):
        return None, None, None
    mean = float(y.mean())
    best_g, best_s = 0.0, mean
    best_ll = gpd_loglik(y, 0.0, mean)
    prof = lambda th: float(_profile(y, np.array([th]))[0])
    for grid in _theta_grid(y, n_grid):
        vals = _profile(y, grid)
        k = int(np.argmax(vals))
        if not np.isfinite(vals[k]):
            continue
        lo, hi = grid[max(k - 1, 0)], grid[min(k + 1, grid.size - 1)]
        th = _golden_max(prof, lo, hi)
        ll, th = max([(prof(th), th), (float(vals[k]), float(grid[k]))])
        g = float(np.log1p(th * y).mean())
        if g == 0 or not np.isfinite(g) or not np.isfinite(ll):
            continue
        s_ = g / th
        # the profile value is the log-likelihood at (g, s_); it stays accurate next to
        # theta = -1/Ymax, where 1 + theta y is tiny for the largest peak
        if ll > best_ll:
            best_g, best_s, best_ll = g, s_, ll
    return best_g, best_s, best_ll


@dataclass
class SpotState:
    """Threshold state of one series; ``peaks`` is kept only for maximum likelihood."""

    t: float
    n: int
    nt: int
    mean: float | None
    m2: float | None
    z: float | None
    q: float = RISK
    estimator: str = "mom"
    peaks: list = field(default_factory=list)

    @classmethod
    def from_model(cls, t, n, nt, mean, m2, q=RISK, estimator="mom", peaks=None):
        nt = int(nt or 0)
        mean = None if mean is None or (isinstance(mean, float) and math.isnan(mean)) else float(mean)
        m2 = None if m2 is None or (isinstance(m2, float) and math.isnan(m2)) else float(m2)
        st = cls(float(t), int(n), nt, mean, m2, None, q, estimator, list(peaks or []))
        st.refit()
        return st

    def refit(self) -> None:
        if self.estimator == "mle":
            g, s, _ = mle_fit(self.peaks)
        else:
            g, s = mom_fit(self.nt, self.mean, self.m2)
        self.z = tail_quantile(self.t, self.n, self.nt, g, s, self.q)

    def step(self, x: float) -> int:
        """Consume one score; returns 1 on alarm. NaN never alarms and only counts."""
        z = self.z
        if z is not None and x > z:
            return 1
        if x > self.t:
            y = x - self.t
            self.nt += 1
            self.n += 1
            if self.mean is None:
                self.mean, self.m2 = y, 0.0
            else:
                d = y - self.mean
                self.mean += d / self.nt
                self.m2 += d * (y - self.mean)
            if self.estimator == "mle":
                self.peaks.append(y)
            self.refit()
        else:
            self.n += 1
        return 0

    def walk(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Alarms and thresholds (NaN for none) after each of many scores, as ``step`` gives them.
        Scores above neither t nor z only count, so all up to the next higher one are taken at once."""
        alarms, thresholds, at = np.zeros(len(scores), dtype=np.int32), np.full(len(scores), np.nan), 0
        while at < len(scores):
            low = self.t if self.z is None else min(self.t, self.z)
            above = np.flatnonzero(scores[at:] > low)
            end = at + int(above[0]) if above.size else len(scores)
            if self.z is not None:
                thresholds[at:end] = self.z
            self.n += end - at
            if end < len(scores):
                alarms[end] = self.step(float(scores[end]))
                thresholds[end] = math.nan if self.z is None else self.z
            at = end + 1
        return alarms, thresholds

    @property
    def status(self) -> str:
        return "ok" if self.z is not None else "too_few_peaks"


def first_element_max(values) -> float:
    """max() that starts from the first element: NaN there gives NaN, NaN later is skipped."""
    it = iter(values)
    best = next(it)
    for v in it:
        if v > best:
            best = v
    return best
