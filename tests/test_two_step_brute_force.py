"""The two-step detector against a direct, unoptimised transcription of its formulas,
on a made-up daily series with one-off spikes, alarm feedback included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kpiwatch.functions.spot import SpotState
from kpiwatch.operators import detect

S, H, P, ALPHA, LEVEL, Q = 10, 2, 3, 0.2, 0.98, 0.003


def _series(period: int, days: int, seed: int):
    rng = np.random.default_rng(seed)
    n = period * days
    t = np.arange(n)
    x = 10 + 3 * np.sin(2 * np.pi * t / period) + rng.normal(0, 0.3, n)
    x[(t % period) == period // 3] += 6                    # a spike at the same time every day
    for k in rng.choice(np.arange(n // 2, n), 6, replace=False):
        x[k] += rng.uniform(8, 15)                         # one-off spikes in the test half
    return x


def brute_force(x: np.ndarray, period: int, train_len: int):
    n = len(x)
    w = [ALPHA * (1 - ALPHA) ** (k - 1) for k in range(1, S)] + [(1 - ALPHA) ** (S - 1)]
    e = [None] * n
    for i in range(S, n):
        e[i] = x[i] - sum(w[k - 1] * x[i - k] for k in range(1, S + 1))

    def sd(vals):
        v = [a for a in vals if a is not None]
        if not v:
            return None
        m = sum(v) / len(v)
        return math.sqrt(sum((a - m) ** 2 for a in v) / len(v))

    f = [math.nan] * n
    for i in range(2 * S, n):
        a, b = sd(e[i - S:i + 1]), sd(e[i - S:i])
        if a is not None and b is not None:
            f[i] = max(a - b, 0.0)

    def m_at(j):
        if j < 2 * S + H or j + H > n - 1:
            return math.nan
        first, best = f[j - H], f[j - H]
        for v in f[j - H + 1:j + H + 1]:
            if v > best:
                best = v
        return best if first == first else math.nan

    def s_at(i):
        if i < 2 * S + H + period * (P - 1):
            return None
        lags = [m_at(i - k * period) for k in range(1, P)]
        lags = [v for v in lags if v == v]
        if not lags or f[i] != f[i]:
            return None
        return max(f[i] - max(lags), 0.0)

    cal = [s_at(i) for i in range(train_len)]
    cal = sorted(v for v in cal if v is not None)
    t = cal[int(math.floor(len(cal) * LEVEL))]
    y = np.array([v - t for v in cal if v > t])
    state = SpotState.from_model(t, len(cal), len(y), float(y.mean()) if len(y) else None,
                                 float(((y - y.mean()) ** 2).sum()) if len(y) else None, Q)
    alarms, scores = [], []
    for i in range(train_len, n):
        sc = s_at(i)
        a = state.step(math.nan if sc is None else sc)
        alarms.append(a)
        scores.append(sc)
        if a:
            f[i] = math.nan  # feedback: an alarm leaves later baselines
    return scores, alarms


@pytest.mark.parametrize("seed", [1, 2])
def test_two_step_matches_brute_force(spark, seed):
    period, days = 48, 12
    x = _series(period, days, seed)
    n = len(x)
    train_len = n // 2
    rows = [(int(i * 1800), float(v), 0, "k", 0, 0 if i < train_len else 1) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "timestamp long, value double, label int, kpi_id string, missing int, is_test int")
    got = detect.detect_two_step(df, s=S, p=P, h=H, q=Q).orderBy("pos").collect()
    scores, alarms = brute_force(x, period, train_len)
    assert [r.alarm for r in got] == alarms
    assert sum(alarms) > 0
    for r, sc in zip(got, scores):
        assert (r.score is None and sc is None) or r.score == pytest.approx(sc, rel=1e-9, abs=1e-12)
