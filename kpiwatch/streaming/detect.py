"""One- and two-step detection on a raw KPI value stream.

Per series, a small state machine consumes rows in time order and keeps only bounded
history: the last ``s`` values and ``s + 1`` residuals, the last ``2h + 1`` fluctuations,
the drift maxima of the last ``(p - 1)`` periods, and, until the first test row, the
calibration scores. At the first test row the thresholds are fitted exactly as in batch
(the order statistic at level 0.98, moments of the peaks); later rows are scored and
walked through the adaptive thresholds. Two-step alarms erase their fluctuation from
later baselines, as in batch.

Rows with a NULL or NaN value still take a position, as in batch: their residual is
missing and the deviations skip it.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from kpiwatch.functions.spot import LEVEL, RISK, SpotState, first_element_max
from kpiwatch.operators import features as feat
from kpiwatch.streaming.stateful import await_watermark, release

OUT = T.StructType([
    T.StructField("kpi_id", T.StringType()),
    T.StructField("detector", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("alarm", T.IntegerType()),
    T.StructField("alarm_threshold", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("late", T.LongType()),
])

_D = T.DoubleType()
_L = T.LongType()
STATE = T.StructType([
    T.StructField("pos", _L), T.StructField("first_ts", _L), T.StructField("period", _L),
    T.StructField("last_ts", _L), T.StructField("calibrated", T.BooleanType()),
    T.StructField("xs", T.ArrayType(_D)), T.StructField("es", T.ArrayType(_D)),
    T.StructField("f_pos", T.ArrayType(_L)), T.StructField("f_val", T.ArrayType(_D)),
    T.StructField("m_pos", T.ArrayType(_L)), T.StructField("m_val", T.ArrayType(_D)),
    T.StructField("cal_one", T.ArrayType(_D)), T.StructField("cal_two", T.ArrayType(_D)),
    # threshold models: t, n, peaks, mean, m2, z for the one- and two-step scores
    T.StructField("one", T.ArrayType(_D)), T.StructField("two", T.ArrayType(_D)),
    # rows that wait for the watermark
    T.StructField("times", T.ArrayType(_L)), T.StructField("values", T.ArrayType(_D)),
    T.StructField("labels", T.ArrayType(_L)), T.StructField("tests", T.ArrayType(_L)),
])

NAN = math.nan


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _sd_pop(vals):
    v = [x for x in vals if x is not None]
    if not v:
        return None
    m = sum(v) / len(v)
    return math.sqrt(sum((x - m) ** 2 for x in v) / len(v))


def fit_model(scores: list[float], level: float, q: float) -> SpotState | None:
    """Exact calibration: t = sorted scores at floor(level n), peaks above t, moments."""
    if not scores:
        return None
    srt = sorted(scores)
    lvl = level - math.floor(level)
    t = srt[int(math.floor(len(srt) * lvl))]
    y = np.array([v - t for v in srt if v > t], dtype=float)
    mean = float(y.mean()) if y.size else None
    m2 = float(((y - y.mean()) ** 2).sum()) if y.size else None
    return SpotState.from_model(t, len(srt), int(y.size), mean, m2, q)


def _pack(sp: SpotState | None):
    return None if sp is None else [sp.t, float(sp.n), float(sp.nt), _none(sp.mean), _none(sp.m2), sp.z]


def _unpack(v, q):
    if v is None:
        return None
    t, n, nt, mean, m2, z = v
    return SpotState(float(t), int(n), int(nt), _none(mean), _none(m2), _none(z), q)


ROW = ["timestamp", "value", "label", "is_test"]


def _row_order(row: tuple) -> tuple:
    """By time, then by value with missing ones last."""
    value = _none(row[1])
    return row[0], value is None, value or 0.0


def _detector(s: int, h: int, p: int, alpha: float, level: float, q: float):
    weights = feat.recursive_ewma_weights(s, alpha)

    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        kpi_id = key[0]
        if state.exists:
            (pos, first_ts, period, last_ts, calibrated, xs, es, f_pos, f_val, m_pos, m_val,
             cal_one, cal_two, one, two, *waited) = state.get
            xs, es = [_none(v) for v in xs], [_none(v) for v in es]
            fbuf = {int(a): (NAN if b is None else b) for a, b in zip(f_pos, f_val)}
            mbuf = {int(a): (NAN if b is None else b) for a, b in zip(m_pos, m_val)}
            cal_one, cal_two = list(cal_one), list(cal_two)
            one, two = _unpack(one, q), _unpack(two, q)
        else:
            pos, first_ts, period, last_ts, calibrated = 0, None, None, None, False
            xs, es, fbuf, mbuf, cal_one, cal_two, one, two = [], [], {}, {}, [], [], None, None
            waited = [[]] * len(ROW)
        out = []
        ready, waiting, late = release(state, pdfs, list(zip(*waited)), last_ts, ROW, _row_order)
        for ts, x, lab, is_test in ready:
            x = _none(x)
            i = pos
            if i == 0:
                first_ts = ts
            elif i == 1 and period is None:
                gap = ts - first_ts
                period = 86400 // gap if gap > 0 else 0
            # EWMA residual from the s previous values
            e = None
            if i >= s and x is not None and all(v is not None for v in xs):
                pred = sum(w * v for w, v in zip(weights, reversed(xs)))
                e = x - pred
            es.append(e)
            es = es[-(s + 1):]
            # fluctuation
            fv = None
            if i >= 2 * s:
                a, b = _sd_pop(es), _sd_pop(es[:-1])
                if a is not None and b is not None:
                    fv = max(a - b, 0.0)
            fbuf[i] = NAN if fv is None else fv
            fbuf.pop(i - 2 * h - 1, None)
            if i >= 2 * s + 2 * h:
                mbuf[i - h] = first_element_max(fbuf.get(j, NAN) for j in range(i - 2 * h, i + 1))
            L = period or 0
            ok_period = L > h
            score2 = None
            if ok_period:
                mbuf.pop(i - h - (p - 1) * L - 1, None)
                if i >= 2 * s + h + L * (p - 1):
                    lags = [mbuf.get(i - k * L, NAN) for k in range(1, p)]
                    lags = [v for v in lags if v == v]
                    cur = fbuf[i]
                    if lags and cur == cur:
                        score2 = max(cur - max(lags), 0.0)
            else:
                mbuf.clear()
            xs.append(x)
            xs = xs[-s:]
            pos += 1
            last_ts = ts
            if not calibrated and int(is_test) == 0:
                if fv is not None:
                    cal_one.append(fv)
                if score2 is not None and ok_period:
                    cal_two.append(score2)
                continue
            if not calibrated:
                one, two = fit_model(cal_one, level, q), fit_model(cal_two, level, q)
                cal_one, cal_two, calibrated = [], [], True
            lab = None if lab is None or (isinstance(lab, float) and math.isnan(lab)) else int(lab)
            for name, sp, sc in (("one_step", one, fv), ("two_step", two, score2)):
                if name == "two_step" and not ok_period:
                    out.append((kpi_id, name, ts, x, lab, None, 0, None, "bad_period", "row", None))
                    continue
                if sp is None:
                    out.append((kpi_id, name, ts, x, lab, sc, 0, None, "too_short", "row", None))
                    continue
                alarm = sp.step(NAN if sc is None else sc)
                out.append((kpi_id, name, ts, x, lab, sc, alarm, sp.z, sp.status, "row", None))
                if name == "two_step" and alarm:
                    fbuf[i] = NAN
                    if i >= 2 * s + 2 * h:
                        mbuf[i - h] = first_element_max(fbuf.get(j, NAN) for j in range(i - 2 * h, i + 1))
        fp = sorted(fbuf)
        mp = sorted(mbuf)
        state.update((pos, first_ts, period, last_ts, calibrated, xs, es,
                      fp, [None if fbuf[k] != fbuf[k] else fbuf[k] for k in fp],
                      mp, [None if mbuf[k] != mbuf[k] else mbuf[k] for k in mp],
                      cal_one, cal_two, _pack(one), _pack(two),
                      *([_none(row[i]) for row in waiting] for i in range(len(ROW)))))
        await_watermark(state, waiting)
        if late:
            out.append((kpi_id, None, None, None, None, None, None, None, None, "late", late))
        if out:  # training rows alone give no output
            yield pd.DataFrame(out, columns=OUT.fieldNames())

    return step


def detect_updates(rows: DataFrame, s: int = feat.S_WINDOW, h: int = feat.HALF_DRIFT, p: int = feat.PERIODS,
                   alpha: float = feat.ALPHA, level: float = LEVEL, q: float = RISK) -> DataFrame:
    """Streamed KPI rows (kpi_id, timestamp, value, label, is_test) to per-test-row one-
    and two-step detections, keyed by series."""
    r = rows.select("kpi_id", "_event_time", F.col("timestamp").cast("long"), F.col("value").cast("double"),
                    F.col("label").cast("int"), F.col("is_test").cast("int"))
    return r.groupBy("kpi_id").applyInPandasWithState(
        _detector(s, h, p, alpha, level, q), OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
