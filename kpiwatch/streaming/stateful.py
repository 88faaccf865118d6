"""Keyed state over streams: carts per user, the adaptive threshold per series and
sustained error alerts per service.

Each is one ``applyInPandasWithState`` keyed by its entity, so Spark shuffles rows by
key and keeps the state in its fault-tolerant state store; the Python function sees only
the key's new rows of one micro-batch and its state. Rows that come too late for a key
are dropped and reported as ``late`` rows, which the sink writes apart from the result.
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

from kpiwatch.functions.columns import is_finite, labels_key
from kpiwatch.functions.spot import RISK, SpotState
from kpiwatch.operators import monitoring
from kpiwatch.operators.shop import CART_RESETS
from kpiwatch.streaming.runner import without_marker

US = 1_000_000

# ---- carts --------------------------------------------------------------------------------

CART_OUT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("items", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("late", T.LongType()),
])
CART_STATE = T.StructType([
    T.StructField("last_seq", T.LongType()),
    T.StructField("products", T.ArrayType(T.StringType())),
    T.StructField("quantities", T.ArrayType(T.LongType())),
])


CART_COLUMNS = pd.Index(CART_OUT.fieldNames())


def _cart_step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Most users have few events, so the time goes into pandas objects, not into rows: it makes one
    frame per user, of a single block of objects."""
    user = key[0]
    last_seq, products, quantities = state.get if state.exists else (None, [], [])
    cart = dict(zip(products, quantities))
    frames = list(pdfs)
    events = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    seq = events["seq"].to_numpy()
    late = 0 if last_seq is None else int((seq < last_seq).sum())
    order = seq.argsort(kind="stable")[late:]
    if order.size:
        last_seq = int(seq[order[-1]])
        added = events["added"].to_numpy()[order]
        resets = np.flatnonzero(added == 0)
        if resets.size:
            cart = {}
            order, added = order[resets[-1] + 1:], added[resets[-1] + 1:]
        for product, quantity in zip(events["product_id"].to_numpy()[order], added.tolist()):
            if quantity > 0:
                cart[product] = cart.get(product, 0) + quantity
    state.update((last_seq, list(cart.keys()), list(cart.values())))
    rows = [(user, product, quantity, len(cart), "item", None) for product, quantity in cart.items()]
    rows = rows or [(user, None, None, 0, "empty", None)]
    if late:
        rows.append((user, None, None, None, "late", late))
    yield pd.DataFrame(np.array(rows, dtype=object), columns=CART_COLUMNS)


def cart_updates(events: DataFrame) -> DataFrame:
    """Per user touched in a micro-batch, a snapshot of the whole current cart (one
    ``item`` row per product, or one ``empty`` row), plus a ``late`` row counting events
    dropped because their seq is below the largest seq already applied."""
    valid = (F.col("action") == "add_item") & F.col("product_id").isNotNull() & F.col("quantity").between(1, 10)
    # pieces added to the cart; 0 empties it, and -1 leaves it as it is
    added = F.when(valid, F.col("quantity")).when(F.col("action").isin(CART_RESETS), 0).otherwise(-1)
    ev = without_marker(events).select("user_id", "seq", "product_id", added.cast("int").alias("added"))
    return ev.groupBy("user_id").applyInPandasWithState(
        _cart_step, CART_OUT, CART_STATE, "append", GroupStateTimeout.NoTimeout)


# ---- event-time order -------------------------------------------------------------------------


def release(state, frames: Iterator[pd.DataFrame], pending: list[tuple], last_ts: int | None,
            columns: list[str], order) -> tuple[list[tuple], list[tuple], int]:
    """Rows of a key that the watermark has passed, in ``order``; those that still wait; and how
    many came too late. A row is late if it isn't after the last time released before.

    ``columns`` start with the time in seconds. As rows wait for the watermark, the result does
    not depend on how a stream is cut into micro-batches."""
    new = [row for frame in frames for row in zip(*(frame[c].tolist() for c in columns))]
    fresh = [row for row in new if last_ts is None or row[0] > last_ts]
    rows = sorted(pending + fresh, key=order)
    passed = state.getCurrentWatermarkMs()
    ready = sum(row[0] * 1000 <= passed for row in rows)
    return rows[:ready], rows[ready:], len(new) - len(fresh)


def await_watermark(state, waiting: list[tuple]) -> None:
    """Wakes a key that gets no more rows once the watermark passes the first that waits."""
    if waiting:
        state.setTimeoutTimestamp(waiting[0][0] * 1000)


# ---- adaptive threshold ---------------------------------------------------------------------

THRESHOLD_OUT = T.StructType([
    T.StructField("kpi_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("alarm", T.IntegerType()),
    T.StructField("alarm_threshold", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("peaks", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("late", T.LongType()),
])
THRESHOLD_STATE = T.StructType([
    T.StructField("t", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("nt", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("m2", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("last_ts", T.LongType()),
    T.StructField("times", T.ArrayType(T.LongType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
])


def _opt(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def _threshold_step(q: float):
    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        kpi_id = key[0]
        frames = list(pdfs)
        if state.exists:
            # z is kept as it was: it only moves when a peak is added, not with n
            t, n, nt, mean, m2, z, last_ts, times, scores = state.get
            spot = SpotState(float(t), int(n), int(nt), _opt(mean), _opt(m2), _opt(z), q)
        else:
            first = frames[0].iloc[0]
            last_ts, times, scores = None, [], []
            spot = SpotState.from_model(float(first["t"]), int(first["n0"]), int(first["nt0"]),
                                        _opt(first["mean0"]), _opt(first["m20"]), q)
        ready, waiting, late = release(state, iter(frames), list(zip(times, scores)), last_ts, ["timestamp", "score"], lambda row: row)
        rows = []
        for ts, x in ready:
            alarm = spot.step(x)
            rows.append((kpi_id, ts, x, alarm, spot.z, spot.n, spot.nt, spot.status, "row", None))
        if rows:
            last_ts = rows[-1][1]
        state.update((spot.t, spot.n, spot.nt, spot.mean, spot.m2, spot.z, last_ts, [x[0] for x in waiting], [x[1] for x in waiting]))
        await_watermark(state, waiting)
        if late:
            rows.append((kpi_id, None, None, None, None, None, None, None, "late", late))
        if rows:
            yield pd.DataFrame(rows, columns=THRESHOLD_OUT.fieldNames())
    return step


def threshold_updates(test_rows: DataFrame, model: DataFrame, q: float = RISK) -> DataFrame:
    """Walk streamed test scores (kpi_id, timestamp, score) through each series' adaptive
    threshold, seeded from ``model`` (kpi_id, t, n, peaks, mean, m2), a static table
    joined to the stream. Rows wait for the watermark and are walked in time order."""
    m = model.select("kpi_id", F.col("t").cast("double"), F.col("n").cast("long").alias("n0"),
                     F.col("peaks").cast("long").alias("nt0"), F.col("mean").cast("double").alias("mean0"),
                     F.col("m2").cast("double").alias("m20"))
    rows = test_rows.join(m, "kpi_id")
    return rows.groupBy("kpi_id").applyInPandasWithState(
        _threshold_step(q), THRESHOLD_OUT, THRESHOLD_STATE, "append", GroupStateTimeout.EventTimeTimeout)


# ---- sustained error alerts -------------------------------------------------------------------

ALERT_OUT = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("fired_at", T.TimestampType()),
    T.StructField("resolved_at", T.TimestampType()),
    T.StructField("peak_rate", T.DoubleType()),
    T.StructField("version", T.LongType()),
])
ALERT_STATE = T.StructType([
    T.StructField("series", T.ArrayType(T.StringType())),
    T.StructField("times", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("values", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("next_step", T.LongType()),
    T.StructField("ep_start", T.LongType()),
    T.StructField("ep_last", T.LongType()),
    T.StructField("ep_peak", T.DoubleType()),
    T.StructField("ep_emitted", T.DoubleType()),
    T.StructField("key_max", T.LongType()),
])


def _rates(times: np.ndarray, values: np.ndarray, window_us: int) -> np.ndarray:
    """Counter rate at each sample time over (t - window, t]; NaN with one sample."""
    out = np.full(times.size, np.nan)
    lo = 0
    for i in range(times.size):
        while times[lo] <= times[i] - window_us:
            lo += 1
        if i - lo < 1:
            continue
        v = values[lo:i + 1]
        d = np.diff(v)
        inc = float(np.where(d >= 0, d, v[1:]).sum())
        out[i] = inc / ((times[i] - times[lo]) / US)
    return out


def _alert_step(limit: float, hold_s: int, step_s: int, lookback_s: int, window_s: int, keep_s: int, delay_s: int,
                origin_us: int):
    step_us, hold_us, look_us, win_us, delay_us = step_s * US, hold_s * US, lookback_s * US, window_s * US, delay_s * US
    on_or_after = lambda u: origin_us + -(-(u - origin_us) // step_us) * step_us
    on_or_before = lambda u: origin_us + ((u - origin_us) // step_us) * step_us

    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        service = key[0]
        if state.exists:
            names, times, values, next_step, ep_start, ep_last, ep_peak, ep_emitted, key_max = state.get
            buf = {k: dict(zip(ts, vs)) for k, ts, vs in zip(names, times, values)}
        else:
            buf, next_step, ep_start, ep_last, ep_peak, ep_emitted, key_max = {}, None, None, None, None, None, None
        if not state.hasTimedOut:
            for pdf in pdfs:
                for k, u, v in zip(pdf["_series"].tolist(), pdf["_us"].tolist(), pdf["value"].tolist()):
                    d = buf.setdefault(k, {})
                    d[u] = max(v, d.get(u, v))
                    key_max = u if key_max is None or u > key_max else key_max
        if next_step is None:
            first = min((min(d) for d in buf.values() if d), default=None)
            if first is None:
                return
            next_step = on_or_after(first)
        wm = state.getCurrentWatermarkMs() * 1000
        # Steps more than one watermark delay before this key's latest sample are final:
        # the global watermark will pass them, so no row for them can still arrive. This
        # keeps the buffer to a few minutes even when a whole table arrives at once.
        safe = max(wm, (key_max - delay_us - 1) if key_max is not None else wm)
        last_step = on_or_before(safe)
        out = []
        if last_step >= next_step:
            steps = np.arange(next_step, last_step + 1, step_us, dtype=np.int64)
            total = np.zeros(steps.size)
            seen = np.zeros(steps.size, dtype=bool)
            for d in buf.values():
                ts = np.array(sorted(d), dtype=np.int64)
                vs = np.array([d[u] for u in ts], dtype=float)
                r = _rates(ts, vs, win_us)
                ok = ~np.isnan(r)
                ts, r = ts[ok], r[ok]
                if ts.size == 0:
                    continue
                idx = np.searchsorted(ts, steps, side="right") - 1
                has = (idx >= 0)
                has[has] &= ts[idx[has]] > steps[has] - look_us
                total[has] += r[idx[has]]
                seen |= has
            for s_us, rate, any_ in zip(steps.tolist(), total.tolist(), seen.tolist()):
                breach = any_ and rate > limit
                if breach and ep_start is not None and s_us == ep_last + step_us:
                    ep_last, ep_peak = s_us, max(ep_peak, rate)
                elif breach:
                    ep_start, ep_last, ep_peak, ep_emitted = s_us, s_us, rate, None
                else:
                    if ep_start is not None and ep_last - ep_start >= hold_us:
                        out.append((service, ep_start, ep_start + hold_us, s_us, ep_peak, s_us))
                    ep_start = ep_last = ep_peak = ep_emitted = None
                if ep_start is not None and ep_last - ep_start >= hold_us and ep_emitted != ep_peak:
                    out.append((service, ep_start, ep_start + hold_us, None, ep_peak, s_us))
                    ep_emitted = ep_peak
            next_step = last_step + step_us
            horizon = next_step - keep_s * US
            buf = {k: {u: v for u, v in d.items() if u > horizon} for k, d in buf.items()}
            buf = {k: d for k, d in buf.items() if d}
        names = list(buf)
        state.update((names, [sorted(buf[k]) for k in names], [[buf[k][u] for u in sorted(buf[k])] for k in names],
                      next_step, ep_start, ep_last, ep_peak, ep_emitted, key_max))
        state.setTimeoutTimestamp(max(next_step // 1000, wm // 1000 + 1))
        if out:
            pdf = pd.DataFrame(out, columns=["service", "s", "f", "r", "peak_rate", "version"])
            ts = lambda c: pd.to_datetime(pdf[c], unit="us", utc=True)
            yield pd.DataFrame({"service": pdf["service"], "started_at": ts("s"), "fired_at": ts("f"),
                                "resolved_at": ts("r"), "peak_rate": pdf["peak_rate"], "version": pdf["version"]})

    return step


def alert_updates(samples: DataFrame, delay_s: int = 300, metric: str = "http_requests_total",
                  code: str = "500", limit: float = 1.0, hold_s: int = 300, step_s: int = monitoring.STEP_S,
                  lookback_s: int = monitoring.LOOKBACK_S, window_s: int = monitoring.RATE_WINDOW_S,
                  origin_us: int = 0) -> DataFrame:
    """Server-error alerts per service from streamed counter samples.

    Per service, the state holds the recent samples of each of its error-counter series
    and the open episode. When the watermark passes a 15 s step, the step's error rate
    (sum over series of the counter rate aligned to the step) is compared with the limit;
    an episode fires once it has lasted ``hold_s`` and is updated when it resolves. Steps
    lie on the grid through ``origin_us`` (epoch microseconds; the epoch by default).
    Rows are versioned; the last version of each (service, started_at) is the alert.
    """
    s = without_marker(samples.withWatermark("_event_time", f"{delay_s} seconds"),
                       (F.col("metric") == metric) & (monitoring.label("status_code") == code)
                       & is_finite("value"))
    s = s.select(F.col("labels")["name"].alias("service"), F.to_json(labels_key("labels")).alias("_series"),
                 F.unix_micros("_event_time").alias("_us"), "value", "_event_time")
    return s.groupBy("service").applyInPandasWithState(
        _alert_step(limit, hold_s, step_s, lookback_s, window_s, lookback_s + window_s + step_s, delay_s, origin_us),
        ALERT_OUT, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
