"""Calibration, tail fits, adaptive thresholds and the one- and two-step detectors.

Calibration is native Spark: the exact order statistic ``t`` is narrowed down by a sketch
and then counted, the peaks are a filter, and the moment fit is an aggregate. Only the walk
through a series' test rows is sequential; it runs over partitions hash-partitioned by the
series key and sorted by position, with a model row in front of each series, so one shuffle
feeds it. A task holds one Arrow batch, the state of a threshold and, for the two-step
detector, the last few periods of one series.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.functions.baseline import DailyBaseline, floats, stretches
from kpiwatch.functions.columns import is_usable
from kpiwatch.functions.spot import LEVEL, RISK, SpotState, mle_fit
from kpiwatch.operators import features as feat

# ---------------------------------------------------------------------------------------
# split by position


def with_train_len(df: DataFrame, key: str = "kpi_id", train_len=None) -> DataFrame:
    """``train_len`` = the number of ``is_test = 0`` rows of the series (counted, not
    selected); ``"half"`` for half the series' rows; or a fixed number."""
    w = Window.partitionBy(key)
    if train_len is None:
        return df.withColumn("train_len", F.count_if(F.col("is_test") == 0).over(w))
    if train_len == "half":
        return df.withColumn("train_len", F.floor(F.count(F.lit(1)).over(w) / 2).cast("long"))
    return df.withColumn("train_len", F.lit(int(train_len)).cast("long"))


def split_by_position(kpi: DataFrame) -> DataFrame:
    """Rows and training rows of each series, and whether a training row lies behind the split."""
    train = F.col("is_test") == 0
    counted = feat.spread_positions(kpi).groupBy("kpi_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(train).alias("train_len"), F.max(F.when(train, F.col("pos"))).alias("_last"))
    behind = F.coalesce(F.col("_last") >= F.col("train_len"), F.lit(False))
    return counted.select("kpi_id", "rows", "train_len", behind.cast("int").alias("mismatch"))


# ---------------------------------------------------------------------------------------
# calibration

# The sketch's rank error is one in SKETCH_ACCURACY; the margin is fifty times as wide.
SKETCH_ACCURACY = 10_000
SKETCH_MARGIN = 0.005


def order_statistic(scores: DataFrame, key: str = "kpi_id", score: str = "score", level: float = LEVEL) -> DataFrame:
    """One row per series: ``n`` scores and ``t``, the one at 0-based index floor(level n) of the
    sorted scores, ties included. ``level`` keeps only its fractional part.

    No series is sorted. A mergeable quantile sketch gives two scores that surely enclose
    ``t``, as they lie many times the sketch's error apart. Scores below them are only counted,
    and the distinct ones between them, about a hundredth of all, are counted by value."""
    level = level - math.floor(level)
    around = [max(level - SKETCH_MARGIN, 0.0), min(level + SKETCH_MARGIN, 1.0)]
    ends = scores.groupBy(F.col(key).alias("_series")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(score, around, SKETCH_ACCURACY).alias("_around"))
    low, high = F.col("_around")[0], F.col("_around")[1]
    near = scores.join(ends, F.col(key).eqNullSafe(F.col("_series"))).where(F.col(score) <= high)
    # All scores below the enclosing ones count as one NULL, which comes first.
    counts = near.groupBy("_series", "n", F.when(F.col(score) >= low, F.col(score)).alias("_score")).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("_series").orderBy(F.col("_score").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_upto") > F.floor(F.col("n") * F.lit(level))
    return counts.withColumn("_upto", F.sum("_c").over(upto)).groupBy("_series", "n").agg(F.min(F.when(reached, F.col("_score"))).alias("t"))


def calibration_threshold(scores: DataFrame, key: str = "kpi_id", score: str = "score",
                          level: float = LEVEL) -> DataFrame:
    """Adds ``t`` and ``n`` of ``order_statistic`` to every score row."""
    found = order_statistic(scores, key, score, level)
    return scores.join(found, F.col(key).eqNullSafe(F.col("_series"))).drop("_series")


def tail_model(scores: DataFrame, key: str = "kpi_id", score: str = "score",
               level: float = LEVEL, q: float = RISK) -> DataFrame:
    """One row per series with scores: t, n, peaks, mean and m2 of the excesses,
    the moment fit (gamma, sigma), the alarm threshold z and a status."""
    found = order_statistic(scores, key, score, level)
    above = scores.join(found, F.col(key).eqNullSafe(F.col("_series")) & (F.col(score) > F.col("t")))
    # Added up in order, so that the last digits do not depend on how the rows were spread.
    ordered = above.select("_series", (F.col(score) - F.col("t")).alias("_y")).repartition("_series").sortWithinPartitions("_series", "_y")
    y = F.col("_y")
    moments = ordered.groupBy(F.col("_series").alias("_of")).agg(
        F.count(y).alias("peaks"), F.avg(y).alias("mean"), (F.var_pop(y) * F.count(y)).alias("m2"), F.var_samp(y).alias("v"))
    m = found.join(moments, F.col("_series").eqNullSafe(F.col("_of")), "left").select(
        F.col("_series").alias(key), "t", F.col("n").cast("long").alias("n"), F.coalesce("peaks", F.lit(0)).alias("peaks"), "mean", "m2", "v")
    ratio = F.col("mean") * F.col("mean") / F.col("v")
    ok = (F.col("peaks") >= 2) & (F.col("v") > 0)
    m = m.withColumn("gamma", F.when(ok, (F.lit(1.0) - ratio) / 2)).withColumn(
        "sigma", F.when(ok, F.col("mean") * (F.lit(1.0) + ratio) / 2)
    )
    r = F.lit(q) * F.col("n") / F.col("peaks")
    z = F.when(
        F.col("gamma") != 0,
        F.col("t") + (F.col("sigma") / F.col("gamma")) * (F.pow(r, -F.col("gamma")) - 1),
    ).otherwise(F.col("t") - F.col("sigma") * F.log(r))
    m = m.withColumn("z", F.when(F.col("gamma").isNotNull(), z))
    return m.withColumn("status", F.when(ok, "ok").otherwise("too_few_peaks"))


def training_scores(kpi: DataFrame) -> DataFrame:
    """Scores = values of the training rows, NULL and NaN left out."""
    return kpi.filter((F.col("is_test") == 0) & is_usable("value")).select(
        "kpi_id", F.col("value").alias("score")
    )


def extract_peaks(kpi: DataFrame, level: float = LEVEL) -> DataFrame:
    cal = calibration_threshold(training_scores(kpi), level=level)
    return cal.filter(F.col("score") > F.col("t")).select(
        "kpi_id", "t", "n", (F.col("score") - F.col("t")).alias("peak")
    )


def fit_tail_mom(kpi: DataFrame, level: float = LEVEL) -> DataFrame:
    m = tail_model(training_scores(kpi), level=level)
    return m.select("kpi_id", "t", "n", "peaks", "gamma", "sigma", "status")


def tail_threshold(kpi: DataFrame, level: float = LEVEL, q: float = RISK) -> DataFrame:
    m = tail_model(training_scores(kpi), level=level, q=q)
    return m.select("kpi_id", "t", "n", "peaks", "gamma", "sigma", "z", "status")


MLE_SCHEMA = "kpi_id string, t double, peaks long, gamma double, sigma double, loglik double, status string"


def _mle_group(pdf: pd.DataFrame) -> pd.DataFrame:
    y = pdf["peak"].to_numpy(dtype=float)
    g, s, ll = mle_fit(y)
    return pd.DataFrame({
        "kpi_id": [pdf["kpi_id"].iloc[0]], "t": [float(pdf["t"].iloc[0])], "peaks": [int(y.size)],
        "gamma": [g], "sigma": [s], "loglik": [ll],
        "status": ["ok" if g is not None else "too_few_peaks"],
    })


def fit_tail_mle(kpi: DataFrame, level: float = LEVEL) -> DataFrame:
    """Maximum-likelihood fit per series over its peaks only (about 2 % of the
    calibration scores), one pandas group per series."""
    peaks = extract_peaks(kpi, level).select("kpi_id", "t", "peak")
    return peaks.groupBy("kpi_id").applyInPandas(_mle_group, MLE_SCHEMA)


# ---------------------------------------------------------------------------------------
# the adaptive threshold walk

WALK_SCHEMA = T.StructType([
    T.StructField("kpi_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("missing", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("alarm", T.IntegerType()),
    T.StructField("alarm_threshold", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("peaks", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("m2", T.DoubleType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

MODEL_COLS = ["t", "n0", "nt0", "mean0", "m20"]


def _none(v):
    if v is None:
        return None
    try:
        if isinstance(v, float) and math.isnan(v):
            return None
    except TypeError:
        pass
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _model_rows(model: DataFrame, key: str = "kpi_id") -> DataFrame:
    return model.select(
        F.col(key).alias("kpi_id"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("timestamp"),
        F.lit(None).cast("long").alias("pos"), F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("label"),
        F.lit(None).cast("int").alias("missing"),
        F.col("t").cast("double").alias("t"), F.col("n").cast("long").alias("n0"),
        F.col("peaks").cast("long").alias("nt0"), F.col("mean").cast("double").alias("mean0"),
        F.col("m2").cast("double").alias("m20"),
    )


def _walk_input(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Model rows first, then the series' rows by position, in one hash partitioning."""
    opt = lambda c, t: (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
    rows = rows.select(
        "kpi_id", F.lit(1).alias("kind"), F.col("timestamp").cast("long"), F.col("pos").cast("long"),
        F.col("score").cast("double"), opt("value", "double"), opt("label", "int"), opt("missing", "int"), *[F.lit(None).cast(t).alias(c) for c, t in
                                         zip(MODEL_COLS, ["double", "long", "long", "double", "double"])],
    )
    both = _model_rows(model).unionByName(rows)
    return both.repartition("kpi_id").sortWithinPartitions("kpi_id", "kind", "pos")


def _score_walker(q: float, estimator: str):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            out = {k: [] for k in WALK_SCHEMA.fieldNames()}
            keys = pdf["kpi_id"].tolist()
            kinds = pdf["kind"].tolist()
            cols = {c: pdf[c].tolist() for c in ["timestamp", "pos", "score", "value", "label", "missing", *MODEL_COLS]}
            for i, key in enumerate(keys):
                if key != current:
                    current, state = key, None
                if kinds[i] == 0:
                    state = SpotState.from_model(cols["t"][i], cols["n0"][i], cols["nt0"][i],
                                                 _none(cols["mean0"][i]), _none(cols["m20"][i]), q, estimator)
                    continue
                x = _none(cols["score"][i])
                if state is None:
                    alarm, z, n, nt, mean, m2, status = 0, None, None, None, None, None, "too_short"
                else:
                    alarm = state.step(math.nan if x is None else x)
                    z, n, nt, mean, m2, status = state.z, state.n, state.nt, state.mean, state.m2, state.status
                out["kpi_id"].append(key)
                out["timestamp"].append(cols["timestamp"][i])
                out["pos"].append(cols["pos"][i])
                v = _none(cols["value"][i])
                out["value"].append(None if v is None else float(v))
                for c in ("label", "missing"):
                    v = _none(cols[c][i])
                    out[c].append(None if v is None else int(v))
                out["t"].append(None if state is None else state.t)
                out["score"].append(x)
                out["alarm"].append(alarm)
                out["alarm_threshold"].append(z)
                out["n"].append(n)
                out["peaks"].append(nt)
                out["mean"].append(mean)
                out["m2"].append(m2)
                out["status"].append(status)
            if out["kpi_id"]:  # an empty frame would not convert to the string columns
                yield pd.DataFrame(out, columns=WALK_SCHEMA.fieldNames())
    return walk


def adaptive_walk(model: DataFrame, rows: DataFrame, q: float = RISK, estimator: str = "mom") -> DataFrame:
    """Walk score rows (kpi_id, timestamp, pos, score) through the threshold seeded by
    ``model`` (kpi_id, t, n, peaks, mean, m2). Series without a model get ``too_short``."""
    return _walk_input(model, rows).mapInPandas(_score_walker(q, estimator), WALK_SCHEMA)


def adaptive_threshold(kpi: DataFrame, level: float = LEVEL, q: float = RISK) -> DataFrame:
    """Score = value; the model comes from the training rows, the walk covers the test
    rows with a usable score in timestamp order (ties by score)."""
    model = tail_model(training_scores(kpi), level=level, q=q)
    test = kpi.filter((F.col("is_test") == 1) & is_usable("value")).select(
        "kpi_id", "timestamp", F.col("value").alias("score")
    )
    w = Window.partitionBy("kpi_id").orderBy("timestamp", "score")
    test = test.withColumn("pos", F.row_number().over(w))
    walked = adaptive_walk(model.select("kpi_id", "t", "n", "peaks", "mean", "m2"),
                           test.join(model.select("kpi_id"), "kpi_id", "left_semi"), q)
    return walked.select("kpi_id", "timestamp", "score", "alarm", "alarm_threshold", "n", "peaks", "status")


# ---------------------------------------------------------------------------------------
# one-step detector


def detect_one_step(kpi: DataFrame, s: int = feat.S_WINDOW, level: float = LEVEL, q: float = RISK,
                    alpha: float = feat.ALPHA, train_len: int | None = None,
                    key: str = "kpi_id", materialize_features: bool = False, noise: float = 0.0) -> DataFrame:
    """Fluctuation scores; calibrate on positions 2s .. train_len-1, walk the rest. The
    feature table feeds both; ``materialize_features`` computes it once. Scores below ``noise``
    times the series' largest absolute value, such as rounding errors, count as 0."""
    df = feat.fluctuation_features(kpi.withColumnRenamed(key, "kpi_id"), s=s, alpha=alpha)
    df = with_train_len(df, train_len=train_len).withColumn("score", F.col("fluctuation"))
    if noise:
        least = F.max(F.abs("x")).over(Window.partitionBy("kpi_id")) * noise
        df = df.withColumn("score", F.when(F.col("score") < least, 0.0).otherwise(F.col("score")))
    if materialize_features:
        from kpiwatch.session import materialize

        df = materialize(df)
    cal = df.filter((F.col("pos") >= 2 * s) & (F.col("pos") < F.col("train_len")) & F.col("score").isNotNull())
    model = tail_model(cal.select("kpi_id", "score"), level=level, q=q)
    rows = df.filter(F.col("pos") >= F.col("train_len")).select(
        "kpi_id", "timestamp", "pos", "score", F.col("x").alias("value"), "label", "missing")
    walked = adaptive_walk(model.select("kpi_id", "t", "n", "peaks", "mean", "m2"), rows, q)
    return walked.select(F.col("kpi_id").alias(key), "timestamp", "pos", "value", "label", "missing", "score",
                         "alarm", "alarm_threshold", "t", "status")


# ---------------------------------------------------------------------------------------
# two-step detector with feedback

TWO_STEP_SCHEMA = T.StructType([
    T.StructField("kpi_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("missing", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("alarm", T.IntegerType()),
    T.StructField("alarm_threshold", T.DoubleType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
PASS = ["value", "label", "missing"]


STATUSES = pa.array(["ok", "too_few_peaks", "too_short", "bad_period"])


def _two_step_walker(s: int, h: int, p: int, q: float, estimator: str):
    """Scores the test rows of each series and walks them through its threshold. An alarm erases
    its row's F before that enters the baseline, so no later score is measured against it."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, baseline, begun = None, None, None, False
        for batch in batches:
            kind, pos, f, train_len, period = (floats(batch[c]) for c in ("kind", "pos", "f", "train_len", "period"))
            score, threshold, t = (np.full(len(f), np.nan) for _ in range(3))
            alarm, status = np.zeros(len(f), dtype=np.int32), np.full(len(f), STATUSES.index("too_short").as_py())
            for start, end in stretches(batch["kpi_id"]):
                key = batch["kpi_id"][start].as_py()
                if key != current:
                    current, state, baseline, begun = key, None, None, False
                if kind[start] == 0:
                    state = SpotState.from_model(*(_none(batch[c][start].as_py()) for c in MODEL_COLS), q, estimator)
                    start += 1
                    if start == end:
                        continue
                if not begun:
                    begun = True
                    baseline = DailyBaseline(s, h, p, int(period[start]), int(pos[start])) if period[start] > h else None
                if baseline is None:
                    status[start:end] = STATUSES.index("bad_period").as_py()
                    continue
                if state is not None:
                    t[start:end] = state.t
                test = min(end, start + max(int(train_len[start] - pos[start]), 0))
                for first, last in ((start, test), (test, end)):
                    for at in range(first, last, baseline.size):
                        block = slice(at, min(at + baseline.size, last))
                        if first == test:
                            score[block] = baseline.scores(f[block])
                            if state is not None:
                                alarm[block], threshold[block] = state.walk(score[block])
                                status[block] = np.isnan(threshold[block])
                                f[block][alarm[block] == 1] = np.nan
                        baseline.add(f[block])
            columns = {c: batch[c] for c in ("kpi_id", "timestamp", "pos", *PASS)} | {
                "score": pa.array(score, from_pandas=True), "alarm": pa.array(alarm),
                "alarm_threshold": pa.array(threshold, from_pandas=True), "t": pa.array(t, from_pandas=True),
                "status": STATUSES.take(pa.array(status))}
            yield pa.RecordBatch.from_pydict({c: columns[c] for c in TWO_STEP_SCHEMA.fieldNames()}).filter(pa.array(pos >= train_len))
    return walk


def detect_two_step(kpi: DataFrame, q: float = RISK, materialize_features: bool = False, **params) -> DataFrame:
    """F natively; calibration S natively (no alarm precedes calibration, so feedback
    cannot change it); M, S and the threshold with feedback in one sorted walk.

    The feature table feeds both the calibration and the walk; ``materialize_features``
    computes it once into the shared checkpoint folder instead of twice. ``params`` are those
    of ``detect_at_risks``."""
    return detect_at_risks(kpi, [q], materialize_features, **params)[0]


def detect_at_risks(kpi: DataFrame, risks: list[float], materialize_features: bool = True, s: int = feat.S_WINDOW,
                    p: int = feat.PERIODS, h: int = feat.HALF_DRIFT, level: float = LEVEL, period: int | None = None,
                    train_len: int | None = None, estimator: str = "mom", key: str = "kpi_id") -> list[DataFrame]:
    """The two-step detector at each of several risks. All walks share features and calibration,
    as the risk only decides how far above the peaks an alarm begins."""
    if p < 2:
        raise ValueError("p must be at least 2")
    df = feat.with_positions(kpi.withColumnRenamed(key, "kpi_id"))
    df = feat.period_column(df) if period is None else df.withColumn("period", F.lit(period))
    df = feat.detector_features(with_train_len(df, train_len=train_len), s, h, p)
    if materialize_features:
        from kpiwatch.session import materialize

        df = materialize(df)
    model = tail_model(df.filter(F.col("score").isNotNull()).select("kpi_id", "score"), level=level)
    # Of the training rows, the walk needs those that the first test row is measured against.
    looked_back = F.when(F.col("period") > h, F.col("period") * (p - 1) + h).otherwise(0)
    rows = df.filter((F.col("pos") >= 2 * s) & (F.col("pos") >= F.col("train_len") - F.coalesce(looked_back, F.lit(0)))).select(
        "kpi_id", F.lit(1).alias("kind"), "timestamp", "pos", F.col("fluctuation").alias("f"), "train_len", "period",
        F.col("x").alias("value"), "label", "missing",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(MODEL_COLS, ["double", "long", "long", "double", "double"])],
    )
    mrows = _model_rows(model.select("kpi_id", "t", "n", "peaks", "mean", "m2")).drop("score").select(
        "kpi_id", "kind", "timestamp", "pos", F.lit(None).cast("double").alias("f"),
        F.lit(None).cast("long").alias("train_len"), F.lit(None).cast("long").alias("period"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("label"),
        F.lit(None).cast("int").alias("missing"), *MODEL_COLS,
    )
    both = mrows.unionByName(rows).repartition("kpi_id").sortWithinPartitions("kpi_id", "kind", "pos")
    walks = [both.mapInArrow(_two_step_walker(s, h, p, risk, estimator), TWO_STEP_SCHEMA) for risk in risks]
    return [walked.withColumnRenamed("kpi_id", key) for walked in walks]


def calibration_thresholds(kpi: DataFrame, s: int = feat.S_WINDOW, p: int = feat.PERIODS,
                           h: int = feat.HALF_DRIFT, level: float = LEVEL, q: float = RISK,
                           period: int | None = None) -> DataFrame:
    """The two-step model table (t, n, peaks, gamma, sigma, z) per series."""
    df = with_train_len(feat.periodic_features(kpi, s=s, h=h, p=p, period=period))
    cal = df.filter((F.col("pos") < F.col("train_len")) & F.col("score").isNotNull() & (F.col("period") > h))
    return tail_model(cal.select("kpi_id", "score"), level=level, q=q)
