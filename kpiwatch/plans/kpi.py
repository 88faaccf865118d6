"""Jobs over KPI tables and benchmark folders: reading, gridding, features, thresholds,
the one- and two-step detectors, and the whole detection jobs with their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.operators import detect, evaluate, features, grid, profile
from kpiwatch.session import broadcast_if_small, materialize, new_run_dir, read_table
from kpiwatch.sources import files

KPI_RISK = 0.003
KPI_DELAY = 7
BENCH_RISK = 0.001
BENCH_DELAY = 3
BENCH_PERIOD = 24


def _kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_kpi(spark, f"{tables_dir.rstrip('/')}/kpi_points.parquet")


def read_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kpi(spark, tables_dir)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dataset_overview(_kpi(spark, tables_dir))


def infer_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.infer_cadence(_kpi(spark, tables_dir))


def complete_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.complete_grid(_kpi(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.standardize(_kpi(spark, tables_dir))


def fill_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.fill_linear(_kpi(spark, tables_dir))


def fill_periodic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periodic fill of the gridded table (parts are regularised and gridded first; parts
    that fit no grid are filled linearly)."""
    return grid.prepare_kpi(_kpi(spark, tables_dir), filled_type="periodic")


def flag_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.flag_segments(_kpi(spark, tables_dir))


def prepare_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.prepare_kpi(_kpi(spark, tables_dir), filled_type="periodic")


def ewma_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.ewma_residual(_kpi(spark, tables_dir))


def ewma_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.ewma_adjusted(_kpi(spark, tables_dir))


def fluctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fluctuation(_kpi(spark, tables_dir))


def drift_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.drift_max(_kpi(spark, tables_dir))


def periodic_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.periodic_score(_kpi(spark, tables_dir))


def split_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.split_by_position(_kpi(spark, tables_dir))


def extract_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.extract_peaks(_kpi(spark, tables_dir))


def fit_tail_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.fit_tail_mom(_kpi(spark, tables_dir))


def fit_tail_mle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.fit_tail_mle(_kpi(spark, tables_dir))


def tail_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.tail_threshold(_kpi(spark, tables_dir), q=KPI_RISK)


def adaptive_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.adaptive_threshold(_kpi(spark, tables_dir), q=KPI_RISK)


def detect_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.detect_one_step(_kpi(spark, tables_dir), q=KPI_RISK, materialize_features=True).select(
        "kpi_id", "timestamp", "score", "alarm", "alarm_threshold", "status")


def detect_two_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-step detection on the prepared (gridded, filled) KPI table."""
    return detect_prepared(_kpi(spark, tables_dir), q=KPI_RISK).select(
        "kpi_id", "timestamp", "score", "alarm", "alarm_threshold", "status")


# ---- detection tables and whole jobs --------------------------------------------------------

def detections_from_walk(walked: DataFrame, delay: int, key: str = "kpi_id") -> DataFrame:
    """Clear alarms on filled points, then delay-adjust against the labels per series.

    ``threshold`` is the series' initial threshold t and ``is_above_threshold``
    compares the raw value with it; ``alarm_threshold`` is the adaptive one.
    """
    d = walked.withColumn("alarm", F.when(F.coalesce(F.col("missing"), F.lit(0)) == 1, 0).otherwise(F.col("alarm")))
    d = d.select(F.col(key).alias("uuid"), "timestamp", "pos", "value", F.col("label").alias("true_label"),
                 F.col("alarm").alias("predicted_anomaly"), "score", "alarm_threshold", "t", "status")
    d = evaluate.adjust_for_delay(d, "uuid", ["pos"], delay=delay, out="adjusted")
    return d.select(
        "uuid", "timestamp", "value", "true_label", F.col("adjusted").alias("predicted_anomaly"),
        F.col("t").alias("threshold"),
        F.when(F.col("t").isNotNull() & (F.col("value") > F.col("t")), 1).otherwise(0).alias("is_above_threshold"),
        "score", F.col("predicted_anomaly").alias("alarm"), "alarm_threshold", "status",
    )


def detect_prepared(kpi: DataFrame, **params) -> DataFrame:
    """Two-step detection on the prepared table. One row of each time goes through the detector,
    so that days keep their length; other rows of that time share its score and alarm."""
    prepared = materialize(grid.prepare_kpi(kpi))
    walked = detect.detect_two_step(prepared.where("repeat = 0"), materialize_features=True, **params)
    own = ["value", "label", "missing"]
    others = prepared.where("repeat > 0").groupBy("kpi_id", "timestamp").agg(F.collect_list(F.struct(*own)).alias("_others"))
    # A time can stand in both parts of a series; its other rows follow the first.
    before = F.lag("timestamp").over(Window.partitionBy("kpi_id").orderBy("pos"))
    first = ~before.eqNullSafe(F.col("timestamp"))
    joined = walked.withColumn("_first", first).join(broadcast_if_small(materialize(others)), ["kpi_id", "timestamp"], "left")
    extra = F.when(F.col("_first") & F.col("_others").isNotNull(), F.col("_others")).otherwise(F.array().cast(joined.schema["_others"].dataType))
    rows = joined.withColumn("_rows", F.concat(F.array(F.struct(*own)), extra)).drop(*own)
    spread = rows.select("*", F.posexplode("_rows").alias("_at", "_row"))
    place = F.col("pos") + F.col("_at") / F.size("_rows")
    return spread.select("kpi_id", "timestamp", place.alias("pos"), "_row.*", "score", "alarm", "alarm_threshold", "t", "status")


def kpi_detections(kpi: DataFrame, q: float = KPI_RISK, delay: int = KPI_DELAY, estimator: str = "mom") -> DataFrame:
    """Delay-adjusted detections of each test row of a KPI table."""
    return detections_from_walk(detect_prepared(kpi, q=q, estimator=estimator), delay)


def detection_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_detections(_kpi(spark, tables_dir))


def pooled_scores(det: DataFrame) -> DataFrame:
    """Pooled precision, recall and F1 with the counts behind them, in one aggregation
    over the detections, so the detection plan runs once."""
    c = det.agg(*evaluate.confusion_counts(det), F.count(F.lit(1)).alias("test_points"),
                F.count_distinct("uuid").alias("series"))
    o = evaluate.scores_from_counts(c)
    return o.select(
        "precision", "recall", "f1",
        (F.col("tp") + F.col("fn")).alias("true_anomalies"),
        (F.col("tp") + F.col("fp")).alias("detected"),
        F.col("fp").alias("false_alarms"),
        "test_points", "series",
    )


def run_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole KPI job: prepare, two-step detection with feedback (q 0.003), delay 7,
    pooled precision, recall and F1."""
    return pooled_scores(kpi_detections(_kpi(spark, tables_dir)))


def tune_detector(spark: SparkSession, tables_dir: str, risks: tuple[float, ...] = (0.001, 0.003), out_dir: str | None = None) -> DataFrame:
    """Whole tuning job: the two-step detector at each risk over long labelled series. Saves
    each run's detections and scores under its risk, and compares the runs."""
    out_dir = out_dir or new_run_dir(spark, "tune_detector")
    for q, walked in zip(risks, detect.detect_at_risks(read_table(spark, tables_dir, "kpi_long"), list(risks))):
        found = materialize(detections_from_walk(walked, KPI_DELAY))
        files.write_run_results(found, pooled_scores(found), out_dir, {"q": q})
    scores = spark.read.parquet(f"{out_dir}/scores")
    return scores.select(F.col("q").cast("double").alias("q"), "series", F.col("test_points").alias("points"), "true_anomalies",
                         "detected", "false_alarms", "precision", "recall", "f1")


def benchmark_detections(points: DataFrame, q: float = BENCH_RISK, delay: int = BENCH_DELAY,
                         period: int = BENCH_PERIOD) -> DataFrame:
    """Period 24, half of each series calibrates; one-step for folder 2 and two-step
    for the others; delay-adjusted detections per test point."""
    b = files.benchmark_points(points).withColumn("missing", F.lit(0)).withColumnRenamed("series", "kpi_id")
    two = detect.detect_two_step(b.filter(F.col("dir_id") != 2), q=q, period=period, train_len="half", materialize_features=True)
    one = detect.detect_one_step(b.filter(F.col("dir_id") == 2), q=q, train_len="half", materialize_features=True)
    cols = ["kpi_id", "timestamp", "pos", "value", "label", "missing", "score", "alarm", "alarm_threshold", "t", "status"]
    walked = two.select(*cols).unionByName(one.select(*cols))
    return detections_from_walk(walked, delay)


def run_benchmark_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_scores(benchmark_detections(read_table(spark, tables_dir, "bench_points")))


def read_benchmark_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.benchmark_points(read_table(spark, tables_dir, "bench_points"))


# ---- reference SQL (DuckDB over the tables as views named after them) ------------------------
# NaN is tested through its text form: DuckDB may fold isnan() on a Parquet column to false
# when the file's statistics leave NaN out.

READ_KPI_SQL = """
select cast(timestamp as bigint) as timestamp, case when cast(value as varchar) in ('nan', '-nan') then null else value end as value,
       cast(label as int) as label, kpi_id, cast(missing as int) as missing, cast(is_test as int) as is_test
from kpi_points
"""

INFER_CADENCE_SQL = """
with t as (select kpi_id, is_test, timestamp, count(*) as c from kpi_points group by all),
g as (select *, timestamp - lag(timestamp) over (partition by kpi_id, is_test order by timestamp) as gap from t),
m as (select *, min(gap) over (partition by kpi_id, is_test) as mn from g)
select kpi_id, is_test,
       case when count(*) > 1 then min(mn) end as interval_s,
       case when count(*) > 1 then max(gap) // min(mn) end as max_gap_steps,
       case when count(*) > 1 then 86400 // min(mn) end as period,
       case when max(c) > 1 then 'duplicate'
            when bool_or(gap % mn <> 0) then 'not_multiple'
            when count(*) = 1 then 'single_point' else 'ok' end as status
from m group by kpi_id, is_test
"""

COMPLETE_GRID_SQL = """
with cad as (""" + INFER_CADENCE_SQL + """),
t as (select distinct kpi_id, is_test, timestamp from kpi_points),
n as (select t.*, cad.interval_s,
             lead(t.timestamp) over (partition by t.kpi_id, t.is_test order by t.timestamp) as nx
      from t join cad on t.kpi_id = cad.kpi_id and t.is_test = cad.is_test and cad.status = 'ok'),
added as (select unnest(range(timestamp + interval_s, nx, interval_s)) as timestamp, kpi_id, is_test
          from n where nx - timestamp > interval_s)
select timestamp, value, label, kpi_id, missing, is_test from kpi_points
union all
select timestamp, null, 0, kpi_id, 1, is_test from added
"""

STANDARDIZE_SQL = """
with f as (select kpi_id, avg(value) as mu, stddev_pop(value) as sd from kpi_points
           where is_test = 0 and label = 0 and missing = 0 and value is not null and not cast(value as varchar) in ('nan', '-nan')
           group by kpi_id)
select timestamp,
       case when value is null or cast(value as varchar) in ('nan', '-nan') or f.sd is null or f.sd = 0 then null
            else (value - f.mu) / f.sd end as value,
       label, k.kpi_id, missing, is_test,
       case when f.mu is null then 'no_train' when f.sd = 0 then 'flat' else 'ok' end as status
from kpi_points k left join f on k.kpi_id = f.kpi_id
"""

FILL_LINEAR_SQL = """
with s as (select *, case when cast(value as varchar) in ('nan', '-nan') then null else value end as x from kpi_points),
p as (select *, row_number() over (partition by kpi_id, is_test order by timestamp, x nulls last) as pos from s),
q as (select *,
        last_value(case when x is not null then {'p': pos, 'v': x} end ignore nulls) over (
            partition by kpi_id, is_test order by pos rows between unbounded preceding and current row) as prv,
        first_value(case when x is not null then {'p': pos, 'v': x} end ignore nulls) over (
            partition by kpi_id, is_test order by pos rows between current row and unbounded following) as nxt
      from p)
select timestamp,
       case when x is not null then x
            when prv is not null and nxt is not null then prv.v + (nxt.v - prv.v) * (pos - prv.p) / (nxt.p - prv.p)
            when prv is not null then prv.v end as value,
       label, kpi_id, missing, is_test
from q
"""

FLAG_SEGMENTS_SQL = """
with p as (select kpi_id, timestamp, label,
                  row_number() over (partition by kpi_id
                                     order by timestamp, case when cast(value as varchar) in ('nan', '-nan') then null else value end nulls last) as rn
           from kpi_points),
l as (select *, rn - row_number() over (partition by kpi_id order by rn) as g from p where label = 1)
select kpi_id, min(timestamp) as start_ts, max(timestamp) as end_ts, count(*) as length
from l group by kpi_id, g
"""

# The KPI feature queries share one ordering: per series by time, ties by value with NULL
# (and NaN) last; i is the 0-based position. Weights follow the EWMA definitions with
# s = 10 and alpha = 0.2.
_KPI_ORDERED = """
with s as (select kpi_id, timestamp, case when cast(value as varchar) in ('nan', '-nan') then null else value end as x from kpi_points),
o as (select *, row_number() over (partition by kpi_id order by timestamp, x nulls last) - 1 as i from s)
"""
_RECURSIVE_PREDICTION = " + ".join(
    [f"0.2 * power(0.8, {k - 1}) * lag(x, {k}) over w" for k in range(1, 10)] + ["power(0.8, 9) * lag(x, 10) over w"])
_ADJUSTED_PREDICTION = "(" + " + ".join(f"power(0.8, {k - 1}) * lag(x, {k}) over w" for k in range(1, 11)) + \
    ") / (" + " + ".join(f"power(0.8, {k - 1})" for k in range(1, 11)) + ")"

EWMA_RESIDUAL_SQL = _KPI_ORDERED + """
, e as (select *, case when i >= 10 then """ + _RECURSIVE_PREDICTION + """ end as prediction
        from o window w as (partition by kpi_id order by i))
select kpi_id, timestamp, x as value, prediction, x - prediction as residual from e
"""

EWMA_ADJUSTED_SQL = _KPI_ORDERED + """
, e as (select *, case when i >= 10 then """ + _ADJUSTED_PREDICTION + """ end as prediction
        from o window w as (partition by kpi_id order by i))
select kpi_id, timestamp, x as value, prediction, x - prediction as residual from e
"""

_FLUCTUATION = _KPI_ORDERED + """
, e as (select *, x - (case when i >= 10 then """ + _RECURSIVE_PREDICTION + """ end) as r
        from o window w as (partition by kpi_id order by i)),
f as (select *, case when i >= 20 and count(r) over now_w > 0 and count(r) over before_w > 0
                     then greatest(stddev_pop(r) over now_w - stddev_pop(r) over before_w, 0) end as fl
      from e
      window now_w as (partition by kpi_id order by i rows between 10 preceding and current row),
             before_w as (partition by kpi_id order by i rows between 10 preceding and 1 preceding))
"""

FLUCTUATION_SQL = _FLUCTUATION + "select kpi_id, timestamp, fl as fluctuation from f"

_DRIFT = _FLUCTUATION + """
, m as (select *, case when i >= 22 and i <= count(*) over (partition by kpi_id) - 3
                            and lag(fl, 2) over (partition by kpi_id order by i) is not null
                       then max(fl) over (partition by kpi_id order by i rows between 2 preceding and 2 following)
                  end as dm
        from f)
"""

DRIFT_MAX_SQL = _DRIFT + "select kpi_id, timestamp, dm as drift_max from m"

PERIODIC_SCORE_SQL = _DRIFT + """
, per as (select kpi_id, 86400 // nullif(max(case when i = 1 then timestamp end)
                                          - max(case when i = 0 then timestamp end), 0) as L
          from m group by kpi_id),
ph as (select m.*, per.L,
              max(dm) over (partition by m.kpi_id, i % per.L order by i rows between 4 preceding and 1 preceding) as lagmax
       from m join per on m.kpi_id = per.kpi_id)
select kpi_id, timestamp,
       case when i >= 22 + L * 4 and fl is not null and lagmax is not null then greatest(fl - lagmax, 0) end as score
from ph
"""


# calibration of the adaptive threshold: scores are training values, t the exact order
# statistic at level 0.98, peaks the excesses over t, and a moment fit of the peaks
_CALIBRATION = """
with sc as (select kpi_id, value as score from kpi_points
            where is_test = 0 and value is not null and cast(value as varchar) not in ('nan', '-nan')),
r as (select *, row_number() over (partition by kpi_id order by score) - 1 as rn,
             count(*) over (partition by kpi_id) as n from sc),
t as (select kpi_id, max(n) as n, max(case when rn = cast(floor(n * 0.98) as bigint) then score end) as t
      from r group by kpi_id),
pk as (select sc.kpi_id, t.t, t.n, sc.score - t.t as peak from sc join t on sc.kpi_id = t.kpi_id where sc.score > t.t),
fit as (select t.kpi_id, t.t, t.n, count(pk.peak) as peaks, avg(pk.peak) as m, var_samp(pk.peak) as v
        from t left join pk on t.kpi_id = pk.kpi_id group by t.kpi_id, t.t, t.n),
mom as (select *, case when peaks >= 2 and v > 0 then (1 - m * m / v) / 2 end as gamma,
               case when peaks >= 2 and v > 0 then m * (1 + m * m / v) / 2 end as sigma
        from fit)
"""

SPLIT_BY_POSITION_SQL = """
with o as (select kpi_id, is_test,
                  row_number() over (partition by kpi_id order by timestamp,
                      case when cast(value as varchar) in ('nan', '-nan') then null else value end nulls last) - 1 as pos,
                  count(*) filter (where is_test = 0) over (partition by kpi_id) as train_len,
                  count(*) over (partition by kpi_id) as rows
           from kpi_points)
select kpi_id, max(rows) as rows, max(train_len) as train_len,
       max(case when is_test = 0 and pos >= train_len then 1 else 0 end) as mismatch
from o group by kpi_id
"""

EXTRACT_PEAKS_SQL = _CALIBRATION + "select kpi_id, t, n, peak from pk"

FIT_TAIL_MOM_SQL = _CALIBRATION + """
select kpi_id, t, n, peaks, gamma, sigma, case when gamma is null then 'too_few_peaks' else 'ok' end as status
from mom
"""

TAIL_THRESHOLD_SQL = _CALIBRATION + """
select kpi_id, t, n, peaks, gamma, sigma,
       case when gamma is null then null
            when gamma = 0 then t - sigma * ln(0.003 * n / peaks)
            else t + (sigma / gamma) * (power(0.003 * n / peaks, -gamma) - 1) end as z,
       case when gamma is null then 'too_few_peaks' else 'ok' end as status
from mom
"""

DATASET_OVERVIEW_SQL = """
select count(*) as rows, count(distinct kpi_id) as series, min(timestamp) as first_ts, max(timestamp) as last_ts,
       avg(case when is_test = 0 then 1.0 else 0.0 end) as train_share,
       avg(case when label = 1 then 1.0 else 0.0 end) as anomaly_share,
       count(*) filter (where missing = 1) as missing_rows, count(*) filter (where is_test = 1) as test_rows,
       count(*) filter (where is_test = 1 and label = 1) as test_anomalies
from kpi_points
"""


READ_BENCHMARK_DIRS_SQL = """
select cast(regexp_extract(folder, '([0-9])', 1) as int) as dir_id, folder || '/' || file_name as series,
       case when cast(regexp_extract(folder, '([0-9])', 1) as int) in (1, 2) then timestamp else timestamps end
           as timestamp,
       case when cast(value as varchar) in ('nan', '-nan') then null else value end as value,
       cast(case when cast(regexp_extract(folder, '([0-9])', 1) as int) in (1, 2) then is_anomaly else anomaly end
            as int) as label
from bench_points
"""


def _moment_threshold(t: str, n: str, nt: str, mean: str, m2: str) -> str:
    """z from the moment fit of the peaks (count nt, mean, squared deviations m2), risk q."""
    var = f"({m2} / ({nt} - 1))"
    ratio = f"({mean} * {mean} / {var})"
    gamma = f"((1 - {ratio}) / 2)"
    sigma = f"({mean} * (1 + {ratio}) / 2)"
    r = f"(0.003 * {n} / {nt})"
    return (f"(case when {nt} >= 2 and {var} > 0 then "
            f"case when {gamma} = 0 then {t} - {sigma} * ln({r}) "
            f"else {t} + ({sigma} / {gamma}) * (power({r}, -{gamma}) - 1) end end)")


_PEAK = "(w.z is null or x.score <= w.z) and x.score > w.t"
_NT1 = f"(w.nt + case when {_PEAK} then 1 else 0 end)"
_N1 = "(w.n + case when w.z is not null and x.score > w.z then 0 else 1 end)"
_MEAN1 = f"(case when {_PEAK} then coalesce(w.mean, 0) + ((x.score - w.t) - coalesce(w.mean, 0)) / {_NT1} else w.mean end)"
_M2_1 = (f"(case when {_PEAK} then coalesce(w.m2, 0) + ((x.score - w.t) - coalesce(w.mean, 0)) * "
         f"((x.score - w.t) - {_MEAN1}) else w.m2 end)")

# The threshold walk as a recursive query: one step per test row of a series, in time order
# (ties by score), starting from the calibration model of its training values.
ADAPTIVE_THRESHOLD_SQL = "with recursive " + _CALIBRATION.strip()[len("with "):] + f""",
model as (select kpi_id, t, n, peaks as nt, m as mean,
                 case when peaks >= 1 then v * (peaks - 1) end as m2,
                 {_moment_threshold("t", "n", "peaks", "m", "v * (peaks - 1)")} as z
          from mom),
test as (select kpi_id, timestamp, value as score,
                row_number() over (partition by kpi_id order by timestamp, value) as rn
         from kpi_points
         where is_test = 1 and value is not null and cast(value as varchar) not in ('nan', '-nan')
           and kpi_id in (select kpi_id from model)),
walk as (
    select kpi_id, cast(0 as bigint) as rn, cast(null as bigint) as timestamp, cast(null as double) as score,
           0 as alarm, t, n, nt, mean, m2, z
    from model
    union all
    select w.kpi_id, x.rn, x.timestamp, x.score,
           case when w.z is not null and x.score > w.z then 1 else 0 end,
           w.t, {_N1}, {_NT1}, {_MEAN1}, {_M2_1},
           case when {_PEAK} then {_moment_threshold("w.t", _N1, _NT1, _MEAN1, _M2_1)} else w.z end
    from walk w join test x on x.kpi_id = w.kpi_id and x.rn = w.rn + 1)
select kpi_id, timestamp, score, alarm, z as alarm_threshold, n, nt as peaks,
       case when z is null then 'too_few_peaks' else 'ok' end as status
from walk where rn > 0
"""


def _calibration_from(scores: str) -> str:
    """Calibration CTEs over a CTE ``sc(kpi_id, score)`` defined by ``scores``."""
    body = _CALIBRATION.strip()[len("with "):]
    first_end = body.index("),\nr as")
    return scores + body[first_end + 2:]


_ONE_STEP_SCORES = _FLUCTUATION.strip()[len("with "):] + """,
tl as (select kpi_id, count(*) filter (where is_test = 0) as train_len from kpi_points group by kpi_id),
fs as (select f.kpi_id, f.timestamp, f.i, f.fl as score, tl.train_len from f join tl on f.kpi_id = tl.kpi_id),
sc as (select kpi_id, score from fs where i >= 20 and i < train_len and score is not null),"""

DETECT_ONE_STEP_SQL = "with recursive " + _calibration_from(_ONE_STEP_SCORES) + f""",
model as (select kpi_id, t, n, peaks as nt, m as mean,
                 case when peaks >= 1 then v * (peaks - 1) end as m2,
                 {_moment_threshold("t", "n", "peaks", "m", "v * (peaks - 1)")} as z
          from mom),
test as (select kpi_id, timestamp, score, i - train_len + 1 as rn from fs where i >= train_len),
walk as (
    select kpi_id, cast(0 as bigint) as rn, cast(null as bigint) as timestamp, cast(null as double) as score,
           0 as alarm, t, n, nt, mean, m2, z
    from model
    union all
    select w.kpi_id, x.rn, x.timestamp, x.score,
           case when w.z is not null and x.score > w.z then 1 else 0 end,
           w.t, {_N1}, {_NT1}, {_MEAN1}, {_M2_1},
           case when {_PEAK} then {_moment_threshold("w.t", _N1, _NT1, _MEAN1, _M2_1)} else w.z end
    from walk w join test x on x.kpi_id = w.kpi_id and x.rn = w.rn + 1)
select kpi_id, timestamp, score, alarm, z as alarm_threshold,
       case when z is null then 'too_few_peaks' else 'ok' end as status
from walk where rn > 0
union all
select kpi_id, timestamp, score, 0, null, 'too_short' from test where kpi_id not in (select kpi_id from model)
"""
