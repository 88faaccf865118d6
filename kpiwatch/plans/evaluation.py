"""Jobs over detection results: scoring per series and pooled, and the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators import evaluate
from kpiwatch.session import new_run_dir, read_table
from kpiwatch.sources import files


def _detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.normalize_detections(read_table(spark, tables_dir, "detections"))


def read_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_detections(spark, f"{tables_dir.rstrip('/')}/detections.parquet")


def adjust_for_delay(spark: SparkSession, tables_dir: str, delay: int = 7) -> DataFrame:
    d = _detections(spark, tables_dir)
    return evaluate.adjust_for_delay(d, delay=delay).select(
        "uuid", "timestamp", "true_label", "predicted_anomaly", "adjusted")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(_detections(spark, tables_dir))


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.overall_metrics(_detections(spark, tables_dir))


def series_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.series_metrics(_detections(spark, tables_dir))


def detection_rate_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.detection_rate_density(series_metrics(spark, tables_dir))


def macro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.macro_metrics(series_metrics(spark, tables_dir))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.leaderboard(series_metrics(spark, tables_dir))


def representative_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.representative_series(series_metrics(spark, tables_dir))


def metric_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.metric_distribution(series_metrics(spark, tables_dir))


def series_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.series_overlay(_detections(spark, tables_dir))


def evaluation_report(det: DataFrame, out_dir: str) -> DataFrame:
    """Check the columns, score each series once (written and re-read), and derive the
    report tables from that small per-series table."""
    evaluate.check_detection_columns(det)
    spark = det.sparkSession
    files.write_table(evaluate.series_metrics(det).orderBy(F.col("f1_score").desc(), "uuid"), f"{out_dir}/series_metrics")
    per = spark.read.parquet(f"{out_dir}/series_metrics")
    files.write_table(evaluate.overall_metrics(det), f"{out_dir}/overall_metrics")
    files.write_table(evaluate.confusion_matrix(det), f"{out_dir}/confusion_matrix")
    files.write_table(evaluate.macro_metrics(per), f"{out_dir}/macro_metrics")
    files.write_table(evaluate.leaderboard(per), f"{out_dir}/leaderboard")
    files.write_table(evaluate.representative_series(per), f"{out_dir}/representative_series")
    files.write_table(evaluate.metric_distribution(per), f"{out_dir}/f1_histogram")
    return per


def evaluate_detections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "evaluate_detections")
    raw = read_table(spark, tables_dir, "detections")
    evaluate.check_detection_columns(raw)
    return evaluation_report(files.normalize_detections(raw), out_dir)


# ---- reference SQL (DuckDB over the tables as views named after them) ------------------------

READ_DETECTIONS_SQL = """
select uuid, cast(timestamp as bigint) as timestamp, value, cast(true_label as int) as true_label,
       cast(predicted_anomaly as int) as predicted_anomaly, threshold,
       cast(is_above_threshold as int) as is_above_threshold, to_timestamp(timestamp) as datetime
from detections
"""

ADJUST_FOR_DELAY_SQL = """
with o as (select uuid, timestamp, true_label, predicted_anomaly,
                  row_number() over (partition by uuid order by timestamp, value nulls last,
                                     predicted_anomaly nulls last) as rn
           from detections),
r as (select *, case when true_label = 1
                     then rn - row_number() over (partition by uuid, true_label = 1 order by rn) end as g
      from o),
s as (select *, rn - min(rn) over (partition by uuid, g) as k from r),
h as (select *, max(case when true_label = 1 and k <= 7 and predicted_anomaly = 1 then 1 else 0 end)
                  over (partition by uuid, g) as hit
      from s)
select uuid, timestamp, true_label, predicted_anomaly,
       case when true_label = 1 then hit else predicted_anomaly end as adjusted
from h
"""

CONFUSION_MATRIX_SQL = """
select count(*) filter (where true_label = 0 and predicted_anomaly = 0) as tn,
       count(*) filter (where true_label = 0 and predicted_anomaly = 1) as fp,
       count(*) filter (where true_label = 1 and predicted_anomaly = 0) as fn,
       count(*) filter (where true_label = 1 and predicted_anomaly = 1) as tp
from detections
"""

OVERALL_METRICS_SQL = """
with c as (""" + CONFUSION_MATRIX_SQL + """),
p as (select *, case when tp + fp > 0 then tp / (tp + fp) else 0 end as precision,
                case when tp + fn > 0 then tp / (tp + fn) else 0 end as recall from c)
select precision, recall,
       case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1,
       tp + fn as true_anomalies, tp + fp as detected, fp as false_alarms
from p
"""

# per-series scores, the base of the report tables
SERIES_METRICS_SQL = """
with c as (select uuid, count(*) as num_points, sum(true_label) as true_anomalies,
                  sum(predicted_anomaly) as detected_anomalies,
                  count(*) filter (where true_label = 1 and predicted_anomaly = 1) as tp,
                  count(*) filter (where true_label = 0 and predicted_anomaly = 1) as fp,
                  count(*) filter (where true_label = 1 and predicted_anomaly = 0) as fn,
                  min(timestamp) as t0
           from detections group by uuid),
first_thr as (select d.uuid, min(d.threshold) as threshold
              from detections d join c on d.uuid = c.uuid and d.timestamp = c.t0 group by d.uuid),
p as (select c.*, case when tp + fp > 0 then tp / (tp + fp) else 0 end as precision,
             case when tp + fn > 0 then tp / (tp + fn) else 0 end as recall from c)
select p.uuid, num_points, true_anomalies, detected_anomalies, precision, recall,
       case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1_score,
       fp as false_positive, fn as false_negative, first_thr.threshold,
       true_anomalies / num_points as anomaly_ratio, detected_anomalies / num_points as detection_rate
from p left join first_thr on p.uuid = first_thr.uuid
"""

MACRO_METRICS_SQL = """
select count(*) as series, avg(f1_score) as mean_f1, max(f1_score) as max_f1, min(f1_score) as min_f1
from (""" + SERIES_METRICS_SQL + """)
"""

LEADERBOARD_SQL = """
select cast(row_number() over (order by f1_score desc, uuid) as int) as rank, uuid, num_points, f1_score,
       precision, recall
from (""" + SERIES_METRICS_SQL + """) where num_points > 10
order by f1_score desc, uuid limit 20
"""

REPRESENTATIVE_SERIES_SQL = """
with s as (select uuid, f1_score, row_number() over (order by f1_score desc, uuid) - 1 as r,
                  count(*) over () as n
           from (""" + SERIES_METRICS_SQL + """)),
roles as (select 'best' as role, 0 as r union all
          select 'middle', (select max(n) // 2 from s) union all
          select 'worst', (select max(n) - 1 from s))
select role, uuid, f1_score from roles join s on roles.r = s.r
"""

METRIC_DISTRIBUTION_SQL = """
with s as (""" + SERIES_METRICS_SQL + """),
b as (select min(f1_score) as lo, max(f1_score) as hi from s),
binned as (select case when hi = lo then 1
                       else least(cast(floor(20 * (f1_score - lo) / (hi - lo)) as int) + 1, 20) end as bin
           from s, b),
bins as (select cast(unnest(range(1, 21)) as int) as bin)
select bins.bin, lo + (bins.bin - 1) * (hi - lo) / 20 as bin_low, lo + bins.bin * (hi - lo) / 20 as bin_high,
       (select count(*) from binned where binned.bin = bins.bin) as series
from bins, b
"""

SERIES_OVERLAY_SQL = """
with p as (select uuid, count(*) as points, avg(threshold) as mean_threshold from detections group by uuid)
select d.uuid, d.timestamp, d.value, d.true_label, d.predicted_anomaly, p.mean_threshold, p.points
from detections d join p on d.uuid = p.uuid where p.points >= 10
"""

DETECTION_RATE_DENSITY_SQL = """
with m as (select sum(predicted_anomaly) / count(*) as x from detections group by uuid),
s as (select min(x) as lo, max(x) as hi, count(*) as n, stddev_samp(x) * pow(count(*), -0.2) as b from m having count(*) > 1 and max(x) > min(x)),
p as (select cast(i as int) as point, lo - 3 * b + (i - 1) * (hi - lo + 6 * b) / 199 as place, b from s, range(1, 201) r(i))
select point, place as detection_rate, avg(exp(-pow((place - x) / b, 2) / 2) / (b * sqrt(2 * pi()))) as density from p, m group by all
"""
