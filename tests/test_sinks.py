"""Writers round-trip through a fresh folder; per-metric tables stack by name."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kpiwatch.operators import clean
from kpiwatch.sources import files


def test_kpi_table_round_trip_in_order(spark, small, scratch_dir):
    kpi = files.read_kpi(spark, os.path.join(small, "kpi_points.parquet"))
    out = f"{scratch_dir}/kpi"
    files.write_kpi(kpi, out)
    back = files.read_kpi(spark, out)
    assert back.exceptAll(kpi).count() == 0 and kpi.exceptAll(back).count() == 0
    rows = [(r.kpi_id, r.timestamp) for r in spark.read.parquet(out).select("kpi_id", "timestamp").collect()]
    assert rows == sorted(rows)


def test_csv_kpi_table_with_text_header(spark, scratch_dir):
    path = f"{scratch_dir}/kpi.csv"
    with open(path, "w") as fh:  # a made-up table in the text layout, flags written as floats
        fh.write("timestamp,value,label,KPI ID,missing,is_test\n0,1.5,0,a,0,0\n60,NaN,1.0,a,1.0,1\n")
    got = files.read_kpi(spark, path).orderBy("timestamp").collect()
    assert [(r.timestamp, r.value, r.label, r.kpi_id, r.missing, r.is_test) for r in got] == [
        (0, 1.5, 0, "a", 0, 0), (60, None, 1, "a", 1, 1)]


def test_samples_by_metric_rewrite_replaces_only_their_metrics(spark, small, scratch_dir):
    samples = spark.read.parquet(os.path.join(small, "metric_samples.parquet")).select(
        "timestamp", "value", "metric", "series_id")
    out = f"{scratch_dir}/samples"
    files.write_samples(samples, out)
    files.write_samples(samples.filter(F.col("metric") == samples.first().metric), out)
    back = spark.read.parquet(out).select("timestamp", "value", "metric", "series_id")
    assert back.exceptAll(samples).count() == 0 and samples.exceptAll(back).count() == 0


def test_run_results_side_by_side(spark, scratch_dir):
    # made-up results of two runs with different parameters
    det = spark.createDataFrame([("s", 1, 1)], "uuid string, timestamp long, predicted_anomaly int")
    scores = spark.createDataFrame([(0.5,)], "f1 double")
    root = f"{scratch_dir}/runs"
    files.write_run_results(det, scores, root, {"estimator": "mom", "q": 0.003})
    files.write_run_results(det, scores, root, {"estimator": "mom", "q": 0.001})
    files.write_run_results(det, scores, root, {"estimator": "mom", "q": 0.003})
    got = spark.read.parquet(f"{root}/scores").groupBy("q").count().orderBy("q").collect()
    assert [(str(r.q), r["count"]) for r in got] == [("0.001", 1), ("0.003", 1)]


def test_union_metrics_fills_absent_label_columns(spark):
    a = spark.createDataFrame([(1.0, "m1", "p")], "value double, metric string, pod string")
    b = spark.createDataFrame([(2.0, "m2", "x")], "value double, metric string, app string")
    got = clean.union_metrics([a, b]).orderBy("metric").collect()
    assert [(r.metric, r.pod, r.app) for r in got] == [("m1", "p", None), ("m2", None, "x")]
