"""Fault reports and tuning runs against one run of the plain steps for each experiment or risk."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from kpiwatch.operators import clean, detect
from kpiwatch.plans import experiments, kpi
from kpiwatch.session import read_table


def test_each_experiment_is_judged_by_itself(spark, medium, scratch_dir):
    samples, faults = (read_table(spark, medium, name) for name in ("metric_samples", "fault_windows"))
    expected = {}
    for fault in faults.collect():
        cleaned = clean.clean_samples(samples, faults, fault.experiment_id)
        table = clean.to_kpi_table(cleaned, "metric").cache()
        rows, counts = defaultdict(list), {}
        for r in table.groupBy("metric", "kpi_id").agg(F.min("is_test").alias("test"), F.max("label").alias("label")).collect():
            if r.test == 0 and r.label == 1:
                counts[r.kpi_id] = r.metric
                rows[r.metric].append(r.kpi_id)
        first, false = {}, defaultdict(int)
        for r in detect.detect_one_step(table.drop("metric"), noise=experiments.NOISE).where("alarm = 1").collect():
            if r.label == 1:
                first[r.kpi_id] = min(r.timestamp, first.get(r.kpi_id, r.timestamp))
            elif r.kpi_id in counts:
                false[counts[r.kpi_id]] += 1
        start = int(fault.fault_start.timestamp())
        for metric, ids in rows.items():
            delays = [first[i] - start for i in ids if i in first]
            expected[fault.experiment_id, metric] = (len(ids), len(delays), min(delays, default=None), false[metric])
    found = experiments.report_fault_detection(spark, medium, scratch_dir)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected
    assert any(x[1] for x in expected.values())
    written = {r.experiment_id for r in spark.read.parquet(f"{scratch_dir}/detections").select("experiment_id").distinct().collect()}
    assert {x[0] for x in expected} <= written


def test_runs_at_two_risks_equal_single_runs(spark, small, scratch_dir):
    found = {r.q: r for r in kpi.tune_detector(spark, small, out_dir=scratch_dir).collect()}
    assert sorted(found) == [0.001, 0.003]
    saved = spark.read.parquet(f"{scratch_dir}/detections")
    for q, scores in found.items():
        walked = detect.detect_two_step(read_table(spark, small, "kpi_long"), q=q)
        single = kpi.pooled_scores(kpi.detections_from_walk(walked, 7)).first()
        assert single.asDict() == {name: scores["points" if name == "test_points" else name] for name in single.asDict()}
        assert saved.where(F.col("q") == q).count() == scores.points > 0
