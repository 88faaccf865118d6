"""Properties of queries whose result is not a fixed table: ranges of injected anomalies,
relabel rules, recovery of a simulated tail, and fills that keep observed values."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiwatch.functions import spot
from kpiwatch.operators import monitoring
from kpiwatch.plans import kpi, samples
from kpiwatch.sources import files


def test_injected_anomalies_stay_in_their_rule_ranges(spark, medium):
    raw = spark.read.parquet(os.path.join(medium, "metric_samples.parquet")).withColumn("_id", F.monotonically_increasing_id())
    out = samples.inject_anomalies(spark, medium)
    again = samples.inject_anomalies(spark, medium)
    assert out.count() == raw.count()
    assert out.select("timestamp", "value", "metric").exceptAll(again.select("timestamp", "value", "metric")).count() == 0
    base = raw.select("timestamp", "metric", F.to_json(F.map_entries("labels")).alias("lk"), F.col("value").alias("v0"))
    got = out.select("timestamp", "metric", F.to_json(F.map_entries("labels")).alias("lk"), "value", "is_fault")
    j = base.dropDuplicates(["timestamp", "metric", "lk"]).join(
        got.dropDuplicates(["timestamp", "metric", "lk"]), ["timestamp", "metric", "lk"])
    rows = j.filter((F.col("is_fault") == 1) & F.col("v0").isNotNull() & ~F.isnan("v0")).collect()
    assert rows
    for r in rows:
        name, v0, v = r.metric.lower(), r.v0, r.value
        if v0 in (float("inf"), float("-inf")):
            continue
        if "memory" in name or "bytes" in name:
            lo, hi = sorted((v0 * 1.1, v0 * 1.3))
        elif "cpu" in name or "seconds" in name:
            lo, hi = v0 + 0.1, v0 + 0.5
        elif "count" in name or "total" in name:
            assert float(v - v0).is_integer() or abs(round(v - v0) - (v - v0)) < 1e-6
            lo, hi = v0 + 1, v0 + 10
        else:
            lo, hi = max(min(v0 * 0.9, v0 * 1.1), 0.0), max(v0 * 0.9, v0 * 1.1, 0.0)
        assert lo - 1e-9 * abs(lo) - 1e-12 <= v <= hi + 1e-9 * abs(hi) + 1e-12, (name, v0, v)
    outside = j.filter(F.col("is_fault") == 0).filter(~F.col("v0").eqNullSafe(F.col("value")) & ~F.isnan("v0"))
    assert outside.count() == 0


def test_relabel_rules_apply_in_order(spark):
    # made-up label sets for the test
    rows = [({"instance": "10.0.0.1:9100", "job": "kubernetes-pods", "k8s.io/app": "cart", "container": "c"},),
            ({"instance": "10.0.0.2", "job": "other", "container": "d"},)]
    df = spark.createDataFrame(rows, "labels map<string,string>").withColumn("value", F.lit(1.0))
    out = monitoring.relabel(df).collect()
    assert len(out) == 1
    assert dict(out[0].labels) == {"instance": "10.0.0.1:9100", "job": "kubernetes-pods", "k8s.io/app": "cart",
                                   "host": "10.0.0.1", "app": "cart"}
    rules = [{"action": "drop", "source_labels": ["job"], "regex": "other"},
             {"action": "replace", "source_labels": ["job", "container"], "separator": "/", "regex": "(.*)/(.*)",
              "target_label": "jc", "replacement": "$2@$1"}]
    got = monitoring.relabel(df, rules).collect()
    assert len(got) == 1 and dict(got[0].labels)["jc"] == "c@kubernetes-pods"


@pytest.mark.parametrize("gamma,sigma", [(0.2, 1.0), (-0.2, 2.0)])
def test_tail_fits_recover_a_simulated_tail(gamma, sigma):
    rng = np.random.default_rng(7)
    u = rng.random(20000)
    y = sigma / gamma * (u ** -gamma - 1)  # generalised Pareto draws, made up for the test
    g, s, _ = spot.mle_fit(y)
    assert g == pytest.approx(gamma, abs=0.05) and s == pytest.approx(sigma, rel=0.08)
    m, v = y.mean(), y.var(ddof=1)
    gm, sm = spot.mom_fit(y.size, m, v * (y.size - 1))
    assert gm == pytest.approx(gamma, abs=0.08) and sm == pytest.approx(sigma, rel=0.1)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_prepared_table_keeps_observed_values_and_fills_every_gap(spark, request, scale):
    tables = request.getfixturevalue(scale)
    raw = files.read_kpi(spark, os.path.join(tables, "kpi_points.parquet"))
    prepared = kpi.prepare_kpi(spark, tables)
    columns = ["kpi_id", "is_test", "timestamp", "label"]
    assert raw.select(columns).exceptAll(prepared.select(columns)).count() == 0
    known = raw.filter(F.col("value").isNotNull()).select(*columns, "value")
    assert known.exceptAll(prepared.select(*columns, "value")).count() == 0
    times = prepared.filter("repeat = 0").groupBy("kpi_id", "is_test", "timestamp").count()
    assert times.filter("count > 1").count() == 0
    # every series part with a known value has none left missing after the fill
    parts_known = prepared.groupBy("kpi_id", "is_test").agg(F.count("value").alias("known"),
                                                            F.count(F.lit(1)).alias("rows"))
    filled = prepared.join(parts_known.filter("known > 0"), ["kpi_id", "is_test"])
    first_known = filled.filter(F.col("value").isNotNull()).groupBy("kpi_id", "is_test").agg(
        F.min("timestamp").alias("t0"))
    holes = filled.join(first_known, ["kpi_id", "is_test"]).filter(
        (F.col("timestamp") > F.col("t0")) & F.col("value").isNull())
    assert holes.count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_mle_reaches_the_likelihood_maximum_on_small_samples(seed):
    rng = np.random.default_rng(seed)
    y = rng.exponential(1.0, size=int(rng.integers(3, 40))) ** rng.uniform(0.3, 2.0)  # made-up peaks
    g, s, ll = spot.mle_fit(y)
    # brute force over a dense grid of theta on both sides of 0, and the exponential case
    neg = -np.logspace(-14, np.log10(1 - 1e-12), 200000) / y.max()
    pos = np.logspace(-14, 14, 400000) / y.mean()
    dense = max(float(np.nanmax(spot._profile(y, neg))), float(np.nanmax(spot._profile(y, pos))),
                spot.gpd_loglik(y, 0.0, float(y.mean())))
    assert ll >= dense - 1e-6 * abs(dense)
