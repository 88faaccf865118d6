"""Worked cases for the detector's exact rules, on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kpiwatch.functions import spot
from kpiwatch.operators import detect, evaluate

KPI_DDL = "timestamp long, value double, label int, kpi_id string, missing int, is_test int"


def kpi(spark, rows):
    return spark.createDataFrame(rows, KPI_DDL)


def test_tail_model_and_adaptive_walk(spark):
    train = [(i, float(i), 0, "a", 0, 0) for i in range(1, 201)]
    test = [(201, 100.0, 0, "a", 0, 1), (202, 500.0, 0, "a", 0, 1), (203, 199.0, 0, "a", 0, 1)]
    df = kpi(spark, train + test)
    model = detect.tail_threshold(df, q=0.003).collect()[0]
    assert model.t == 197.0 and model.peaks == 3
    assert model.gamma == pytest.approx(-1.5) and model.sigma == pytest.approx(5.0)
    assert model.z == pytest.approx(200.035191, abs=1e-6)
    out = detect.adaptive_threshold(df, q=0.003).orderBy("timestamp").collect()
    assert [r.alarm for r in out] == [0, 1, 0]
    assert [r.n for r in out] == [201, 201, 202]
    assert out[0].alarm_threshold == pytest.approx(200.035191, abs=1e-6)
    assert out[2].alarm_threshold == pytest.approx(199.774986, abs=1e-6)


@pytest.mark.parametrize("distinct,peaks", [(50, 0), (100, 1), (101, 2)])
def test_peak_counts(spark, distinct, peaks):
    df = kpi(spark, [(i, float(i), 0, "a", 0, 0) for i in range(distinct)])
    assert detect.tail_threshold(df).collect()[0].peaks == peaks


def test_state_machine_matches_model():
    st = spot.SpotState.from_model(197.0, 200, 3, 2.0, 2.0)
    assert st.z == pytest.approx(200.035191, abs=1e-6)
    assert [st.step(x) for x in (100.0, 500.0, 199.0)] == [0, 1, 0]
    assert st.n == 202 and st.nt == 4


def test_first_element_max_keeps_leading_nan():
    assert math.isnan(spot.first_element_max([math.nan, 1.0, 2.0]))
    assert spot.first_element_max([1.0, math.nan, 2.0]) == 2.0


def test_delay_adjustment_and_scores(spark):
    labels = [0, 1, 1, 1, 0, 1, 1, 1]
    alarms = [1, 0, 1, 0, 0, 0, 0, 1]
    df = spark.createDataFrame([("s", i, float(i), labels[i], alarms[i]) for i in range(8)],
                               "uuid string, timestamp long, value double, true_label int, predicted_anomaly int")
    adj = evaluate.adjust_for_delay(df, delay=1).orderBy("timestamp")
    assert [r.adjusted for r in adj.collect()] == [1, 1, 1, 1, 0, 0, 0, 0]
    again = evaluate.adjust_for_delay(adj.drop("predicted_anomaly").withColumnRenamed("adjusted", "predicted_anomaly"),
                                      delay=1)
    assert [r.adjusted for r in again.orderBy("timestamp").collect()] == [1, 1, 1, 1, 0, 0, 0, 0]
    scored = adj.drop("predicted_anomaly").withColumnRenamed("adjusted", "predicted_anomaly")
    cm = evaluate.confusion_matrix(scored).collect()[0]
    assert (cm.tp, cm.fp, cm.fn, cm.tn) == (3, 1, 3, 1)
    o = evaluate.overall_metrics(scored).collect()[0]
    assert (o.precision, o.recall) == (0.75, 0.5) and o.f1 == pytest.approx(0.6)


def test_published_counts_give_published_scores(spark):
    counts = spark.createDataFrame([(39933, 5711, 14627)], "tp long, fp long, fn long")
    s = evaluate.scores_from_counts(counts).collect()[0]
    assert s.precision == pytest.approx(0.8748795022346858, abs=1e-12)
    assert s.recall == pytest.approx(0.7319098240469208, abs=1e-12)
    assert s.f1 == pytest.approx(0.7970340505369047, abs=1e-12)
