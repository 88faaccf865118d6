"""Counter rates by short series keys: label sets stay apart, and sorted rows don't carry them."""

from __future__ import annotations

import datetime as dt

from kpiwatch.operators import monitoring

START = dt.datetime(2024, 5, 6, 8)
SCHEMA = "timestamp timestamp, value double, metric string, labels map<string,string>"


def _at(seconds: int) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def _windows(node):
    if node.nodeName() == "Window":
        yield node
    for i in range(node.children().size()):
        yield from _windows(node.children().apply(i))


def test_counter_rate_keeps_odd_series_apart(spark):
    """Made-up series that differ only in missing parts; each grows at its own rate."""
    series = [("m", {"a": "1", "b": "2"}), (None, {"a": "1", "b": "2"}), ("m", None), ("m", {}), ("m", {"a": None, "b": "1"}),
              ("m", {"a": "1", "b": None}), ("m", {"a": "1"}), ("m", {"a": ""}), ("m", {"a": '1","b":"2'})]
    rows = [(_at(10 * k), float(10 * k * (i + 1)), *s) for i, s in enumerate(series) for k in range(3)]
    got = monitoring.counter_rate(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(repr(s), _at(10 * k), float(i + 1)) for i, s in enumerate(series) for k in (1, 2)]
    assert sorted((repr((r.metric, r.labels)), r.timestamp, r.rate) for r in got) == sorted(want)


def test_counter_rate_of_repeated_times_resets_and_label_order(spark):
    one, other = {"a": "1", "b": "2"}, {"b": "2", "a": "1"}
    values = [(0, 5.0, one), (10, 7.0, other), (10, 9.0, one), (10, 9.0, one), (20, 3.0, other), (20, float("nan"), one),
              (30, float("inf"), one), (30, None, one), (80, 4.0, one), (79, 3.0, other)]
    got = monitoring.counter_rate(spark.createDataFrame([(_at(s), v, "m", lb) for s, v, lb in values], SCHEMA)).collect()
    # 20 s and earlier are not within a minute of 80 s
    assert sorted((r.timestamp, r.rate) for r in got) == [
        (_at(10), 4 / 10), (_at(20), 7 / 20), (_at(79), 0.0), (_at(80), 1.0)]


def test_counter_rate_sorts_rows_without_label_sets(spark):
    rates = monitoring.counter_rate(spark.createDataFrame([(START, 1.0, "m", {"a": "1"})], SCHEMA))
    windows = [*_windows(rates._jdf.queryExecution().optimizedPlan())]
    assert windows and not any("labels" in w.child().output().mkString(",") for w in windows)


def test_counter_rate_of_single_samples_can_be_filtered(spark):
    rows = [(START, 1.0, "m", {"a": str(i)}) for i in range(20)] + [(_at(10), 6.0, "m", {"a": "0"})]
    rates = monitoring.counter_rate(spark.createDataFrame(rows, SCHEMA))
    assert [r.rate for r in rates.filter("not isnan(rate) and rate > 0").collect()] == [0.5]
