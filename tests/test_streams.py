"""Streams against their batch counterparts: equal results for a whole table, for the
same rows cut into several micro-batches, and after a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiwatch.operators import detect, monitoring
from kpiwatch.plans import streams
from kpiwatch.sources import files
from kpiwatch.streaming import runner, stateful, windows


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _chunks(spark, df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``, one write after another, so the file
    source reads them in that order, one per micro-batch."""
    ranked = df.withColumn("_r", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_r") == i).drop("_r").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_cart_stream_counts_out_of_order_events(spark, scratch_dir):
    # made-up events for the test; the empty_cart arrives after a later add
    rows = [(1, "u", "add_item", "p1", 2), (3, "u", "add_item", "p2", 1), (2, "u", "empty_cart", None, None)]
    ddl = "seq long, user_id string, action string, product_id string, quantity int"
    folder = f"{scratch_dir}/ev"
    for r in rows:  # one file per event, read one per micro-batch in this order
        spark.createDataFrame([r], ddl).coalesce(1).write.mode("append").parquet(folder)
    run = runner.new_stream_run(spark, "t_cart_late")
    got = streams.cart_state_stream(spark, folder, run, max_files_per_trigger=1).orderBy("product_id").collect()
    assert [(r.product_id, r.quantity, r.items) for r in got] == [("p1", 2, 2), ("p2", 1, 2)]
    assert streams.late_rows(spark, run) == 1


def test_cart_step_makes_one_plain_frame_per_user():
    """Made-up events of one user, in two frames and out of order; a product is added before and after a reset."""
    class State:
        exists, get = True, (5, ["old"], [9])

        def update(self, value):
            self.new = value

    frames = [pd.DataFrame({"user_id": "u", "seq": seq, "product_id": products, "added": added}) for seq, products, added in [
        ([9, 4, 7], ["a", "late", "a"], [2, 1, 3]), ([6, 8, 9, 10, 5], [None, "b", "a", None, "gone"], [0, 4, 2, -1, 1])]]
    state = State()
    (out,) = stateful._cart_step(("u",), iter(frames), state)
    assert state.new == (10, ["a", "b"], [7, 4])
    assert out.values.tolist() == [["u", "a", 7, 2, "item", None], ["u", "b", 4, 2, "item", None], ["u", None, None, None, "late", 1]]
    # pandas keeps one type of column in one block, which is cheap to make and to join
    assert set(out.dtypes) == {np.dtype(object)}


def test_threshold_stream_equals_batch(spark, small):
    path = os.path.join(small, "kpi_points.parquet")
    kpi = files.read_kpi(spark, path)
    expected = detect.adaptive_threshold(kpi)
    run = runner.new_stream_run(spark, "t_thr")
    _same(streams.threshold_stream(spark, path, run), expected)


@pytest.mark.parametrize("cuts", [2, 5])
def test_detections_do_not_depend_on_the_cut(spark, scratch_dir, cuts):
    """A made-up series whose rows arrive shuffled within half a day, cut in several ways."""
    rng = random.Random(cuts)
    rows = [(10**9 + 600 * i, rng.gauss(10, 1) + 40 * (i % 97 == 5), 0, "s", 0, int(i >= 500)) for i in range(900) for _ in range(1 + (i % 60 == 0))]
    kpi = spark.createDataFrame(rows, "timestamp long, value double, label int, kpi_id string, missing int, is_test int")
    arrival = kpi.withColumn("_at", F.col("timestamp") + F.pmod(F.xxhash64("timestamp", "value"), F.lit(43200)))
    folder = f"{scratch_dir}/kpi"
    ranked = arrival.withColumn("_file", F.ntile(cuts).over(Window.orderBy("_at"))).drop("_at").cache()
    run, whole = runner.new_stream_run(spark, "t_cut"), runner.new_stream_run(spark, "t_detect_cut")
    for i in range(1, cuts + 1):
        ranked.filter(F.col("_file") == i).drop("_file").coalesce(1).write.mode("append").parquet(folder)
    _same(streams.threshold_stream(spark, folder, run, max_files_per_trigger=1), detect.adaptive_threshold(kpi))
    # a restart from the checkpoint changes nothing
    _same(streams.threshold_stream(spark, folder, run, max_files_per_trigger=1), detect.adaptive_threshold(kpi))
    got = streams.detect_stream(spark, folder, whole, max_files_per_trigger=1).filter("detector = 'one_step'")
    columns = ["timestamp", "value", "alarm", "status"]
    _same(got.select(columns), detect.detect_one_step(kpi).select(columns))
    assert streams.late_rows(spark, run) == streams.late_rows(spark, whole) == 0


def _counter_samples(spark, start_s: int = 0):
    """A made-up error counter for two services: 'cart' fails fast for eight minutes."""
    base = dt.datetime(2024, 5, 6, 8, 0, start_s)
    rows, v1, v2 = [], 0.0, 0.0
    for k in range(80):
        ts = base + dt.timedelta(seconds=15 * k, milliseconds=7 * (k % 3))
        v1 += 30.0 if 8 <= k < 40 else 1.0
        v2 += 2.0
        if k == 60:
            v1 = 0.0  # a counter reset
        for name, v in (("cart", v1), ("user", v2)):
            rows.append((ts, v, "http_requests_total",
                         {"__name__": "http_requests_total", "name": name, "status_code": "500", "instance": "a"}))
    return spark.createDataFrame(rows, "timestamp timestamp, value double, metric string, labels map<string,string>")


def test_alert_stream_equals_batch(spark, scratch_dir):
    samples = _counter_samples(spark)
    expected = monitoring.sustained_alerts(samples)
    assert expected.count() == 1
    folder = f"{scratch_dir}/samples"
    samples.coalesce(1).write.parquet(folder)
    run = runner.new_stream_run(spark, "t_alert")
    _same(streams.sustained_alerts_stream(spark, folder, run), expected)
    folder2 = _chunks(spark, samples, ["timestamp"], 4, f"{scratch_dir}/samples_cut")
    run2 = runner.new_stream_run(spark, "t_alert_cut")
    _same(streams.sustained_alerts_stream(spark, folder2, run2, max_files_per_trigger=1), expected)


def test_counter_rate_stream_matches_sql(spark, small):
    path = os.path.join(small, "metric_samples.parquet")
    run = runner.new_stream_run(spark, "t_rate")
    got = streams.counter_rate_stream(spark, path, run).select(
        "metric", F.to_json(F.map_entries("labels")).alias("labels"), "window_start", "rate").toPandas()
    sql = f"""
    with s as (select metric, labels, timestamp, max(value) v from '{path}'
               where value is not null and isfinite(value) group by all),
    w as (select s.*, unnest(generate_series(0, 3)) k from s),
    x as (select metric, labels, time_bucket(interval 15 second, timestamp) - k * interval 15 second ws,
                 timestamp, v from w),
    y as (select *, lag(v) over (partition by metric, labels, ws order by timestamp) pv from x),
    z as (select metric, labels, ws, count(*) n,
                 sum(case when pv is null then 0 when v >= pv then v - pv else v end) inc,
                 epoch(max(timestamp)) - epoch(min(timestamp)) span from y group by all)
    select metric, ws, inc / span rate, n from z where n >= 2
    """
    want = duckdb.sql(sql).df()
    assert len(got) == len(want)
    assert sorted(got["rate"]) == pytest.approx(sorted(want["rate"]), rel=1e-6, abs=1e-9)


def test_detect_stream_matches_batch_detectors(spark, small):
    path = os.path.join(small, "kpi_points.parquet")
    run = runner.new_stream_run(spark, "t_detect")
    got = streams.detect_stream(spark, path, run).cache()
    kpi = files.read_kpi(spark, path)
    cols = ["kpi_id", "timestamp", "score", "alarm", "status"]
    for name, batch in (("one_step", detect.detect_one_step(kpi)), ("two_step", detect.detect_two_step(kpi))):
        mine = got.filter(F.col("detector") == name)
        assert mine.count() == batch.count()
        j = mine.select(*cols).alias("a").join(batch.select(*cols).alias("b"), ["kpi_id", "timestamp"])
        assert j.count() == batch.count()
        # scores agree up to summation order; a strict comparison may flip on that noise
        bad = j.filter(~((F.col("a.score").isNull() & F.col("b.score").isNull())
                         | (F.abs(F.col("a.score") - F.col("b.score")) <= 1e-9 * (F.abs(F.col("b.score")) + 1))))
        assert bad.count() == 0
        assert j.filter(F.col("a.alarm") != F.col("b.alarm")).count() <= max(2, batch.count() // 1000)


def test_samples_stream_equals_collection_job(spark, small):
    from kpiwatch.plans import samples as sample_jobs
    from kpiwatch.session import read_table

    run = runner.new_stream_run(spark, "t_samples")
    got = streams.collect_stream(spark, os.path.join(small, "range_responses.parquet"),
                                 read_table(spark, small, "metric_catalog"), read_table(spark, small, "fault_windows"),
                                 run)
    want = sample_jobs.collect_samples_table(spark, small).drop("is_train")
    fix = lambda df: df.select(*want.columns).withColumn("labels", F.array_sort(F.map_entries("labels")))
    _same(fix(got), fix(want))


def test_samples_stream_takes_the_latest_fetch_in_any_cut(spark, small, scratch_dir):
    """Made-up responses repeat two points with other values; an older fetch arrives last."""
    from kpiwatch.session import read_table

    start = dt.datetime(2025, 6, 7, 12)
    body = '{"status":"success","data":{"resultType":"matrix","result":[{"metric":{"instance":"a"},"values":[[%d,"%d"]]}]}}'
    fetches = [(0, 100, 1), (40, 100, 2), (20, 100, 3), (60, 200, 4), (50, 200, 5)]
    schema = spark.read.parquet(os.path.join(small, "range_responses.parquet")).schema
    rows = [(i, "up", "up", start, start, 15, start + dt.timedelta(minutes=m), 200, 1, body % (t, v)) for i, (m, t, v) in enumerate(fetches)]
    tables = [read_table(spark, small, name) for name in ("metric_catalog", "fault_windows")]
    for cut in (1, 5):
        folder = f"{scratch_dir}/fetches{cut}"
        for i in range(0, len(rows), len(rows) // cut):
            spark.createDataFrame(rows[i : i + len(rows) // cut], schema).coalesce(1).write.mode("append").parquet(folder)
        got = streams.collect_stream(spark, folder, *tables, runner.new_stream_run(spark, "t_fetch"), max_files_per_trigger=1)
        assert sorted(r.value for r in got.collect()) == [2.0, 4.0]


def test_alert_stream_on_a_grid_not_aligned_to_the_epoch(spark, scratch_dir):
    samples = _counter_samples(spark, start_s=7)
    expected = monitoring.sustained_alerts(samples)
    assert expected.count() == 1
    folder = f"{scratch_dir}/samples7"
    samples.coalesce(1).write.parquet(folder)
    run = runner.new_stream_run(spark, "t_alert7")
    origin = int(dt.datetime(2024, 5, 6, 8, 0, 7, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    _same(streams.sustained_alerts_stream(spark, folder, run, origin_us=origin), expected)


def test_counter_rate_keeps_each_sample_about_once(spark, scratch_dir):
    samples = spark.range(480).select(
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 15).alias("timestamp"), F.col("id").cast("double").alias("value"),
        F.lit("requests_total").alias("metric"), F.create_map(F.lit("pod"), F.lit("a")).alias("labels"))
    samples.coalesce(1).write.parquet(f"{scratch_dir}/counter")
    # the last sample lies within a block
    rates = streams.counter_rate_stream(spark, f"{scratch_dir}/counter", runner.new_stream_run(spark, "t_counter_rate"))
    assert rates.count() == 481 and rates.where("abs(rate - 1 / 15d) > 1e-12").count() == 0
    run = runner.new_stream_run(spark, "t_counter_state")
    source = runner.table_stream(spark, f"{scratch_dir}/counter", run, lambda d: d["timestamp"])
    out = windows.counter_rate_windows(source)
    progress = runner.drain(spark, out, run, runner.batch_writer(run.output), delay_s=300, margin_s=1800)
    # two hours of one series take a state row per block, not one per window
    assert max(s["numRowsTotal"] for p in progress for s in p["stateOperators"]) <= 10


def test_counter_rate_groups_samples_by_a_short_key(spark, scratch_dir):
    """Samples are sorted by their grouping columns, so these hold no label sets."""
    samples = _counter_samples(spark)
    samples.coalesce(1).write.parquet(f"{scratch_dir}/short")
    source = runner.table_stream(spark, f"{scratch_dir}/short", runner.new_stream_run(spark, "t_short"), lambda d: d["timestamp"])
    node = windows.counter_rate_windows(source)._jdf.queryExecution().analyzed()
    while node.nodeName() != "Aggregate":
        node = node.children().apply(0)
    keys = [node.groupingExpressions().apply(i) for i in range(node.groupingExpressions().size())]
    assert sorted(k.dataType().typeName() for k in keys) == ["binary", "struct"]
