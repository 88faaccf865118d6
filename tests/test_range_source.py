"""The range-query source against a recorded server: slicing, retries and parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from kpiwatch.sources import ranges, responses


def _read(spark, metrics, **extra):
    ranges.register(spark)
    opts = {"url": "http://recorded", "metrics": ",".join(metrics), "start": "0", "end": "7200",
            "slice_s": "3600", "backoff_s": "0", "transport": "tests.recorded_server:transport"}
    opts.update(extra)
    return spark.read.format("metric_ranges").options(**opts).load()


def test_one_partition_per_metric_and_slice():
    parts = ranges.plan_slices(["a", "b"], 0, 7200, 3600)
    assert [(p.metric, p.start, p.end) for p in parts] == [("a", 0, 3600), ("a", 3600, 7200),
                                                            ("b", 0, 3600), ("b", 3600, 7200)]


def test_retries_then_flattens(spark):
    df = _read(spark, ["up", "flaky_total", "broken_total"], max_retries="3", fail_on_error="false").cache()
    got = {(r.metric, r.http_status, r.attempt) for r in df.select("metric", "http_status", "attempt").collect()}
    assert ("up", 200, 1) in got
    assert ("flaky_total", 200, 3) in got
    assert ("broken_total", 500, 3) in got
    flat = responses.flatten_samples(df.withColumn("response_id", F.monotonically_increasing_id()))
    # two slices of 241 points each per answering metric; the failed one yields nothing
    assert flat.filter(F.col("metric") == "up").count() == 2 * 241
    assert flat.filter(F.col("metric") == "broken_total").count() == 0


def test_a_lost_range_fails_the_read(spark):
    import pytest

    with pytest.raises(Exception):
        _read(spark, ["broken_total"], max_retries="1").collect()
