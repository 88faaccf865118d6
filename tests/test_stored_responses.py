"""Stored responses, made up for these tests: how their points are dealt and put together."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from kpiwatch.sources import responses

SCHEMA = "response_id long, metric string, fetched_at timestamp, http_status int, body string"
NOON = 1_715_256_000


def _response(number: int, minute: int, points: list) -> tuple:
    body = {"status": "success", "data": {"resultType": "matrix", "result": [{"metric": {"pod": "a"}, "values": points}]}}
    return number, "up", dt.datetime(2024, 5, 9, 13, minute), 200, json.dumps(body)


def test_responses_of_one_file_are_parsed_in_many_tasks(spark):
    stored = spark.createDataFrame([_response(i, 0, [[NOON + i, "1"]]) for i in range(40)], SCHEMA).coalesce(1)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert responses.flatten_samples(stored).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_an_hour_of_a_series_is_one_row_with_the_latest_values(spark):
    first = [[NOON + 15 * i, str(i)] for i in range(480)]
    again = [[NOON + 15 * i, "-1"] for i in range(230, 250)] + [[NOON + 3600, "NaN"], [NOON, "none"], [None, "1"], [NOON]]
    stored = spark.createDataFrame([_response(2, 5, again), _response(7, 1, first)], SCHEMA)
    merged = responses.latest_points(responses.series_hours(stored)).collect()
    assert sorted(len(r.points) for r in merged) == [240, 240]
    found = {int(p.timestamp.timestamp()) - NOON: p.value for r in merged for p in r.points}
    expected = {15 * i: -1.0 if 230 <= i < 250 else float(i) for i in range(480)} | {3600: None}
    # Two values of one time in one fetch: either may stay.
    assert found.pop(3600) in (None, -1.0) and expected.pop(3600) is None
    assert found == expected
