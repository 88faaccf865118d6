"""Missing ranges of a collection run, on made-up responses."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kpiwatch.operators.coverage import missing_ranges
from kpiwatch.sources.responses import succeeded

SCHEMA = "metric string, query string, range_start timestamp, range_end timestamp, http_status int, body string"
GOOD = '{"status":"success","data":{"result":[]}}'


def hour(n: int) -> dt.datetime:
    return dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc) + dt.timedelta(hours=n)


@pytest.mark.parametrize("body,whole", [
    (GOOD, True), (f" {GOOD}\n", True), (GOOD[:-1], False), (GOOD + " x", False), (GOOD + "}", False), (GOOD + "] x", False),
    (f"{GOOD},{GOOD}", False), (GOOD + ',"a":1', False), ('{"status":"error"}', False), ("", False), (None, False), ("[1]", False),
    ("{'status':'success'}", False), ('{"status":"success","v":NaN}', False), ('{"data":{"status":"success"}}', False),
])
def test_only_whole_successful_bodies_count(spark, body, whole):
    row = spark.createDataFrame([(200, body)], "http_status int, body string")
    assert row.select(succeeded()).collect()[0][0] is whole


def test_gaps_equal_an_hour_by_hour_check(spark):
    draw = random.Random(6)
    rows = []
    for query in "abc":
        for _ in range(25):
            start = draw.randrange(0, 1_000)
            length = draw.choice([0, 1, 20, 60])
            rows.append(("m", query, hour(start), hour(start + length), draw.choice([200, 200, 500]), draw.choice([GOOD, GOOD, GOOD[:9]])))
    rows.append(("m", "never", hour(0), hour(1_060), 503, None))
    first, last = min(r[2] for r in rows), max(r[3] for r in rows)
    want = set()
    for query in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == query]
        good = [r for r in own if r[4] == 200 and r[5] == GOOD]
        open_since, now = None, first
        while now <= last:
            missing = now < last and not any(r[2] <= now < r[3] for r in good)
            if missing and open_since is None:
                open_since = now
            if not missing and open_since is not None:
                failed = any(max(r[2], open_since) < min(r[3], now) for r in own if r not in good)
                want.add((query, open_since, now, int(failed)))
                open_since = None
            now += dt.timedelta(hours=1)
    found = missing_ranges(spark.createDataFrame(rows + rows[:9], SCHEMA))
    seconds = found.select("query", F.unix_seconds("gap_start"), F.unix_seconds("gap_end"), "failed").collect()
    assert sorted(map(tuple, seconds)) == sorted((q, int(a.timestamp()), int(b.timestamp()), f) for q, a, b, f in want)


def test_a_retry_closes_the_gap_and_an_empty_table_has_none(spark):
    rows = [("m", "q", hour(0), hour(1), 200, GOOD), ("m", "q", hour(1), hour(2), 500, "{}"), ("m", "q", hour(1), hour(2), 200, GOOD)]
    assert missing_ranges(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert missing_ranges(spark.createDataFrame([], SCHEMA)).count() == 0
