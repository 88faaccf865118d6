"""The calibration threshold equals the sorted scores' entry, ties included."""

from __future__ import annotations

import math
import random

import pytest

from kpiwatch.operators.detect import calibration_threshold, order_statistic


@pytest.fixture(scope="module")
def scores():
    draw = random.Random(8)
    return {
        "continuous": [draw.expovariate(1) for _ in range(60_000)],
        "ties": [float(draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(30_000)],
        "ties at the threshold": [1.0] * 900 + [5.0] * 90 + [9.0] * 10,
        "constant": [4.0] * 77,
        "signs": [draw.gauss(0, 1e6) for _ in range(501)],
        "one": [3.0],
        "two": [3.0, -3.0],
        None: [1.0, 2.0, 3.0],
    }


@pytest.mark.parametrize("level", [0.98, 0.5, 0.0, 0.9999, 1.25])
def test_threshold_equals_the_sorted_entry(spark, scores, level):
    rows = [(name, value) for name, values in scores.items() for value in values]
    random.Random(9).shuffle(rows)
    table = spark.createDataFrame(rows, "kpi_id string, score double")
    found = {row["_series"]: (row["n"], row["t"]) for row in order_statistic(table, level=level).collect()}
    share = level - math.floor(level)
    assert found == {name: (len(v), sorted(v)[math.floor(len(v) * share)]) for name, v in scores.items()}


def test_every_score_keeps_its_row(spark):
    table = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), (None, 3.0)], "kpi_id string, score double")
    found = calibration_threshold(table).select("kpi_id", "score", "t", "n").collect()
    assert sorted(map(str, map(tuple, found))) == ["('a', 1.0, 1.0, 2)", "('a', 1.0, 1.0, 2)", "('b', 2.0, 2.0, 1)", "(None, 3.0, 3.0, 1)"]
    assert order_statistic(table.where("false")).count() == 0
