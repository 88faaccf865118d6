"""Series scored many rows at once, against whole-series windows and single steps."""

from __future__ import annotations

import numpy as np
import pytest

from kpiwatch.functions.spot import SpotState

SCHEMA = "timestamp long, value double, label int, kpi_id string, missing int, is_test int"


@pytest.fixture()
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("mean,m2", [(0.5, 2.0), (3.0, 400.0), (None, None)])
def test_many_scores_at_once_equal_single_steps(mean, m2):
    scores = np.random.default_rng(3).exponential(1.0, 3000)
    scores[::50] = np.nan
    peaks = 0 if mean is None else 9
    one, many = (SpotState.from_model(2.0, 400, peaks, mean, m2) for _ in range(2))
    expected = [(one.step(x), one.z) for x in scores.tolist()]
    alarms, thresholds = many.walk(scores)
    assert alarms.tolist() == [alarm for alarm, _ in expected] and alarms.sum() > 0
    assert [None if z != z else z for z in thresholds.tolist()] == [z for _, z in expected]
    assert many == one
