"""The KPI preparation and its detections sort and move the rows no more often than needed."""

from __future__ import annotations
from kpiwatch.plans import kpi as plans

SCHEMA = "timestamp long, value double, label int, kpi_id string, missing int, is_test int"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(spark):
    """A made-up series with a gap and a repeated time."""
    times = [i for i in range(400) if i not in (50, 51, 52)] + [60]
    return spark.createDataFrame([(i * 3600, float(i % 24), 0, "a", 0, int(i >= 200)) for i in times], SCHEMA)


def test_detections_are_dealt_by_series_only(spark):
    found = plans.kpi_detections(_rows(spark))
    after_walk = _plan(found).split("MapInArrow")[0]
    assert after_walk.count("Exchange hashpartitioning") == 1
    assert found.count() == 200
