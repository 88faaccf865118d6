"""Queries whose result is bounded rather than fixed, checked against brute force:
approximate counts and quantiles within their stated error, and seeded choices."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from kpiwatch.plans import samples


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_approx_distinct_series_within_five_percent(spark, request, scale):
    tables = request.getfixturevalue(scale)
    got = {r.metric: (r.rows, r.series) for r in samples.approx_distinct_series(spark, tables).collect()}
    path = os.path.join(tables, "metric_samples.parquet")
    exact = duckdb.sql(f"select metric, count(*), count(distinct list_sort(map_entries(labels))) "
                       f"from '{path}' group by metric").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for metric, rows, series in exact:
        assert got[metric][0] == rows
        if series < 100:
            assert got[metric][1] == series
        else:
            assert abs(got[metric][1] - series) <= 0.05 * series
