"""Alert grouping and ad matching, checked against their purposes on small tables."""

from __future__ import annotations

import datetime as dt
import os

from kpiwatch.operators import monitoring


def test_alerts_grouped_by_cluster_and_routed_by_severity(spark):
    t = dt.datetime(2024, 5, 6, 8, 0)
    # made-up alerts for the test
    rows = [("shop-a", "cart", t, t + dt.timedelta(minutes=5), None, 3.0),
            ("shop-a", "user", t, t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=9), 2.0),
            ("shop-b", "cart", t, t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=7), 5.0)]
    alerts = spark.createDataFrame(rows, "cluster string, service string, started_at timestamp, fired_at timestamp, "
                                         "resolved_at timestamp, peak_rate double")
    got = {r.cluster: r for r in monitoring.group_alerts(alerts, severity="slack").collect()}
    assert got["shop-a"].alerts == 2 and got["shop-a"].firing == 1 and got["shop-a"].resolved == 1
    assert list(got["shop-a"].services) == ["cart", "user"]
    assert got["shop-b"].last_resolved_at == t + dt.timedelta(minutes=7)
    unrouted = monitoring.group_alerts(alerts, severity="pager", routes=[("slack", "team")]).collect()
    assert {r.receiver for r in unrouted} == {monitoring.DEFAULT_RECEIVER}
    routed = monitoring.group_alerts(alerts, severity="slack", routes=[("slack", "team")]).collect()
    assert {r.receiver for r in routed} == {"team"}
