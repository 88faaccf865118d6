"""A recorded monitoring server for the range source tests: answers are made up for the
test, keyed by query, and some fail before they succeed."""

from __future__ import annotations

import json

CALLS: dict = {}


def _body(metric: str, start: int, end: int) -> str:
    values = [[t, str(float(t % 7))] for t in range(start, end + 1, 15)]
    return json.dumps({"status": "success", "data": {"resultType": "matrix", "result": [
        {"metric": {"__name__": metric, "instance": "10.0.0.1:9100"}, "values": values}]}})


def transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """'flaky_total' fails twice with 503, 'broken_total' always fails; others answer."""
    q, start, end = params["query"], int(params["start"]), int(params["end"])
    key = (q, start)
    CALLS[key] = CALLS.get(key, 0) + 1
    if q == "broken_total":
        return 500, '{"status": "error"}'
    if q == "flaky_total" and CALLS[key] <= 2:
        return 503, '{"status": "error"}'
    return 200, _body(q, start, end)
