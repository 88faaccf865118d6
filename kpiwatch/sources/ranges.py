"""Fetching metric ranges from a monitoring server's range-query API as a Spark source.

``spark.read.format("metric_ranges")`` plans one input partition per metric and time
slice, so executors fetch in parallel and no response passes through the driver. Each
request is retried on transport errors and 5xx answers, with exponential back-off;
after the last try the read fails, unless ``fail_on_error`` is false: then the row is kept
with its status (or 0 when no answer came). The rows have the same shape as stored
responses, so ``kpiwatch.sources.responses.flatten_samples`` turns them into samples.

Options: ``url`` (server root), ``metrics`` (comma-separated queries), ``start`` and
``end`` (epoch seconds), ``step_s`` (default 15), ``slice_s`` (default 3600),
``max_retries`` (default 5), ``backoff_s`` (default 1), ``fail_on_error`` (default
true) and ``transport`` (``module:function`` taking (url, params, timeout) and returning
(status, body); the default uses ``urllib``).
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RANGE_SCHEMA = ("metric string, query string, range_start timestamp, range_end timestamp, step_s int, "
                "fetched_at timestamp, http_status int, attempt int, body string")


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with ``params``; returns (status, body)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _load_transport(spec: str | None):
    if not spec:
        return http_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


@dataclass
class RangeSlice(InputPartition):
    metric: str
    start: int
    end: int


def plan_slices(metrics: list[str], start: int, end: int, slice_s: int) -> list[RangeSlice]:
    """One slice per metric and ``slice_s`` of time; slices share their edges, as the
    server's range is inclusive at both ends."""
    out = []
    for m in metrics:
        t = start
        while t < end:
            out.append(RangeSlice(m, t, min(t + slice_s, end)))
            t += slice_s
        if start == end:
            out.append(RangeSlice(m, start, end))
    return out


class RangeQueryReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options.get("url", "").rstrip("/") + "/api/v1/query_range"
        self.metrics = [m.strip() for m in options.get("metrics", "").split(",") if m.strip()]
        self.start = int(float(options["start"]))
        self.end = int(float(options["end"]))
        self.step_s = int(options.get("step_s", 15))
        self.slice_s = int(options.get("slice_s", 3600))
        self.max_retries = int(options.get("max_retries", 5))
        self.backoff_s = float(options.get("backoff_s", 1))
        self.timeout_s = float(options.get("timeout_s", 30))
        self.fail_on_error = options.get("fail_on_error", "true").lower() == "true"
        self.transport = options.get("transport")

    def partitions(self):
        return plan_slices(self.metrics, self.start, self.end, self.slice_s)

    def read(self, part: RangeSlice):
        fetch = _load_transport(self.transport)
        params = {"query": part.metric, "start": part.start, "end": part.end, "step": f"{self.step_s}s"}
        status, body, attempt = 0, None, 0
        for attempt in range(1, self.max_retries + 1):
            try:
                status, body = fetch(self.url, params, self.timeout_s)
            except Exception as exc:  # transport failure: retry like a 5xx
                status, body = 0, json.dumps({"status": "error", "error": str(exc)})
            if status and status < 500:
                break
            if attempt < self.max_retries:
                time.sleep(self.backoff_s * 2 ** (attempt - 1))
        if self.fail_on_error and status != 200:
            raise RuntimeError(f"range query for {part.metric} [{part.start}, {part.end}] failed with {status}")
        ts = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
        yield (part.metric, part.metric, ts(part.start), ts(part.end), self.step_s,
               dt.datetime.now(dt.timezone.utc), status, attempt, body)


class RangeQuerySource(DataSource):
    """Range queries against a monitoring server, one partition per metric and slice."""

    @classmethod
    def name(cls) -> str:
        return "metric_ranges"

    def schema(self) -> str:
        return RANGE_SCHEMA

    def reader(self, schema):
        return RangeQueryReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("metric_ranges")`` available in this session."""
    spark.dataSource.register(RangeQuerySource)
