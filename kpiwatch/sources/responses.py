"""Stored range-query responses: parse, flatten and turn into keyed samples.

A response body is ``{"status", "data": {"resultType", "result": [{"metric": {..},
"values": [[epoch, "v"], ...]}]}}``. Parsing is ``from_json`` with a declared schema
(malformed or truncated bodies parse to NULL and are skipped), then two ``explode``s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.columns import labels_key, nan_to_null, with_value

RANGE_BODY_SCHEMA = (
    "status string, data struct<resultType: string, "
    "result: array<struct<metric: map<string,string>, values: array<array<string>>>>>"
)
INSTANT_BODY_SCHEMA = (
    "status string, data struct<resultType: string, "
    "result: array<struct<metric: map<string,string>, value: array<string>>>>"
)


def _epoch_to_timestamp(text):
    """An epoch in seconds, written in any JSON number form, as a timestamp kept to the
    microsecond."""
    e = F.expr(f"try_cast({text} as double)") if isinstance(text, str) else text.try_cast("double")
    return F.timestamp_micros(F.round(e * F.lit(1_000_000)).cast("long"))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def succeeded() -> Column:
    """Whether a response has status 200 and its whole body is JSON that reports success.

    Parsing stops behind the first value, so text after it would go unnoticed. It can't if the
    body is read as the only entry of a list and also as a field of an object."""
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<status: string>>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "body struct<status: string>", STRICT_JSON)
    whole = (F.size(listed) == 1) & (F.get(listed, F.lit(0))["status"] == "success") & (field["body"]["status"] == "success")
    return F.coalesce((F.col("http_status") == 200) & whole, F.lit(False))


def _series_entries(responses: DataFrame) -> DataFrame:
    """One row per result entry of successful responses, with its labels and points. Bodies are
    dealt to many tasks first, as a small file can hold a great deal of text."""
    ok = responses.filter(F.col("http_status") == 200).repartition("response_id")
    found = with_value(F.from_json("body", RANGE_BODY_SCHEMA), lambda b: F.when(b["status"] == "success", b["data"]["result"]))
    return ok.select("response_id", "metric", "fetched_at", F.explode(found).alias("_r")).select(
        "response_id", "metric", "fetched_at", F.col("_r.metric").alias("labels"), _numbers("_r.values").alias("points"))


def _numbers(pairs: str) -> Column:
    """The pairs whose time and value are numbers; 'NaN' becomes NULL."""
    def parse(pair: Column) -> Column:
        value = F.get(pair, F.lit(1)).try_cast("double")
        return F.struct(_epoch_to_timestamp(F.get(pair, F.lit(0))).alias("timestamp"), value.alias("value"))

    known = F.filter(F.transform(pairs, parse), lambda p: p["timestamp"].isNotNull() & p["value"].isNotNull())
    return F.transform(known, lambda p: F.struct(p["timestamp"].alias("timestamp"), nan_to_null(p["value"]).alias("value")))


def flatten_samples(responses: DataFrame) -> DataFrame:
    """One row per (response, result entry, value pair) of successful responses whose
    value text is a number ('NaN' and infinities parse; NaN becomes NULL)."""
    points = _series_entries(responses).select("response_id", "metric", "labels", "fetched_at", F.explode("points").alias("_p"))
    return points.select("response_id", "metric", "labels", "_p.timestamp", "_p.value", "fetched_at")


def series_hours(responses: DataFrame) -> DataFrame:
    """The same points, in one row per response, series and hour."""
    def cut(points: Column) -> Column:
        hours = F.transform(points, lambda p: F.floor(F.unix_micros(p["timestamp"]) / 3_600_000_000))
        return with_value(hours, lambda hours: with_value(
            F.array_compact(F.transform(hours, lambda hour, i: F.when((i == 0) | (F.get(hours, i - 1) != hour), i))),
            lambda starts: F.transform(starts, lambda start, k: F.struct(
                F.get(hours, start).alias("hour"),
                F.slice(points, start + 1, F.coalesce(F.get(starts, k + 1), F.size(points)) - start).alias("points")))))

    cuts = _series_entries(responses).select("response_id", "metric", "labels", "fetched_at", F.explode(with_value(F.col("points"), cut)).alias("_h"))
    return cuts.select("response_id", "metric", "labels", "fetched_at", "_h.hour", "_h.points")


def latest_points(hours: DataFrame, *session: Column) -> DataFrame:
    """``series_hours`` of all responses put together: one row per series and hour (and
    ``session``), where each time has the value of its latest fetch. Labels must be normalised."""
    def latest(fetches: Column) -> Column:
        every = F.flatten(F.transform(fetches, lambda f: F.transform(f["points"], lambda p: F.struct(
            p["timestamp"].alias("timestamp"), f["fetched_at"].alias("fetched_at"), f["response_id"].alias("response_id"), p["value"].alias("value")))))
        return with_value(F.sort_array(every), lambda points: F.filter(
            points, lambda p, i: F.coalesce(F.get(points, i + 1)["timestamp"] != p["timestamp"], F.lit(True))))

    merged = hours.withColumn("_lk", labels_key("labels")).groupBy("metric", "_lk", "hour", *session).agg(
        F.collect_list(F.struct("fetched_at", "response_id", "points")).alias("_fetches"))
    return merged.select("metric", F.map_from_entries("_lk").alias("labels"), latest(F.col("_fetches")).alias("points"))


def metric_snapshot(responses: DataFrame) -> DataFrame:
    """Instant-query responses flattened: one row per series with its current value."""
    ok = responses.filter(F.col("http_status") == 200).withColumn("_b", F.from_json("body", INSTANT_BODY_SCHEMA))
    ok = ok.filter(F.col("_b.status") == "success")
    r = ok.select("metric", F.explode("_b.data.result").alias("_r"))
    return r.select(
        "metric", F.col("_r.metric").alias("labels"),
        _epoch_to_timestamp(F.col("_r.value")[0]).alias("timestamp"),
        F.col("_r.value")[1].try_cast("double").alias("value"),
    )
