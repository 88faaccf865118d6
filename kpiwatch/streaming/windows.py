"""Windowed aggregations over streams: response times per label and minute, and counter
rates over sliding one-minute windows.

Both are native streaming aggregations with a watermark, in append mode: each window is
written once, when the watermark passes its end, and its state is then dropped. Partial
aggregates are combined per micro-batch before the shuffle, as in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.columns import is_finite, series_key, with_value
from kpiwatch.streaming.runner import without_marker

US = 1_000_000

# Counter samples stay in the state for blocks of this many seconds.
RATE_BLOCK_S = 900


def request_timeline(stream: DataFrame, delay: str = "10 minutes", bucket: str = "1 minute") -> DataFrame:
    """Per request label and minute: samples, mean elapsed time and failed samples.
    ``stream`` carries ``_event_time`` (the request start) and the end-of-input flag."""
    s = without_marker(stream.withWatermark("_event_time", delay))
    g = s.groupBy(F.window("_event_time", bucket).alias("w"), "label").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("elapsed_ms").alias("mean_ms"),
        F.count_if(~F.col("success")).alias("errors"),
    )
    return g.select("label", F.col("w.start").alias("bucket"), "samples", "mean_ms", "errors")


def counter_rate_windows(stream: DataFrame, delay: str = "5 minutes", size_s: int = 60, slide_s: int = 15,
                         block_s: int = RATE_BLOCK_S) -> DataFrame:
    """Per series (metric, label set) and window [w, w + size) sliding by ``slide``: the
    increase between consecutive samples (a drop counts as a reset to 0) over the time
    between the first and last sample. Repeated timestamps keep the largest value;
    windows with fewer than two samples give no row.

    The state holds the samples of a series once per block of ``block_s`` seconds (a multiple
    of ten slides), not once per window and sample. A block also takes the samples that its
    last windows reach behind it. Its rows are written when the watermark passes them.
    """
    s = without_marker(stream.withWatermark("_event_time", delay), is_finite("value"))
    # Samples are sorted by series before they are put together: a short key keeps the sorted rows small.
    s = s.withColumn("_series", series_key())
    block = F.window("_event_time", f"{block_s + size_s - slide_s} seconds", f"{block_s} seconds")
    g = s.groupBy(block.alias("b"), "_series").agg(
        F.first("metric").alias("metric"),
        F.first("labels").alias("labels"),
        F.collect_list(F.struct(F.unix_micros("_event_time").alias("u"), F.col("value").alias("v"))).alias("_pts"),
    )
    # of a repeated time, the last point has the largest value
    last = lambda pts: F.filter(pts, lambda p, i: F.coalesce(F.get(pts, i + 1)["u"] != p["u"], F.lit(True)))

    def ten_windows(points: Column, start: Column) -> Column:
        near = F.filter(points, lambda p: (p["u"] >= start) & (p["u"] < start + (9 * slide_s + size_s) * US))
        return with_value(near, lambda near: F.transform(F.sequence(F.lit(0), F.lit(9)), lambda k: _window_rate(
            near, start + k * (slide_s * US), size_s * US)))

    tens = F.sequence(F.lit(0), F.lit(block_s // (10 * slide_s) - 1))
    rates = with_value(F.sort_array("_pts"), lambda pts: with_value(last(pts), lambda points: F.flatten(F.transform(
        tens, lambda j: ten_windows(points, F.unix_micros("b.start") + j * (10 * slide_s * US))))))
    g = g.select("metric", "labels", F.explode(rates).alias("r")).where("r.rate is not null")
    return g.select("metric", "labels", F.timestamp_micros("r.start").alias("window_start"),
                    F.timestamp_micros(F.col("r.start") + size_s * US).alias("window_end"), "r.rate")


def _window_rate(points: Column, start: Column, size: int) -> Column:
    """``start`` and the rate of the points in [start, start + size), NULL for fewer than two."""
    def rate(inside: Column) -> Column:
        steps = F.zip_with(F.slice(inside, 1, F.size(inside) - 1), F.slice(inside, 2, F.size(inside)), lambda a, b: F.when(
            b["v"] >= a["v"], b["v"] - a["v"]).otherwise(b["v"]))
        span = (F.element_at(inside, -1)["u"] - F.element_at(inside, 1)["u"]) / F.lit(float(US))
        return F.when(F.size(inside) >= 2, F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) / span)

    inside = F.filter(points, lambda p: (p["u"] >= start) & (p["u"] < start + size))
    return F.struct(start.alias("start"), with_value(inside, rate).alias("rate"))
