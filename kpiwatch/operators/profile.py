"""Profiles of samples and KPI tables: per series, per metric with a total row, and
one-row overviews. All are aggregates with map-side partial aggregation; totals come
from ``rollup`` rather than a second pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.columns import is_usable, seconds_between


def profile_series(samples: DataFrame, by_metric: bool = False) -> DataFrame:
    keys = ["series_id", "metric"] if by_metric else ["series_id"]
    ok = samples.filter(F.col("series_id").isNotNull() & is_usable("value"))
    p = ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
    )
    p = p.withColumn("duration_s", seconds_between("start_time", "end_time"))
    p = p.withColumn("mean_interval_s", F.when(F.col("points") > 1, F.col("duration_s") / (F.col("points") - 1)))
    return p.select(*keys, "points", "min_value", "max_value", "start_time", "end_time", "duration_s", "mean_interval_s")


def profile_metrics(samples: DataFrame) -> DataFrame:
    """Per metric and in total (metric NULL), built on per-(series, metric) profiles."""
    p = profile_series(samples, by_metric=True)
    out = p.rollup("metric").agg(
        F.sum("points").cast("long").alias("samples"),
        F.count(F.lit(1)).alias("series"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.min("duration_s").alias("shortest_s"), F.max("duration_s").alias("longest_s"),
        F.avg("mean_interval_s").alias("mean_interval_s"),
    )
    return out


def profile_values(samples: DataFrame) -> DataFrame:
    """points = all rows; distinct usable values (-0.0 equals 0.0) and their range."""
    v = F.when(is_usable("value"), F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value")))
    return samples.rollup("metric").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(v).alias("distinct_values"),
        (F.max(v) - F.min(v)).alias("value_range"),
    )


def time_coverage(samples: DataFrame, start=None, end=None) -> DataFrame:
    """Observed span of each series as a percentage of the requested span (default: the
    table's first and last timestamp; 100 when that span is zero)."""
    if start is None or end is None:
        span = samples.agg(F.min("timestamp").alias("_s"), F.max("timestamp").alias("_e"))
    else:
        span = samples.sparkSession.createDataFrame([(start, end)], "_s timestamp, _e timestamp")
    per = samples.filter(F.col("series_id").isNotNull()).groupBy("series_id").agg(
        F.min("timestamp").alias("_a"), F.max("timestamp").alias("_b"))
    per = per.crossJoin(F.broadcast(span))
    req = seconds_between("_s", "_e")
    obs = seconds_between("_a", "_b")
    return per.select(
        "series_id", obs.alias("observed_s"),
        F.when(req == 0, F.lit(100.0)).otherwise(F.lit(100.0) * obs / req).alias("coverage_pct"),
    )


def dataset_overview(kpi: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return kpi.agg(
        n.alias("rows"),
        F.count_distinct("kpi_id").alias("series"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        (F.count_if(F.col("is_test") == 0) / n).alias("train_share"),
        (F.count_if(F.col("label") == 1) / n).alias("anomaly_share"),
        F.count_if(F.col("missing") == 1).alias("missing_rows"),
        F.count_if(F.col("is_test") == 1).alias("test_rows"),
        F.count_if((F.col("is_test") == 1) & (F.col("label") == 1)).alias("test_anomalies"),
    )


def samples_overview(cleaned: DataFrame) -> DataFrame:
    """Rows, series, fault rows and tagged rows of a cleaned sample table."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("series_id").alias("series"),
        F.count_if(F.col("is_fault") == 1).alias("fault_rows"),
        F.count_if(F.col("is_payment") == 1).alias("tagged_rows"),
    )
