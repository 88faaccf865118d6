"""Readers and writers for KPI tables, detections and benchmark folders.

Readers declare their schemas (no inference), cast flags through double so that a flag
written as ``1.0`` parses, and turn NaN into NULL at the boundary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.functions.columns import nan_to_null
from kpiwatch.operators.evaluate import REQUIRED_DETECTION_COLUMNS

KPI_REQUIRED = ["timestamp", "value", "label", "kpi_id"]


def _as_int(c: str, kind: str = "int"):
    return F.col(c).cast("double").cast(kind)


def _read_any(spark: SparkSession, path: str) -> DataFrame:
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext == ".csv":
        return spark.read.option("header", "true").csv(path)
    if ext in (".parquet", ""):  # a folder of Parquet files has no extension
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file type '{ext}' for {path}: use .csv or .parquet")


def read_kpi(spark: SparkSession, path: str) -> DataFrame:
    """The KPI table from a CSV or Parquet file, chosen by extension."""
    df = _read_any(spark, path)
    if "KPI ID" in df.columns and "kpi_id" not in df.columns:
        df = df.withColumnRenamed("KPI ID", "kpi_id")
    return normalize_kpi(df)


def normalize_kpi(df: DataFrame) -> DataFrame:
    missing = [c for c in KPI_REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"KPI table lacks required columns: {', '.join(missing)}")
    flag = lambda c: _as_int(c) if c in df.columns else F.lit(0)
    return df.select(
        _as_int("timestamp", "long").alias("timestamp"),
        nan_to_null(F.col("value").cast("double")).alias("value"),
        _as_int("label").alias("label"),
        F.col("kpi_id").cast("string").alias("kpi_id"),
        flag("missing").alias("missing"),
        flag("is_test").alias("is_test"),
    )


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    return normalize_detections(_read_any(spark, path))


def normalize_detections(df: DataFrame) -> DataFrame:
    missing = [c for c in REQUIRED_DETECTION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"detections lack required columns: {', '.join(missing)}")
    thr = F.col("threshold").cast("double") if "threshold" in df.columns else F.lit(None).cast("double")
    above = (_as_int("is_above_threshold") if "is_above_threshold" in df.columns
             else F.when(thr.isNotNull() & (F.col("value").cast("double") > thr), 1).otherwise(0))
    return df.select(
        F.col("uuid").cast("string").alias("uuid"),
        _as_int("timestamp", "long").alias("timestamp"),
        F.col("value").cast("double").alias("value"),
        _as_int("true_label").alias("true_label"),
        _as_int("predicted_anomaly").alias("predicted_anomaly"),
        thr.alias("threshold"),
        above.alias("is_above_threshold"),
        F.timestamp_seconds(_as_int("timestamp", "long")).alias("datetime"),
    )


def benchmark_points(points: DataFrame) -> DataFrame:
    """Unify the two benchmark layouts: folders 1-2 use timestamp / is_anomaly, 3-4 use
    timestamps / anomaly. One series per file."""
    dir_id = F.regexp_extract("folder", r"A(\d)Benchmark", 1).cast("int")
    early = dir_id < 3
    return points.select(
        dir_id.alias("dir_id"),
        F.concat_ws("/", "folder", "file_name").alias("series"),
        F.when(early, F.col("timestamp")).otherwise(F.col("timestamps")).cast("long").alias("timestamp"),
        nan_to_null("value").alias("value"),
        F.when(early, F.col("is_anomaly")).otherwise(F.col("anomaly")).cast("int").alias("label"),
    )


def read_benchmark_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Read ``A1Benchmark`` .. ``A4Benchmark`` CSV folders under ``root``: one glob read
    per layout, with the file and folder taken from the file path."""
    def layout(dirs: str, ts: str, label: str) -> DataFrame:
        df = spark.read.option("header", "true").csv(f"{root.rstrip('/')}/{dirs}/*.csv")
        path = F.col("_metadata.file_path")
        return df.select(
            F.regexp_extract(path, r"/(A\dBenchmark)/[^/]+$", 1).alias("folder"),
            F.regexp_extract(path, r"/([^/]+)$", 1).alias("file_name"),
            F.col(ts).alias("t"), F.col("value"), F.col(label).alias("l"),
        )
    a = layout("A[12]Benchmark", "timestamp", "is_anomaly")
    b = layout("A[34]Benchmark", "timestamps", "anomaly")
    both = a.unionByName(b)
    return both.select(
        F.regexp_extract("folder", r"A(\d)Benchmark", 1).cast("int").alias("dir_id"),
        F.concat_ws("/", "folder", "file_name").alias("series"),
        F.col("t").cast("double").cast("long").alias("timestamp"),
        nan_to_null(F.col("value").cast("double")).alias("value"),
        F.col("l").cast("double").cast("int").alias("label"),
    )


def write_kpi(kpi: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the KPI table ordered by series and time: range partitions on (kpi_id,
    timestamp), each sorted, so files concatenate in order."""
    out = kpi.repartitionByRange("kpi_id", "timestamp").sortWithinPartitions("kpi_id", "timestamp")
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)


def write_samples(samples: DataFrame, path: str) -> None:
    """Samples partitioned by metric; rewriting the same run replaces its partitions."""
    (samples.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric").parquet(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)


def run_partition_columns(params: dict) -> list:
    """Run parameters as literal columns, in the order given, e.g. estimator, s, p, h, q."""
    return [F.lit(str(v)).alias(k) for k, v in params.items()]


def write_run_results(detections: DataFrame, scores: DataFrame, root: str, params: dict,
                      mode: str = "overwrite") -> None:
    """Detections and pooled scores of one detection run under folders named by its
    parameters (``estimator=mom/s=10/...``), so runs with other parameters sit beside it
    and one read compares them. ``overwrite`` replaces only this run's folders;
    ``append`` adds to them."""
    keys = list(params)
    for name, df in (("detections", detections), ("scores", scores)):
        (df.select("*", *run_partition_columns(params)).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{root.rstrip('/')}/{name}"))
