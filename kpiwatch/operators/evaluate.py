"""Scoring detections: delay adjustment, confusion counts and per-series metrics.

Pooled scores are one partial + final aggregate; per-series scores are one aggregate
by series. The report tables (leaderboard, representative series, histogram) derive
from the per-series table, which has one row per series and is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUIRED_DETECTION_COLUMNS = ["uuid", "timestamp", "value", "true_label", "predicted_anomaly"]


def adjust_for_delay(df: DataFrame, key: str = "uuid", order: list[str] | None = None,
                     label: str = "true_label", pred: str = "predicted_anomaly", delay: int = 7,
                     out: str = "adjusted") -> DataFrame:
    """A run of consecutive label-1 rows becomes all 1 when an alarm falls in its first
    ``delay + 1`` rows, else all 0; label-0 rows keep their prediction. Idempotent."""
    order = order or ["timestamp", "value", pred]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    is_pos = F.col(label) == 1
    start = is_pos & (F.coalesce(F.lag(F.col(label)).over(w), F.lit(0)) != 1)
    df = df.withColumn("_rn", F.row_number().over(w)).withColumn("_start", start)
    df = df.withColumn("_run", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn(
        "_rn0", F.last(F.when(F.col("_start"), F.col("_rn")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0))
    )
    early = is_pos & (F.col("_rn") - F.col("_rn0") <= delay) & (F.col(pred) == 1)
    wr = Window.partitionBy(key, "_run")
    hit = F.max(F.when(is_pos, early.cast("int"))).over(wr)
    df = df.withColumn(out, F.when(is_pos, F.coalesce(hit, F.lit(0))).otherwise(F.col(pred)).cast("int"))
    return df.drop("_rn", "_start", "_run", "_rn0")


def confusion_counts(df: DataFrame, label: str = "true_label", pred: str = "predicted_anomaly") -> list:
    t, p = F.col(label), F.col(pred)
    return [
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
    ]


def confusion_matrix(df: DataFrame, label: str = "true_label", pred: str = "predicted_anomaly") -> DataFrame:
    return df.agg(*confusion_counts(df, label, pred))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def scores_from_counts(df: DataFrame) -> DataFrame:
    """precision, recall and F1 from tp/fp/fn columns, 0 on a zero denominator."""
    df = df.withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp")))
    df = df.withColumn("recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn")))
    return df.withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def overall_metrics(df: DataFrame, label: str = "true_label", pred: str = "predicted_anomaly") -> DataFrame:
    m = scores_from_counts(confusion_matrix(df, label, pred))
    return m.select(
        "precision", "recall", "f1",
        (F.col("tp") + F.col("fn")).alias("true_anomalies"),
        (F.col("tp") + F.col("fp")).alias("detected"),
        F.col("fp").alias("false_alarms"),
    )


def series_metrics(df: DataFrame) -> DataFrame:
    """One row per uuid; the threshold is that of the earliest row (ties: smallest)."""
    t, p = F.col("true_label"), F.col("predicted_anomaly")
    has_thr = "threshold" in df.columns
    thr = F.col("threshold") if has_thr else F.lit(None).cast("double")
    order = F.struct(F.col("timestamp"), thr.isNull(), thr)
    m = df.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("num_points"),
        F.sum(t).cast("long").alias("true_anomalies"),
        F.sum(p).cast("long").alias("detected_anomalies"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.min_by(thr, order).alias("threshold"),
    )
    m = scores_from_counts(m)
    return m.select(
        "uuid", "num_points", "true_anomalies", "detected_anomalies", "precision", "recall",
        F.col("f1").alias("f1_score"), F.col("fp").alias("false_positive"), F.col("fn").alias("false_negative"),
        "threshold",
        (F.col("true_anomalies") / F.col("num_points")).alias("anomaly_ratio"),
        (F.col("detected_anomalies") / F.col("num_points")).alias("detection_rate"),
    )


def macro_metrics(per_series: DataFrame) -> DataFrame:
    return per_series.agg(
        F.count(F.lit(1)).alias("series"), F.avg("f1_score").alias("mean_f1"),
        F.max("f1_score").alias("max_f1"), F.min("f1_score").alias("min_f1"),
    )


def leaderboard(per_series: DataFrame, k: int = 20, min_points: int = 10) -> DataFrame:
    """Top k by F1 among series with more than ``min_points`` rows; a top-k report. The
    k rows are ranked as one sorted array (k is the report's size), not a global window."""
    top = per_series.filter(F.col("num_points") > min_points).orderBy(F.col("f1_score").desc(), "uuid").limit(k)
    entry = F.struct((-F.col("f1_score")).alias("_neg"), "uuid", "num_points", "f1_score", "precision", "recall")
    ranked = top.agg(F.array_sort(F.collect_list(entry)).alias("_rows")).select(
        F.posexplode("_rows").alias("_i", "r"))
    return ranked.select((F.col("_i") + 1).cast("int").alias("rank"), "r.uuid", "r.num_points", "r.f1_score",
                         "r.precision", "r.recall")


def representative_series(per_series: DataFrame) -> DataFrame:
    """Best (rank 0), middle (rank n div 2) and worst (rank n-1) by F1, ties by uuid."""
    from kpiwatch.operators.scan import dense_index

    # a distributed rank: the series table grows with the data, so no single-task window
    ranked = dense_index(per_series.select("uuid", "f1_score"), [F.col("f1_score").desc(), F.col("uuid").asc()], "r")
    n = per_series.agg(F.count(F.lit(1)).alias("n"))
    roles = n.select(F.explode(F.array(
        F.struct(F.lit("best").alias("role"), F.lit(0).cast("long").alias("r")),
        F.struct(F.lit("middle").alias("role"), F.floor(F.col("n") / 2).cast("long").alias("r")),
        F.struct(F.lit("worst").alias("role"), (F.col("n") - 1).cast("long").alias("r")),
    )).alias("x")).select("x.role", "x.r").filter(F.col("r") >= 0)
    return roles.join(ranked, "r").select("role", "uuid", "f1_score")


def metric_distribution(per_series: DataFrame, bins: int = 20, column: str = "f1_score") -> DataFrame:
    """``bins`` equal bins on [min, max]; the maximum falls in the last bin and all
    values in bin 1 when min = max. Empty bins are listed with 0."""
    spark = per_series.sparkSession
    stats = per_series.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), 1).otherwise(
        F.least(F.floor(F.lit(bins) * (F.col(column) - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins))
    ).cast("int")
    counts = per_series.filter(F.col(column).isNotNull()).crossJoin(F.broadcast(stats)).groupBy(
        b.alias("bin")).agg(F.count(F.lit(1)).alias("series"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    grid = grid.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce(F.col("series"), F.lit(0)).cast("long").alias("series")
    )


def detection_rate_density(per_series: DataFrame, points: int = 200, column: str = "detection_rate") -> DataFrame:
    """Kernel density of a per-series column at equally spaced points, three bandwidths beyond
    its range. Each series adds its share to every point, so partitions sum up on their own."""
    spread = per_series.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"), F.count(column).alias("_n"), F.stddev_samp(column).alias("_sd"))
    width = F.col("_sd") * F.pow(F.col("_n"), F.lit(-0.2))
    spread = spread.where("_n >= 2 and _hi > _lo").select("_n", width.alias("_b"), (F.col("_lo") - 3 * width).alias("_from"), (F.col("_hi") + 3 * width).alias("_to"))
    place = F.col("_from") + (F.col("point") - 1) * (F.col("_to") - F.col("_from")) / (points - 1)
    at = per_series.where(F.col(column).isNotNull()).select(column).crossJoin(F.broadcast(spread)).withColumn(
        "point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    share = F.exp(-F.pow((place - F.col(column)) / F.col("_b"), F.lit(2)) / 2) / (F.col("_b") * F.sqrt(2 * F.pi()))
    return at.groupBy("point").agg(F.first(place).alias("detection_rate"), (F.sum(share) / F.first("_n")).alias("density"))


def series_overlay(det: DataFrame, uuids: list[str] | None = None, min_points: int = 10) -> DataFrame:
    """Rows of series with at least ``min_points`` rows, with the series' mean
    threshold and point count, which are aggregated first and joined back."""
    if uuids is not None:
        det = det.filter(F.col("uuid").isin(list(uuids)))
    thr = F.col("threshold") if "threshold" in det.columns else F.lit(None).cast("double")
    series = det.groupBy(F.col("uuid").alias("_series")).agg(F.count(F.lit(1)).alias("points"), F.avg(thr).alias("mean_threshold"))
    out = det.join(series.filter(F.col("points") >= min_points), F.col("uuid").eqNullSafe(F.col("_series")))
    return out.select(
        "uuid", "timestamp", "value", "true_label", "predicted_anomaly", "mean_threshold", "points"
    )


def check_detection_columns(df: DataFrame) -> None:
    missing = [c for c in REQUIRED_DETECTION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"detections lack required columns: {', '.join(missing)}")
