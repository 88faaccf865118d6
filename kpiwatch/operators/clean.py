"""Selecting, cleaning, keying and labelling metric samples.

Samples are ``timestamp, value, metric, unit, labels map, series_id, ...``. Label maps
cannot be grouped in Spark, so grouping by label set uses ``labels_key`` (sorted
entries). Small configuration tables (catalog, fault windows) are broadcast after a
row count; fault windows are attached to each row as one array, so overlapping windows
never duplicate rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.columns import (
    finite_or_null, is_usable, labels_digest, labels_key, nan_to_null, normalize_label_map,
    rename_keys, uniform01, utc_hour, utc_minute, utc_weekday, uuid5_dns,
)
from kpiwatch.operators.scan import carry_forward, previous_value
from kpiwatch.session import broadcast_if_small

# Label columns dropped when labels are widened into columns: the two deny-lists of
# the cleaning step (orchestration and build metadata), applied in this order.
DENY_LABELS_FIRST = [
    "beta_kube", "beta_kube_id", "kube___name", "controller_revision_hash", "pod_template_hash",
    "annotation_prometheus_io_scrape", "k8s_app", "helm_sh_chart", "app_kuberr", "app_kuber",
    "kubernetes", "k8s_io_component", "k8s_io_instance",
]
DENY_LABELS_SECOND = [
    "beta_kubernetes_io_arch", "beta_kubernetes_io_os", "id", "kubernetes_io_arch", "kubernetes_io_os",
    "minikube_k8s_io_commit", "minikube_k8s_io_name", "minikube_k8s_io_primary",
    "minikube_k8s_io_updated_at", "minikube_k8s_io_version", "kubernetes_namespace",
    "kubernetes_pod_name", "pod_template_generation", "kubernetes_name", "name",
    "kubernetes_io_cluster_service", "kubernetes_io_name", "is_train", "_name_", "abnormal",
]

# Name fragments that mark a counter-like metric when scoring variation.
COUNTER_HINTS = ["total", "count", "seconds"]

# Alias fragments that pick the perturbation rule for synthetic anomalies, in order.
MEMORY_HINTS = ["memory", "bytes"]
CPU_HINTS = ["cpu", "seconds"]
COUNT_HINTS = ["count", "total"]


def _contains_any(c: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


# ---- repairs, service tags, forward fill, calendar and differences --------------------------

def repair_samples(df: DataFrame) -> DataFrame:
    """Literal '_%!' in metric names becomes '%'; NaN and infinite values become NULL."""
    return df.withColumn("metric", F.replace(F.col("metric"), F.lit("_%!"), F.lit("%"))).withColumn(
        "value", finite_or_null("value")
    )


def service_source(labels: str = "labels") -> Column:
    lab = F.col(labels)
    return F.when(F.map_contains_key(lab, "pod"), lab["pod"]).otherwise(lab["app"])


def tag_service(df: DataFrame, keywords: list[str] | None = None, out: str = "is_tagged") -> DataFrame:
    """1 when labels['pod'] (or labels['app'] without a pod key), lower-cased, contains a
    lower-cased keyword."""
    keywords = [k.lower() for k in (keywords or ["payment"])]
    src = F.lower(service_source())
    hit = F.exists(F.array(*[F.lit(k) for k in keywords]), lambda k: src.contains(k))
    return df.withColumn(out, F.coalesce(hit, F.lit(False)).cast("int"))


def forward_fill(df: DataFrame, key: str = "series_id", ts: str = "timestamp", value: str = "value") -> DataFrame:
    """Latest usable value at or before each row of its series (NULL series_id is one
    series); leading gaps stay NULL."""
    df = df.withColumn("_x", nan_to_null(value))
    return carry_forward(df, key, ts, "_x", value).drop("_x")


def value_diff(df: DataFrame, key: str = "series_id", ts: str = "timestamp", value: str = "value",
               out: str = "value_diff") -> DataFrame:
    """value minus the previous row's value of the series; NaN counts as NULL."""
    df = df.withColumn("_x", nan_to_null(value))
    df = previous_value(df, key, ts, "_x", "_prev")
    return df.withColumn(out, F.col("_x") - F.col("_prev")).drop("_x", "_prev")


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """hour, minute and day_of_week (Monday = 0) in UTC, whatever the session zone."""
    return df.withColumn("hour", utc_hour(ts)).withColumn("minute", utc_minute(ts)).withColumn(
        "day_of_week", utc_weekday(ts))


# ---- train and test splits ------------------------------------------------------------------

def split_by_fraction(df: DataFrame, fraction: float = 0.75, ts: str = "timestamp", out: str = "is_train") -> DataFrame:
    """is_train = 1 for ts <= lo + f (hi - lo), lo and hi over the whole table."""
    span = df.agg(F.min(F.unix_micros(ts)).alias("_lo"), F.max(F.unix_micros(ts)).alias("_hi"))
    cut = F.col("_lo") + F.lit(fraction) * (F.col("_hi") - F.col("_lo"))
    out_df = df.crossJoin(F.broadcast(span))
    return out_df.withColumn(out, (F.unix_micros(ts) <= cut).cast("int")).drop("_lo", "_hi")


def split_at_fault(df: DataFrame, faults: DataFrame, experiment: str = "exp-01", ts: str = "timestamp") -> DataFrame:
    """dataset = 'train' before that window's fault_start, else 'test'."""
    fs = faults.filter(F.col("experiment_id") == experiment).agg(F.min("fault_start").alias("_fs"))
    out = df.crossJoin(F.broadcast(fs))
    return out.withColumn("dataset", F.when(F.col(ts) < F.col("_fs"), "train").otherwise("test")).drop("_fs")


# ---- metric selection -----------------------------------------------------------------------

def drop_constant_metrics(df: DataFrame) -> DataFrame:
    """Rows of metrics whose usable values are not all equal (a metric with none is constant)."""
    varying = df.filter(is_usable("value")).groupBy("metric").agg(
        (F.max("value") > F.min("value")).alias("_v")).filter("_v").select("metric")
    return df.join(varying, "metric", "left_semi")


def available_metrics(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    counts = samples.groupBy("metric").agg(F.count(F.lit(1)).alias("samples"))
    names = broadcast_if_small(catalog.select(F.col("name").alias("metric")).distinct())
    known = names.withColumn("_in", F.lit(1))
    return counts.join(known, "metric", "left").select(
        "metric", F.coalesce(F.col("_in"), F.lit(0)).cast("int").alias("in_catalog"), "samples")


def latest_per_series(samples: DataFrame) -> DataFrame:
    """The latest usable sample per (metric, label set): largest timestamp, ties by the
    largest value. An aggregate, so it combines map-side before the shuffle."""
    ok = samples.filter(is_usable("value")).withColumn("_lk", labels_key("labels"))
    return ok.groupBy("metric", "_lk").agg(
        F.max_by(F.struct("timestamp", "value", "labels"), F.struct("timestamp", "value")).alias("_s")
    ).select("metric", "_s.labels", "_s.timestamp", "_s.value")


def select_metrics(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog name: present, varies, the variation score and keep (score >= 3)."""
    cat = broadcast_if_small(catalog.select("name", "expected_min", "expected_max"))
    present = samples.select(F.col("metric").alias("name")).distinct().withColumn("present", F.lit(1))
    latest = latest_per_series(samples.join(cat.select(F.col("name").alias("metric")), "metric", "left_semi"))
    latest = latest.join(cat, latest["metric"] == cat["name"]).drop("name")
    lo, hi = F.col("expected_min"), F.col("expected_max")
    inside = (lo.isNull() | (F.col("value") >= lo)) & (hi.isNull() | (F.col("value") <= hi))
    stats = latest.groupBy("metric").agg(
        (F.max("value") > F.min("value")).alias("_differ"),
        F.bool_and(inside).alias("_inside"),
        F.count_distinct(F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))).alias("_distinct"),
    )
    base = cat.join(present, "name", "left").join(stats, cat["name"] == stats["metric"], "left")
    is_present = F.coalesce(F.col("present"), F.lit(0)) == 1
    differ = F.coalesce(F.col("_differ"), F.lit(False))
    score = (
        F.when(differ, 3).otherwise(0)
        + F.when(F.coalesce(F.col("_inside"), F.lit(True)), 2).otherwise(0)
        + F.when(_contains_any(F.col("name"), COUNTER_HINTS), 1).otherwise(0)
        + F.when(F.coalesce(F.col("_distinct"), F.lit(0)) > 2, 1).otherwise(0)
    )
    return base.select(
        "name",
        is_present.cast("int").alias("present"),
        F.when(is_present, differ.cast("int")).alias("varies"),
        F.when(is_present, score).cast("int").alias("score"),
        (is_present & (score >= 3)).cast("int").alias("keep"),
    )


def apply_catalog(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach alias and unit of catalogued metrics and scale their values; others keep
    their value with NULL alias and unit."""
    cat = broadcast_if_small(catalog.select(F.col("name").alias("metric"), F.col("alias").alias("_alias"),
                                            F.col("unit").alias("_unit"), F.col("scale").alias("_scale")))
    df = samples.join(cat, "metric", "left")
    df = df.withColumn("value", F.when(F.col("_scale").isNotNull(), F.col("value") * F.col("_scale")).otherwise(F.col("value")))
    df = df.withColumn("alias", F.col("_alias")).withColumn("unit", F.col("_unit"))
    return df.drop("_alias", "_unit", "_scale")


# ---- label names and series keys ------------------------------------------------------------

def normalize_labels(df: DataFrame, labels: str = "labels") -> DataFrame:
    return df.withColumn(labels, normalize_label_map(labels))


def instance_of(labels: str = "labels") -> Column:
    """labels['instance'], or the MD5 of the sorted label entries when there is none."""
    return F.coalesce(F.col(labels)["instance"], labels_digest(labels))


def series_keys(df: DataFrame) -> DataFrame:
    """series_id = instance_metric; kpi_id = UUIDv5(DNS, series_id_metric_instance).
    Row-wise only, so it serves streams as well."""
    df = df.withColumn("_inst", instance_of()).withColumn("series_id", F.concat_ws("_", F.col("_inst"), F.col("metric")))
    df = df.withColumn("kpi_id", uuid5_dns(F.concat_ws("_", F.col("series_id"), F.col("metric"), F.col("_inst"))))
    return df.drop("_inst")


def assign_series_keys(df: DataFrame) -> DataFrame:
    """Series keys as in ``series_keys``, plus collisions = rows sharing the row's kpi_id
    and timestamp."""
    w = Window.partitionBy("kpi_id", "timestamp")
    return series_keys(df).withColumn("collisions", F.count(F.lit(1)).over(w))


def union_metrics(tables: list[DataFrame]) -> DataFrame:
    """Stack per-metric sample tables whose label columns differ; a column absent from a
    table is NULL in its rows."""
    if not tables:
        raise ValueError("no tables to stack")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


# ---- fault windows --------------------------------------------------------------------------

FAULT_ARRAY_LIMIT = 10_000


def _fault_array(faults: DataFrame) -> DataFrame:
    n = faults.count()
    if n > FAULT_ARRAY_LIMIT:
        return None
    arr = faults.agg(F.collect_list(F.struct(
        F.col("fault_start").alias("fs"), F.col("experiment_id").alias("id"), F.col("fault_end").alias("fe"),
    )).alias("_faults"))
    return F.broadcast(arr)


def _label_by_buckets(df: DataFrame, faults: DataFrame, ts: str, bucket_s: int = 3600) -> DataFrame:
    """Exact fallback for many fault windows: windows exploded into hour buckets, a
    bucketed equi-join with the interval test, then one aggregate per distinct row with
    its multiplicity so that duplicate rows survive and no row id is needed."""
    cols = df.columns
    keyed = df.withColumn("_lk", labels_key("labels")) if "labels" in cols else df
    group_cols = [c for c in keyed.columns if c != "labels"]
    distinct = keyed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_mult"),
                                              *([F.first("labels").alias("labels")] if "labels" in cols else []))
    b0 = F.floor(F.unix_seconds("fault_start") / bucket_s)
    b1 = F.floor(F.unix_seconds("fault_end") / bucket_s)
    fb = faults.select("experiment_id", "fault_start", "fault_end",
                       F.explode(F.sequence(b0.cast("long"), b1.cast("long"))).alias("_b"))
    d = distinct.withColumn("_b", F.floor(F.unix_seconds(ts) / bucket_s).cast("long"))
    j = d.join(fb, (d["_b"] == fb["_b"]) & (d[ts] >= fb["fault_start"]) & (d[ts] <= fb["fault_end"]), "left")
    best = F.min(F.when(F.col("experiment_id").isNotNull(), F.struct("fault_start", "experiment_id")))
    agg = j.groupBy(*[d[c] for c in group_cols], d["_mult"], *([d["labels"]] if "labels" in cols else [])).agg(
        best.alias("_m"))
    agg = agg.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_mult").cast("int"))))
    out = agg.withColumn("is_fault", F.col("_m").isNotNull().cast("int")).withColumn(
        "experiment_id", F.col("_m")["experiment_id"])
    keep = [c for c in cols if c not in ("is_fault", "experiment_id")]
    return out.select(*keep, "is_fault", "experiment_id")


def label_faults(df: DataFrame, faults: DataFrame, ts: str = "timestamp") -> DataFrame:
    """is_fault = 1 inside some closed [fault_start, fault_end]; experiment_id of the
    matching window with the earliest fault_start (ties: smallest id)."""
    arr = _fault_array(faults)
    if arr is None:
        return _label_by_buckets(df, faults, ts)
    out = df.crossJoin(arr)
    hits = F.filter(F.col("_faults"), lambda f: (F.col(ts) >= f["fs"]) & (F.col(ts) <= f["fe"]))
    first = F.array_min(F.transform(hits, lambda f: F.struct(f["fs"].alias("fs"), f["id"].alias("id"))))
    out = out.withColumn("is_fault", (F.size(hits) > 0).cast("int")).withColumn("experiment_id", first["id"])
    return out.drop("_faults")


def inject_anomalies(df: DataFrame, faults: DataFrame, seed: int = 42, ts: str = "timestamp") -> DataFrame:
    """Perturb values inside fault windows by the first matching metric kind; the
    uniform draw is a hash of (seed, metric, labels, timestamp), so reruns agree."""
    flagged = label_faults(df.drop("is_fault") if "is_fault" in df.columns else df, faults, ts).drop("experiment_id")
    name = F.lower(F.col("metric"))
    u = uniform01(F.lit(seed), F.col("metric"), labels_key("labels"), F.unix_micros(ts))
    v = F.col("value")
    changed = (
        F.when(_contains_any(name, MEMORY_HINTS), v * (F.lit(1.1) + F.lit(0.2) * u))
        .when(_contains_any(name, CPU_HINTS), v + (F.lit(0.1) + F.lit(0.4) * u))
        .when(_contains_any(name, COUNT_HINTS), v + F.least(F.floor(u * 10) + 1, F.lit(10)))
        .otherwise(F.greatest(v * (F.lit(0.9) + F.lit(0.2) * u), F.lit(0.0)))
    )
    new = F.when((F.col("is_fault") == 1) & is_usable(v), changed).otherwise(v)
    return flagged.withColumn("value", new)


# ---- column pruning -------------------------------------------------------------------------

def tidy_column_name(name: str) -> str:
    name = name.lower().replace(":", "_").replace(".", "_")
    return re.sub(r"__+", "_", name)


def widen_labels(df: DataFrame, keys: list[str], labels: str = "labels") -> DataFrame:
    """One column per label key (the keys are a parameter, typically the label names
    present in the data)."""
    return df.select("*", *[F.col(labels)[k].alias(k) for k in keys]).drop(labels)


def prune_columns(df: DataFrame, labels: str = "labels") -> DataFrame:
    """Drop deny-listed labels, then tidy names: lower case, ':' and '.' to '_', runs of
    '_' collapsed. Works on the label map, so it needs no driver-side key listing, and
    on the frame's own column names."""
    deny = DENY_LABELS_FIRST + DENY_LABELS_SECOND

    def tidy(name: Column, between: str) -> Column:
        return F.regexp_replace(F.regexp_replace(F.lower(name), "[:.]", "_"), "_{2,}", "_")

    kept = F.filter(F.map_entries(labels), lambda e: ~e["key"].isin(deny))
    df = df.withColumn(labels, rename_keys(kept, tidy))
    drop = [c for c in df.columns if c in deny]
    df = df.drop(*drop)
    return df.toDF(*[tidy_column_name(c) for c in df.columns])


# ---- clipping to the experiment and the cleaning job ----------------------------------------

def clip_experiment(df: DataFrame, faults: DataFrame, experiment: str = "exp-01", ts: str = "timestamp") -> DataFrame:
    """Keep rows with a time between the experiment start and fault end + recovery."""
    win = faults.filter(F.col("experiment_id") == experiment).select(
        F.col("experiment_start").alias("_es"), F.col("fault_start").alias("_fs"), F.col("fault_end").alias("_fe"),
        (F.col("fault_end") + F.make_dt_interval(mins=F.col("recovery_minutes"))).alias("_stop"),
    ).limit(1)
    out = df.filter(F.col(ts).isNotNull()).crossJoin(F.broadcast(win))
    return out.filter((F.col(ts) >= F.col("_es")) & (F.col(ts) <= F.col("_stop")))


def clean_samples(samples: DataFrame, faults: DataFrame, experiment: str = "exp-01",
                  keywords: list[str] | None = None) -> DataFrame:
    """Clip to the experiment, repair names and values, flag the fault window, tag the
    payment service, fill forward, split at the fault and add calendar and difference
    columns. One output row per kept input row."""
    df = clip_experiment(samples, faults, experiment)
    df = repair_samples(df)
    df = df.withColumn("is_fault", ((F.col("timestamp") >= F.col("_fs")) & (F.col("timestamp") <= F.col("_fe"))).cast("int"))
    df = df.withColumn("dataset", F.when(F.col("timestamp") < F.col("_fs"), "train").otherwise("test"))
    df = tag_service(df, keywords or ["payment"], out="is_payment")
    df = forward_fill(df)
    df = calendar_features(df)
    df = value_diff(df)
    return df.select(
        "timestamp", "value", "metric", "unit", "labels", "series_id", "is_fault", "is_payment", "dataset",
        "hour", "minute", "day_of_week", "value_diff",
    )


def clean_experiments(samples: DataFrame, faults: DataFrame) -> DataFrame:
    """Cleaned samples of every experiment at once, with its ``experiment_id`` and ``fault_start``.

    A sample belongs to each experiment that runs at its time. Values are carried forward
    inside an experiment only, so overlapping ones don't affect each other."""
    windows = broadcast_if_small(faults.select(
        "experiment_id", "experiment_start", "fault_start", "fault_end",
        (F.col("fault_end") + F.make_dt_interval(mins=F.col("recovery_minutes"))).alias("_stop")))
    df = repair_samples(samples.join(windows, F.col("timestamp").between(F.col("experiment_start"), F.col("_stop"))))
    df = df.withColumn("is_fault", F.col("timestamp").between(F.col("fault_start"), F.col("fault_end")).cast("int"))
    df = df.withColumn("dataset", F.when(F.col("timestamp") < F.col("fault_start"), "train").otherwise("test"))
    df = forward_fill(df.withColumn("_series", F.concat_ws("\x1f", "experiment_id", "series_id")), key="_series")
    return df.select("experiment_id", "fault_start", "timestamp", "value", "metric", "unit", "labels", "series_id", "is_fault", "dataset")


def to_kpi_table(cleaned: DataFrame, *others: str) -> DataFrame:
    """Project cleaned samples into the KPI table (timestamp floored to epoch seconds), with the
    ``others`` of their columns in front."""
    sid = F.coalesce(F.col("series_id"), F.lit("unknown"))
    inst = F.coalesce(F.col("labels")["instance"], F.lit(""))
    return cleaned.select(
        *others,
        F.floor(F.unix_micros("timestamp") / 1_000_000).cast("long").alias("timestamp"),
        F.col("value").cast("double").alias("value"),
        F.col("is_fault").cast("int").alias("label"),
        uuid5_dns(F.concat_ws("_", sid, F.col("metric"), inst)).alias("kpi_id"),
        F.lit(0).alias("missing"),
        (F.col("dataset") == "test").cast("int").alias("is_test"),
    )
