"""Monitoring queries over the samples table, as DataFrame functions.

A series is (metric, label set); grouping uses the sorted label entries. Step
alignment is an as-of join done without a join: each sample expands, with
``explode(sequence(...))``, into the grid steps it is the latest sample for (up to the
next sample or the lookback). Counter rates use a trailing range frame. Edge rules
(resets, lookback, bucket interpolation) are the ones stated in each docstring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.columns import is_finite, is_usable, labels_key, seconds_between, series_key
from kpiwatch.session import broadcast_if_small

STEP_S = 15
LOOKBACK_S = 300
RATE_WINDOW_S = 60
US = 1_000_000
FAR_FUTURE_US = 1 << 62

# Routing of fired alerts: severity -> receiver, and the receiver for everything else.
ALERT_ROUTES = [("slack", "slack-all")]
DEFAULT_RECEIVER = "slack-all"

# Example scrape relabelling: host from the instance address, role label names mapped
# from their qualified form, container label dropped, node and pod jobs kept.
DEFAULT_RELABEL_RULES = [
    {"action": "replace", "source_labels": ["instance"], "regex": r"([^:]+)(?::\d+)?",
     "target_label": "host", "replacement": "$1"},
    {"action": "labelmap", "regex": r"k8s\.io/(.+)", "replacement": "$1"},
    {"action": "labeldrop", "regex": "container"},
    {"action": "keep", "source_labels": ["job"], "regex": "kubernetes-.*"},
]


# ---- selection ----------------------------------------------------------------------------

def label(name: str, labels: str = "labels") -> Column:
    """A label value, '' when absent."""
    return F.coalesce(F.col(labels)[name], F.lit(""))


def full_match(c: Column, regex: str) -> Column:
    return c.rlike(f"^(?:{regex})$")


def select_series(samples: DataFrame, metric: str = "http_requests_total",
                  matchers: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Rows of ``metric`` where every (label, op, value) matcher holds; op is '=', '!=',
    '=~' or '!~'; regexes match the whole value; an absent label is ''."""
    if matchers is None:
        matchers = [("status_code", "=~", "2.."), ("route", "!=", "/metrics")]
    cond = F.col("metric") == metric
    for name, op, val in matchers:
        v = label(name)
        if op == "=":
            cond = cond & (v == val)
        elif op == "!=":
            cond = cond & (v != val)
        elif op == "=~":
            cond = cond & full_match(v, val)
        elif op == "!~":
            cond = cond & ~full_match(v, val)
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
    return samples.filter(cond)


def label_values(samples: DataFrame, name: str = "pod", metric: str | None = None) -> DataFrame:
    df = samples if metric is None else samples.filter(F.col("metric") == metric)
    v = F.col("labels")[name]
    return df.filter(v.isNotNull()).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_series(samples: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """rows (exact) and an HLL estimate of distinct label sets per metric; metrics whose
    estimate is small are recounted exactly (their distinct keys are few, so the exact
    count is cheap)."""
    h = F.xxhash64(labels_key("labels"))
    est = samples.groupBy("metric").agg(F.count(F.lit(1)).alias("rows"),
                                        F.approx_count_distinct(h, rsd).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select("metric")
    exact = samples.join(F.broadcast(small), "metric", "left_semi").select("metric", h.alias("_h")).distinct()
    exact = exact.groupBy("metric").agg(F.count(F.lit(1)).alias("_exact"))
    out = est.join(exact, "metric", "left")
    return out.select("metric", "rows", F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias("series"))


# ---- alignment ----------------------------------------------------------------------------

def step_span(samples: DataFrame, ts: str = "timestamp") -> DataFrame:
    """One row: the whole seconds at or below the smallest and largest timestamp, in µs."""
    return samples.agg(
        (F.floor(F.min(F.unix_micros(ts)) / US) * US).cast("long").alias("_start"),
        (F.floor(F.max(F.unix_micros(ts)) / US) * US).cast("long").alias("_end"),
    )


def align_to_step(samples: DataFrame, span: DataFrame | None = None, step_s: int = STEP_S,
                  lookback_s: int = LOOKBACK_S, value: str = "value", ts: str = "timestamp") -> DataFrame:
    """Value of the latest usable sample with T - lookback < ts <= T at each grid step
    T = start + k step <= end (ties on ts: the largest value)."""
    span = span if span is not None else step_span(samples, ts)
    step, lb = step_s * US, lookback_s * US
    ok = samples.filter(is_usable(value)).withColumn("_lk", labels_key("labels")).withColumn("_us", F.unix_micros(ts))
    w = Window.partitionBy("metric", "_lk").orderBy("_us", value)
    ok = ok.withColumn("_next", F.lead("_us").over(w)).crossJoin(F.broadcast(span))
    bound = F.least(F.col("_us") + lb, F.coalesce(F.col("_next"), F.lit(FAR_FUTURE_US)))
    k_lo = F.floor((F.col("_us") - F.col("_start") + (step - 1)) / step).cast("long")
    k_hi = F.least(F.floor((bound - F.col("_start") - 1) / step), F.floor((F.col("_end") - F.col("_start")) / step)).cast("long")
    ok = ok.filter(k_lo <= k_hi).withColumn("_k", F.explode(F.sequence(k_lo, k_hi)))
    return ok.select(
        "metric", "labels", F.timestamp_micros(F.col("_start") + F.col("_k") * step).alias("step_time"),
        F.col(value).alias("value"),
    )


# ---- counters -----------------------------------------------------------------------------

def counter_rate(samples: DataFrame, window_s: int = RATE_WINDOW_S, ts: str = "timestamp") -> DataFrame:
    """Per-second increase over the trailing window (T - window, T] at each sample time;
    a drop counts as a reset to 0; needs two samples. Repeated times keep the largest
    value.

    Samples are moved and sorted with a short series key; label sets are joined back once per series."""
    ok = samples.filter(is_finite("value")).select(
        series_key().alias("_series"), F.col(ts).alias("timestamp"), F.unix_micros(ts).alias("_us"), "value")
    series = Window.partitionBy("_series")
    # All windows read the rows in one sort: of a repeated time, the largest value comes first.
    before = F.lag("_us").over(series.orderBy("_us", F.col("value").desc()))
    ok = ok.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("_us")))
    in_time = series.orderBy("_us")
    last = F.lag("value").over(in_time)
    ok = ok.withColumn("_rise", F.when(F.col("value") >= last, F.col("value") - last).otherwise(F.col("value")))
    w = in_time.rangeBetween(-(window_s * US - 1), 0)
    ok = ok.select("_series", "timestamp", "_us", F.first("_us").over(w).alias("_start"), F.collect_list("_rise").over(w).alias("_rises"))
    # the first sample's rise lies before the window
    inc = F.aggregate(F.slice("_rises", 2, F.size("_rises") - 1), F.lit(0.0), lambda total, rise: total + rise)
    span = (F.col("_us") - F.col("_start")) / F.lit(float(US))
    # A caller's filter on the rate can be evaluated before the one on the size, so both guard the division.
    two = F.size("_rises") >= 2
    rates = ok.filter(two).select("_series", "timestamp", F.when(two, inc / span).alias("rate"))
    return rates.join(_series_names(samples), "_series").select("metric", "labels", "timestamp", "rate")


def _series_names(samples: DataFrame) -> DataFrame:
    """Metric and labels of each series, one row for each ``series_key``."""
    # Entries can be grouped by hash; a map or its first value would need a sort of all samples.
    sets = samples.select("metric", F.map_entries("labels").alias("_entries")).distinct()
    names = sets.select("metric", F.map_from_entries("_entries").alias("labels"))
    return names.withColumn("_series", series_key()).dropDuplicates(["_series"])


def aligned_rates(samples: DataFrame, metric: str, span: DataFrame | None = None,
                  step_s: int = STEP_S, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """counter_rate of one metric, aligned to the step grid of the whole table."""
    span = span if span is not None else step_span(samples)
    r = counter_rate(samples.filter(F.col("metric") == metric))
    return align_to_step(r.withColumnRenamed("rate", "value"), span, step_s, lookback_s).withColumnRenamed("value", "rate")


def aggregate_by_labels(samples: DataFrame, metric: str = "container_memory_usage_bytes",
                        by: list[str] | None = None) -> DataFrame:
    by = by or ["pod"]
    span = step_span(samples)
    a = align_to_step(samples.filter(F.col("metric") == metric), span)
    return a.groupBy("step_time", *[F.col("labels")[k].alias(k) for k in by]).agg(
        F.sum("value").alias("total"), F.avg("value").alias("mean"), F.count(F.lit(1)).alias("series"))


def _without_name(labels: str = "labels") -> Column:
    return F.map_filter(F.col(labels), lambda k, v: k != "__name__")


def combine_series(samples: DataFrame, numerator: str = "request_duration_seconds_sum",
                   denominator: str = "request_duration_seconds_count") -> DataFrame:
    """rate(numerator) / rate(denominator) matched on step and all labels but the name;
    NULL when the denominator rate is 0."""
    span = step_span(samples)
    a = aligned_rates(samples, numerator, span).select(
        "step_time", labels_key(_without_name()).alias("_k"), F.col("rate").alias("_a"))
    b = aligned_rates(samples, denominator, span).select(
        "step_time", labels_key(_without_name()).alias("_k"), F.col("rate").alias("_b"))
    j = a.join(b, ["step_time", "_k"])
    return j.select("step_time", F.map_from_entries("_k").alias("labels"),
                    F.when(F.col("_b") != 0, F.col("_a") / F.col("_b")).alias("ratio"))


def service_traffic(samples: DataFrame, metric: str = "http_requests_total", span: DataFrame | None = None) -> DataFrame:
    """ok_rate: 2xx rates except the metrics route; error_rate: 4xx and 5xx rates."""
    r = aligned_rates(samples, metric, span)
    code, route = label("status_code"), label("route")
    ok = full_match(code, "2..") & (route != "/metrics")
    err = full_match(code, "4..") | full_match(code, "5..")
    return r.groupBy("step_time", F.col("labels")["name"].alias("service")).agg(
        F.coalesce(F.sum(F.when(ok, F.col("rate"))), F.lit(0.0)).alias("ok_rate"),
        F.coalesce(F.sum(F.when(err, F.col("rate"))), F.lit(0.0)).alias("error_rate"),
    )


def histogram_quantile(samples: DataFrame, quantiles=(0.5, 0.99), metric: str = "request_duration_seconds_bucket",
                       span: DataFrame | None = None) -> DataFrame:
    """Quantiles per step and service from cumulative bucket rates (a bucket ``le``
    counts every request up to its bound), linear inside a bucket; the +Inf bucket gives
    the largest finite bound; NULL without +Inf or rate."""
    r = aligned_rates(samples, metric, span)
    b = r.groupBy("step_time", F.col("labels")["name"].alias("service"), F.col("labels")["le"].alias("le")).agg(
        F.sum("rate").alias("_cum"))
    b = b.withColumn("_le", F.col("le").try_cast("double")).filter(F.col("_le").isNotNull())
    w = Window.partitionBy("step_time", "service").orderBy("_le")
    whole = Window.partitionBy("step_time", "service")
    b = b.withColumn("_prev", F.coalesce(F.lag("_cum").over(w), F.lit(0.0)))
    b = b.withColumn("_lower", F.coalesce(F.lag("_le").over(w), F.lit(0.0)))
    b = b.withColumn("_total", F.max(F.when(F.col("_le") == float("inf"), F.col("_cum"))).over(whole))
    b = b.withColumn("_maxfin", F.max(F.when(F.col("_le") != float("inf"), F.col("_le"))).over(whole))
    aggs = []
    for q in quantiles:
        rank = F.lit(q) * F.col("_total")
        inside = F.try_divide(rank - F.col("_prev"), F.col("_cum") - F.col("_prev"))
        val = F.when(F.col("_le") == float("inf"), F.col("_maxfin")).otherwise(
            F.col("_lower") + (F.col("_le") - F.col("_lower")) * inside)
        pick = F.when(F.col("_cum") >= rank, F.col("_le"))
        name = f"p{int(round(q * 100))}" if q * 100 == int(round(q * 100)) else f"p{str(q).replace('.', '_')}"
        aggs.append(F.min_by(val, pick).alias(name))
    g = b.groupBy("step_time", "service").agg(F.max("_total").alias("_total"), *aggs)
    cols = [F.when(F.col("_total") > 0, F.col(c)).alias(c) for c in g.columns if c.startswith("p")]
    return g.select("step_time", "service", *cols)


def service_health(samples: DataFrame) -> DataFrame:
    span = step_span(samples)
    t = service_traffic(samples, span=span)
    q = histogram_quantile(samples, span=span).select("step_time", "service", "p99")
    j = t.join(q, (t["step_time"] == q["step_time"]) & t["service"].eqNullSafe(q["service"]), "full")
    rr = F.col("ok_rate") + F.col("error_rate")
    return j.select(
        F.coalesce(t["step_time"], q["step_time"]).alias("step_time"),
        F.coalesce(t["service"], q["service"]).alias("service"),
        rr.alias("request_rate"),
        F.when(rr > 0, F.lit(100.0) * F.col("error_rate") / rr).alias("error_pct"),
        F.col("p99"),
    )


def resource_utilization(samples: DataFrame, metric: str = "node_memory_MemAvailable_bytes") -> DataFrame:
    """Memory used over capacity per instance and step: capacity is the instance's
    largest available value; bands ok < 65 <= warn < 90 <= critical."""
    a = align_to_step(samples.filter(F.col("metric") == metric))
    a = a.filter(F.col("labels")["instance"].isNotNull())
    per = a.groupBy("step_time", F.col("labels")["instance"].alias("instance")).agg(F.sum("value").alias("_avail"))
    w = Window.partitionBy("instance")
    per = per.withColumn("_cap", F.max("_avail").over(w))
    used = F.lit(100.0) * (F.lit(1.0) - F.col("_avail") / F.col("_cap"))
    per = per.withColumn("used_pct", F.when(F.col("_cap") != 0, used))
    per = per.withColumn("current_pct", F.max_by("used_pct", "step_time").over(w))
    band = F.when(F.col("used_pct") < 65, "ok").when(F.col("used_pct") < 90, "warn").when(
        F.col("used_pct").isNotNull(), "critical")
    return per.select("step_time", "instance", "used_pct", band.alias("band"), "current_pct")


# ---- alerts -------------------------------------------------------------------------------

def error_rate_steps(samples: DataFrame, span: DataFrame, code: str = "500",
                     metric: str = "http_requests_total", by: list[str] | None = None) -> DataFrame:
    r = aligned_rates(samples, metric, span).filter(label("status_code") == code)
    keys = [F.col("labels")[k].alias(k) for k in (by or [])]
    return r.groupBy("step_time", *keys, F.col("labels")["name"].alias("service")).agg(F.sum("rate").alias("rate"))


def sustained_alerts(samples: DataFrame, limit: float = 1.0, hold_s: int = 300, step_s: int = STEP_S,
                     by: list[str] | None = None) -> DataFrame:
    """Episodes of consecutive steps with error rate > limit; an episode fires once it
    lasts ``hold_s`` from its first step; resolved at the first step after it (NULL when
    it runs to the end of the grid)."""
    span = step_span(samples)
    steps = error_rate_steps(samples, span, by=by).filter(F.col("rate") > limit)
    keys = list(by or []) + ["service"]
    steps = steps.crossJoin(F.broadcast(span)).withColumn(
        "_k", ((F.unix_micros("step_time") - F.col("_start")) / (step_s * US)).cast("long"))
    w = Window.partitionBy(*keys).orderBy("_k")
    steps = steps.withColumn("_g", F.col("_k") - F.row_number().over(w))
    ep = steps.groupBy(*keys, "_g").agg(
        F.min("step_time").alias("started_at"), F.max("step_time").alias("_last"),
        F.max("rate").alias("peak_rate"), F.max("_end").alias("_end"), F.max("_start").alias("_start"))
    ep = ep.filter(seconds_between("started_at", "_last") >= hold_s)
    last_step_us = F.col("_start") + F.floor((F.col("_end") - F.col("_start")) / (step_s * US)) * (step_s * US)
    after = F.unix_micros("_last") + step_s * US
    return ep.select(
        *keys, "started_at",
        (F.col("started_at") + F.make_dt_interval(secs=F.lit(hold_s))).alias("fired_at"),
        F.when(after <= last_step_us, F.timestamp_micros(after)).alias("resolved_at"),
        "peak_rate",
    )


def group_alerts(alerts: DataFrame, severity: str = "slack", alertname: str = "HighErrorRate",
                 routes: list[tuple[str, str]] | None = None, default_receiver: str = DEFAULT_RECEIVER) -> DataFrame:
    """Group alerts by cluster and route each group by severity (default receiver
    otherwise); resolved alerts are included with their resolution time."""
    spark = alerts.sparkSession
    routes_df = spark.createDataFrame(routes or ALERT_ROUTES, "severity string, receiver string")
    a = alerts.withColumn("severity", F.lit(severity)).withColumn("alertname", F.lit(alertname))
    a = a.join(F.broadcast(routes_df), "severity", "left").withColumn(
        "receiver", F.coalesce(F.col("receiver"), F.lit(default_receiver)))
    return a.groupBy(F.col("cluster"), "receiver", "alertname").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("resolved_at").isNull()).alias("firing"),
        F.count_if(F.col("resolved_at").isNotNull()).alias("resolved"),
        F.array_sort(F.collect_set("service")).alias("services"),
        F.min("fired_at").alias("first_fired_at"),
        F.max("resolved_at").alias("last_resolved_at"),
        F.max("peak_rate").alias("peak_rate"),
    )


# ---- relabelling --------------------------------------------------------------------------

def _source_value(rule: dict, labels: str) -> Column:
    srcs = rule.get("source_labels", [])
    sep = rule.get("separator", ";")
    return F.concat_ws(sep, *[F.coalesce(F.col(labels)[s], F.lit("")) for s in srcs])


def _put(m: Column, key: Column, value: Column) -> Column:
    """``m`` with ``key`` set to ``value``; an empty value removes the label."""
    rest = F.map_filter(m, lambda k, v: k != key)
    return F.when(value == "", rest).otherwise(F.map_concat(rest, F.create_map(key, value)))


def relabel(samples: DataFrame, rules: list[dict] | None = None, labels: str = "labels") -> DataFrame:
    """Apply keep, drop, replace, labelmap, labeldrop and labelkeep rules in order, with
    whole-string regexes, '$1' style replacements and ';' as the default separator.

    Each rule reads its input map once, so the expression grows linearly with the rule
    list. Keep and drop rules only mark rows; the marked rows are removed at the end,
    which keeps the filter from copying every earlier rewrite into the scan.
    """
    df = samples.withColumn("_kept", F.lit(True))
    for rule in (rules if rules is not None else DEFAULT_RELABEL_RULES):
        act = rule.get("action", "replace")
        regex = rule.get("regex", "(.*)")
        pat = f"^(?:{regex})$"
        if act in ("keep", "drop"):
            hit = _source_value(rule, labels).rlike(pat)
            df = df.withColumn("_kept", F.col("_kept") & (hit if act == "keep" else ~hit))
        elif act == "replace":
            src = _source_value(rule, labels)
            new = F.regexp_replace(src, pat, rule.get("replacement", "$1"))
            target = F.lit(rule["target_label"])
            df = df.withColumn(labels, F.when(src.rlike(pat), _put(F.col(labels), target, new))
                               .otherwise(F.col(labels)))
        elif act == "labelmap":
            rep = rule.get("replacement", "$1")
            hits = F.filter(F.map_entries(F.col(labels)), lambda e: e["key"].rlike(pat))
            df = df.withColumn(labels, F.aggregate(
                hits, F.col(labels),
                lambda acc, e: _put(acc, F.regexp_replace(e["key"], pat, rep), e["value"])))
        elif act in ("labeldrop", "labelkeep"):
            keep = act == "labelkeep"
            df = df.withColumn(labels, F.map_filter(
                F.col(labels), lambda k, v: k.rlike(pat) if keep else ~k.rlike(pat)))
        else:
            raise ValueError(f"unknown relabel action {act!r}")
    return df.filter("_kept").drop("_kept")


# ---- other metric views ---------------------------------------------------------------------

def read_metric_snapshot(samples: DataFrame) -> DataFrame:
    """Latest usable sample per (metric, label set); ties on time take the largest value."""
    ok = samples.filter(is_usable("value")).withColumn("_lk", labels_key("labels"))
    g = ok.groupBy("metric", "_lk").agg(
        F.max_by(F.struct("labels", "timestamp", "value"), F.struct("timestamp", "value")).alias("_s"))
    return g.select("metric", "_s.labels", "_s.timestamp", "_s.value")


def fault_window_impact(samples: DataFrame, faults: DataFrame, before_s: int = 3600) -> DataFrame:
    """Mean value per metric during each fault window against the hour before it."""
    f = broadcast_if_small(faults.select("experiment_id", "fault_start", "fault_end"))
    ok = samples.filter(is_finite("value")).select("metric", "timestamp", "value")
    before = F.col("fault_start") - F.make_dt_interval(secs=F.lit(before_s))
    cond = (ok["timestamp"] >= before) & (ok["timestamp"] <= f["fault_end"])
    j = ok.join(f, cond)
    in_before = F.col("timestamp") < F.col("fault_start")
    g = j.groupBy("metric", "experiment_id").agg(
        F.avg(F.when(in_before, F.col("value"))).alias("before_mean"),
        F.avg(F.when(~in_before, F.col("value"))).alias("during_mean"))
    ratio = F.when((F.col("before_mean") != 0), F.col("during_mean") / F.col("before_mean"))
    return g.select("metric", "experiment_id", "before_mean", "during_mean", ratio.alias("ratio"))


def counter_kpi_table(samples: DataFrame, train_share: float = 0.75) -> DataFrame:
    """Per service, the total request rate on the step grid as a KPI series keyed by a
    name-based UUID of 'requests_' + service."""
    from kpiwatch.functions.columns import uuid5_dns
    t = service_traffic(samples)
    span = t.agg(F.min(F.unix_seconds("step_time")).alias("_a"), F.max(F.unix_seconds("step_time")).alias("_b"))
    t = t.crossJoin(F.broadcast(span))
    ts = F.unix_seconds("step_time")
    cut = F.col("_a") + F.lit(train_share) * (F.col("_b") - F.col("_a"))
    return t.select(
        ts.cast("long").alias("timestamp"),
        (F.col("ok_rate") + F.col("error_rate")).alias("value"),
        F.lit(0).alias("label"),
        uuid5_dns(F.concat(F.lit("requests_"), F.col("service"))).alias("kpi_id"),
        F.lit(0).alias("missing"),
        (ts > cut).cast("int").alias("is_test"),
    )
