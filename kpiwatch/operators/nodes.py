"""Monitoring of nodes and processes: utilisation, uptime, and which faults alert rules caught.

Rates and values lie on the step grid of the whole table, as in ``operators.monitoring``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.columns import labels_key
from kpiwatch.operators.monitoring import STEP_S, align_to_step, counter_rate, step_span
from kpiwatch.session import broadcast_if_small


@dataclass(frozen=True)
class ErrorRateRule:
    """Fires once a rate has stayed above ``limit`` for ``hold_s`` seconds."""

    severity: str
    window_s: int
    limit: float
    hold_s: int


ERROR_RATE_RULES = [ErrorRateRule("slack", 300, 1.0, 300), ErrorRateRule("email", 60, 0.1, 60)]

# What each percentage is made of: its metrics, and how two terms give what is used.
GAUGES = {
    "node_load5": "load5", "node_load15": "load15",
    "node_memory_MemAvailable_bytes": "memory_free", "node_memory_MemTotal_bytes": "memory_size",
    "node_memory_SwapFree_bytes": "swap_free", "node_memory_SwapTotal_bytes": "swap_size",
    "node_filesystem_avail_bytes": "disk_free", "node_filesystem_size_bytes": "disk_size",
}
CPU = "node_cpu_seconds_total"
PERCENTAGES = ["cpu", "load5", "load15", "memory", "swap", "disk"]


def _percent(used: Column, size: Column) -> Column:
    return F.when(size != 0, F.lit(100.0) * used / size)


def node_utilization(samples: DataFrame) -> DataFrame:
    """CPU, load, memory, swap and disk in percent for each step and node, and for the
    cluster (instance NULL), which counts a node only where it has all terms of a percentage."""
    span = step_span(samples)
    label = lambda name: F.col("labels")[name]
    root_disk = (label("mountpoint") == "/") & (F.coalesce(label("fstype"), F.lit("")) != "rootfs")
    own = samples.where(label("instance").isNotNull())
    gauges = own.where(F.col("metric").isin(CPU, *GAUGES) & (~F.col("metric").startswith("node_filesystem") | root_disk))
    names = F.create_map(*[F.lit(x) for pair in GAUGES.items() for x in pair])
    values = align_to_step(gauges, span).select(
        "step_time", label("instance").alias("instance"), F.coalesce(names[F.col("metric")], F.lit("cpu")).alias("term"), "value", label("cpu").alias("core"))
    rates = align_to_step(counter_rate(own.where((F.col("metric") == CPU) & (label("mode") == "idle"))).withColumnRenamed("rate", "value"), span)
    idle = rates.select("step_time", label("instance").alias("instance"), F.lit("idle").alias("term"), "value", F.lit(None).cast("string").alias("core"))

    def term(name: str, agg=F.sum) -> Column:
        return agg(F.when(F.col("term") == name, F.col("value"))).alias(name)

    terms = [name for name in [*GAUGES.values(), "idle"] if not name.startswith("load")]
    nodes = values.unionByName(idle).groupBy("step_time", "instance").agg(
        F.count_if(F.col("term") == "cpu").alias("_seen"),
        F.size(F.collect_set(F.when(F.col("term") == "cpu", F.col("core")))).cast("long").alias("cores"),
        *[term(name) for name in terms], term("load5", F.avg), term("load15", F.avg),
    ).where("_seen > 0")
    used = {"cpu": F.col("cores") - F.col("idle"), "load5": F.col("load5"), "load15": F.col("load15"),
            **{name: F.col(f"{name}_size") - F.col(f"{name}_free") for name in ("memory", "swap", "disk")}}
    size = {name: F.col(f"{name}_size") if name in ("memory", "swap", "disk") else F.col("cores").cast("double") for name in PERCENTAGES}
    parts = nodes.select("step_time", "instance", "cores", *[
        F.when(used[name].isNotNull() & size[name].isNotNull(), F.struct(used[name].cast("double").alias("used"), size[name].alias("size"))).alias(name)
        for name in PERCENTAGES])
    shares = [_percent(F.col(f"{name}.used"), F.col(f"{name}.size")).alias(f"{name}_pct") for name in PERCENTAGES]
    cluster = parts.groupBy("step_time").agg(F.sum("cores").alias("cores"), *[
        F.struct(F.sum(f"{name}.used").alias("used"), F.sum(f"{name}.size").alias("size")).alias(name) for name in PERCENTAGES])
    whole = cluster.select("step_time", F.lit(None).cast("string").alias("instance"), "cores", *shares)
    return parts.select("step_time", "instance", "cores", *shares).unionByName(whole)


def uptime(samples: DataFrame) -> DataFrame:
    """Seconds since the recorded start, for each process and node at each step."""
    clock, boot, started = "node_time_seconds", "node_boot_time_seconds", "process_start_time_seconds"
    aligned = align_to_step(samples.where(F.col("metric").isin(clock, boot, started)), step_span(samples))
    labels = F.map_filter("labels", lambda name, _: name != "__name__")
    of = lambda metric: aligned.where(F.col("metric") == metric).select("step_time", labels.alias("labels"), labels_key(labels).alias("_key"), "value")
    processes = of(started).select(F.lit("process").alias("kind"), "step_time", "labels", (F.unix_seconds("step_time") - F.col("value")).alias("uptime_s"))
    starts = of(boot).select("step_time", "_key", F.col("value").alias("_boot"))
    nodes = of(clock).join(starts, ["step_time", "_key"])
    return processes.unionByName(nodes.select(F.lit("node").alias("kind"), "step_time", "labels", (F.col("value") - F.col("_boot")).alias("uptime_s")))


def rule_firings(samples: DataFrame, rule: ErrorRateRule, span: DataFrame, metric: str = "request_duration_seconds_count") -> DataFrame:
    """severity, service and fired_at of each episode of server errors that outlasts a rule."""
    errors = samples.where((F.col("metric") == metric) & (F.col("labels")["status_code"] == "500"))
    rates = align_to_step(counter_rate(errors, rule.window_s).withColumnRenamed("rate", "value"), span)
    above = rates.where(F.col("value") > rule.limit).select(labels_key("labels").alias("_key"), F.col("labels")["name"].alias("service"), F.unix_micros("step_time").alias("_us"))
    step = STEP_S * 1_000_000
    run = F.col("_us") - F.row_number().over(Window.partitionBy("_key").orderBy("_us")).cast("long") * step
    episodes = above.withColumn("_run", run).groupBy("_key", "service", "_run").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    fired = F.col("_first") + rule.hold_s * 1_000_000
    return episodes.where(fired <= F.col("_last")).select(F.lit(rule.severity).alias("severity"), "service", F.timestamp_micros(fired).alias("fired_at"))


def fault_alerts(samples: DataFrame, faults: DataFrame, rules: list[ErrorRateRule] | None = None) -> DataFrame:
    """For each fault and rule, the alerts from the fault's start to the end of its recovery.
    Faults that no rule caught stay, with no alerts."""
    rules = rules or ERROR_RATE_RULES
    span = step_span(samples)
    firings = None
    for rule in rules:
        found = rule_firings(samples, rule, span)
        firings = found if firings is None else firings.unionByName(found)
    windows = broadcast_if_small(faults.select("experiment_id", "fault_start", (F.col("fault_end") + F.make_dt_interval(mins=F.col("recovery_minutes"))).alias("_until")))
    caught = firings.join(windows, F.col("fired_at").between(F.col("fault_start"), F.col("_until"))).groupBy("experiment_id", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("service").alias("services"), F.min("fired_at").alias("first_fired_at"))
    every = faults.select("experiment_id", "fault_start", F.explode(F.array(*[F.lit(rule.severity) for rule in rules])).alias("severity"))
    delay = F.floor((F.unix_micros("first_fired_at") - F.unix_micros("fault_start")) / 1_000_000)
    return every.join(caught, ["experiment_id", "severity"], "left").select(
        "experiment_id", "severity", F.coalesce("alerts", F.lit(0)).alias("alerts"), F.coalesce("services", F.lit(0)).alias("services"),
        "first_fired_at", delay.cast("long").alias("delay_s"))
