"""Jobs over samples of nodes and services: utilisation, uptime, and alerts on faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.operators import nodes
from kpiwatch.plans.samples import _SPAN, _align_sql, _label, _rate_sql
from kpiwatch.session import read_table


def node_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes.node_utilization(read_table(spark, tables_dir, "node_samples"))


def uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes.uptime(read_table(spark, tables_dir, "node_samples"))


def fault_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes.fault_alerts(read_table(spark, tables_dir, "node_samples"), read_table(spark, tables_dir, "fault_windows"))


# ---- reference SQL (DuckDB over the tables as views named after them) ------------------------

_POINTS = """pts as (select metric, list_sort(map_entries(labels)) as lk, epoch_us(timestamp) as us, max(value) as value
        from metric_samples where value is not null and cast(value as varchar) not in ('nan', '-nan') group by all)"""

UPTIME_SQL = f"""
with {_SPAN}, {_POINTS}, {_align_sql("a", "pts")},
b as (select step_us, metric, value, list_filter(lk, lambda e: e.key <> '__name__') as l from a)
select 'process' as kind, make_timestamp(step_us) as step_time, map_from_entries(l) as labels, step_us / 1000000 - value as uptime_s
from b where metric = 'process_start_time_seconds'
union all
select 'node', make_timestamp(c.step_us), map_from_entries(c.l), c.value - s.value
from b c join b s on c.step_us = s.step_us and c.l = s.l
where c.metric = 'node_time_seconds' and s.metric = 'node_boot_time_seconds'
""".replace("metric_samples", "node_samples")

_TERM = "sum(value) filter (metric = '{}')"


def _share(used: str, size: str) -> str:
    return f"case when {size} <> 0 then 100 * ({used}) / {size} end"


def _cluster(used: str, size: str) -> str:
    both = f"filter (({used}) is not null and {size} is not null)"
    return _share(f"sum({used}) {both}", f"(sum({size}) {both})")


_SHARES = {"cpu": ("cores - idle", "cores"), "load5": ("load5", "cores"), "load15": ("load15", "cores"),
           "memory": ("mt - ma", "mt"), "swap": ("st - sf", "st"), "disk": ("ds - da", "ds")}

NODE_UTILIZATION_SQL = f"""
with {_SPAN}, {_POINTS}, {_align_sql("a", "pts")},
{_rate_sql("r", "metric = 'node_cpu_seconds_total' and labels['mode'] = 'idle'")}, {_align_sql("i", "r")},
g as (select step_us, {_label("lk", "instance")} as instance, metric, value, {_label("lk", "cpu")} as cpu from a
      where not starts_with(metric, 'node_filesystem')
         or ({_label("lk", "mountpoint")} = '/' and {_label("lk", "fstype")} is distinct from 'rootfs')),
n as (select step_us, instance, count(distinct cpu) filter (metric = 'node_cpu_seconds_total') as cores,
             avg(value) filter (metric = 'node_load5') as load5, avg(value) filter (metric = 'node_load15') as load15,
             {_TERM.format("node_memory_MemAvailable_bytes")} as ma, {_TERM.format("node_memory_MemTotal_bytes")} as mt,
             {_TERM.format("node_memory_SwapFree_bytes")} as sf, {_TERM.format("node_memory_SwapTotal_bytes")} as st,
             {_TERM.format("node_filesystem_avail_bytes")} as da, {_TERM.format("node_filesystem_size_bytes")} as ds
      from g where instance is not null group by all having count(*) filter (metric = 'node_cpu_seconds_total') > 0),
idle as (select step_us, {_label("lk", "instance")} as instance, sum(value) as idle from i group by all),
u as (select * from n left join idle using (step_us, instance))
select make_timestamp(step_us) as step_time, instance, cores, {", ".join(_share(*x) for x in _SHARES.values())} from u
union all
select make_timestamp(step_us), null, cast(sum(cores) as bigint), {", ".join(_cluster(*x) for x in _SHARES.values())} from u group by step_us
""".replace("metric_samples", "node_samples")


def _firings_sql(rule: nodes.ErrorRateRule) -> str:
    name = rule.severity
    rates = _rate_sql(f"r_{name}", "metric = 'request_duration_seconds_count' and labels['status_code'] = '500'")
    return f"""{rates.replace("59999999", str(rule.window_s * 1_000_000 - 1))}, {_align_sql(f"a_{name}", f"r_{name}")},
e_{name} as (select lk, step_us, step_us - 15000000 * row_number() over (partition by lk order by step_us) as run
           from a_{name} where value > {rule.limit}),
f_{name} as (select '{name}' as severity, {_label("lk", "name")} as service, min(step_us) + {rule.hold_s}000000 as fired
           from e_{name} group by lk, run having max(step_us) - min(step_us) >= {rule.hold_s}000000)"""


FAULT_ALERTS_SQL = f"""
with {_SPAN}, {", ".join(_firings_sql(rule) for rule in nodes.ERROR_RATE_RULES)},
f as ({" union all ".join(f"select * from f_{rule.severity}" for rule in nodes.ERROR_RATE_RULES)}),
w as (select experiment_id, epoch_us(fault_start) as s, epoch_us(fault_end) + recovery_minutes * 60000000 as e, severity
      from fault_windows, (values {", ".join(f"('{rule.severity}')" for rule in nodes.ERROR_RATE_RULES)}) v(severity))
select experiment_id, w.severity, count(fired) as alerts, count(distinct service) as services,
       make_timestamp(min(fired)) as first_fired_at, cast(floor((min(fired) - any_value(s)) / 1000000) as bigint) as delay_s
from w left join f on f.severity = w.severity and fired between s and e group by experiment_id, w.severity
""".replace("metric_samples", "node_samples")
