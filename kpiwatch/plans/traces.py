"""Jobs over traced requests: the daily service graph, and where the time went during faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.operators import traces
from kpiwatch.session import materialize, new_run_dir, read_table


def service_dependencies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily job: the service graph, written by day. A rerun into the same folder replaces the
    days that it covers and leaves the others."""
    graph = materialize(traces.service_dependencies(read_table(spark, tables_dir, "trace_spans")))
    graph.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
        out_dir or new_run_dir(spark, "service_dependencies"))
    return graph


def locate_fault_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.locate_fault_service(read_table(spark, tables_dir, "trace_spans"), read_table(spark, tables_dir, "fault_windows"))


# ---- reference SQL (DuckDB over the tables as views named after them) ------------------------

SERVICE_DEPENDENCIES_SQL = """
with s as (select trace_id, span_id, parent_id, lower(service) as service, lower(peer_service) as peer, started_at, error from trace_spans),
c as (select s.trace_id, s.span_id, p.service as caller, s.service as callee
      from s join s p on p.trace_id = s.trace_id and p.span_id = s.parent_id and p.service <> s.service
      union
      select trace_id, span_id, service, peer from s where peer <> service
         and not exists (from s k where k.trace_id = s.trace_id and k.parent_id = s.span_id)),
f as (select trace_id, span_id, coalesce(bool_or(error), false) as failed from s group by all),
d as (select trace_id, cast(make_timestamp(min(epoch_us(started_at))) as date) as day from s group by all)
select day, caller, callee, count(*) as calls, count(*) filter (where failed) as failed_calls
from c join f using (trace_id, span_id) join d using (trace_id) group by all
"""

LOCATE_FAULT_SERVICE_SQL = """
with s as materialized (
    select *, row_number() over () as id, epoch_us(started_at) as a, epoch_us(started_at) + duration_us as b
    from (select distinct * from trace_spans where duration_us >= 0)),
k as (select p.id, greatest(p.a, c.a) as x, least(p.b, c.b) as y
      from s p join s c on c.trace_id = p.trace_id and c.parent_id = p.span_id where greatest(p.a, c.a) < least(p.b, c.b)),
u as (select id, x, y, max(y) over (partition by id order by x, y rows between unbounded preceding and 1 preceding) as z from k),
v as (select id, sum(greatest(0, y - greatest(x, coalesce(z, x)))) as covered from u group by id),
t as (select trace_id, lower(service) as service, sum(duration_us - coalesce(covered, 0)) as own
      from s left join v using (id) group by all),
g as (select trace_id, min(started_at) as began from s group by all),
w as (select distinct experiment_id, experiment_start, fault_start, fault_end from fault_windows),
m as (select w.*, service,
             avg(own) filter (where began >= experiment_start and began < fault_start) / 1000 as before_ms,
             avg(own) filter (where began between fault_start and fault_end) / 1000 as during_ms
      from w join g on (began >= experiment_start and began < fault_start) or began between fault_start and fault_end
      join t using (trace_id) group by all)
select experiment_id, service, before_ms, during_ms, during_ms - before_ms as added_ms,
       case when during_ms - before_ms is not null then
           rank() over (partition by experiment_id, experiment_start, fault_start, fault_end order by during_ms - before_ms desc nulls last) end as place
from m
"""
