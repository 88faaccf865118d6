"""Jobs over the collected samples: collection from stored responses, cleaning,
standardisation into a KPI table, profiling and monitoring queries.

Every job takes the session and the folder holding the tables and returns a DataFrame
whose work grows with those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators import clean, coverage, monitoring, profile
from kpiwatch.session import materialize, new_run_dir, read_table
from kpiwatch.sources import files, responses

SAMPLE_COLUMNS = ["timestamp", "value", "metric", "labels", "series_id"]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def _faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fault_windows")


# ---- collection ---------------------------------------------------------------------------

def flatten_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.flatten_samples(read_table(spark, tables_dir, "range_responses")).drop("fetched_at")


def plan_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check of a collection run: the time ranges of each query that must be fetched again."""
    return coverage.missing_ranges(read_table(spark, tables_dir, "range_responses"))


def keyed_samples(merged: DataFrame, catalog: DataFrame, faults: DataFrame) -> DataFrame:
    """Converted, keyed and fault-labelled points from those of ``responses.latest_points``. What
    depends on the series alone is computed before its points are spread; ``_fetch`` is each
    point's fetch."""
    df = clean.series_keys(merged).select("metric", "labels", "series_id", "kpi_id", F.explode("points").alias("_p"))
    df = df.select("*", "_p.timestamp", "_p.value", F.struct("_p.fetched_at", "_p.response_id").alias("_fetch")).drop("_p")
    return clean.label_faults(clean.apply_catalog(df, catalog), faults).drop("experiment_id")


def collect_samples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    hours = clean.normalize_labels(responses.series_hours(read_table(spark, tables_dir, "range_responses")))
    # The split reads all times before the first row is written.
    merged = materialize(responses.latest_points(hours))
    df = keyed_samples(merged, read_table(spark, tables_dir, "metric_catalog"), _faults(spark, tables_dir))
    df = clean.split_by_fraction(df, 0.75)
    return df.select("timestamp", "value", "metric", "alias", "unit", "labels", "series_id", "kpi_id",
                     "is_fault", "is_train")


def write_manifest(spark: SparkSession, samples: DataFrame, faults: DataFrame, path: str) -> None:
    """A one-row manifest: rows, first and last timestamp, and the fault windows used."""
    used = faults.agg(F.array_sort(F.collect_list("experiment_id")).alias("fault_windows"))
    stats = samples.agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_timestamp"),
                        F.max("timestamp").alias("last_timestamp"))
    stats.crossJoin(used).coalesce(1).write.mode("overwrite").json(path)


def collect_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole collection job: responses -> samples written by metric, plus a manifest.
    Rerunning into the same folder overwrites it, so a restart duplicates nothing."""
    out_dir = out_dir or new_run_dir(spark, "collect_samples")
    df = collect_samples_table(spark, tables_dir)
    files.write_samples(df, f"{out_dir}/samples")
    written = spark.read.parquet(f"{out_dir}/samples")
    write_manifest(spark, written, _faults(spark, tables_dir), f"{out_dir}/manifest")
    return written.select("timestamp", "value", "metric", "alias", "unit", "labels", "series_id", "kpi_id",
                          "is_fault", "is_train")


def available_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.available_metrics(_samples(spark, tables_dir), read_table(spark, tables_dir, "metric_catalog"))


def select_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.select_metrics(_samples(spark, tables_dir), read_table(spark, tables_dir, "metric_catalog"))


def read_metric_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.read_metric_snapshot(_samples(spark, tables_dir))


# ---- cleaning -----------------------------------------------------------------------------

def repair_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.repair_samples(_samples(spark, tables_dir)).select(*SAMPLE_COLUMNS)


def tag_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.tag_service(_samples(spark, tables_dir)).select("timestamp", "metric", "labels", "is_tagged")


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.forward_fill(_samples(spark, tables_dir)).select("timestamp", "metric", "series_id", "value")


def value_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean.value_diff(_samples(spark, tables_dir))
    return df.select("timestamp", "series_id", F.when(F.isnan("value"), None).otherwise(F.col("value")).alias("value"),
                     "value_diff")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.calendar_features(_samples(spark, tables_dir)).select(
        "timestamp", "series_id", "hour", "minute", "day_of_week")


def split_by_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.split_by_fraction(_samples(spark, tables_dir).drop("is_train"), 0.75).select(
        "timestamp", "metric", "series_id", "is_train")


def split_at_fault(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.split_at_fault(_samples(spark, tables_dir), _faults(spark, tables_dir)).select(
        "timestamp", "metric", "series_id", "dataset")


def drop_constant_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_constant_metrics(_samples(spark, tables_dir)).select(*SAMPLE_COLUMNS)


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.normalize_labels(_samples(spark, tables_dir)).select(*SAMPLE_COLUMNS)


def assign_series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.assign_series_keys(_samples(spark, tables_dir)).select(
        "timestamp", "value", "metric", "labels", "series_id", "kpi_id", "collisions")


def label_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _samples(spark, tables_dir).drop("is_fault")
    return clean.label_faults(df, _faults(spark, tables_dir)).select(
        "timestamp", "value", "metric", "labels", "series_id", "is_fault", "experiment_id")


def inject_anomalies(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return clean.inject_anomalies(_samples(spark, tables_dir), _faults(spark, tables_dir), seed).select(
        "timestamp", "value", "metric", "labels", "is_fault")


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.prune_columns(_samples(spark, tables_dir).select(*SAMPLE_COLUMNS, "unit", "is_fault"))


def clean_samples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_samples(_samples(spark, tables_dir), _faults(spark, tables_dir))


def clean_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole cleaning job: cleaned samples and their overview are written, then read back."""
    out_dir = out_dir or new_run_dir(spark, "clean_samples")
    files.write_table(clean_samples_table(spark, tables_dir), f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    files.write_table(profile.samples_overview(cleaned), f"{out_dir}/overview")
    return cleaned


def build_kpi_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole standardisation job: cleaned samples of the first experiment as a KPI table,
    written ordered by kpi_id and timestamp, with its overview."""
    out_dir = out_dir or new_run_dir(spark, "build_kpi_table")
    kpi = clean.to_kpi_table(clean_samples_table(spark, tables_dir))
    files.write_kpi(kpi, f"{out_dir}/kpi")
    written = spark.read.parquet(f"{out_dir}/kpi")
    files.write_table(profile.dataset_overview(written), f"{out_dir}/overview")
    return written


# ---- profiling ----------------------------------------------------------------------------

def profile_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_series(_samples(spark, tables_dir))


def profile_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_metrics(_samples(spark, tables_dir))


def profile_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_values(_samples(spark, tables_dir))


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.time_coverage(_samples(spark, tables_dir))


# ---- monitoring ---------------------------------------------------------------------------

def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.select_series(_samples(spark, tables_dir)).select("timestamp", "value", "metric", "labels")


def align_to_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.align_to_step(_samples(spark, tables_dir))


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.counter_rate(_samples(spark, tables_dir))


def aggregate_by_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.aggregate_by_labels(_samples(spark, tables_dir))


def combine_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.combine_series(_samples(spark, tables_dir))


def service_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.service_traffic(_samples(spark, tables_dir))


def histogram_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.histogram_quantile(_samples(spark, tables_dir))


def service_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.service_health(_samples(spark, tables_dir))


def resource_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.resource_utilization(_samples(spark, tables_dir))


def label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.label_values(_samples(spark, tables_dir), "pod")


def relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.relabel(_samples(spark, tables_dir)).select("timestamp", "value", "metric", "labels")


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.sustained_alerts(_samples(spark, tables_dir))


def group_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per (namespace, service), grouped by cluster (the namespace) and routed."""
    alerts = monitoring.sustained_alerts(_samples(spark, tables_dir), by=["namespace"])
    return monitoring.group_alerts(alerts.withColumnRenamed("namespace", "cluster"))


def approx_distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_distinct_series(_samples(spark, tables_dir))


def counter_kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.counter_kpi_table(_samples(spark, tables_dir))


def fault_window_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.fault_window_impact(_samples(spark, tables_dir), _faults(spark, tables_dir))


# ---- reference SQL (DuckDB over the tables as views named after them) ------------------------
# NaN is tested through its text form: DuckDB may fold isnan() on a Parquet column to false
# when the file's statistics leave NaN out.

REPAIR_SAMPLES_SQL = """
select timestamp,
       case when value is null or cast(value as varchar) in ('nan', '-nan') or isinf(value) then null else value end as value,
       replace(metric, '_%!', '%') as metric, labels, series_id
from metric_samples
"""

TAG_SERVICE_SQL = """
select timestamp, metric, labels,
       case when coalesce(contains(lower(case when map_contains(labels, 'pod') then labels['pod']
                                              else labels['app'] end), 'payment'), false)
            then 1 else 0 end as is_tagged
from metric_samples
"""

FORWARD_FILL_SQL = """
select timestamp, metric, series_id,
       last_value(case when cast(value as varchar) in ('nan', '-nan') then null else value end ignore nulls) over (
           partition by series_id order by timestamp, value nulls last
           rows between unbounded preceding and current row) as value
from metric_samples
"""

SPLIT_BY_FRACTION_SQL = """
with span as (select epoch_us(min(timestamp)) as lo, epoch_us(max(timestamp)) as hi from metric_samples)
select timestamp, metric, series_id,
       case when epoch_us(timestamp) <= lo + 0.75 * (hi - lo) then 1 else 0 end as is_train
from metric_samples, span
"""

SPLIT_AT_FAULT_SQL = """
select timestamp, metric, series_id,
       case when timestamp < (select fault_start from fault_windows where experiment_id = 'exp-01')
            then 'train' else 'test' end as dataset
from metric_samples
"""

CALENDAR_FEATURES_SQL = """
select timestamp, series_id,
       hour(timestamp at time zone 'UTC') as hour,
       minute(timestamp at time zone 'UTC') as minute,
       isodow(timestamp at time zone 'UTC') - 1 as day_of_week
from metric_samples
"""

VALUE_DIFF_SQL = """
with s as (select timestamp, series_id, case when cast(value as varchar) in ('nan', '-nan') then null else value end as v, value
           from metric_samples)
select timestamp, series_id, v as value,
       v - lag(v) over (partition by series_id order by timestamp, value nulls last) as value_diff
from s
"""

DROP_CONSTANT_METRICS_SQL = """
with varying as (select metric from metric_samples
                 where value is not null and not cast(value as varchar) in ('nan', '-nan')
                 group by metric having max(value) > min(value))
select timestamp, value, metric, labels, series_id
from metric_samples where metric in (select metric from varying)
"""

AVAILABLE_METRICS_SQL = """
select metric,
       case when metric in (select name from metric_catalog) then 1 else 0 end as in_catalog,
       count(*) as samples
from metric_samples group by metric
"""

NORMALIZE_LABELS_SQL = """
with e as (
    select *, list_transform(map_entries(labels), lambda x: {
        'k': lower(case when regexp_matches(regexp_replace(x.key, '[^a-zA-Z0-9_]', '_', 'g'), '^[0-9]')
                        then 'label_' || regexp_replace(x.key, '[^a-zA-Z0-9_]', '_', 'g')
                        else regexp_replace(x.key, '[^a-zA-Z0-9_]', '_', 'g') end),
        'v': x.value, 'o': x.key}) as ents
    from metric_samples)
select timestamp, value, metric,
       map_from_entries(list_transform(
           list_filter(ents, lambda x: len(list_filter(ents, lambda y: y.k = x.k and y.o < x.o)) = 0),
           lambda x: {'key': x.k, 'value': x.v})) as labels,
       series_id
from e
"""

LABEL_FAULTS_SQL = """
with s as (select *, row_number() over () as rid from metric_samples),
hits as (select s.rid, min(struct_pack(fs := f.fault_start, id := f.experiment_id)) as m
         from s join fault_windows f on s.timestamp between f.fault_start and f.fault_end
         group by s.rid)
select s.timestamp, s.value, s.metric, s.labels, s.series_id,
       case when hits.m is null then 0 else 1 end as is_fault, hits.m.id as experiment_id
from s left join hits using (rid)
"""


# ---- reference SQL for the monitoring queries ------------------------------------------------
# Series are (metric, label set); a label set is grouped through its sorted entries. Steps
# are 15 s from the whole second at or below the table's first sample to the one at or below
# its last; an aligned value is the latest sample within 300 s at or before the step; a
# counter rate uses the samples of the trailing minute, a drop counting as a reset.

_USABLE = "value is not null and cast(value as varchar) not in ('nan', '-nan')"
_FINITE = "value is not null and cast(value as varchar) not in ('nan', '-nan', 'inf', '-inf')"

_SPAN = """span as (select cast(floor(epoch_us(min(timestamp)) / 1000000) as bigint) * 1000000 as st,
                       cast(floor(epoch_us(max(timestamp)) / 1000000) as bigint) * 1000000 as en
                from metric_samples)"""


def _rate_sql(name: str, where: str) -> str:
    return f"""{name}_pts as (select metric, list_sort(map_entries(labels)) as lk, epoch_us(timestamp) as us,
                               max(value) as v
                        from metric_samples where {where} and {_FINITE} group by all),
{name}_win as (select *, list(v order by us) over w as l, min(us) over w as u0 from {name}_pts
               window w as (partition by metric, lk order by us range between 59999999 preceding and current row)),
{name} as (select metric, lk, us,
                  list_sum(list_transform(range(2, len(l) + 1),
                           lambda i: case when l[i] >= l[i - 1] then l[i] - l[i - 1] else l[i] end))
                  / ((us - u0) / 1000000.0) as value
           from {name}_win where len(l) >= 2)"""


def _align_sql(name: str, src: str) -> str:
    return f"""{name}_n as (select *, lead(us) over (partition by metric, lk order by us) as nx from {src}),
{name}_k as (select n.*, span.st,
                    cast(ceil((us - st) / 15000000.0) as bigint) as k_lo,
                    least(cast(floor((least(us + 300000000, coalesce(nx, 9000000000000000000)) - st - 1) / 15000000.0)
                               as bigint),
                          cast(floor((en - st) / 15000000.0) as bigint)) as k_hi
             from {name}_n n, span),
{name} as (select metric, lk, unnest(range(st + k_lo * 15000000, st + k_hi * 15000000 + 1, 15000000)) as step_us,
                  value
           from {name}_k where k_lo <= k_hi)"""


def _label(lk: str, key: str) -> str:
    return f"map_from_entries({lk})['{key}']"


SELECT_SERIES_SQL = """
select timestamp, value, metric, labels from metric_samples
where metric = 'http_requests_total'
  and regexp_full_match(coalesce(labels['status_code'], ''), '2..')
  and coalesce(labels['route'], '') <> '/metrics'
"""

ALIGN_TO_STEP_SQL = f"""
with {_SPAN},
raw as (select metric, list_sort(map_entries(labels)) as lk, epoch_us(timestamp) as us, max(value) as value
        from metric_samples where {_USABLE} group by all),
{_align_sql("al", "raw")}
select metric, map_from_entries(lk) as labels, make_timestamp(step_us) as step_time, value from al
"""

COUNTER_RATE_SQL = f"""
with {_rate_sql("r", "true")}
select metric, map_from_entries(lk) as labels, make_timestamp(us) as timestamp, value as rate from r
"""

AGGREGATE_BY_LABELS_SQL = f"""
with {_SPAN},
raw as (select metric, list_sort(map_entries(labels)) as lk, epoch_us(timestamp) as us, max(value) as value
        from metric_samples where metric = 'container_memory_usage_bytes' and {_USABLE} group by all),
{_align_sql("al", "raw")}
select make_timestamp(step_us) as step_time, {_label("lk", "pod")} as pod, sum(value) as total, avg(value) as mean,
       count(*) as series
from al group by step_us, pod
"""

COMBINE_SERIES_SQL = f"""
with {_SPAN},
{_rate_sql("rs", "metric = 'request_duration_seconds_sum'")},
{_rate_sql("rc", "metric = 'request_duration_seconds_count'")},
{_align_sql("a", "rs")},
{_align_sql("b", "rc")},
ak as (select step_us, list_filter(lk, lambda e: e.key <> '__name__') as k, value from a),
bk as (select step_us, list_filter(lk, lambda e: e.key <> '__name__') as k, value from b)
select make_timestamp(ak.step_us) as step_time, map_from_entries(ak.k) as labels,
       case when bk.value <> 0 then ak.value / bk.value end as ratio
from ak join bk on ak.step_us = bk.step_us and ak.k = bk.k
"""

_TRAFFIC = f"""{_SPAN},
{_rate_sql("rt", "metric = 'http_requests_total'")},
{_align_sql("atr", "rt")},
traffic as (select step_us, {_label("lk", "name")} as service,
                   coalesce(sum(value) filter (where regexp_full_match(coalesce({_label("lk", "status_code")}, ''), '2..')
                                               and coalesce({_label("lk", "route")}, '') <> '/metrics'), 0) as ok_rate,
                   coalesce(sum(value) filter (where regexp_full_match(coalesce({_label("lk", "status_code")}, ''), '[45]..')),
                            0) as error_rate
            from atr group by step_us, service)"""

SERVICE_TRAFFIC_SQL = f"""
with {_TRAFFIC}
select make_timestamp(step_us) as step_time, service, ok_rate, error_rate from traffic
"""

_QUANTILES = f"""{_rate_sql("rb", "metric = 'request_duration_seconds_bucket'")},
{_align_sql("ab", "rb")},
b as (select step_us, {_label("lk", "name")} as service, try_cast({_label("lk", "le")} as double) as le,
             sum(value) as cum
      from ab where try_cast({_label("lk", "le")} as double) is not null group by all),
b3 as (select *, coalesce(lag(cum) over w, 0) as prev, coalesce(lag(le) over w, 0) as lower,
              max(case when le = 'inf'::double then cum end) over (partition by step_us, service) as total,
              max(case when le <> 'inf'::double then le end) over (partition by step_us, service) as maxfin
       from b window w as (partition by step_us, service order by le)),
quant as (select step_us, service, max(total) as total,
                 arg_min(case when le = 'inf'::double then maxfin
                              else lower + (le - lower) * (0.5 * total - prev) / nullif(cum - prev, 0) end, le)
                     filter (where cum >= 0.5 * total) as p50,
                 arg_min(case when le = 'inf'::double then maxfin
                              else lower + (le - lower) * (0.99 * total - prev) / nullif(cum - prev, 0) end, le)
                     filter (where cum >= 0.99 * total) as p99
          from b3 group by step_us, service)"""

HISTOGRAM_QUANTILE_SQL = f"""
with {_SPAN},
{_QUANTILES}
select make_timestamp(step_us) as step_time, service, case when total > 0 then p50 end as p50,
       case when total > 0 then p99 end as p99
from quant
"""

SERVICE_HEALTH_SQL = f"""
with {_TRAFFIC},
{_QUANTILES}
select make_timestamp(coalesce(t.step_us, q.step_us)) as step_time, coalesce(t.service, q.service) as service,
       t.ok_rate + t.error_rate as request_rate,
       case when t.ok_rate + t.error_rate > 0 then 100 * t.error_rate / (t.ok_rate + t.error_rate) end as error_pct,
       case when q.total > 0 then q.p99 end as p99
from traffic t full outer join quant q on t.step_us = q.step_us and t.service is not distinct from q.service
"""

RESOURCE_UTILIZATION_SQL = f"""
with {_SPAN},
raw as (select metric, list_sort(map_entries(labels)) as lk, epoch_us(timestamp) as us, max(value) as value
        from metric_samples where metric = 'node_memory_MemAvailable_bytes' and {_USABLE} group by all),
{_align_sql("al", "raw")},
per as (select step_us, {_label("lk", "instance")} as instance, sum(value) as avail from al
        where {_label("lk", "instance")} is not null group by all),
cap as (select *, max(avail) over (partition by instance) as cap from per),
u as (select *, case when cap <> 0 then 100 * (1 - avail / cap) end as used_pct from cap)
select make_timestamp(step_us) as step_time, instance, used_pct,
       case when used_pct < 65 then 'ok' when used_pct < 90 then 'warn' when used_pct is not null then 'critical' end
           as band,
       last_value(used_pct) over (partition by instance order by step_us
                                  rows between unbounded preceding and unbounded following) as current_pct
from u
"""

SUSTAINED_ALERTS_SQL = f"""
with {_SPAN},
{_rate_sql("re", "metric = 'http_requests_total' and coalesce(labels['status_code'], '') = '500'")},
{_align_sql("ae", "re")},
steps as (select step_us, {_label("lk", "name")} as service, sum(value) as rate from ae group by all),
br as (select steps.*, (step_us - span.st) // 15000000 as k, span.st, span.en from steps, span where rate > 1),
g as (select *, k - row_number() over (partition by service order by k) as grp from br),
ep as (select service, min(step_us) as s0, max(step_us) as s1, max(rate) as peak_rate, max(st) as st, max(en) as en
       from g group by service, grp)
select service, make_timestamp(s0) as started_at, make_timestamp(s0 + 300000000) as fired_at,
       case when s1 + 15000000 <= st + ((en - st) // 15000000) * 15000000 then make_timestamp(s1 + 15000000) end
           as resolved_at,
       peak_rate
from ep where s1 - s0 >= 300000000
"""

LABEL_VALUES_SQL = """
select labels['pod'] as value, count(*) as rows from metric_samples where labels['pod'] is not null group by 1
"""

READ_METRIC_SNAPSHOT_SQL = f"""
select metric, map_from_entries(lk) as labels, make_timestamp(arg_max(us, (us, value))) as timestamp,
       arg_max(value, (us, value)) as value
from (select metric, list_sort(map_entries(labels)) as lk, epoch_us(timestamp) as us, value
      from metric_samples where {_USABLE})
group by metric, lk
"""

FAULT_WINDOW_IMPACT_SQL = f"""
with s as (select metric, timestamp, value from metric_samples where {_FINITE}),
j as (select s.metric, f.experiment_id, s.value, s.timestamp < f.fault_start as before
      from s join fault_windows f
        on s.timestamp >= f.fault_start - interval 3600 second and s.timestamp <= f.fault_end),
m as (select metric, experiment_id, avg(value) filter (where before) as before_mean,
             avg(value) filter (where not before) as during_mean
      from j group by all)
select metric, experiment_id, before_mean, during_mean,
       case when before_mean <> 0 then during_mean / before_mean end as ratio
from m
"""

PROFILE_VALUES_SQL = f"""
select metric, count(*) as points,
       count(distinct case when {_USABLE} then value + 0.0 end) as distinct_values,
       max(value) filter (where {_USABLE}) - min(value) filter (where {_USABLE}) as value_range
from metric_samples group by rollup (metric)
"""

TIME_COVERAGE_SQL = """
with span as (select epoch_us(min(timestamp)) as lo, epoch_us(max(timestamp)) as hi from metric_samples)
select series_id, (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 as observed_s,
       case when max(hi) = max(lo) then 100.0
            else 100 * (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / (max(hi) - max(lo)) end as coverage_pct
from metric_samples, span where series_id is not null group by series_id
"""

PROFILE_SERIES_SQL = f"""
select series_id, count(*) as points, min(value) as min_value, max(value) as max_value,
       min(timestamp) as start_time, max(timestamp) as end_time,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 as duration_s,
       case when count(*) > 1 then (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 / (count(*) - 1) end
           as mean_interval_s
from metric_samples where series_id is not null and {_USABLE} group by series_id
"""

PROFILE_METRICS_SQL = f"""
with ps as (select metric, series_id, count(*) as points, min(value) as mn, max(value) as mx,
                   (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 as d,
                   case when count(*) > 1 then (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 / (count(*) - 1)
                   end as mi
            from metric_samples where series_id is not null and {_USABLE} group by metric, series_id)
select metric, sum(points) as samples, count(*) as series, min(mn) as min_value, max(mx) as max_value,
       min(d) as shortest_s, max(d) as longest_s, avg(mi) as mean_interval_s
from ps group by rollup (metric)
"""

COUNTER_KPI_TABLE_SQL = f"""
with {_TRAFFIC},
t as (select *, min(step_us) over () as a, max(step_us) over () as b,
             sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('requests_' || service)) as h from traffic)
select step_us // 1000000 as timestamp, ok_rate + error_rate as value, 0 as label,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
       || lower(printf('%02x', (('0x' || substr(h, 17, 2))::int & 63) | 128)) || substr(h, 19, 2) || '-'
       || substr(h, 21, 12) as kpi_id,
       0 as missing, case when step_us > a + 0.75 * (b - a) then 1 else 0 end as is_test
from t
"""


# ---- reference SQL for the collection and cleaning jobs ---------------------------------------

def _uuid5_dns_sql(name: str) -> str:
    """A name-based UUID (version 5, DNS namespace) of the text ``name`` in SQL."""
    h = f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode({name}))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
            f"lower(printf('%02x', (('0x' || substr({h}, 17, 2))::int & 63) | 128)) || substr({h}, 19, 2) || '-' || "
            f"substr({h}, 21, 12))")


_INSTANCE = ("coalesce(labels['instance'], md5(array_to_string(list_transform(list_sort(map_entries(labels)), "
             "lambda e: e.key || '=' || coalesce(e.value, '')), ',')))")

ASSIGN_SERIES_KEYS_SQL = f"""
with k as (select timestamp, value, metric, labels, {_INSTANCE} as inst from metric_samples),
s as (select *, inst || '_' || metric as series_id from k),
u as (select timestamp, value, metric, labels, series_id,
             {_uuid5_dns_sql("series_id || '_' || metric || '_' || inst")} as kpi_id from s)
select *, count(*) over (partition by kpi_id, timestamp) as collisions from u
"""

_CLEANED = f"""
exp as (select * from fault_windows where experiment_id = 'exp-01'),
kept as (select s.*, exp.fault_start, exp.fault_end from metric_samples s, exp
         where s.timestamp >= exp.experiment_start
           and s.timestamp <= exp.fault_end + exp.recovery_minutes * interval 1 minute),
c as (select timestamp, replace(metric, '_%!', '%') as metric, unit, labels, series_id, value as raw,
             case when value is null or cast(value as varchar) in ('nan', '-nan', 'inf', '-inf') then null
                  else value end as v,
             case when timestamp between fault_start and fault_end then 1 else 0 end as is_fault,
             case when coalesce(contains(lower(case when map_contains(labels, 'pod') then labels['pod']
                                                   else labels['app'] end), 'payment'), false)
                  then 1 else 0 end as is_payment,
             case when timestamp < fault_start then 'train' else 'test' end as dataset
      from kept),
f as (select *, last_value(v ignore nulls) over (partition by series_id order by timestamp, raw nulls last
                                                 rows between unbounded preceding and current row) as value,
             row_number() over (partition by series_id order by timestamp, raw nulls last) as rn
      from c),
cleaned as (select timestamp, value, metric, unit, labels, series_id, is_fault, is_payment, dataset,
                   hour(timestamp at time zone 'UTC') as hour, minute(timestamp at time zone 'UTC') as minute,
                   isodow(timestamp at time zone 'UTC') - 1 as day_of_week,
                   value - lag(value) over (partition by series_id order by rn) as value_diff
            from f)"""

CLEAN_SAMPLES_SQL = "with " + _CLEANED + """
select * from cleaned
"""

BUILD_KPI_TABLE_SQL = "with " + _CLEANED + f"""
select cast(floor(epoch_us(timestamp) / 1000000) as bigint) as timestamp, value, is_fault as label,
       {_uuid5_dns_sql("coalesce(series_id, 'unknown') || '_' || metric || '_' || coalesce(labels['instance'], '')")}
           as kpi_id,
       0 as missing, case when dataset = 'test' then 1 else 0 end as is_test
from cleaned
"""

SELECT_METRICS_SQL = """
with latest as (select metric, list_sort(map_entries(labels)) as lk, arg_max(value, (timestamp, value)) as v
                from metric_samples
                where value is not null and cast(value as varchar) not in ('nan', '-nan')
                group by metric, lk),
stats as (select metric, min(v) as mn, max(v) as mx, count(distinct v) as nd from latest group by metric),
present as (select distinct metric from metric_samples)
select c.name, case when p.metric is null then 0 else 1 end as present,
       case when p.metric is null then null when s.mx > s.mn then 1 else 0 end as varies,
       case when p.metric is null then null else
           (case when s.mx > s.mn then 3 else 0 end)
         + (case when s.mn is not null and (c.expected_min is null or s.mn >= c.expected_min)
                      and (c.expected_max is null or s.mx <= c.expected_max) then 2 else 0 end)
         + (case when contains(c.name, 'total') or contains(c.name, 'count') or contains(c.name, 'seconds')
                 then 1 else 0 end)
         + (case when s.nd > 2 then 1 else 0 end) end as score,
       case when p.metric is not null and
            (case when s.mx > s.mn then 3 else 0 end)
          + (case when s.mn is not null and (c.expected_min is null or s.mn >= c.expected_min)
                       and (c.expected_max is null or s.mx <= c.expected_max) then 2 else 0 end)
          + (case when contains(c.name, 'total') or contains(c.name, 'count') or contains(c.name, 'seconds')
                  then 1 else 0 end)
          + (case when s.nd > 2 then 1 else 0 end) >= 3 then 1 else 0 end as keep
from metric_catalog c left join present p on p.metric = c.name left join stats s on s.metric = c.name
"""

FLATTEN_SAMPLES_SQL = """
with ok as (select response_id, metric, body from range_responses
            where http_status = 200 and json_valid(body) and json_extract_string(body, '$.status') = 'success'),
entries as (select response_id, metric, unnest(from_json(json_extract(body, '$.data.result'),
                   '[{"metric": "MAP(VARCHAR, VARCHAR)", "values": "JSON[]"}]')) as e from ok),
pairs as (select response_id, metric, e.metric as labels, unnest(e.values) as p from entries),
parsed as (select response_id, metric, labels,
                  try_cast(json_extract_string(p, '$[0]') as double) as epoch,
                  try_cast(json_extract_string(p, '$[1]') as double) as v from pairs)
select response_id, metric, labels, make_timestamp(cast(round(epoch * 1000000) as bigint)) as timestamp,
       case when cast(v as varchar) in ('nan', '-nan') then null else v end as value
from parsed where v is not null and epoch is not null
"""

_COLLECTED = f"""
ok as (select response_id, metric, fetched_at, body from range_responses
       where http_status = 200 and json_valid(body) and json_extract_string(body, '$.status') = 'success'),
entries as (select response_id, metric, fetched_at, unnest(from_json(json_extract(body, '$.data.result'),
                   '[{{"metric": "MAP(VARCHAR, VARCHAR)", "values": "JSON[]"}}]')) as e from ok),
pairs as (select response_id, metric, fetched_at, e.metric as labels, unnest(e.values) as p from entries),
parsed as (select response_id, metric, fetched_at, labels,
                  try_cast(json_extract_string(p, '$[0]') as double) as epoch,
                  try_cast(json_extract_string(p, '$[1]') as double) as v from pairs),
flat as (select response_id, metric, fetched_at, labels,
                make_timestamp(cast(round(epoch * 1000000) as bigint)) as timestamp,
                case when cast(v as varchar) in ('nan', '-nan') then null else v end as value
         from parsed where v is not null and epoch is not null),
named as (select *, list_transform(map_entries(labels), lambda x: {{
              'k': lower(case when regexp_matches(regexp_replace(x.key, '[^a-zA-Z0-9_]', '_', 'g'), '^[0-9]')
                              then 'label_' || regexp_replace(x.key, '[^a-zA-Z0-9_]', '_', 'g')
                              else regexp_replace(x.key, '[^a-zA-Z0-9_]', '_', 'g') end),
              'v': x.value, 'o': x.key}}) as ents from flat),
norm as (select response_id, metric, fetched_at, timestamp, value,
                map_from_entries(list_transform(
                    list_filter(ents, lambda x: len(list_filter(ents, lambda y: y.k = x.k and y.o < x.o)) = 0),
                    lambda x: {{'key': x.k, 'value': x.v}})) as labels
         from named),
latest as (select metric, list_sort(map_entries(labels)) as lk, timestamp,
                  arg_max(value, (fetched_at, response_id)) as value,
                  arg_max(labels, (fetched_at, response_id)) as labels
           from norm group by metric, lk, timestamp),
conv as (select l.timestamp, case when c.scale is not null then l.value * c.scale else l.value end as value,
                l.metric, c.alias, c.unit, l.labels, {_INSTANCE} as inst
         from latest l left join metric_catalog c on c.name = l.metric),
keyed as (select timestamp, value, metric, alias, unit, labels, inst || '_' || metric as series_id,
                 {_uuid5_dns_sql("inst || '_' || metric || '_' || metric || '_' || inst")} as kpi_id,
                 case when exists (select 1 from fault_windows f where conv.timestamp between f.fault_start and f.fault_end)
                      then 1 else 0 end as is_fault
          from conv)"""

COLLECT_SAMPLES_SQL = "with " + _COLLECTED + """,
span as (select epoch_us(min(timestamp)) as lo, epoch_us(max(timestamp)) as hi from keyed)
select timestamp, value, metric, alias, unit, labels, series_id, kpi_id, is_fault,
       case when epoch_us(timestamp) <= lo + 0.75 * (hi - lo) then 1 else 0 end as is_train
from keyed, span
"""

PLAN_BACKFILL_SQL = """
with r as (select metric, query, range_start as a, range_end as b,
                  coalesce(http_status = 200 and json_valid(body) and case when json_valid(body) then body ->> '$.status' end = 'success', false) as ok
           from range_responses),
p as (select min(a) as first, max(b) as last from r),
c as (select metric, query, a, b from r where ok and a < b
      union all select distinct metric, query, last, last from r, p),
g as (select metric, query, a as gap_end,
             coalesce(max(b) over (partition by metric, query order by a, b rows between unbounded preceding and 1 preceding), first) as gap_start
      from c, p)
select metric, query, gap_start, gap_end,
       cast(exists (from r where r.metric is not distinct from g.metric and r.query is not distinct from g.query and not ok
                    and greatest(a, gap_start) < least(b, gap_end)) as int) as failed
from g where gap_start < gap_end
"""
