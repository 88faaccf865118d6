"""Jobs that read the tables as streams and return the stream's final result.

Each job reads its table with the file stream source, runs the streaming plan to the end
of the table (see ``kpiwatch.streaming.runner``) with a checkpoint in the shared work
folder, and returns the written result as a DataFrame. Pass ``max_files_per_trigger``
to cut a folder of files into several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.plans import kpi as kpi_jobs
from kpiwatch.plans import loadtest as loadtest_jobs
from kpiwatch.plans import samples as sample_jobs
from kpiwatch.plans import shop as shop_jobs
from kpiwatch.streaming import runner, windows


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def request_timeline_stream(spark: SparkSession, log_path: str, run: runner.StreamRun,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    src = runner.table_stream(spark, log_path, run, lambda d: d["ts"].cast("timestamp"), max_files_per_trigger)
    out = windows.request_timeline(src)
    runner.drain(spark, out, run, runner.batch_writer(run.output), delay_s=600, margin_s=60)
    return runner.read_batches(spark, run.output, out.schema).drop("batch")


def stream_request_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean response time per label and minute from the request log read as a stream,
    10-minute watermark; each window is written once when the watermark passes it."""
    run = runner.new_stream_run(spark, "stream_request_timeline")
    return request_timeline_stream(spark, _path(tables_dir, "request_log"), run)


def counter_rate_stream(spark: SparkSession, samples_path: str, run: runner.StreamRun,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    src = runner.table_stream(spark, samples_path, run, lambda d: d["timestamp"], max_files_per_trigger)
    out = windows.counter_rate_windows(src)
    runner.drain(spark, out, run, runner.batch_writer(run.output), delay_s=300, margin_s=windows.RATE_BLOCK_S + 60)
    return runner.read_batches(spark, run.output, out.schema).drop("batch")


def stream_counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter rates over sliding one-minute windows every 15 s from samples read as a
    stream, 5-minute watermark."""
    run = runner.new_stream_run(spark, "stream_counter_rate")
    return counter_rate_stream(spark, _path(tables_dir, "metric_samples"), run)


def split_writer(run: runner.StreamRun, result_kinds: tuple[str, ...]):
    """A sink that writes result rows and the late-row counts of each micro-batch to
    separate folders. The batch is persisted so the stateful step runs once."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            df.filter(F.col("kind").isin(*result_kinds)).write.mode("overwrite").parquet(
                f"{run.output}/batch={batch_id}")
            df.filter(F.col("kind") == "late").select(*[c for c in df.columns if c not in ("kind",)]).write.mode(
                "overwrite").parquet(f"{run.counts}/batch={batch_id}")
        finally:
            df.unpersist()
    return write


def count_dropped(spark: SparkSession, run: runner.StreamRun, progress: list[dict]) -> None:
    """Adds the rows that Spark itself dropped behind the watermark to the late ones."""
    dropped = spark.createDataFrame([(runner.dropped_by_watermark(progress),)], "late long")
    dropped.coalesce(1).write.mode("append").parquet(f"{run.counts}/batch=-1")


def late_rows(spark: SparkSession, run: runner.StreamRun) -> int:
    """Rows dropped as late or out of order over the whole run."""
    try:
        got = spark.read.parquet(run.counts).agg(F.sum("late")).first()[0]
    except Exception:
        return 0
    return int(got or 0)


# ---- carts ---------------------------------------------------------------------------------

def cart_state_stream(spark: SparkSession, events_path: str, run: runner.StreamRun,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    from kpiwatch.streaming import stateful

    src = runner.table_stream(spark, events_path, run, None, max_files_per_trigger)
    out = stateful.cart_updates(src)
    runner.drain(spark, out, run, split_writer(run, ("item", "empty")), delay_s=0)
    snaps = runner.read_batches(spark, run.output, out.schema)
    # the latest snapshot of each user is the cart; an empty snapshot leaves no rows
    last = snaps.groupBy("user_id").agg(F.max("batch").alias("batch"))
    cur = snaps.join(last, ["user_id", "batch"])
    return cur.filter(F.col("kind") == "item").select("user_id", "product_id", "quantity", "items")


def stream_cart_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current carts kept per user from the shop event log read as a stream; events
    below a user's largest applied seq are dropped and counted."""
    run = runner.new_stream_run(spark, "stream_cart_state")
    return cart_state_stream(spark, _path(tables_dir, "shop_events"), run)


# ---- adaptive threshold --------------------------------------------------------------------

def threshold_stream(spark: SparkSession, kpi_path: str, run: runner.StreamRun, q: float | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    from kpiwatch.functions.columns import is_usable
    from kpiwatch.functions.spot import RISK
    from kpiwatch.operators import detect
    from kpiwatch.sources import files
    from kpiwatch.streaming import stateful

    q = RISK if q is None else q
    model = detect.tail_model(detect.training_scores(files.read_kpi(spark, kpi_path)), q=q)
    src = runner.table_stream(spark, kpi_path, run, lambda d: F.timestamp_seconds(d["timestamp"]),
                              max_files_per_trigger)
    rows = runner.behind_watermark(runner.without_marker(
        src.withWatermark("_event_time", "1 day"),
        (F.col("is_test").cast("double") == 1) & is_usable("value"),
    )).select("kpi_id", "_event_time", F.col("timestamp").cast("long"), F.col("value").cast("double").alias("score"))
    out = stateful.threshold_updates(rows, model, q)
    count_dropped(spark, run, runner.drain(spark, out, run, split_writer(run, ("row",)), delay_s=86400, margin_s=60))
    res = runner.read_batches(spark, run.output, out.schema)
    return res.select("kpi_id", "timestamp", "score", "alarm", "alarm_threshold", "n", "peaks", "status")


def stream_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adaptive threshold over the KPI table read as a stream: the model is fitted on
    the training rows, test rows are walked per series once the watermark passes them."""
    run = runner.new_stream_run(spark, "stream_threshold")
    return threshold_stream(spark, _path(tables_dir, "kpi_points"), run)


# ---- sustained alerts ----------------------------------------------------------------------

def sustained_alerts_stream(spark: SparkSession, samples_path: str, run: runner.StreamRun,
                            max_files_per_trigger: int | None = None, **params) -> DataFrame:
    """``params`` go to ``stateful.alert_updates`` (limit, hold_s, code, ...)."""
    from kpiwatch.streaming import stateful

    src = runner.table_stream(spark, samples_path, run, lambda d: d["timestamp"], max_files_per_trigger)
    out = stateful.alert_updates(src, **params)
    runner.drain(spark, out, run, runner.batch_writer(run.output), delay_s=300)
    res = runner.read_batches(spark, run.output, out.schema)
    return runner.latest_per_key(res, ["service", "started_at"], ["batch", "version"]).select(
        "service", "started_at", "fired_at", "resolved_at", "peak_rate")


def stream_sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-error alerts from samples read as a stream with a 5-minute watermark: each
    fires once a breach has lasted five minutes and is updated when it resolves. Steps lie
    on the grid through the table's first whole second, as in the batch query."""
    path = _path(tables_dir, "metric_samples")
    first = spark.read.parquet(path).agg(F.min(F.unix_micros("timestamp")).alias("t0")).first()["t0"]
    origin = (first // 1_000_000) * 1_000_000 if first is not None else 0
    run = runner.new_stream_run(spark, "stream_sustained_alerts")
    return sustained_alerts_stream(spark, path, run, origin_us=origin)


# ---- detection -----------------------------------------------------------------------------

def detect_stream(spark: SparkSession, kpi_path: str, run: runner.StreamRun,
                  max_files_per_trigger: int | None = None, **params) -> DataFrame:
    """``params`` go to ``kpiwatch.streaming.detect.detect_updates`` (s, h, p, q, ...)."""
    from kpiwatch.streaming import detect

    src = runner.table_stream(spark, kpi_path, run, lambda d: F.timestamp_seconds(d["timestamp"]),
                              max_files_per_trigger)
    rows = runner.behind_watermark(runner.without_marker(src.withWatermark("_event_time", "1 day")))
    out = detect.detect_updates(rows.withColumn("value", F.col("value").cast("double")), **params)
    count_dropped(spark, run, runner.drain(spark, out, run, split_writer(run, ("row",)), delay_s=86400, margin_s=60))
    res = runner.read_batches(spark, run.output, out.schema)
    return res.select("kpi_id", "detector", "timestamp", "value", "label", "score", "alarm", "alarm_threshold",
                      "status")


def stream_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One- and two-step detection over the raw KPI table read as a stream: each series
    warms up, calibrates on its training rows and alarms on test rows as they arrive."""
    run = runner.new_stream_run(spark, "stream_detect")
    return detect_stream(spark, _path(tables_dir, "kpi_points"), run)


# ---- collection ----------------------------------------------------------------------------

SAMPLE_COLUMNS = ["timestamp", "value", "metric", "alias", "unit", "labels", "series_id", "kpi_id", "is_fault"]


def collect_stream(spark: SparkSession, responses_path: str, catalog: DataFrame, faults: DataFrame,
                   run: runner.StreamRun, delay: str = "6 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored range-query responses read as a stream (watermark on fetched_at) into keyed,
    converted, fault-labelled samples, appended per micro-batch under
    ``output/batch=<id>/metric=<name>``. A point repeated by several responses comes from the
    latest fetch, and is written once no fetch within the delay can follow. Returns the written
    samples."""
    from kpiwatch.functions.columns import labels_key
    from kpiwatch.operators import clean
    from kpiwatch.sources import responses

    src = runner.table_stream(spark, responses_path, run, lambda d: d["fetched_at"], max_files_per_trigger)
    src = runner.behind_watermark(runner.without_marker(src.withWatermark("_event_time", delay)))
    hours = clean.normalize_labels(responses.series_hours(src.withColumn("fetched_at", F.col("_event_time"))))
    # A series' hour stays open while fetches of it follow each other; of each point the latest one counts.
    merged = responses.latest_points(hours, F.session_window("fetched_at", delay))
    pts = sample_jobs.keyed_samples(merged, catalog, faults).select(*SAMPLE_COLUMNS, "_fetch")

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy("metric").parquet(f"{run.output}/batch={batch_id}")

    hours = int(delay.split()[0])
    progress = runner.drain(spark, pts, run, write, delay_s=2 * 3600 * hours, margin_s=60)
    count_dropped(spark, run, progress)
    # A point fetched again after it was written stands in two batches.
    written = runner.read_batches(spark, run.output, pts.schema).withColumn("_lk", labels_key("labels"))
    return runner.latest_per_key(written, ["metric", "_lk", "timestamp"], ["_fetch"]).select(*SAMPLE_COLUMNS)


def stream_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous collection over the stored responses read as a stream."""
    from kpiwatch.session import read_table

    run = runner.new_stream_run(spark, "stream_samples")
    return collect_stream(spark, _path(tables_dir, "range_responses"), read_table(spark, tables_dir, "metric_catalog"),
                          read_table(spark, tables_dir, "fault_windows"), run)


# ---- reference SQL ------------------------------------------------------------------------------
# With every row on time, a stream's final result is its batch query's result.

STREAM_REQUEST_TIMELINE_SQL = loadtest_jobs.RESPONSE_TIMELINE_SQL
STREAM_CART_STATE_SQL = shop_jobs.CART_STATE_SQL
STREAM_THRESHOLD_SQL = kpi_jobs.ADAPTIVE_THRESHOLD_SQL
STREAM_SUSTAINED_ALERTS_SQL = sample_jobs.SUSTAINED_ALERTS_SQL
STREAM_SAMPLES_SQL = "with " + sample_jobs._COLLECTED + """
select timestamp, value, metric, alias, unit, labels, series_id, kpi_id, is_fault from keyed
"""

# sliding one-minute windows every 15 s; a sample lies in the four windows starting at its
# 15 s bucket and the three before it
STREAM_COUNTER_RATE_SQL = """
with s as (select metric, list_sort(map_entries(labels)) as lk, timestamp, max(value) as v from metric_samples
           where value is not null and cast(value as varchar) not in ('nan', '-nan', 'inf', '-inf') group by all),
w as (select s.*, unnest(generate_series(0, 3)) as k from s),
x as (select metric, lk, time_bucket(interval 15 second, timestamp) - k * interval 15 second as ws, timestamp, v
      from w),
y as (select *, lag(v) over (partition by metric, lk, ws order by timestamp) as pv from x),
z as (select metric, lk, ws, count(*) as n,
             sum(case when pv is null then 0 when v >= pv then v - pv else v end) as inc,
             epoch_us(max(timestamp)) - epoch_us(min(timestamp)) as span
      from y group by all)
select metric, map_from_entries(lk) as labels, ws as window_start, ws + interval 60 second as window_end,
       inc / (span / 1000000.0) as rate
from z where n >= 2
"""
