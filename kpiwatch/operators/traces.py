"""Service graphs and fault localisation from the spans of traced requests.

Service names are compared in lower case. Spans meet on trace and span id, so a trace that
holds a large share of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.operators.scan import running_state

CHILD_CHUNK_US = 60_000_000
BUCKET_US = 3_600_000_000
DAY_US = 86_400_000_000


def service_dependencies(spans: DataFrame) -> DataFrame:
    """day, caller, callee, calls and failed_calls between different services.

    A call is a span below a span of another service, or a span without spans below it that
    names another service as its peer, as calls of databases do. It counts on the UTC day on
    which its trace began. Repeated rows count once; a call failed if any of its rows says so.
    Rows without a trace or span id are left out, as nothing links them."""
    spans = spans.where("trace_id is not null and span_id is not null")
    rows = spans.groupBy("trace_id", "span_id", "parent_id", F.lower("service").alias("service"), F.lower("peer_service").alias("peer")).agg(
        F.coalesce(F.bool_or("error"), F.lit(False)).alias("failed"))
    rows = rows.withColumn("failed", F.bool_or("failed").over(Window.partitionBy("trace_id", "span_id")))

    callers = rows.select("trace_id", F.col("span_id").alias("parent_id"), F.col("service").alias("caller")).distinct()
    inner = rows.join(callers, ["trace_id", "parent_id"]).where("caller <> service").select(
        "trace_id", "span_id", "caller", F.col("service").alias("callee"), "failed")
    with_children = rows.select("trace_id", F.col("parent_id").alias("span_id")).distinct()
    outer = rows.where("peer <> service").join(with_children, ["trace_id", "span_id"], "left_anti").select(
        "trace_id", "span_id", F.col("service").alias("caller"), F.col("peer").alias("callee"), "failed")

    # Counts per trace first, so that few rows ask for the day of a large trace.
    per_trace = inner.unionByName(outer).distinct().groupBy("trace_id", "caller", "callee").agg(
        F.count(F.lit(1)).alias("_calls"), F.count_if("failed").alias("_failed"))
    began = spans.groupBy("trace_id").agg(F.min(F.unix_micros("started_at")).alias("_us"))
    day = F.date_from_unix_date(F.floor(F.col("_us") / DAY_US).cast("int"))
    return per_trace.join(began, "trace_id").groupBy(day.alias("day"), "caller", "callee").agg(
        F.sum("_calls").alias("calls"), F.sum("_failed").alias("failed_calls"))


def service_times(spans: DataFrame) -> DataFrame:
    """trace_id, service and own_us: how long the service's spans ran in the trace while none
    of their children did. Children may overlap and reach beyond their parent.

    Identical rows count once. Rows without a start or with a NULL or negative duration are
    left out."""
    start = F.unix_micros("started_at")
    runs = spans.distinct().where("duration_us >= 0 and started_at is not null").select(
        "trace_id", "span_id", "parent_id", F.lower("service").alias("service"),
        start.alias("_from"), (start + F.col("duration_us")).alias("_to"))
    # What each child adds to the time that earlier children of the same parent cover: pieces
    # that don't overlap, so they can be cut to the parent's run one by one.
    children = runs.where("parent_id is not null").select("trace_id", F.col("parent_id").alias("span_id"), "_from", "_to")
    covered = running_state(children, ["trace_id", "span_id"], "_from", F.floor(F.col("_from") / CHILD_CHUNK_US),
                            largest={"_until": F.col("_to")}, before=True)
    pieces = covered.select("trace_id", "span_id", F.greatest("_from", "_until").alias("_piece"), F.col("_to").alias("_end"))
    shared = F.least("_end", "_to") - F.greatest("_piece", "_from")
    below = pieces.where("_piece < _end").join(runs.drop("parent_id"), ["trace_id", "span_id"]).where(shared > 0)
    own = runs.select("trace_id", "service", (F.col("_to") - F.col("_from")).alias("_us")).unionByName(
        below.select("trace_id", "service", (-shared).alias("_us")))
    return own.groupBy("trace_id", "service").agg(F.sum("_us").alias("own_us"))


def _hour(us: Column) -> Column:
    return F.floor(us / BUCKET_US).cast("long")


def locate_fault_service(spans: DataFrame, faults: DataFrame) -> DataFrame:
    """For each fault window, the services by the time that they add to a trace during the fault.

    ``before_ms`` and ``during_ms`` are means over the service's traces that start before and
    during the fault, ``added_ms`` is their difference, and ``place`` 1 is the service that
    slowed down most. Phases without traces give NULL. Traces meet windows by hour, so no
    trace is compared with windows of another time."""
    names = ["experiment_id", "experiment_start", "fault_start", "fault_end"]
    windows = faults.select(*names).distinct()
    first, last = F.unix_micros(F.least("experiment_start", "fault_start")), F.unix_micros("fault_end")
    hours = windows.where(first <= last).select("*", F.explode(F.sequence(_hour(first), _hour(last))).alias("_hour"))
    began = spans.where("duration_us >= 0").groupBy("trace_id").agg(F.min("started_at").alias("_began"))
    before = (F.col("_began") >= F.col("experiment_start")) & (F.col("_began") < F.col("fault_start"))
    during = F.col("_began").between(F.col("fault_start"), F.col("fault_end"))
    placed = began.withColumn("_hour", _hour(F.unix_micros("_began"))).join(hours, "_hour").where(before | during).select(
        "trace_id", *names, during.alias("_during"))

    mean = lambda phase: F.avg(F.when(phase, F.col("own_us"))) / 1000
    times = placed.join(service_times(spans), "trace_id").groupBy(*names, "service").agg(
        mean(~F.col("_during")).alias("before_ms"), mean(F.col("_during")).alias("during_ms"))
    times = times.withColumn("added_ms", F.col("during_ms") - F.col("before_ms"))
    place = F.rank().over(Window.partitionBy(*names).orderBy(F.col("added_ms").desc_nulls_last())).cast("long")
    return times.select("experiment_id", "service", "before_ms", "during_ms", "added_ms",
                        F.when(F.col("added_ms").isNotNull(), place).alias("place"))
