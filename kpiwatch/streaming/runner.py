"""Running a streaming plan over a table to its final result.

Every stream in this package writes its micro-batches with ``foreachBatch`` into one
folder per batch id, overwriting that folder. A batch replayed after a restart from the
checkpoint therefore replaces its own output instead of doubling it, which gives
exactly-once results with a plain Parquet sink.

A finite table is drained in two ``availableNow`` runs over the same checkpoint. The
first consumes the data. Then a one-row end-of-input marker is written to a control
folder that the stream also reads, stamped with the largest event time seen plus the
watermark delay (and an optional margin). The second run reads only that marker: the
watermark moves to the end of the data, so windows and per-key buffers that wait for the
watermark are released. On an unbounded source the marker is never needed.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.session import new_run_dir

MARKER = "_end_marker"


@dataclass
class StreamRun:
    """Folders of one streaming run: checkpoint, control input, output and side counts."""

    root: str
    checkpoint: str = field(init=False)
    control: str = field(init=False)
    output: str = field(init=False)
    counts: str = field(init=False)

    def __post_init__(self) -> None:
        self.checkpoint = f"{self.root}/checkpoint"
        self.control = f"{self.root}/control"
        self.output = f"{self.root}/output"
        self.counts = f"{self.root}/counts"


def new_stream_run(spark: SparkSession, name: str) -> StreamRun:
    return StreamRun(new_run_dir(spark, name))


def table_stream(spark: SparkSession, path: str, run: StreamRun, event_time: Callable[[DataFrame], object] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path`` read as a stream, unioned with the run's control
    folder; ``_end_marker`` is true only on marker rows. ``event_time`` maps the table
    to a ``timestamp`` column named ``_event_time`` used for the watermark."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    data = reader.parquet(_as_glob(path))
    data = data.withColumn("_event_time", event_time(data) if event_time else F.lit(None).cast("timestamp"))
    data = data.withColumn(MARKER, F.lit(False))
    ctl_schema = T.StructType(list(data.schema.fields))
    spark.createDataFrame([], ctl_schema).write.mode("overwrite").parquet(run.control)
    control = spark.readStream.schema(ctl_schema).parquet(run.control)
    return data.unionByName(control)


def without_marker(df: DataFrame, keep=None) -> DataFrame:
    """Drop the end-of-input marker after the watermark has seen it, and keep only data
    rows meeting ``keep``.

    The condition reads the event-time column so that the optimizer cannot push it below
    the watermark. Any row filter must be given here, in the same expression: a plain
    filter after the watermark would be pushed below it and hide the marker too.
    """
    data = F.lit(True) if keep is None else keep
    return df.filter(F.when(F.col(MARKER), F.col("_event_time").isNull()).otherwise(data))


def behind_watermark(df: DataFrame) -> DataFrame:
    """``df`` with columns that depend on the event time, so that conditions which later joins and
    filters put on them are not pushed below the watermark, where they would hide the marker."""
    timed = F.col("_event_time").isNotNull()
    return df.select(*[F.col(c) if c == "_event_time" else F.when(timed, F.col(c)).alias(c) for c in df.columns])


def _as_glob(path: str) -> str:
    """The stream source wants a folder or a glob; a one-match glob of the path serves a
    single-file table as well as a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _max_event_time(progress: list[dict]) -> dt.datetime | None:
    best = None
    for p in progress:
        mx = (p.get("eventTime") or {}).get("max")
        if mx:
            t = dt.datetime.strptime(mx, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
            best = t if best is None or t > best else best
    return best


def write_marker(spark: SparkSession, run: StreamRun, schema: T.StructType, at: dt.datetime) -> None:
    row = {f.name: None for f in schema.fields}
    row["_event_time"] = at
    row[MARKER] = True
    spark.createDataFrame([row], schema).write.mode("append").parquet(run.control)


def drain(spark: SparkSession, source: DataFrame, run: StreamRun, sink: Callable[[DataFrame, int], None],
          delay_s: int, margin_s: int = 0, output_mode: str = "append", query_name: str | None = None,
          flush: bool = True) -> list[dict]:
    """Run ``source`` (already transformed) into ``sink`` until the table is consumed,
    then flush it with the end-of-input marker as described above.

    A micro-batch uses the watermark left by the batch before it, so the marker is
    written twice: the first moves the watermark, the second runs a batch under it.
    Streams that write every row at once need no flush (``flush=False``). Returns the
    progress reports of all runs.
    """
    progress: list[dict] = []
    end = None
    # A query keeps the reports of its last 100 micro-batches unless told otherwise.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 1_000_000)
    for attempt in range(3):
        writer = (source.writeStream.outputMode(output_mode).option("checkpointLocation", run.checkpoint)
                  .foreachBatch(sink).trigger(availableNow=True))
        if query_name:
            writer = writer.queryName(f"{query_name}_{attempt}")
        q = writer.start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        progress.extend(json.loads(p.json) for p in q.recentProgress)
        if attempt == 0:
            end = _max_event_time(progress)
            if end is None or not flush:
                return progress
        if attempt < 2:
            schema = spark.read.parquet(run.control).schema
            write_marker(spark, run, schema, end + dt.timedelta(seconds=delay_s + margin_s))
    return progress


def dropped_by_watermark(progress: list[dict]) -> int:
    """Rows that stateful operators dropped as late, over all micro-batches."""
    return sum(int(op.get("numRowsDroppedByWatermark", 0) or 0)
               for p in progress for op in (p.get("stateOperators") or []))


def batch_writer(path: str, extra: Callable[[DataFrame], DataFrame] | None = None,
                 split: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to ``path/batch=<id>``, replacing
    that folder when the batch is replayed."""
    def write(df: DataFrame, batch_id: int) -> None:
        if split is not None:
            split(df, batch_id)
            return
        out = extra(df) if extra else df
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All written micro-batches with their ``batch`` id; an empty table if none."""
    try:
        return spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])).parquet(path)
    except Exception as exc:  # no batch folder written yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())]))
        raise


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last version of each key by ``order`` (for streams that emit updates)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")
