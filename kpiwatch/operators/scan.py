"""Running scans per series that do not put a whole series into one task.

A series is cut into time chunks. The scan runs inside each (series, chunk), and one
small row per chunk carries the state (the last value) into the next chunk with a
window over the chunk table, whose size is the number of chunks, not of rows. A series
holding a large share of the table is therefore spread over as many tasks as it has
chunks. Chunks follow the row order, so results equal those of one window over the
whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.session import materialize

from kpiwatch.functions.columns import epoch_seconds_floor

CHUNK_SECONDS = 3600


def _chunk(ts: str, seconds: int) -> Column:
    return F.floor(epoch_seconds_floor(ts) / F.lit(seconds)).cast("long")


def _null_safe_join(df: DataFrame, small: DataFrame, key: str) -> DataFrame:
    small = small.withColumnRenamed(key, "_k2").withColumnRenamed("_chunk", "_chunk2")
    cond = [df[key].eqNullSafe(small["_k2"]), df["_chunk"] == small["_chunk2"]]
    return df.join(small, cond, "left").drop("_k2", "_chunk2")


def carry_forward(df: DataFrame, key: str, ts: str, x: str, out: str,
                  chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``out`` = the latest non-NULL ``x`` at or before each row of its series, rows
    ordered by ``ts`` then ``x`` ascending with NULL last."""
    df = df.withColumn("_chunk", _chunk(ts, chunk_seconds))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(ts).asc(), F.col(x).asc_nulls_last())
    df = df.withColumn("_local", F.last(F.col(x), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    known = F.col(x).isNotNull()
    tails = df.groupBy(key, "_chunk").agg(
        F.max_by(F.when(known, F.col(x)), F.when(known, F.struct(F.col(ts), F.col(x)))).alias("_tail")
    )
    wc = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(key, "_chunk", F.last("_tail", ignorenulls=True).over(wc).alias("_carry"))
    df = _null_safe_join(df, carry, key)
    return df.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_local", "_carry", "_chunk")


def previous_value(df: DataFrame, key: str, ts: str, x: str, out: str,
                   chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``out`` = ``x`` of the previous row of the series (NULL for the first row), rows
    ordered by ``ts`` then ``x`` ascending with NULL last."""
    df = df.withColumn("_chunk", _chunk(ts, chunk_seconds))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(ts).asc(), F.col(x).asc_nulls_last())
    df = df.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(F.col(x)).over(w))
    order = F.struct(F.col(ts), F.col(x).isNull(), F.col(x))
    tails = df.groupBy(key, "_chunk").agg(F.max_by(F.col(x), order).alias("_tail"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    carry = tails.select(key, "_chunk", F.lag("_tail").over(wc).alias("_carry"))
    df = _null_safe_join(df, carry, key)
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return df.withColumn(out, prev).drop("_rn", "_lag", "_carry", "_chunk")


def running_state(df: DataFrame, keys: list[str], order: str | Column, chunk: Column, largest: dict[str, Column] | None = None,
                  total: dict[str, Column] | None = None, before: bool = False) -> DataFrame:
    """Adds running maxima (``largest``) and sums (``total``) over the rows of each key up to
    each row, or ``before`` it. ``chunk`` is a number that grows with ``order``."""
    columns = {name: (F.max, c) for name, c in (largest or {}).items()} | {name: (F.sum, c) for name, c in (total or {}).items()}
    df = df.withColumn("_chunk", chunk)
    local = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    past = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(*keys, "_chunk").agg(*[agg(c).alias(name) for name, (agg, c) in columns.items()])
    carried = chunks.select(*[F.col(name).alias(f"_of_{name}") for name in (*keys, "_chunk")],
                            *[agg(name).over(past).alias(f"_past_{name}") for name, (agg, _) in columns.items()])
    df = df.select("*", *[agg(c).over(local).alias(f"_here_{name}") for name, (agg, c) in columns.items()])
    same = [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in (*keys, "_chunk")]
    state = []
    for name, (agg, _) in columns.items():
        here, past_value = F.col(f"_here_{name}"), F.col(f"_past_{name}")
        both = F.greatest(here, past_value) if agg is F.max else F.coalesce(here, F.lit(0)) + F.coalesce(past_value, F.lit(0))
        state.append(both.alias(name))
    return df.join(carried, same).select(*[c for c in df.columns if not c.startswith(("_here_", "_chunk"))], *state)


def dense_index(df: DataFrame, order: list[Column], name: str = "_idx") -> DataFrame:
    """0-based rank by ``order`` without a single-partition window: a range-partitioned
    sort, row counts per partition (one small row each) turned into offsets, and a
    local row number.

    The sorted rows are materialised with the number of their partition. Computed twice,
    a sort may cut its partitions elsewhere, and offsets would then not fit the rows."""
    s = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    s = s.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    counts = s.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offs = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
                         .alias("_off"))
    s = s.join(F.broadcast(offs), "_part")
    return s.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_off")
