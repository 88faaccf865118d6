"""Which time ranges of a collection run are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators.scan import running_state
from kpiwatch.sources.responses import succeeded

CHUNK_US = 7 * 86_400_000_000


def missing_ranges(responses: DataFrame) -> DataFrame:
    """metric, query, gap_start and gap_end of every longest stretch of the collection period
    that no successful response of that metric and query covers, and whether a failed one
    overlaps it (1) or nobody asked (0).

    The period reaches from the first range_start to the last range_end of the table. Both
    steps are running maxima over ranges in time order, in chunks of a week, so a query with
    very many responses is spread over tasks and no two ranges are compared in pairs."""
    pair = ["metric", "query"]
    ranges = responses.select(*pair, F.unix_micros("range_start").alias("_from"), F.unix_micros("range_end").alias("_to"),
                              succeeded().alias("_ok")).distinct()
    period = ranges.agg(F.min("_from").alias("_first"), F.max("_to").alias("_last"))
    # A last, empty range closes the period of each pair.
    ends = ranges.select(*pair).distinct().crossJoin(F.broadcast(period)).select(*pair, F.col("_last").alias("_from"), F.col("_last").alias("_to"))
    covers = ranges.where("_ok and _from < _to").select(*pair, "_from", "_to").unionByName(ends)
    covered = running_state(covers, pair, "_from", F.floor(F.col("_from") / CHUNK_US), largest={"_until": F.col("_to")}, before=True)
    gaps = covered.crossJoin(F.broadcast(period)).select(*pair, F.coalesce("_until", "_first").alias("_gap"), F.col("_from").alias("_end"))

    # A gap was asked for if the latest end of the failed ranges that start before the gap's
    # end lies behind its start. At equal times the gap comes first.
    failed = ranges.where("not _ok and _from < _to").select(
        *pair, F.lit(None).cast("long").alias("_gap"), F.col("_from").alias("_end"), F.col("_to").alias("_failed"))
    both = gaps.where("_gap < _end").withColumn("_failed", F.lit(None).cast("long")).unionByName(failed)
    both = both.withColumn("_order", F.col("_end") * 2 + F.col("_gap").isNull().cast("int"))
    asked = running_state(both, pair, "_order", F.floor(F.col("_end") / CHUNK_US), largest={"_asked": F.col("_failed")})
    return asked.where("_gap is not null").select(
        *pair, F.timestamp_micros("_gap").alias("gap_start"), F.timestamp_micros("_end").alias("gap_end"),
        F.coalesce((F.col("_asked") > F.col("_gap")).cast("int"), F.lit(0)).alias("failed"))
