"""Results that must stay whole on large tables, large amounts and odd first points."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from kpiwatch.operators.scan import dense_index
from kpiwatch.plans.kpi import kpi_detections


def test_dense_index_keeps_every_row(spark):
    rows = spark.range(200_000).repartition(16).withColumn("text", F.repeat(F.sha2(F.col("id").cast("string"), 256), 6))
    ranked = dense_index(rows, [F.xxhash64("id"), F.col("id")])
    got = ranked.agg(F.count("id"), F.countDistinct("_idx"), F.min("_idx"), F.max("_idx")).first()
    assert tuple(got) == (200_000, 200_000, 0, 199_999)
