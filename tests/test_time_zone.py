"""Results do not depend on the session time zone: calendar fields are UTC and buckets
and steps are instants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiwatch.plans import samples, streams


def _as_instants(df):
    cols = [F.unix_micros(c.name).alias(c.name) if c.dataType.typeName() == "timestamp" else F.col(c.name)
            for c in df.schema.fields if c.dataType.typeName() != "map"]
    return df.select(*cols)


@pytest.mark.parametrize("query", [samples.calendar_features, samples.align_to_step,
                                   streams.stream_request_timeline])
def test_same_result_in_another_session_zone(spark, small, query):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _as_instants(query(spark, small)).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _as_instants(query(spark, small)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(map(tuple, utc), key=repr) == sorted(map(tuple, other), key=repr)
