"""Renaming of label names: collisions, odd names, and label sets of any width."""

import time

from pyspark.sql import functions as F

from kpiwatch.functions.columns import normalize_label_map
from kpiwatch.operators import clean


def _renamed(spark, labels, rename):
    row = spark.createDataFrame([(labels,)], "labels map<string,string>")
    return rename(row).first()["labels"]


def test_colliding_and_odd_names(spark):
    normalize = lambda df: df.select(normalize_label_map("labels").alias("labels"))
    assert _renamed(spark, {"9Pod.Name": "a", "job": "b"}, normalize) == {"label_9pod_name": "a", "job": "b"}
    assert _renamed(spark, {"a-b": "1", "a.b": "2", "A_b": "3"}, normalize) == {"a_b": "3"}
    assert _renamed(spark, {"a\nb": "1", "\n9": None, "": "3"}, normalize) == {"a_b": "1", "_9": None, "": "3"}
    assert _renamed(spark, {}, normalize) == {} and _renamed(spark, None, normalize) is None
    ordered = F.create_map(*[F.lit(x) for x in ("App:x", "1", "app__x", "2", "name", "3")])
    assert clean.prune_columns(spark.range(1).select(ordered.alias("labels"))).first()["labels"] == {"app_x": "1"}


def test_each_name_is_renamed_once(spark):
    """With 400 labels, renaming all of them again for each pair would take minutes."""
    labels = {f"Label.{i}": str(i) for i in range(400)} | {"label_0": "later"}
    table = spark.range(20).select(F.create_map(*[F.lit(x) for kv in labels.items() for x in kv]).alias("labels"))
    for rename in (clean.normalize_labels, clean.prune_columns):
        start = time.monotonic()
        got = rename(table).select(F.size("labels"), F.col("labels")["label_0"]).collect()
        assert {tuple(r) for r in got} == {(400, "0")}
        assert time.monotonic() - start < 30
