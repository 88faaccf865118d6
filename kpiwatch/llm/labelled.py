"""Bounded labelled samples, models fitted in one task, and scores over a text column."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One of so many labelled texts' places in a fit; a fit never reads more rows than asked for.
DEFAULT_SAMPLE = 16_384


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = DEFAULT_SAMPLE) -> DataFrame:
    """text and label (0 or 1) of at most ``rows`` labelled documents, chosen by a hash of
    doc_id and so the same in every run. Null labels and ids are left out."""
    ids = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = ids.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # ``rows`` bounds what is broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[str], list[int]], object]) -> object:
    """The model that ``fit(texts, labels)`` makes of a bounded sample, on an executor.

    Rows are ordered by a hash of their id, so that the model does not depend on how the
    table is split. Without rows ``fit`` gets empty lists."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += [text or "" for text in batch["text"].to_pylist()]
            labels += batch["label"].to_pylist()
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(texts, labels))]})

    rows = sample.select("doc_id", "text", F.col("label").cast("int").alias("label")).repartition(1)
    ordered = rows.sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    made = ordered.select("text", "label").mapInArrow(task, "model binary").collect()
    return pickle.loads(made[0]["model"]) if made else fit([], [])


def score_column(text: Column, scorer: Callable[[], Callable[[list[str]], list[float]]]) -> Column:
    """A double per text; null counts as empty. ``scorer()`` runs once a task and returns
    the function that scores a batch."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score_batch = scorer()
        for batch in batches:
            yield pd.Series(score_batch([value or "" for value in batch]), dtype="float64")

    return score(text)
