"""Nearest neighbours by largest inner product over balanced posting lists.

A k-means fit on a bounded sample gives the centroids of the lists. Every vector enters its
nearest list, and also those whose centroids are nearly as near, so that neighbours across
a boundary meet. Lists are split into parts of bounded size. A query walks a small graph of
centroids held in memory and searches all lists within a distance ratio of the nearest one.
In a list products are exact.

The inner product becomes a distance by one more coordinate that gives all stored vectors
equal length.

Defined cases: vectors that are null, empty, zero, of another length than most, or hold a
null or non-finite component take no part. Equal scores go to the smaller vec_id. Of rows
that repeat a vec_id, the best counts, and none of them is a neighbour of itself. An empty
table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.llm.tables import save

LISTS = 64
SAMPLE = 16_384
PART_ROWS = 20_000
# Sampled vectors for each list; a small table has fewer lists.
LEAST_LIST_ROWS = 100
# A vector also enters lists whose centroid is at most this much farther than its nearest.
REPLICA_RATIO = 0.02
REPLICAS = 4
# A query searches lists up to this much farther. Vectors without any clusters need most of
# the lists; clustered ones need few.
SEARCH_RATIO = 0.27
GRAPH_LINKS = 16


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that take part."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def fit_centroids(rows: np.ndarray, lists: int, turns: int = 10) -> np.ndarray:
    """k-means on a sample, each turn moving the centroids of empty lists into the largest."""
    rng = np.random.default_rng(0)
    centers = rows[rng.choice(len(rows), min(lists, len(rows)), replace=False)].copy()
    for _ in range(turns):
        own = _distances(rows, centers).argmin(axis=1)
        sizes = np.bincount(own, minlength=len(centers))
        for k in range(len(centers)):
            centers[k] = rows[own == k].mean(axis=0) if sizes[k] else rows[rng.choice(np.flatnonzero(own == sizes.argmax()))]
    return centers


def _distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1) - 2 * rows @ centers.T
    return np.sqrt(np.maximum(squares, 0))


class CentroidGraph:
    """Centroids linked to their nearest ones, searched best first."""

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        order = _distances(centers, centers).argsort(axis=1)
        self.links = [set(row[: GRAPH_LINKS + 1].tolist()) for row in order]
        for k, near in enumerate(list(map(tuple, self.links))):
            for other in near:  # links go both ways
                self.links[other].add(k)

    def near(self, query: np.ndarray, ratio: float) -> list[int]:
        """Lists within (1 + ratio) of the nearest centroid found."""
        start = range(0, len(self.centers), max(1, len(self.centers) // 8))
        seen: dict[int, float] = {}
        front: list[tuple[float, int]] = []

        def visit(nodes: list[int]) -> None:
            gaps = np.linalg.norm(self.centers[nodes] - query, axis=1).tolist()
            for gap, node in zip(gaps, nodes, strict=True):
                seen[node] = gap
                heapq.heappush(front, (gap, node))

        visit(list(start))
        best = min(seen.values())
        while front and front[0][0] <= (1 + ratio) * best:
            new = [node for node in self.links[heapq.heappop(front)[1]] if node not in seen]
            if new:
                visit(new)
                best = min(best, min(seen[node] for node in new))
        return [node for node, gap in seen.items() if gap <= (1 + ratio) * best]


def _with_length(rows: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))
    return np.hstack([rows, rest[:, None]])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch["embedding"].to_pylist(), np.float64).reshape(batch.num_rows, -1)


def _assign(choose):
    """A task that emits each vector once for every list that ``choose`` names."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                rows = _rows(some)
                at, lists = choose(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists, pa.int32()), some["vec_id"].take(pa.array(at)), pa.array([rows[i].tobytes() for i in at], pa.binary())],
                    ["list", "vec_id", "vector"],
                )

    return task


def _top_in_part(k: int):
    def top(_key: tuple, queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(stored):
            stored = stored.drop_duplicates(["vec_id", "vector"]).sort_values("vec_id")
            rows = np.frombuffer(b"".join(stored["vector"]), np.float64).reshape(len(stored), -1)
            ids = stored["vec_id"].to_numpy()
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            for start in range(0, len(queries), 256):
                some = queries.iloc[start : start + 256]
                block = np.frombuffer(b"".join(some["vector"]), np.float64).reshape(len(some), -1)
                for query_id, query, scores in zip(some["vec_id"], block, block @ rows.T, strict=True):
                    scores[ids == query_id] = -np.inf
                    tops = np.maximum.reduceat(scores, starts)  # the best row of each id
                    least = np.partition(tops, -k)[-k] if len(tops) > k else -np.inf
                    # Block products differ in the last bits, so near ties are computed anew.
                    near = np.flatnonzero((scores >= least - 1e-9 * abs(least)) & (scores > -np.inf))
                    exact = (rows[near] * query).sum(axis=1)
                    order = np.lexsort((ids[near], -exact))
                    order = order[np.sort(np.unique(ids[near[order]], return_index=True)[1])[:k]]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[order]], "score": exact[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return top


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int = LISTS, search_ratio: float = SEARCH_RATIO
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors nearest to each query.

    Both tables have vec_id and embedding; a query is never its own neighbour."""
    stored, asked = valid_vectors(vectors), valid_vectors(queries)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    longest = stored.agg(F.max(length)).first()[0] or 1.0
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return stored.selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score").where("false")
    fitted = _with_length(np.array(sample["embedding"].to_pylist(), np.float64), longest)
    graph = CentroidGraph(fit_centroids(fitted, min(lists, -(-len(fitted) // LEAST_LIST_ROWS))))

    def own_lists(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = _distances(_with_length(rows, longest), graph.centers)
        order = gaps.argsort(axis=1, kind="stable")[:, :REPLICAS]
        near = np.take_along_axis(gaps, order, axis=1)
        at, place = np.nonzero(near <= (1 + REPLICA_RATIO) * near[:, :1])
        return at, order[at, place]

    def searched_lists(rows: np.ndarray) -> tuple[list[int], list[int]]:
        # A query only has a direction; at the stored length it is compared best.
        scaled = np.hstack([rows / np.linalg.norm(rows, axis=1, keepdims=True) * longest, np.zeros((len(rows), 1))])
        found = [graph.near(row, search_ratio) for row in scaled]
        for row, near in zip(scaled, found, strict=True):
            if sizes[near].sum() < enough:  # then the next lists too
                order = np.linalg.norm(graph.centers - row, axis=1).argsort()
                near[:] = order[: np.searchsorted(sizes[order].cumsum(), enough) + 1].tolist()
        return [i for i, near in enumerate(found) for _ in near], [node for near in found for node in near]

    placed = "list int, vec_id long, vector binary"
    postings = save(stored.mapInArrow(_assign(own_lists), placed), "postings")
    # One row for each list tells into how many parts it is split.
    counts = save(postings.groupBy("list").count(), "list-sizes")
    parts = counts.select("list", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    # Each id counts in one of its lists only, so some lists hold at least as many ids as they sum to.
    sizes = np.zeros(len(graph.centers), np.int64)
    for row in postings.groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    enough = REPLICAS * (k + 1)
    ticket = F.xxhash64(F.monotonically_increasing_id())
    kept = postings.withColumn("ticket", ticket).join(F.broadcast(parts), "list")
    kept = kept.select("list", F.pmod("ticket", F.col("parts")).cast("int").alias("part"), "vec_id", "vector")
    searched = asked.mapInArrow(_assign(searched_lists), placed).join(F.broadcast(parts), "list")
    searched = searched.select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "vector")

    found = searched.groupBy("list", "part").cogroup(kept.groupBy("list", "part")).applyInPandas(
        _top_in_part(k), "query_id long, vec_id long, score double"
    )
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
