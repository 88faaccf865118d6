"""Near-duplicate groups by HyperMinHash, confirmed on whole shingle sets.

A text's set holds its distinct word shingles. Each of 256 buckets keeps the smallest hash
that falls into it as a 16-bit register: its count of leading zeros and ten bits after
them. Six registers form a band, and texts that agree on a band are candidates: of two
texts with similarity 0.8, three in a million are missed. Candidates are compared by
registers, less the share of registers that agree by chance, and those that may reach the
threshold are confirmed on their sets.

Bands are not expanded into all pairs. Texts with equal sets count once. In each band
group every text is first compared with one member; only what is still in different
components then is compared across them.

Defined cases: null texts, empty texts and texts without words have no shingles and no
links. Shorter texts than a shingle are one shingle. Letters A to Z are lower-cased, and
words end at ASCII white space. Rows without a doc_id take no part and are never dropped.
Rows that repeat a doc_id with another text join its groups. Other columns pass through
the filter unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.components import connected_components
from kpiwatch.llm.tables import save

BUCKETS = 256
BAND_ROWS = 6
BANDS = BUCKETS // BAND_ROWS
MANTISSA_BITS = 10
# Two different smallest hashes agree in leading zeros one time in three, and in the mantissa.
CHANCE_MATCH = 1 / 3 / 2**MANTISSA_BITS
# An estimate from 256 registers is within this of the true similarity but once in a billion.
ESTIMATE_MARGIN = 0.16
REMEMBERED_WORDS = 150_000
# Members of a band group that a task compares with as many others.
BLOCK_ROWS = 1000


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self[word] = value
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    known = _word_hashes()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    words = text.encode().lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(size, len(words))
    if not span:
        return hashes
    values = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        values = _mix(values + hashes[k : len(words) - span + 1 + k])
    return np.unique(values)


@lru_cache(maxsize=1)
def _probes() -> np.ndarray:
    """For each bucket all buckets in an order of its own, itself first."""
    order = np.random.default_rng(7).random((BUCKETS, BUCKETS))
    np.fill_diagonal(order, -1)
    return order.argsort(axis=1)


def registers(values: np.ndarray) -> np.ndarray:
    """The 16-bit registers of a non-empty shingle set. An empty bucket borrows from the
    first filled one in its own order, which keeps the chance of agreement."""
    bucket = (values >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = (values[first] << np.uint64(8)) | np.uint64(0x80)
    zeros = 64 - np.frexp(rest.astype(np.float64))[1]
    zeros = np.maximum(zeros, 0).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    filled, found = np.zeros(BUCKETS, bool), np.zeros(BUCKETS, np.uint16)
    filled[bucket[first]] = True
    found[bucket[first]] = zeros << np.uint64(MANTISSA_BITS) | mantissa
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _probes()[empty]
        found[empty] = found[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """The bands of one or many rows of registers."""
    rows = found[..., : BANDS * BAND_ROWS].reshape(*found.shape[:-1], BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = _mix(keys + rows[..., k] + np.uint64(k << 20))
    return keys.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity from registers, corrected for chance matches."""
    return (np.count_nonzero(a == b) / BUCKETS - CHANCE_MATCH) / (1 - CHANCE_MATCH)


def _by_text(make: Callable[[str], tuple], schema: pa.Schema) -> Callable:
    """A task that turns doc_id and text into doc_id and what ``make`` returns."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                some = batch.slice(start, 2000)
                rows = [make(text or "") for text in some["text"].to_pylist()]
                columns = [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *columns], ["doc_id", *schema.names])

    return task


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set, and its bands."""

    def make(text: str) -> tuple:
        values = shingle_set(text, size)
        if not len(values):
            return 0, None, None
        return len(values), blake2b(values.tobytes(), digest_size=16).digest(), band_keys(registers(values))

    schema = pa.schema({"n_shingles": pa.int64(), "set_key": pa.binary(), "bands": pa.list_(pa.int64())})
    return docs.mapInArrow(_by_text(make, schema), "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def make(text: str) -> tuple:
        values = shingle_set(text, size)
        return values.tobytes(), registers(values).tobytes() if len(values) else b""

    schema = pa.schema({"shingles": pa.binary(), "registers": pa.binary()})
    return docs.mapInArrow(_by_text(make, schema), "doc_id long, shingles binary, registers binary")


def _confirm(percent: int) -> Callable:
    """Keep pairs whose sets reach the similarity."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = percent / 100 - ESTIMATE_MARGIN
        for batch in batches:
            keep = []
            for a, b, x, y in zip(*(batch[c] for c in ("a_registers", "b_registers", "a_shingles", "b_shingles")), strict=True):
                similar = estimated_similarity(np.frombuffer(a.as_buffer(), np.uint16), np.frombuffer(b.as_buffer(), np.uint16))
                if similar >= least:
                    one, two = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    keep.append(100 * both >= percent * (len(one) + len(two) - both))
                else:
                    keep.append(False)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return task


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity."""
    for end in ("a", "b"):
        own = sets.select(F.col("doc_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("registers", "shingles")])
        pairs = pairs.join(own, end)
    return pairs.mapInArrow(_confirm(percent), "a long, b long")


def _links_across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between members of a band group in different components.

    ``placed`` has band, id and component. Members of a group's largest component need no
    comparison with each other, so only the others, the loose ones, ask. Block i of the loose
    ones meets block j of all members in a task of its own, which lists no pairs."""
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.ceil(F.sum("n") / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK_ROWS).cast("int").alias("loose_blocks"),
    )
    spread = F.xxhash64("id")
    rows = placed.join(groups.where("loose_blocks > 0"), "band").select(
        "band", "id", "component", "blocks", "loose_blocks",
        (F.col("component") != F.col("main")).alias("loose"),
        F.pmod(spread, "loose_blocks").cast("int").alias("own_i"),
        F.pmod(spread, "blocks").cast("int").alias("own_j"),
    )
    first = F.lit(0)
    answers = F.transform(F.sequence(first, F.col("loose_blocks") - 1), lambda i: F.struct(i.alias("i"), F.col("own_j").alias("j")))
    asks = F.transform(F.sequence(first, F.col("blocks") - 1), lambda j: F.struct(F.col("own_i").alias("i"), j.alias("j")))
    places = F.when(F.col("loose"), F.array_union(answers, asks)).otherwise(answers)
    dealt = rows.select("band", F.inline(places), "id", "component", "loose", "own_i", "own_j")
    full = dealt.join(sets.withColumnRenamed("doc_id", "id"), "id")
    least = percent / 100 - ESTIMATE_MARGIN

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        band, i, j = key
        ids, component, loose = (block[c].to_numpy() for c in ("id", "component", "loose"))
        asking, answering = loose & (block["own_i"] == i).to_numpy(), (block["own_j"] == j).to_numpy()
        found = np.frombuffer(b"".join(block["registers"]), np.uint16).reshape(len(block), BUCKETS)
        bands = band_keys(found)
        shingles = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
        links = []
        for x in np.flatnonzero(asking):
            agreeing = np.count_nonzero(found == found[x], axis=1) / BUCKETS
            close = (agreeing - CHANCE_MATCH) / (1 - CHANCE_MATCH) >= least
            # Of two loose members the smaller id asks.
            near = np.flatnonzero(close & answering & (component != component[x]) & (~loose | (ids > ids[x])))
            # Pairs in several bands are compared in the first one only.
            same = bands[near] == bands[x]
            near = near[bands[x][same.argmax(axis=1)] == band] if len(near) else near
            if not len(near):
                continue
            sizes = np.array([len(shingles[k]) for k in near])
            joined = np.concatenate([shingles[k] for k in near])
            place = np.minimum(np.searchsorted(shingles[x], joined), len(shingles[x]) - 1)
            both = np.add.reduceat(shingles[x][place] == joined, np.cumsum(sizes) - sizes, dtype=np.int64)
            close = near[100 * both >= percent * (len(shingles[x]) + sizes - both)]
            links += [(min(ids[x], ids[k]), max(ids[x], ids[k])) for k in close]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return full.groupBy("band", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def _linked_components(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """node and component over all confirmed links between members of a band group.

    ``grouped`` has band and id. First each text meets one member of each of its groups, so
    the pairs grow with the rows. That links most of what belongs together. Groups that then
    still span several components are compared across these."""
    # The same order in every band makes bands agree on the pairs.
    middle = F.min(F.struct(F.xxhash64("id"), F.col("id"))).alias("middle")
    stars = grouped.groupBy("band").agg(middle).select("band", F.col("middle.id").alias("other"))
    pairs = grouped.join(stars, "band").where("id <> other")
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    links = save(_links(pairs, sets, percent), "links")
    components = connected_components(links)

    placed = grouped.join(components.withColumnRenamed("node", "id"), "id", "left")
    placed = save(placed.select("band", "id", F.coalesce("component", "id").alias("component")), "band-groups")
    return connected_components(links.unionByName(_links_across(placed, sets, percent)))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable over links of at
    least ``percent`` similarity) and kept (whether that is the document itself)."""
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = save(_sketches(texts, shingle_words), "sketches")
    # Documents with equal sets share one representative.
    first = F.min(F.struct("doc_id", "bands"))
    distinct = save(sketches.where("n_shingles > 0").groupBy("set_key").agg(first.alias("first")), "distinct-sets")
    banded = distinct.select(F.col("first.doc_id").alias("id"), F.explode("first.bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    grouped = save(banded.join(shared.select("band"), "band"), "band-groups")
    candidates = grouped.select(F.col("id").alias("doc_id")).distinct()
    sets = save(_sets(texts.join(candidates, "doc_id", "left_semi"), shingle_words), "shingle-sets")
    components = _linked_components(grouped, sets, percent)

    members = distinct.select("set_key", F.col("first.doc_id").alias("node")).join(components, "node", "left")
    labels = members.select("set_key", F.coalesce("component", "node").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without documents that have a near duplicate with a smaller doc_id in their group."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
