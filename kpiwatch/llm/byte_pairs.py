"""Byte-level BPE by a table of ranks, and back.

A task cuts texts by the vocabulary's split pattern. In each distinct piece, the adjacent pair of
tokens whose union has the lowest rank becomes one token, the leftmost at a tie, until no pair is
in the vocabulary. Decoding concatenates the tokens' bytes. Last, texts are put together from
their pieces, a block of texts at a time.

Most pieces are common ones. The pieces of a sample of the documents are merged first and
given to all tasks, at most KNOWN_PIECES of them; a block merges only the pieces that these
lack. So the sample decides how often a piece is merged, never the result.

Searching all pairs for the lowest rank takes time with the square of a piece's length. So in
strings of over HEAP_BYTES a heap of pairs finds it.

Defined cases: null and empty texts have no tokens. Rows that
repeat a doc_id, and rows without one, are encoded like all others. Other columns are not read.
"""

from __future__ import annotations

import base64
import json
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.encoder import split_pieces

BLOCK_CHARS = 1_000_000
KNOWN_PIECES = 250_000
SAMPLED_DOCS = 20_000
HEAP_BYTES = 200
BLOCK = "doc_ids array<long>, texts array<binary>, tokens array<array<int>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file: base64 and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _tokens(piece: str, ranks: dict[bytes, int]) -> list[int]:
    """The ranks of a piece's tokens."""
    data = piece.encode()
    if data in ranks:
        return [ranks[data]]
    if len(data) > HEAP_BYTES:
        return _tokens_by_heap(data, ranks)
    none = len(ranks) + 1_000_000_000
    parts = [data[i : i + 1] for i in range(len(data))]
    pairs = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
    while pairs and (lowest := min(pairs)) != none:
        at = pairs.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[part] for part in parts]


def _tokens_by_heap(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    ends, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))

    def pair(start: int) -> tuple[int, int, int] | None:
        middle = ends[start]
        end = ends[middle] if middle < len(data) else None
        rank = end and ranks.get(data[start:end])
        return None if rank is None else (rank, start, end)

    heap = [found for start in range(len(data)) if (found := pair(start))]
    heapify(heap)
    while heap:
        lowest = heappop(heap)
        _, start, end = lowest
        if ends[start] < 0 or pair(start) != lowest:
            continue  # one of the two was merged meanwhile
        ends[ends[start]], ends[start] = -1, end
        if end < len(data):
            before[end] = start
        for place in (before[start], start):
            if place >= 0 and (found := pair(place)):
                heappush(heap, found)
    tokens, start = [], 0
    while start < len(data):
        tokens.append(ranks[data[start : ends[start]]])
        start = ends[start]
    return tokens


def _once(value: Column, use) -> Column:
    """Names a value for a lambda, so that it is computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _decoded(blocks: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``blocks`` with the bytes that the tokens of each of their pieces stand for."""
    by_rank = [base64.b64encode(token).decode() for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    token_bytes = F.from_json(F.lit(json.dumps(by_rank)), "array<binary>")
    return blocks.withColumn("decoded", _once(
        token_bytes,
        lambda stored: F.transform("tokens", lambda ids: F.aggregate(ids, F.lit(b""), lambda done, rank: F.concat(done, F.get(stored, rank)))),
    ))


def _sampled_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(piece for text in batch["text"].to_pylist() for piece in split_pieces(text or ""))
        yield pa.RecordBatch.from_pydict({"piece": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})


def _known_pieces(texts: DataFrame, ranks: dict[bytes, int]) -> pa.Table:
    """Common short pieces, their tokens and decoded bytes."""
    sample = texts.select("text").sample(min(1.0, SAMPLED_DOCS / max(1, texts.count())), seed=1)
    counts = sample.mapInArrow(_sampled_pieces, "piece string, n long").where(F.length("piece") < 30).groupBy("piece").agg(F.sum("n").alias("n"))
    common = counts.where("n > 1").orderBy(F.desc("n"), "piece").limit(KNOWN_PIECES).select("piece")
    lists = common.repartition(64).mapInArrow(_as_tokens(ranks), "piece string, tokens array<array<int>>")
    return _decoded(lists, ranks).select("piece", F.get("tokens", 0).alias("tokens"), F.get("decoded", 0).alias("decoded")).toArrow()


def _as_tokens(ranks: dict[bytes, int]):
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [[_tokens(piece, ranks)] for piece in batch["piece"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["piece"], pa.array(tokens, pa.list_(pa.list_(pa.int32())))], ["piece", "tokens"])

    return start


def _cut_blocks(known: list[str], ranks: dict[bytes, int]):
    """A task that makes one row of each block of texts: each text as places in the known
    pieces, followed by the block's other ones, which are listed."""

    def block(ids: list, cut: list[list[str]], places: dict[str, int]) -> pa.RecordBatch:
        new: dict[str, int] = {}
        texts = []
        for pieces in cut:
            found = list(map(places.get, pieces))
            if None in found:
                found = [new.setdefault(piece, len(places) + len(new)) if at is None else at for piece, at in zip(pieces, found, strict=True)]
            texts.append(np.array(found, np.int32).tobytes())
        types = [pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.list_(pa.int32()))]
        columns = [pa.array([x], t) for x, t in zip((ids, texts, [_tokens(x, ranks) for x in new]), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc_ids", "texts", "tokens"])

    def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {piece: place for place, piece in enumerate(known)}
        ids, cut, chars = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc_id)
                cut.append(split_pieces(text or ""))
                chars += len(text or "")
                if chars >= BLOCK_CHARS:
                    yield block(ids, cut, places)
                    ids, cut, chars = [], [], 0
        if ids:
            yield block(ids, cut, places)

    return cut_blocks


def _gather(values: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The joined slices of ``values`` at ``places``."""
    lengths = np.diff(offsets)[places]
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.repeat(offsets[places] - ends + lengths, lengths) + np.arange(ends[-1])]


def _flat(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list or binary array in one row, and where each part starts."""
    if pa.types.is_binary(parts.type):
        sizes = pc.binary_length(parts)
        values = np.frombuffer(b"".join(parts.to_pylist()), np.uint8)
    else:
        sizes, values = pc.list_value_length(parts), parts.flatten().to_numpy(zero_copy_only=False)
    return values, np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False))]).astype(np.int64)


def _join_blocks(tokens: pa.Array, decoded: pa.Array):
    """A task that puts texts together from the tokens and bytes of their pieces."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _flat(tokens), _flat(decoded)

        def with_known(which: int, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            (values, starts), (more, at) = known[which], _flat(parts)
            return np.concatenate([values, more]), np.concatenate([starts, at[1:] + starts[-1]])

        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].values for name in batch.schema.names}
                ids, data = with_known(0, block["tokens"]), with_known(1, block["decoded"])
                texts = [np.frombuffer(x, np.int32) for x in block["texts"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        block["doc_ids"],
                        pa.array([_gather(*ids, x) for x in texts], pa.list_(pa.int32())),
                        pa.array([_gather(*data, x).tobytes() for x in texts], pa.binary()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return join


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids (the text's tokens by rank) and decoded (the bytes that the ids stand for)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = _known_pieces(texts, ranks).combine_chunks()
    tokens, decoded = (pa.concat_arrays(known[name].chunks or [pa.array([], kind)]) for name, kind in (("tokens", pa.list_(pa.int32())), ("decoded", pa.binary())))
    blocks = texts.mapInArrow(_cut_blocks(known["piece"].to_pylist(), ranks), BLOCK)
    return _decoded(blocks, ranks).mapInArrow(_join_blocks(tokens, decoded), "doc_id long, ids array<int>, decoded binary")
