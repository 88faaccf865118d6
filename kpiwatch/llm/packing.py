"""Packing documents into training sequences of fixed length, with a certificate.

Documents are encoded and cut to pieces of at most the sequence length. Pieces are dealt
into partitions of bounded size, and each is packed by best-fit decreasing. A lower bound
from dual-feasible functions (rounding rules for lengths under which no packing can need
fewer bins) certifies a partition whose bin count it equals. Partitions with a gap
exchange the pieces of their unfilled sequences and are packed again.

Defined cases: a null or empty text is the end id alone. Rows that repeat a doc_id are
packed as separate documents. A null doc_id is packed too. An empty table gives an empty
result. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.encoder import piece_ids
from kpiwatch.llm.tables import save

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
PACKED = PIECES + ", ticket long, deal long, bin long, offset int, settled boolean, certified boolean"

# Pieces that one task packs. Each partition wastes less than one sequence on average.
PARTITION_PIECES = 100_000
EXCHANGES = 3


def _cut_partition(tokenizer: str, end_id: int, capacity: int):
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = piece_ids(tokenizer).of_text
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = ids_of(text or "") + end
                # The first piece takes what is over, so that all others are full.
                edges = [0, *range(len(ids) % width or width, len(ids) + 1, width)]
                rows += [
                    (doc_id, k, a // 4, (b - a) // 4, zlib.crc32(ids[a:b]))
                    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                ]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encoded documents, each followed by ``end_id``, cut to at most ``capacity`` ids."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut_partition(tokenizer, end_id, capacity), PIECES
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs at least, by two families of
    dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    # Below a threshold lengths count nothing, and above its complement a whole sequence.
    low = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - low]
    middle = total[capacity - low] - np.where(low > 0, total[low - 1], 0)
    best = int(np.max(whole + -(-middle // capacity)))
    # Lengths rounded to multiples of 1/k, except exact multiples of 1/(k + 1).
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the ids in each bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int32)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms, free = 0, []  # rooms: bit r is set when a bin has r ids of room
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(free)
            free.append(capacity)
        bins[at], offsets[at] = target, capacity - room
        free[target] = room - length
        open_bins[room - length].append(target)
        rooms |= 1 << (room - length)
    return bins, offsets, capacity - np.array(free, np.int64)


def _pack_deal(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets, filled = best_fit_decreasing(lengths, capacity)
        certified = len(filled) == lower_bound(lengths, capacity)
        return rows.assign(
            bin=bins, offset=offsets, settled=certified | (filled[bins] == capacity), certified=certified
        )

    return pack


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = EXCHANGES,
) -> DataFrame:
    """Give each piece of ``document_pieces`` a sequence_id and its offset there.

    ``certified`` tells that the piece's partition provably uses the fewest sequences."""
    # A ticket per row, not per document: repeated rows spread over the partitions too.
    waiting = save(pieces, "pieces").withColumn("ticket", F.xxhash64(F.monotonically_increasing_id()))
    done = None
    for turn in range(exchanges + 1):
        deals = math.ceil(waiting.count() / partition_pieces)
        if turn and not deals:
            break
        dealt = waiting.withColumn("deal", F.pmod(F.xxhash64("ticket", F.lit(turn)), F.lit(max(1, deals))))
        packed = save(dealt.groupBy("deal").applyInPandas(_pack_deal(capacity), PACKED), "packed")
        last = turn == exchanges or deals <= 1
        settled = (packed if last else packed.where("settled")).select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.lit(turn << 56) + F.shiftleft("deal", 24) + F.col("bin")).alias("sequence_id"),
            "offset", "certified",
        )
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        waiting = packed.where("not settled").select(*waiting.columns)
    return done
