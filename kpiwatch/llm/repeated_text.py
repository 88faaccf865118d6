"""Removal of long passages that an earlier document already holds, to the byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller
doc_id. Suffix arrays find these strings: once suffixes are sorted, equal strings are
neighbours with a common prefix of 50 bytes or more.

No task could sort the suffixes of a whole corpus. So texts are cut into short overlapping
pieces by content: a string belongs to the smallest hash among the groups of eight bytes in it,
which is the same wherever it occurs. Pieces travel, packed, to the bucket of that hash. A
bucket first drops what only one document has, and stores equal pieces once. The rest is one
text for the suffix array. The spans found travel to the documents, where they are cut out.

Defined cases: texts are UTF-8 bytes, null texts are empty, and what is left can end inside
a character. Shorter texts keep everything. A null doc_id ranks last. Rows that repeat a
doc_id don't affect each other. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.suffix_order import shares_prefix, suffix_order, words_at

LENGTH = 50
GRAM = 8
WINDOW = LENGTH - GRAM + 1
# Two equal strings have so many equal bytes from the gram on, or up to it.
FLANK = (LENGTH - GRAM + 1) // 2

ROWS = 500  # documents taken from a batch at a time

# Bytes of text for each bucket, for each search for pieces, and before pieces are sent.
BUCKET_BYTES, BLOCK_BYTES, SENT_BYTES = 16 << 20, 1 << 20, 16 << 20
# Bytes of pieces in one suffix array.
SORTED_BYTES = 3 << 20
PLACE_BITS = 22
NO_ID = (1 << 63) - 1

PIECE = pa.schema([("hash", pa.uint64()), ("doc", pa.int64()), ("check", pa.int64()), ("start", pa.int32()), ("count", pa.uint8()), ("gram", pa.uint8()), ("bytes", pa.binary())])
TEXT = pa.schema([("doc", pa.int64()), ("check", pa.int64()), ("doc_id", pa.int64()), ("text", pa.binary())])
SPAN = pa.schema([("doc", pa.int64()), ("check", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write(table)
    return sink.getvalue().to_pybytes()


def _unpack(blob: bytes, columns: list[int] | None = None) -> pa.Table:
    return pa.ipc.open_stream(blob, options=pa.ipc.IpcReadOptions(included_fields=columns)).read_all()


def _deal(table: pa.Table, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of ``table``, packed for each of the ``numbers``."""
    order = np.argsort(numbers, kind="stable")
    found, starts = np.unique(numbers[order], return_index=True)
    table = table.combine_chunks()
    blobs = [_pack(table.take(pa.array(order[start:end]))) for start, end in zip(starts, [*starts[1:], len(order)], strict=True)]
    del table, order
    _return_memory()
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(blobs, pa.binary())], ["number", "blob"])


def _return_memory() -> None:
    """Gives freed memory back to the system: workers outlive their tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _mixed(words: np.ndarray) -> np.ndarray:
    words = (words ^ (words >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return words ^ (words >> np.uint64(29))


def _cut_block(parts: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """The pieces of some texts (doc, check, offset, bytes): runs of strings with one smallest hash."""
    text = np.frombuffer(b"".join(x[3] for x in parts), np.uint8)
    sizes = np.array([len(x[3]) for x in parts])
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(max(0, len(text) - GRAM + 1)).astype(np.uint64)
    # The place in the low bits makes the first of equal hashes the smallest.
    least = _mixed(words_at(text)) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = _ranges(firsts, np.maximum(0, sizes - LENGTH + 1))
    least = least[inside]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1] + 1)])) if len(inside) else inside
    starts, counts = inside[new], np.diff(np.append(new, len(inside)))
    lengths = counts + LENGTH - 1
    of = np.searchsorted(firsts, starts, side="right") - 1
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text[_ranges(starts, lengths)])])
    docs, checks, at = (np.array([x[k] for x in parts], np.int64) for k in range(3))
    gram = (least[new] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64) - starts
    columns = [least[new] >> np.uint64(PLACE_BITS), docs[of], checks[of], (starts - firsts[of] + at[of]).astype(np.int32), counts.astype(np.uint8), gram.astype(np.uint8)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pieces], schema=PIECE)


def _cut(buckets: int):
    """A task that packs the pieces of its texts for each bucket."""

    def send(blocks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(blocks)
        yield from _deal(table, table["hash"].to_numpy() % buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, blocks, held, sent = [], [], 0, 0
        for batch in _slices(batches):
            for doc, check, text in zip(*(batch[name].to_pylist() for name in ("doc", "check", "text")), strict=True):
                for at in range(0, max(1, len(text) - LENGTH + 1), BLOCK_BYTES):
                    part = text[at : at + BLOCK_BYTES + LENGTH - 1]
                    parts.append((doc, check, at, part))
                    held += len(part)
                    if held >= BLOCK_BYTES:
                        blocks.append(_cut_block(parts))
                        parts, held, sent = [], 0, sent + held
                    if sent >= SENT_BYTES:
                        yield from send(blocks)
                        blocks, sent = [], 0
        if parts:
            blocks.append(_cut_block(parts))
        if blocks:
            yield from send(blocks)

    return cut


def _group(table: pa.Table, groups: int) -> np.ndarray:
    """The group that a document and its spans meet in."""
    return (table["doc"].to_numpy() % groups + table["check"].to_numpy()) % groups


def _pack_texts(groups: int):
    """A task that packs its texts for each group of documents."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _slices(batches):
            held.append(pa.RecordBatch.from_arrays(batch.columns, schema=TEXT))
            size += sum(pc.binary_length(batch["text"]).to_numpy())
            if size >= SENT_BYTES:
                table = pa.Table.from_batches(held)
                yield from _deal(table, _group(table, groups))
                held, size = [], 0
        if held:
            table = pa.Table.from_batches(held)
            yield from _deal(table, _group(table, groups))

    return pack


def _shared(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether more than one document has a row's key."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    shared = np.zeros(len(keys), bool)
    shared[order] = np.repeat(several, np.diff(np.append(first, len(keys))))
    return shared


def _flanks(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``at`` on, as many as a gram and its flank have."""
    words, found = words_at(text), np.zeros(len(at), np.uint64)
    for step in [*range(0, GRAM + FLANK - 8, 8), GRAM + FLANK - 8]:
        found = _mixed(found ^ words[at + step])
    return found


def _shared_pieces(blobs: list[bytes]) -> pa.Table:
    """The pieces of a bucket whose gram and flank another document has too, by hash."""
    heads = pa.concat_tables([_unpack(blob, [0, 1]) for blob in blobs])
    may, at, kept, flanks = _shared(heads["hash"].to_numpy(), heads["doc"].to_numpy()), 0, [], []
    for blob in blobs:
        pieces = _unpack(blob)
        here, at = may[at : at + len(pieces)], at + len(pieces)
        pieces = pieces.filter(pa.array(here)).combine_chunks()
        if not len(pieces):
            continue
        sizes = pieces["count"].to_numpy().astype(np.int64) + LENGTH - 1
        gram = pieces["gram"].to_numpy().astype(np.int64)
        text = np.frombuffer(b"".join(pieces["bytes"].to_pylist()), np.uint8)
        places = np.cumsum(sizes) - sizes + gram
        sides = np.zeros((2, len(pieces)), np.uint64)
        for side, has, start in ((0, gram + GRAM + FLANK <= sizes, places), (1, gram >= FLANK, places - FLANK)):
            sides[side, has] = _flanks(text, start[has])
        kept.append(pieces)
        flanks.append(sides)
    if not kept:
        return PIECE.empty_table()
    pieces, sides = pa.concat_tables(kept), np.concatenate(flanks, axis=1)
    docs, may = pieces["doc"].to_numpy(), np.zeros(len(pieces), bool)
    for side in sides:
        rows = np.flatnonzero(side)
        if len(rows):
            may[rows] |= _shared(side[rows], docs[rows])
    return pieces.filter(pa.array(may)).combine_chunks().sort_by("hash")


def _repeats(blobs: list[bytes]) -> Iterator[pa.Table]:
    """The spans of a bucket's pieces that an earlier document also has."""
    pieces = _shared_pieces(blobs)
    hashes, start = pieces["hash"].to_numpy(), 0
    sizes = np.cumsum(pieces["count"].to_numpy().astype(np.int64) + LENGTH - 1)
    while start < len(pieces):
        # A suffix array holds all pieces of a hash.
        last = np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SORTED_BYTES)
        end = np.searchsorted(hashes, hashes[min(last, len(hashes) - 1)], side="right")
        yield _equal_strings(pieces.slice(start, end - start))
        _return_memory()
        start = end


def _equal_strings(pieces: pa.Table) -> pa.Table:
    # Equal pieces are stored once, with the first document that has them.
    coded = pieces["bytes"].combine_chunks().dictionary_encode()
    code, docs = coded.indices.to_numpy(), pieces["doc"].to_numpy()
    owner = np.full(len(coded.dictionary), NO_ID)
    np.minimum.at(owner, code, docs)
    distinct = coded.dictionary.to_pylist()
    sizes = np.array([len(x) for x in distinct])
    text = np.frombuffer(b"".join(distinct), np.uint8)
    counts = sizes - LENGTH + 1
    strings = _ranges(np.cumsum(sizes) - sizes, counts)
    of = np.full(len(text), -1)
    of[strings] = np.repeat(np.arange(len(distinct)), counts)

    order = suffix_order(text, LENGTH)
    order = order[of[order] >= 0]
    first = np.flatnonzero(~shares_prefix(text, order, LENGTH))
    earliest = np.minimum.reduceat(owner[of[order]], first)
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.repeat(earliest, np.diff(np.append(first, len(order)))) < owner[of[order]]

    # In its first document a piece loses the strings found above; in later ones, all.
    start, key = pieces["start"].to_numpy(), pieces["check"].to_numpy()
    later = np.flatnonzero(docs > owner[code])
    spans = [(later, start[later], start[later] + sizes[code[later]])]
    own = np.flatnonzero(docs == owner[code])
    hit = np.concatenate([[False], repeated, [False]])
    begins, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    # Strings of neighbouring pieces are never adjacent, as a piece ends with 49 other places.
    run_of = of[begins]
    first_run, runs = np.searchsorted(run_of, code[own]), np.bincount(run_of, minlength=len(distinct))[code[own]]
    run, row = _ranges(first_run, runs), np.repeat(own, runs)
    shift = start[row] - (np.cumsum(sizes) - sizes)[code[row]]
    spans.append((row, begins[run] + shift, ends[run] + shift + LENGTH - 1))
    rows, starts, ends = (np.concatenate(x) for x in zip(*spans, strict=True))
    return pa.Table.from_arrays([pa.array(docs[rows]), pa.array(key[rows]), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))], schema=SPAN)


def _search(groups: int):
    """A task that reads buckets one after the other and packs spans for each group of documents."""

    def spans(blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
        found = pa.concat_tables([SPAN.empty_table(), *_repeats(blobs)])
        yield from _deal(found, _group(found, groups))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, blobs = None, []
        for batch in batches:
            for number, blob in zip(batch["number"].to_pylist(), batch["blob"].to_pylist(), strict=True):
                if number != bucket and blobs:
                    yield from spans(blobs)
                    blobs = []
                bucket = number
                blobs.append(blob)
        if blobs:
            yield from spans(blobs)

    return search


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the spans of a group, which come first, out of its documents."""
    group, blobs, spans = None, [], None

    def removed(doc: int, check: int) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        low, high = spans["doc"].searchsorted(doc), spans["doc"].searchsorted(doc, side="right")
        low, high = low + spans["check"][low:high].searchsorted(check), low + spans["check"][low:high].searchsorted(check, side="right")
        for start, end in zip(spans["start"][low:high].tolist(), spans["end"][low:high].tolist(), strict=True):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        return merged

    for batch in batches:
        for number, blob, is_text in zip(*(batch[name].to_pylist() for name in ("number", "blob", "is_text")), strict=True):
            if number != group:
                group, blobs, spans = number, [], None
            if not is_text:
                blobs.append(blob)
                continue
            if spans is None:
                table = pa.concat_tables([SPAN.empty_table(), *map(_unpack, blobs)]).sort_by([(name, "ascending") for name in SPAN.names])
                spans, blobs = {name: table[name].to_numpy() for name in SPAN.names}, []
            for texts in _slices(_unpack(blob).to_batches()):
                kept, cut = [], []
                for doc, check, text in zip(*(texts[name].to_pylist() for name in ("doc", "check", "text")), strict=True):
                    runs = removed(doc, check)
                    edges = [0, *(x for run in runs for x in run), len(text)]
                    cut.append([{"start": start, "end": end} for start, end in runs])
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([texts["doc_id"], pa.array(kept, pa.binary()), pa.array(cut, span)], ["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the bytes that stay) and removed (start and end of each removed run) of every document."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # A digest tells rows with one doc_id apart.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.crc32(text).alias("check"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    packed = "number long, blob binary"
    pieces = texts.select("doc", "check", "text").mapInArrow(_cut(buckets), packed)
    spans = pieces.repartition("number").sortWithinPartitions("number").mapInArrow(_search(buckets), packed)
    stored = texts.mapInArrow(_pack_texts(buckets), packed)
    rows = spans.withColumn("is_text", F.lit(False)).unionByName(stored.withColumn("is_text", F.lit(True)))
    groups = rows.repartition("number").sortWithinPartitions("number", "is_text")
    return groups.mapInArrow(_remove, "doc_id long, kept binary, removed array<struct<start:int,end:int>>")
