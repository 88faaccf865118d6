"""Token ids as ORC files that can be read by stripe and searched by document.

Documents are range-partitioned and sorted by doc_id, encoded, and written with the
position of each inside its partition. ORC run-length encodes the ids, keeps the range of
doc_id for each file, stripe and row group, and adds Bloom filters on it. A reader takes
whole stripes in parallel, or skips all but those that can hold the wanted documents.

Defined cases: a null or empty text holds only the end id. A null doc_id sorts first.
Rows that repeat a doc_id stay next to each other, in any order. An empty table makes an
empty file set. Other columns are not stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.encoder import piece_ids

STORED = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"

# Documents in one Arrow batch of ids.
BATCH_DOCS = 500


def _encode_partition(tokenizer: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position = TaskContext.get().partitionId(), 0
        ids_of = piece_ids(tokenizer).of_text
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCS):
                some = batch.slice(start, BATCH_DOCS)
                ids = [ids_of(text or "") + end for text in some["text"].to_pylist()]
                counts = [len(x) // 4 for x in ids]
                starts = [position]
                for n in counts:
                    starts.append(starts[-1] + n)
                offsets = pa.array([x - position for x in starts], pa.int32())
                values = pa.Array.from_buffers(pa.int32(), sum(counts), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [
                        some["doc_id"],
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts[:-1], pa.int64()),
                        pa.array(counts, pa.int32()),
                        pa.ListArray.from_arrays(offsets, values),
                    ],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                position = starts[-1]

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode each whole text, append ``end_id``, and write the ids in doc_id order."""
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encode_partition(tokenizer, end_id), STORED)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids.

    Filters on doc_id reach the files: ``read_token_files(spark, path).where("doc_id = 7")``
    reads only row groups that can hold the document."""
    stored = spark.read.schema(STORED).orc(path)
    # One row per written partition.
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values = memoryview(ids.values.buffers()[1] or b"")
        first = ids.values.offset
        offsets = [4 * (first + x) for x in ids.offsets.to_pylist()]
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document of ``read_token_files``: start, n_tokens and the CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""
    return tokens.select("doc_id", "start", F.col("n_tokens").cast("long"), "ids").mapInArrow(
        _checksum_batches, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
