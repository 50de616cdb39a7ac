"""Token files: ids of whole texts in a compact byte-aligned code, in document order.

A file is a Parquet table of blocks; each block can be decoded by itself. Within a block
ids are replaced by their rank in frequency, so that the common ones take one byte. As in
Stream VByte, the byte counts (two bits for each value) stand apart in ``control`` and the
values' bytes in ``data``. A lookup table turns a control byte into the places of four
values' bytes, which decodes a whole block with a few numpy steps.

Blocks are Parquet rows because Spark then writes them to any store, and commits only the
files of tasks that succeeded.

Defined results: a null text has no ids but its end id; a null ``doc_id`` comes first;
rows that repeat a ``doc_id`` each keep their ids; columns other than the two are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm.texts import slices
from changeviews.llm.tokens import Encoder

END_ID = 2
BLOCK = ("shard int, first_token long, doc_ids array<long>, sizes array<int>, "
         "vocabulary binary, control binary, data binary")

#: For each control byte: which of the 4 x 4 bytes of its four values are stored.
STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]


def encode(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency, then the control bytes and the data bytes of the ranks."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[ranked] = np.arange(len(ranked))
    values = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    values[: len(ids)] = rank[ids]
    more = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)).reshape(-1, 4)
    control = (more << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return ranked.tobytes(), control.tobytes(), values.view(np.uint8).reshape(-1, 4, 4)[STORED[control]].tobytes()


def decode(vocabulary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    stored = STORED[np.frombuffer(control, np.uint8)]
    values = np.zeros(stored.shape, np.uint8)
    values[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(vocabulary, "<u4")[values.reshape(-1).view("<u4")[:n]]


def write(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode ``text`` of every document, end it with ``END_ID``, and write the blocks in order of ``doc_id``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = Encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 4 << 20):
            ids, starts = encoder(batch.column("text"), END_ID)
            row = [shard, written, batch.column("doc_id").to_pylist(), np.diff(starts).tolist(), *encode(ids)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)
            written += len(ids)

    schema = pa.schema([("shard", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int32())), *((x, pa.binary()) for x in ("vocabulary", "control", "data"))])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK).write.option("compression", "zstd").parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {k: v[0] for k, v in batch.slice(row, 1).to_pydict().items()}
                ends = np.cumsum(block["sizes"], dtype=np.int64)
                raw = decode(block["vocabulary"], block["control"], block["data"], int(ends[-1])).astype("<u4")
                starts = ends - block["sizes"]
                offsets = pa.py_buffer(np.append(starts, ends[-1]).astype(np.int32) * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"]] * len(ends), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                     pa.array(starts + block["first_token"]), pa.array(block["sizes"], pa.int64()),
                     pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(raw)])],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(BLOCK).parquet(folder)
    # One row for each task that wrote, so the window and the broadcast stay small.
    totals = files.groupBy("shard").agg(F.max(F.col("first_token") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    found = files.mapInArrow(documents, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of ``documents``, read them back and state each document's place and checksum."""
    folder = storage.run_folder(spark, "tokens")
    write(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
