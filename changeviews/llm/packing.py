"""Packing documents into training sequences of a fixed number of tokens.

Overlong documents are first cut into full windows, each a sequence by itself. What is
left of every document is packed best-fit decreasing: longest pieces first, each into
the open sequence where it leaves the least room. A segment tree over the remaining room
finds that sequence. Each task packs its own documents in groups of some million tokens, and a
group ends with a few unfilled sequences at most. Pieces, places and ids leave a task together, so
a task that is run again can't mix two packings. On request a sequence holds documents of one kind only,
such as one language.

Defined results: a null text has only its end id; an empty table gives no rows; rows that
repeat a ``doc_id`` are packed each for itself; extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews.llm.texts import slices
from changeviews.llm.tokens import Encoder

END_ID = 1
WINDOW = 2048
GROUP = 1 << 24  # tokens packed together


class OpenSequences:
    """A segment tree whose leaves are amounts of room, with the sequences that have this much left."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.some = bytearray(2 * self.leaves)
        self.by_room: list[list] = [[] for _ in range(window + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = 1
            node >>= 1

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room that is at least ``length``."""
        some, node = self.some, length + self.leaves
        while not some[node]:
            while node & 1:  # a right child: what follows lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not some[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            some[node] = 0
            while node > 1 and not some[node ^ 1]:
                node >>= 1
                some[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: Iterable[int], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence, numbered from 0, and its offset there."""
    lengths = np.asarray(lengths, np.int64)
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, n = OpenSequences(window), 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        found = opened.tightest(length)
        if found is None:
            found, n = (window, n), n + 1
        room, sequence = found
        sequences[i], offsets[i] = sequence, window - room
        if room > length:
            opened.add(room - length, sequence)
    return sequences, offsets


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def packed(docs: DataFrame, tokenizer: str, end: int = END_ID, window: int = WINDOW, group: int = GROUP, by: str | None = None) -> DataFrame:
    """Every piece of every document with its ids (little-endian, 32 bits each), its sequence and its offset there.

    With ``by``, a column of strings, no sequence holds documents that differ in it, and pieces keep its value.
    A task packs what it has tokenized, in groups of bounded size, so no ids are ever sent anywhere."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, waiting, tokens = Encoder(tokenizer), TaskContext.get().partitionId() << 40, [], 0
        for batch in slices(batches, "text", 4 << 20):
            waiting.append(pieces(batch, *encoder(batch.column("text"), end), window, by))
            tokens += pc.sum(waiting[-1]["length"]).as_py() or 0
            if tokens >= group:
                yield from placed(waiting, first, window, by)
                first, waiting, tokens = first + tokens, [], 0
        if waiting:
            yield from placed(waiting, first, window, by)

    kind = [F.col(by).cast("string").alias(by)] if by else []
    return docs.select(F.col("doc_id").cast("long"), "text", *kind).mapInArrow(pack, PIECES + (f", `{by}` string" if by else ""))


def pieces(batch: pa.RecordBatch, ids: np.ndarray, starts: np.ndarray, window: int, by: str | None = None) -> pa.Table:
    """The documents of a batch cut into full windows and what is left of each."""
    sizes = np.diff(starts)
    parts = -(-sizes // window)
    row = np.repeat(np.arange(len(sizes)), parts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
    offsets = np.append(starts[:-1][row] + start, len(ids)).astype(np.int32) * 4
    return pa.table({
        "doc_id": batch.column("doc_id").take(pa.array(row)), "start": pa.array(start), "length": pa.array(np.minimum(sizes[row] - start, window)),
        "doc_tokens": pa.array(sizes[row]),
        "ids": pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]),
        **({by: batch.column(by).take(pa.array(row))} if by else {})})


def placed(tables: list[pa.Table], first: int, window: int, by: str | None = None) -> Iterator[pa.RecordBatch]:
    """A group's pieces with their places; its sequences are numbered from ``first``."""
    lengths = np.concatenate([t["length"].to_numpy() for t in tables])
    kinds = np.zeros(len(lengths), np.int64)
    if by:
        kinds = pa.concat_tables([t.select([by]) for t in tables])[by].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    sequences, offsets, n, at = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0, 0
    for kind in np.unique(kinds):
        own = np.flatnonzero(kinds == kind)
        sequences[own], offsets[own] = best_fit_decreasing(lengths[own], window)
        sequences[own] += n
        n = int(sequences[own].max()) + 1
    names = [*NAMES, by] if by else NAMES
    for table in tables:
        own = slice(at, at := at + len(table))
        columns = {x: table[x].combine_chunks() for x in table.column_names}
        columns |= {"sequence_id": pa.array(first + sequences[own]), "offset": pa.array(offsets[own])}
        yield pa.RecordBatch.from_arrays([columns[x] for x in names], names=names)


NAMES = [x.split(" ")[0] for x in PIECES.split(", ")]


def padding(tokens: F.Column, window: int = WINDOW) -> F.Column:
    """Tokens added to a sequence of ``tokens``: up to the window, but none at a power of two."""
    return F.when(F.bit_count(tokens) == 1, 0).otherwise(window - tokens)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents``: a row for each piece, with a checksum in place of its ids."""
    found = packed(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path())
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
