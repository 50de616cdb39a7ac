"""Benchmark decontamination with a positional inverted index of the training text.

The index keeps, for segments of a few megabytes of text, every word with its positions.
A search looks up windows of consecutive benchmark words: in each segment it starts from
the positions of the window's rarest word, shifts them to where the window would begin, and
keeps those that the lists of the other words, shifted likewise, confirm. With some slack
the words may also stand a little away from their places (proximity matches).

Segments are searched where they lie, without a shuffle. The benchmark is sent to them in
passes of bounded size, so neither side has to fit into memory.

Defined results: a null or empty text has no words and is never contaminated; items without
words match nothing; an item without an id marks words but isn't listed; rows that repeat a
``doc_id`` are judged each for itself; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm import texts as tx

SPAN = 13  # words of a window
SLACK = 2  # words that a proximity match may be out of place
GAP = 64  # unused positions between documents, more than the slack
PASS_BYTES = 8 << 20  # of benchmark text sent to the segments at once
PLACES = 1 << 20  # where windows may begin, looked at together
GROUP_ROWS = 2  # segments held in memory by a task that writes or reads the index

#: Digits, letters and everything outside ASCII belong to words.
INSIDE = np.array([chr(b).isascii() and chr(b).isalnum() or b >= 128 for b in range(256)])

SEGMENT = "segment long, doc_ids array<long>, sizes array<int>, terms array<binary>, counts array<int>, postings binary"


def build(docs: DataFrame) -> DataFrame:
    """Segments of the index: documents with their numbers of words; words with counts and gaps between positions."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in tx.slices(batches, "text"):
            words = tx.words(batch.column("text"), INSIDE)
            sizes = np.diff(words.starts)
            position = np.arange(len(words.codes)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
            order = np.argsort(words.codes, kind="stable")
            counts = np.bincount(words.codes, minlength=len(words.terms))
            steps = np.diff(position[order], prepend=0)
            first = (np.cumsum(counts) - counts)[counts > 0]
            steps[first] = position[order][first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), one(batch.column("doc_id")), one(pa.array(sizes.astype(np.int32))), one(words.terms),
                 one(pa.array(counts.astype(np.int32))), pa.array([steps.astype("<i4").tobytes()], pa.binary())],
                names=["segment", "doc_ids", "sizes", "terms", "counts", "postings"])
            number += 1

    def one(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, SEGMENT)


def stored(index: DataFrame, folder: str) -> DataFrame:
    """The index written to ``folder`` and read back.

    A reader loads a Parquet row group whole, and a row here is a segment of some megabytes, so groups are kept to a few rows."""
    index.write.options(**{"compression": "zstd", "parquet.block.row.count.limit": GROUP_ROWS}).parquet(folder)
    return index.sparkSession.read.schema(SEGMENT).parquet(folder)


def windows(items: pa.Table, span: int = SPAN) -> dict:
    """Distinct words of the items, and for each different window its words (-1: none) and its item."""
    words = tx.words(items["text"].combine_chunks(), INSIDE)
    sizes = np.diff(words.starts)
    each = np.where(sizes > 0, np.maximum(sizes - span + 1, 1), 0)
    item = np.repeat(np.arange(len(sizes)), each)
    start = words.starts[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(each) - each, each)
    place = start[:, None] + np.arange(span)
    inside = place < words.starts[1:][item][:, None]
    codes = np.where(inside, words.codes[np.where(inside, place, 0)] if len(item) else 0, -1)
    each = np.unique(np.column_stack([item, codes]), axis=0)
    item, codes = each[:, 0], each[:, 1:]
    return {"terms": words.terms, "words": codes, "item": item, "ids": items["item_id"].cast(pa.string()).to_pylist()}


def portions(counts: np.ndarray, words: np.ndarray, limit: int = PLACES) -> Iterator[slice]:
    """Runs of windows that may begin at about ``limit`` places together, or one window."""
    number = np.where(words >= 0, counts[words], np.where(words == -1, np.iinfo(np.int64).max, 0)).min(axis=1)
    ends, start = np.cumsum(number), 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
        yield slice(start, stop)
        start = stop


def united(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in order, with those that overlap or touch made one."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.append(True, first[1:] > last[:-1])[: len(first)]
    return first[new], last[np.append(new[1:], True)[: len(first)]]


def search(keys: np.ndarray, counts: np.ndarray, words: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows found, where they begin, and whether every word is exactly in place.

    ``keys``: word << 32 | position, sorted. ``counts``: positions of each word.
    ``words``: the words of each window, -1 for none, -2 for one that the segment lacks.
    """
    firsts = np.cumsum(counts) - counts
    number = np.where(words >= 0, counts[words], np.where(words == -1, np.iinfo(np.int64).max, 0))
    order = np.argsort(number, axis=1, kind="stable")
    window = np.flatnonzero(number.min(axis=1) > 0)
    rarest = words[window, order[window, 0]]
    n = counts[rarest]
    found = np.repeat(window, n)
    at = keys[np.repeat(firsts[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())] & 0xFFFFFFFF
    start, exact = at - order[found, 0], np.ones(len(found), bool)
    for k in range(1, words.shape[1]):
        offset = order[found, k]
        word = words[found, offset]
        none = word == -1
        sought = (np.where(none, 0, word) << 32) + start + offset
        near = keys[np.minimum(np.searchsorted(keys, sought - slack), len(keys) - 1)]
        near = none | (near >= sought - slack) & (near <= sought + slack)
        exact &= none | (keys[np.minimum(np.searchsorted(keys, sought), len(keys) - 1)] == sought)
        found, start, exact = found[near], start[near], exact[near]
    return found, start, exact


FOUND = "segment long, row int, doc_id long, n_words long, items array<string>, near_items array<string>, spans array<struct<first:int,last:int>>"


def find(index: DataFrame, items: pa.Table, span: int = SPAN, slack: int = SLACK) -> DataFrame:
    """For every document the items with exact and with proximity matches, and the stretches of words hit exactly."""
    sent = index.sparkSession.sparkContext.broadcast(windows(items, span))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = sent.value
        for batch in batches:
            for i in range(batch.num_rows):
                yield in_segment({x: batch.column(x)[i] for x in batch.schema.names}, query)

    def in_segment(segment: dict, query: dict) -> pa.RecordBatch:
        sizes, counts = (np.asarray(segment[x].values, np.int64) for x in ("sizes", "counts"))
        items, near, spans = ([[] for _ in sizes] for _ in range(3))
        if len(counts) and len(query["item"]):
            steps = np.cumsum(np.frombuffer(segment["postings"].as_py(), "<i4"), dtype=np.int64)
            before = np.concatenate([[0], steps])[np.cumsum(counts) - counts]
            term = np.repeat(np.arange(len(counts)), counts)
            keys = (term << 32) + steps - before[term]
            own = pc.fill_null(pc.index_in(query["terms"], segment["terms"].values), -2).to_numpy(zero_copy_only=False).astype(np.int64)
            words = np.where(query["words"] >= 0, own[query["words"]], -1)
            begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * GAP
            hits, first, last = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            for part in portions(counts, words):
                window, start, exact = search(keys, counts, words[part], slack)
                window += part.start
                # Positions of words are found, so the last document that begins before one holds it.
                row = np.searchsorted(begins, np.maximum(start, 0) + slack, "right") - 1
                hits = np.union1d(hits, (row * len(query["ids"]) + query["item"][window]) * 2 + exact)
                length = (query["words"][window[exact]] >= 0).sum(axis=1)
                first, last = united(np.append(first, start[exact]), np.append(last, start[exact] + length))
            for hit in hits.tolist():
                r, item = divmod(hit >> 1, len(query["ids"]))
                if query["ids"][item] is not None:
                    (items if hit & 1 else near)[r].append(query["ids"][item])
            row = np.searchsorted(begins, first, "right") - 1
            for r, begin, end in zip(row.tolist(), (first - begins[row]).tolist(), (last - begins[row]).tolist()):
                spans[r].append({"first": begin, "last": end})
        span_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [pa.array([segment["segment"].as_py()] * len(sizes), pa.int64()), pa.array(np.arange(len(sizes), dtype=np.int32)),
             segment["doc_ids"].values, pa.array(sizes), pa.array(items, pa.list_(pa.string())),
             pa.array(near, pa.list_(pa.string())), pa.array(spans, span_type)],
            names=["segment", "row", "doc_id", "n_words", "items", "near_items", "spans"])

    return index.mapInArrow(matches, FOUND)


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """A row for each document: its words, those hit by benchmark windows, the items, and the verdict.

    A document is contaminated if at least one in twenty of its words is hit.
    """
    spark, folder = docs.sparkSession, storage.run_folder(docs.sparkSession, "phrase-index")
    index = stored(build(docs), folder)
    items = benchmark.select("item_id", "text")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = None
    for i in range(passes):
        part = find(index, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).toArrow(), span)
        found = part if found is None else found.union(part)
    merged = found.groupBy("segment", "row", "doc_id", "n_words").agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(x)))).alias(x) for x in ("items", "near_items")),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    hit = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a.n + F.greatest(s["last"] - F.greatest(s["first"], a.end), F.lit(0))).alias("n"),
                              F.greatest(a.end, s["last"]).alias("end")),
        lambda a: a.n.cast("long"))
    return merged.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items", "near_items", "spans",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge ``documents`` against ``benchmark``, with a digest of the items found."""
    found = contamination(*(spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated", F.size("near_items").cast("long").alias("n_near_items"))
