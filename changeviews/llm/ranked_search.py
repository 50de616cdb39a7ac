"""Ranked lexical search: for each query the documents that score highest, by Block-Max MaxScore.

The index holds shards of a few megabytes of text. A shard lists for each word its documents with
the number of occurrences, in blocks of 256 consecutive documents. Beside each block stand its most
occurrences and its shortest document, which bound what the block can add to any score.

A query keeps the best documents found so far in its task; the score of the last of them is the bar.
In each shard its lists are taken by falling bound until the rest together can't reach the bar:
these are the essential lists, and only their documents are candidates. The other lists are first
weighed by their blocks' bounds, and only blocks of candidates that may still pass are decompressed.
The tasks' best are then merged. Nothing is left out: a document is dropped only if it can't be listed.

The queries are sent to the shards in passes of bounded size, each distinct text once.

Defined results: null and empty texts have no words, match nothing and aren't counted; documents
without an id are left out; rows that repeat a ``doc_id`` are documents each for itself; items that
repeat a row count once; equal scores are listed by ``doc_id``; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm import texts as tx

BEST = 20
BLOCK = 256  # documents whose occurrences of a word are stored together
PASS_BYTES = 4 << 20  # of query text sent to the shards at once

#: Digits, letters and everything outside ASCII belong to words.
INSIDE = np.array([chr(b).isascii() and chr(b).isalnum() or b >= 128 for b in range(256)])

#: The arrays of a shard: per document, per word, per block and per posting.
ARRAYS = {"ids": "<i8", "sizes": "<i4", "blocks": "<i4", "ranges": "<i4", "counts": "<u2", "most": "<i4", "shortest": "<i4",
          "rows": "u1", "times": "u1", "many": "<i4"}
SHARD = "documents long, words long, terms array<binary>, found array<int>, " + ", ".join(f"{x} binary" for x in ARRAYS)


def build(docs: DataFrame) -> DataFrame:
    """The shards of the index, with the number of documents that have words, and of all their words."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            words = tx.words(batch.column("text"), INSIDE)
            sizes = np.diff(words.starts)
            ranges = -(-len(sizes) // BLOCK)
            posting, times = np.unique(words.codes.astype(np.int64) * (ranges * BLOCK) + np.repeat(np.arange(len(sizes)), sizes), return_counts=True)
            block, row = posting // BLOCK, posting % (ranges * BLOCK)
            first = np.flatnonzero(np.diff(block, prepend=-1))
            term = block[first] // ranges
            arrays = {
                "ids": batch.column("doc_id").to_numpy(), "sizes": sizes, "blocks": np.bincount(term, minlength=len(words.terms)),
                "ranges": block[first] % ranges, "counts": np.diff(np.append(first, len(block))),
                "most": np.maximum.reduceat(times, first) if len(first) else times,
                "shortest": np.minimum.reduceat(sizes[row], first) if len(first) else times,
                # Counts of 255 and more stand apart.
                "rows": row % BLOCK, "times": np.minimum(times, 255), "many": times[times >= 255]}
            found = np.bincount(posting // (ranges * BLOCK), minlength=len(words.terms)).tolist()
            yield pa.RecordBatch.from_pylist([{
                "documents": int((sizes > 0).sum()), "words": int(sizes.sum()), "terms": words.terms.to_pylist(), "found": found,
                **{x: arrays[x].astype(kind).tobytes() for x, kind in ARRAYS.items()}}], schema)

    schema = pa.schema([("documents", pa.int64()), ("words", pa.int64()), ("terms", pa.list_(pa.binary())), ("found", pa.list_(pa.int32())),
                        *((x, pa.binary()) for x in ARRAYS)])
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(shards, SHARD)


def added(times: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """What a word of weight 1 adds to the score: more with each occurrence, less in long documents."""
    return 1_000_000_000 * times // (1000 * times + 12 * scale)


class Shard:
    """A shard ready to be searched; lists stay compressed until they are wanted."""

    def __init__(self, row: dict, documents: int, words: int):
        for name, kind in ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind).astype(kind if name in ("rows", "times") else np.int64))
        self.documents, self.words = documents, words
        self.scale = self.scales(self.sizes)
        self.width = -(-len(self.sizes) // BLOCK)
        self.first_block = np.append(0, np.cumsum(self.blocks))
        self.first_posting = np.append(0, np.cumsum(self.counts))
        self.bounds = added(self.most, self.scales(self.shortest))
        self.large = np.flatnonzero(self.times == 255)
        self.whole: dict[int, tuple] = {}

    def scales(self, sizes: np.ndarray) -> np.ndarray:
        return 75 + 25 * sizes * self.documents // self.words

    def ceiling(self, term: int) -> np.ndarray:
        """The bound of a word's block for each range of documents, 0 where it has none."""
        own, ceiling = slice(*self.first_block[term : term + 2]), np.zeros(self.width, np.int64)
        ceiling[self.ranges[own]] = self.bounds[own]
        return ceiling

    def postings(self, term: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold a word and what it adds there, decompressed for all or only for the ``wanted`` ranges."""
        if term in self.whole:
            return self.whole[term]
        blocks = np.arange(*self.first_block[term : term + 2])
        if wanted is not None:
            blocks = blocks[wanted[self.ranges[blocks]]]
        n = self.counts[blocks]
        at = np.repeat(self.first_posting[blocks] - np.cumsum(n) + n, n) + np.arange(n.sum())
        rows, times = np.repeat(self.ranges[blocks] * BLOCK, n) + self.rows[at], self.times[at].astype(np.int64)
        if (large := times == 255).any():
            times[large] = self.many[np.searchsorted(self.large, at[large])]
        found = rows, added(times, self.scale[rows])
        if wanted is None:
            self.whole[term] = found
        return found

    def best(self, terms: np.ndarray, weights: np.ndarray, bar: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of at least all documents that are among the ``k`` best and reach the ``bar``."""
        ceilings = np.stack([self.ceiling(t) for t in terms]) * weights[:, None]
        bounds = ceilings.max(axis=1)
        order = np.argsort(-bounds)
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        scores, done = np.zeros(len(self.sizes), np.int64), 0
        while done < len(order) and rest[done] >= bar:  # the essential lists
            rows, adds = self.postings(terms[order[done]])
            scores[rows] += weights[order[done]] * adds
            done += 1
            if done & (done - 1) == 0 and len(scores) >= k:
                bar = max(bar, np.partition(scores, -k)[-k])
        others = order[done:]
        above = ceilings[others].sum(axis=0)
        rows = np.flatnonzero(scores)
        rows = rows[scores[rows] + above[rows // BLOCK] >= bar]
        for i in others:
            if not len(rows):
                break
            wanted = np.zeros(self.width, bool)
            wanted[rows // BLOCK] = True
            held, adds = self.postings(terms[i], wanted)
            scores[held] += weights[i] * adds
            above = above - ceilings[i]
            rows = rows[scores[rows] + above[rows // BLOCK] >= bar]
        return rows, scores[rows]


def queries(texts: pa.Table) -> dict:
    """The distinct words of the texts, and for each text its words with their repeats."""
    words = tx.words(texts["text"].combine_chunks(), INSIDE)
    each = [np.unique(words.codes[a:b], return_counts=True) for a, b in zip(words.starts, words.starts[1:])]
    return {"terms": words.terms, "each": each, "keys": texts["key"].to_pylist()}


def frequencies(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """In how many documents each of ``terms`` occurs."""
    sent = index.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                at = pc.index_in(sent.value, batch.column("terms")[i].values)
                total += pc.fill_null(batch.column("found")[i].values.take(at), 0).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "n"])

    found = index.select("terms", "found").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms), np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


def search(index: DataFrame, texts: pa.Table, k: int = BEST) -> DataFrame:
    """``key``, ``doc_id`` and ``score`` of each task's best documents for ``texts`` (``key``, ``text``)."""
    documents, words = (x or 0 for x in index.agg(F.sum("documents"), F.sum("words")).first())
    query = queries(texts)
    query["weights"] = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequencies(index, query["terms"]).tolist()], np.int64)
    sent = index.sparkSession.sparkContext.broadcast(query)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = sent.value
        scores, ids = ([np.zeros(0, np.int64) for _ in q["keys"]] for _ in range(2))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {x: batch.column(x)[i].as_py() for x in ARRAYS}
                shard = Shard(row, documents, max(words, 1))
                own = pc.fill_null(pc.index_in(q["terms"], batch.column("terms")[i].values), -1).to_numpy(zero_copy_only=False)
                for j, (codes, repeats) in enumerate(q["each"]):
                    weights = q["weights"][codes] * repeats
                    held = (own[codes] >= 0) & (weights > 0)
                    if held.any():
                        bar = scores[j][-1] if len(scores[j]) == k else 0
                        rows, found = shard.best(own[codes][held], weights[held], bar, k)
                        both, names = np.append(scores[j], found), np.append(ids[j], shard.ids[rows])
                        order = np.lexsort((names, -both))[:k]
                        scores[j], ids[j] = both[order], names[order]
        key = [x for x, s in zip(q["keys"], scores) for _ in s]
        yield pa.RecordBatch.from_arrays([pa.array(key, pa.string()), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (ids, scores))],
                                         names=["key", "doc_id", "score"])

    return index.select("terms", *ARRAYS).mapInArrow(best, "key string, doc_id long, score long")


def ranking(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each item."""
    spark, folder = docs.sparkSession, storage.run_folder(docs.sparkSession, "search-index")
    build(docs).write.option("compression", "zstd").parquet(folder)
    index = spark.read.schema(SHARD).parquet(folder)
    keyed = items.where("text IS NOT NULL").select("item_id", "text", F.sha2("text", 256).alias("key")).distinct()
    texts = keyed.select("key", "text").distinct()
    passes = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = reduce(DataFrame.union, (
        search(index, texts.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == i).toArrow(), k) for i in range(passes)))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc_id"))
    best = found.where("score > 0").withColumn("rank", place).where(F.col("rank") <= k)
    return keyed.select("item_id", "key").join(best, "key").select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of ``documents`` for each item of ``benchmark``."""
    return ranking(*(spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "benchmark")))
