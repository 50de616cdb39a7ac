"""Removing lines that other documents, or the same one, have already said in nearly the same words.

Lines are compared by character shingles, one from each character other than a blank, so the whole line
counts. The smallest hashes of some of them under several orders form a line's signature: those at the start of
a word, at each letter of scripts that write without blanks, and further on in long words and numbers. Bands of
the signature bring similar lines together, all shingles decide, and a union-find joins what is linked. Of each
component the first line by document and place stays.

Lines shorter than ``LEAST_CHARS`` are compared only if they say something: at least two words, or a few letters
of a script that writes without blanks. Lone marks and single words stay.

In a band's bucket each line is compared with the first line and with the next few. Small sketches
of the shingles rule out most pairs beforehand, and never a similar one. Where that leaves a crowded bucket with
lines of several components, all such lines go through the exact similarity join of ``jaccard_join``, which hands on
a few links for each line and not a row for each pair.

Defined results: a null text stays null; documents without an id keep all their lines; rows that
repeat a ``doc_id`` count as one document; extra columns stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm import texts as tx
from changeviews.llm.components import components
from changeviews.llm.jaccard_join import mixed, similar_sets

LEAST_CHARS = 30
SEVERAL_WORDS = (r"[\p{L}\p{N}]\S*\s.*[\p{L}\p{N}]|\p{IsHan}{4}"
                 r"|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{6}")
SHINGLE = r"(?=(\S.{0,9}))"  # as a pattern; texts are searched for it by ``Characters``
LENGTH = 10  # characters in a shingle, fewer at the end of a line
GAP = b"\n" * LENGTH  # after each line, which holds no such mark itself
BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
LETTER_OR_DIGIT = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])
LINE_ENDS = [x.encode() for x in "\r\u0085\u2028\u2029"]  # a shingle that starts before one ends there
FACTOR = 0x9E3779B97F4A7C15
BANDS, ROWS = 9, 3
PERCENT = 80
NEXT = 4
WORDS = 8  # longs in a sketch
BROADCAST_BYTES = 32 << 20  # ids or lists sent to all executors; beyond it both sides are shuffled


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place``, ``line`` and its hash ``h``, for lines that count."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    counts = (F.length("line") >= LEAST_CHARS) | F.col("line").rlike(SEVERAL_WORDS)
    return lines.withColumn("line", F.trim("line")).where(counts).withColumn("h", F.xxhash64("line"))


def small(side: DataFrame) -> DataFrame:
    """The written table, marked for broadcast if all its values take little room."""
    taken = side.agg(F.sum(F.octet_length(F.to_json(F.struct(*side.columns))))).first()[0] or 0
    return F.broadcast(side) if taken <= BROADCAST_BYTES else side


@dataclass
class Characters:
    codes: np.ndarray  # a number for each character, with ``GAP`` wherever a shingle has to end
    starts: np.ndarray  # where each line starts

    def where(self, table: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Whether each, or each of those ``at`` some places, is among the ASCII characters marked in ``table``."""
        return table[np.minimum(self.codes[at], 255).astype(np.uint8)]

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """Of the shingle that starts at each place: a polynomial of its characters."""
        found = self.codes[at].astype(np.uint64)
        for i in range(1, LENGTH):
            found *= np.uint64(FACTOR)
            found += self.codes[at + i]
        return mixed(found)


def parts(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterable[pa.RecordBatch]:
    """The batches cut so that shingles of all lines take bounded room, and their owners 14 bits."""
    found: Iterable[pa.RecordBatch] = (batch.slice(i, 1 << 14) for batch in batches for i in range(0, len(batch), 1 << 14))
    for column in columns:
        found = tx.slices(found, column, 1 << 18)
    return found


def characters(lines: pa.Array) -> Characters:
    lines = lines.cast(pa.binary())
    raw = tx.joined(lines)[0].tobytes()
    for end in (x for x in LINE_ENDS if x in raw):
        lines = pc.replace_substring(lines, end, GAP + end)
    data, starts = tx.joined(pc.binary_join_element_wise(lines, GAP, b""))
    follows = (data & 0xC0) == 0x80
    if not follows.any():
        return Characters(data, starts[:-1])
    codes, first = data.astype(np.uint32), np.flatnonzero(data >= 0xC0)
    for i in range(1, 4):
        first = first[follows[first + i]]
        codes[first] |= data[first + i].astype(np.uint32) << np.uint32(8 * i)
    before = np.append(0, np.cumsum(follows, dtype=np.int32))
    return Characters(codes[~follows], starts[:-1] - before[starts[:-1]])


def shingle_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line the distinct 48-bit hashes of its shingles, ascending; and where each line's start."""
    sets, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in parts([pa.record_batch({"line": lines})], "line"):
        chars = characters(part.column("line"))
        at = np.flatnonzero(~chars.where(BLANK))
        line = np.searchsorted(at, chars.starts)
        owner = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(np.append(line, len(at))))
        keys = np.sort(owner << np.uint64(48) | chars.hashes(at) >> np.uint64(16))
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        sets.append(keys & np.uint64((1 << 48) - 1))
        sizes.append(np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(part)))
    return np.concatenate(sets), np.cumsum(np.concatenate(sizes))


def spread_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same with hashes that fill 64 bits."""
    sets, starts = shingle_sets(lines)
    return mixed(sets), starts


def band_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``BANDS`` hashes for each line that has shingles, and the places of these lines."""
    chars = characters(lines)
    breaks = np.append(-1, np.flatnonzero(~chars.where(LETTER_OR_DIGIT)))
    at, run = breaks[:-1] + 1, np.diff(breaks) - 1  # the last break ends the last line
    if run.max(initial=0) >= 2 * LENGTH:
        line = np.searchsorted(chars.starts, at, "right")
        within = np.flatnonzero((run >= LENGTH) & np.isin(line, line[run >= 2 * LENGTH]))
        more = run[within] - LENGTH + 1
        further = np.repeat(at[within] + LENGTH - np.cumsum(more) + more, more) + np.arange(more.sum())
        at = np.sort(np.concatenate([at, further]))
    at = at[~chars.where(BLANK, at)]
    first = np.searchsorted(at, chars.starts)
    some = np.flatnonzero(np.diff(np.append(first, len(at))))
    if not len(some):
        return np.zeros((0, BANDS), np.uint64), some
    hashes, bands = chars.hashes(at), np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(some), 1))
    for i, mask in enumerate(mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))):
        # Flipping bits puts the hashes into another order.
        bands[:, i // ROWS] = mixed(bands[:, i // ROWS] + np.minimum.reduceat(hashes ^ mask, first[some]))
    return bands, some


def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``h`` and ``band`` for each band of each line."""
    for batch in parts(batches, "line"):
        h, at = np.unique(batch.column("h").to_numpy(), return_index=True)
        bands, some = band_hashes(batch.column("line").take(pa.array(at)))
        yield pa.RecordBatch.from_pydict({"h": np.repeat(h[some], BANDS), "band": bands.ravel().view(np.int64)})


def texts_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``h`` and ``line`` once for each of the hashes in ``wanted``."""
    return lines.join(wanted, "h", "left_semi").groupBy("h").agg(F.first("line").alias("line"))


def sketches(texts: DataFrame) -> DataFrame:
    """``h``, the number ``n`` of different shingles and ``WORDS`` longs, in which each shingle flips one bit.

    Two sets differ in at least as many shingles as their sketches in bits, so sketches rule out pairs without error.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "line"):
            sets, starts = shingle_sets(batch.column("line"))
            sizes, bits = np.diff(starts), 64 * WORDS
            flips = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * bits + (sets % np.uint64(bits)).astype(np.int64), minlength=len(sizes) * bits)
            words = np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(-1, WORDS)
            yield pa.RecordBatch.from_pydict({"h": batch.column("h"), "n": sizes, **{f"w{i}": words[:, i].copy() for i in range(WORDS)}})

    return texts.select("h", "line").mapInArrow(sketched, "h long, n long, " + ", ".join(f"w{i} long" for i in range(WORDS)))


def may_be_similar(one: str, other: str) -> Column:
    """Whether the sketches in the columns with these prefixes leave room for enough common shingles."""
    bits = reduce(Column.__add__, (F.bit_count(F.col(f"{one}w{i}").bitwiseXOR(F.col(f"{other}w{i}"))) for i in range(WORDS)))
    n, m = F.col(f"{one}n"), F.col(f"{other}n")
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * bits <= (100 - PERCENT) * (n + m))


def prefixed(rows: DataFrame, prefix: str, *same: str) -> DataFrame:
    return rows.select(*(F.col(c).alias(c if c in same else prefix + c) for c in rows.columns))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose lines share enough shingles. Lines take far less room than their sets, made after the join."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "x", "y"):
            sets, total = [], 0
            for side in ("x", "y"):
                found, starts = shingle_sets(batch.column(side))
                total = total + np.diff(starts)
                sets.append(np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(starts)) << np.uint64(48) | found)
            both = np.sort(np.concatenate(sets))
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(48)).astype(np.int64), minlength=len(batch))
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= PERCENT * (total - common)))

    both = pairs.join(texts.select(F.col("h").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("h").alias("b"), F.col("line").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(checked, "a long, b long")


def similar_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Links ``a``, ``b`` between the hashes of different lines with similar shingles."""
    keyed = lines.select("h", "line").mapInArrow(banded, "h long, band long").repartition("band").dropDuplicates(["band", "h"])
    bucket = Window.partitionBy("band").orderBy("h")
    partners = F.array_compact(F.array(F.first("h").over(bucket), *(F.lead("h", i).over(bucket) for i in range(1, NEXT + 1))))
    buckets = keyed.select("h", "band", partners.alias("others"), F.count("*").over(Window.partitionBy("band")).alias("n")).where("n > 1")
    buckets = storage.write_table(buckets, f"{folder}/buckets")
    texts = storage.write_table(texts_of(lines, buckets.select("h").distinct()), f"{folder}/texts")
    known = storage.write_table(sketches(texts), f"{folder}/sketches")
    pairs = buckets.select("h", F.explode("others").alias("other")).where("h != other").select(F.least("h", "other").alias("a"), F.greatest("h", "other").alias("b"))
    pairs = pairs.distinct().join(prefixed(known, "a_").withColumnRenamed("a_h", "a"), "a").join(prefixed(known, "b_").withColumnRenamed("b_h", "b"), "b")
    links = storage.write_table(verified(pairs.where(may_be_similar("a_", "b_")).select("a", "b"), texts), f"{folder}/links")

    # Lines of a component need no further link, so a crowded bucket is done if it holds only one.
    crowded = buckets.where(F.col("n") > NEXT + 1).select("h", "band")
    crowded = crowded.join(components(links), F.col("h") == F.col("node"), "left").select("h", "band", F.coalesce("component", "h").alias("component"))
    crowded = storage.write_table(crowded, f"{folder}/crowded")
    parted = crowded.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_lines = crowded.join(parted, "band", "left_semi").select("h").distinct()
    open_lines = storage.write_table(texts.join(open_lines, "h", "left_semi"), f"{folder}/open")
    if open_lines.isEmpty():
        return links
    rest = similar_sets(open_lines.select(F.col("h").alias("doc_id"), F.col("line").alias("text")), spread_sets, PERCENT)
    return links.union(rest.where("doc_id != component_id").select("doc_id", "component_id"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` rid of repeated lines, and ``lines_dropped``."""
    folder = storage.run_folder(docs.sparkSession, "lines")
    lines = lines_of(docs)
    groups = components(similar_lines(lines, folder))
    places = lines.select("doc_id", "place", "h").join(groups, F.col("h") == F.col("node"), "left").select(
        "doc_id", "place", F.coalesce("component", "h").alias("component"))
    places = storage.write_table(places, f"{folder}/places")
    first = places.groupBy("component").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = places.join(first, "component").where(~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    dropped = repeated.groupBy("doc_id").agg(F.collect_set("place").alias("_dropped"))
    dropped = storage.write_table(dropped, f"{folder}/dropped")
    found = docs.join(small(dropped), "doc_id", "left")
    return found.withColumns({"text": kept_lines(F.col("text"), F.col("_dropped")), "lines_dropped": F.coalesce(F.size("_dropped"), F.lit(0))}).drop("_dropped")


def kept_lines(text: Column, dropped: Column) -> Column:
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    kept = F.filter(numbered, lambda x: ~F.array_contains(dropped, x.i))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(F.transform(kept, lambda x: x.line), "\n"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without repeated lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
