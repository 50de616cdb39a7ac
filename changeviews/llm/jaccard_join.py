"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

1. Documents with equal sets of shingles form a class, and only classes are compared.
2. Every one-shingle set is a pivot: a document lies near the pivots that it contains and at
   distance 1 from all others, and of near ones the rarest shingles come first. Two documents
   within the radius share one of their first few pivots, so each is copied to that many regions.
   Document pivots alone can't part a corpus in which most documents have nothing in common.
3. Within a region, sizes and coarse counts of shingles bound the distance from below. What may
   be near forms families. Each family is read once more and joined exactly: documents go to
   the nearest of some pivots of the family, those close to a border (by the triangle inequality)
   also to the next region, and regions are parted again until they are small.
4. A union-find over the links gives each document its component.

Large regions and families are cut into blocks, and a task joins two blocks, so none holds a
whole group. No link is lost: every bound errs on the side of comparing.

Defined results: documents without words have 0 shingles and link with nothing; rows that repeat a
``doc_id`` count as one document; a null ``doc_id`` stays alone unless an equal text has an id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm import texts as tx
from changeviews.llm.components import components, local_roots

INSIDE = ~np.isin(np.arange(256), [32, *range(9, 14)])
COUNTERS = 1 << 20  # for the frequency of shingles, shared by those with equal hash ends
PART = 1 << 14  # counters in a row
REGION_ROWS = 4096
FAMILY_BYTES = 4 << 20
LEAF = 256
FEW = 64  # rows of a region that are compared in one go with those of others
TRIES = 8  # rows in turn that may turn out to have few near copies


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes (the last steps of a common integer hash)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the distinct 64-bit hashes of its shingles, ascending; and where each text's start."""
    words = tx.words(texts, INSIDE)
    if not len(words.codes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, words.terms.to_pylist()), np.uint64, len(words.terms))
    word, sizes = names[words.codes], np.diff(words.starts)
    each = np.where(sizes > 0, np.maximum(sizes - k + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), each)
    start = words.starts[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    end, found = words.starts[1:][text], np.zeros(len(text), np.uint64)
    for i in range(k):
        here = start + i < end
        found = mixed(found + np.uint64(i + 1) + np.where(here, word[np.minimum(start + i, len(word) - 1)], np.uint64(0)))
    order = np.argsort(found)
    order = order[np.argsort(text[order].astype(np.uint32), kind="stable")]
    found, text = found[order], text[order]
    new = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))
    return found[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def classes(sets: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """A 128-bit name for each set; equal sets have equal names."""
    raw = sets.tobytes()
    return [xxhash.xxh3_128_digest(raw[8 * a : 8 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]


def first_pivots(sets: np.ndarray, starts: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, one more than a partner may lack; and the set of each."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(counts[sets & np.uint64(COUNTERS - 1)], kind="stable")  # ties stay in order of the hash
    order = order[np.argsort(owner[order].astype(np.uint32), kind="stable")]
    needed = sizes - -(-percent * sizes // 100) + 1
    first = np.arange(len(sets)) - np.repeat(starts[:-1], sizes) < needed[owner]
    return sets[order][first], owner[first]


def coarse_buckets(percent: int) -> int:
    """How many coarse counts to keep for a document's shingles.

    By chance alone the counts of two documents of n shingles differ by about the root of n times the
    buckets. The less similarity is asked for, the more buckets it takes for that to show in long documents.
    """
    least = 20_000 * ((100 - percent) / (100 + percent)) ** 2
    return 1 << max(6, round(least).bit_length())


def may_link(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, coarse: np.ndarray, percent: int) -> np.ndarray:
    """False where sizes or coarse counts show that two sets differ too much."""
    total = sizes[a] + sizes[b]
    near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    at = np.flatnonzero(near)
    for i in range(0, len(at), 1 << 16):
        part = at[i : i + (1 << 16)]
        apart = np.abs(coarse[a[part]].astype(np.int16) - coarse[b[part]]).sum(axis=1, dtype=np.int64)
        near[part] = apart * (100 + percent) <= (100 - percent) * total[part]
    return near


def reached(first: int, rows: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that links reach from ``first``, itself included, and the others.

    ``linked`` tells which of its second rows link with any of its first. A row once reached is not looked
    for again, so a group of near copies takes few comparisons and not one for each pair.
    """
    group, left, done = np.array([first]), rows[rows != first], 0
    while done < len(group) and len(left):
        part = group[done : done + 16] if done else group
        hit = linked(part, left)
        group, left, done = np.append(group, left[hit]), left[~hit], done + len(part)
    return group, left


def linked_roots(sets: np.ndarray, starts: np.ndarray, percent: int, seed: int = 0) -> np.ndarray:
    """For each set the first one reachable by links: large groups one by one, the rest by recursive regions around pivots."""
    sizes = np.diff(starts)
    _, item = np.unique(sets, return_inverse=True)
    shared = np.bincount(item) > 1  # others are in no intersection
    column = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    use = shared[item]
    owner, column = owner[use], column[item[use]]
    begin, width = np.searchsorted(owner, np.arange(len(sizes) + 1)), int(shared.sum())
    order, edges = np.random.default_rng(seed), []
    radius, distance = (100 - percent) / 100 + 1e-9, np.zeros(len(sizes))

    def common(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Sizes of intersections, ``rows`` by ``others``."""
        marks = np.zeros((len(others), width), bool)
        for i, x in enumerate(others.tolist()):
            marks[i, column[begin[x] : begin[x + 1]]] = True
        number = begin[rows + 1] - begin[rows]
        place = np.repeat(begin[rows] - np.cumsum(number) + number, number) + np.arange(number.sum())
        # An empty row at the end keeps the sums of rows without shared shingles at zero.
        marked = np.concatenate([marks[:, column[place]], np.zeros((len(others), 1), bool)], axis=1)
        sums = np.add.reduceat(marked, np.cumsum(number) - number, axis=1, dtype=np.int32) if len(rows) else marked[:, :0]
        return np.where(number > 0, sums, 0).T

    def apart(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        both = common(rows, pivots)
        return 1 - both / np.maximum(sizes[rows][:, None] + sizes[pivots] - both, 1)

    def links(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        both = common(rows, others)
        return 100 * both >= percent * (sizes[rows][:, None] + sizes[others] - both)

    def linked(part: np.ndarray, left: np.ndarray) -> np.ndarray:
        """By the triangle inequality, linked sets lie about equally far from the group's first one."""
        low, high = distance[part].min() - radius, distance[part].max() + radius
        hit = (distance[left] >= low) & (distance[left] <= high)
        hit[hit] = links(left[hit], part).any(axis=1)
        return hit

    def join(region: np.ndarray) -> None:
        tries = TRIES
        while len(region) > LEAF and tries:
            first = order.choice(region)
            distance[region] = apart(region, np.array([first]))[:, 0]
            group, left = reached(first, region, linked)
            edges.append(np.stack([group, np.full(len(group), first)]))
            tries = TRIES if 2 * TRIES * len(group) > len(region) else tries - 1
            region = left
        if len(region) > LEAF:
            pivots = order.choice(region, 8, replace=False)
            far = apart(region, pivots)
            near = far <= far.min(axis=1, keepdims=True) + 2 * radius
            if 2 * (near.sum(axis=0) ** 2).sum() < len(region) ** 2:  # otherwise the copies at borders cost more than they save
                for k in range(len(pivots)):
                    join(region[near[:, k]])
                return
        for i in range(0, len(region), 64):
            part, rest = region[i : i + 64], region[i:]
            x, y = np.nonzero(links(rest, part))
            edges.append(np.stack([rest[x], part[y]]))

    join(np.arange(len(sizes)))
    a, b = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)
    return local_roots(a, b, len(sizes))


def in_blocks(rows: DataFrame, blocks: str, member: str) -> DataFrame:
    """Copy the rows of large groups so that every two blocks meet: adds ``own``, ``one`` and ``two``."""
    own = F.pmod(F.xxhash64(member), F.col(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1))
    paired = rows.withColumn("own", own).select("*", other.alias("_other"))
    return paired.withColumns({"one": F.least("own", "_other"), "two": F.greatest("own", "_other")}).where(
        (F.col(blocks) == 1) | (F.col("own") != F.col("_other"))).drop("_other")


def similar(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document, compared by shingles of ``k`` words.

    Two documents link if the intersection of their sets has at least ``percent`` of the union's size.
    """
    return similar_sets(docs, partial(shingle_sets, k=k), percent)


def similar_sets(docs: DataFrame, sets_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], percent: int) -> DataFrame:
    """The same for any sets of 64-bit hashes that ``sets_of`` makes of texts, in the form of ``shingle_sets``."""
    spark, folder = docs.sparkSession, storage.run_folder(docs.sparkSession, "jaccard")
    docs, buckets = docs.select(F.col("doc_id").cast("long"), "text"), coarse_buckets(percent)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in tx.slices(batches, "text"):
            sets, starts = sets_of(batch.column("text"))
            counts += np.bincount(sets & np.uint64(COUNTERS - 1), minlength=COUNTERS).astype(np.uint32)
            sizes = np.diff(starts)
            bucket = np.repeat(np.arange(len(sizes)), sizes) * buckets + (sets >> np.uint64(40)).astype(np.int64) % buckets
            coarse = np.minimum(np.bincount(bucket, minlength=len(sizes) * buckets), 255).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": sizes, "class": pa.array(classes(sets, starts), pa.binary()),
                "coarse": pa.array([coarse[i : i + buckets] for i in range(0, len(coarse), buckets)], pa.binary()),
                "part": pa.nulls(len(sizes), pa.int32()), "counts": pa.nulls(len(sizes), pa.binary())})
        parts = COUNTERS // PART
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(parts, pa.int64()), "n": pa.nulls(parts, pa.int64()), "class": pa.nulls(parts, pa.binary()),
            "coarse": pa.nulls(parts, pa.binary()), "part": pa.array(range(parts), pa.int32()),
            "counts": pa.array([x.tobytes() for x in counts.reshape(parts, PART)], pa.binary())})

    docs.mapInArrow(profiles, "doc_id long, n long, class binary, coarse binary, part int, counts binary").write.option(
        "compression", "zstd").parquet(f"{folder}/profiles")
    profile = spark.read.parquet(f"{folder}/profiles")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    tallies = profile.where("part is not null").select("part", "counts").repartition("part").mapInArrow(summed, "part int, counts binary").collect()
    counts = np.zeros(COUNTERS, np.uint64)
    for row in tallies:
        counts[row.part * PART : (row.part + 1) * PART] = np.frombuffer(row.counts, np.uint64)
    sent = spark.sparkContext.broadcast(counts)

    own = profile.where("part is null").drop("part", "counts")
    named = own.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("coarse").alias("coarse"))
    named = storage.write_table(named, f"{folder}/classes")

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in tx.slices(batches, "text"):
            sets, starts = sets_of(batch.column("text"))
            names = classes(sets, starts)
            new = np.zeros(len(names), bool)
            for i, name in enumerate(names):  # a copy that this task has had adds nothing
                if name not in seen:
                    new[i] = True
                    seen.add(name)
            if len(seen) > 500_000:
                seen.clear()
            pivots, owner = first_pivots(sets, starts, sent.value, percent)
            kept = new[owner]
            yield pa.RecordBatch.from_pydict({"pivot": pivots[kept].view(np.int64), "class": pa.array(names, pa.binary()).take(pa.array(owner[kept]))})

    cells = docs.mapInArrow(regions, "pivot long, class binary").repartition("pivot").dropDuplicates(["pivot", "class"])
    crowded = cells.withColumn("size", F.count("*").over(Window.partitionBy("pivot"))).where("size > 1")
    crowded = crowded.withColumn("blocks", F.ceil(F.col("size") / REGION_ROWS)).drop("size")
    members = in_blocks(crowded, "blocks", "class").join(named, "class").where("first_id is not null")

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _then_end(batches):
            table = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if table is None or not table.num_rows:
                continue
            region = np.stack([table[x].to_numpy() for x in ("pivot", "one", "two")])
            change = np.flatnonzero((region[:, 1:] != region[:, :-1]).any(axis=0)) + 1
            end = table.num_rows if batch is None else int(change[-1]) if len(change) else 0
            held = table.slice(end)
            if end:
                yield candidates(table.slice(0, end), region[:, :end])

    def candidates(table: pa.Table, region: np.ndarray) -> pa.RecordBatch:
        ids, node = np.unique(table["first_id"].to_numpy(), return_inverse=True)
        sizes = table["n"].to_numpy()
        coarse = np.frombuffer(b"".join(table["coarse"].to_pylist()), np.uint8).reshape(-1, buckets)
        number = np.cumsum(np.append(0, (region[:, 1:] != region[:, :-1]).any(axis=0)))
        last, row, step, found = np.searchsorted(number, number, "right"), np.arange(len(number)), 1, []
        begins = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        large = last[begins] - begins > FEW

        def linked(part: np.ndarray, left: np.ndarray) -> np.ndarray:
            return may_link(np.repeat(part, len(left)), np.tile(left, len(part)), sizes, coarse, percent).reshape(len(part), -1).any(axis=0)

        for begin in begins[large]:
            left = np.arange(begin, last[begin])
            while len(left):
                group, left = reached(left[0], left, linked)
                found.append(np.stack([node[group], np.full(len(group), node[group[0]])]))
        row = row[last[row] - begins[number] <= FEW]
        while len(row := row[row + step < last[row]]):
            near = may_link(row, row + step, sizes, coarse, percent)
            found.append(np.stack([node[row[near]], node[row[near] + step]]))
            step += 1
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        root = local_roots(a, b, len(ids))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[root[linked]]})

    near = members.select("pivot", "one", "two", "first_id", "n", "coarse").repartition("pivot", "one", "two").sortWithinPartitions("pivot", "one", "two")
    families = components(near.mapInArrow(bounded, "a long, b long"))
    families = families.union(families.select("component", "component").distinct())
    texts = docs.join(families, docs["doc_id"] == families["node"]).select("doc_id", "component", "text")
    total = texts.groupBy("component").agg((F.floor(F.sum(F.octet_length("text")) / FAMILY_BYTES) + 1).alias("blocks"))
    blocked = in_blocks(texts.join(total, "component"), "blocks", "doc_id")

    def exact(table: pa.Table) -> pa.Table:
        sets, starts = sets_of(table["text"].combine_chunks())
        ids, root = table["doc_id"].to_numpy(), linked_roots(sets, starts, percent)
        return pa.table({"a": ids, "b": ids[root]})

    links = blocked.groupBy("component", "one", "two").applyInArrow(exact, "a long, b long")
    found = components(links)
    return (own.join(named.select("class", "first_id"), "class", "left")
            .join(found, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def _then_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` that share nine in ten of their three-word shingles."""
    return similar(spark.read.parquet(f"{data_dir}/documents.parquet"), k=3, percent=90)
