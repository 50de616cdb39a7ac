"""Near-duplicate embeddings, found with spherical-cap filters.

A filter is a direction put together from one random codeword for each half of the dimensions, after a random
rotation that spreads every vector over both halves. A vector
belongs to all filters whose direction it exceeds a threshold with; the structure of the code lists
them without trying every direction. Similar vectors share filters, so vectors are joined on
them, and the exact cosine decides. Each pair counts in the first filter that its vectors share.

A pair just above the least cosine may share no filter. The threshold is set on random pairs of that cosine, so that
``RECALL`` of them share one, however large the code is; closer pairs are missed less often.

Equal vectors form a class that is compared once. Large filters are cut into blocks, and a task
compares two blocks. The code grows with the table, so that a filter keeps about the same size.

Defined results: a vector that is null, zero or holds null or non-finite components, and one without
label, links with nothing; vectors of different length never link; rows that repeat a ``vec_id`` share
its component; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm.components import components, local_roots
from changeviews.llm.jaccard_join import in_blocks

COSINE = 0.98
RECALL = 0.99
FILTERS = 16  # of a vector, for the size of the code only: more where ``RECALL`` takes more
FILTER_ROWS = 2048


class Caps:
    """The filters of vectors with ``size`` components."""

    def __init__(self, size: int, words: int):
        code = np.random.default_rng(size)
        self.half, self.words, self.size = (size + 1) // 2, words, size
        self.codes = [code.normal(size=(n, words)) for n in (self.half, size - self.half)]
        self.codes = [c / np.maximum(np.linalg.norm(c, axis=0), 1e-12) for c in self.codes]
        self.rotation = np.linalg.qr(code.normal(size=(size, size)))[0]
        self.least = np.quantile(self.best_shared(*code.normal(size=(2, 2000, size))), 1 - RECALL)

    def best_shared(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For random pairs at the least cosine, the highest threshold at which they share a filter."""
        one = one / np.linalg.norm(one, axis=1, keepdims=True)
        other = other - (one * other).sum(axis=1, keepdims=True) * one
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
        scores = []
        for codes, part in zip(self.codes, (slice(self.half), slice(self.half, None))):
            both = np.stack([one[:, part] @ codes, (COSINE * one + (1 - COSINE**2) ** 0.5 * other)[:, part] @ codes])
            top = np.argsort(-both.sum(axis=0), axis=1)[:, :24]  # the best filter for both is among these
            scores.append(np.take_along_axis(both, top[None], axis=2))
        return (scores[0][:, :, :, None] + scores[1][:, :, None, :]).min(axis=0).max(axis=(1, 2))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and their filters, in order; at least the best filter of each row."""
        vectors = vectors @ self.rotation
        one, two = vectors[:, : self.half] @ self.codes[0], vectors[:, self.half :] @ self.codes[1]
        best = two.max(axis=1)
        least = np.minimum(self.least, one.max(axis=1) + best - 1e-9)
        row, first = np.nonzero(one + best[:, None] >= least[:, None])  # other first halves can't reach it
        found = [np.zeros((2, 0), np.int64)]
        for i in range(0, len(row), 1 << 14):
            r, f = row[i : i + (1 << 14)], first[i : i + (1 << 14)]
            at, second = np.nonzero(one[r, f][:, None] + two[r] >= least[r][:, None])
            found.append(np.stack([r[at], f[at] * self.words + second]))
        return tuple(np.concatenate(found, axis=1))


def links(unit: np.ndarray, copies: np.ndarray, own: np.ndarray, same: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies linked to each vector in this task, and the first vector that links reach.

    ``own``: the block of each vector; ``same``: whether this task counts pairs within it. ``earlier``: which of the filters
    before this one hold the vector; a pair that shares one has been counted there.
    """
    n, number, ends = len(unit), np.zeros(len(unit), np.int64), []
    for i in range(0, n, 512):
        part = slice(i, i + 512)
        near = unit[part] @ unit.T >= COSINE
        near[np.arange(near.shape[0]), np.arange(i, i + near.shape[0])] = False
        near &= (own[part, None] != own) | same[part, None]
        near &= earlier[part] @ earlier.T == 0
        number[part] = near @ copies
        ends.append(np.stack(np.nonzero(near)) + [[i], [0]])
    a, b = np.concatenate(ends, axis=1)
    return number, local_roots(a, b, n)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for rows of ``vec_id``, ``embedding``, ``label``."""
    spark, folder = vectors.sparkSession, storage.run_folder(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    named = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    named = storage.write_table(named, f"{folder}/classes")
    words = 64
    while named.count() * FILTERS > FILTER_ROWS * words**2:
        words *= 2

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caps: dict[int, Caps] = {}
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(at))
                unit = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                if size not in caps:
                    caps[size] = Caps(size, words)
                row, found = caps[size].decode(unit)
                found = found + (size << 40)
                lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(at) + 1)).astype(np.int32), pa.array(found))
                units = pa.ListArray.from_arrays((np.arange(len(at) + 1) * size).astype(np.int32), pa.array(unit.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.string()), part.column("first_id"), part.column("copies"), units, lists],
                                                 names=["label", "id", "copies", "unit", "filters"])

    coded = named.mapInArrow(decoded, "label string, id long, copies long, unit array<double>, filters array<long>")
    coded = storage.write_table(coded, f"{folder}/filters")
    members = coded.select("label", "id", F.explode("filters").alias("filter"))
    crowded = members.groupBy("label", "filter").agg(F.ceil(F.count("*") / FILTER_ROWS).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = in_blocks(members.join(crowded, ["label", "filter"]), "blocks", "id").join(coded, ["label", "id"])

    def verified(table: pa.Table) -> pa.Table:
        here, ids = table["filter"][0].as_py(), table["id"].to_numpy()
        unit = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lists = table["filters"].combine_chunks()
        found, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        before = found < here
        _, column = np.unique(found[before], return_inverse=True)
        earlier = np.zeros((len(ids), column.max(initial=0) + 1), np.float32)
        earlier[row[before], column] = 1
        own, blocks = table["own"].to_numpy(), table["blocks"][0].as_py()
        follower = (own + 1) % blocks
        pair = table["one"][0].as_py() + table["two"][0].as_py()
        number, root = links(unit, table["copies"].to_numpy(), own, own + follower == pair, earlier)
        return pa.table({"id": ids, "n": number, "root": ids[root]})

    found = joined.groupBy("label", "filter", "one", "two").applyInArrow(verified, "id long, n long, root long")
    found = storage.write_table(found.where("n > 0 or id != root"), f"{folder}/found")
    number = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = named.join(number, F.col("first_id") == F.col("id"), "left").join(groups, F.col("first_id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of ``embeddings``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
