"""A Merkle tree over a dataset: one digest for all of it, and a short proof for every row.

Each tree (here, one for each language) has its rows as leaves in a fixed order, and every eight
consecutive nodes of a level are hashed into one of the next. Trees are stored in blocks: aligned
subtrees of at most 4096 leaves, whose own roots are the leaves of the next tier of blocks. The
roots of the trees are the leaves of one more tree, whose root stands for the whole dataset.

Inside a block the nodes lie in van Emde Boas order: the upper half of the levels first, then the
subtrees below it one after another, each laid out likewise. Whatever the size of a cache line or a
page, a path from leaf to root then touches few of them. ``places`` does the address arithmetic,
for growing a block and for reading the siblings that prove a leaf.

Defined results: null values are hashed as ``-``; a null language is a tree of its own and the
first; rows that repeat a ``doc_id`` are leaves each for itself, in order of their digests; a lone
leaf is the root of its tree; an empty table gives no rows and no root; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeviews import storage

ARITY = 8
HEIGHT = 4  # levels above the leaves of a full block
LEAVES = ARITY**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK = "tree string, block long, n long, size int, height int, nodes binary"
PATH = "tree string, place long, left array<string>, right array<string>, subroot string, root string"


@cache
def places(levels: int) -> list[np.ndarray]:
    """Where the nodes of a full tree lie: an array for each level, from the root down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = places(levels // 2), places(levels - levels // 2)
    above, each = (sum(map(len, part)) for part in (upper, lower))
    starts = above + each * np.arange(len(upper[-1]) * ARITY)
    return [*upper, *((starts[:, None] + level).ravel() for level in lower)]


def level_sizes(leaves: int, height: int) -> list[int]:
    """How many nodes each level has, from the root down."""
    sizes = [leaves]
    for _ in range(height):
        sizes.append(-(-sizes[-1] // ARITY))
    return sizes[::-1]


def grow(leaves: np.ndarray, height: int) -> np.ndarray:
    """The nodes of a block, 32 bytes each, in van Emde Boas order. Absent ones are zero."""
    at, sizes = places(height + 1), level_sizes(len(leaves), height)
    nodes = np.zeros((sum(map(len, at)), 32), np.uint8)
    nodes[at[height][: len(leaves)]] = leaves
    for depth in range(height, 0, -1):
        text = nodes[at[depth][: sizes[depth]]].tobytes().hex()
        runs = (text[i : i + 64 * ARITY] for i in range(0, len(text), 64 * ARITY))
        parents = b"".join(sha256(run.encode()).digest() for run in runs)
        nodes[at[depth - 1][: sizes[depth - 1]]] = np.frombuffer(parents, np.uint8).reshape(-1, 32)
    return nodes


def sibling_reader(nodes: bytes, size: int, height: int):
    """A function from a leaf's place to what stands left and right of it in its run, and of its
    ancestors in theirs, from the bottom up, in hexadecimal."""
    at, stored = places(height + 1), np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    texts = [stored[at[d][:n]].tobytes().hex() for d, n in enumerate(level_sizes(size, height))][:0:-1]

    def siblings(place: int) -> tuple[list[str], list[str]]:
        left, right = [], []
        for text in texts:
            run = place - place % ARITY
            left.append(text[64 * run : 64 * place])
            right.append(text[64 * (place + 1) : 64 * (run + ARITY)])
            place //= ARITY
        return left, right

    return siblings


def leaf(columns: dict[str, Column]) -> Column:
    """The digest of a row: each value behind its length, or ``-`` for a null."""
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(field(c.cast("string")) for c in columns.values())), 256))


def ranked(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, by ``order``, and the ``n`` rows it has."""
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    written = storage.write_table(
        spread.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), f"{folder}/rows")
    # One row for each tree in each part; written, so that its size decides how it is joined.
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("part", "tree").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "part", "tree", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(of_tree).alias("n"))
    return written.join(storage.write_table(parts, f"{folder}/parts"), ["part", "tree"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def block_of(place: str) -> Column:
    return F.floor(F.col(place) / LEAVES)


def stored(nodes: DataFrame) -> DataFrame:
    """Blocks for the rows ``tree``, ``place``, ``n``, ``digest`` of one tier."""

    def block(key: tuple, rows: pa.Table) -> pa.Table:
        n = rows["n"][0].as_py()
        height = 0
        while height < HEIGHT and ARITY**height < n:
            height += 1
        order = np.argsort(rows["place"].to_numpy())
        leaves = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint8).reshape(-1, 32)[order]
        row = [*(k.as_py() for k in key), n, len(leaves), height, grow(leaves, height).tobytes()]
        return pa.Table.from_pylist([dict(zip(schema.names, row))], schema)

    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("n", pa.int64()), ("size", pa.int32()),
                        ("height", pa.int32()), ("nodes", pa.binary())])
    return nodes.select("tree", block_of("place").alias("block"), "place", "n", "digest").groupBy("tree", "block").applyInArrow(block, BLOCK)


def root_of(nodes: str) -> Column:
    return F.substring(nodes, 1, 32)


def hexadecimal(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def tiers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """All blocks, from those that hold ``nodes`` up to the trees' roots."""
    largest, found = nodes.agg(F.max("n")).first()[0] or 0, []
    while True:
        found.append(storage.write_table(stored(nodes), f"{folder}/tier={len(found)}"))
        if largest <= LEAVES:
            return found
        largest = -(-largest // LEAVES)
        nodes = found[-1].where(F.col("n") > LEAVES).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("n") / LEAVES).alias("n"), root_of("nodes").alias("digest"))


def paths(blocks: DataFrame) -> DataFrame:
    """For every leaf of ``blocks``: ``tree``, ``place`` and all siblings up to the root of everything."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                siblings = sibling_reader(block["nodes"], block["size"], block["height"])
                rows = []
                for i in range(block["size"]):
                    left, right = siblings(i)
                    rows.append({"tree": block["tree"], "place": block["block"] * LEAVES + i, "left": left + block["left"],
                                 "right": right + block["right"], "subroot": block["subroot"], "root": block["root"]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("left", pa.list_(pa.string())),
                        ("right", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())])
    return blocks.mapInArrow(each, PATH)


def with_paths(blocks: list[DataFrame], heads: DataFrame) -> DataFrame:
    """The lowest blocks with the siblings above them; ``heads`` has those above each tree's root."""
    found = heads = heads.withColumns({"block": F.lit(0).cast("long"), "top": F.lit(True)})
    for i, tier in enumerate(reversed(blocks)):
        if i:
            found = heads.unionByName(paths(joined).withColumnRenamed("place", "block").withColumn("top", F.lit(False)))
        joined = tier.withColumn("top", F.col("n") <= LEAVES).join(found, ["tree", "block", "top"]).drop("top")
    return joined


def build(placed: DataFrame, folder: str) -> DataFrame:
    """Write all blocks for the rows ``tree``, ``place``, ``n``, ``digest``; the lowest come back with the paths above them."""
    trees = tiers(placed, f"{folder}/trees")
    tops = reduce(DataFrame.unionByName, trees).where(F.col("n") <= LEAVES)
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), root_of("nodes").alias("digest"))
    subroots = ranked(subroots, ["name"], f"{folder}/subroots")
    whole = tiers(subroots, f"{folder}/whole")
    none = F.array().cast("array<string>")
    head = whole[-1].select("tree", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), hexadecimal(root_of("nodes")).alias("root"))
    heads = subroots.join(paths(with_paths(whole, head)).drop("tree", "subroot"), "place").select(
        F.col("name").alias("tree"), "left", "right", hexadecimal(F.col("digest")).alias("subroot"), "root")
    return with_paths(trees, storage.write_table(heads, f"{folder}/heads"))


CHECKED = ("doc_id long, lang string, leaf string, subroot string, root string, proof_sha256 string, "
           "folded_root string, verified boolean")


def check(blocks: DataFrame, claims: DataFrame) -> DataFrame:
    """Fold the digest ``found`` of each row of ``claims`` with the stored siblings of its ``place``.

    The row is as it was when the tree was built if that gives the root again."""

    def fold(key: tuple, rows: pa.Table, block: pa.Table) -> pa.Table:
        stored_block = block.to_pylist()[0]
        siblings = sibling_reader(stored_block["nodes"], stored_block["size"], stored_block["height"])
        upper = [*zip(stored_block["left"], stored_block["right"])]
        upper_text = "".join(left + right for left, right in upper)
        proofs, folded = [], []
        for place, found in zip(rows["place"].to_pylist(), rows["found"].to_pylist()):
            own = [*zip(*siblings(place % LEAVES))]
            proofs.append(sha256(("".join(left + right for left, right in own) + upper_text).encode()).hexdigest())
            node = found.hex()
            for left, right in own + upper:
                node = sha256((left + node + right).encode()).hexdigest()
            folded.append(node)
        same = [pa.array([stored_block[x]] * len(rows), pa.string()) for x in ("subroot", "root")]
        return pa.table([rows["doc_id"], rows["lang"], pa.array([x.hex() for x in rows["digest"].to_pylist()], pa.string()), *same,
                         pa.array(proofs, pa.string()), pa.array(folded, pa.string()),
                         pa.array([x == stored_block["root"] for x in folded], pa.bool_())], names=names)

    names = [x.split(" ")[0] for x in CHECKED.split(", ")]
    mine = claims.select("tree", block_of("place").alias("block"), "place", "doc_id", "lang", "digest", "found")
    return mine.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(fold, CHECKED)


def document_leaves(docs: DataFrame, found: dict[str, Column] | None = None) -> DataFrame:
    """``tree``, ``doc_id``, ``lang``, ``digest``; and ``found``, the digest with the columns of ``found`` in place of the stored ones."""
    columns = {c: F.col(c) for c in FIELDS}
    # The tag keeps null apart and first, and other languages in the order of their bytes.
    tree = F.when(F.col("lang").isNull(), "-").otherwise(F.concat(F.lit(":"), F.col("lang")))
    return docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), "lang", leaf(columns).alias("digest"),
                       leaf(columns | (found or {})).alias("found"))


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, tried on a copy in which a third of the texts lost their capital letters."""
    folder = storage.run_folder(spark, "merkle")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(tampered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    leaves = document_leaves(spark.read.parquet(f"{data_dir}/documents.parquet"), {"text": text})
    placed = ranked(leaves, ["doc_id", "digest"], f"{folder}/documents")
    return check(build(placed, folder), placed).drop("lang")
