"""Dataset manifest, ranked search and token counts against brute force, on rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm import merkle_manifest, ranked_search, token_counts

WORDS = [a + b for a in ("Ba", "de", "FI", "gol", "hun", "lé") for b in ("no", "ri", "sta", "x")]
ODD = [None, "", " \n", "a", "Ünï cödé", "it's 12 34.<|endoftext|> end", "中文 字 中文", "no " * 700, "x" * 5000]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", ",", "12"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, ties, copies, repeated ids, and extra columns with names that the operators use themselves."""
    texts = [*ODD, *(prose(i % 40, 5 + i % 60) for i in range(700)), prose(1, 9000)]
    langs = [None, "de", "en", "zz", "é"]
    rows = [(i - i % 50 // 49, t, langs[i * i % 5] if i < 20 else "en", None if i % 7 == 0 else "web", i, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, rank string, tree long").cache()


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def fold_up(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of it on its way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            run = i - i % 8
            for leaf in under[i]:
                paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        under = [sum(under[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def proofs(leaves: dict[str, list[str]]) -> tuple[str, dict[str, list]]:
    trees = {tree: fold_up(nodes) for tree, nodes in sorted(leaves.items())}
    root, above = fold_up([subroot for subroot, _ in trees.values()])
    return root, {tree: [path + up for path in paths] for (tree, (_, paths)), up in zip(trees.items(), above)}


def manifest(spark, leaves):
    """Build the manifest of ``(tree, doc_id, digest, found)`` and check each row."""
    folder = storage.run_folder(spark, "merkle-test")
    placed = merkle_manifest.ranked(leaves, ["doc_id", "digest"], f"{folder}/rows")
    return merkle_manifest.check(merkle_manifest.build(placed, folder), placed.withColumn("lang", F.col("tree")))


def test_document_digests_and_proofs(spark, docs):
    leaves = merkle_manifest.document_leaves(docs, {"text": F.when(F.col("n_chars") % 3 != 0, F.col("text")).otherwise("changed")})
    expected = {}
    rows = docs.collect()
    for r in rows:
        values = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, r.text))
        expected.setdefault("-" if r.lang is None else ":" + r.lang, []).append((r.doc_id, digest(*values), r.n_chars % 3 != 0))
    expected = {tree: sorted(found) for tree, found in expected.items()}
    root, paths = proofs({tree: [x[1] for x in found] for tree, found in expected.items()})
    found = {r.leaf: r for r in manifest(spark, leaves).collect()}
    assert len(found) == len(rows)
    for tree, leaves_of_tree in expected.items():
        for (doc_id, leaf, same), path in zip(leaves_of_tree, paths[tree]):
            row = found[leaf]
            assert (row.doc_id, row.root, row.verified) == (doc_id, root, same)
            assert row.proof_sha256 == digest(*(left + right for left, right in path))


def test_trees_of_several_blocks(spark):
    """One more row than a block of blocks holds in its first block, a lone row, and a full block."""
    sizes = {"a": merkle_manifest.LEAVES * 2 + 1, "b": 1, "c": merkle_manifest.LEAVES}
    rows = [(tree, i, bytearray(sha256(f"{tree}{i}".encode()).digest())) for tree, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, doc_id long, digest binary").withColumn("found", F.col("digest"))
    root, paths = proofs({tree: [digest(f"{tree}{i}") for i in range(n)] for tree, n in sizes.items()})
    found = manifest(spark, leaves).collect()
    assert len(found) == len(rows) and all(r.verified and r.root == root for r in found)
    for r in found:
        assert r.proof_sha256 == digest(*(left + right for left, right in paths[r.lang][r.doc_id]))


@pytest.mark.parametrize("levels", range(1, 6))
def test_every_node_has_its_own_place(levels):
    at = merkle_manifest.places(levels)
    assert [len(x) for x in at] == [8**i for i in range(levels)]
    assert sorted(x for level in at for x in level.tolist()) == list(range(sum(8**i for i in range(levels))))


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(x.translate(LOWER) for x in TERM.findall(text or ""))


def ranked(docs: list, text: str | None, k: int) -> list[tuple[int, int, int]]:
    """Every document's score by definition; the best with rank, id and score."""
    held = [(r.doc_id, c) for r in docs if (c := terms(r.text))]
    words, df = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    scores = []
    for doc_id, c in held:
        scale = 75 + 25 * c.total() * len(held) // words
        weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) for t in terms(text) if t in c}
        scores.append((-sum(n * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * scale)) for t, n in terms(text).items() if t in c), doc_id))
    return [(i, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]


def test_search_finds_the_best_documents(spark, docs):
    texts = [*ODD, *(prose(i, 1 + i * i) for i in range(8)), "lésta", "FIx fix nothing"]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, "a")], "item_id long, text string")
    found = {}
    for r in ranked_search.ranking(docs, items, 20).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    rows = docs.collect()
    for i, text in enumerate(texts):
        assert sorted(found.get(i, [])) == ranked(rows, text, 20)


def test_lists_are_skipped_without_loss(spark):
    """Many shards' worth of ranges: rare words decide, and common ones are hardly read."""
    rows = [(i, " ".join(["the"] * (1 + i % 3) + ["of"] * (i % 2) + [f"w{i % 97}", f"r{i}"] + ["x"] * (300 if i == 5 else 0))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    items = spark.createDataFrame([(1, "the of w3 r100"), (2, "x the"), (3, "of of of the")], "item_id long, text string")
    found = {}
    for r in ranked_search.ranking(docs, items, 5).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    for r in items.collect():
        assert sorted(found[r.item_id]) == ranked(docs.collect(), r.text, 5)


def test_token_counts_equal_whole_encoding(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in token_counts.with_token_counts(docs, path, 100).collect():
        n = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit, r["rank"]) == (len((r.text or "").encode()), n, n > 100, "x")


def test_batches_have_equal_bytes():
    sizes = [3, 3, 9, 1, 1, 1, 1, 30, 2]
    parts = [sizes[p] for p in token_counts.balanced(sizes, 10)]
    assert sum(parts, []) == sizes and all(sum(p[:-1]) < 10 for p in parts)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert manifest(spark, merkle_manifest.document_leaves(none)).count() == 0
    assert ranked_search.ranking(none, items).count() == 0
    assert ranked_search.ranking(docs, items.where("false")).count() == 0
    assert token_counts.with_token_counts(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
