"""The text operators against brute force, round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changeviews import storage
from changeviews.llm import (
    jaccard_join, language_id, line_dedup, packing, phrase_index, secret_scan, token_files, url_filter, vector_dedup, warc,
)

WORDS = [a + b for a in ("ba", "de", "fi", "gol", "hun", "ka", "lé") for b in ("no", "ri", "sta", "tum", "vel", "x")]
ODD = [None, "", " ", "\n\n", "a", "Ünï  cödé x", "it's 12 34.\n\n<|endoftext|> end", "中文 字 中文"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def changed(text: str, at: list[int]) -> str:
    words = text.split(" ")
    for i in at:
        words[i] = "other" + str(i)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = prose(1, 400)
    copies = [changed(long, [i * 7 % 400]) for i in range(12)]
    return [*ODD, long, long, *copies, changed(long, list(range(0, 400, 9))), prose(2, 5000), *(prose(i, 60) for i in range(3, 20))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use themselves."""
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n int")


def tokenizer(name: str):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, lambda t: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids


def test_token_files_give_back_all_ids(spark, docs, texts):
    path, encode = tokenizer("byte_bpe_50k.json")
    folder = storage.run_folder(spark, "tokens")
    token_files.write(docs, path, folder)
    rows = token_files.read(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    start = 0
    for row, text in zip(rows, texts):
        expected = [*encode(text), token_files.END_ID]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)


def test_codes_of_every_width():
    ids = np.random.default_rng(0).permutation(np.repeat(np.arange(70_000), 1)).astype(np.uint32)
    assert (token_files.decode(*token_files.encode(ids), len(ids)) == ids).all()


def test_packed_pieces_hold_every_id_once(docs, texts):
    path, encode = tokenizer("word_bpe_49k.json")
    rows = packing.packed(docs, path).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        assert [x for r in rows if r.doc_id == i for x in np.frombuffer(r.ids, "<u4").tolist()] == [*encode(text), packing.END_ID]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.WINDOW


def test_best_fit_takes_the_tightest_sequence():
    pick = random.Random(5)
    lengths = [pick.randint(1, 64) for _ in range(500)]
    sequences, _ = packing.best_fit_decreasing(lengths, 64)
    rooms: list[int] = []
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        fitting = [r for r in rooms if r >= lengths[i]]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - lengths[i])
    held = np.bincount(sequences, lengths)
    assert sorted(64 - held) == sorted(rooms)


def test_phrases_are_found_wherever_they_stand(spark):
    item = prose(50, 20).replace("é", "e")
    gap = " ".join([*item.split(" ")[:6], "xyz", *item.split(" ")[6:13]])
    docs = spark.createDataFrame(
        [(1, f"{prose(51, 30)} {item.upper()}! {prose(52, 30)}"), (2, prose(53, 100)), (3, None), (4, ""), (5, f"{gap}"),
         (6, f"{prose(54, 2000)}, short one"), (7, item), (7, item)], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (2, item), (3, "short one"), (4, None), (5, ""), (None, item)], "item_id long, text string")
    found = {r.doc_id: r for r in phrase_index.contamination(docs, items).collect()}
    assert (found[1].n_hit, found[1].items, found[1].contaminated, found[1].n_words) == (20, ["10", "2"], True, 80)
    assert [(found[i].n_words, found[i].n_hit, found[i].contaminated) for i in (2, 3, 4)] == [(100, 0, False), (0, 0, False), (0, 0, False)]
    assert found[5].n_hit == 0 and found[5].near_items == ["10", "2"]
    assert found[6].items == ["3"] and found[6].n_hit == 2 and not found[6].contaminated


def test_index_is_stored_in_small_groups(spark, tmp_path):
    docs = spark.range(0, 12, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('word', id, ' is here '), 300000)").alias("text"))
    assert phrase_index.stored(phrase_index.build(docs), f"{tmp_path}/index").count() == 12
    parts = [pq.ParquetFile(x).metadata for x in tmp_path.glob("index/*.parquet")]
    groups = [m.row_group(i).num_rows for m in parts for i in range(m.num_row_groups)]
    assert sum(groups) == 12 and max(groups) <= phrase_index.GROUP_ROWS


def test_endlessly_repeated_word_is_searched_in_bounded_memory(spark):
    docs = spark.createDataFrame([(1, "so " * 300_000), (2, "so " * 12), (3, "well " + "so " * 13)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "so " * 3000)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.spans) for r in phrase_index.contamination(docs, items).collect()}
    assert found == {1: (300_000, 300_000, ["1"], [(0, 300_000)]), 2: (12, 0, [], []), 3: (14, 13, ["1"], [(1, 14)])}


def test_similar_lines_stay_once(spark):
    line, other = prose(60, 30), prose(61, 30)
    docs = spark.createDataFrame(
        [(1, f"{line}\nshort\n{other}", 1), (2, f"short\n{changed(line, [3])}\n{prose(62, 20)}", 2), (3, None, 3), (4, "", 4), (5, line, 5),
         (None, other, 6)], "doc_id long, text string, h int")
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert [found[i].lines_dropped for i in (2, 3, 4, 5)] == [1, 0, 0, 1]
    assert found[2].text == f"short\n{prose(62, 20)}" and found[5].text == "" and found[3].text is None and found[None].text == other
    assert found[1].text.startswith(line) and found[1].h == 1


def test_similar_lines_of_a_common_template_are_all_found(spark):
    template, rng = prose(63, 40), np.random.default_rng(5)
    orders = [changed(template, rng.choice(40, 5, replace=False).tolist()) for _ in range(60)]
    lines = sorted({*orders, *(changed(x, [int(rng.integers(40))]) for x in orders)})
    sets = [set(re.findall(line_dedup.SHINGLE, x)) for x in lines]
    root = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = line_dedup.without_repeated_lines(docs).where("lines_dropped = 0").select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(root) and 5 < len(set(root)) < len(lines)


def test_shingles_of_lines_are_those_of_the_pattern():
    lines = ["a bc  de\tfghijklmnop", "x\ry\u0085z \u2028\u2029é", "", "版权所有 \U0001f600\U0001f600", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "é\x00b", "a bc  de"]
    pattern = re.compile(r"(?=([^ \t-\r][^\n\r\x85\u2028\u2029]{0,9}))")
    expected = [set(pattern.findall(x)) for x in lines]
    sets, starts = line_dedup.shingle_sets(pa.array(lines))
    found = [set(sets[a:b].tolist()) for a, b in zip(starts, starts[1:])]
    assert np.diff(starts).tolist() == [len(x) for x in expected]
    assert [[len(x & y) for x in found] for y in found] == [[len(x & y) for x in expected] for y in expected]


def test_long_lines_of_a_template_are_compared_without_a_row_for_each_pair(spark, tmp_path):
    template, rng = prose(64, 300), np.random.default_rng(6)
    lines = [changed(template, rng.choice(300, 60, replace=False).tolist()) for _ in range(150)]
    rows = line_dedup.lines_of(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    line_dedup.similar_lines(rows, str(tmp_path))
    written = {x.name: spark.read.parquet(str(x)).count() for x in tmp_path.iterdir()}
    assert written["open"] > 0 and max(written.values()) <= line_dedup.BANDS * len(lines)


def test_lines_that_differ_within_long_numbers_stay(spark):
    lines = ["Invoice 100000000017 was paid in full", "Invoice 100000000018 was paid in full"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.without_repeated_lines(docs).collect()) == lines


def test_short_lines_go_only_if_they_hold_several_words(spark):
    short = ["All rights reserved.", "版权所有。", "今日は雨です。", "Menu", "---", "}", "中文"]
    docs = spark.createDataFrame([(1, "\n".join(short)), (2, "\n".join([*short, "All rights preserved."]))], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: short, 2: [*short[3:], "All rights preserved."]}


def test_languages_of_held_out_documents(spark, data_root):
    found = language_id.document_languages(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_languages_learn_equal_amounts_from_different_pieces(spark, monkeypatch):
    monkeypatch.setattr(language_id, "fit", lambda samples: samples)
    rows = [("aa", prose(70, 5000)), *[("bb", prose(71, 90))] * 60, *(("bb", prose(i, 90)) for i in range(100, 180)), ("cc", prose(72, 9)), ("cc", prose(72, 9))]
    found = language_id.train(spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "doc_id long, lang string, text string"))
    assert len(found["aa"]) == len(found["bb"]) == language_id.SAMPLE_CHARS and found["cc"] == prose(72, 9)
    assert found["bb"].count(prose(71, 90)) <= 1


def test_unlabelled_documents_are_kept_and_named(spark):
    texts = [prose(1, 200), "the quick brown fox jumps over a lazy dog " * 5, prose(3, 9), "12 !?", None]
    def languages(labels):
        docs = spark.createDataFrame(list(zip(range(5), texts, labels)), "doc_id long, text string, lang string")
        return {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}

    assert languages([None] * 5) == {0: None, 1: None, 2: None}
    assert languages(["aa", "bb", None, None, "aa"]) == {0: "aa", 1: "bb", 2: "aa"}


def test_languages_of_odd_texts(spark):
    model = language_id.fit({"aa": prose(1, 200), "bb": "the quick brown fox jumps over a lazy dog " * 5})
    docs = spark.createDataFrame([(None,), ("",), ("12 !?",), (prose(3, 9),), ("quick dog over the fox",)], "text string")
    found = [r[0] for r in docs.select(language_id.identify(model, spark)("text")).collect()]
    assert [x.lang for x in found] == ["und", "und", "und", "aa", "bb"] and all(0 <= x.score <= 1 for x in found)


def test_longest_matches_split_phrases():
    automaton = language_id.suffix_automaton(np.array([3, 4, 3, 5]), 6)
    state = phrases = 0
    for c in (3, 4, 3, 3, 5, 4, 4):  # 3 4 3 | 3 5 | 4 | 4
        step = automaton[state, c]
        state, phrases = step >> 1, phrases + (step & 1)
    assert phrases == 3


def test_secrets(spark):
    # Made-up credentials for the test.
    random_text = "qX7vLw92KdZpT0aGm4RyUe8s"
    texts = ["api_key = 'abcdef12'; TOKEN: abc", "é AKIA" + "A1" * 8 + " end", "0123456789abcdef" * 2 + " f00", None, "",
             f"see {random_text} here", "an_ordinary_identifier_name here", "password=token:abcdefgh"] + [prose(i, 50) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [x[0] for x in secret_scan.PATTERNS]
    found = {r.doc_id: r.spans for r in secret_scan.scan(docs).select("doc_id", secret_scan.listed(*kinds, "random").alias("spans")).collect()}
    assert [found[i] for i in range(8)] == ["assign:0:19", "access:2:22", "hex:0:32", "", "", "random:4:28", "", ""]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vectors_link_by_cosine(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(4, 32))
    near = [c + pick.normal(size=32) * 0.13 for c in centres for _ in range(30)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*near, *near[:10], *pick.normal(size=(40, 32))])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, near[0].tolist()[:5]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, near[0].tolist(), None)]
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(vectors(spark, rows)).collect()}
    unit = np.array([r[1] for r in rows[:170]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:170]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    got = np.array([found[i].n_links for i in range(170)])
    assert linked.sum() > 500 and got.sum() >= 0.95 * linked.sum() and (got <= linked.sum(axis=1)).all()
    assert all(found[i].n_links == 0 and found[i].kept for i in (*range(1000, 1006), 2000))


@pytest.mark.parametrize("words", [64, 1024])
@pytest.mark.parametrize("used", [64, 24])
def test_similar_vectors_share_filters(words, used):
    rng, n = np.random.default_rng(8), 1000
    one, other = rng.normal(size=(2, n, 64)) * (np.arange(64) < used)
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.981 * one + (1 - 0.981**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    caps = vector_dedup.Caps(64, words)
    first, second = (set(zip(*(x.tolist() for x in caps.decode(v)))) for v in (one, other))
    assert len({row for row, _ in first & second}) >= 0.97 * n


def test_jaccard_join_is_exact(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    first = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    first[i] = min(first[i], first[j])
    rows = jaccard_join.similar(docs, 3, 90).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), c) for s, c in zip(sets, first)]


def test_regions_lose_no_link():
    base = np.arange(200, dtype=np.uint64)
    pick = np.random.default_rng(1)
    sets = [np.unique(np.append(pick.choice(base, 200 - int(k), replace=False), 1000 * i + np.arange(k)).astype(np.uint64))
            for i, k in enumerate(pick.integers(0, 60, 600), 1)]
    starts = np.append(0, np.cumsum([len(s) for s in sets]))
    root = jaccard_join.linked_roots(np.concatenate(sets), starts, 90)
    marks = np.zeros((600, 700_000), bool)
    for i, s in enumerate(sets):
        marks[i, s.astype(int)] = True
    used = marks[:, marks.any(axis=0)].astype(np.float32)
    common, size = used @ used.T, used.sum(axis=1)
    linked = 100 * common >= 90 * (size[:, None] + size - common)
    assert (root[np.nonzero(linked)[0]] == root[np.nonzero(linked)[1]]).all() and len(set(root)) > 1


def test_near_copies_take_few_comparisons():
    place = np.append(np.random.default_rng(2).uniform(0, 1, 2000), np.arange(2, 12, 0.9))  # a dense group, then a chain beside it
    place[-3:] += 5
    compared = []

    def linked(part, left):
        compared.append(len(part) * len(left))
        return (np.abs(place[part][:, None] - place[left]) <= 1).any(axis=0)

    group, left = jaccard_join.reached(5, np.arange(len(place)), linked)
    assert sorted(group) == [i for i in range(len(place)) if place[i] <= 1] and sorted(left) == list(range(2000, len(place)))
    assert sum(compared) < 40 * len(place)
    group, left = jaccard_join.reached(2000, left, linked)
    assert sorted(left) == list(range(len(place) - 3, len(place)))


def test_urls(spark):
    urls = ["https://EXAMPLE.org/es/1", "http://a.example.org/en/12?x", "http://b.org/", "http://x.com/fr/a#b", "http://x.com/de/",
            None, "no address", "http://notorg/x", "http://x.net/fr/a", "http://b.org?q=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).orderBy("page_id").collect()]
    assert found[:5] == [("example.org", "/es/1", "example.org/es/", "block"), ("a.example.org", "/en/12", "example.org/en/1", "block"),
                         ("b.org", "/", "org/", "allow"), ("x.com", "/fr/a", "com/fr/", "allow"), ("x.com", "/de/", "com/de/", "block")]
    assert [f[:3] for f in found[5:]] == [("", "", None), ("", "", None), ("notorg", "/x", None), ("x.net", "/fr/a", None), ("b.org", "", None)]
    assert found[8][3] == "allow" and found[5][3] == "block"


@pytest.mark.parametrize("split", [97, 1 << 20])
def test_archives_come_back_whole(spark, split):
    same = prose(70, 300)
    html = [same, None, "", "x" * 999, "x" * 999, same, same, prose(71, 4000)]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = warc.read(warc.write(pages, storage.run_folder(spark, "warc")), split=split).orderBy("page_id").collect()
    assert [(r.payload_bytes, r.payload_digest) for r in rows] == [(len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for h in html]
    assert [r.refers_to for r in rows] == [6, None, None, None, None, 6, None, None]
    assert bytes(rows[7].payload).decode() == html[7] and zlib.crc32(bytes(rows[6].payload)) == zlib.crc32(same.encode())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = storage.run_folder(spark, "tokens")
    token_files.write(docs, tokenizer("byte_bpe_50k.json")[0], folder)
    guess = language_id.identify(language_id.train(docs), spark)
    for found in (token_files.read(spark, folder), packing.packed(docs, tokenizer("word_bpe_49k.json")[0]), phrase_index.contamination(docs, items),
                  line_dedup.without_repeated_lines(docs), docs.select(guess("text")), secret_scan.scan(docs), vector_dedup.near_duplicates(vectors(spark, [])),
                  jaccard_join.similar(docs, 3, 90), url_filter.judge(pages), warc.read(warc.write(pages, storage.run_folder(spark, "warc")))):
        assert found.count() == 0
