"""The corpus pipeline from end to end, on documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("ba", "de", "fi", "gol", "hun", "ka", "mo") for b in ("no", "ri", "sta", "tum", "vel", "x")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    passage = prose(100, 40)
    texts = {1: prose(1, 200), 2: "12 -- 34", 3: None, 4: prose(4, 300) + "\n" + prose(5, 30), 5: prose(6, 200) + "\n" + prose(5, 30),
             6: prose(7, 60) + " " + passage + " " + prose(8, 60), 7: prose(9, 5000), 8: prose(1, 200).replace(" ", "  ", 1)}
    docs = [(i, t, "en" if i % 2 else None, "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # No letters (2, 3), a copy (8) and a benchmark passage (6) are gone; the others are whole.
    assert {r.doc_id for r in pieces} == {1, 4, 5, 7}
    for i in (1, 4, 5, 7):
        own = sorted((r.start, r.length) for r in pieces if r.doc_id == i)
        assert [start for start, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) == next(r.doc_tokens for r in pieces if r.doc_id == i)


def test_sequences_hold_one_language_told_from_the_text(spark, tmp_path):
    """Two made-up languages; document 7 has no label and document 8 a wrong one."""
    def other(seed: int, n: int) -> str:
        pick = random.Random(seed)
        return " ".join(pick.choice(("quick", "owl", "jumped", "lazy", "fjord", "wyvern")) + pick.choice(("s", "ly", "ing", "ward")) for _ in range(n))

    # Long texts in the first language leave document 8 out of what is learned for it.
    docs = [(i, prose(i, 5000) if i < 4 else other(i, 90), {7: None, 8: "aa"}.get(i, "aa" if i < 4 else "bb")) for i in range(1, 9)]
    spark.createDataFrame([(*d, "web", len(d[1])) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.lang for r in pieces} == {i: "aa" if i < 4 else "bb" for i in range(1, 9)}
    languages: dict[int, set] = {}
    for r in pieces:
        languages.setdefault(r.sequence_id, set()).add(r.lang)
    assert all(len(x) == 1 for x in languages.values())


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
