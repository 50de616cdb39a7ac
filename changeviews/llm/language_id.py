"""Language identification by cross-parsing entropy.

For every language a suffix automaton holds a sample of labelled text. A text is parsed
with each automaton from left to right into the longest phrases that occur in the sample.
Text of the same language repeats longer phrases, so the language that needs the fewest
phrases for each letter wins. The parse starts anew every ``STRIDE`` letters, which lets
numpy walk all stretches of many texts at once.

Learning is bounded: every language gets ``SAMPLE_CHARS`` characters, in different pieces from anywhere in its
texts. A smaller sample has shorter phrases, about as the logarithm of its size, so where a language has less
text its count is scaled by that. Prediction reads every text whole.

Defined results: ``und`` with score 0 for a null text or one without letters; ties go to the
language first in the alphabet; without labelled text every document is ``und``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeviews.llm import texts as tx

UNKNOWN = "und"
SAMPLE_CHARS = 40_000
PIECE_CHARS = 1000
STRIDE = 256

BLANK, OTHER, END = 0, 1, 2  # classes before those of the letters


def suffix_automaton(text: np.ndarray, classes: int) -> np.ndarray:
    """Steps by state and class: twice the next state, plus 1 where a new phrase starts.

    State 0 stands before the text. A letter that doesn't continue the phrase starts the
    next one, so its step is the one from state 0.
    """
    steps, link, longest, last = [{}], [-1], [0], 0
    for c in text.tolist():
        new, state = len(steps), last
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while state >= 0 and c not in steps[state]:
            steps[state][c] = new
            state = link[state]
        if state >= 0:
            target = steps[state][c]
            if longest[target] != longest[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                longest.append(longest[state] + 1)
                while state >= 0 and steps[state].get(c) == target:
                    steps[state][c] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    table = np.zeros((len(steps), classes), np.int32)
    for c, target in steps[0].items():
        table[:, c] = 2 * target
    table |= 1
    for state, own in enumerate(steps):
        for c, target in own.items():
            table[state, c] = 2 * target
    table[:, END] = 0
    return table


@dataclass
class Model:
    languages: list[str]
    classes: np.ndarray  # by code point
    automata: list[np.ndarray]
    weights: np.ndarray  # of a phrase, by the size of the language's sample


def fit(samples: dict[str, str]) -> Model:
    """``samples``: text by language."""
    letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
    number = {c: i for i, c in enumerate(letters, END + 1)}
    # Every letter of Unicode has the class of its lower-case form.
    classes = np.array([number.get(chr(c).lower(), OTHER) if chr(c).isalpha() else BLANK for c in range(0x110000)], np.uint16)
    languages = sorted(samples)
    automata = [suffix_automaton(squeezed(code_points(samples[x].encode()), classes), len(letters) + END + 1) for x in languages]
    return Model(languages, classes, automata, np.log([len(samples[x]) + 1 for x in languages]))


def code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le", "replace"), "<u4")


def squeezed(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Classes, with one blank for each run of characters that aren't letters."""
    found = classes[points]
    return found[np.append(True, (found[1:] != BLANK) | (found[:-1] != BLANK))[: len(found)]]


def phrases(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text and language the number of phrases; for each text the number of letters."""
    data, starts = tx.joined(texts)
    first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[starts]
    found = model.classes[code_points(data.tobytes())]
    kept = np.ones(len(found), bool)
    kept[1:] = (found[1:] != BLANK) | (found[:-1] != BLANK)
    before = np.append(0, np.cumsum(kept))
    letters = np.append(0, np.cumsum(found != BLANK))
    first = np.minimum(first, len(found))
    n_letters, begin, found = np.diff(letters[first]), before[first], found[kept]
    sizes = np.diff(begin)
    rows = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), rows)
    start = begin[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)) * STRIDE
    place = start + np.arange(STRIDE)[:, None]
    letter = np.where(place < begin[1:][text], found[np.minimum(place, len(found) - 1)] if len(found) else 0, END).astype(np.int32)
    counts = np.zeros((len(sizes), len(model.languages)), np.int64)
    for k, automaton in enumerate(model.automata):
        flat, width = automaton.ravel(), automaton.shape[1]
        state, n = np.zeros(len(text), np.int32), np.ones(len(text), np.int32)
        for step in letter:
            state = flat[state * width + step]
            n += state & 1
            state >>= 1
        counts[:, k] = np.bincount(text, n, len(sizes))
    return counts, n_letters


def identify(model: Model, spark: SparkSession) -> Callable[[str], Column]:
    """A column function: text to a struct of ``lang`` and ``score``.

    The score is the runner-up's share of the phrases of the best two, scaled to 0 to 1.
    """
    sent = spark.sparkContext.broadcast(model)
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def guess(texts: pa.Array) -> pa.Array:
        model, out = sent.value, []
        for part in tx.slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 2 << 20):
            if not model.languages:
                out += [(UNKNOWN, 0.0)] * part.num_rows
                continue
            counts, letters = phrases(model, part.column(0))
            counts = counts * model.weights
            best = counts.argmin(axis=1)
            ranked = np.sort(counts, axis=1)
            score = 1 - ranked[:, 0] / ranked[:, 1] if counts.shape[1] > 1 else np.ones(len(counts))
            out += [(model.languages[b], s) if n else (UNKNOWN, 0.0) for b, s, n in zip(best.tolist(), score.tolist(), letters.tolist())]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64())],
                                          fields=list(result))

    return F.arrow_udf(guess, "struct<lang:string,score:double>")


def train(labelled: DataFrame, chars: int = SAMPLE_CHARS) -> Model:
    """Fit on ``chars`` characters of ``text`` for each ``lang``, in different pieces picked by a hash."""
    pieces = (labelled.where(F.col("lang").isNotNull())
              .select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))).alias("text"))
              .where(F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text")))
    order = Window.partitionBy("lang").orderBy("key")
    # A piece has a character or more, so no more than ``chars`` pieces are needed.
    keys = pieces.select("lang", "key", F.length("text").alias("n")).distinct().withColumn("i", F.row_number().over(order)).where(F.col("i") <= chars)
    needed = keys.withColumn("before", F.sum("n").over(order) - F.col("n")).where(F.col("before") < chars)
    last = needed.groupBy("lang").agg(F.max("key").alias("last"))
    sample = pieces.join(F.broadcast(last), "lang").where("key <= last").dropDuplicates(["lang", "key"])
    samples: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r.lang, r.key)):
        samples.setdefault(row.lang, []).append(row.text)
    return fit({lang: " ".join(texts)[:chars] for lang, texts in samples.items()})


def held_out() -> Column:
    """One in four documents, kept from learning so that accuracy can be measured on them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each of ``documents``, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    guess = identify(train(docs.where(~held_out())), spark)
    return docs.select("doc_id", held_out().alias("held_out"), guess("text").alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
