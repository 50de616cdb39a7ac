"""Token ids of many texts at once, equal to encoding each text as a whole.

Text repeats its words, and a tokenizer never joins letters across a lone space. So the
texts are cut at places where the splitting rule of the tokenizer always starts anew,
each distinct stretch is encoded once, and the ids are put together with numpy. This
holds for byte-level and word-end BPE whose splitting rule keeps a single space with
the word after it or drops it, and whose special tokens hold no space and of the marks only '<', '|' and '>'.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa

from changeviews.llm import texts as tx

#: First bytes of the characters outside ASCII that count as white space (and of others).
_MAYBE_BLANK = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Marks that end a word; not the apostrophe, which some rules join with letters, nor those of special tokens.
_STOP = np.isin(np.arange(256), list(b'.,!?;:"#$%&()*+-/=@[]^_`{}~'))


def cuts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where stretches start: each text, and single blanks and marks after a letter, which always begin a new split."""
    at = np.zeros(len(data) + 1, bool)
    at[text_starts] = True
    for blank in (32, 10):
        i = np.flatnonzero(data == blank)
        i = i[(i >= 3) & (i < len(data) - 1)]
        before, after = data[i - 1], data[i + 1]
        safe = (before > 32) & (after > 32) & ~_MAYBE_BLANK[after]
        safe &= (before < 128) | ~((data[i - 2] == 0xC2) | _MAYBE_BLANK[data[i - 3]])
        at[i[safe]] = True
        if blank == 10:
            at[i[safe] + 1] = True
    i = np.flatnonzero(_STOP[data])
    i = i[i >= 2]
    before = data[i - 1]
    accented = (data[i - 2] == 0xC3) & (before != 0x97) & (before != 0xB7) & (before >= 128)
    at[i[_LETTER[before] | accented]] = True
    at[len(data)] = False
    return np.flatnonzero(at)


class Encoder:
    """Encodes Arrow columns; remembers up to ``keep`` stretches between calls."""

    def __init__(self, path: str, keep: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.keep, self.known = Tokenizer.from_file(path), keep, {}

    def encode_each(self, parts: list[bytes]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in parts], add_special_tokens=False)
        return [array("I", c.ids).tobytes() for c in coded]

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text's followed by ``end``; and where each text's ids start, then their number."""
        data, text_starts = tx.joined(texts)
        if not len(data):
            return np.full(len(texts), end, np.uint32), np.arange(len(texts) + 1)
        begins = cuts(data, text_starts)
        codes, distinct = tx.stretches(data, begins)
        known, names = self.known, distinct.to_pylist()
        new = [x for x in names if x not in known]
        for i in range(0, len(new), 20_000):
            known.update(zip(new[i : i + 20_000], self.encode_each(new[i : i + 20_000])))
        each = [known[x] for x in names]
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.uint32)
        if len(known) > self.keep:
            known.clear()
        # Ids before each stretch, with one place after each text for the end id.
        own = sizes[codes]
        before = np.concatenate([[0], np.cumsum(own)])
        first = before[np.searchsorted(begins, text_starts)]
        gather = np.arange(before[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - before[:-1], own)
        starts = first + np.arange(len(first))
        ids = np.full(starts[-1], end, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[starts[1:] - 1] = False
        ids[inner] = flat[gather]
        return ids, starts
