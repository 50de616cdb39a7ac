"""Whole Arrow columns of text as arrays: slices of bounded size, and words as codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

#: A-Z to a-z, byte by byte; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """``data`` cut at ``starts`` (the first is 0): a code for each stretch, and what each code stands for."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    cut = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = cut.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


@dataclass
class Words:
    codes: np.ndarray  # a code for each word, text after text
    terms: pa.Array  # the word for each code
    starts: np.ndarray  # for each text the number of words before it; then the number of all


def words(texts: pa.Array, inside: np.ndarray) -> Words:
    """Lower-cased words, where ``inside`` says for each of the 256 bytes whether it belongs to a word."""
    data, text_starts = joined(texts)
    kept = inside[data]
    first = kept.copy()
    first[1:] &= ~kept[:-1]
    nonempty = text_starts[:-1][np.diff(text_starts) > 0]
    first[nonempty] = kept[nonempty]
    begins = np.flatnonzero(first)
    if not len(begins):
        return Words(np.zeros(0, np.int32), pa.array([], pa.binary()), np.zeros(len(text_starts), np.int64))
    place = np.cumsum(kept, dtype=np.int32)[begins] - 1
    codes, terms = stretches(LOWER[data[kept]], place)
    return Words(codes, terms, np.searchsorted(begins, text_starts))
