"""Texts as byte arrays: blocks of documents, word bounds and word hashes.

The operators read documents in Arrow batches.  A batch is cut into blocks of
a quarter of a megabyte of text, and each block is handled with array
operations over its UTF-8 bytes.  These take some fifty to a hundred bytes for
each byte of text, and a worker keeps that memory, so blocks are small.  Only
a single text longer than the limit makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): row ``i`` holds ``bytes[offsets[i]:offsets[i + 1]]``.

    A null text reads as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
            first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache
def letter_values() -> np.ndarray:
    """A random 64-bit value for each byte; A to Z have those of a to z."""
    values = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64, kept for later calls."""
    if base not in _POWERS or len(_POWERS[base]) < length:
        steps = np.full(max(length, BLOCK_BYTES * 5 // 4), base & _MASK, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:length]


BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)


def rolling(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal content gives equal hashes wherever it lies."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64) * _STEP)


def byte_class(inside: str | None = None, outside: bytes = b"") -> np.ndarray:
    """Which bytes belong to words: letters, digits and non-ASCII for ``"alnum"``, else all but ``outside``."""
    kinds = np.ones(256, bool)
    if inside == "alnum":
        kinds[:128] = [chr(b).isalnum() for b in range(128)]
    kinds[list(outside)] = False
    return kinds


#: Words of letters and digits; bytes above 127 count as letters.
ALNUM = byte_class("alnum")
#: Words of anything but ASCII white space.
NOT_SPACE = byte_class(outside=b" \t\n\v\f\r")


def word_bounds(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and ``first``: row ``i`` has words ``first[i]:first[i + 1]``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kinds[data]
    edges = np.flatnonzero(inside[1:-1] != inside[:-2]) + 1 if len(data) > 1 else np.zeros(0, np.int64)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a word ends here and the next text's first word starts
    if len(data) and inside[0]:
        edges = np.concatenate([[0], edges])
    if len(data) and inside[len(data) - 1]:
        edges = np.concatenate([edges, [len(data)]])
    bounds = np.sort(np.concatenate([edges, cuts, cuts])).astype(np.int64)
    starts, ends = bounds[::2], bounds[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, A to Z as a to z, and ``first`` as in ``word_bounds``."""
    starts, ends, first = word_bounds(data, offsets, kinds)
    return span_hashes(rolling(letter_values()[data]), starts, ends), first
