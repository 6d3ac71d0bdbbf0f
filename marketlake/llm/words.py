"""Vectorised word hashing over Arrow text columns.

A word is a run of ASCII letters, digits and non-ASCII characters; everything
else separates words.  Texts are lower-cased first, nulls count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20

IS_WORD = np.zeros(256, bool)
IS_WORD[128:] = True
for _low, _high in (("0", "9"), ("a", "z"), ("A", "Z")):
    IS_WORD[ord(_low):ord(_high) + 1] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a murmur finaliser)."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    out = []
    for base in (MULTIPLIER, inverse):
        table = np.full(count, base, np.uint64)
        table[0] = 1
        out.append(np.cumprod(table, dtype=np.uint64))
    return out[0], out[1]


def hash_words(column: pa.Array, ascii_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word, first word of each row plus the total).

    With ``ascii_case`` only A-Z are lower-cased.

    Works through the bytes in blocks cut between words, so memory stays near
    the size of the text however long one text is.
    """
    if ascii_case:
        data, offsets = text_bytes(column)
        data = data + np.uint8(32) * ((data >= ord("A")) & (data <= ord("Z")))
    else:
        data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")))
    up, down = _powers(BLOCK_BYTES + 1)
    found, places = [], []
    at, total = 0, len(data)
    while at < total:
        stop = min(total, at + BLOCK_BYTES)
        while stop < total and IS_WORD[data[stop]] and IS_WORD[data[stop - 1]]:
            stop += 1
        block = data[at:stop]
        if len(block) >= len(up):
            up, down = _powers(len(block) + 1)
        inside = IS_WORD[block]
        fresh = np.ones(len(block), bool)  # a word cannot go on from the byte before
        fresh[1:] = ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        fresh[rows] = True
        starts = np.flatnonzero(inside & fresh)
        closes = np.ones(len(block), bool)
        closes[:-1] = fresh[1:] | ~inside[1:]
        ends = np.flatnonzero(inside & closes) + 1
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[:len(block)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
        at = stop
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets).astype(np.int64)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20):
    """Cut a batch into runs of rows with about ``most_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = (np.cumsum(sizes) - sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)
