"""Documents rearranged for fill-in-the-middle training.

A document is cut at two random code points into prefix, middle and suffix,
and the middle goes last: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, or the
suffix-first form ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.  The cuts are
drawn over code points while texts are UTF-8 bytes.  A ``BoundarySet`` over the
bytes of many documents says where each code point begins and finds both
byte offsets without decoding a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import text_bytes, text_slices
from marketlake.sources.tables import read_table

SPAN = 1 << 16
MARKS = (b"<P>", b"<S>", b"<M>")
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class _Sorted:
    """Members listed one by one."""

    def __init__(self, mask: np.ndarray):
        self.members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, places)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


class _Runs:
    """Runs of members, as the start of each and the members before it."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
        self.starts, sizes = edges[::2], edges[1::2] - edges[::2]
        self.before = np.concatenate([[0], np.cumsum(sizes)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.maximum(np.searchsorted(self.starts, places, side="right") - 1, 0)
        return np.clip(self.before[run] + places - self.starts[run], 0, self.before[run + 1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.starts[run] + ranks - self.before[run]


class _Bitmap:
    """One bit for each place, with the members before every byte."""

    def __init__(self, mask: np.ndarray):
        self.bits = np.packbits(mask)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def _upto(self, byte: np.ndarray) -> np.ndarray:
        return np.cumsum(np.unpackbits(self.bits[byte][:, None], axis=1), axis=1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        byte, bit = np.minimum(places // 8, len(self.bits) - 1), places % 8
        inside = np.where(bit > 0, self._upto(byte)[np.arange(len(places)), bit - 1], 0)
        return self.before[places // 8] + inside

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, ranks, side="right") - 1
        return byte * 8 + (self._upto(byte) > (ranks - self.before[byte])[:, None]).argmax(axis=1)


def _container(mask: np.ndarray) -> _Sorted | _Runs | _Bitmap:
    """The smallest of the three forms."""
    members = int(np.count_nonzero(mask))
    runs = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[0])
    sizes = {_Runs: 4 * runs, _Sorted: 2 * members, _Bitmap: SPAN // 8}
    return min((kind for kind in sizes if members or kind is _Sorted), key=sizes.__getitem__)(mask)


class BoundarySet:
    """The places of an array where ``mask`` holds, in containers of 65,536 places.

    Each container keeps its members in the smallest form, and the members
    before every container are counted, so a lookup searches the counts and
    then one container.
    """

    def __init__(self, mask: np.ndarray):
        self.containers = [_container(mask[at:at + SPAN]) for at in range(0, len(mask), SPAN)]
        sizes = [np.count_nonzero(mask[at:at + SPAN]) for at in range(0, len(mask), SPAN)]
        self.before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
        self.length = len(mask)

    def _each(self, found: np.ndarray, values: np.ndarray, method: str) -> np.ndarray:
        out = np.empty(len(values), np.int64)
        for number in np.unique(found):
            own = found == number
            out[own] = getattr(self.containers[number], method)(values[own])
        return out

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Members before each place."""
        found, out = places // SPAN, np.full(len(places), self.before[-1])
        inside = places < self.length
        out[inside] = self.before[found[inside]] + self._each(found[inside], places[inside] % SPAN, "rank")
        return out

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Place of the member with each rank, from 0; the length of the array after the last one."""
        out = np.full(len(ranks), self.length, np.int64)
        inside = ranks < self.before[-1]
        found = np.searchsorted(self.before, ranks[inside], side="right") - 1
        out[inside] = found * SPAN + self._each(found, ranks[inside] - self.before[found], "select")
        return out


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def _arrange(batch: pa.RecordBatch, seed: int, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("text"))
    boundaries = BoundarySet((data & 0xC0) != 0x80)
    first = boundaries.rank(offsets)
    sizes = np.diff(first)
    doc_ids = batch.column("doc_id").to_pylist()
    draws = np.array([_draws(i, seed) for i in doc_ids], np.int64).reshape(-1, 4)
    ends = np.sort(draws[:, :2] % (sizes + 1)[:, None], axis=1)
    cuts = boundaries.select((first[:-1, None] + ends).ravel()).reshape(-1, 2)
    whole, forms, outputs = data.tobytes(), [], []
    for row, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        low, high = cuts[row].tolist()
        text = whole[start:stop]
        if not text or draws[row, 2] % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
            forms.append("plain")
            outputs.append(text)
            continue
        prefix, middle, suffix = MARKS[0] + whole[start:low], MARKS[2] + whole[low:high], MARKS[1] + whole[high:stop]
        forms.append("spm" if draws[row, 3] % 100 < suffix_first_percent else "psm")
        outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
    plain = np.array([form == "plain" for form in forms], bool)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(forms, pa.string()),
         pa.array(ends[:, 0], pa.int64(), mask=plain), pa.array(ends[:, 1] - ends[:, 0], pa.int64(), mask=plain),
         pa.array(outputs, pa.binary()).cast(pa.string())],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every whole text of ``doc_id, text``.

    Cuts and form follow from ``seed`` and ``doc_id`` alone, so a rerun gives
    the same output and repeated ids are cut alike for equal texts.  Texts that
    are null, empty or already hold a mark stay plain, as do ``plain_percent``
    of the rest; of the others ``suffix_first_percent`` put the suffix first.
    A null id counts as an empty one; other columns are ignored.  Returns
    ``doc_id``, ``n`` (code points), ``form`` (plain, psm or spm), the lengths
    of prefix and middle (null if plain) and ``output``.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield _arrange(part, seed, plain_percent, suffix_first_percent)

    return documents.select("doc_id", "text").mapInArrow(arrange, OUTPUT)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one.  Texts that held a mark were
    left plain, so the three marks of the others are the only ones."""
    parts = F.split(F.col(output), "<[PSM]>")
    prefix, suffix = (F.when(F.col(form) == "psm", parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every rearranged document and of the text restored from it."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))
