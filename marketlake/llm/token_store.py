"""Token ids of a corpus in compressed files that stay searchable.

Documents are encoded in ascending ``doc_id`` order and cut into shards, one
Parquet file each.  A shard's ids are held as wavelet matrices: one bit-plane
per bit of an id, every plane stably sorted by the planes before it.  With
ranks over the planes, single ids, counts and places of a token are read
without unpacking the rest.

A file's rows are segments of about a million ids, so neither writer nor
reader ever holds a whole shard::

    shard int, shard_start long, doc_ids array<long>, lengths array<long>,
    n_tokens long, planes array<binary>      (highest bit first)
"""

from __future__ import annotations

import itertools
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import new_output_dir
from marketlake.sources.tables import read_table

SEGMENT_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
CACHED_CHARACTERS = 12_000_000
STORE_SCHEMA = ("shard int, shard_start long, doc_ids array<long>, lengths array<long>, "
                "n_tokens long, planes array<binary>")


class WaveletMatrix:
    """A sequence of non-negative integers as bit-planes with rank support."""

    def __init__(self, planes: list[bytes], length: int):
        self.length = length
        self.planes = [np.unpackbits(np.frombuffer(p, np.uint8), count=length).view(bool) for p in planes]
        self.zeros = [int(length - p.sum()) for p in self.planes]
        self._ones: dict[int, np.ndarray] = {}

    @staticmethod
    def pack(values: np.ndarray, bits: int) -> list[bytes]:
        """The bit-planes of ``values``, highest bit first."""
        planes = []
        for bit in range(bits - 1, -1, -1):
            plane = (values >> bit & 1).astype(bool)
            planes.append(np.packbits(plane).tobytes())
            values = values[np.concatenate([np.flatnonzero(~plane), np.flatnonzero(plane)])]
        return planes

    def _rank(self, level: int, place: int) -> int:
        """Ones in a plane before ``place``: whole blocks from a directory, then the rest."""
        if level not in self._ones:
            padded = np.pad(self.planes[level], (0, -self.length % 512)).reshape(-1, 512)
            self._ones[level] = np.concatenate([[0], np.cumsum(padded.sum(1))])
        block = place // 512
        return int(self._ones[level][block] + self.planes[level][block * 512:place].sum())

    def access(self, place: int) -> int:
        """The value at ``place``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = bool(plane[place]), self._rank(level, place)
            value = value << 1 | bit
            place = self.zeros[level] + ones if bit else place - ones
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            low, high = self._rank(level, start), self._rank(level, stop)
            if value >> len(self.planes) - 1 - level & 1:
                start, stop = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``value`` occurs in a range."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, start, self.length if stop is None else stop)
        return high - low

    def places(self, value: int) -> np.ndarray:
        """Every place of ``value``, ascending (select, from the last plane up)."""
        if value >> len(self.planes):
            return np.empty(0, np.int64)
        found = np.arange(*self._range(value, 0, self.length))
        for level in range(len(self.planes) - 1, -1, -1):
            bit = bool(value >> len(self.planes) - 1 - level & 1)
            found = np.flatnonzero(self.planes[level] == bit)[found - self.zeros[level] * bit]
        return found

    def values(self) -> np.ndarray:
        """The whole sequence, merged back from the last plane to the first."""
        wide = np.uint16 if len(self.planes) <= 16 else np.uint32
        below = np.zeros(self.length, wide)
        for level in range(len(self.planes) - 1, -1, -1):
            plane, out = self.planes[level], np.empty(self.length, wide)
            out[np.flatnonzero(~plane)] = below[:self.zeros[level]]
            out[np.flatnonzero(plane)] = below[self.zeros[level]:] | wide(1 << len(self.planes) - 1 - level)
            below = out
        return below


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space
    or letters with signs, and whose model gets lower-case ASCII letters unchanged.

    Ids are kept for each blank-separated chunk, so a repeated chunk is looked
    up.  New words are encoded without the stop or comma behind them: those of
    ASCII letters go straight to the model, others are encoded together and
    parted at the tokens that end a word.  All other chunks are encoded together
    too, with a mark between them that shows where the ids of each one end.
    """

    MARK = "|"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bits = max(vocabulary.values()).bit_length()
        self.closes = np.zeros(1 << self.bits, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.mark = self._whole(self.MARK)[0]
        self.clear()

    def clear(self) -> None:
        """Forget all chunks but the empty one."""
        self.known, self.held = {"": 0}, 0
        self.ids, self.ends = np.empty(1 << 16, np.uint32), np.zeros(1 << 14, np.int64)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _keep(self, chunks: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Store new chunks whose ids lie end to end."""
        count, used = len(self.known), int(self.ends[len(self.known) - 1])
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.empty(used + 2 * len(ids), np.uint32)])
        if count + len(chunks) > len(self.ends):
            self.ends = np.concatenate([self.ends[:count], np.empty(count + 2 * len(chunks), np.int64)])
        self.ids[used:used + len(ids)] = ids
        self.ends[count:count + len(chunks)] = ends + used
        self.known.update(zip(chunks, range(count, count + len(chunks))))

    def _joined(self, chunks: Iterable[str], known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """(the ids of known chunks end to end, where each chunk ends)."""
        which = np.fromiter(map(known.__getitem__, chunks), np.int64)
        starts = np.where(which > 0, self.ends[which - 1], 0)
        sizes = self.ends[which] - starts
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    def _learn_words(self, words: set[str]) -> None:
        plain = [w for w in words if w.isascii()]
        found = [[token.id for token in self.model.tokenize(word)] for word in plain]
        ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
        self._keep(plain, ids, np.cumsum([len(f) for f in found], dtype=np.int64))
        others = [w for w in words if not w.isascii()]
        for start in range(0, len(others), 5000):
            part = others[start:start + 5000]
            ids = self._whole(" ".join(part))
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(part):
                self._keep(part, ids, ends)
            else:
                self._learn_others(part)

    def _learn_others(self, chunks: Iterable[str]) -> None:
        together, alone = [], []
        for chunk in chunks:
            (alone if self.MARK in chunk else together).append(chunk)
        for start in range(0, len(together), 5000):
            part = together[start:start + 5000]
            ids = self._whole(f" {self.MARK} ".join([*part, ""]))
            marks = ids == self.mark
            self._keep(part, ids[~marks], np.flatnonzero(marks) - np.arange(len(part)))
        for chunk in alone:
            ids = self._whole(chunk)
            self._keep([chunk], ids, np.array([len(ids)]))

    def learn(self, chunks: dict[str, None]) -> dict[str, int]:
        """Number every chunk; new ones are encoded first."""
        # Few lookups go to the large table of all known chunks, and most to the small one returned.
        numbers = dict(zip(chunks, map(self.known.get, chunks)))
        new = [chunk for chunk, number in numbers.items() if number is None]
        self.held += sum(map(len, new))
        if len(self.known) + len(new) > CACHED_WORDS or self.held > CACHED_CHARACTERS:
            self.clear()
            new = [chunk for chunk in chunks if chunk]
            self.held = sum(map(len, new))
        words, others, parted = set(), set(), {}
        for chunk in new:
            stem = chunk.rstrip(".,")
            # The model lower-cases letter by letter, which for a last sigma Python does not.
            if stem.isalpha() and (stem.isascii() or "Σ" not in stem and unicodedata.is_normalized("NFC", stem)
                                   and stem.lower().isalpha()):
                word = stem.lower()
                words.add(word)
                if chunk != word:
                    parted[chunk] = (word, chunk[len(stem):])
                    others.add(chunk[len(stem):])
            else:
                others.add(chunk)
        self._learn_words(words.difference(self.known))
        self._learn_others(others.difference(self.known))
        ids, ends = self._joined(itertools.chain.from_iterable(parted.values()), self.known)
        self._keep(list(parted), ids, ends[1::2])
        numbers.update(zip(new, map(self.known.__getitem__, new)))
        return numbers

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(the ids of all texts end to end, where each text ends)."""
        # The model lower-cases too; done first, fewer chunks differ.
        chunks = [(t.lower() if t.isascii() else t).replace("\n", " ").split(" ") for t in texts]
        numbers = self.learn(dict.fromkeys(itertools.chain.from_iterable(chunks)))
        ids, ends = self._joined(itertools.chain.from_iterable(chunks), numbers)
        return ids, ends[np.cumsum([len(c) for c in chunks], dtype=np.int64) - 1]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id, text`` and write the store to a new folder ``path``.

    ``end_id`` closes every document.  Null texts are empty, null ids come
    first, repeated ids are ordered by text; other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, total = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, sizes, tokens, held = [], [], [], 0
        kinds = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                           ("planes", pa.list_(pa.binary()))])

        def segment() -> pa.RecordBatch:
            joined = np.concatenate(tokens)
            if encoder.bits <= 16:
                joined = joined.astype(np.uint16)
            row = {"shard": shard, "shard_start": total, "doc_ids": ids, "lengths": sizes,
                   "n_tokens": len(joined), "planes": WaveletMatrix.pack(joined, encoder.bits)}
            return pa.RecordBatch.from_pylist([row], schema=kinds)

        end = np.array([end_id], np.uint32)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part, at = batch.slice(start, 200), 0
                found, stops = encoder.encode([x or "" for x in part.column("text").to_pylist()])
                for doc_id, stop in zip(part.column("doc_id").to_pylist(), stops.tolist()):
                    ids.append(doc_id)
                    sizes.append(stop - at + 1)
                    tokens += [found[at:stop], end]
                    held, at = held + sizes[-1], stop
                    if held >= SEGMENT_TOKENS:
                        yield segment()
                        total += held
                        ids, sizes, tokens, held = [], [], [], 0
        if ids:
            yield segment()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(build, STORE_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``: the number of ids in the store before each."""
    segments = spark.read.schema(STORE_SCHEMA).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))  # a row for each file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (segments.join(F.broadcast(starts), "shard")
            .withColumn("start", F.col("_before") + F.col("shard_start")).drop("_before"))


def document_checksums(segments: DataFrame) -> DataFrame:
    """Unpack the ids of every document: place in the store, count and CRC-32
    of the ids as little-endian unsigned 32-bit integers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, sizes, n, planes = (batch.column(c)[row].as_py() for c in range(5))
                ids = WaveletMatrix(planes, n).values().astype("<u4")
                ends = np.cumsum(sizes)
                starts = ends - np.array(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + start), pa.array(sizes, pa.int64()),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (segments.select("start", "doc_ids", "lengths", "n_tokens", "planes")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of every document, then read each document back from the files."""
    path = new_output_dir(spark, "token-store")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return document_checksums(read_token_store(spark, path))
