"""N-best segmentation of texts into the pieces of a SentencePiece model.

A text's lattice has an edge for every vocabulary piece found in it.  Forward
Viterbi scores give each position its best way from the start; a backward A*
search then lists complete segmentations best first, with those scores as an
exact heuristic, so it only walks along paths that it returns.

No piece runs on into a new blank, so the lattice falls apart at blanks.  Each
chunk is scored once, together with the gap to its runner-up; a document's
N best differ from its best only in the N - 1 chunks with the smallest gaps, so
the search over a document only has to branch there.

Scores are log-probabilities.  A model trained by pair merging holds the ranks
of its merges instead.  Pieces are merged by falling frequency, which goes about
as one over the rank, so such a piece scores minus the logarithm of its rank.
The best segmentation can differ from the one that merging gives.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.words import MULTIPLIER, text_slices
from marketlake.sources.tables import read_table

BLANK = "▁"
#: Stands for a blank mark that the text itself holds; no valid text has it.
OWN_MARK = "\udc81"
CHUNKS = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
CACHED_CHUNKS = 300_000
CACHED_CHARACTERS = 8_000_000
#: Longer chunks are segmented alone instead of in one array with others.
ARRAY_LENGTH = 40
#: Slots of the table that finds a piece by its key.
SLOT_BITS = 19
BEST = 4
UNUSED = -1e8
ENCODED = ("doc_id long, ids array<int>, n_pieces long, scores array<double>, round_trip boolean, "
           "others array<array<int>>")


class Segmenter:
    """Pieces and scores of one model, with a cache of segmented chunks."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces, self.texts, self.bytes = {}, [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append(b"")
            else:
                self.pieces[piece] = (i, model.get_score(i))
                self.texts.append(piece.replace(BLANK, " ").encode())
                if BLANK in piece.lstrip(BLANK):
                    raise ValueError(f"piece {piece!r} runs across a blank")
        if all(s.is_integer() for _, s in self.pieces.values()):  # ranks; pieces at UNUSED are never merged
            # Multiples of a power of two add up exactly, so equal ways through a long text stay equal.
            self.pieces = {p: (i, -round(math.log(1 - s) * 2 ** 20) / 2 ** 20 if s > UNUSED else s)
                           for p, (i, s) in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        # Characters without a piece cost more than any piece, byte by byte.
        self.byte_score = min(s for _, s in self.pieces.values() if s > UNUSED) - 10
        keys = np.array([self._key(p) for p in self.pieces], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_ids = np.array([i for i, _ in self.pieces.values()], np.int32)[order]
        self.key_scores = np.array([s for _, s in self.pieces.values()])[order]
        slots = self._slot(self.keys)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.slots[slots] = np.arange(len(slots))
        self.crowded = np.bincount(slots, minlength=1 << SLOT_BITS) > 1
        self._forget()

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * MULTIPLIER + ord(c) + 1) % (1 << 64)
        return key

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(MULTIPLIER) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place among the pieces, whether there is such a piece) for every key."""
        slots = self._slot(keys)
        at = self.slots[slots]
        found = self.keys[at] == keys
        left = np.flatnonzero(self.crowded[slots] & ~found)
        if len(left):  # pieces that share a slot
            at[left] = np.minimum(np.searchsorted(self.keys, keys[left]), len(self.keys) - 1)
            found[left] = self.keys[at[left]] == keys[left]
        return at, found

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids: list[bytes] = []
        self.scores, self.gaps = np.zeros(CACHED_CHUNKS), np.zeros(CACHED_CHUNKS)

    def _raw(self, character: str) -> tuple[int, ...]:
        """A character without a piece, byte by byte."""
        return tuple(self.bytes[b] for b in (BLANK if character == OWN_MARK else character).encode())

    def _edges(self, chunk: str) -> list[list[tuple[int, float, tuple]]]:
        """For every end: (start, score, ids) of the pieces that stop there."""
        ends = [[] for _ in range(len(chunk) + 1)]
        for start in range(len(chunk)):
            for stop in range(start + 1, min(len(chunk), start + self.longest) + 1):
                if (found := self.pieces.get(chunk[start:stop])) is not None:
                    ends[stop].append((start, found[1], (found[0],)))
                elif stop == start + 1:
                    raw = self._raw(chunk[start])
                    ends[stop].append((start, self.byte_score * len(raw), raw))
        return ends

    def chunk_best(self, chunk: str, count: int) -> list[tuple[float, tuple]]:
        """The ``count`` best segmentations of a chunk: (score, ids), best first."""
        ends = self._edges(chunk)
        forward = [0.0] + [-np.inf] * len(chunk)
        for stop in range(1, len(chunk) + 1):
            forward[stop] = max(forward[start] + score for start, score, _ in ends[stop])
        # Of equal scores the latest goes on in long chunks, which would fan out otherwise.
        turn = 1 if len(chunk) <= ARRAY_LENGTH else -1
        heap, order, out = [(-forward[-1], 0, 0.0, len(chunk), None)], 0, []
        while heap and len(out) < count:
            _, _, behind, place, path = heapq.heappop(heap)
            if place == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((behind, tuple(ids)))
                continue
            for start, score, own in ends[place]:
                order += turn
                heapq.heappush(heap, (-(forward[start] + score + behind), order, score + behind, start, (own, path)))
        return out

    def _keep(self, chunk: str, ids: bytes, score: float, gap: float) -> None:
        self.scores[len(self.ids)], self.gaps[len(self.ids)] = score, gap
        self.known[chunk] = len(self.ids)
        self.held += len(chunk)
        self.ids.append(ids)

    def _learn_alone(self, chunk: str) -> None:
        best = self.chunk_best(chunk, 2)
        gap = best[0][0] - best[1][0] if len(best) > 1 else np.inf
        self._keep(chunk, np.array(best[0][1], np.int32).tobytes(), best[0][0], gap)

    def _learn_array(self, chunks: list[str]) -> None:
        """Segment chunks of one length together: best ids, score and gap of each."""
        size, count = len(chunks[0]), len(chunks)
        codes = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.reshape(count, size).astype(np.uint64) + np.uint64(1)
        edges, missing = [], np.zeros(count, bool)
        for start in range(size):
            key = np.zeros(count, np.uint64)
            for stop in range(start + 1, min(size, start + self.longest) + 1):
                key = key * np.uint64(MULTIPLIER) + codes[:, stop - 1]
                at, found = self._find(key)
                if stop == start + 1 and not found.all():  # bytes, for now as the negative character
                    missing |= ~found
                    scores = self.byte_score * (1 + np.searchsorted([0x80, 0x800, 0x10000], key - np.uint64(1), "right"))
                    edges.append((start, stop, np.where(found, self.key_scores[at], scores),
                                  np.where(found, self.key_ids[at], -key.astype(np.int32))))
                elif found.any():
                    edges.append((start, stop, np.where(found, self.key_scores[at], -np.inf), self.key_ids[at]))
        forward, backward = np.full((size + 1, count), -np.inf), np.full((size + 1, count), -np.inf)
        forward[0] = backward[size] = 0
        came, ids = np.zeros((size + 1, count), np.int64), np.zeros((size + 1, count), np.int32)
        for start, stop, score, own in edges:  # by start, so forward[start] is final
            total = forward[start] + score
            better = total > forward[stop]
            forward[stop] = np.where(better, total, forward[stop])
            came[stop] = np.where(better, start, came[stop])
            ids[stop] = np.where(better, own, ids[stop])
        for start, stop, score, _ in reversed(edges):
            backward[start] = np.maximum(backward[start], score + backward[stop])
        on_path = np.zeros((size + 1, count), bool)
        on_path[size] = True
        for stop in range(size, 0, -1):
            rows = np.flatnonzero(on_path[stop])
            on_path[came[stop, rows], rows] = True
        second = np.full(count, -np.inf)
        for start, stop, score, _ in edges:  # the runner-up takes some edge off the best path
            off = ~(on_path[stop] & (came[stop] == start))
            second = np.where(off, np.maximum(second, forward[start] + score + backward[stop]), second)
        flat = ids[1:].T[on_path[1:].T].tobytes()
        cuts = np.concatenate([[0], 4 * np.cumsum(on_path[1:].sum(0))]).tolist()
        parts = [flat[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(missing).tolist():
            parts[i] = np.array([x for own in np.frombuffer(parts[i], np.int32).tolist()
                                 for x in (self._raw(chr(-own - 1)) if own < 0 else (own,))], np.int32).tobytes()
        first, last = len(self.ids), len(self.ids) + count
        self.scores[first:last] = forward[size]
        self.gaps[first:last] = np.where(np.isinf(second), np.inf, forward[size] - second)
        self.known.update(zip(chunks, range(first, last)))
        self.held += size * count
        self.ids += parts

    @staticmethod
    def split(text: str) -> list[str]:
        """Chunks of a text, each a run of blanks and what follows."""
        if not text:
            return []
        text = text.replace(BLANK, OWN_MARK)
        if "  " in text or text[0] == " " or text[-1] == " ":
            return CHUNKS.findall(BLANK + text.replace(" ", BLANK))
        return [BLANK + word for word in text.split(" ")]

    def learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > CACHED_CHUNKS or self.held > CACHED_CHARACTERS:
            self._forget()
            new = list(chunks)
            if len(new) > CACHED_CHUNKS:
                self.scores, self.gaps = np.zeros(len(new)), np.zeros(len(new))
        lengths: dict[int, list[str]] = {}
        for chunk in new:
            lengths.setdefault(len(chunk), []).append(chunk)
        for length, group in lengths.items():
            if length > ARRAY_LENGTH or len(group) < 8:
                for chunk in group:
                    self._learn_alone(chunk)
            else:
                for start in range(0, len(group), 20_000):
                    self._learn_array(group[start:start + 20_000])

    def best(self, chunks: list[str], count: int) -> list[tuple[float, np.ndarray]]:
        """The ``count`` best segmentations of a text as (score, ids), best first;
        its chunks must be learnt."""
        own = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        parts, gaps = [self.ids[i] for i in own.tolist()], self.gaps[own]
        close = np.argpartition(gaps, count - 1)[:count - 1] if len(gaps) >= count else np.arange(len(gaps))
        choices = []
        for i in close.tolist():
            ways = [(score, np.array(ids, np.int32).tobytes()) for score, ids in self.chunk_best(chunks[i], count)]
            others = [(ways[0][0] - score, ids) for score, ids in ways if ids != parts[i]]
            choices.append((i, [(0.0, parts[i]), *others[:count - 1]]))
        heap, order, out = [(-float(self.scores[own].sum()), 0, len(choices), ())], 0, []
        while heap and len(out) < count:
            cost, _, place, path = heapq.heappop(heap)
            if place == 0:
                for i, ids in path:
                    parts[i] = ids
                out.append((-cost, np.frombuffer(b"".join(parts), np.int32)))
                continue
            i, ways = choices[place - 1]
            for loss, ids in ways:
                order += 1
                heapq.heappush(heap, (cost + loss, order, place - 1, (*path, (i, ids))))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; the blank before the first word goes."""
        found = itemgetter(*ids)(self.texts) if len(ids) > 1 else [self.texts[i] for i in ids]
        return b"".join(found)[1:].decode("utf-8", "replace")


@cache
def worker_segmenter(path: str) -> Segmenter:
    """One segmenter for each Python worker, so that later tasks know the chunks of earlier ones."""
    return Segmenter(path)


def id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encode_documents(documents: DataFrame, model: str, count: int = BEST) -> DataFrame:
    """Encode each whole text and decode it again.

    Returns the ids of the best segmentation, the scores of the ``count`` best
    (fewer if the lattice has fewer paths), the ids of the ``others`` among these
    in the same order, and whether decoding each of them gives the text back.  Null and empty texts have no pieces and one segmentation, scored 0.
    Repeated rows are each encoded; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = worker_segmenter(model)
        for whole in batches:
            for batch in text_slices(whole, "text", 2 << 20):
                texts = [x or "" for x in batch.column("text").to_pylist()]
                chunks = [segmenter.split(t) for t in texts]
                segmenter.learn(set().union(*chunks))
                found = [segmenter.best(own, count) for own in chunks]
                same = [all(segmenter.decode(ids.tolist()) == text for _, ids in ways) for text, ways in zip(texts, found)]
                ids = id_lists([ways[0][1] for ways in found])
                others = id_lists([ids for ways in found for _, ids in ways[1:]])
                ends = np.cumsum([0, *(len(ways) - 1 for ways in found)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), ids, ids.value_lengths().cast(pa.int64()),
                     pa.array([[score for score, _ in ways] for ways in found], pa.list_(pa.float64())), pa.array(same),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)],
                    names=["doc_id", "ids", "n_pieces", "scores", "round_trip", "others"])

    return documents.select("doc_id", "text").mapInArrow(run, ENCODED)


def piece_model() -> str:
    """The piece model among the installed tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The N best segmentations and the round trip of every document."""
    return encode_documents(read_table(spark, folder, "documents"), piece_model())
