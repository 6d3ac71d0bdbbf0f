"""Byte-pair encoding that guesses tokens first and merges only where the guess fails.

Merging a word pair by pair is slow, while taking the longest known token at
each place is quick but not always what merging gives.  A sequence of tokens
is the merged one exactly if every two neighbours are: if merging their joined
text would leave the border between them.  So each new word is cut greedily,
the neighbours of all new words are tested together in numpy, and only words
with a failing pair are merged for real.

The tokenizer file must hold a BPE model whose words end in ``</w>`` and never
reach across white space.  Texts are normalised and parted into words by the
rules in that file.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import text_slices
from marketlake.sources.tables import read_table

OUTPUT = "doc_id long, n_tokens long, ids binary, decoded string"
# Bytes of encoded chunks that a Python worker keeps, and the longest chunk kept.
KEPT_BYTES = 96 << 20
KEPT_CHUNK = 64
# Words of more bytes are merged at once: a guess of so many tokens hardly ever holds.
LONG_WORD = 1000
# A line feed ends every word, in token texts too; no word holds one.
END = b"\n"
NEVER = np.iinfo(np.int64).max


class IntegerMap:
    """Whole numbers by non-negative key, looked up many at a time (open addressing)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(62 - max(len(keys), 1).bit_length())
        size = 1 << 64 - int(self.shift)
        self.keys, self.values = np.full(size + 64, -1), np.zeros(size + 64, np.int64)
        waiting, slots = np.arange(len(keys)), self._home(keys)
        while len(waiting):
            free = np.flatnonzero(self.keys[slots] < 0)
            taken = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[taken]], self.values[slots[taken]] = keys[waiting[taken]], values[waiting[taken]]
            rest = np.ones(len(waiting), bool)
            rest[taken] = False
            waiting, slots = waiting[rest], slots[rest] + 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        slots = self._home(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], default)
        other = np.flatnonzero((found != keys) & (found >= 0))
        while len(other):
            slots = slots[other] + 1 if len(slots) != len(other) else slots + 1
            found, own = self.keys[slots], keys[other]
            hit = found == own
            out[other[hit]] = self.values[slots[hit]]
            more = ~hit & (found >= 0)
            other, slots = other[more], slots[more]
        return out


class MergeTable:
    """The merges of a BPE model over bytes, and words encoded by them."""

    def __init__(self, tokens: dict[bytes, int], merges: Iterable[tuple[bytes, bytes]]):
        size = self.size = max(tokens.values()) + 1
        self.left, self.right, self.rank = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1)
        self.merged: dict[tuple[int, int], int] = {}
        made = []
        for rank, (a, b) in enumerate(merges):
            pair, token = (tokens[a], tokens[b]), tokens[a + b]
            self.merged.setdefault(pair, rank)
            made.append(token)
            if self.rank[token] >= 0 or (self.rank[list(pair)] >= rank).any():
                raise ValueError("each merge must make a new token from earlier ones")
            self.left[token], self.right[token], self.rank[token] = *pair, rank
        self.made = np.array(made, np.int64)
        self.pairs = IntegerMap(np.array([a * size + b for a, b in self.merged]), np.array(list(self.merged.values())))
        self.inner, self.last = (np.array([tokens.get(bytes([b]) + end, 0) for b in range(256)]) for end in (b"", END))
        # Tokens that merging their own text never gives cannot be guessed.
        reached = np.ones(size, bool)
        reached[self.made] = self.stay_apart(self.left[self.made], self.right[self.made], np.arange(len(made)))
        for token in made:
            reached[token] &= reached[self.left[token]] and reached[self.right[token]]
        # A trie of the token texts: children by node and byte, and the token that ends at each node.
        nodes, ends = {b"": 0}, [-1]
        for text, token in tokens.items():
            for stop in range(1, len(text) + 1):
                if text[:stop] not in nodes:
                    nodes[text[:stop]] = len(ends)
                    ends.append(-1)
            ends[nodes[text]] = token if reached[token] else -1
        self.ends = np.array(ends)
        self.children = IntegerMap(np.array([nodes[t[:-1]] * 256 + t[-1] for t in nodes if t]),
                                   np.array([node for t, node in nodes.items() if t]))

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.pairs.get(a * self.size + b, NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbouring tokens, whether merging leaves the border
        between them until rank ``before``.

        The merges are undone from the last to the first.  At every moment the
        pieces that touch at the border must not merge earlier than the next
        merge that took one of them away from it; of equal merges the left one
        comes first.
        """
        apart, live = np.ones(len(a), bool), np.arange(len(a))
        before = np.broadcast_to(before, a.shape)
        while len(live):
            fits = self._ranks(a, b) >= before
            apart[live[~fits]] = False
            more = fits & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a, b, live = a[more], b[more], live[more]
            undo_left = self.rank[a] > self.rank[b]
            before = np.where(undo_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return apart

    def guess(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens from left to right, for all words at once: where
        each token starts and what it is.  The end mark never stands alone."""
        places, tokens = [], []
        start, at, node = starts, starts, np.zeros(len(starts), np.int64)
        best, after = np.full(len(starts), -1), starts
        while len(start):
            byte = text[at]
            node = self.children.get(node * 256 + byte, -1)
            at = at + 1
            token = np.where(node >= 0, self.ends[node], -1)
            closed = byte == END[0]
            fits = (token >= 0) & (closed | (text[np.minimum(at, len(text) - 1)] != END[0]))
            best, after = np.where(fits, token, best), np.where(fits, at, after)
            stuck = (node < 0) | closed
            if stuck.any():
                places.append(start[stuck])
                tokens.append(best[stuck])
                start, at = np.where(stuck, after, start), np.where(stuck, after, at)
                node, best = np.where(stuck, 0, node), np.where(stuck, -1, best)
                more = ~stuck | (text[start - 1] != END[0])
                start, at, node, best, after = start[more], at[more], node[more], best[more], after[more]
        places, tokens = np.concatenate(places), np.concatenate(tokens)
        order = np.argsort(places)
        return places[order], tokens[order]

    def merge(self, text: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of many words, the lowest rank of every word first.

        ``word`` names the word of each byte, ascending, without end marks.
        Returns the word of each token and the tokens.
        """
        last = np.append(word[1:] != word[:-1], True)
        tokens = np.where(last, self.last[text], self.inner[text])
        rank = np.where(last, NEVER, self._ranks(tokens, np.append(tokens[1:], 0)))
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            more = lowest != NEVER
            done.append((word[~more], tokens[~more]))
            if not more.any():
                break
            word, tokens, rank, lowest = word[more], tokens[more], rank[more], lowest[more]
            hits = rank == lowest
            # Of equal pairs that overlap, the first, third and so on merge.
            place = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(hits, -1, place))
            hits &= (place - run) % 2 == 1
            tokens[hits] = self.made[rank[hits]]
            kept = ~np.append(False, hits[:-1])
            word, tokens, rank, hits = word[kept], tokens[kept], rank[kept], hits[kept]
            new = np.flatnonzero(hits | np.append(hits[1:], False))
            after = np.minimum(new + 1, len(word) - 1)
            ends = (word[after] != word[new]) | (after == new)
            rank[new] = np.where(ends, NEVER, self._ranks(tokens[new], tokens[after]))
        words, tokens = (np.concatenate([x[i] for x in done] or [word]) for i in (0, 1))
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def merge_long(self, text: bytes) -> list[int]:
        """The tokens of one long word, with its pairs in a heap."""
        tokens = [*self.inner[list(text[:-1])].tolist(), int(self.last[text[-1]])]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting = [(self.merged[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merged]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] < 0 or j >= len(tokens) or self.merged.get((tokens[i], tokens[j])) != rank:
                continue
            tokens[i], tokens[j], after[i] = int(self.made[rank]), -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(tokens) and (tokens[a], tokens[b]) in self.merged:
                    heapq.heappush(waiting, (self.merged[tokens[a], tokens[b]], a))
        return [t for t in tokens if t >= 0]

    def encode(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that each end in an end mark: tokens, and the tokens before
        each word plus their total."""
        ends = np.flatnonzero(text == END[0])
        starts = np.append(0, ends[:-1] + 1)
        long = ends - starts > LONG_WORD
        words, tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if not long.all():
            places, found = self.guess(text, starts[~long])
            owner = np.searchsorted(ends, places)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            failed = np.zeros(len(ends), bool)
            failed[owner[inner[~self.stay_apart(found[inner], found[inner + 1])]]] = True
            words.append(owner[~failed[owner]])
            tokens.append(found[~failed[owner]])
            wrong = np.repeat(failed, ends - starts + 1) & (text != END[0])
            merged = self.merge(text[wrong], np.repeat(np.arange(len(ends)), ends - starts + 1)[wrong])
            words.append(merged[0])
            tokens.append(merged[1])
        for number in np.flatnonzero(long).tolist():
            tokens.append(np.array(self.merge_long(text[starts[number]:ends[number]].tobytes()), np.int64))
            words.append(np.full(len(tokens[-1]), number))
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        return tokens[order], np.searchsorted(words[order], np.arange(len(ends) + 1))


class SpeculativeEncoder:
    """Encodes and decodes whole texts like the tokenizer in a file."""

    # Words of an ASCII text in lower case, and characters that only Python takes for white space.
    ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
    SEPARATORS = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # The file writes each byte as a printable character: itself, or one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.bytes = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        suffix = model["end_of_word_suffix"]

        def text(piece: str) -> bytes:
            ends = len(piece) > len(suffix) and piece.endswith(suffix)
            return self._plain(piece.removesuffix(suffix)) + END if ends else self._plain(piece)

        # The byte of the end mark itself never occurs in a word.
        tokens = {text(piece): i for piece, i in model["vocab"].items() if self._plain(piece[0]) != END}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = MergeTable(tokens, [(text(a), text(b)) for a, b in merges])
        self.rules = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.rules.get_added_tokens_decoder().items()}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {i: piece for piece, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _plain(self, piece: str) -> bytes:
        return bytes(map(self.bytes.__getitem__, piece))

    def _marked(self, chunk: str) -> str:
        """A chunk that is not plain ASCII, with an end mark after each word."""
        if not chunk.isascii():
            lower = chunk.lower()
            stem = lower.rstrip(".,")
            # The rules lower letter by letter, which for a last sigma Python does not.
            if stem.isalpha() and "Σ" not in chunk and unicodedata.is_normalized("NFC", chunk):
                return f"{stem}\n{lower[len(stem):]}\n" if len(stem) < len(lower) else stem + "\n"
        pieces = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(chunk))
        return "".join(self._plain(piece).decode() + "\n" for piece, _ in pieces)

    def _pack(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each chunk, as packed 32-bit integers."""
        plain, other = [], []
        for chunk in chunks:
            (plain if chunk.isascii() and chunk.isprintable() else other).append(chunk)
        # A carriage return ends every chunk.
        text = self.ASCII_WORDS.sub("\\g<0>\n", "\r".join([*plain, ""]).lower())
        text += "".join([self._marked(chunk) + "\r" for chunk in other])
        data = np.frombuffer(text.encode(), np.uint8)
        closes = data == 13
        words = np.cumsum(data == END[0])[closes]
        tokens, before = self.table.encode(data[~closes])
        stops, packed = (4 * before[words]).tolist(), tokens.astype("<u4").tobytes()
        return zip(plain + other, map(packed.__getitem__, map(slice, [0, *stops], stops)))

    def _with_special(self, chunk: str) -> bytes:
        parts = [p for p in self.special_text.split(chunk) if p]
        return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else next(self._pack([p]))[1]
                        for p in parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as packed little-endian 32-bit integers."""
        chunks = [re.split(r"[ \t-\r]+", t) if self.SEPARATORS.search(t) else t.split() for t in texts]
        if self.held > KEPT_BYTES:
            self.known, self.held = {}, 0
        new = set().union(*chunks).difference(self.known, [""])
        special = {c for c in new if "<|" in c and self.special_text.search(c)}
        found = {c: self._with_special(c) for c in special}
        if len(new) > len(special):
            found.update(self._pack(list(new - special)))
        long = {c: found.pop(c) for c in new if len(c) > KEPT_CHUNK} | {"": b""}
        self.known.update(found)
        self.held += 200 * len(found) + sum(map(len, found.values()))
        known = self.known
        return [b"".join([known[c] if c in known else long[c] for c in own]) for own in chunks]

    def decode(self, ids: bytes) -> str:
        """The tokens' own texts, parted by blanks."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def encoder(path: str) -> SpeculativeEncoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return SpeculativeEncoder(path)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text of ``doc_id, text`` and decode it again.

    ``tokenizer`` is the path of a tokenizer file that every worker can open.
    A null text counts as empty and has no tokens; ids may be null or repeated,
    and other columns are ignored.  Returns ``doc_id``, ``n_tokens``, ``ids``
    (packed little-endian 32-bit integers) and ``decoded``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = model.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(list(map(model.decode, ids)), pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, OUTPUT)


def document_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
