"""Benchmark passages that leaked into a corpus, found under small edits.

Texts are compared as sequences of words.  The CGK embedding walks through a
sequence and, after each step, a random bit drawn for that step and word says
whether to move on; two walks over slightly edited sequences fall back into
step, which turns edit distance into Hamming distance.  Locality-sensitive
hashing then samples a few places of the embedding.  Embedding a window of an
item's size at every word of a corpus would cost its words times the item's
length, so the walks are short and their starts are spread over the whole item
instead: every repetition starts at another part of it.  All starts in the
corpus are looked up; an exact word edit distance settles each hit.

Items of a few words have no room for edits and are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.words import MULTIPLIER, hash_words, mix, text_slices
from marketlake.sources.tables import read_table

#: A passage is a leak if at most this share of the item's words must be edited.
EDIT_SHARE = 0.2
TARGET_RECALL = 0.995
#: Items under this many words are found only as exact copies.
LEAST_WORDS = 8
SAMPLES, STEPS = 5, 4
#: Items looked up in one pass over the corpus; more items take more passes.
ITEMS_A_PASS = 20_000
HEAD_BITS = 20
PLACES_AT_ONCE = 1 << 14
LEAKS = "doc_id long, item_id long, start_word long, n_words long, edits long"


def repetitions(edit_share: float = EDIT_SHARE, recall: float = TARGET_RECALL) -> int:
    """Lookups needed so that one of them meets no edit with probability ``recall``.

    A walk reads one word and another for every step that moves on, half of them.
    Evenly spread edits are the hardest: they leave the shortest clean stretches,
    and of those a walk of k words fits into a share of ``1 - k * edit_share``.
    """
    hit = sum(comb(STEPS, moves) / 2 ** STEPS * max(0.0, 1 - (moves + 1) * edit_share) for moves in range(STEPS + 1))
    return int(np.ceil(np.log(1 - recall) / np.log(1 - hit)))


def window_keys(words: np.ndarray, starts: np.ndarray, repetition: int) -> np.ndarray:
    """Sampled places of the embeddings that begin at ``starts``, as one hash each."""
    rng = np.random.default_rng(repetition)
    sampled = {0, *rng.choice(np.arange(1, STEPS + 1), SAMPLES - 1, replace=False).tolist()}
    place, last = starts.copy(), len(words) - 1
    key = np.zeros(len(starts), np.uint64)
    for step in range(STEPS + 1):
        word = words[np.minimum(place, last)]
        if step in sampled:
            key = mix(key + word + np.uint64(step))
        place = place + (mix(word + np.uint64(repetition << 8 | step)) & np.uint64(1)).astype(np.int64)
    return key


def run_keys(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    key = np.full(count, size, np.uint64)
    for i in range(size):
        key = mix(key + words[i:i + count])
    return key


@dataclass
class Index:
    """Benchmark items with the sampled embeddings of every repetition."""

    item_ids: list
    items: list[np.ndarray]
    heads: np.ndarray  # for the low bits of a word: the repetitions in which some item starts with it
    keys: list[np.ndarray]  # sorted, one array a repetition
    owners: list[np.ndarray]  # (item, word it starts at) of each key
    members: np.ndarray  # marks the words of each item; words of others are rarely marked too
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # for each length: sorted hashes of short items, and the items


def _mark(words: np.ndarray, items: np.ndarray | int, size: int) -> np.ndarray:
    return ((words + np.uint64(1)) * (np.uint64(2) * np.uint64(items) + np.uint64(MULTIPLIER))
            >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)


def _marks(items: list[np.ndarray]) -> np.ndarray:
    marks = np.zeros(1 << max(16, (32 * sum(map(len, items))).bit_length()), bool)
    for i, words in enumerate(items):
        marks[_mark(words, i, len(marks))] = True
    return marks


def likely(index: Index, hashes: np.ndarray, starts: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Which supposed places of items hold enough of the item's words.

    Every word of an item that is kept stands somewhere around its place, so no
    passage within the allowed edits is ruled out.
    """
    sizes = np.array([len(x) for x in index.items])[items]
    slack = (sizes * EDIT_SHARE).astype(np.int64)
    low, high = np.maximum(starts - slack, 0), np.minimum(starts + sizes + slack, len(hashes))
    out = np.zeros(len(starts), bool)
    for at in range(0, len(starts), PLACES_AT_ONCE):
        own = slice(at, at + PLACES_AT_ONCE)
        width = high[own] - low[own]
        ends = np.cumsum(width)
        places = np.arange(ends[-1]) + np.repeat(low[own] - ends + width, width)
        held = index.members[_mark(hashes[places], np.repeat(items[own], width), len(index.members))]
        held = np.concatenate([[0], np.cumsum(held)])
        out[own] = held[ends] - held[ends - width] >= sizes[own] - slack[own]
    return out


def build_index(item_ids: list, texts: list[str | None]) -> Index:
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    chosen = [(i, hashes[a:b]) for i, a, b in zip(item_ids, offsets, offsets[1:]) if b > a]
    ids, items = [x[0] for x in chosen], [x[1] for x in chosen]
    short = {}
    for size in {len(x) for x in items if len(x) < LEAST_WORDS}:
        own = np.array([i for i, x in enumerate(items) if len(x) == size])
        keys = np.concatenate([run_keys(items[i], size) for i in own])
        short[size] = np.sort(keys), own[np.argsort(keys)]
    words, counts = np.unique(hashes, return_counts=True)
    count = repetitions()
    index = Index(ids, items, np.zeros(1 << HEAD_BITS, np.uint64), [], [], _marks(items), short)
    for r in range(count):
        keys, owners = [], []
        for i, item in enumerate(items):
            if len(item) < LEAST_WORDS:
                continue
            room = max(1, len(item) - STEPS)
            low = r * room // count
            part = item[low:max(low + 1, (r + 1) * room // count)]
            start = low + int(np.argmin(counts[np.searchsorted(words, part)]))  # rare words leave few windows
            keys.append(window_keys(item, np.array([start]), r))
            owners.append((i, start))
            index.heads[int(item[start]) & (1 << HEAD_BITS) - 1] |= np.uint64(1 << r)
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        index.keys.append(keys[order])
        index.owners.append(np.array(owners, np.int64).reshape(-1, 2)[order])
    return index


def nearest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of ``words`` closest to ``item``."""
    width = np.arange(len(words) + 1)
    cost, origin = np.zeros(len(words) + 1, np.int64), width.copy()
    scale = len(words) + 2  # cost and origin in one number: among equal costs the latest origin wins
    state = cost * scale + (scale - 1 - origin)
    for word in item:
        step = np.concatenate([[state[0] + scale], np.minimum(state[1:] + scale, state[:-1] + (words != word) * scale)])
        state = np.minimum.accumulate(step - width * scale) + width * scale
    end = int(np.argmin(state // scale))
    return int(state[end] // scale), int(scale - 1 - state[end] % scale), end


def leaks_in(index: Index, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first word, words, edits) of every leak; the best of those that overlap."""
    hits = [np.empty((0, 3), np.int64)]
    marks = index.heads[hashes & np.uint64((1 << HEAD_BITS) - 1)]
    begins = np.flatnonzero(marks)
    marks = marks[begins]
    for r, keys in enumerate(index.keys):
        starts = begins[(marks & np.uint64(1 << r)) != 0]
        if not len(starts) or not len(keys):
            continue
        found = window_keys(hashes, starts, r)
        low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
        count = high - low
        place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        items, ahead = index.owners[r][place].T
        met = np.repeat(starts, count)
        hits.append(np.stack([np.searchsorted(offsets, met, "right") - 1, items, met - ahead], 1))
    hits = np.concatenate(hits)
    hits = np.unique(hits[likely(index, hashes, hits[:, 2], hits[:, 1])], axis=0)
    best: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for row, item, start in hits.tolist():
        words = index.items[item]
        slack = int(len(words) * EDIT_SHARE)
        low = max(int(offsets[row]), start - slack)
        high = min(int(offsets[row + 1]), start + len(words) + slack)
        if np.isin(words, hashes[low:high]).sum() < len(words) - slack:
            continue  # every word that is missing costs an edit
        edits, a, b = nearest_passage(words, hashes[low:high])
        if edits <= slack:
            best.setdefault((row, item), []).append((edits, low + a - int(offsets[row]), b - a))
    out = []
    for (row, item), passages in best.items():
        taken: list[tuple[int, int]] = []
        for edits, start, size in sorted(set(passages)):
            if all(start >= stop or start + size <= begin for begin, stop in taken):
                taken.append((start, start + size))
                out.append((row, item, start, size, edits))
    return out + exact_copies(index, hashes, offsets)


def exact_copies(index: Index, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Every word-for-word copy of the short items."""
    out = []
    for size, (known, items) in index.short.items():
        keys = run_keys(hashes, size)
        low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
        for start in np.flatnonzero(high > low).tolist():
            row = int(np.searchsorted(offsets, start, "right")) - 1
            if start + size <= offsets[row + 1]:
                out += [(row, int(i), start - int(offsets[row]), size, 0) for i in items[low[start]:high[start]]]
    return out


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over blocks of items, so that the driver holds one block at a time."""
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS_A_PASS)):
        yield build_index([r.item_id for r in block], [r.text for r in block])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each leaked passage: document, item, place and edits.

    Null texts hold no passage; repeated documents are each reported; an empty
    benchmark or corpus gives an empty result.
    """
    spark = documents.sparkSession
    out = spark.createDataFrame([], LEAKS)
    for index in _indexes(benchmark):
        shared = spark.sparkContext.broadcast(cloudpickle.dumps(index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = cloudpickle.loads(shared.value)
            for whole in batches:
                for batch in text_slices(whole, "text"):
                    found = leaks_in(own, *hash_words(batch.column("text")))
                    rows, items, *rest = zip(*found) if found else [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                         pa.array([own.item_ids[i] for i in items], pa.int64()),
                         *(pa.array(x, pa.int64()) for x in rest)],
                        names=["doc_id", "item_id", "start_word", "n_words", "edits"])

        out = out.unionByName(documents.select("doc_id", "text").mapInArrow(run, LEAKS))
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = cloudpickle.loads(shared.value)
            for whole in batches:
                for batch in text_slices(whole, "text"):
                    keep = np.ones(len(batch), bool)
                    keep[[x[0] for x in leaks_in(own, *hash_words(batch.column("text")))]] = False
                    yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the benchmark table found in the document table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
