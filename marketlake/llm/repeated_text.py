"""Removal of long passages that an earlier document already has.

A byte goes if it lies in a LENGTH-byte string that also starts in a document
with a smaller id.  Such strings are found as intervals of a merged
Burrows-Wheeler transform:

* A whole text that an earlier document has is all repeated, or too short to be.
  Only the first document with a text goes on.
* Every string is filed under the smallest hash of its SEED-byte parts.  Equal
  strings get equal keys, and neighbouring strings mostly share one, so a text
  turns into a few overlapping fragments.  Keys met in one document only are
  dropped at once.
* A task takes the fragments of a range of keys, sorts the suffixes of two
  shards of them apart, and merges the two transforms: each refinement moves
  the interleave two characters further, stably by the two in front, and never
  sorts suffixes again.  After LENGTH steps the suffixes that still stand
  together share that many characters, and the interval's smallest document
  decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import MULTIPLIER, mix, text_bytes, text_slices
from marketlake.sources.tables import read_table

LENGTH, SEED = 50, 16
#: Longest run of strings in one fragment.
RUN = 64
#: Bytes of text that are hashed at once.
BLOCK_BYTES = 1 << 16
#: Bytes of fragments that are merged at once; few enough to stay in a processor's cache.
MERGED_BYTES = 1 << 18
#: Rows whose strings are looked up at once.
SETTLED_ROWS = 1 << 13
#: Bits left out of keys, to shuffle less; texts decide what is equal, not keys.
SPARED_BITS = 16
LAST_ID = (1 << 63) - 1


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, row, first string, strings) of every run of strings with one key."""
    empty = np.empty(0, np.int64)
    count = len(data) - LENGTH + 1
    if count < 1:
        return empty.astype(np.uint64), empty, empty, empty
    seeds = data.astype(np.uint64) + np.uint64(1)
    size, power = 1, MULTIPLIER
    while size < SEED:  # hash of 2, 4, 8, 16 bytes from two halves
        seeds = seeds[:-size] * np.uint64(power) + seeds[size:]
        size, power = 2 * size, power * power % (1 << 64)
    least, width = mix(seeds), 1
    wide = LENGTH - SEED + 1
    while 2 * width <= wide:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:count], least[wide - width:wide - width + count])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + LENGTH <= offsets[row + 1]
    fresh = np.ones(count, bool)
    fresh[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(fresh)
    place = np.arange(count) - np.repeat(starts, np.diff(np.append(starts, count)))
    starts = np.flatnonzero(place % RUN == 0)
    sizes = np.add.reduceat(inside.astype(np.int64), starts)
    starts, sizes = starts[sizes > 0], sizes[sizes > 0]
    return least[starts] >> np.uint64(SPARED_BITS), row[starts], starts - offsets[row[starts]], sizes


def transform(fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order as places in the joined text, the two characters before each).

    Every fragment ends in a sign of its own, smaller than any character and in
    the order of the fragments; in the transform all of them are 0.
    """
    text = np.frombuffer(b"\0".join(fragments) + b"\0", np.uint8).astype(np.int64)
    ends = np.cumsum([len(f) + 1 for f in fragments]) - 1
    rank = text + len(fragments)
    rank[ends] = np.arange(len(fragments))
    reach, most = 1, len(fragments) + 256
    while most < 1 << 31:  # as many characters as fit into one number
        ahead = np.zeros(len(text), np.int64)
        ahead[:-reach] = rank[reach:]
        rank = rank * most + ahead
        reach, most = 2 * reach, most * most
    order = np.argsort(rank)
    slots, part, key = np.arange(len(text)), order, rank[order]
    while True:  # only suffixes that are still equal to another are sorted on
        fresh = np.ones(len(slots) + 1, bool)
        np.not_equal(key[1:], key[:-1], out=fresh[1:-1])
        firsts = np.flatnonzero(fresh)
        rank[part] = np.repeat(slots[firsts[:-1]], np.diff(firsts))
        equal = np.flatnonzero(~(fresh[1:] & fresh[:-1]))
        if not len(equal):
            break
        slots, part = slots[equal], part[equal]
        key = rank[part] * len(text) + rank[part + reach]  # equal ones have no end so far, so the text goes on
        moved = np.argsort(key)
        part, key = part[moved], key[moved]
        order[slots] = part
        reach *= 2
    signs = (text + 1).astype(np.uint16)  # UTF-8 has no byte 255
    signs[ends] = 0
    return order, signs[order - 2] << 8 | signs[order - 1]


def merge_transforms(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard of every suffix in merged order, interval of ``depth`` equal characters).

    ``depth`` is even.  Suffixes that end before ``depth`` characters stand alone.
    """
    origin = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    joined = np.concatenate(shards)
    counts = np.bincount(joined, minlength=1 << 16)
    starts = np.cumsum(counts) - counts
    firsts = starts[counts > 0]  # where each pair of characters starts is the same after every step
    # Suffixes that end within two characters are told apart by their fragment, which never changes.
    pairs = np.arange(1 << 16)
    ends = (pairs < 256) | (pairs & 255 == 0)
    fixed = np.flatnonzero(np.repeat(ends, counts))
    ending = np.flatnonzero(ends[joined])
    closing = origin[ending][np.lexsort((origin[ending], np.where(joined[ending] < 256, 0, joined[ending])))]
    interval = np.zeros(len(joined), np.int32)
    before, new = np.empty(len(joined), np.uint16), np.empty(len(joined), bool)
    for _ in range(depth // 2):
        for number, signs in enumerate(shards):
            before[np.flatnonzero(origin == number)] = signs
        order = np.argsort(before, kind="stable")
        origin, interval = origin[order], interval[order]
        origin[fixed] = closing
        np.not_equal(interval[1:], interval[:-1], out=new[1:])
        new[firsts] = new[fixed] = True
        interval = np.cumsum(new, dtype=np.int32)
    return origin, interval


def earliest(fragments: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For the string at every place of the fragments, each with one more place for its end,
    the smallest owner of any with the same LENGTH bytes."""
    half = (len(fragments) + 1) // 2
    parts = [p for p in (fragments[:half], fragments[half:]) if p]
    sorted_parts = [transform(p) for p in parts]
    origin, interval = merge_transforms([signs for _, signs in sorted_parts], LENGTH)
    owner = np.repeat(owners, [len(f) + 1 for f in fragments])
    place, base = np.empty(len(origin), np.int64), 0
    for number, (order, _) in enumerate(sorted_parts):
        place[np.flatnonzero(origin == number)] = order + base
        base += len(order)
    firsts = np.flatnonzero(np.diff(interval, prepend=0))
    least = np.minimum.reduceat(owner[place], firsts)
    out = np.empty(len(place), np.int64)
    out[place] = np.repeat(least, np.diff(np.append(firsts, len(place))))
    return out


def _ordered_id(column: pa.Array) -> np.ndarray:
    return column.fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        copied = [key in (copies or ()) for key, copies in zip(whole["text_key"].to_pylist(), whole["copied"].to_pylist())]
        for batch in text_slices(whole.filter(pa.array(~np.array(copied, bool))), "text", BLOCK_BYTES):
            key, row, _, _ = runs(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(_ordered_id(batch.column("doc_id"))[row]), pa.array(key.view(np.int64))],
                                             names=["owner", "key"])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text", BLOCK_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            key, row, start, size = runs(data, offsets)
            shared = batch.column("keys")
            # The bits that keys leave free tell the rows apart.
            of = np.repeat(np.arange(len(batch)), pc.list_value_length(shared).to_numpy(zero_copy_only=False))
            wanted = np.isin(key.view(np.int64) | row << (64 - SPARED_BITS),
                             shared.flatten().to_numpy() | of << (64 - SPARED_BITS))
            key, row, start, size = key[wanted], row[wanted], start[wanted], size[wanted]
            raw, places = data.tobytes(), start + offsets[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(_ordered_id(batch.column("doc_id"))[row]),
                 batch.column("text_key").take(pa.array(row)), pa.array(start),
                 pa.array([raw[p:p + n + LENGTH - 1] for p, n in zip(places, size)], pa.binary())],
                names=["key", "owner", "text_key", "start", "fragment"])


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove; rows come sorted by key, and keys are kept whole."""
    held, size = [], 0

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        owners = table.column("owner").to_numpy()
        texts = table.column("fragment").combine_chunks().dictionary_encode()
        which = texts.indices.to_numpy()
        least = np.full(len(texts.dictionary), LAST_ID)
        np.minimum.at(least, which, owners)
        fragments = texts.dictionary.to_pylist()
        found, lengths = earliest(fragments, least), np.array([len(f) for f in fragments])
        places, sizes = np.cumsum(lengths + 1) - lengths - 1, lengths[which] - LENGTH + 1
        first, spans = table.column("start").to_numpy(), []
        for low in range(0, len(which), SETTLED_ROWS):  # many rows may hold one fragment
            some = slice(low, low + SETTLED_ROWS)
            # Every string of these rows, numbered through.
            counts = sizes[some]
            row, before = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            hits = np.flatnonzero(found[np.arange(len(row)) + (places[which[some]] - before)[row]] < owners[some][row])
            row = row[hits]
            at = hits - before[row] + first[some][row]
            fresh = np.ones(len(hits) + 1, bool)
            fresh[1:-1] = (np.diff(row) > 0) | (np.diff(at) > LENGTH)
            if len(hits):
                spans.append((row[fresh[:-1]] + low, at[fresh[:-1]], at[fresh[1:]] + LENGTH))
        of, begin, end = map(np.concatenate, zip(*spans)) if spans else ([], [], [])
        of = pa.array(of, pa.int64())
        return pa.RecordBatch.from_arrays(
            [table.column("owner").combine_chunks().take(of), table.column("text_key").combine_chunks().take(of),
             pa.array(begin, pa.int64()), pa.array(end, pa.int64())], names=["owner", "text_key", "begin", "end"])

    for batch in batches:
        keys = batch.column("key").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        lengths = np.concatenate([[0], np.cumsum(batch.column("fragment").nbytes * np.ones(len(keys)) / max(1, len(keys)))])
        last = 0
        for cut in cuts[:-1]:  # a key may go on in the next batch, so only its start closes what is held
            if size + lengths[cut] - lengths[last] >= MERGED_BYTES and (held or cut > last):
                if cut == 0 and held[-1].column("key")[-1].as_py() == keys[0]:
                    continue
                yield settle([*held, batch.slice(last, cut - last)])
                held, size, last = [], 0, cut
        if last < len(keys):
            held.append(batch.slice(last))
            size += lengths[-1] - lengths[last]
    if held:
        yield settle(held)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                       ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
    for whole in batches:
        for batch in text_slices(whole, "text"):
            rows = []
            for doc_id, text, key, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data, at, count, kept = (text or "").encode(), 0, 0, []
                for span in sorted((s["begin"], s["end"]) for s in spans or () if s["text_key"] == key):
                    if span[0] > at or not count:
                        count += 1
                        kept.append(data[at:span[0]])
                    at = max(at, span[1])
                joined = b"".join([*kept, data[at:]])
                rows.append((doc_id, joined, len(data), len(data) - len(joined), count, hashlib.sha256(joined).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Each document (``doc_id, text``) without the passages of earlier ones.

    Returns ``doc_id, kept`` (the remaining UTF-8 bytes), ``n_bytes, n_removed,
    n_spans, kept_sha256``.  Null texts are empty, documents without id come
    last, and rows with one id never count as earlier than each other.
    """
    documents = documents.select("doc_id", "text").withColumns(
        {"owner": F.coalesce("doc_id", F.lit(LAST_ID)), "text_key": F.xxhash64("text")})
    texts = documents.select("owner", "text_key", F.octet_length("text").alias("end"))
    firsts = texts.where(F.col("end") >= LENGTH).groupBy("text_key").agg(F.min("owner").alias("first"), F.count("*").alias("n"))
    copies = (texts.join(firsts.where("n > 1"), "text_key").where("owner > first")
              .select("owner", "text_key", F.lit(0).cast("long").alias("begin"), F.col("end").cast("long")))
    copied = copies.groupBy("owner").agg(F.collect_set("text_key").alias("copied"))
    # Keys and texts are dealt out once each; all uses of either share that exchange.
    keys = (documents.join(copied, "owner", "left").select("doc_id", "text", "text_key", "copied")
            .mapInArrow(_keys, "owner long, key long"))
    # Both uses below drop nulls, of which there are none; dropped here, the exchange is the same for both.
    keys = keys.where("key is not null and owner is not null").repartition("key")
    shared = keys.groupBy("key").agg(F.min("owner").alias("low"), F.max("owner").alias("high")).where("low < high")
    wanted = keys.join(shared.select("key"), "key").groupBy("owner").agg(F.collect_set("key").alias("keys"))
    fragments = documents.join(wanted, "owner").select("doc_id", "text", "text_key", "keys").mapInArrow(
        _fragments, "key long, owner long, text_key long, start long, fragment binary")
    spans = (fragments.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_covered, "owner long, text_key long, begin long, end long").unionByName(copies)
             .groupBy("owner").agg(F.collect_list(F.struct("text_key", "begin", "end")).alias("spans")))
    return (documents.join(spans, "owner", "left").select("doc_id", "text", "text_key", "spans")
            .mapInArrow(_strip, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def document_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone."""
    return remove_repeated_text(read_table(spark, folder, "documents")).drop("kept")
