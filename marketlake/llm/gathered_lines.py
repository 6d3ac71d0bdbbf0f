"""Groups of near-identical lines, signed and compared in Arrow batches.

An alternative to the grouping in ``fuzzy_lines``, with the same rule: lines are
linked if their sets of five-character shingles are similar enough.  It needs
Python on the executors and takes a fraction of the time and shuffle.

MinHash signatures over the shingles are cut into bands, and the lines of a band
gather around the one with the smallest id.  All lines that gather around one
line are compared exactly, as a product of matrices, so no list of pairs is
made; a gathering too large for one task is cut into parts, and each two parts
meet once.  The links join lines into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.fuzzy_lines import SHINGLE, THRESHOLD, only_ids
from marketlake.llm.similar_documents import linked_pairs
from marketlake.llm.words import MULTIPLIER, mix, text_slices
from marketlake.session import new_output_dir

#: Bands of rows: 0.99 of the pairs just above the threshold share a band.
BANDS, ROWS = 17, 6
#: Lines that meet in one comparison at most; its memory grows with their square.
BLOCK_LINES = 1 << 11
#: UTF-16 bytes that are hashed at once.
BLOCK_BYTES = 1 << 19
UNITS = "encode(line, 'UTF-16LE') AS units"


def line_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the run of SHINGLE characters at every place, each line's first run, the end of its runs).

    The column holds lines in UTF-16; a line shorter than a run is one run.
    """
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 2
    units = np.frombuffer(column.buffers()[2] or b"", np.uint16, int(offsets[-1]))[offsets[0]:]
    starts, sizes = (offsets[:-1] - offsets[0]).astype(np.int64), np.diff(offsets)
    units = np.concatenate([units, np.zeros(SHINGLE, np.uint16)]).astype(np.uint64) + np.uint64(1)
    hashes = np.zeros(len(units) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        hashes = hashes * np.uint64(MULTIPLIER) + units[i:len(hashes) + i]
    short = np.flatnonzero(sizes < SHINGLE)
    alone = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE):
        alone = alone * np.uint64(MULTIPLIER) + np.where(i < sizes[short], units[starts[short] + i], np.uint64(0))
    hashes[starts[short]] = alone
    return mix(hashes), starts, starts + np.maximum(sizes - SHINGLE + 1, 1)


def line_bands(lines: DataFrame) -> DataFrame:
    """``line_id, bands`` of every line (``line_id, line``, none empty); some repeated lines are left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.random.default_rng(11).integers(0, 1 << 32, (BANDS, ROWS), np.uint32)
        for whole in batches:
            whole = whole.take(pa.array(np.unique(whole.column("line_id").to_numpy(), return_index=True)[1]))
            for batch in text_slices(whole, "units", BLOCK_BYTES):
                hashes, starts, ends = line_shingles(batch.column("units"))
                hashes = (hashes >> np.uint64(32)).astype(np.uint32)
                edges = np.stack([starts, ends], 1).ravel()
                bands = np.empty((len(batch), BANDS), np.uint64)
                for band in range(BANDS):
                    bands[:, band] = band
                    for mask in masks[band]:
                        least = np.minimum.reduceat(hashes ^ mask, edges)[::2]
                        bands[:, band] = mix(bands[:, band] * np.uint64(MULTIPLIER) + least)
                places = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("line_id"), pa.ListArray.from_arrays(places, pa.array(bands.view(np.int64).ravel()))],
                    names=["line_id", "bands"])

    return lines.selectExpr("line_id", UNITS).mapInArrow(sign, "line_id long, bands array<long>")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``key`` so that no key is parted."""
    held, last = [], None
    for batch in batches:
        keys = batch.column("key").to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or keys[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Name one linked line for every line that has any in its group."""
        for table in whole_groups(batches):
            sets = []
            for batch in table.combine_chunks().to_batches():
                for part in text_slices(batch, "units", BLOCK_BYTES):
                    hashes, starts, ends = line_shingles(part.column("units"))
                    sets += [np.unique(hashes[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            keys, ids = table.column("key").to_numpy(), table.column("line_id").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            nodes, parents = [], []
            for a, b in zip(cuts, cuts[1:]):
                links = linked_pairs(np.concatenate(sets[a:b]), np.cumsum([0, *map(len, sets[a:b])]), threshold)
                root = np.arange(b - a)
                while True:  # the smallest place reachable over links
                    new = np.minimum(root, np.where(links, root[None, :], b - a).min(1))
                    if (new == root).all():
                        break
                    root = new
                joined = np.flatnonzero(root != np.arange(b - a))
                nodes.append(ids[a + joined])
                parents.append(ids[a + root[joined]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(parents))],
                                             names=["node", "parent"])

    return run


def line_groups(lines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``node, parent``: lines that links join to another, with their group's smallest id."""
    spark = lines.sparkSession
    path = f"{new_output_dir(spark, 'fuzzy-lines')}/members"
    band = Window.partitionBy("band")
    (line_bands(lines).select("line_id", F.explode("bands").alias("band"))
     .select("line_id", F.min("line_id").over(band).alias("hub"), F.max("line_id").over(band).alias("_most"))
     .where("hub < _most").select("hub", "line_id").distinct().write.parquet(path))
    members = spark.read.schema("hub long, line_id long").parquet(path)
    cuts = members.groupBy("hub").agg(F.count("*").alias("n")).select(
        "hub", F.expr(f"if(n > {BLOCK_LINES}, ceil(2 * n / {BLOCK_LINES}), 1)").cast("int").alias("parts"))
    blocks = (members.join(cuts, "hub").withColumn("part", F.expr("cast(pmod(xxhash64(line_id), parts) as int)"))
              .withColumn("_met", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("line_id", F.xxhash64("hub", F.least("part", "_met"), F.greatest("part", "_met")).alias("key")))
    texts = only_ids(lines, members.select("line_id").distinct())
    links = (blocks.join(texts, "line_id").selectExpr("key", "line_id", UNITS)
             .repartition("key").sortWithinPartitions("key").mapInArrow(_compare(threshold), "node long, parent long"))
    return connected_components(links)
