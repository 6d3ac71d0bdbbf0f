"""Approximate nearest neighbours by inner product over pruned graphs.

Vectors are dealt into shards of bounded size, and every shard gets a directed
graph: a greedy search proposes a vector's neighbours, and relaxed pruning drops
those that a kept neighbour already covers, so the edges point in different
directions.  A query walks each graph with a beam, and the shards' best are
merged.  Scores are inner products of the original vectors in double precision.

An extra dimension gives all vectors of a shard the same length, which turns
the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table

SHARD_VECTORS = 8000
DEGREE, BUILD_BEAM, QUERY_BEAM = 32, 64, 256
#: A candidate is dropped if a kept neighbour is nearer to it by this factor.
RELAXATION = 1.2
AT_ONCE = 256
#: A search expands one in this many points of its beam in each step.
STEP_SHARE = 16
NEIGHBOURS = "query_id long, vec_id long, score double"


class Graph:
    """A robust-pruned graph over distinct vectors."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors ** 2).sum(1)
        extra = np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]
        scale = np.sqrt(norms.max()) or 1.0
        self.points = (np.hstack([vectors, extra]) / scale).astype(np.float32)
        count = len(vectors)
        self.edges = np.full((count, DEGREE), -1, np.int32)
        middle = self.points.mean(0)
        order = np.random.default_rng(3).permutation(count)
        self.start = int(np.argmin(((self.points - middle) ** 2).sum(1)))
        order = np.concatenate([[self.start], order[order != self.start]])
        done = 1
        while done < count:  # every batch at most doubles the graph that it searches
            batch = order[done:min(count, 2 * done, done + AT_ONCE)]
            near, _ = self.search(self.points[batch], BUILD_BEAM)
            self._link(batch, near)
            done += len(batch)

    def search(self, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points met from the start: (places or -1, squared distances)."""
        count, rows = len(targets), np.arange(len(targets))
        places = np.full((count, beam), -1, np.int32)
        far = np.full((count, beam), np.inf, np.float32)
        fresh = np.zeros((count, beam), bool)
        places[:, 0], fresh[:, 0] = self.start, True
        far[:, 0] = ((targets - self.points[self.start]) ** 2).sum(1)
        seen = np.zeros((count, len(self.points)), np.int16)
        seen[:, self.start] = 1
        step = beam // STEP_SHARE
        slots = np.arange(1, step * DEGREE + 1, dtype=np.int16)
        live = rows
        while True:
            ahead = np.where(fresh[live], far[live], np.inf)
            best = np.argpartition(ahead, step - 1, 1)[:, :step]
            open_ = np.isfinite(np.take_along_axis(ahead, best, 1))
            going = open_.any(1)
            live, best, open_ = live[going], best[going], open_[going]
            if not len(live):
                return places, far
            fresh[live[:, None], best] = False
            new = np.where(open_[:, :, None], self.edges[places[live[:, None], best]], -1).reshape(len(live), -1)
            usable = (new >= 0) & (seen[live[:, None], new] == 0)
            # Two expanded points may share a neighbour: the last slot to sign for it keeps it.
            seen[live[:, None], np.where(usable, new, self.start)] = slots
            usable &= seen[live[:, None], new] == slots
            row, slot = np.nonzero(usable)
            between = self.points[new[row, slot]] - targets[live[row]]
            gap = np.full(new.shape, np.inf, np.float32)
            gap[row, slot] = np.einsum("ij,ij->i", between, between)
            joined = np.hstack([far[live], gap])
            pick = np.argpartition(joined, beam - 1, 1)[:, :beam]
            far[live] = np.take_along_axis(joined, pick, 1)
            places[live] = np.take_along_axis(np.hstack([places[live], np.where(usable, new, -1)]), pick, 1)
            fresh[live] = np.take_along_axis(np.hstack([fresh[live], usable]), pick, 1)

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Choose up to DEGREE of each node's candidates, nearest first."""
        near = np.where(near == nodes[:, None], -1, near)
        points = self.points[near]
        far = ((points - self.points[nodes][:, None]) ** 2).sum(2)
        far[near < 0] = np.inf
        length = (points ** 2).sum(2)
        between = length[:, :, None] + length[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        out, rows = np.full((len(nodes), DEGREE), -1, np.int32), np.arange(len(nodes))
        for k in range(DEGREE):
            best = far.argmin(1)
            found = np.isfinite(far[rows, best])
            if not found.any():
                break
            out[found, k] = near[rows, best][found]
            covered = RELAXATION ** 2 * between[rows, best] <= far
            far[covered] = np.inf
            far[rows, best] = np.inf
        return out

    def _link(self, batch: np.ndarray, near: np.ndarray) -> None:
        self.edges[batch] = self._prune(batch, near)
        rows, slots = np.nonzero(self.edges[batch] >= 0)
        sources, targets = batch[rows], self.edges[batch][rows, slots]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        nodes, firsts, counts = np.unique(targets, return_index=True, return_counts=True)
        wide = np.full((len(nodes), DEGREE + int(counts.max(initial=0))), -1, np.int32)
        wide[:, :DEGREE] = self.edges[nodes]
        wide[np.repeat(np.arange(len(nodes)), counts),
             DEGREE + np.arange(len(targets)) - np.repeat(firsts, counts)] = sources
        full = (wide >= 0).sum(1) > DEGREE
        loose = np.flatnonzero(~full)
        self.edges[nodes[loose]] = -np.sort(-wide[loose], 1)[:, :DEGREE]
        for start in range(0, int(full.sum()), AT_ONCE):
            part = np.flatnonzero(full)[start:start + AT_ONCE]
            self.edges[nodes[part]] = self._prune(nodes[part], wide[part])


class Shard:
    """Vectors of one shard, equal ones together, with their graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.distinct, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort([ids, group.ravel()])
        self.ids = ids[order]
        self.firsts = np.searchsorted(group.ravel()[order], np.arange(len(self.distinct) + 1))
        self.graph = Graph(self.distinct)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, count: int):
        """(query, vector, score) of each query's ``count`` best, its own id left out."""
        width = self.distinct.shape[1]
        queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
        for start in range(0, len(queries), AT_ONCE):
            part = queries[start:start + AT_ONCE]
            # A query's length changes no order, but a unit query keeps distances well apart.
            unit = part / np.linalg.norm(part, axis=1, keepdims=True).clip(1e-300)
            found, _ = self.graph.search(np.pad(unit, ((0, 0), (0, 1))).astype(np.float32), QUERY_BEAM)
            for query_id, query, near in zip(query_ids[start:start + AT_ONCE], part, found):
                near = near[near >= 0]
                scores = self.distinct[near] @ query
                sizes = self.firsts[near + 1] - self.firsts[near]
                ids = self.ids[np.repeat(self.firsts[near] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                scores = np.repeat(scores, sizes)
                scores, ids = scores[ids != query_id], ids[ids != query_id]
                best = np.lexsort([ids, -scores])[:count]
                yield query_id, ids[best], scores[best]


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20,
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Each query's ``count`` nearest of ``vectors`` (both ``vec_id, embedding``).

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller id, a query's own id left out.  Vectors that are null or zero or
    hold a null or non-finite number take no part, nor do rows without id; an
    id that repeats counts once, with its smallest vector.  Shorter vectors are
    filled up with zeros.
    """
    def usable(rows: DataFrame) -> DataFrame:
        sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                       " and exists(embedding, x -> x != 0)")
        return (rows.where("vec_id is not null and embedding is not null").where(sound)
                .groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))

    base = usable(vectors)
    shards = max(1, -(-base.count() // shard_vectors))
    # Of equal vectors only the smallest ids can be among the nearest.
    equal = Window.partitionBy("_key", "embedding").orderBy("vec_id")
    base = (base.withColumn("_key", F.xxhash64("embedding")).withColumn("_copy", F.row_number().over(equal))
            .where(F.col("_copy") <= count + 1)
            .select(F.pmod("_key", F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "vec_id", "embedding"))
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                   F.lit(1).alias("asks"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's vectors come first, then its queries in batches."""
        number, held, shard = None, [], None
        for batch in batches:
            key = batch.column("shard").to_numpy().astype(np.int64) * 2 + batch.column("asks").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                part, own = batch.slice(start, stop - start), int(key[start]) // 2
                if own != number:
                    number, held, shard = own, [], None
                if not key[start] % 2:
                    held.append((part.column("vec_id").to_numpy(), part.column("embedding")))
                    continue
                if shard is None and held:
                    joined = pa.chunked_array([x[1] for x in held]).combine_chunks()
                    shard = Shard(np.concatenate([x[0] for x in held]), _matrix(joined))
                    held = []
                if shard is None:
                    continue
                for query, ids, scores in shard.nearest(part.column("vec_id").to_numpy(),
                                                        _matrix(part.column("embedding")), count):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)],
                                                     names=["query_id", "vec_id", "score"])

    found = (base.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(search, NEIGHBOURS))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
