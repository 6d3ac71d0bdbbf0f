"""The best documents for each text of a query set, by weighted shared terms.

The search never scores all documents.  Within a shard of documents every
term has a list of its documents, highest impact first.  A query reads its
lists from the top in growing steps and keeps an interval for the score of
each document: what was read so far, and that plus the next impact of each
list in which the document has not turned up.  Documents whose upper end falls
below the k-th best lower end drop out; reading goes on until the intervals of
all that remain have closed (no random access).  A document lies in one shard
only, so the best of all shards hold the best of the corpus.

Terms are runs of ASCII letters, digits and non-ASCII characters with only A-Z
lower-cased, known by 64-bit hashes.  Queries are taken in blocks, so what a
task is sent does not grow with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.words import hash_words, text_slices
from marketlake.session import new_output_dir
from marketlake.sources.tables import read_table

# Bytes of query text in one pass over the documents, and list entries searched at once.
BLOCK_BYTES = 4 << 20
SHARD_ENTRIES = 2_000_000
FIRST_STEP = 64
INDEX = ("doc_ids array<long>, sizes array<long>, rows array<int>, terms array<int>, counts array<int>")
NO_ID = (1 << 63) - 1


def _lists(column: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.array(column, kind))


def count_terms(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """How often each document holds each of ``terms`` (sorted hashes).  A row
    describes a run of documents: ids, terms in all, and (document, term, count)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, first = hash_words(part.column("text"), ascii_case=True)
                sizes = np.diff(first)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                pairs = np.repeat(np.arange(len(sizes)), sizes)[known] * len(terms) + place[known]
                pairs, counts = np.unique(pairs, return_counts=True)
                ids = part.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [_lists(ids, pa.int64()), _lists(sizes, pa.int64()), _lists(pairs // len(terms), pa.int32()),
                     _lists(pairs % len(terms), pa.int32()), _lists(counts, pa.int32())],
                    names=["doc_ids", "sizes", "rows", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(count, INDEX)


def _spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of several ranges, and the range of each."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owner


def best_in_lists(documents: np.ndarray, impacts: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                  size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of ``0 .. size - 1`` with the highest sums, ties to the smaller one.

    List ``i`` is ``starts[i]:stops[i]`` of ``documents`` and ``impacts``, highest
    impact first, each document at most once.  Returns documents and exact sums.
    """
    lower, alive = np.zeros(size, np.int64), np.ones(size, bool)
    at, step = starts.copy(), FIRST_STEP
    seen, seen_in = np.empty(0, np.int64), np.empty(0, np.int64)
    open_lists = np.ones(len(starts), bool)
    while True:
        upto = np.where(open_lists, np.minimum(at + step, stops), at)
        places, owner = _spans(at, upto)
        at, step = upto, step * 2
        useful = alive[documents[places]]
        places, owner = places[useful], owner[useful]
        np.add.at(lower, documents[places], impacts[places])
        seen, seen_in = np.append(seen, documents[places]), np.append(seen_in, owner)
        following = np.where(at < stops, impacts[np.minimum(at, len(impacts) - 1)], 0)
        # What a document may still gain: the next impact of each list without it.
        gain = np.full(size, following.sum())
        np.subtract.at(gain, seen, following[seen_in])
        if size > k:
            alive &= lower + gain >= np.partition(lower, size - k)[size - k]
        alive &= lower + gain > 0
        left = np.flatnonzero(alive)
        if not gain[left].any():
            break
        kept = alive[seen]
        seen, seen_in = seen[kept], seen_in[kept]
        # A list in which all remaining documents turned up has nothing more to tell.
        open_lists = np.bincount(seen_in, minlength=len(starts)) < len(left)
    best = left[np.lexsort([left, -lower[left]])][:k]
    return best, lower[best]


def _search(shard: list[dict[str, np.ndarray]], queries: list[np.ndarray], weights: np.ndarray, total: int,
            words: int, k: int) -> pa.RecordBatch:
    before = np.cumsum([0] + [len(run["doc_ids"]) for run in shard[:-1]])
    rows = np.concatenate([run["rows"] + start for run, start in zip(shard, before)])
    ids, sizes, terms, counts = (np.concatenate([run[c] for run in shard]).astype(np.int64)
                                 for c in ("doc_ids", "sizes", "terms", "counts"))
    order = np.argsort(ids, kind="stable")  # the smaller number then has the smaller id
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    long = 10 + 90 * sizes * total // max(words, 1)
    impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * long[rows]))
    order_entries = np.lexsort([-impacts, terms])
    documents, impacts, terms = number[rows][order_entries], impacts[order_entries], terms[order_entries]
    found = []
    for query, own in enumerate(queries):
        starts, stops = np.searchsorted(terms, own), np.searchsorted(terms, own, side="right")
        if len(documents) and (stops > starts).any():
            best, scores = best_in_lists(documents, impacts, starts, stops, len(ids), k)
            found.append((np.full(len(best), query), ids[order[best]], scores))
    columns = [np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found) if found else [()] * 3)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])


def _search_block(documents: DataFrame, texts: list[str], k: int) -> DataFrame:
    spark = documents.sparkSession
    hashes, first = hash_words(pa.array(texts, pa.string()), ascii_case=True)
    terms = np.unique(hashes)
    queries = [np.unique(np.searchsorted(terms, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
    path = new_output_dir(spark, "term-counts")
    count_terms(documents, terms if len(terms) else np.zeros(1, np.uint64)).write.parquet(path)
    index = spark.read.schema(INDEX).parquet(path)
    sizes = F.col("sizes")
    total, words = index.select(
        F.coalesce(F.sum(F.size(F.filter(sizes, lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()
    weights = np.zeros(max(len(terms), 1), np.int64)
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, documents_with in held.toLocalIterator():  # a row for each term of this block
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * documents_with + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, entries = [], 0
        for batch in batches:
            for row in range(len(batch)):
                run = {c: batch.column(c)[row].values.to_numpy() for c in batch.schema.names}
                shard.append(run)
                entries += len(run["rows"]) + len(run["doc_ids"])
                if entries >= SHARD_ENTRIES:
                    yield _search(shard, queries, weights, total, words, k)
                    shard, entries = [], 0
        if shard:
            yield _search(shard, queries, weights, total, words, k)

    return index.mapInArrow(search, "query long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank all ``documents`` (``doc_id, text``) for each row of ``items`` (``item_id, text``).

    With N documents that have a term, L terms in all of them, n terms in a
    document, df documents holding a term and tf its count in one, a shared
    term adds ``floor(1000 ln((2N+2) / (2df+1))) * (10^9 tf div (1000 tf + 8m))``
    where ``m = 10 + 90nN div L``.  Returns ``item_id, rank, doc_id, score``: at
    most ``k`` documents with a score above 0, equal scores by ``doc_id``.

    Null and empty texts hold no term: such items get no row and such
    documents are never found.  Repeated items are answered each, repeated
    documents count each; a null ``doc_id`` comes after all others.  Other
    columns are ignored.
    """
    spark = documents.sparkSession
    path = new_output_dir(spark, "ranked-search")

    def answer(block: list, number: int) -> None:
        found = _search_block(documents, [text for _, text in block], k)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                      items.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "query")
         .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
         .write.parquet(f"{path}/block={number}"))

    block, held, number = [], 0, 0
    for item in items.select("item_id", F.coalesce("text", F.lit(""))).toLocalIterator():
        block.append(tuple(item))
        held += len(item[1])
        if held >= BLOCK_BYTES:
            answer(block, number)
            block, held, number = [], 0, number + 1
    if block or not number:
        answer(block, number)
    return spark.read.parquet(path).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
