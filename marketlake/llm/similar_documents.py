"""Near-duplicate documents by an n-gram Jaccard join over a MinHash forest.

A text is the set of its runs of five words.  Its MinHash signature is read as
a path through several prefix tries; texts that share a long enough prefix in
any trie are compared.  The prefix starts at full depth and is shortened until
pairs at the threshold are found with the target recall.

Texts that meet are gathered into candidate groups, and within a group every
pair is compared exactly, as a product of matrices, one bounded block of texts
against another.  So no link is lost to a cap, and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.words import hash_words, mix, text_slices
from marketlake.session import new_output_dir
from marketlake.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
TRIES, DEPTH = 16, 8
#: Shingles of the texts that one comparison task holds at most (but for a
#: single text that has more).
BLOCK_SHINGLES = 1 << 20
#: Texts that meet in one comparison task at most; its memory grows with their square.
BLOCK_TEXTS = 1 << 12
SIGNED = "doc_id long, text_id long, n_shingles long, prefixes array<long>"


def prefix_length(threshold: float, recall: float, tries: int = TRIES, depth: int = DEPTH) -> int:
    """The longest prefix that finds pairs at ``threshold`` with ``recall``."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** tries < recall:
        depth -= 1
    return depth


def shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes, first one of each row): a short text is one shingle."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    place = np.arange(starts[-1]) - np.repeat(starts[:-1] - offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    out = np.zeros(len(place), np.uint64)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    for i in range(SHINGLE_WORDS):
        out = mix(out + np.where(place + i < ends, padded[place + i], np.uint64(0)) + np.uint64(i + 1))
    return out, starts


def text_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in order, and where each row starts."""
    values, starts = shingles(*hash_words(column))
    parts = [np.unique(values[a:b]) for a, b in zip(starts, starts[1:])]
    sizes = [len(p) for p in parts]
    return (np.concatenate(parts) if parts else values), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def set_ids(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set of shingles."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(7)), out=sums[1:])
    return mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def sign_documents(documents: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """Set id, size and trie prefixes of every text; no id and prefixes without a word."""
    depth = prefix_length(threshold, recall)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(5).integers(0, 1 << 63, (TRIES, depth), np.uint64) * np.uint64(2) + np.uint64(1)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                values, starts = text_sets(batch.column("text"))
                used = np.flatnonzero(np.diff(starts))
                prefixes = np.zeros((len(used), TRIES), np.uint64)
                for trie in range(TRIES) if len(used) else ():
                    for factor in factors[trie]:
                        least = np.minimum.reduceat((values * factor) >> np.uint64(20), starts[used])
                        prefixes[:, trie] = mix(prefixes[:, trie] + least + np.uint64(trie))
                ends = np.concatenate([[0], np.cumsum(np.diff(starts) > 0)]) * TRIES
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(set_ids(values, starts), mask=np.diff(starts) == 0),
                     pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(prefixes.view(np.int64).ravel()))],
                    names=["doc_id", "text_id", "n_shingles", "prefixes"])

    return documents.select("doc_id", "text").mapInArrow(run, SIGNED)


def linked_pairs(values: np.ndarray, starts: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows' sets reach the threshold: a matrix of booleans."""
    count, sizes = len(starts) - 1, np.diff(starts)
    rows = np.repeat(np.arange(count), sizes)
    _, column, seen = np.unique(values, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((count, count), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(max(256, (1 << 22) // max(count, 1)), max(columns, 1))
    for first in range(0, columns, width):
        low, high = np.searchsorted(column, [first, first + width])
        part = np.zeros((count, width), np.float32)
        part[rows[low:high], column[low:high] - first] = 1
        common += part @ part.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _compare(threshold: float):
    kinds = pa.schema([("text_id", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        """Count each text's links in this block and name one linked text."""
        first = table.column("part").to_numpy() == table.column("one")[0].as_py()
        within = table.column("one")[0].as_py() == table.column("other")[0].as_py()
        ids, copies = table.column("text_id").to_numpy(), table.column("copies").to_numpy()
        links = linked_pairs(*text_sets(table.column("text").combine_chunks()), threshold)
        np.fill_diagonal(links, False)
        if not within:
            links &= first[:, None] != first[None, :]
        root = np.arange(len(ids))
        while True:  # the smallest place reachable over links
            new = np.minimum(root, np.where(links, root[None, :], len(ids)).min(1, initial=len(ids)))
            if (new == root).all():
                break
            root = new
        return pa.Table.from_arrays([pa.array(ids), pa.array(links @ copies), pa.array(ids[root])], schema=kinds)

    return run


def group_similar(documents: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """Near-duplicate groups of ``documents`` (``doc_id, text``).

    Returns a row for each document: ``doc_id``, ``text_id`` (equal for equal
    sets of shingles), ``class_id`` (smallest doc_id of the group that links
    connect) and ``n_links`` (other documents at or above the threshold, equal
    ones included).  A document without a word has no ``text_id`` and no links
    and is a class of its own.  Repeated rows count as copies; a text under
    five words is one shingle.
    """
    spark = documents.sparkSession
    path = new_output_dir(spark, "similar-documents")
    sign_documents(documents, threshold, recall).write.parquet(f"{path}/signed")
    every = spark.read.schema(SIGNED).parquet(f"{path}/signed")
    signed = every.where("text_id is not null")
    texts = signed.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                          F.max("n_shingles").alias("n_shingles"))
    ends = signed.select("text_id", F.explode("prefixes").alias("prefix"))
    shared = (ends.groupBy("prefix").agg(F.min("text_id").alias("least"), F.max("text_id").alias("most"))
              .where("least < most").select("prefix", "least"))
    met = ends.join(shared, "prefix").where("text_id != least").select("text_id", "least")
    groups = connected_components(met)
    members = groups.unionAll(groups.select("parent", "parent").distinct()).toDF("text_id", "group")
    members = members.join(texts, "text_id")
    # A group too large for one task is cut into parts, and each two parts meet once.
    fill = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)
    cuts = members.groupBy("group").agg(F.when(fill > 1, F.ceil(2 * fill)).otherwise(1).cast("int").alias("parts"))
    blocks = (members.join(cuts, "group")
              .withColumn("part", F.expr("cast(pmod(xxhash64(text_id), parts) as int)"))
              .withColumn("_met", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("group", "doc_id", "text_id", "copies", "part",
                      F.least("part", "_met").alias("one"), F.greatest("part", "_met").alias("other")))
    wanted = documents.select("doc_id", "text").join(texts.join(members.select("text_id"), "text_id")
                                                     .select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = with_text_id(wanted).dropDuplicates(["text_id"]).select("text_id", "text")
    compared = (blocks.join(chosen, "text_id").select("group", "one", "other", "part", "text_id", "copies", "text")
                .groupBy("group", "one", "other")
                .applyInArrow(_compare(threshold), "text_id long, links long, linked long"))
    compared.write.parquet(f"{path}/links")
    links = spark.read.schema("text_id long, links long, linked long").parquet(f"{path}/links")
    classes = connected_components(links.select("text_id", "linked"))
    known = (texts.join(classes.toDF("text_id", "root"), "text_id", "left")
             .withColumn("root", F.coalesce("root", "text_id"))
             .join(links.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id", "left"))
    least = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = known.join(least, "root").select(
        "text_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    wordless = every.where("text_id is null").select(
        "doc_id", "text_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return (signed.select("doc_id", "text_id").join(known, "text_id")
            .select("doc_id", "text_id", "class_id", "n_links").unionByName(wordless))


def with_text_id(documents: DataFrame) -> DataFrame:
    """Add the id of each text's set of shingles; null without a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                values, starts = text_sets(batch.column("text"))
                ids = pa.array(set_ids(values, starts), mask=np.diff(starts) == 0)
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "text_id"])

    documents = documents.drop("text_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{schema}, text_id long")


def keep_one_of_each(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Of every near-duplicate group only the document with the smallest id.

    Documents without a word all stay.  Where rows repeat an id within a group,
    one of them stays.  All columns are kept.
    """
    found = group_similar(documents, threshold)
    keepers = (found.where("doc_id = class_id").groupBy("class_id", "doc_id").agg(F.min("text_id").alias("text_id"))
               .select("doc_id", "text_id"))
    marked = with_text_id(documents)
    kept = marked.join(keepers, ["doc_id", "text_id"], "left_semi").dropDuplicates(["doc_id", "text_id"])
    return kept.unionByName(marked.where("text_id is null")).select(*documents.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return group_similar(read_table(spark, folder, "documents"))
