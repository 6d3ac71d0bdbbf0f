"""Token totals by source, language and tokenizer version, kept up by deltas.

Every batch of changes is reduced to signed totals and committed once.  The
current totals are the sum of all committed deltas, so neither a new document
nor a deletion ever needs a recount of the corpus.

A store is a folder::

    <store>/deltas/<attempt>/     signed totals of one attempt (Parquet)
    <store>/commits/<batch id>    name of the attempt that counts

The commit file is created atomically and never replaced: a batch that is run
again, or raced by a second driver, changes nothing.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_output_dir
from marketlake.sources.tables import read_table

# The split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
GROUP = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "characters", "tokens"]
SCHEMA = "source string, lang string, tokenizer string, documents long, characters long, tokens long"


def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def signed_counts(changes: DataFrame, tokenizer: str = "byte_bpe_50k",
                  tokenizer_dir: str | None = None) -> DataFrame:
    """One row of signed counts per changed document.

    ``changes`` has ``text``, ``source``, ``lang`` and ``sign``: 1 for a new
    document, -1 for a deleted one.  A revised document is two rows, its old
    form with -1 and its new form with 1.  Null texts count as empty, null
    sources and languages form groups of their own, other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, f"{tokenizer}.tiktoken")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        for batch in batches:
            sign = batch.column("sign").cast(pa.int64())
            texts = pc.fill_null(batch.column("text"), "")
            tokens = pa.array((len(encoding.encode_ordinary(x.as_py())) for x in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("source"), batch.column("lang"), pa.array([tokenizer] * len(sign), pa.string()),
                sign, pc.multiply(sign, pc.utf8_length(texts).cast(pa.int64())), pc.multiply(sign, tokens),
            ], names=[*GROUP, *TOTALS])

    return changes.select("text", "source", "lang", "sign").mapInArrow(count, SCHEMA)


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _committed(fs, marker) -> bool:
    # A driver that died while committing leaves an empty file, which counts for nothing.
    return fs.exists(marker) and fs.getFileStatus(marker).getLen() > 0


def commit_batch(spark: SparkSession, store: str, batch_id: str, counts: DataFrame) -> bool:
    """Add a batch of signed counts to the store; False if it was there already.

    The commit file names one set of counts.  If a batch is committed again
    after a failure, or by two drivers at once, one set counts and the others
    are never read.
    """
    if not re.fullmatch(r"[\w.-]+", batch_id):
        raise ValueError(f"a batch id is letters, digits, '_', '.' and '-': {batch_id!r}")
    marker, fs = _path(spark, f"{store}/commits/{batch_id}")
    if _committed(fs, marker):
        return False
    attempt = f"{batch_id}-{uuid.uuid4().hex}"
    (counts.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in TOTALS))
     .coalesce(1).write.parquet(f"{store}/deltas/{attempt}"))
    if _committed(fs, marker):  # another driver committed the same batch meanwhile
        return False
    out = fs.create(marker, True)
    out.write(bytearray(attempt.encode()))
    out.close()
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals; groups whose documents are all deleted are left out."""
    folder, fs = _path(spark, f"{store}/commits")
    attempts = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        stream = fs.open(status.getPath())
        attempts.append(bytes(stream.readAllBytes()).decode())
        stream.close()
    attempts = [a for a in attempts if a]
    if not attempts:
        return spark.createDataFrame([], SCHEMA)
    deltas = spark.read.schema(SCHEMA).parquet(*(f"{store}/deltas/{a}" for a in sorted(attempts)))
    totals = deltas.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in TOTALS))
    return totals.where("documents != 0 or tokens != 0")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the document table into a new store as its first batch; return the totals."""
    store = new_output_dir(spark, "token-totals")
    changes = read_table(spark, folder, "documents").withColumn("sign", F.lit(1))
    commit_batch(spark, store, "initial-load", signed_counts(changes))
    return token_totals(spark, store)
