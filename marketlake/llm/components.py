"""Connected components of a large graph by distributed union-find.

Each round hangs every neighbour of a node on the smallest id around it, first
from larger to smaller neighbours and then the other way round.  Trees shrink
to stars within a few rounds, roughly the logarithm of the longest chain.  No
node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_output_dir

EDGE = "node long, parent long"


def _hang(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang a node's larger (or all smaller) neighbours on the smallest id around it."""
    if both_ways:
        around = edges.unionAll(edges.select("parent", "node").toDF("node", "parent"))
        least = around.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
        return (around.where("parent > node").join(least, "node")
                .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (edges.join(least, "node").where("parent != least")
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return moved.unionAll(least.toDF("node", "parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, parent``: for every node with a link, the smallest node of its component.

    ``edges`` has two columns of 64-bit ids in any order; repeated edges, loops
    and nulls do no harm.  The smallest node itself has no row.  Every round is
    written to the shared folder, so a lost executor costs at most one round.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    tidy = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    folder, done, state = new_output_dir(spark, "components"), 0, None
    while True:
        path = f"{folder}/{done}"
        tidy.distinct().write.parquet(path)
        stored = spark.read.schema(EDGE).parquet(path)
        now = tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent")),
                               F.sum(F.col("parent").cast("decimal(20,0)"))).first())
        if now == state or not now[0]:
            return stored
        state, done = now, done + 1
        tidy = _hang(_hang(stored, True), False)
