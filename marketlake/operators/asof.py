"""Joining rows to what was known at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def with_latest(rows: DataFrame, known: DataFrame, keys: Sequence[str], at: str, known_at: str,
                chunk: int = HOUR_MS) -> DataFrame:
    """Add to each row the other columns of the latest ``known`` row with equal,
    non-null ``keys`` and ``known_at <= at``, however old it is.

    ``at`` and ``known_at`` are numbers.  Rows without a match, or with a null
    ``at``, get nulls; nulls inside the matching row stay.  ``known_at`` must
    not repeat within a key.

    Both sides are put in order within (keys, chunk of time), so a busy key is
    spread over many tasks.  The last known row of every chunk, one small row
    each, is then handed on to the chunks after it.
    """
    keys = list(keys)
    added = [c for c in known.columns if c not in [*keys, known_at]]
    own = F.struct(*[F.col(c) for c in rows.columns])
    placed = rows.where(F.col(at).isNotNull()).select(*keys, F.col(at).alias("_at"), own.alias("_own"))
    latest = known.select(*keys, F.col(known_at).alias("_at"), F.struct(*added).alias("_known"))
    both = (placed.unionByName(latest, allowMissingColumns=True)
            .withColumn("_chunk", F.floor(F.col("_at") / F.lit(chunk))))
    # At equal times the known row comes first.
    order = Window.partitionBy(*keys, "_chunk").orderBy("_at", F.col("_own").isNotNull())
    found = both.withColumn("_known", F.last("_known", ignorenulls=True).over(order)).where(F.col("_own").isNotNull())

    tails = both.groupBy(*keys, "_chunk").agg(
        F.max_by("_known", F.when(F.col("_known").isNotNull(), F.col("_at"))).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(*keys, "_chunk", F.last("_tail", ignorenulls=True).over(earlier).alias("_tail"))
    joined = (found.join(carried, [*keys, "_chunk"], "left")
              .withColumn("_known", F.coalesce("_known", "_tail")).select("_own.*", "_known.*"))
    return joined.unionByName(rows.where(F.col(at).isNull()), allowMissingColumns=True)
