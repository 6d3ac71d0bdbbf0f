"""Finding and filling gaps in the stored feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import shown_symbol, utc_date
from marketlake.operators.metrics import arrival_order
from marketlake.operators.reports import final_bars
from marketlake.operators.research import MINUTE_MS, is_price, priced_ticks


def audit_rows(rows: DataFrame, kind: str, price: str) -> DataFrame:
    """Per symbol and UTC date: rows, repeats, minutes covered, unusable prices
    and rows that arrived on a later date.

    Rows repeat each other when all columns but ``seq`` are equal.  They are
    told apart by two 64-bit hashes of their values, which keeps the shuffle
    small, and summed up by minute first, so a busy day is spread over many tasks.
    """
    values = [c for c in rows.columns if c != "seq"]
    # Hashes skip nulls, so the places of the nulls are hashed as well.
    content = [F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in values)), *values]
    arrived = utc_date(F.unix_millis(F.expr("try_cast(ingested_at AS timestamp)")))
    day = utc_date("event_ms")
    marked = rows.where(F.col("symbol").isNotNull()).select(
        shown_symbol("symbol").alias("symbol"), day.alias("trade_date"),
        F.floor(F.col("event_ms") / F.lit(MINUTE_MS)).alias("minute"),
        F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit(1), *content).alias("h2"),
        (~F.coalesce(is_price(price), F.lit(False))).cast("long").alias("bad"),
        F.coalesce(arrived > day, F.lit(False)).cast("long").alias("late"))
    different = (marked.groupBy("symbol", "trade_date", "minute", "h1", "h2")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"), F.sum("late").alias("late")))
    minutes = (different.groupBy("symbol", "trade_date", "minute")
               .agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeated"),
                    F.sum("bad").alias("bad"), F.sum("late").alias("late")))
    return (minutes.groupBy("symbol", "trade_date")
            .agg(F.sum("n").alias("rows"), F.sum("repeated").alias("repeated_rows"), F.count("minute").alias("minutes"),
                 F.sum("bad").alias("bad_prices"), F.sum("late").alias("late_rows"))
            .select(F.lit(kind).alias("kind"), "*"))


def complete_candles(candles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Final one-minute bars, and bars built from ticks for minutes without one.

    ``source`` is ``feed`` or ``ticks``.  Bars from ticks have no volume and no
    trade count, as ticks carry running totals only.  Both sides are aggregated
    on the keys that then join them, so nothing is shuffled twice.
    """
    feed = final_bars(candles.where(F.col("symbol") != "")).withColumn("source", F.lit("feed"))
    start = F.col("event_ms") - F.pmod("event_ms", F.lit(MINUTE_MS))
    built = (priced_ticks(ticks).groupBy("symbol", start.alias("open_ms"))
             .agg(F.min_by("price", arrival_order()).alias("open"), F.max("price").alias("high"),
                  F.min("price").alias("low"), F.max_by("price", arrival_order()).alias("close"))
             .join(feed.select("symbol", "open_ms"), ["symbol", "open_ms"], "left_anti")
             .withColumn("source", F.lit("ticks")))
    return feed.unionByName(built, allowMissingColumns=True)
