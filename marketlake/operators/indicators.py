"""Technical indicators: sliding price statistics, RSI and bar moving averages.

The sliding statistics are event-time window aggregates, so the same
functions serve batch DataFrames and streams (add a watermark for streams).
The bar moving average is a row-count window; it is computed per symbol and
day so that a symbol with a large share of the bars is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import event_time, step_band

# RSI thresholds and the epsilon that keeps RS finite on windows without losses.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
RSI_EPSILON = 1e-10

# Display bands of the RSI panel: the highest step not above the value.
RSI_BANDS = [(0.0, "below_30"), (30.0, "30_to_70"), (70.0, "70_and_above")]


def timed_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that can be placed in time: a symbol and an event time."""
    return (ticks.where(F.col("symbol").isNotNull() & F.col("event_ms").isNotNull())
            .withColumn("event_time", event_time("event_ms")))


def sliding_price_stats(ticks: DataFrame, size: str = "5 minutes",
                        slide: str = "30 seconds") -> DataFrame:
    """Per symbol and epoch-aligned sliding window: mean, max and min price,
    mean volume, tick count and sample standard deviation of price.

    ``ticks`` must carry ``event_time`` (see ``timed_ticks``).  Spark expands
    each row into its windows and aggregates partially before the shuffle,
    so the shuffled size is windows per task, not rows times windows.
    """
    return (ticks.groupBy("symbol", F.window("event_time", size, slide).alias("w"))
            .agg(F.avg("price").alias("sma_5m"),
                 F.max("price").alias("max_5m"),
                 F.min("price").alias("min_5m"),
                 F.avg("volume").alias("avg_vol_5m"),
                 F.count(F.lit(1)).alias("num_ticks"),
                 F.stddev_samp("price").alias("volatility_5m"))
            .select("symbol", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "sma_5m", "max_5m", "min_5m",
                    "avg_vol_5m", "num_ticks", "volatility_5m"))


def timed_closed_candles(candles: DataFrame) -> DataFrame:
    """Final bar updates with a symbol and an update time."""
    return (candles.where(F.col("symbol").isNotNull() & F.col("event_ms").isNotNull()
                          & (F.col("is_closed") == F.lit(True)))
            .withColumn("event_time", event_time("event_ms")))


def gain_loss(candles: DataFrame) -> DataFrame:
    """Split close - open into non-negative gain and loss; null gives 0 for both."""
    change = F.col("close") - F.col("open")
    return (candles.withColumn("gain", F.coalesce(F.greatest(change, F.lit(0.0)), F.lit(0.0)))
            .withColumn("loss", F.coalesce(F.greatest(-change, F.lit(0.0)), F.lit(0.0))))


def sliding_rsi(candles: DataFrame, period: int = 14) -> DataFrame:
    """RSI over ``period``-minute windows sliding every minute.

    Plain means of gain and loss over the window's closed bars (not Wilder's
    smoothing), RS = G / (L + 1e-10), RSI = 100 - 100 / (1 + RS).  A flat
    window gives RSI 0 and counts as oversold.  ``candles`` must be closed
    candles with ``event_time`` (see ``timed_closed_candles``).
    """
    g = (gain_loss(candles)
         .groupBy("symbol", F.window("event_time", f"{period} minutes", "1 minute").alias("w"))
         .agg(F.avg("gain").alias("avg_gain"), F.avg("loss").alias("avg_loss"),
              F.avg("close").alias("avg_close")))
    rs = F.col("avg_gain") / (F.col("avg_loss") + F.lit(RSI_EPSILON))
    return (g.select("symbol", F.col("w.start").alias("window_start"), "avg_gain", "avg_loss",
                     "avg_close", rs.alias("rs"))
            .withColumn("rsi", F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("rs")))
            .withColumn("overbought", F.coalesce(F.col("rsi") > F.lit(RSI_OVERBOUGHT), F.lit(False)))
            .withColumn("oversold", F.coalesce(F.col("rsi") < F.lit(RSI_OVERSOLD), F.lit(False))))


def rsi_band(rsi: str = "rsi", bands: Sequence[tuple[float, str]] = RSI_BANDS) -> F.Column:
    return step_band(rsi, bands)


# Candles with no bar open time sort before all others; they form one chunk
# ahead of every real day.
_FIRST_CHUNK = -(1 << 62)


def candle_sma(closed: DataFrame, bars: int = 20, value: str = "close",
               chunk_ms: int = 86_400_000) -> DataFrame:
    """Mean of ``value`` over each row and the ``bars - 1`` rows before it,
    per symbol in (open_ms nulls first, seq) order, adding column ``sma``.

    A plain window over the symbol would sort a whole symbol in one task.
    Instead rows are split into (symbol, day) chunks:

    1. Inside a chunk, a bounded row window gives the final answer for every
       row that has ``bars - 1`` predecessors in its own chunk, and also the
       row's position.
    2. Chunk sizes (one small row per symbol and day) give each chunk's
       offset in the symbol's global order.
    3. Only the first ``bars - 1`` rows of a chunk need earlier rows.  Those
       heads, together with the last ``bars - 1`` rows of every chunk, are
       matched by global row index with an equi-join and averaged.
    """
    k = bars - 1
    order = [F.col("open_ms").asc_nulls_first(), F.col("seq").asc()]
    chunk = F.coalesce(F.floor(F.col("open_ms") / F.lit(chunk_ms)).cast("long"),
                       F.lit(_FIRST_CHUNK))
    w = Window.partitionBy("symbol", "_chunk").orderBy(*order)
    local = (closed.withColumn("_chunk", chunk)
             .withColumn("_pos", F.row_number().over(w))
             .withColumn("sma", F.avg(value).over(w.rowsBetween(-k, 0))))

    sizes = local.groupBy("symbol", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = (local.join(offsets, ["symbol", "_chunk"])
              .withColumn("_idx", F.col("_offset") + F.col("_pos")))

    done = placed.where((F.col("_pos") > F.lit(k)) | (F.col("_offset") == F.lit(0)))
    heads = placed.where((F.col("_pos") <= F.lit(k)) & (F.col("_offset") > F.lit(0)))
    # Rows that some head can reach: a head itself or one of the last k rows
    # of its chunk.  Each serves the k + 1 indexes idx .. idx + k.
    pool = (placed.where((F.col("_pos") <= F.lit(k)) | (F.col("_pos") > F.col("_n") - F.lit(k)))
            .select("symbol", F.explode(F.sequence(F.col("_idx"), F.col("_idx") + F.lit(k)))
                    .alias("_idx"), F.col(value).alias("_v")))
    fixed = (heads.drop("sma").join(pool, ["symbol", "_idx"])
             .groupBy(*[c for c in heads.columns if c != "sma"])
             .agg(F.avg("_v").alias("sma")))
    cols = [c for c in closed.columns] + ["sma"]
    return done.select(*cols).unionByName(fixed.select(*cols))
