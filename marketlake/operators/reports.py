"""Historical market reports over the tick and candle histories.

Every report is a DataFrame transform of built-in aggregates.  Grouped
reports shuffle once on their keys after a map-side partial aggregate, so a
symbol that carries a large share of the rows is combined inside each map
task before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    EXTREME_MOVE_PCT, bar_time, event_time, extreme_candidate, finite, in_range,
    is_extreme, move_direction, shown_symbol, utc_date, utc_hour)
from marketlake.operators.metrics import arrival_order


def enrich_ticks(ticks: DataFrame, threshold: float = EXTREME_MOVE_PCT) -> DataFrame:
    """Add event_time, trade_date and is_extreme to ticks with a symbol.

    Rows without a symbol cannot be keyed or partitioned and are dropped; an
    empty symbol is kept.
    """
    return (ticks.where(F.col("symbol").isNotNull())
            .withColumn("event_time", event_time("event_ms"))
            .withColumn("trade_date", utc_date("event_ms"))
            .withColumn("is_extreme", is_extreme("change_pct", threshold)))


def date_candles(candles: DataFrame) -> DataFrame:
    """Add the UTC trade date of the update time to candles with a symbol."""
    return (candles.where(F.col("symbol").isNotNull())
            .withColumn("trade_date", utc_date("event_ms")))


def as_history(df: DataFrame) -> DataFrame:
    """Show the symbol as the partitioned history does (empty reads as null)."""
    return df.withColumn("symbol", shown_symbol("symbol"))


def _daily_keys(ticks: DataFrame) -> DataFrame:
    return (ticks.where(F.col("symbol").isNotNull())
            .select(shown_symbol("symbol").alias("symbol"),
                    utc_date("event_ms").alias("trade_date"),
                    "price", "volume", "quote_volume", "change_pct", "event_ms"))


def _price_aggs() -> list:
    return [F.min("price").alias("price_min"),
            F.max("price").alias("price_max"),
            F.avg("price").alias("price_mean"),
            F.stddev_pop("price").alias("price_stddev"),
            F.count(F.lit(1)).alias("tick_count")]


def _volume_aggs() -> list:
    return [F.sum("volume").alias("volume_total"),
            F.sum("quote_volume").alias("quote_volume_total")]


def _corr_agg() -> list:
    # Pearson correlation over complete (price, volume) pairs, as population
    # covariance over the product of population deviations.  try_divide turns
    # a zero deviation (constant column or a single pair) into null instead
    # of the divide-by-zero error that corr raises under ANSI mode.
    both = F.col("price").isNotNull() & F.col("volume").isNotNull()
    p = F.when(both, F.col("price"))
    v = F.when(both, F.col("volume"))
    return [F.try_divide(F.covar_pop(p, v),
                         F.stddev_pop(p) * F.stddev_pop(v)).alias("corr_price_volume")]


def _sorted(df: DataFrame, ordered: bool, order: str) -> DataFrame:
    # Reports come unordered unless asked: a global sort is a range shuffle.
    return df.orderBy(*_ORDERS[order]()) if ordered else df


# Sort orders of the printed reports.
_ORDERS = {
    "symbol, date desc": lambda: [F.col("symbol").asc_nulls_first(),
                                  F.col("trade_date").desc_nulls_last()],
    "symbol, date, hour": lambda: [F.col("symbol").asc_nulls_first(),
                                   F.col("trade_date").asc_nulls_first(),
                                   F.col("hour").asc_nulls_first()],
    "date desc": lambda: [F.col("trade_date").desc_nulls_last(), F.col("symbol").asc_nulls_first()],
}


def daily_price_stats(ticks: DataFrame, ordered: bool = False) -> DataFrame:
    """Min, max, mean, population deviation of price and tick count per
    (symbol, trade_date).  Null prices are skipped but still counted.
    ``ordered`` sorts by symbol, then date descending."""
    out = _daily_keys(ticks).groupBy("symbol", "trade_date").agg(*_price_aggs())
    return _sorted(out, ordered, "symbol, date desc")


def hourly_change(ticks: DataFrame, ordered: bool = False) -> DataFrame:
    """Mean 24-hour change and largest absolute change per (symbol, date, hour),
    ignoring null and NaN changes.  ``ordered`` sorts by symbol, date, hour."""
    c = finite("change_pct")
    out = (_daily_keys(ticks)
           .withColumn("hour", utc_hour("event_ms"))
           .groupBy("symbol", "trade_date", "hour")
           .agg(F.avg(c).alias("change_mean"),
                F.max(F.abs(c)).alias("change_max_abs")))
    return _sorted(out, ordered, "symbol, date, hour")


def daily_volume(ticks: DataFrame, ordered: bool = False) -> DataFrame:
    """Sums of the reported base and quote volume per (symbol, trade_date).

    The inputs are rolling 24-hour totals, so the sums are a report figure,
    not traded volume.  ``ordered`` sorts by date descending.
    """
    out = _daily_keys(ticks).groupBy("symbol", "trade_date").agg(*_volume_aggs())
    return _sorted(out, ordered, "date desc")


def price_volume_corr(ticks: DataFrame, ordered: bool = False) -> DataFrame:
    """Daily Pearson correlation of price and reported volume; null when it
    is undefined, never an error.  ``ordered`` sorts by date descending."""
    out = _daily_keys(ticks).groupBy("symbol", "trade_date").agg(*_corr_agg())
    return _sorted(out, ordered, "date desc")


def daily_symbol_summary(ticks: DataFrame) -> DataFrame:
    """All daily figures in one pass: one shuffle instead of three."""
    return (_daily_keys(ticks).groupBy("symbol", "trade_date")
            .agg(*_price_aggs(), *_volume_aggs(), *_corr_agg()))


def extreme_move_events(ticks: DataFrame, threshold: float = EXTREME_MOVE_PCT) -> DataFrame:
    """Every tick whose 24-hour change is beyond the threshold, labelled
    'PUMP' or 'DUMP'.  The test is written so Parquet can push it down."""
    return (ticks.where(F.col("symbol").isNotNull()
                        & extreme_candidate("change_pct", threshold))
            .select("symbol", "event_ms", "seq", "price", "change_pct",
                    move_direction("change_pct", threshold).alias("direction")))


def _ranked(top: DataFrame, order: list) -> DataFrame:
    # ``top`` is already cut to k rows by a limit, so numbering it in one
    # partition moves at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_extreme_moves(ticks: DataFrame, k: int = 50,
                         threshold: float = EXTREME_MOVE_PCT) -> DataFrame:
    """The k newest extreme ticks across all symbols.

    Sort plus limit plans as a top-k (TakeOrderedAndProject): each task keeps
    only its best k rows, so no full sort or single-task gather happens.
    Ties break by symbol, then arrival order.
    """
    order = [F.col("event_ms").desc_nulls_last(), F.col("symbol").asc_nulls_first(),
             F.col("seq").asc()]
    top = (ticks.where(F.col("symbol").isNotNull()
                       & extreme_candidate("change_pct", threshold))
           .select(shown_symbol("symbol").alias("symbol"), "ingested_at", "price",
                   "change_pct", "event_ms", "seq",
                   move_direction("change_pct", threshold).alias("direction"))
           .orderBy(*order).limit(k))
    return _ranked(top, order).select("rank", "symbol", "ingested_at", "price",
                                      "change_pct", "direction")


def closed_candles(candles: DataFrame) -> DataFrame:
    """Final bar updates with a symbol; a null flag is not closed."""
    return candles.where(F.col("symbol").isNotNull() & (F.col("is_closed") == F.lit(True)))


def final_bars(candles: DataFrame) -> DataFrame:
    """One row per (symbol, open_ms): the latest closed update of the bar, by
    event time and then arrival.  Open updates and repeats change nothing."""
    values = ["open", "high", "low", "close", "volume", "trade_count"]
    placed = closed_candles(candles).where(F.col("open_ms").isNotNull()).withColumn("_order", arrival_order())
    return (placed.groupBy("symbol", "open_ms")
            .agg(*[F.max_by(c, "_order").alias(c) for c in values]))


def hourly_candles(candles: DataFrame) -> DataFrame:
    """Roll final one-minute bars up into one bar per symbol and UTC hour.

    The first and last bars are found by aggregates, not by sorting a symbol,
    so a busy one is combined within each task first.  Null and NaN values
    count in ``bars`` alone; missing minutes are not filled.
    """
    hour = F.timestamp_millis(in_range(F.col("open_ms") - F.pmod("open_ms", F.lit(3_600_000))))
    return (final_bars(candles).groupBy("symbol", hour.alias("hour_start"))
            .agg(F.min_by("open", "open_ms").alias("open"), F.max(finite("high")).alias("high"),
                 F.min(finite("low")).alias("low"), F.max_by("close", "open_ms").alias("close"),
                 F.sum(finite("volume")).alias("volume"), F.sum("trade_count").alias("trade_count"),
                 F.count(F.lit(1)).alias("bars")))


def busiest_candles(candles: DataFrame, k: int = 20) -> DataFrame:
    """The k closed candles with the most trades across all symbols, as a
    top-k; ties break by symbol, bar open time and arrival order."""
    order = [F.col("trade_count").desc_nulls_last(), F.col("symbol").asc_nulls_first(),
             F.col("open_ms").asc_nulls_first(), F.col("seq").asc()]
    top = (closed_candles(candles)
           .select(shown_symbol("symbol").alias("symbol"),
                   utc_date("event_ms").alias("trade_date"),
                   bar_time("open_ms").alias("bar_time"),
                   "open", "high", "low", "close", "volume", "trade_count",
                   "open_ms", "seq")
           .orderBy(*order).limit(k))
    return _ranked(top, order).select("rank", "symbol", "trade_date", "bar_time", "open",
                                      "high", "low", "close", "volume", "trade_count")
