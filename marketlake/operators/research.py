"""What prices did: moves between ticks, pairs that move together, and how
signals would have paid.

No step orders a whole symbol in one task.  Rows are put in order within
(symbol, hour), and only one small row for each hour is handed on to later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import col, move_direction
from marketlake.operators.asof import HOUR_MS, with_latest
from marketlake.operators.metrics import arrival_order
from marketlake.operators.reports import closed_candles, hourly_candles

MINUTE_MS = 60_000


def is_price(value: str | Column) -> Column:
    """A finite number above 0.  NaN sorts above infinity, so two comparisons
    suffice, and both reach the Parquet scan."""
    return (col(value) > F.lit(0.0)) & (col(value) < F.lit(float("inf")))


def percent_change(later: str | Column, earlier: str | Column) -> Column:
    return F.lit(100.0) * (col(later) / col(earlier) - F.lit(1.0))


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a symbol, an event time and a usable price."""
    return ticks.where((F.col("symbol") != "") & F.col("event_ms").isNotNull() & is_price("price"))


def score_price_moves(ticks: DataFrame, span_ms: int = 300_000, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Each tick's change in percent against the tick before it and against the
    first tick less than ``span_ms`` older, with the direction of large moves.

    Ticks are ordered by event time, then arrival.  Rows that repeat a ``seq``
    count once; a symbol's first tick has no ``change_prev_pct``.  A tick is
    also dealt to the next chunk of time where ticks within ``span_ms`` of it
    may lie, so ``chunk_ms`` must not be shorter than ``span_ms``.
    """
    if chunk_ms < span_ms:
        raise ValueError("chunk_ms must be at least span_ms")
    placed = (priced_ticks(ticks).select("symbol", "event_ms", "seq", "price", arrival_order().alias("_order"))
              .withColumn("_home", F.expr(f"event_ms div {chunk_ms}")))
    reached = F.coalesce(F.expr(f"try_add(event_ms, {span_ms - 1}L) div {chunk_ms}"), F.col("_home"))
    dealt = placed.withColumn("_chunk", F.explode(F.array_distinct(F.array("_home", reached))))

    chunk = Window.partitionBy("symbol", "_chunk")
    ordered = chunk.orderBy("event_ms", "seq")
    once = (dealt.withColumn("_copy", F.lag("seq").over(ordered).eqNullSafe(F.col("seq")))
            .where(~F.col("_copy")))
    recent = chunk.orderBy("event_ms").rangeBetween(1 - span_ms, 0)
    scored = (once.withColumn("_before", F.lag("price").over(ordered))
              .withColumn("_base", F.min_by("price", "_order").over(recent))
              .where(F.col("_chunk") == F.col("_home")))

    tails = placed.groupBy("symbol", F.col("_home").alias("_chunk")).agg(F.max_by("price", "_order").alias("_tail"))
    carried = tails.withColumn("_tail", F.lag("_tail").over(Window.partitionBy("symbol").orderBy("_chunk")))
    change = percent_change("price", "_base")
    return (scored.join(carried, ["symbol", "_chunk"], "left")
            .select("symbol", "event_ms", "seq", "price",
                    percent_change("price", F.coalesce("_before", "_tail")).alias("change_prev_pct"),
                    change.alias("change_5m_pct"), move_direction(change).alias("direction")))


def symbol_correlations(candles: DataFrame, least_hours: int = 2) -> DataFrame:
    """Pearson correlation of hourly price changes for every two symbols that
    share at least ``least_hours`` hours; null where one of them never varies.

    Only hourly bars are paired, within their hour, so the work is set by the
    number of symbols and hours and not by the number of candles.
    """
    bars = (hourly_candles(candles).where((F.col("symbol") != "") & is_price("open") & is_price("close"))
            .select("hour_start", "symbol", (F.col("close") / F.col("open") - F.lit(1.0)).alias("change")))
    pairs = (bars.toDF("hour_start", "symbol_a", "a").join(bars.toDF("hour_start", "symbol_b", "b"), "hour_start")
             .where("symbol_a < symbol_b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # corr itself fails where a deviation is zero.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (pairs.groupBy("symbol_a", "symbol_b")
            .agg(F.count(F.lit(1)).alias("hours"), F.when(varies, correlation).alias("correlation"))
            .where(F.col("hours") >= least_hours))


def signal_starts(windows: DataFrame, signals: Sequence[str] = ("overbought", "oversold")) -> DataFrame:
    """``symbol, signal, window_start`` of flagged windows whose symbol was not
    flagged alike one minute earlier."""
    flags = F.filter(F.array(*(F.when(F.col(s), F.lit(s)) for s in signals)), lambda s: s.isNotNull())
    # Every flagged window also leaves a mark on the next minute, which then starts nothing.
    marks = F.array(F.struct(F.col("window_start").alias("at"), F.lit(True).alias("own")),
                    F.struct((F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("at"), F.lit(False).alias("own")))
    return (windows.where(F.col("symbol") != "").select("symbol", "window_start", F.explode(flags).alias("signal"))
            .select("symbol", "signal", F.explode(marks).alias("mark"))
            .groupBy("symbol", "signal", F.col("mark.at").alias("window_start"))
            .agg(F.bool_and("mark.own").alias("starts")).where("starts").drop("starts"))


def closing_prices(candles: DataFrame) -> DataFrame:
    """``symbol, known_ms, close, seen_ms``: closes of final updates, one for each time."""
    usable = closed_candles(candles).where(F.col("event_ms").isNotNull() & is_price("close"))
    return (usable.groupBy("symbol", F.col("event_ms").alias("known_ms")).agg(F.max_by("close", "seq").alias("close"))
            .withColumn("seen_ms", F.col("known_ms")))


def signal_returns(starts: DataFrame, prices: DataFrame, horizons: Sequence[int] = (15, 60, 240)) -> DataFrame:
    """How prices moved within each horizon (minutes) after ``starts``.

    ``starts`` has ``symbol, signal, at_ms``, ``prices`` is as from
    ``closing_prices``.  The price at an instant is the latest close before it.
    A start counts as evaluated if it had a price, and a newer one came before
    the horizon ended.  An overbought signal hits when the price fell, an
    oversold one when it rose.
    """
    asked = (starts.withColumn("minutes", F.explode(F.array(F.lit(0), *map(F.lit, horizons))))
             .withColumn("last_ms", F.col("at_ms") + F.col("minutes") * MINUTE_MS - 1))
    found = with_latest(asked, prices, ["symbol"], "last_ms", "known_ms")
    later = F.when(F.col("seen_ms") >= F.col("at_ms"), F.col("close"))
    after = F.array(*(F.struct(F.lit(h).alias("horizon_min"), F.max(F.when(F.col("minutes") == h, later)).alias("price"))
                      for h in horizons))
    each = (found.groupBy("symbol", "signal", "at_ms")
            .agg(F.max(F.when(F.col("minutes") == 0, F.col("close"))).alias("base"), after.alias("after"))
            .select("symbol", "signal", "base", F.inline("after")))
    gain = percent_change("price", "base")
    hit = F.when(F.col("signal") == "overbought", F.col("price") < F.col("base")).otherwise(F.col("price") > F.col("base"))
    return (each.groupBy("symbol", "signal", "horizon_min")
            .agg(F.count(F.lit(1)).alias("signals"), F.count(gain).alias("evaluated"),
                 F.avg(gain).alias("mean_return_pct"), F.avg(hit.cast("double")).alias("hit_rate")))
