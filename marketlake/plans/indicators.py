"""Indicator jobs: sliding price statistics and RSI over the histories, and
the market dashboard panels built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import indicators, reports
from marketlake.operators.asof import with_latest
from marketlake.session import new_output_dir
from marketlake.sources import tables


def sliding_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows every 30 s: mean, max, min price, mean volume,
    tick count and sample volatility per symbol."""
    return indicators.sliding_price_stats(indicators.timed_ticks(tables.ticks(spark, folder)))


def sliding_rsi(spark: SparkSession, folder: str, period: int = 14) -> DataFrame:
    """RSI over 14-minute windows every minute of closed candles."""
    closed = indicators.timed_closed_candles(tables.candles(spark, folder))
    return indicators.sliding_rsi(closed, period)


def panel_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """RSI per symbol over time with its display band."""
    return sliding_rsi(spark, folder).select(
        "symbol", "window_start", "rsi", indicators.rsi_band("rsi").alias("band"))


def panel_sma(spark: SparkSession, folder: str, pairs: Sequence[str] = ("QUVAUSD",)) -> DataFrame:
    """Five-minute moving average price series for the chosen pairs.  The
    pair filter is applied before windowing, so it reaches the scan."""
    ticks = tables.ticks(spark, folder).where(F.col("symbol").isin(list(pairs)))
    stats = indicators.sliding_price_stats(indicators.timed_ticks(ticks))
    return stats.select("symbol", "window_end", "sma_5m")


def extreme_move_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each pump or dump tick with the moving average, volatility and RSI that
    were known at that moment: those of the symbol's latest windows that had
    ended by then.  Later ticks and candles never change a row."""
    path = new_output_dir(spark, "move-context")

    def stored(windows: DataFrame, name: str) -> DataFrame:
        # Read twice by the join; working them out is the costly part.
        windows.write.parquet(f"{path}/{name}")
        return spark.read.schema(windows.schema).parquet(f"{path}/{name}")

    stats = sliding_price_stats(spark, folder).select(
        "symbol", F.unix_millis("window_end").alias("_end"), "sma_5m", "volatility_5m",
        F.col("window_end").alias("stats_at"))
    ended = F.col("window_start") + F.expr("INTERVAL 14 MINUTES")
    rsi = sliding_rsi(spark, folder).select("symbol", F.unix_millis(ended).alias("_end"), "rsi", ended.alias("rsi_at"))
    moves = reports.extreme_move_events(tables.ticks(spark, folder))
    for known, name in ((stats, "stats"), (rsi, "rsi")):
        moves = with_latest(moves, stored(known, name), ["symbol"], "event_ms", "_end")
    return moves


_TICK_WINDOWS = """
WITH t AS (SELECT symbol, event_ms, price, volume FROM ticks
           WHERE symbol IS NOT NULL AND event_ms IS NOT NULL{extra}),
w AS (SELECT t.*, (event_ms // 30000) * 30000 - r.i * 30000 AS ws
      FROM t CROSS JOIN (SELECT range AS i FROM range(10)) r)
SELECT symbol, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 300000) * 1000) AS window_end,
       avg(price) AS sma_5m, max(price) AS max_5m, min(price) AS min_5m,
       avg(volume) AS avg_vol_5m, count(*) AS num_ticks, stddev_samp(price) AS volatility_5m
FROM w WHERE ws <= event_ms AND event_ms < ws + 300000 GROUP BY symbol, ws
"""

SLIDING_PRICE_STATS_SQL = _TICK_WINDOWS.format(extra="")

PANEL_SMA_SQL = f"""
SELECT symbol, window_end, sma_5m FROM ({_TICK_WINDOWS.format(extra=" AND symbol IN ('QUVAUSD')")})
"""

_RSI = """
WITH c AS (SELECT symbol, event_ms, close,
                  coalesce(greatest(close - open, 0), 0) AS gain,
                  coalesce(greatest(open - close, 0), 0) AS loss
           FROM candles WHERE symbol IS NOT NULL AND event_ms IS NOT NULL AND is_closed),
w AS (SELECT c.*, (event_ms // 60000) * 60000 - r.i * 60000 AS ws
      FROM c CROSS JOIN (SELECT range AS i FROM range(14)) r),
a AS (SELECT symbol, ws, avg(gain) AS avg_gain, avg(loss) AS avg_loss, avg(close) AS avg_close
      FROM w WHERE ws <= event_ms AND event_ms < ws + 840000 GROUP BY symbol, ws),
r AS (SELECT *, avg_gain / (avg_loss + 1e-10) AS rs FROM a),
x AS (SELECT symbol, make_timestamp(ws * 1000) AS window_start, avg_gain, avg_loss, avg_close, rs,
             100 - 100 / (1 + rs) AS rsi FROM r)
"""

SLIDING_RSI_SQL = _RSI + """
SELECT *, coalesce(rsi > 70, false) AS overbought, coalesce(rsi < 30, false) AS oversold FROM x
"""

PANEL_RSI_SQL = _RSI + """
SELECT symbol, window_start, rsi,
       CASE WHEN rsi >= 70 THEN '70_and_above' WHEN rsi >= 30 THEN '30_to_70'
            WHEN rsi IS NOT NULL THEN 'below_30' END AS band
FROM x
"""

EXTREME_MOVE_CONTEXT_SQL = f"""
WITH m AS (SELECT symbol, event_ms, seq, price, change_pct,
                  CASE WHEN change_pct > 3 THEN 'PUMP' ELSE 'DUMP' END AS direction,
                  make_timestamp(event_ms * 1000) AS at
           FROM ticks WHERE symbol IS NOT NULL AND NOT isnan(change_pct) AND abs(change_pct) > 3),
s AS ({SLIDING_PRICE_STATS_SQL}),
r AS (SELECT symbol, rsi, window_start + INTERVAL 14 MINUTE AS rsi_at FROM ({SLIDING_RSI_SQL}))
SELECT m.symbol, event_ms, seq, price, change_pct, direction, sma_5m, volatility_5m, window_end AS stats_at, rsi, rsi_at
FROM m ASOF LEFT JOIN s ON m.symbol = s.symbol AND m.at >= s.window_end
       ASOF LEFT JOIN r ON m.symbol = r.symbol AND m.at >= r.rsi_at
"""
