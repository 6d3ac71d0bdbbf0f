"""Research jobs over the stored ticks and candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import research
from marketlake.plans import indicators
from marketlake.plans.market import ROLLUP_HOURLY_CANDLES_SQL
from marketlake.session import new_output_dir
from marketlake.sources import tables


def score_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Pumps and dumps found from the prices themselves: each tick's change
    against the tick before and within five minutes."""
    return research.score_price_moves(tables.ticks(spark, folder))


SCORE_PRICE_MOVES_SQL = """
WITH t AS (SELECT DISTINCT symbol, event_ms, seq, price FROM ticks
           WHERE event_ms IS NOT NULL AND symbol != '' AND price > 0 AND price < CAST('infinity' AS DOUBLE)),
c AS (SELECT *, 100 * (price / lag(price) OVER (PARTITION BY symbol ORDER BY event_ms, seq) - 1) AS change_prev_pct,
             100 * (price / arg_min(price, CAST(event_ms AS HUGEINT) * 1000000000000 + seq) OVER (
                 PARTITION BY symbol ORDER BY event_ms RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW) - 1) AS change_5m_pct
      FROM t)
SELECT symbol, event_ms, seq, price, change_prev_pct, change_5m_pct,
       CASE WHEN change_5m_pct > 3 THEN 'PUMP' WHEN change_5m_pct < -3 THEN 'DUMP' END AS direction
FROM c
"""


def symbol_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which trading pairs move together: the correlation of their hourly price changes."""
    return research.symbol_correlations(tables.candles(spark, folder))


SYMBOL_CORRELATIONS_SQL = f"""
WITH b AS (SELECT symbol, hour_start, close / open - 1 AS change FROM ({ROLLUP_HOURLY_CANDLES_SQL})
           WHERE symbol != '' AND open > 0 AND open < CAST('infinity' AS DOUBLE)
             AND close > 0 AND close < CAST('infinity' AS DOUBLE))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM b a JOIN b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def backtest_rsi_signals(spark: SparkSession, folder: str) -> DataFrame:
    """How prices moved 15, 60 and 240 minutes after each RSI signal began."""
    ended = F.unix_millis("window_start") + 14 * research.MINUTE_MS
    starts = (research.signal_starts(indicators.sliding_rsi(spark, folder))
              .select("symbol", "signal", ended.alias("at_ms")))
    # The join reads the signals twice; working them out is the costly part.
    path = new_output_dir(spark, "rsi-signals")
    starts.write.parquet(path)
    prices = research.closing_prices(tables.candles(spark, folder))
    return research.signal_returns(spark.read.schema(starts.schema).parquet(path), prices)


BACKTEST_RSI_SIGNALS_SQL = f"""
WITH r AS ({indicators.SLIDING_RSI_SQL}),
f AS (SELECT symbol, 'overbought' AS signal, window_start FROM r WHERE overbought AND symbol != ''
      UNION ALL SELECT symbol, 'oversold', window_start FROM r WHERE oversold AND symbol != ''),
s AS (SELECT symbol, signal, epoch_ms(window_start) + 840000 AS t FROM f
      WHERE NOT EXISTS (SELECT 1 FROM f e WHERE e.symbol = f.symbol AND e.signal = f.signal
                        AND e.window_start = f.window_start - INTERVAL 1 MINUTE)),
p AS (SELECT symbol, event_ms, arg_max(close, seq) AS close FROM candles
      WHERE is_closed AND close > 0 AND close < CAST('infinity' AS DOUBLE) AND event_ms IS NOT NULL GROUP BY 1, 2),
h AS (SELECT s.*, m AS horizon_min, t + m * 60000 AS later FROM s, (SELECT unnest([15, 60, 240]) AS m)),
j AS (SELECT h.*, a.close AS base, CASE WHEN b.event_ms >= t THEN b.close END AS price
      FROM h ASOF LEFT JOIN p a ON h.symbol = a.symbol AND h.t > a.event_ms
             ASOF LEFT JOIN p b ON h.symbol = b.symbol AND h.later > b.event_ms)
SELECT symbol, signal, horizon_min, count(*) AS signals, count(price / base) AS evaluated,
       avg(100 * (price / base - 1)) AS mean_return_pct,
       avg(CASE WHEN price / base IS NULL THEN NULL WHEN signal = 'overbought' THEN CAST(price < base AS INT)
                ELSE CAST(price > base AS INT) END) AS hit_rate
FROM j GROUP BY 1, 2, 3
"""
