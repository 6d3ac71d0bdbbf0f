"""Jobs that find gaps and faults in the stored feed and fill missing bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.columns import utc_date
from marketlake.operators import quality
from marketlake.session import new_output_dir
from marketlake.sources import history, tables


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Missing minutes, resent rows, bad prices and late arrivals per symbol
    and day of both feeds, to choose the days worth repairing."""
    return (quality.audit_rows(tables.ticks(spark, folder), "ticker", "price")
            .unionAll(quality.audit_rows(tables.candles(spark, folder), "kline", "close")))


_AUDIT = """
SELECT '{kind}' AS kind, nullif(symbol, '') AS symbol, CAST(make_timestamp(event_ms * 1000) AS DATE) AS trade_date,
       count(*) AS rows, count(*) - count(DISTINCT CAST(r AS VARCHAR)) AS repeated_rows,
       count(DISTINCT event_ms // 60000) AS minutes,
       count(*) FILTER (WHERE NOT coalesce(p > 0 AND p < CAST('infinity' AS DOUBLE), false)) AS bad_prices,
       count(*) FILTER (WHERE CAST(left(ingested_at, 10) AS DATE) > CAST(make_timestamp(event_ms * 1000) AS DATE))
           AS late_rows
FROM (SELECT t.symbol, t.event_ms, t.ingested_at, t.{price} AS p, r
      FROM {table} t, LATERAL (SELECT struct_pack({values}) AS r))
WHERE symbol IS NOT NULL GROUP BY ALL
"""


def _audit_sql(kind: str, table: str, price: str, columns: str) -> str:
    return _AUDIT.format(kind=kind, table=table, price=price,
                         values=", ".join(f"{c} := t.{c}" for c in columns.split()))


AUDIT_HISTORY_SQL = " UNION ALL ".join(f"({part})" for part in (
    _audit_sql("ticker", "ticks", "price",
               "kind symbol price open high low volume quote_volume change_pct event_ms ingested_at"),
    _audit_sql("kline", "candles", "close",
               "kind symbol bar_interval open_ms close_ms open high low close volume is_closed trade_count event_ms"
               " ingested_at")))


def fill_missing_candles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Complete the one-minute bars with bars built from ticks, and write them
    partitioned by symbol, then date.  Returns the bars as read back."""
    path = out_dir or new_output_dir(spark, "complete-candles")
    bars = quality.complete_candles(tables.candles(spark, folder), tables.ticks(spark, folder))
    dated = bars.withColumn("trade_date", utc_date("open_ms"))
    history.write_history(dated, path)
    return history.read_history(spark, path, dated.schema).drop("trade_date")


FILL_MISSING_CANDLES_SQL = """
WITH u AS (SELECT *, row_number() OVER (PARTITION BY symbol, open_ms
                                        ORDER BY event_ms DESC NULLS LAST, seq DESC) AS age
           FROM candles WHERE is_closed AND symbol != '' AND open_ms IS NOT NULL),
m AS (SELECT symbol, event_ms // 60000 * 60000 AS open_ms, price,
             CAST(event_ms AS HUGEINT) * 1000000000000 + seq AS place
      FROM ticks WHERE symbol != '' AND event_ms IS NOT NULL AND price > 0 AND price < CAST('infinity' AS DOUBLE))
SELECT symbol, open_ms, open, high, low, close, volume, trade_count, 'feed' AS source FROM u WHERE age = 1
UNION ALL
SELECT symbol, open_ms, arg_min(price, place), max(price), min(price), arg_max(price, place), NULL, NULL, 'ticks'
FROM m WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.symbol = m.symbol AND u.open_ms = m.open_ms) GROUP BY 1, 2
"""
