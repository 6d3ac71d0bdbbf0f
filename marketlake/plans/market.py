"""Market report jobs: tick and candle histories to report tables.

Each job takes the session and the folder holding the input tables and
returns the report as a DataFrame.  The reports read the stored ticks or
candles as the partitioned history shows them (an empty symbol reads back as
null).  Beside each job is a DuckDB query that states the same result in
plain SQL; the test suite checks the two against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import bar_time, shown_symbol, utc_date
from marketlake.operators import exporter, metrics, reports
from marketlake.operators.feed import select_symbols
from marketlake.operators.indicators import candle_sma
from marketlake.plans import indicators as _ind
from marketlake.sources import tables
from marketlake.streaming.jobs import symbol_counters

# Shared SQL fragments: UTC date and hour of an epoch-millisecond time.
_DATE = "cast(make_timestamp(event_ms * 1000) as date)"
_HOUR = "hour(make_timestamp(event_ms * 1000))"
_SYMBOL = "nullif(symbol, '')"


def daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily min, max, mean and population deviation of price, and tick count."""
    return reports.daily_price_stats(tables.ticks(spark, folder))


DAILY_PRICE_STATS_SQL = f"""
SELECT {_SYMBOL} AS symbol, {_DATE} AS trade_date,
       min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean,
       stddev_pop(price) AS price_stddev, count(*) AS tick_count
FROM ticks WHERE symbol IS NOT NULL GROUP BY 1, 2
"""


def hourly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean and largest absolute 24-hour change."""
    return reports.hourly_change(tables.ticks(spark, folder))


HOURLY_CHANGE_SQL = f"""
SELECT {_SYMBOL} AS symbol, {_DATE} AS trade_date, {_HOUR} AS hour,
       avg(change_pct) FILTER (WHERE NOT isnan(change_pct)) AS change_mean,
       max(abs(change_pct)) FILTER (WHERE NOT isnan(change_pct)) AS change_max_abs
FROM ticks WHERE symbol IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sums of reported base and quote volume."""
    return reports.daily_volume(tables.ticks(spark, folder))


DAILY_VOLUME_SQL = f"""
SELECT {_SYMBOL} AS symbol, {_DATE} AS trade_date,
       sum(volume) AS volume_total, sum(quote_volume) AS quote_volume_total
FROM ticks WHERE symbol IS NOT NULL GROUP BY 1, 2
"""


def price_volume_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Pearson correlation of price and reported volume."""
    return reports.price_volume_corr(tables.ticks(spark, folder))


_CORR = """covar_pop(price, volume) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL)
       / nullif(stddev_pop(price) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL)
              * stddev_pop(volume) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL), 0)"""

PRICE_VOLUME_CORR_SQL = f"""
SELECT {_SYMBOL} AS symbol, {_DATE} AS trade_date, {_CORR} AS corr_price_volume
FROM ticks WHERE symbol IS NOT NULL GROUP BY 1, 2
"""


def daily_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics, volume sums and correlation in one daily row."""
    return reports.daily_symbol_summary(tables.ticks(spark, folder))


DAILY_SYMBOL_SUMMARY_SQL = f"""
SELECT {_SYMBOL} AS symbol, {_DATE} AS trade_date,
       min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean,
       stddev_pop(price) AS price_stddev, count(*) AS tick_count,
       sum(volume) AS volume_total, sum(quote_volume) AS quote_volume_total,
       {_CORR} AS corr_price_volume
FROM ticks WHERE symbol IS NOT NULL GROUP BY 1, 2
"""


def extreme_move_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick beyond three percent of 24-hour change, as PUMP or DUMP."""
    return reports.extreme_move_events(tables.ticks(spark, folder))


EXTREME_MOVE_EVENTS_SQL = """
SELECT symbol, event_ms, seq, price, change_pct,
       CASE WHEN change_pct > 3 THEN 'PUMP' ELSE 'DUMP' END AS direction
FROM ticks
WHERE symbol IS NOT NULL AND NOT isnan(change_pct) AND (change_pct > 3 OR change_pct < -3)
"""


def recent_extreme_moves(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest pump or dump ticks."""
    return reports.recent_extreme_moves(tables.ticks(spark, folder))


RECENT_EXTREME_MOVES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_ms DESC NULLS LAST, {_SYMBOL} ASC NULLS FIRST,
                                        seq ASC) AS INTEGER) AS rank,
       {_SYMBOL} AS symbol, ingested_at, price, change_pct,
       CASE WHEN change_pct > 3 THEN 'PUMP' ELSE 'DUMP' END AS direction
FROM ticks
WHERE symbol IS NOT NULL AND NOT isnan(change_pct) AND (change_pct > 3 OR change_pct < -3)
ORDER BY rank LIMIT 50
"""


def busiest_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 closed candles with the most trades."""
    return reports.busiest_candles(tables.candles(spark, folder))


_BAR_TIME = "strftime(make_timestamp(open_ms * 1000), '%Y-%m-%d %H:%M:%S')"

BUSIEST_CANDLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trade_count DESC NULLS LAST, {_SYMBOL} ASC NULLS FIRST,
                                        open_ms ASC NULLS FIRST, seq ASC) AS INTEGER) AS rank,
       {_SYMBOL} AS symbol, {_DATE} AS trade_date, {_BAR_TIME} AS bar_time,
       open, high, low, close, volume, trade_count
FROM candles WHERE symbol IS NOT NULL AND is_closed
ORDER BY rank LIMIT 20
"""


def rollup_hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars per symbol from the final one-minute bars."""
    return reports.hourly_candles(tables.candles(spark, folder))


ROLLUP_HOURLY_CANDLES_SQL = """
WITH u AS (SELECT *, row_number() OVER (PARTITION BY symbol, open_ms
                                        ORDER BY event_ms DESC NULLS LAST, seq DESC) AS age
           FROM candles WHERE is_closed AND symbol IS NOT NULL AND open_ms IS NOT NULL),
b AS (SELECT *, CASE WHEN NOT isnan(high) THEN high END AS h, CASE WHEN NOT isnan(low) THEN low END AS l,
             CASE WHEN NOT isnan(volume) THEN volume END AS v FROM u WHERE age = 1)
SELECT symbol, make_timestamp((open_ms // 3600000) * 3600000000) AS hour_start,
       arg_min_null(open, open_ms) AS open, max(h) AS high, min(l) AS low, arg_max_null(close, open_ms) AS close,
       sum(v) AS volume, cast(sum(trade_count) AS BIGINT) AS trade_count, count(*) AS bars
FROM b GROUP BY 1, 2
"""


def candle_sma20(spark: SparkSession, folder: str, ordered: bool = False) -> DataFrame:
    """Twenty-bar moving average of close over closed candles; ``ordered``
    sorts by symbol and bar time."""
    closed = reports.closed_candles(tables.candles(spark, folder))
    out = (candle_sma(closed, bars=20)
           .select(shown_symbol("symbol").alias("symbol"),
                   utc_date("event_ms").alias("trade_date"),
                   bar_time("open_ms").alias("bar_time"),
                   "open_ms", "seq", "close", F.col("sma").alias("sma_20")))
    if ordered:
        out = out.orderBy(F.col("symbol").asc_nulls_first(), F.col("open_ms").asc_nulls_first(),
                          "seq")
    return out


CANDLE_SMA20_SQL = f"""
SELECT {_SYMBOL} AS symbol, {_DATE} AS trade_date, {_BAR_TIME} AS bar_time, open_ms, seq, close,
       avg(close) OVER (PARTITION BY symbol ORDER BY open_ms ASC NULLS FIRST, seq
                        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20
FROM candles WHERE symbol IS NOT NULL AND is_closed
"""


def select_watched_ticks(spark: SparkSession, folder: str,
                         list_name: str = "default") -> DataFrame:
    """Ticks of the pairs on the configured watchlist."""
    return select_symbols(tables.ticks(spark, folder), tables.watchlist(spark, folder),
                          list_name=list_name)


SELECT_WATCHED_TICKS_SQL = """
WITH watched AS (
  SELECT DISTINCT lower(trim(pair, ' \t')) AS pair FROM watchlist
  WHERE list_name = 'default' AND pair IS NOT NULL AND trim(pair, ' \t') <> '')
SELECT t.* FROM ticks t
WHERE lower(trim(t.symbol, ' \t')) IN (SELECT pair FROM watched)
"""


# ---------------------------------------------------------------------------
# Gauges and counters recomputed from the histories and logs.

def latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price gauge: each symbol's price at its latest tick (greatest event time, then seq)."""
    return metrics.latest_price(tables.ticks(spark, folder))


_LATEST = """
SELECT symbol, {v}, event_ms, seq FROM (
  SELECT symbol, {v}, event_ms, seq,
         row_number() OVER (PARTITION BY symbol ORDER BY event_ms DESC NULLS LAST, seq DESC) AS r
  FROM ticks WHERE symbol IS NOT NULL) WHERE r = 1
"""

LATEST_PRICE_SQL = _LATEST.format(v="price")


def latest_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Volume gauge: each symbol's rolling 24-hour volume at its latest tick."""
    return metrics.latest_volume(tables.ticks(spark, folder))


LATEST_VOLUME_SQL = _LATEST.format(v="volume")


def tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Processed-records counter: ticks per symbol, repeats counted."""
    return metrics.tick_counts(tables.ticks(spark, folder))


TICK_COUNTS_SQL = "SELECT symbol, count(*) AS ticks FROM ticks WHERE symbol IS NOT NULL GROUP BY 1"


def move_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pump and dump counter: flagged ticks per symbol and direction."""
    return metrics.move_counts(tables.ticks(spark, folder))


MOVE_COUNTS_SQL = """
SELECT symbol, CASE WHEN change_pct > 3 THEN 'pump' ELSE 'dump' END AS direction, count(*) AS moves
FROM ticks
WHERE symbol IS NOT NULL AND NOT isnan(change_pct) AND (change_pct > 3 OR change_pct < -3)
GROUP BY 1, 2
"""


def message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered and failed sends per topic and symbol, from the send log."""
    return metrics.message_counts(tables.deliveries(spark, folder))


MESSAGE_COUNTS_SQL = """
SELECT topic, symbol, count(*) FILTER (WHERE ok) AS delivered,
       count(*) FILTER (WHERE NOT ok) AS failed
FROM deliveries GROUP BY 1, 2
"""


def send_latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative send-latency histogram per topic, with sum and count."""
    return metrics.send_latency_histogram(tables.deliveries(spark, folder))


SEND_LATENCY_HISTOGRAM_SQL = """
WITH b(le, bound) AS (VALUES ('0.001', 0.001::double), ('0.005', 0.005), ('0.01', 0.01),
                             ('0.05', 0.05), ('0.1', 0.1), ('0.5', 0.5), ('1', 1.0),
                             ('+Inf', 'infinity'::double)),
obs AS (SELECT topic, latency_s FROM deliveries WHERE ok AND latency_s IS NOT NULL),
g AS (SELECT DISTINCT topic FROM deliveries)
SELECT g.topic, b.le,
       (SELECT count(*) FROM obs WHERE obs.topic = g.topic AND obs.latency_s <= b.bound) AS bucket_count,
       (SELECT coalesce(sum(latency_s), 0) FROM obs WHERE obs.topic = g.topic) AS obs_sum,
       (SELECT count(*) FROM obs WHERE obs.topic = g.topic) AS obs_count
FROM g CROSS JOIN b
"""


def batch_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative duration histogram of non-empty tick micro-batches per run."""
    return metrics.batch_duration_histogram(tables.stream_batches(spark, folder))


BATCH_DURATION_HISTOGRAM_SQL = """
WITH b(le, bound) AS (VALUES ('0.005', 0.005::double), ('0.01', 0.01), ('0.025', 0.025),
                             ('0.05', 0.05), ('0.075', 0.075), ('0.1', 0.1), ('0.25', 0.25),
                             ('0.5', 0.5), ('0.75', 0.75), ('1', 1.0), ('2.5', 2.5), ('5', 5.0),
                             ('7.5', 7.5), ('10', 10.0), ('+Inf', 'infinity'::double)),
obs AS (SELECT run_id, duration_s FROM stream_batches WHERE query = 'ticks' AND rows > 0),
g AS (SELECT DISTINCT run_id FROM stream_batches WHERE query = 'ticks')
SELECT g.run_id, b.le,
       (SELECT count(*) FROM obs WHERE obs.run_id = g.run_id AND obs.duration_s <= b.bound) AS bucket_count,
       (SELECT coalesce(sum(duration_s), 0) FROM obs WHERE obs.run_id = g.run_id) AS obs_sum,
       (SELECT count(*) FROM obs WHERE obs.run_id = g.run_id) AS obs_count
FROM g CROSS JOIN b
"""


def feed_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed connection errors per connection label (comma-joined pairs)."""
    return metrics.feed_error_counts(tables.feed_errors(spark, folder))


FEED_ERROR_COUNTS_SQL = """
SELECT array_to_string(symbols, ',') AS pairs_label, count(*) AS errors FROM feed_errors GROUP BY 1
"""


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches run, non-empty batches, rows and last batch id per run."""
    return metrics.batch_counts(tables.stream_batches(spark, folder))


BATCH_COUNTS_SQL = """
SELECT run_id, query, count(*) AS batches, count(*) FILTER (WHERE rows > 0) AS non_empty_batches,
       sum(rows) AS rows_total, max(batch_id) AS max_batch_id
FROM stream_batches GROUP BY 1, 2
"""


def delivery_latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p95 of successful send latency per topic (rank error under 1%)."""
    return metrics.delivery_latency_p95(tables.deliveries(spark, folder))


def export_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared metric as labelled samples, computed from the stored data."""
    return exporter.all_samples(
        symbol_counters(tables.ticks(spark, folder)), tables.candles(spark, folder), tables.deliveries(spark, folder),
        tables.feed_errors(spark, folder), tables.stream_batches(spark, folder))


def _samples_sql(metric: str, source: str, value: str, **labels: str) -> str:
    pairs = " || ',' || ".join(f"""'"{name}":' || to_json(coalesce({column}, ''))"""
                               for name, column in sorted(labels.items()))
    text = f"'{{' || {pairs} || '}}'" if labels else "'{}'"
    return f"SELECT '{metric}' AS metric, {text} AS labels, cast({value} AS DOUBLE) AS value FROM ({source})"


_LE = "CASE WHEN le = '+Inf' THEN le ELSE cast(cast(le AS DOUBLE) AS VARCHAR) END"
_SENDS = f"SELECT * FROM ({SEND_LATENCY_HISTOGRAM_SQL}) WHERE obs_count > 0"
_DURATIONS = " UNION ALL ".join(
    f"SELECT '{le}' AS le, count(*) FILTER (WHERE duration_s <= '{le.strip('+')}'::DOUBLE) AS bucket_count, "
    "coalesce(sum(duration_s), 0) AS obs_sum, count(*) AS obs_count FROM stream_batches WHERE query = 'ticks' AND rows > 0"
    for le in metrics.DEFAULT_BOUNDS)
# The average at the last row of each symbol, and the first window that holds its last candle.
_LAST_SMA = """SELECT symbol, avg(close) AS sma_20 FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_ms DESC NULLS LAST, seq DESC) AS age
  FROM candles WHERE is_closed AND symbol IS NOT NULL) WHERE age <= 20 GROUP BY 1"""
_LAST_RSI = f"""SELECT w.symbol, min_by(w.rsi, w.window_start) AS rsi
FROM ({_ind.SLIDING_RSI_SQL}) w JOIN (SELECT symbol, make_timestamp(max(event_ms) * 1000) AS newest FROM candles
                                      WHERE is_closed AND symbol IS NOT NULL GROUP BY 1) c ON w.symbol = c.symbol
WHERE w.window_start <= c.newest AND c.newest < w.window_start + INTERVAL 14 MINUTE GROUP BY 1"""

EXPORT_METRICS_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _samples_sql("market_precio_actual", LATEST_PRICE_SQL, "price", par="symbol"),
    _samples_sql("spark_precio_actual", LATEST_PRICE_SQL, "price", par="symbol"),
    _samples_sql("market_volumen_24h", LATEST_VOLUME_SQL, "volume", par="symbol"),
    _samples_sql("spark_registros_total", TICK_COUNTS_SQL, "ticks", par="symbol"),
    _samples_sql("spark_pump_dump_alertas_total", MOVE_COUNTS_SQL, "moves", par="symbol", tipo="direction"),
    _samples_sql("producer_mensajes_total", f"SELECT * FROM ({MESSAGE_COUNTS_SQL}) WHERE delivered > 0", "delivered",
                 par="symbol", topic="topic"),
    _samples_sql("producer_errores_ws_total", FEED_ERROR_COUNTS_SQL, "errors", par="pairs_label"),
    _samples_sql("producer_kafka_latency_seconds_bucket", _SENDS, "bucket_count", le=_LE, topic="topic"),
    *[_samples_sql(f"producer_kafka_latency_seconds_{part}", f"{_SENDS} AND le = '+Inf'", f"obs_{part}", topic="topic")
      for part in ("sum", "count")],
    _samples_sql("spark_microbatches_total", f"SELECT * FROM ({_DURATIONS}) WHERE le = '+Inf'", "obs_count"),
    _samples_sql("spark_batch_duration_seconds_bucket", _DURATIONS, "bucket_count", le=_LE),
    *[_samples_sql(f"spark_batch_duration_seconds_{part}", f"SELECT * FROM ({_DURATIONS}) WHERE le = '+Inf'", f"obs_{part}")
      for part in ("sum", "count")],
    _samples_sql("spark_sma20", _LAST_SMA, "sma_20", par="symbol"),
    _samples_sql("spark_rsi", _LAST_RSI, "rsi", par="symbol"),
]) + ") WHERE value IS NOT NULL"
