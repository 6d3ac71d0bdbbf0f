"""Record schemas shared by decoders, writers and catalog tables.

One definition drives the JSON decoders, the history writers and the table
declarations, so the files on disk and the catalog never disagree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A tick: one rolling 24-hour snapshot of a trading pair, as published on the
# ticker topic.  volume and quote_volume are rolling 24-hour totals.
TICK_RECORD = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("ingested_at", T.StringType()),
])

# A candle update: one update of a one-minute OHLCV bar; is_closed marks the
# bar's final update.
CANDLE_RECORD = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("open_ms", T.LongType()),
    T.StructField("close_ms", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("ingested_at", T.StringType()),
])

SEQ = T.StructField("seq", T.LongType())

# Stored ticks and candles carry seq, the arrival order, to break ties.
TICK = T.StructType(TICK_RECORD.fields + [SEQ])
CANDLE = T.StructType(CANDLE_RECORD.fields + [SEQ])

# Histories add event time, the UTC trade date (a partition column) and, for
# ticks, the extreme-move flag.
TICK_HISTORY = T.StructType(TICK.fields + [
    T.StructField("event_time", T.TimestampType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("is_extreme", T.BooleanType()),
])
CANDLE_HISTORY = T.StructType(CANDLE.fields + [
    T.StructField("trade_date", T.DateType()),
])

# Histories are laid out as symbol=/trade_date= folders.
HISTORY_PARTITIONS = ["symbol", "trade_date"]

# Raw frames captured from the trading venue's websocket.
FRAME = T.StructType([
    T.StructField("raw", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

# Keyed broker records, the columns a Kafka source produces.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

METRIC_SAMPLE = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

# Topic names, one per record kind.
TICKER_TOPIC = "market.ticker"
KLINE_TOPIC = "market.kline"


def ddl(schema: T.StructType, exclude: tuple[str, ...] = ()) -> str:
    """Column list for a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in schema.fields if f.name not in exclude)
