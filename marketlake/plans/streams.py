"""Streaming jobs run over stored tables read as streams.

Each job streams a stored table as it would a live feed, runs to the end of
the available input (``availableNow``) and returns what its sink holds.
Outputs and checkpoints go under the shared root unless folders are given.
Running a job again on the same checkpoint and output adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import feed as _feed
from marketlake.plans import indicators as _ind
from marketlake.plans import monitoring as _mon
from marketlake.schemas import CANDLE, FRAME, METRIC_SAMPLE, TICK, TOPIC_RECORD
from marketlake.session import new_output_dir, use_utc
from marketlake.sources import history, streams
from marketlake.streaming import alerts, jobs


def _root(spark: SparkSession, name: str, out_dir: str | None) -> str:
    use_utc(spark)
    return out_dir or new_output_dir(spark, name)


def ingest_tick_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                       available_now: bool = True) -> DataFrame:
    """Ticker records from the broker topic to the tick history."""
    root = _root(spark, "tick-ingest", out_dir)
    jobs.retain_batches(spark)
    records = streams.read_table_stream(spark, folder, "topic_records", TOPIC_RECORD)
    jobs.start_tick_ingest(records, f"{root}/history", f"{root}/checkpoint",
                           available_now=available_now).awaitTermination()
    return history.read_tick_history(spark, f"{root}/history")


def ingest_candle_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                         available_now: bool = True) -> DataFrame:
    """Kline records from the broker topic to the candle history."""
    root = _root(spark, "candle-ingest", out_dir)
    jobs.retain_batches(spark)
    records = streams.read_table_stream(spark, folder, "topic_records", TOPIC_RECORD)
    jobs.start_candle_ingest(records, f"{root}/history", f"{root}/checkpoint",
                             available_now=available_now).awaitTermination()
    return history.read_candle_history(spark, f"{root}/history")


def live_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                available_now: bool = True) -> DataFrame:
    """Both ingest queries together, each with its own checkpoint; then rows
    per (kind, symbol, trade_date) held in each history."""
    root = _root(spark, "live-ingest", out_dir)
    jobs.retain_batches(spark)
    records = streams.read_table_stream(spark, folder, "topic_records", TOPIC_RECORD)
    queries = [
        jobs.start_tick_ingest(records, f"{root}/ticks", f"{root}/checkpoints/ticks",
                               available_now=available_now),
        jobs.start_candle_ingest(records, f"{root}/candles", f"{root}/checkpoints/candles",
                                 available_now=available_now),
    ]
    jobs.run_together(spark, queries, one_shot=available_now)
    parts = [reader(spark, f"{root}/{name}").groupBy("symbol", "trade_date")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(kind).alias("kind"), "symbol", "trade_date", "rows")
             for kind, name, reader in (("ticker", "ticks", history.read_tick_history),
                                        ("kline", "candles", history.read_candle_history))]
    return parts[0].unionByName(parts[1])


def stream_normalize_frames(spark: SparkSession, folder: str, out_dir: str | None = None,
                            available_now: bool = True) -> DataFrame:
    """Frames as a stream to tick rows, candle rows and rejects (one parse
    per micro-batch); returns the tick rows."""
    root = _root(spark, "frame-stream", out_dir)
    frames = streams.read_table_stream(spark, folder, "feed_frames", FRAME)
    jobs.start_frame_normalizer(frames, f"{root}/out", f"{root}/checkpoint",
                                available_now=available_now).awaitTermination()
    return jobs.read_normalized(spark, f"{root}/out", "ticks")


def stream_symbol_counters(spark: SparkSession, folder: str, out_dir: str | None = None,
                           available_now: bool = True) -> DataFrame:
    """Running per-symbol state of the tick stream; returns the current state."""
    root = _root(spark, "symbol-counters", out_dir)
    ticks = streams.read_table_stream(spark, folder, "ticks", TICK)
    jobs.start_symbol_counters(ticks, f"{root}/updates", f"{root}/checkpoint",
                               available_now=available_now).awaitTermination()
    return jobs.current_counters(spark, f"{root}/updates")


def stream_sliding_price_stats(spark: SparkSession, folder: str, out_dir: str | None = None,
                               available_now: bool = True) -> DataFrame:
    """Sliding price statistics from a tick stream, windows emitted once final."""
    root = _root(spark, "sliding-stats-stream", out_dir)
    ticks = streams.read_table_stream(spark, folder, "ticks", TICK)
    jobs.start_sliding_price_stats(ticks, f"{root}/windows", f"{root}/checkpoint",
                                   available_now=available_now).awaitTermination()
    return spark.read.parquet(f"{root}/windows")


def stream_sliding_rsi(spark: SparkSession, folder: str, out_dir: str | None = None,
                       available_now: bool = True) -> DataFrame:
    """Sliding RSI from a candle stream, windows emitted once final."""
    root = _root(spark, "sliding-rsi-stream", out_dir)
    candles = streams.read_table_stream(spark, folder, "candles", CANDLE)
    jobs.start_sliding_rsi(candles, f"{root}/windows", f"{root}/checkpoint",
                           available_now=available_now).awaitTermination()
    return spark.read.parquet(f"{root}/windows")


def stream_consumer_lag_alert(spark: SparkSession, folder: str, out_dir: str | None = None,
                              available_now: bool = True) -> DataFrame:
    """Consumer-lag alert over a sample stream with run state per series."""
    root = _root(spark, "lag-alert-stream", out_dir)
    samples = streams.read_table_stream(spark, folder, "metric_samples", METRIC_SAMPLE)
    alerts.start_lag_alerts(samples, f"{root}/alerts", f"{root}/checkpoint",
                            available_now=available_now).awaitTermination()
    return spark.read.parquet(f"{root}/alerts")



def _rule_stream(spark: SparkSession, folder: str, name: str, out_dir: str | None,
                 available_now: bool, **rule) -> DataFrame:
    root = _root(spark, name, out_dir)
    samples = streams.read_table_stream(spark, folder, "metric_samples", METRIC_SAMPLE)
    alerts.start_alerts(alerts.alert_stream(samples, **rule), f"{root}/alerts",
                        f"{root}/checkpoint", available_now=available_now).awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


def stream_extreme_move_alert(spark: SparkSession, folder: str, out_dir: str | None = None,
                              available_now: bool = True) -> DataFrame:
    """Warning whenever a pump/dump counter grew within five minutes,
    evaluated on a sample stream."""
    return _rule_stream(spark, folder, "move-alert-stream", out_dir, available_now,
                        metric="spark_pump_dump_alertas_total", op=">", threshold=0.0,
                        hold_s=0, severity="warning", expression="increase", range_s=300)


def stream_silent_feed_alert(spark: SparkSession, folder: str, out_dir: str | None = None,
                             available_now: bool = True) -> DataFrame:
    """Critical when a message counter has not grown over two minutes, for
    two minutes, evaluated on a sample stream."""
    return _rule_stream(spark, folder, "silent-feed-stream", out_dir, available_now,
                        metric="producer_mensajes_total", op="==", threshold=0.0,
                        hold_s=120, severity="critical", expression="increase", range_s=120)


def stream_container_cpu_alert(spark: SparkSession, folder: str, out_dir: str | None = None,
                               available_now: bool = True) -> DataFrame:
    """Warning when a project container stays above 80% CPU (one-minute
    rate) for five minutes, evaluated on a sample stream."""
    return _rule_stream(spark, folder, "container-cpu-stream", out_dir, available_now,
                        metric="container_cpu_usage_seconds_total", op=">", threshold=80.0,
                        hold_s=300, severity="warning", expression="rate", range_s=60,
                        scale=100.0, equal={_mon.PROJECT_LABEL: _mon.PROJECT})


def stream_container_memory_alert(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  available_now: bool = True) -> DataFrame:
    """Warning when a project container's memory use stays above 90% of its
    limit for three minutes, evaluated on a sample stream; an unset (zero)
    limit never fires."""
    root = _root(spark, "container-memory-stream", out_dir)
    samples = streams.read_table_stream(spark, folder, "metric_samples", METRIC_SAMPLE)
    rule = alerts.ratio_alert_stream(samples, "container_memory_usage_bytes",
                                     "container_spec_memory_limit_bytes", ">", 0.9, 180,
                                     "warning", numerator_equal={_mon.PROJECT_LABEL: _mon.PROJECT})
    alerts.start_alerts(rule, f"{root}/alerts", f"{root}/checkpoint",
                        available_now=available_now).awaitTermination()
    return spark.read.parquet(f"{root}/alerts")

# DuckDB statements of the final results.

STREAM_NORMALIZE_FRAMES_SQL = _feed.NORMALIZE_TICK_FRAMES_SQL

STREAM_SLIDING_PRICE_STATS_SQL = f"""
SELECT * FROM ({_ind.SLIDING_PRICE_STATS_SQL})
WHERE window_end <= (SELECT make_timestamp(max(event_ms) * 1000) FROM ticks
                     WHERE symbol IS NOT NULL AND event_ms IS NOT NULL) - INTERVAL 1 MINUTE
"""

STREAM_SLIDING_RSI_SQL = f"""
SELECT * FROM ({_ind.SLIDING_RSI_SQL})
WHERE window_start + INTERVAL 14 MINUTE
      <= (SELECT make_timestamp(max(event_ms) * 1000) FROM candles
          WHERE symbol IS NOT NULL AND event_ms IS NOT NULL AND is_closed) - INTERVAL 1 MINUTE
"""

STREAM_SYMBOL_COUNTERS_SQL = """
SELECT symbol, arg_max_null(price, (coalesce(event_ms, -9223372036854775808), seq)) AS latest_price,
       arg_max_null(volume, (coalesce(event_ms, -9223372036854775808), seq)) AS latest_volume,
       count(*) AS tick_count,
       count(*) FILTER (WHERE change_pct > 3 AND NOT isnan(change_pct)) AS pump_count,
       count(*) FILTER (WHERE change_pct < -3) AS dump_count
FROM ticks WHERE symbol IS NOT NULL GROUP BY symbol
"""

STREAM_CONSUMER_LAG_ALERT_SQL = f"""
SELECT * FROM ({_mon.ALERT_CONSUMER_LAG_SQL})
WHERE eval_ts <= (SELECT timezone('UTC', max(ts)) FROM metric_samples
                  WHERE metric = 'kafka_consumergroup_lag_sum'
                    AND NOT (value::VARCHAR ILIKE '%nan%')) - INTERVAL 5 MINUTE
"""


def _stream_cut(batch_sql: str, selection: str) -> str:
    return f"""
SELECT * FROM ({batch_sql})
WHERE eval_ts <= (SELECT timezone('UTC', max(ts)) FROM metric_samples
                  WHERE {selection} AND NOT (value::VARCHAR ILIKE '%nan%')) - INTERVAL 5 MINUTE
"""


STREAM_EXTREME_MOVE_ALERT_SQL = _stream_cut(_mon.ALERT_EXTREME_MOVE_SQL,
                                            "metric = 'spark_pump_dump_alertas_total'")
STREAM_SILENT_FEED_ALERT_SQL = _stream_cut(_mon.ALERT_SILENT_FEED_SQL,
                                           "metric = 'producer_mensajes_total'")
STREAM_CONTAINER_CPU_ALERT_SQL = _stream_cut(
    _mon.ALERT_CONTAINER_CPU_SQL,
    "metric = 'container_cpu_usage_seconds_total' AND coalesce(CAST(labels::JSON AS "
    f"MAP(VARCHAR, VARCHAR))['{_mon.PROJECT_LABEL}'], '') = '{_mon.PROJECT}'")

STREAM_CONTAINER_MEMORY_ALERT_SQL = _stream_cut(
    _mon.ALERT_CONTAINER_MEMORY_SQL,
    "((metric = 'container_memory_usage_bytes' AND coalesce(CAST(labels::JSON AS "
    f"MAP(VARCHAR, VARCHAR))['{_mon.PROJECT_LABEL}'], '') = '{_mon.PROJECT}') "
    "OR metric = 'container_spec_memory_limit_bytes')")
