"""Every declared metric as labelled samples, rebuilt from the stored data.

The live processes keep these figures in memory until they are scraped.  Here
each figure is one row ``metric string, labels string, value double`` with the
labels as compact JSON in name order, so dashboards can be filled or checked
without the processes that count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import indicators, metrics
from marketlake.operators.reports import closed_candles


def _labels(**labels: str | Column) -> Column:
    if not labels:
        return F.lit("{}")
    return F.to_json(F.struct(*[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")).alias(name)
                                for name, c in sorted(labels.items())]))


def _samples(rows: DataFrame, *samples: tuple[str, Column, Column]) -> DataFrame:
    """One row per sample (metric, labels, value) of each row; null values give none."""
    each = F.array(*[F.struct(F.lit(metric).alias("metric"), labels.alias("labels"),
                              value.cast("double").alias("value")) for metric, labels, value in samples])
    return rows.select(F.inline(each)).where(F.col("value").isNotNull())


def _positive(column: str) -> Column:
    return F.when(F.col(column) > F.lit(0), F.col(column))


def tick_samples(counters: DataFrame) -> DataFrame:
    """Gauges and counters of each pair.  ``counters`` has the latest price and
    volume, the tick count and the pump and dump counts per symbol."""
    par = _labels(par="symbol")
    moves = [("spark_pump_dump_alertas_total", _labels(par="symbol", tipo=F.lit(kind)), _positive(f"{kind}_count"))
             for kind in ("pump", "dump")]
    return _samples(counters, ("market_precio_actual", par, F.col("latest_price")),
                    ("spark_precio_actual", par, F.col("latest_price")),
                    ("market_volumen_24h", par, F.col("latest_volume")),
                    ("spark_registros_total", par, F.col("tick_count")), *moves)


def _histogram_samples(histogram: DataFrame, name: str, **labels: str) -> DataFrame:
    # Clients write bucket bounds as floating-point numbers.
    le = F.when(F.col("le") == F.lit("+Inf"), F.col("le")).otherwise(F.col("le").cast("double").cast("string"))
    total = F.col("le") == F.lit("+Inf")  # one row for each histogram
    return _samples(histogram, (f"{name}_bucket", _labels(le=le, **labels), F.col("bucket_count")),
                    (f"{name}_sum", _labels(**labels), F.when(total, F.col("obs_sum"))),
                    (f"{name}_count", _labels(**labels), F.when(total, F.col("obs_count"))))


def delivery_samples(deliveries: DataFrame) -> DataFrame:
    """Messages delivered, and the send latency of topics with a successful send."""
    sent = metrics.message_counts(deliveries)
    latency = metrics.send_latency_histogram(deliveries).where(F.col("obs_count") > F.lit(0))
    return (_samples(sent, ("producer_mensajes_total", _labels(par="symbol", topic="topic"), _positive("delivered")))
            .unionByName(_histogram_samples(latency, "producer_kafka_latency_seconds", topic="topic")))


def batch_samples(batches: DataFrame, query: str = "ticks") -> DataFrame:
    """Non-empty micro-batches of a query and their durations, over all runs; zeros without any."""
    own = batches.where((F.col("query") == F.lit(query)) & (F.col("rows") > F.lit(0)))
    durations = metrics.cumulative_histogram(own, [], "duration_s", metrics.DEFAULT_BOUNDS)
    count = own.agg(F.count(F.lit(1)).alias("batches"))
    return (_samples(count, ("spark_microbatches_total", _labels(), F.col("batches")))
            .unionByName(_histogram_samples(durations, "spark_batch_duration_seconds")))


def latest_average(candles: DataFrame, bars: int = 20) -> DataFrame:
    """Per symbol, the mean close of its last ``bars`` closed candles by bar time and arrival.
    Tasks pass on no more than that many candles of a symbol."""
    last = Window.partitionBy("symbol").orderBy(F.col("open_ms").desc_nulls_last(), F.desc("seq"))
    return (closed_candles(candles).select("symbol", "open_ms", "seq", "close")
            .withColumn("_age", F.row_number().over(last)).where(F.col("_age") <= F.lit(bars))
            .groupBy("symbol").agg(F.avg("close").alias("sma")))


def latest_rsi(candles: DataFrame, period: int = 14) -> DataFrame:
    """Per symbol, the RSI of the earliest window that holds its latest closed candle."""
    closed = indicators.timed_closed_candles(candles)
    newest = closed.groupBy("symbol").agg(F.max("event_ms").alias("_newest"))
    start = F.col("_newest") - F.pmod("_newest", F.lit(60_000)) - F.lit((period - 1) * 60_000)
    recent = (closed.join(newest.withColumn("_start", start), "symbol").where(F.col("event_ms") >= F.col("_start")))
    starts = newest.select("symbol", F.timestamp_millis(start).alias("window_start"))
    return indicators.sliding_rsi(recent, period).join(starts, ["symbol", "window_start"]).select("symbol", "rsi")


def all_samples(counters: DataFrame, candles: DataFrame, deliveries: DataFrame, errors: DataFrame,
                batches: DataFrame) -> DataFrame:
    """The samples of every declared metric, one row per metric and label set."""
    parts: Sequence[DataFrame] = [
        tick_samples(counters), delivery_samples(deliveries), batch_samples(batches),
        _samples(metrics.feed_error_counts(errors), ("producer_errores_ws_total", _labels(par="pairs_label"), F.col("errors"))),
        _samples(latest_average(candles), ("spark_sma20", _labels(par="symbol"), F.col("sma"))),
        _samples(latest_rsi(candles), ("spark_rsi", _labels(par="symbol"), F.col("rsi")))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
