"""Structured Streaming jobs.

Live ingest decodes broker records, enriches them and appends them to the
partitioned histories through the file sink, whose commit log makes a
restart on the same checkpoint add every record exactly once.  The
indicator streams reuse the batch transforms with a watermark and emit each
window once, when it can no longer change.  The frame normaliser routes its
three outputs into one partitioned file sink, so frames are parsed once and
stored once.  Nothing here deletes or overwrites earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import is_dump, is_pump
from marketlake.operators import feed, indicators, reports
from marketlake.operators.metrics import arrival_order
from marketlake.schemas import FRAME, HISTORY_PARTITIONS

# Trigger intervals of the live queries.
TICK_TRIGGER = "10 seconds"
CANDLE_TRIGGER = "30 seconds"
# How far event time may lag before a window is closed.
INDICATOR_DELAY = "1 minute"
# Completed micro-batches whose checkpoint metadata is kept.
BATCHES_TO_RETAIN = 5
# Records of one (symbol, date) that a single task writes at most, per topic partition.
BLOCK_RECORDS = 100_000


def _start(writer, path: str | None, checkpoint: str, trigger: str | None,
           available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()


def retain_batches(spark: SparkSession, batches: int = BATCHES_TO_RETAIN) -> None:
    """Keep checkpoint metadata of the last ``batches`` micro-batches."""
    spark.conf.set("spark.sql.streaming.minBatchesToRetain", str(batches))


def _history_writer(rows: DataFrame):
    # Rows of one micro-batch are grouped by partition folder before writing,
    # so each trigger adds few files per (symbol, date); blocks of the arrival
    # order spread a busy (symbol, date) over several tasks.
    block = F.floor(F.col("seq") / F.lit(BLOCK_RECORDS))
    return (rows.repartition(*HISTORY_PARTITIONS, block).writeStream.format("parquet")
            .outputMode("append").partitionBy(*HISTORY_PARTITIONS))


def start_tick_ingest(records: DataFrame, history_path: str, checkpoint: str,
                      trigger: str | None = TICK_TRIGGER, available_now: bool = False,
                      name: str | None = None) -> StreamingQuery:
    """Decode ticker records, enrich them and append them to the tick
    history.  Empty micro-batches write no files."""
    ticks = reports.enrich_ticks(feed.decode_ticks(records))
    writer = _history_writer(ticks)
    if name:
        writer = writer.queryName(name)
    return _start(writer, history_path, checkpoint, trigger, available_now)


def start_candle_ingest(records: DataFrame, history_path: str, checkpoint: str,
                        trigger: str | None = CANDLE_TRIGGER, available_now: bool = False,
                        name: str | None = None) -> StreamingQuery:
    """Decode kline records, date them and append every update, open or
    closed, to the candle history."""
    candles = reports.date_candles(feed.decode_candles(records))
    writer = _history_writer(candles)
    if name:
        writer = writer.queryName(name)
    return _start(writer, history_path, checkpoint, trigger, available_now)


def run_together(spark: SparkSession, queries: Sequence[StreamingQuery],
                 one_shot: bool = False) -> None:
    """Run queries until one stops, then stop the rest.

    A failure stops the others and is raised.  With ``one_shot`` (queries
    triggered to process the available input and end), each query is left
    to finish its own input instead of being cut short.  Other streams of the
    session are neither waited for nor stopped.
    """
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
        for q in queries:
            if one_shot or not q.isActive:
                q.awaitTermination()  # raises what the query failed with
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


# ---------------------------------------------------------------------------
# Frame normalisation with three outputs from one parse.

def start_frame_normalizer(frames: DataFrame, path: str, checkpoint: str,
                           trigger: str | None = TICK_TRIGGER,
                           available_now: bool = False) -> StreamingQuery:
    """Parse each frame once and append tick rows, candle rows and rejects to
    one file sink partitioned by ``output``; the sink's commit log stores
    every frame once, also across restarts."""
    routed = feed.routed_rows(feed.classify_frames(frames))
    writer = (routed.writeStream.format("parquet").outputMode("append")
              .partitionBy("output"))
    return _start(writer, path, checkpoint, trigger, available_now)


def read_normalized(spark: SparkSession, path: str, output: str) -> DataFrame:
    """One output ('ticks', 'candles' or 'rejected') of the frame normaliser;
    the partition filter reads only its folder."""
    # Named columns, so that a stream without a single frame reads as empty.
    empty = feed.routed_rows(feed.classify_frames(spark.createDataFrame([], FRAME)))
    return feed.routed_output(spark.read.schema(empty.schema).parquet(path), output)


# ---------------------------------------------------------------------------
# Per-symbol running state.

def symbol_counters(ticks: DataFrame) -> DataFrame:
    """Latest price and volume, ticks processed and pump/dump counts per
    symbol.  A streaming aggregate: state is one row per symbol."""
    newest = arrival_order()
    return (ticks.where(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.max_by("price", newest).alias("latest_price"),
                 F.max_by("volume", newest).alias("latest_volume"), F.count(F.lit(1)).alias("tick_count"),
                 F.count_if(is_pump("change_pct")).alias("pump_count"),
                 F.count_if(is_dump("change_pct")).alias("dump_count"))
            .select("symbol", "latest_price", "latest_volume", "tick_count", "pump_count", "dump_count"))


def start_symbol_counters(ticks: DataFrame, out_dir: str, checkpoint: str,
                          trigger: str | None = TICK_TRIGGER,
                          available_now: bool = False) -> StreamingQuery:
    """Append the symbol rows updated in each micro-batch, tagged with the
    batch id (update mode).  A replayed batch appends the same rows again,
    which readers of the latest state do not see twice."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(out_dir))

    writer = symbol_counters(ticks).writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, None, checkpoint, trigger, available_now)


def current_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current state: each symbol's row from the latest batch that updated it."""
    rows = spark.read.parquet(out_dir)
    cols = ["latest_price", "latest_volume", "tick_count", "pump_count", "dump_count"]
    last = F.max_by(F.struct(*cols), F.col("batch_id"))
    return rows.groupBy("symbol").agg(last.alias("s")).select(
        "symbol", *[F.col(f"s.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Indicators on streams.

def start_sliding_price_stats(ticks: DataFrame, path: str, checkpoint: str,
                              delay: str = INDICATOR_DELAY, trigger: str | None = TICK_TRIGGER,
                              available_now: bool = False) -> StreamingQuery:
    """Five-minute sliding price statistics, each window written once after
    the watermark passes its end."""
    timed = indicators.timed_ticks(ticks).withWatermark("event_time", delay)
    writer = (indicators.sliding_price_stats(timed).writeStream.format("parquet")
              .outputMode("append"))
    return _start(writer, path, checkpoint, trigger, available_now)


def start_sliding_rsi(candles: DataFrame, path: str, checkpoint: str, period: int = 14,
                      delay: str = INDICATOR_DELAY, trigger: str | None = CANDLE_TRIGGER,
                      available_now: bool = False) -> StreamingQuery:
    """Sliding RSI over closed candles, each window written once finished."""
    timed = indicators.timed_closed_candles(candles).withWatermark("event_time", delay)
    writer = (indicators.sliding_rsi(timed, period).writeStream.format("parquet")
              .outputMode("append"))
    return _start(writer, path, checkpoint, trigger, available_now)
