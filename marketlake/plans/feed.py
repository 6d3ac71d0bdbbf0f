"""Feed jobs: raw venue frames to normalised rows, rejects, broker records
and the tick history."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import feed, reports
from marketlake.schemas import KLINE_TOPIC, TICKER_TOPIC
from marketlake.session import new_output_dir
from marketlake.sources import history, streams, tables


def normalize_tick_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker frames as typed tick rows."""
    return feed.normalize_tick_frames(tables.feed_frames(spark, folder))


def normalize_candle_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Kline frames as typed candle update rows."""
    return feed.normalize_candle_frames(tables.feed_frames(spark, folder))


def reject_frames(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the frames that cannot become ticks or candles, with the reason,
    and return them as stored."""
    rejected = feed.reject_frames(tables.feed_frames(spark, folder))
    path = out_dir or new_output_dir(spark, "rejected-frames")
    rejected.write.mode("append").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def _store_records(spark: SparkSession, records: DataFrame, root: str,
                   servers: str | None) -> DataFrame:
    # Records go to the broker when one is named; they are also kept as
    # Parquet folders per topic (topic=market.ticker, topic=market.kline),
    # the same columns a broker source produces, and returned from there.
    path = f"{root}/records"
    if servers:
        streams.write_records(records, servers)
    records.write.mode("append").partitionBy("topic").parquet(path)
    return spark.read.schema(records.schema).parquet(path).select("topic", "key", "value")


def publish_records(spark: SparkSession, folder: str, out_dir: str | None = None,
                    servers: str | None = None) -> DataFrame:
    """Stored ticks and candles as keyed records, written to the topic of
    their kind; returns the records as stored."""
    root = out_dir or new_output_dir(spark, "records")
    records = feed.publish_records(tables.ticks(spark, folder), tables.candles(spark, folder))
    return _store_records(spark, records, root, servers)


def feed_to_topics(spark: SparkSession, folder: str, out_dir: str | None = None,
                   servers: str | None = None) -> DataFrame:
    """The producer's whole job: frames to keyed records on the topic of
    their kind, with rejected frames quarantined under ``rejected``.  Frames
    are parsed once; the routed output rows are kept for the two writes."""
    root = out_dir or new_output_dir(spark, "feed-to-topics")
    routed = (feed.routed_rows(feed.classify_frames(tables.feed_frames(spark, folder)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        feed.routed_output(routed, "rejected").write.mode("append").parquet(f"{root}/rejected")
        records = (feed.encode_records(feed.routed_output(routed, "ticks"), TICKER_TOPIC)
                   .unionByName(feed.encode_records(feed.routed_output(routed, "candles"),
                                                    KLINE_TOPIC)))
        return _store_records(spark, records, root, servers)
    finally:
        routed.unpersist()


def frames_to_history(spark: SparkSession, folder: str, out_dir: str | None = None,
                      day: str | None = None) -> DataFrame:
    """Frames straight to the enriched, partitioned tick history (no broker
    hop), of all trade dates or only of ``day``.  Rejects are quarantined
    beside the history.  Returns the history as read back."""
    root = out_dir or new_output_dir(spark, "frames-to-history")
    # Frames are parsed once: the routed rows (typed output columns only, no
    # parsed documents) are kept for the two writes, spilling to disk when
    # large; a lost executor's share is recomputed from the frames.
    routed = (feed.routed_rows(feed.classify_frames(tables.feed_frames(spark, folder)))
              .where(F.col("output").isin("ticks", "rejected"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        feed.routed_output(routed, "rejected").write.mode("append").parquet(f"{root}/rejected")
        enriched = reports.enrich_ticks(feed.routed_output(routed, "ticks"))
        if day:
            enriched = enriched.where(F.col("trade_date") == F.lit(day).cast("date"))
        history.write_history(enriched, f"{root}/ticks")
    finally:
        routed.unpersist()
    return history.read_tick_history(spark, f"{root}/ticks")


# DuckDB statements of the frame rules.  The event object is the data member
# when it is an object, else the frame; a numeric key that is present must
# convert, and E must be an integer.
_FRAMES = r"""
WITH f AS (
  SELECT seq, received_at, raw,
         json_valid(raw) AND regexp_matches(raw, '^\s*\{') AS is_obj
  FROM feed_frames),
e AS (
  SELECT *, CASE WHEN json_type(raw, '$.data') = 'OBJECT' THEN json_extract(raw, '$.data')
                 ELSE raw::JSON END AS ev
  FROM f WHERE is_obj),
k AS (
  SELECT *, ev->>'$.e' AS kind FROM e),
c AS (
  SELECT *,
    {checks} AS bad_number,
    (json_extract(ev, '$.E') IS NOT NULL AND NOT coalesce(
        (json_type(ev, '$.E') IN ('BIGINT', 'UBIGINT'))
        OR (json_type(ev, '$.E') = 'VARCHAR' AND TRY_CAST(ev->>'$.E' AS BIGINT) IS NOT NULL)
        OR (json_type(ev, '$.E') = 'DOUBLE'
            AND TRY_CAST(ev->>'$.E' AS DOUBLE) = floor(TRY_CAST(ev->>'$.E' AS DOUBLE))), false)) AS bad_time
  FROM k)
"""


def _bad_num(path: str) -> str:
    return (f"(json_extract(ev, '{path}') IS NOT NULL AND (json_type(ev, '{path}') = 'NULL' "
            f"OR TRY_CAST(ev->>'{path}' AS DOUBLE) IS NULL))")


def _bad_int(path: str) -> str:
    return (f"(json_extract(ev, '{path}') IS NOT NULL AND NOT coalesce("
            f"json_type(ev, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"OR (json_type(ev, '{path}') = 'VARCHAR' AND TRY_CAST(ev->>'{path}' AS BIGINT) IS NOT NULL)"
            f" OR (json_type(ev, '{path}') = 'DOUBLE' AND TRY_CAST(ev->>'{path}' AS DOUBLE) = "
            f"floor(TRY_CAST(ev->>'{path}' AS DOUBLE))), false))")


_TICKER_CHECK = " OR ".join(_bad_num(f"$.{key}") for key, _ in feed.TICKER_NUMBERS)
_KLINE_CHECK = " OR ".join(_bad_num(f"$.k.{key}") for key, _ in feed.KLINE_NUMBERS)
_CHECKS = (f"CASE WHEN kind = '24hrMiniTicker' THEN {_TICKER_CHECK} "
           f"WHEN kind = 'kline' THEN {_KLINE_CHECK} END")
_FRAMES_SQL = _FRAMES.replace("{checks}", _CHECKS)

_NUM = "coalesce(TRY_CAST(ev->>'{p}' AS DOUBLE), 0.0)"
_INT = "CASE WHEN NOT {bad} THEN TRY_CAST(TRY_CAST(ev->>'{p}' AS DOUBLE) AS BIGINT) END"
_EVENT_MS = ("CASE WHEN json_extract(ev, '$.E') IS NULL THEN epoch_us(received_at) // 1000 "
             "ELSE TRY_CAST(TRY_CAST(ev->>'$.E' AS DOUBLE) AS BIGINT) END")
_INGESTED = "strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%f+00:00')"
_SYMBOL = "coalesce(upper(ev->>'$.s'), '')"

NORMALIZE_TICK_FRAMES_SQL = _FRAMES_SQL + f"""
SELECT 'ticker' AS kind, {_SYMBOL} AS symbol,
       {', '.join(_NUM.format(p='$.' + key) + ' AS ' + name for key, name in feed.TICKER_NUMBERS)},
       {_EVENT_MS} AS event_ms, {_INGESTED} AS ingested_at, seq
FROM c WHERE kind = '24hrMiniTicker' AND NOT bad_number AND NOT bad_time
"""

NORMALIZE_CANDLE_FRAMES_SQL = _FRAMES_SQL + f"""
SELECT 'kline' AS kind, {_SYMBOL} AS symbol, ev->>'$.k.i' AS bar_interval,
       {_INT.format(p='$.k.t', bad=_bad_int('$.k.t'))} AS open_ms,
       {_INT.format(p='$.k.T', bad=_bad_int('$.k.T'))} AS close_ms,
       {', '.join(_NUM.format(p='$.k.' + key) + ' AS ' + name for key, name in feed.KLINE_NUMBERS)},
       CASE WHEN json_extract(ev, '$.k.x') IS NULL THEN false
            ELSE TRY_CAST(ev->>'$.k.x' AS BOOLEAN) END AS is_closed,
       CASE WHEN json_extract(ev, '$.k.n') IS NULL THEN 0
            ELSE {_INT.format(p='$.k.n', bad=_bad_int('$.k.n'))} END AS trade_count,
       {_EVENT_MS} AS event_ms, {_INGESTED} AS ingested_at, seq
FROM c WHERE kind = 'kline' AND NOT bad_number AND NOT bad_time
"""

REJECT_FRAMES_SQL = _FRAMES_SQL + """
SELECT seq, timezone('UTC', received_at) AS received_at, raw, 'invalid_json' AS reason
FROM f WHERE NOT is_obj
UNION ALL
SELECT seq, timezone('UTC', received_at), raw,
       CASE WHEN bad_number THEN 'bad_number' ELSE 'bad_time' END
FROM c WHERE kind IN ('24hrMiniTicker', 'kline') AND (bad_number OR bad_time)
"""

FRAMES_TO_HISTORY_SQL = f"""
WITH n AS ({NORMALIZE_TICK_FRAMES_SQL})
SELECT kind, nullif(symbol, '') AS symbol, price, open, high, low, volume, quote_volume,
       change_pct, event_ms, ingested_at, seq,
       make_timestamp(event_ms * 1000) AS event_time,
       cast(make_timestamp(event_ms * 1000) AS date) AS trade_date,
       coalesce(NOT isnan(change_pct) AND (change_pct > 3 OR change_pct < -3), false) AS is_extreme
FROM n
"""
