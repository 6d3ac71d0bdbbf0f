"""Market reports and gauges against their SQL statements, on the regular
tables and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from marketlake.plans import market
from support import assert_matches_sql

CASES = [
    ("daily_price_stats", market.DAILY_PRICE_STATS_SQL),
    ("hourly_change", market.HOURLY_CHANGE_SQL),
    ("daily_volume", market.DAILY_VOLUME_SQL),
    ("price_volume_corr", market.PRICE_VOLUME_CORR_SQL),
    ("daily_symbol_summary", market.DAILY_SYMBOL_SUMMARY_SQL),
    ("extreme_move_events", market.EXTREME_MOVE_EVENTS_SQL),
    ("recent_extreme_moves", market.RECENT_EXTREME_MOVES_SQL),
    ("busiest_candles", market.BUSIEST_CANDLES_SQL),
    ("candle_sma20", market.CANDLE_SMA20_SQL),
    ("select_watched_ticks", market.SELECT_WATCHED_TICKS_SQL),
    ("latest_price", market.LATEST_PRICE_SQL),
    ("latest_volume", market.LATEST_VOLUME_SQL),
    ("tick_counts", market.TICK_COUNTS_SQL),
    ("move_counts", market.MOVE_COUNTS_SQL),
    ("message_counts", market.MESSAGE_COUNTS_SQL),
    ("send_latency_histogram", market.SEND_LATENCY_HISTOGRAM_SQL),
    ("batch_duration_histogram", market.BATCH_DURATION_HISTOGRAM_SQL),
    ("feed_error_counts", market.FEED_ERROR_COUNTS_SQL),
    ("batch_counts", market.BATCH_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(market, name)(spark, folder)
    assert_matches_sql(df, folder, sql)


IND_CASES = ["sliding_price_stats", "sliding_rsi", "panel_rsi", "panel_sma"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", IND_CASES)
def test_indicators_match_sql(spark, request, which, name):
    from marketlake.plans import indicators
    folder = request.getfixturevalue(which)
    df = getattr(indicators, name)(spark, folder)
    assert_matches_sql(df, folder, getattr(indicators, name.upper() + "_SQL"))


@pytest.mark.parametrize("chunk_ms", [60_000, 300_000, 3_600_000])
def test_sma_chunks_match_plain_window(spark, odd, chunk_ms):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from marketlake.operators.indicators import candle_sma
    from marketlake.operators.reports import closed_candles
    from support import assert_same_rows, rows_of
    closed = closed_candles(spark.read.parquet(f"{odd}/candles.parquet"))
    w = Window.partitionBy("symbol").orderBy(F.col("open_ms").asc_nulls_first(), "seq")
    plain = closed.withColumn("sma", F.avg("close").over(w.rowsBetween(-19, 0)))
    chunked = candle_sma(closed, bars=20, chunk_ms=chunk_ms)
    cols = ["symbol", "open_ms", "seq", "close", "sma"]
    assert_same_rows(rows_of([tuple(r) for r in chunked.select(cols).collect()]),
                     rows_of([tuple(r) for r in plain.select(cols).collect()]))


def test_ordered_reports(spark, sf001):
    from marketlake.operators import reports
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    rows = reports.daily_price_stats(ticks, ordered=True).collect()
    keys = [(r.symbol or "", -r.trade_date.toordinal() if r.trade_date else 0) for r in rows]
    assert keys == sorted(keys)
    rows = reports.daily_volume(ticks, ordered=True).collect()
    dates = [r.trade_date.toordinal() for r in rows if r.trade_date]
    assert dates == sorted(dates, reverse=True)
