"""Small hand-computed cases for the report, indicator and decoding rules.
All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlake.operators import feed, indicators, reports
from marketlake.operators import timeseries as ts
from marketlake.schemas import CANDLE, TICK

DAY = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def _ticks(spark, rows):
    base = dict(kind="ticker", symbol="AAAUSD", price=None, open=None, high=None, low=None,
                volume=None, quote_volume=None, change_pct=None, event_ms=DAY,
                ingested_at="2024-01-01T00:00:00.000000+00:00", seq=0)
    data = []
    for i, r in enumerate(rows):
        d = dict(base, seq=i, **r)
        data.append(tuple(d[f.name] for f in TICK.fields))
    return spark.createDataFrame(data, TICK)


def _candles(spark, rows):
    base = dict(kind="kline", symbol="AAAUSD", bar_interval="1m", open_ms=DAY, close_ms=DAY + 59999,
                open=None, high=None, low=None, close=None, volume=None, is_closed=True,
                trade_count=1, event_ms=DAY + 60000, ingested_at="x", seq=0)
    data = []
    for i, r in enumerate(rows):
        d = dict(base, seq=i, **r)
        data.append(tuple(d[f.name] for f in CANDLE.fields))
    return spark.createDataFrame(data, CANDLE)


def test_deviation_forms(spark):
    t = _ticks(spark, [dict(price=float(p), volume=float(v))
                       for p, v in [(100, 10), (102, 12), (104, 14), (98, 8)]])
    r = reports.daily_symbol_summary(t).first()
    assert (r.price_min, r.price_max, r.price_mean) == (98, 104, 101)
    assert r.price_stddev == pytest.approx(2.236068, abs=1e-6)
    assert r.volume_total == 44 and r.corr_price_volume == pytest.approx(1.0)
    w = indicators.sliding_price_stats(indicators.timed_ticks(t)).first()
    assert w.volatility_5m == pytest.approx(2.581989, abs=1e-6)


def test_single_and_constant(spark):
    one = _ticks(spark, [dict(price=100.0, volume=1.0)])
    assert reports.daily_price_stats(one).first().price_stddev == 0.0
    assert indicators.sliding_price_stats(indicators.timed_ticks(one)).first().volatility_5m is None
    flat = _ticks(spark, [dict(price=5.0, volume=float(v)) for v in range(4)])
    assert reports.price_volume_corr(flat).first().corr_price_volume is None
    assert reports.price_volume_corr(one).first().corr_price_volume is None


def test_hourly_change(spark):
    t = _ticks(spark, [dict(change_pct=c) for c in [1.0, -4.0, 6.0, float("nan"), None]])
    r = reports.hourly_change(t).first()
    assert r.change_mean == pytest.approx(1.0) and r.change_max_abs == 6.0 and r.hour == 0


def test_move_thresholds(spark):
    t = _ticks(spark, [dict(change_pct=c) for c in [3.0, 3.01, -3.0, -3.01, None, float("nan")]])
    got = {r.change_pct: r.direction for r in reports.extreme_move_events(t).collect()}
    assert got == {3.01: "PUMP", -3.01: "DUMP"}
    flags = [r.is_extreme for r in reports.enrich_ticks(t).orderBy("seq").collect()]
    assert flags == [False, True, False, True, False, False]


def test_window_membership_of_one_tick(spark):
    t = _ticks(spark, [dict(price=1.0, event_ms=DAY + 5 * 60_000)])
    starts = sorted(r.window_start for r in
                    indicators.sliding_price_stats(indicators.timed_ticks(t)).collect())
    assert len(starts) == 10
    assert starts[0] == dt.datetime(2024, 1, 1, 0, 0, 30) and starts[-1] == dt.datetime(2024, 1, 1, 0, 5)


def _rsi(spark, changes):
    c = _candles(spark, [dict(open=100.0, close=100.0 + d, event_ms=DAY + 1000 * i)
                         for i, d in enumerate(changes)])
    return indicators.sliding_rsi(indicators.timed_closed_candles(c)).first()


def test_rsi_by_hand(spark):
    r = _rsi(spark, [3, -1, 1, 0])
    assert r.avg_gain == pytest.approx(1.0) and r.avg_loss == pytest.approx(0.25)
    assert r.rsi == pytest.approx(80.0, abs=1e-6) and r.overbought and not r.oversold


def test_rsi_extremes(spark):
    up = _rsi(spark, [1, 1, 1])
    assert up.rsi == pytest.approx(99.99999999, abs=1e-8) and up.overbought
    down = _rsi(spark, [-1, -1])
    assert down.rsi == 0.0 and down.oversold
    flat = _rsi(spark, [0, 0])
    assert flat.rsi == 0.0 and flat.oversold


def test_sma20_by_hand(spark):
    rows = [dict(close=float(i), open_ms=DAY + 60_000 * i) for i in range(1, 22)]
    rows.append(dict(close=1000.0, open_ms=DAY + 60_000 * 30, is_closed=False))
    c = reports.closed_candles(_candles(spark, rows))
    got = {r.close: r.sma for r in indicators.candle_sma(c, bars=20).collect()}
    assert got[1.0] == 1.0 and got[20.0] == 10.5 and got[21.0] == 11.5 and 1000.0 not in got


def test_decoding_rules(spark):
    # Made-up broker records: invalid JSON, an empty symbol, a quoted price.
    vals = ["{not json", json.dumps({"kind": "ticker", "symbol": "", "price": 1.0}),
            json.dumps({"kind": "ticker", "symbol": "AAA", "price": "1.5", "volume": 2.0})]
    recs = spark.createDataFrame([("market.ticker", 0, i, dt.datetime(2024, 1, 1), None,
                                   v.encode()) for i, v in enumerate(vals)],
                                 "topic string, partition int, offset long, timestamp timestamp, "
                                 "key binary, value binary")
    got = {r.seq: r for r in feed.decode_ticks(recs).collect()}
    assert set(got) == {1, 2}
    assert got[1].symbol == "" and got[2].price is None and got[2].volume == 2.0


def test_utc_date_boundary(spark):
    t = _ticks(spark, [dict(event_ms=1704153599999), dict(event_ms=1704153600000)])
    dates = [r.trade_date for r in reports.enrich_ticks(t).orderBy("seq").collect()]
    assert dates == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_ratio_with_zero_limit(spark):
    num = spark.createDataFrame([("a", 0, 95.0), ("b", 0, 95.0)], "series_key string, t_us long, value double")
    den = spark.createDataFrame([("a", 0, 100.0), ("b", 0, 0.0)], "series_key string, t_us long, value double")
    got = {r.series_key: r.value for r in ts.series_ratio(num, den).collect()}
    assert got == {"a": 0.95, "b": None}
    assert [r.series_key for r in ts.threshold_series(ts.series_ratio(num, den), ">", 0.9)
            .collect()] == ["a"]
