"""Price moves, correlations, signal returns, and gaps in the stored feed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators import quality as quality_ops
from marketlake.operators import research as research_ops
from marketlake.plans import quality, research
from support import assert_matches_sql, assert_same_rows, rows_of

CASES = [(research.score_price_moves, research.SCORE_PRICE_MOVES_SQL),
         (research.symbol_correlations, research.SYMBOL_CORRELATIONS_SQL),
         (research.backtest_rsi_signals, research.BACKTEST_RSI_SIGNALS_SQL),
         (quality.audit_history, quality.AUDIT_HISTORY_SQL),
         (quality.fill_missing_candles, quality.FILL_MISSING_CANDLES_SQL)]


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, rel=1e-7)


@pytest.mark.parametrize("chunk", [50, 70, 10_000])
def test_price_moves_match_brute_force(spark, chunk):
    rng = random.Random(chunk)
    ticks = [(rng.choice("aab"), rng.choice([None, *range(-100, 900, 7)]), i,
              rng.choice([None, 0.0, float("nan"), float("inf"), *[rng.uniform(90, 110) for _ in range(12)]]))
             for i in range(400)]
    table = spark.createDataFrame(ticks + ticks[::3] + [("", 1, 900, 1.0), (None, 1, 901, 1.0)],
                                  "symbol string, event_ms long, seq long, price double")
    got = research_ops.score_price_moves(table, span_ms=50, chunk_ms=chunk)
    usable = sorted((s, at, i, p) for s, at, i, p in ticks if at is not None and p and 0 < p < float("inf"))
    want = []
    for n, (s, at, i, p) in enumerate(usable):
        before = usable[n - 1][3] if n and usable[n - 1][0] == s else None
        base = next(q for t, other, _, q in usable if t == s and other > at - 50)
        change = 100 * (p / base - 1)
        want.append((s, at, i, p, before and 100 * (p / before - 1), change,
                     "PUMP" if change > 3 else "DUMP" if change < -3 else None))
    assert_same_rows(_rows(got), want)


def test_a_signal_is_judged_by_prices_known_at_its_instants(spark):
    minute = research_ops.MINUTE_MS
    at = 100 * minute
    prices = spark.createDataFrame([("a", at - 1, 100.0), ("a", at, 200.0), ("a", at + 15 * minute - 1, 90.0),
                                    ("a", at + 15 * minute, 500.0), ("b", at - minute, 100.0)],
                                   "symbol string, known_ms long, close double").withColumn("seen_ms", F.col("known_ms"))
    starts = spark.createDataFrame([("a", "overbought", at), ("b", "oversold", at), ("c", "oversold", at)],
                                   "symbol string, signal string, at_ms long")
    got = _rows(research_ops.signal_returns(starts, prices, horizons=[15]))
    assert_same_rows(got, [("a", "overbought", 15, 1, 1, -10.0, 1.0),
                           ("b", "oversold", 15, 1, 0, None, None), ("c", "oversold", 15, 1, 0, None, None)])


def test_audit_tells_nulls_in_different_columns_apart(spark):
    rows = spark.createDataFrame(
        [("a", 0, None, 1.0, "1970-01-01T23:59:59+00:00", 1), ("a", 0, 1.0, None, "1970-01-01T23:59:59+00:00", 2),
         ("a", 0, 1.0, None, "1970-01-01T23:59:59+00:00", 3), ("a", 60_000, 1.0, 1.0, "1970-01-02T00:00:00+00:00", 4),
         ("a", None, float("nan"), 1.0, None, 5), ("a", None, float("nan"), 1.0, None, 6), (None, 0, 1.0, 1.0, None, 7)],
        "symbol string, event_ms long, price double, open double, ingested_at string, seq long")
    got = quality_ops.audit_rows(rows, "ticker", "price").drop("trade_date")
    assert_same_rows(_rows(got), [("ticker", "a", 4, 1, 2, 1, 1), ("ticker", "a", 2, 1, 0, 2, 0)])


def test_copies_and_open_updates_change_no_bar(spark, odd):
    candles, ticks = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("candles", "ticks"))
    more = candles.unionAll(candles).unionAll(candles.withColumns({"is_closed": F.lit(False), "close": F.lit(1e9)}))
    assert_same_rows(_rows(quality_ops.complete_candles(more, ticks.unionAll(ticks))),
                     _rows(quality_ops.complete_candles(candles, ticks)))
