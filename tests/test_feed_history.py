"""Frame normalisation, broker records and the partitioned histories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import feed
from marketlake.plans import feed as feed_jobs
from marketlake.plans import history as history_jobs
from marketlake.schemas import CANDLE_RECORD, TICK_RECORD
from support import assert_matches_sql, assert_same_rows, rows_of

SQL_CASES = [
    (feed_jobs.normalize_tick_frames, feed_jobs.NORMALIZE_TICK_FRAMES_SQL),
    (feed_jobs.normalize_candle_frames, feed_jobs.NORMALIZE_CANDLE_FRAMES_SQL),
    (feed_jobs.reject_frames, feed_jobs.REJECT_FRAMES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_frames_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_frame_has_one_fate(spark, request, which):
    folder = request.getfixturevalue(which)
    frames = spark.read.parquet(f"{folder}/feed_frames.parquet")
    c = feed.classify_frames(frames)
    n_tick = feed.tick_rows(c).count()
    n_candle = feed.candle_rows(c).count()
    n_rej = feed.rejected_frames(c).count()
    n_ignored = c.where(F.col("reason").isNull() & F.col("event").isNull()).count()
    assert n_tick + n_candle + n_rej + n_ignored == frames.count()


def _frames(spark, raws):
    t0 = dt.datetime(2025, 3, 3, 0, 0, 1, 250000)
    return spark.createDataFrame([(r, t0, i) for i, r in enumerate(raws)],
                                 "raw string, received_at timestamp, seq long")


def test_frame_rules_by_hand(spark):
    # Made-up frames covering absent, null and non-numeric values.
    raws = [
        '{"e":"24hrMiniTicker","E":1740960000123,"s":"aaausd","o":"100","h":105,"l":"99"}',
        '{"data":{"e":"24hrMiniTicker","s":"BbbUsd","c":null}}',
        '{"e":"24hrMiniTicker","s":"CCC","c":"abc"}',
        '{"e":"24hrMiniTicker","E":"late","s":"DDD","c":"1"}',
        '{"e":"24hrMiniTicker","E":"late","s":"EEE","c":"n/a"}',
        '{"e":"kline","s":"fff","k":{"t":1,"T":2,"o":"1.5","x":null}}',
        '{"e":"kline","s":"ggg"}',
        '{"e":"depthUpdate","s":"x"}',
        '{"result":null,"id":1}',
        '{"e":"kline","s":',
        'ping',
        '',
        '{"stream":"s","data":"text","e":"24hrMiniTicker","c":"2"}',
    ]
    c = feed.classify_frames(_frames(spark, raws))
    ticks = {r.seq: r for r in feed.tick_rows(c).collect()}
    candles = {r.seq: r for r in feed.candle_rows(c).collect()}
    rejects = {r.seq: r.reason for r in feed.rejected_frames(c).collect()}
    assert ticks[0].symbol == "AAAUSD" and ticks[0].price == 0.0 and ticks[0].open == 100.0
    assert ticks[0].high == 105.0 and ticks[0].event_ms == 1740960000123
    assert ticks[0].ingested_at == "2025-03-03T00:00:01.250000+00:00"
    assert rejects[1] == "bad_number" and rejects[2] == "bad_number"
    assert rejects[3] == "bad_time" and rejects[4] == "bad_number"
    assert candles[5].open == 1.5 and candles[5].is_closed is None and candles[5].open_ms == 1
    assert candles[6].is_closed is False and candles[6].open_ms is None and candles[6].trade_count == 0
    assert candles[6].event_ms == 1740960001250
    assert 7 not in rejects and 8 not in rejects
    assert rejects[9] == rejects[10] == rejects[11] == "invalid_json"
    assert ticks[12].price == 2.0 and ticks[12].symbol == ""


def test_records_round_trip(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    candles = spark.read.parquet(f"{sf001}/candles.parquet")
    recs = feed_jobs.publish_records(spark, sf001)
    assert recs.count() == ticks.count() + candles.count()
    for topic, src, schema in (("market.ticker", ticks, TICK_RECORD),
                               ("market.kline", candles, CANDLE_RECORD)):
        back = (recs.where(F.col("topic") == topic)
                .select(F.from_json(F.col("value").cast("string"), schema).alias("r"), "key")
                .select("r.*", F.col("key").cast("string").alias("k")))
        expect = src.drop("seq").withColumn("k", F.nullif(F.col("symbol"), F.lit("")))
        assert_same_rows(rows_of([tuple(r) for r in back.collect()]),
                         rows_of([tuple(r) for r in expect.collect()]))


def test_feed_to_topics_matches_normalised_rows(spark, sf001):
    recs = feed_jobs.feed_to_topics(spark, sf001)
    ticks = feed_jobs.normalize_tick_frames(spark, sf001)
    back = (recs.where(F.col("topic") == "market.ticker")
            .select(F.from_json(F.col("value").cast("string"), TICK_RECORD).alias("r")).select("r.*"))
    assert_same_rows(rows_of([tuple(r) for r in back.collect()]),
                     rows_of([tuple(r) for r in ticks.drop("seq").collect()]))


HISTORY_CASES = [
    (history_jobs.backfill_tick_history, history_jobs.BACKFILL_TICK_HISTORY_SQL),
    (history_jobs.backfill_candle_history, history_jobs.BACKFILL_CANDLE_HISTORY_SQL),
    (history_jobs.register_history_tables, history_jobs.REGISTER_HISTORY_TABLES_SQL),
    (history_jobs.read_history, history_jobs.READ_HISTORY_SQL),
    (feed_jobs.frames_to_history, feed_jobs.FRAMES_TO_HISTORY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
def test_history_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_read_history_prunes_partitions(spark, sf001):
    df = history_jobs.read_history(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "QUVAUSD" in plan


def test_declaring_again_changes_nothing(spark, sf001, scratch):
    first = history_jobs.register_history_tables(spark, sf001, out_dir=scratch, database="hist_again")
    rows = sorted(map(tuple, first.collect()), key=str)
    from marketlake.sources.history import declare_tick_table
    declare_tick_table(spark, "hist_again.tick_history", f"{scratch}/ticks")
    again = spark.table("hist_again.tick_history").count()
    assert again == sum(r[3] for r in rows if r[0] == "tick_history")


def test_derive_change_when_absent(spark):
    # Made-up frames: one without P, one with P, one with a zero open.
    raws = ['{"e":"24hrMiniTicker","s":"A","c":"110","o":"100"}',
            '{"e":"24hrMiniTicker","s":"B","c":"110","o":"100","P":"1.5"}',
            '{"e":"24hrMiniTicker","s":"C","c":"110","o":"0"}']
    frames = _frames(spark, raws)
    plain = {r.symbol: r.change_pct for r in feed.normalize_tick_frames(frames).collect()}
    derived = {r.symbol: r.change_pct
               for r in feed.normalize_tick_frames(frames, derive_change=True).collect()}
    assert plain == {"A": 0.0, "B": 1.5, "C": 0.0}
    assert derived["A"] == pytest.approx(10.0) and derived["B"] == 1.5 and derived["C"] is None


def test_reports_on_history_equal_reports_on_ticks(spark, odd, scratch):
    from marketlake.operators import reports
    from marketlake.sources.history import as_stored, read_tick_history
    history_jobs.backfill_tick_history(spark, odd, out_dir=f"{scratch}/h")
    stored = as_stored(read_tick_history(spark, f"{scratch}/h"))
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    for report in (reports.daily_symbol_summary, reports.hourly_change):
        assert_same_rows(rows_of([tuple(r) for r in report(stored).collect()]),
                         rows_of([tuple(r) for r in report(ticks).collect()]))
