"""Streaming jobs: final results against SQL and against the batch jobs,
and restarts on the same checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.operators import feed, reports
from marketlake.plans import indicators as ind
from marketlake.plans import streams
from marketlake.sources import history
from support import assert_matches_sql, assert_same_rows, rows_of

SQL_CASES = ["stream_normalize_frames", "stream_sliding_price_stats", "stream_sliding_rsi",
             "stream_symbol_counters", "stream_consumer_lag_alert", "stream_extreme_move_alert",
             "stream_silent_feed_alert", "stream_container_cpu_alert",
             "stream_container_memory_alert"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_stream_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(streams, name)(spark, folder)
    assert_matches_sql(df, folder, getattr(streams, name.upper() + "_SQL"))


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_equals_batch_decode(spark, request, which):
    folder = request.getfixturevalue(which)
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    ticks = streams.ingest_tick_stream(spark, folder)
    expect = reports.as_history(reports.enrich_ticks(feed.decode_ticks(records)))
    assert_same_rows(_rows(ticks), _rows(expect.select(*ticks.columns)))
    candles = streams.ingest_candle_stream(spark, folder)
    expect = reports.as_history(reports.date_candles(feed.decode_candles(records)))
    assert_same_rows(_rows(candles), _rows(expect.select(*candles.columns)))


def test_restart_adds_nothing(spark, sf001, scratch):
    first = streams.ingest_tick_stream(spark, sf001, out_dir=scratch).count()
    again = streams.ingest_tick_stream(spark, sf001, out_dir=scratch).count()
    assert first == again > 0


def test_live_ingest_counts(spark, sf001):
    out = streams.live_ingest(spark, sf001)
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    n_ticks = feed.decode_ticks(records).count()
    n_candles = feed.decode_candles(records).count()
    got = {r.kind: r.total for r in out.groupBy("kind").agg(F.sum("rows").alias("total")).collect()}
    assert got == {"ticker": n_ticks, "kline": n_candles}


def test_stream_windows_are_batch_windows(spark, sf001):
    batch = ind.sliding_price_stats(spark, sf001)
    streamed = streams.stream_sliding_price_stats(spark, sf001)
    cut = streamed.agg(F.max("window_end")).first()[0]
    assert streamed.count() == batch.where(F.col("window_end") <= F.lit(cut)).count()


def test_decoded_history_layout(spark, sf001, scratch):
    streams.ingest_tick_stream(spark, sf001, out_dir=scratch)
    df = history.read_tick_history(spark, f"{scratch}/history")
    plan = df.where(F.col("symbol") == "QUVAUSD")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(symbol" in plan


def test_restart_takes_new_input_and_splits_a_busy_day(spark, scratch, monkeypatch):
    import glob
    import json

    from marketlake.schemas import TOPIC_RECORD
    from marketlake.sources import streams as sources
    from marketlake.streaming import jobs
    monkeypatch.setattr(jobs, "BLOCK_RECORDS", 50)

    def ingest(first, last):  # records of one made-up pair on one day
        value = json.dumps({"kind": "ticker", "symbol": "AAAUSD", "price": 2.5, "event_ms": 1741000000000})
        rows = [("market.ticker", 0, i, None, b"AAAUSD", value.encode()) for i in range(first, last)]
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        records = sources.read_file_stream(spark, f"{scratch}/in", TOPIC_RECORD)
        jobs.start_tick_ingest(records, f"{scratch}/out", f"{scratch}/check", available_now=True).awaitTermination()
        stored = history.read_tick_history(spark, f"{scratch}/out").collect()
        assert sorted(r.seq for r in stored) == list(range(last))

    # So few rows would be packed into one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest(0, 400)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/out/symbol=AAAUSD/trade_date=*/*.parquet")) > 1
    ingest(400, 500)


def test_normalizer_outputs_and_restart(spark, odd, scratch):
    from marketlake.plans import feed as feed_jobs
    from marketlake.streaming import jobs
    first = streams.stream_normalize_frames(spark, odd, out_dir=scratch).count()
    again = streams.stream_normalize_frames(spark, odd, out_dir=scratch).count()
    assert first == again > 0
    for output, job in (("candles", feed_jobs.normalize_candle_frames),
                        ("rejected", feed_jobs.reject_frames)):
        got = jobs.read_normalized(spark, f"{scratch}/out", output)
        assert_same_rows(_rows(got), _rows(job(spark, odd)))


def test_counters_restart(spark, odd, scratch):
    first = sorted(map(tuple, streams.stream_symbol_counters(spark, odd, out_dir=scratch).collect()),
                   key=str)
    again = sorted(map(tuple, streams.stream_symbol_counters(spark, odd, out_dir=scratch).collect()),
                   key=str)
    assert rows_of(first) == rows_of(again)


def test_run_together_stops_both(spark, sf001, scratch):
    from marketlake.schemas import TOPIC_RECORD
    from marketlake.sources import streams as sources
    from marketlake.streaming import jobs
    import threading
    records = sources.read_table_stream(spark, sf001, "topic_records", TOPIC_RECORD)
    queries = [jobs.start_tick_ingest(records, f"{scratch}/t", f"{scratch}/ct", trigger="1 second"),
               jobs.start_candle_ingest(records, f"{scratch}/c", f"{scratch}/cc", trigger="1 second")]
    threading.Timer(8.0, queries[0].stop).start()
    jobs.run_together(spark, queries)
    assert not any(q.isActive for q in queries)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lag_alert_across_micro_batches(spark, request, which, scratch):
    import time

    from marketlake.schemas import METRIC_SAMPLE
    from marketlake.sources import streams as sources
    from marketlake.streaming import alerts
    folder = request.getfixturevalue(which)
    samples = spark.read.parquet(f"{folder}/metric_samples.parquet")
    lo, hi = samples.agg(F.min("ts"), F.max("ts")).first()
    step = (hi - lo) / 6
    for k in range(6):
        start, end = lo + step * k, (lo + step * (k + 1) if k < 5 else hi)
        part = samples.where((F.col("ts") >= start) & ((F.col("ts") < end) if k < 5
                                                       else (F.col("ts") <= end)))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        time.sleep(1.1)
    stream = sources.read_file_stream(spark, f"{scratch}/in", METRIC_SAMPLE,
                                      max_files_per_trigger=1)
    q = alerts.start_lag_alerts(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    assert len(q.recentProgress) >= 6
    many = spark.read.parquet(f"{scratch}/out")
    once = streams.stream_consumer_lag_alert(spark, folder)
    assert_same_rows(_rows(many), _rows(once.select(*many.columns)))


def test_counters_across_micro_batches(spark, odd, scratch):
    import time

    from marketlake.schemas import TICK
    from marketlake.sources import streams as sources
    from marketlake.streaming import jobs
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    for k in range(4):
        ticks.where(F.pmod(F.col("seq"), F.lit(4)) == k).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/in")
        time.sleep(1.1)
    stream = sources.read_file_stream(spark, f"{scratch}/in", TICK, max_files_per_trigger=1)
    jobs.start_symbol_counters(stream, f"{scratch}/out", f"{scratch}/ck",
                               available_now=True).awaitTermination()
    got = jobs.current_counters(spark, f"{scratch}/out")
    assert_matches_sql(got, odd, streams.STREAM_SYMBOL_COUNTERS_SQL)


def test_lag_alert_restart_adds_nothing(spark, sf001, scratch):
    first = streams.stream_consumer_lag_alert(spark, sf001, out_dir=scratch).count()
    again = streams.stream_consumer_lag_alert(spark, sf001, out_dir=scratch).count()
    assert first == again > 0


ALERT_STREAMS = ["stream_consumer_lag_alert", "stream_extreme_move_alert",
                 "stream_silent_feed_alert", "stream_container_cpu_alert",
                 "stream_container_memory_alert"]


@pytest.mark.parametrize("name", ALERT_STREAMS)
def test_alert_streams_at_larger_scale(spark, sf01, name):
    # At this scale every rule both fires and stays pending somewhere.
    df = getattr(streams, name)(spark, sf01)
    assert df.where("state = 'firing'").count() > 0
    assert_matches_sql(df, sf01, getattr(streams, name.upper() + "_SQL"))


def test_state_functions_load_without_the_package(scratch):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from marketlake.streaming import alerts
    fns = [alerts.run_evaluator(lambda v: v > 1.0, expression="increase", range_s=60),
           alerts.ratio_evaluator(lambda v: v > 0.9, "usage")]
    path = f"{scratch}/fns.pkl"
    with open(path, "wb") as f:
        cloudpickle.dump(fns, f)
    # A worker without the package on its path must still load them.
    code = ("import pickle, sys; sys.path = [p for p in sys.path if 'repo' not in p]; "
            f"fns = pickle.load(open({path!r}, 'rb')); print(len(fns))")
    out = subprocess.run([sys.executable, "-c", code], cwd="/", capture_output=True, text=True)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "2"


def test_table_of_part_files_streams_whole(spark, sf001, scratch):
    from marketlake.schemas import TICK
    from marketlake.sources import streams as sources
    from marketlake.sources import tables
    tables.ticks(spark, sf001).repartition(3).write.parquet(f"{scratch}/in/ticks.parquet")
    stream = sources.read_table_stream(spark, f"{scratch}/in", "ticks", TICK)
    (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/check")
     .trigger(availableNow=True).start(f"{scratch}/out").awaitTermination())
    assert spark.read.parquet(f"{scratch}/out").count() == tables.ticks(spark, sf001).count() > 0


def test_run_together_watches_only_its_own_queries(spark, sf001, scratch):
    import threading

    from marketlake.schemas import TOPIC_RECORD
    from marketlake.sources import streams as sources
    from marketlake.streaming import jobs
    records = sources.read_table_stream(spark, sf001, "topic_records", TOPIC_RECORD)
    own = jobs.start_tick_ingest(records, f"{scratch}/t", f"{scratch}/ct", trigger="1 second")
    stopped = jobs.start_candle_ingest(records, f"{scratch}/c", f"{scratch}/cc", trigger="1 second")
    other = spark.readStream.format("rate").load().writeStream.format("noop").start()
    threading.Timer(2.0, other.stop).start()
    threading.Timer(6.0, stopped.stop).start()
    seen = []
    threading.Timer(4.0, lambda: seen.append(own.isActive and stopped.isActive)).start()
    jobs.run_together(spark, [own, stopped])
    assert seen == [True] and not own.isActive
    again = jobs.start_tick_ingest(records, f"{scratch}/t", f"{scratch}/ct", trigger="1 second")
    jobs.run_together(spark, [stopped, again])  # one had stopped before the call
    assert not again.isActive
