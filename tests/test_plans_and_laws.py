"""Plan shape and result laws that hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.plans import indicators, market, monitoring

BATCH_JOBS = [
    (market, "daily_symbol_summary"), (market, "recent_extreme_moves"),
    (market, "busiest_candles"), (market, "candle_sma20"), (market, "select_watched_ticks"),
    (market, "latest_price"), (market, "send_latency_histogram"),
    (indicators, "sliding_price_stats"), (indicators, "sliding_rsi"),
    (monitoring, "series_resample"), (monitoring, "counter_increases"),
    (monitoring, "histogram_quantiles"), (monitoring, "panel_disk_used"),
    (monitoring, "panel_host_cpu"), (monitoring, "alert_consumer_lag"),
    (monitoring, "alert_container_memory"),
]


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_plans_stay_in_the_jvm(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("operator", ["instant_values", "counter_increase"])
def test_samples_are_scanned_once_and_ordered_once(spark, sf001, operator):
    from marketlake.operators import timeseries as ts
    samples = ts.prepare_samples(spark.read.parquet(f"{sf001}/metric_samples.parquet"))
    more = {"range_s": 300} if operator == "counter_increase" else {}
    plan = getattr(ts, operator)(samples, **more)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    # Growth adds one more shuffle, of what the slots give to each instant.
    assert plan.count("Exchange hashpartitioning") == 1 + len(more)


def test_extreme_filter_reaches_the_scan(spark, sf001):
    plan = market.extreme_move_events(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(symbol), Or(GreaterThan(change_pct,3.0)" in plan


def test_metric_filter_reaches_the_scan(spark, sf001):
    plan = monitoring.panel_host_memory(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(metric,node_memory_MemAvailable_bytes)" in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rsi_bounds(spark, request, which):
    df = indicators.sliding_rsi(spark, request.getfixturevalue(which))
    lo, hi = df.agg(F.min("rsi"), F.max("rsi")).first()
    assert lo >= 0 and hi < 100


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_window_membership(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = (spark.read.parquet(f"{folder}/ticks.parquet")
            .where("symbol IS NOT NULL AND event_ms IS NOT NULL").count())
    total = indicators.sliding_price_stats(spark, folder).agg(F.sum("num_ticks")).first()[0]
    assert total == 10 * rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_order_law(spark, request, which):
    df = market.daily_price_stats(spark, request.getfixturevalue(which))
    bad = df.where((F.col("price_mean") < F.col("price_min") - 1e-9 * F.abs(F.col("price_min")))
                   | (F.col("price_mean") > F.col("price_max") + 1e-9 * F.abs(F.col("price_max"))))
    assert bad.count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_p95_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    p95 = {r.topic: (r.n, r.p95) for r in market.delivery_latency_p95(spark, folder).collect()}
    obs = (spark.read.parquet(f"{folder}/deliveries.parquet")
           .where("ok AND latency_s IS NOT NULL"))
    for topic, (n, v) in p95.items():
        t = obs.where(F.col("topic") == topic)
        assert t.count() == n
        below = t.where(F.col("latency_s") < v).count()
        at_most = t.where(F.col("latency_s") <= v).count()
        assert below <= 0.96 * n and at_most >= 0.94 * n
        assert t.where(F.col("latency_s") == v).count() > 0


def test_quantiles_never_decrease_with_q(spark, sf001):
    df = monitoring.histogram_quantiles(spark, sf001).where(F.col("value").isNotNull())
    wide = df.groupBy("metric", "series_key", "eval_ts").pivot("q", [0.5, 0.95, 0.99]).agg(
        F.first("value"))
    bad = wide.where((F.col("`0.5`") > F.col("`0.95`") + 1e-12) | (F.col("`0.95`") > F.col("`0.99`") + 1e-12))
    assert bad.count() == 0


@pytest.mark.parametrize("name", ["recent_extreme_moves", "busiest_candles"])
def test_top_k_plans(spark, sf001, name):
    df = getattr(market, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_reports_do_not_depend_on_session_zone(spark, sf001):
    from marketlake.operators import reports
    from support import rows_of
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = rows_of([tuple(r) for r in reports.hourly_change(ticks).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = rows_of([tuple(r) for r in reports.hourly_change(ticks).collect()])
    assert sorted(tokyo, key=str) == sorted(utc, key=str)


def test_text_times_do_not_depend_on_session_zone(spark, odd):
    from marketlake.plans import feed
    from support import rows_of
    zone = spark.conf.get("spark.sql.session.timeZone")
    jobs = [market.busiest_candles, market.candle_sma20, feed.normalize_tick_frames]
    utc = [sorted(rows_of([tuple(r) for r in job(spark, odd).collect()]), key=str) for job in jobs]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # Read without the session being reset to UTC by the table readers.
        from marketlake.operators import feed as feed_ops
        from marketlake.operators import reports
        candles = spark.read.parquet(f"{odd}/candles.parquet")
        frames = spark.read.parquet(f"{odd}/feed_frames.parquet")
        here = [reports.busiest_candles(candles),
                feed_ops.normalize_tick_frames(frames)]
        got = [sorted(rows_of([tuple(r) for r in df.collect()]), key=str) for df in here]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got[0] == utc[0] and got[1] == utc[2]


def test_command_line_lists_every_job():
    from marketlake.__main__ import jobs
    names = set(jobs())
    assert {"daily_symbol_summary", "alert_consumer_lag", "stream_consumer_lag_alert",
            "frames_to_history", "panel_host_cpu"} <= names
    assert len(names) >= 69


def test_command_line_writes_a_result(spark, sf001, scratch):
    from marketlake.__main__ import main
    main(["tick_counts", sf001, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_trend_time_filter_reaches_the_scan(spark, sf001):
    plan = monitoring.panel_price_trend(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThan(ts," in plan and "Subquery" not in plan
